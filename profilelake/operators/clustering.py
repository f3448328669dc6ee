"""Groups of similar rows by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilelake.operators.calibration import with_features
from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

# Starts tried until every cluster holds rows; the first one nearly always does.
STARTS = 10


def cluster_points(df: DataFrame, columns: list[str], k: int, output: str) -> DataFrame:
    """Add `output`, the row's cluster from 0 to k - 1, by Euclidean distance over `columns`.

    The columns hold no nulls. Equal points are folded into one weighted point, so training reads
    each once however often it occurs. With fewer than k distinct points each is its own cluster.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "distinct-points")
    write_table(df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_weight")), path)
    points = read_table(spark, path)
    if len(points.head(k)) < k:
        # Fewer than k rows remain here, so a single task numbers them.
        numbered = points.select(*columns, (F.row_number().over(Window.orderBy(*columns)) - 1).alias(output))
        return df.join(F.broadcast(numbered), columns).select(*df.columns, output)
    features = with_features(points, columns, "_features")
    for seed in range(STARTS):
        model = KMeans(
            k=k,
            featuresCol="_features",
            predictionCol=output,
            weightCol="_weight",
            # Distinct points as starts leave no cluster empty at first.
            initMode="k-means||" if seed == 0 else "random",
            maxIter=200,
            tol=1e-6,
            seed=seed,
        ).fit(features)
        if model.transform(features).select(output).distinct().count() == k:
            break
    return model.transform(with_features(df, columns, "_features")).select(*df.columns, output)
