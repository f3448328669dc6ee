"""One-pass approximate aggregates with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct non-null values of `column`.

    `rsd` is the relative standard deviation of the estimate; 0.01 keeps it well inside 5%.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


# Tasks that merge the sketches of the scan tasks before the last merge.
MERGE_TASKS = 256


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], alias: str, sketch_size: int = 16_384
) -> DataFrame:
    """One row per probability p: p and an approximate p-quantile of the non-null values.

    KLL sketches are merged in two steps, so that the last task gets MERGE_TASKS of them at most,
    however many tasks scan the table. At the default size a quantile's rank is off by less than
    0.05% of the number of values (with 99% confidence), and exact up to `sketch_size` values;
    every returned value occurs in the column. No rows when the column holds no value.
    """
    values = df.select(F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull())
    grouped = values.withColumn("task", F.spark_partition_id() % MERGE_TASKS).groupBy("task")
    sketches = grouped.agg(F.kll_sketch_agg_double("value", sketch_size).alias("sketch"))
    merged = sketches.agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"), F.count("sketch").alias("n"))
    ranks = F.array(*[F.lit(float(p)) for p in probabilities])
    pairs = F.arrays_zip(ranks.alias("p"), F.kll_sketch_get_quantile_double("sketch", ranks).alias(alias))
    return merged.where("n > 0").select(F.inline(pairs))
