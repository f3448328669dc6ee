"""Learn and undo a unit error with a straight-line fit.

For a customer with one order, first-order and last-order ages are the same day, so on that
cohort the least-squares slope of the recorded last-order age on the first-order age is the unit
factor (about 24 when hours were recorded as days). The fit is an aggregation: Spark computes
the moments in partial aggregates on every task and combines them, so no data moves to the
driver except the three fitted numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOPE_DECIMALS = 9


def single_order_cohort(df: DataFrame, orders: str = "orders") -> DataFrame:
    """The rows of customers with exactly one order."""
    return df.where(F.col(orders) == 1)


def _pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: slope, intercept and n of the least-squares line of `y` on `x`, with intercept.

    Rows where either value is null are skipped. With fewer than two distinct x the slope and
    intercept are null; with no pairs n is 0.
    """
    fx, fy = F.col(x).cast("double"), F.col(y).cast("double")
    return _pairs(df, x, y).agg(
        F.when(F.var_pop(fx) > 0, F.regr_slope(fy, fx)).alias("slope"),
        F.when(F.var_pop(fx) > 0, F.regr_intercept(fy, fx)).alias("intercept"),
        F.count(F.lit(1)).alias("n"),
    )


def unit_factor(slope: Column) -> Column:
    """The fitted slope rounded to 9 decimals, so that last-digit noise of the floating-point
    moments never moves a value across a rounding boundary."""
    return F.round(slope, SLOPE_DECIMALS)


def fit_quality(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, r2 and rmse of the least-squares line of `y` on `x`.

    r2 = 1 - SSR / SST and rmse = sqrt(SSR / n), both from the centred moments. Both are null
    when the slope is; r2 also when y is constant.
    """
    fx, fy = F.col(x).cast("double"), F.col(y).cast("double")
    sxx, sxy, syy = F.regr_sxx(fy, fx), F.regr_sxy(fy, fx), F.regr_syy(fy, fx)
    ssr = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    has_slope = sxx > 0
    return _pairs(df, x, y).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(has_slope & (syy > 0), F.lit(1.0) - ssr / syy).alias("r2"),
        F.when(has_slope, F.sqrt(ssr / F.count(F.lit(1)))).alias("rmse"),
    )


def with_features(df: DataFrame, columns: list[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column; a null element becomes NaN."""
    assembler = VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="keep")
    return assembler.transform(df)


def feature_columns(df: DataFrame, features: str = "features", prefix: str = "feature_") -> list[Column]:
    """The elements of a vector column as plain doubles, NaN back to null."""
    size = len(df.schema[features].metadata.get("ml_attr", {}).get("attrs", {}).get("numeric", [])) or 1
    values = vector_to_array(F.col(features))
    return [F.nanvl(values[i], F.lit(None).cast("double")).alias(f"{prefix}{i}") for i in range(size)]


def fit_model(df: DataFrame, x: str, y: str) -> DataFrame:
    """Train MLlib's linear regression (intercept, no regularisation) of `y` on `x`.

    Returns slope, intercept and n as `fit_line` does; when fewer than two distinct x exist the
    coefficients are null and no model is trained.
    """
    spark = df.sparkSession
    pairs = _pairs(df, x, y).select(F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y))
    n, spread = pairs.agg(F.count(F.lit(1)), F.var_pop(x)).first()
    slope = intercept = None
    if n and spread and spread > 0:
        model = LinearRegression(
            featuresCol="features",
            labelCol=y,
            fitIntercept=True,
            regParam=0.0,
            elasticNetParam=0.0,
            solver="normal",
        ).fit(with_features(pairs, [x]))
        slope, intercept = float(model.coefficients[0]), float(model.intercept)
    return spark.createDataFrame([(slope, intercept, int(n or 0))], "slope double, intercept double, n bigint")


def repair_unit(df: DataFrame, target: str, factor: float | None, scale: int = -1) -> DataFrame:
    """Divide `target` by `factor` and round to `scale` places (-1: tens), in place, as double.

    Every row is repaired. Without a usable factor (null or 0) the values stay as they are,
    cast to double, so the output schema never depends on the data.
    """
    value = F.col(target).cast("double")
    if factor is None or factor == 0:
        return df.withColumn(target, value)
    return df.withColumn(target, F.round(value / F.lit(float(factor)), scale))


DAYS, HOURS = "days", "hours"


def recorded_unit(first: str, last: str, orders: str, factor: float) -> Column:
    """The unit `last` is recorded in: 'days' or 'hours', null if it is null.

    With a single order both ages are the same day, so `last` is in days if it is nearer to `first`
    as recorded than divided by `factor`. Nothing tells for other rows; they count as the usual hours.
    """
    value, days = F.col(last).cast("double"), F.col(first).cast("double")
    nearer = F.abs(value - days) < F.abs(value / F.lit(factor) - days)
    return F.when(value.isNotNull(), F.when((F.col(orders) == 1) & nearer, DAYS).otherwise(HOURS))


def repair_by_row(df: DataFrame, first: str, last: str, orders: str, scale: int = -1) -> DataFrame:
    """Bring `last` to days row by row, rounded to `scale` places, and add the `unit` it was recorded in.

    A line fitted over all single-order rows of `df`, a stored table, tells which of them are in days; the
    factor that repairs the others is fitted again without these. If either fit has no usable factor,
    `last` stays as recorded, as double, and `unit` is null.
    """
    cohort = single_order_cohort(df, orders)

    def factor(rows: DataFrame) -> float | None:
        return fit_line(rows, first, last).select(unit_factor(F.col("slope"))).first()[0]

    rough = factor(cohort)
    if rough:
        unit = recorded_unit(first, last, orders, rough)
        exact = factor(cohort.where(unit == HOURS))
        if exact:
            labelled = df.withColumn("unit", unit)
            value = F.col(last).cast("double")
            in_days = F.when(F.col("unit") == DAYS, value).otherwise(value / F.lit(exact))
            return labelled.withColumn(last, F.round(in_days, scale))
    return df.withColumns({last: F.col(last).cast("double"), "unit": F.lit(None).cast("string")})
