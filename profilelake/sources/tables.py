"""Parquet, CSV and text sources and sinks for the stage tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Path of the table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stage's Parquet table as it is stored."""
    return spark.read.parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the table `name` from a folder of Parquet tables."""
    return read_table(spark, table_path(folder, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a DataFrame with fewer partitions than the cluster has cores over all of them.

    CPU-heavy row work (JSON parsing, archive extraction) on a small table stored as a single
    Parquet row group would otherwise run in one task. Inputs that already have enough
    partitions are returned unchanged, so large tables are never shuffled for this.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the folder at `path` with the rows of `df` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder at `path` with headed CSV.

    Text keeps its leading and trailing white space; a null field is written empty and an empty
    text as a quoted empty field, so the two stay apart when read back with `read_csv`.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Null token for reading: an unquoted empty field becomes it, and only it becomes null, so a
# quoted empty field reads back as empty text.
_CSV_NULL_TOKEN = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by `write_csv` back with its declared types."""
    return (
        spark.read.option("header", True)
        .option("nullValue", _CSV_NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def write_text(df: DataFrame, path: str) -> None:
    """Replace the folder at `path` with the lines of the single string column of `df`.

    Null lines are not written.
    """
    (column,) = df.columns
    df.where(F.col(column).isNotNull()).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder, one row per line, in column `value`."""
    return spark.read.text(path)


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL in which each `{name}` refers to a DataFrame passed as `name=df`.

    The DataFrames are bound only for this query, so no view is left in the session and the
    same SQL can run again.
    """
    return spark.sql(text, **tables)
