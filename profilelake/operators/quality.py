"""Data-quality checks: missing values, duplicates and rule violations.

Each check returns a DataFrame, so it can be logged, written or joined like any result, and each
is a single aggregation pass.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_counts(columns: list[str]) -> list[Column]:
    """Aggregate expressions: n_rows, rows_with_missing and one `<c>_missing` per column."""
    any_null = reduce(or_, [F.col(c).isNull() for c in columns])
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_null).alias("rows_with_missing"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_missing") for c in columns],
    ]


def missing_report(df: DataFrame) -> DataFrame:
    """One row: n_rows, rows_with_missing (a null in any column) and `<c>_missing` per column.

    Empty text is a value, not missing. The check reports and never fails.
    """
    return df.agg(*missing_counts(df.columns))


def deduplicate(df: DataFrame) -> DataFrame:
    """Whole-row distinct: nulls equal nulls and text compares exactly.

    Spark plans it as a hash aggregate with a map-side partial step, so a heavily repeated row
    is collapsed in each task before the shuffle.
    """
    return df.dropDuplicates()


def fold_copies_in_batches(df: DataFrame) -> DataFrame:
    """Drop identical rows within each Arrow batch of every task, before any shuffle.

    Streaming deduplication has no map-side combine, so a row repeated across a third of a
    micro-batch would otherwise reach one task in full; after this fold, each batch of up to
    `spark.sql.execution.arrow.maxRecordsPerBatch` rows sends one copy. The fold runs in
    Arrow's C++ hash grouping (nulls equal), keeps every column's type exactly, and only
    removes rows a following deduplication would remove anyway.
    """

    def fold(batches):
        import pyarrow as pa

        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
            yield from distinct.select(table.column_names).to_batches()

    return df.mapInArrow(fold, df.schema)


def row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row with `copies`, the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """The distinct rows that occur two or more times, with their number of copies."""
    return row_copies(df).where(F.col("copies") > 1)


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row: duplicate_groups (distinct rows seen twice or more), rows_before, rows_after."""
    return duplicate_report_from_copies(row_copies(df))


def duplicate_report_from_copies(copies: DataFrame) -> DataFrame:
    """`duplicate_report` over the output of `row_copies`."""
    return copies.agg(
        F.count_if(F.col("copies") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    )


def last_after_first(
    last: str = "days_since_last_order", first: str = "days_since_first_order"
) -> Column:
    """The rule a profile breaks when its last order is older than its first; null counts as kept."""
    return F.col(last) > F.col(first)


def count_violations(df: DataFrame, rule: Column | None = None) -> DataFrame:
    """One row: violations, the rows for which `rule` is true. Nothing is removed.

    The rule is a filter, so Catalyst can push it below a deduplication to the scan.
    """
    rule = last_after_first() if rule is None else rule
    return df.where(rule).agg(F.count(F.lit(1)).alias("violations"))


def conflicting_ids(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Non-null keys held by two or more distinct rows, with n_rows, that number."""
    return (
        deduplicate(df)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
