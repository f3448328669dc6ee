"""Column selection and naming."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profilelake.schema import BRONZE_COLUMNS, UNUSED_COLUMNS


def conform(df: DataFrame, columns: list[str] = BRONZE_COLUMNS) -> DataFrame:
    """Keep exactly `columns`, in that order; a name the table lacks is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {', '.join(missing)}")
    return df.select(*columns)


def prune(df: DataFrame, columns: list[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove `columns`; the rest keep their stored order."""
    return df.drop(*columns)


def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Rename every column to its name followed by `suffix`, keeping order and types."""
    return df.toDF(*[f"{c}{suffix}" for c in df.columns])
