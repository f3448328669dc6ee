"""Stage and pipeline runs over the given tables, writing under the session's checkpoint folder.

Each run takes a fresh lake folder, so runs never see each other's tables, and returns a
DataFrame over what the run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilelake.plans import export_jobs, profile_jobs, reports, stages
from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, read_text, write_text


def _lake_from_records(spark: SparkSession, folder: str) -> stages.Lake:
    """A fresh lake whose bronze table holds the 12 bronze columns of `profile_records`."""
    lake = stages.Lake(fresh_path(spark, "lake"))
    stages.write_bronze(spark, profile_jobs.records(spark, folder), lake)
    return lake


def bronze_from_drops(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """The bronze table built from the ZIP drops."""
    lake = stages.Lake(fresh_path(spark, "lake"))
    stages.run_bronze(spark, export_jobs.drops(spark, folder), lake.root, passphrase)
    return read_table(spark, lake.bronze)


def bronze_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table built from the extracted export lines."""
    lake = stages.Lake(fresh_path(spark, "lake"))
    stages.run_bronze_from_lines(spark, export_jobs.export_lines(spark, folder), lake.root)
    return read_table(spark, lake.bronze)


def silver_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table of the silver stage run on the profile records."""
    lake = _lake_from_records(spark, folder)
    stages.run_silver(spark, lake.root)
    return read_table(spark, lake.silver)


def silver_quality_log(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row quality log the silver stage writes beside silver."""
    lake = _lake_from_records(spark, folder)
    stages.run_silver(spark, lake.root)
    return read_table(spark, lake.silver_log)


def gold_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """The published values of the gold stage run on silver built from the profile records."""
    lake = _lake_from_records(spark, folder)
    stages.run_silver(spark, lake.root)
    return stages.run_gold(spark, lake.root, fresh_path(spark, "reports"))


def pipeline_from_drops(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """The published values of bronze, silver and gold run from the ZIP drops."""
    lake = fresh_path(spark, "lake")
    return stages.run_pipeline(spark, export_jobs.drops(spark, folder), lake, fresh_path(spark, "reports"), passphrase)


def pipeline_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The published values of bronze, silver and gold run from the extracted export lines."""
    lake = fresh_path(spark, "lake")
    return stages.run_pipeline_from_lines(
        spark, export_jobs.export_lines(spark, folder), lake, fresh_path(spark, "reports")
    )


def card_share_text(spark: SparkSession, folder: str) -> DataFrame:
    """The Q2 sentence published as a text folder, read back: one line, or none when the
    share is null."""
    path = fresh_path(spark, "q2-text")
    share = reports.card_share(profile_jobs.deduplicated(spark, folder))
    write_text(reports.card_share_sentence(share), path)
    return read_text(spark, path)
