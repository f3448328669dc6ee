"""Jobs over the raw exports: JSON lines (`profile_lines`) and ZIP drops (`profile_drops`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.operators import quality
from profilelake.session import fresh_path
from profilelake.sources import archives, json_lines
from profilelake.sources.tables import load, read_table, spread, write_table

LINES = "profile_lines"
DROPS = "profile_drops"


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted export lines: source_file, line_no, line, spread over the cores for parsing."""
    return spread(load(spark, folder, LINES))


def drops(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's file listing: path, modification_time, length, content, spread over
    the cores for extraction."""
    return spread(load(spark, folder, DROPS))


def parsed_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per profile object: source_file, line_no, element and the 41 fields."""
    return json_lines.parse_profiles(export_lines(spark, folder), keep=["source_file", "line_no", "element"])


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Export files with lines that came more than once, and the surplus rows they bring.

    `whole_file` tells a file delivered again as a whole from one with single repeated lines.
    """
    copies = load(spark, folder, LINES).groupBy("source_file", "line_no").agg(F.count("*").alias("copies"))
    return (
        copies.groupBy("source_file")
        .agg(
            F.count("*").alias("n_lines"),
            (F.sum("copies") - F.count("*")).alias("surplus_rows"),
            (F.min("copies") == F.max("copies")).alias("whole_file"),
        )
        .where("surplus_rows > 0")
    )


def late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed after their export day, with the days between; contents are not read."""
    exported = F.to_date(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1))
    # Seconds since the epoch give the UTC date in any session time zone.
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("modification_time") / 86_400).cast("int"))
    files = load(spark, folder, DROPS).select("path", exported.alias("export_date"), landed.alias("landing_date"))
    late = files.withColumn("days_late", F.datediff("landing_date", "export_date"))
    return late.where("days_late > 0")


def corrupt_export_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Lines that are neither blank nor a JSON object or array of objects.

    They replace the table at `quarantine`, or go to a fresh one under the checkpoint folder.
    """
    path = quarantine or fresh_path(spark, "quarantine")
    corrupt = json_lines.corrupt_lines(export_lines(spark, folder))
    write_table(corrupt.select("source_file", "line_no", "line"), path)
    return read_table(spark, path)


def unexpected_export_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Keys outside the 41 profile fields and the number of objects holding each."""
    return json_lines.unexpected_fields(export_lines(spark, folder))


def export_field_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile field: objects where it is absent, null, of the wrong kind, or fine."""
    return json_lines.field_conformance(export_lines(spark, folder))


def inferred_export_fields(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The fields and types found in the export objects themselves, without a declared schema.

    The objects replace the table at `output`, with those fields and types; when no object has a
    field there is no table to write. Only the fields' names and types pass through the driver.
    """
    objects = json_lines.explode_objects(export_lines(spark, folder)).where(F.col("obj").isNotNull())
    path = fresh_path(spark, "inferred-fields")
    write_table(json_lines.inferred_fields(objects), path)
    fields = read_table(spark, path)
    types = {row.field: row.type for row in fields.orderBy("field").collect()}
    if types:
        write_table(json_lines.typed_objects(objects, types), output or fresh_path(spark, "inferred-objects"))
    return fields


def archive_lines(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """Every line of every member of every ZIP archive among the drops."""
    return archives.read_archives(drops(spark, folder), passphrase)


def encrypted_archive_lines(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """The lines of encrypted archive members only."""
    return archives.encrypted_lines(drops(spark, folder), passphrase)


def drop_inventory(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """Per landed file: is_zip, encrypted, members and lines."""
    return archives.archive_inventory(drops(spark, folder), passphrase)


def archive_missing_report(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """Missing values per field over the profiles parsed from the archives, before projection."""
    return quality.missing_report(json_lines.parse_profiles(archive_lines(spark, folder, passphrase)))
