"""The current customer table, kept up to date from the ZIP drops of each day.

A load reads only the drops it is given and the stored customers. Customers are stored in buckets by
their id, and only buckets with a changed customer are written again. Which of two profiles is newer
follows from where they were exported, not from when they landed, so the table does not depend on the
order of the loads, and a day loaded again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelake.plans import export_jobs
from profilelake.plans.customer_jobs import is_customer
from profilelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from profilelake.session import discard, fresh_path
from profilelake.sources.archives import read_archives
from profilelake.sources.json_lines import parse_profiles
from profilelake.sources.tables import read_table, write_table
from profilelake.streaming.ingest import written_so_far

# A bucket is what a load rewrites at least. The number cannot change once a table exists.
BUCKETS = 64

# Where a profile was exported, most telling first; the newer of two profiles has the greater one.
ORIGIN_SCHEMA = T.StructType(
    [
        T.StructField("export_date", T.DateType()),
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("element", T.LongType()),
    ]
)
STORED_SCHEMA = T.StructType([*BRONZE_SCHEMA, *ORIGIN_SCHEMA, T.StructField("bucket", T.IntegerType())])
LOG_SCHEMA = "landing_date date, new_customers long, updated_customers long, outdated_customers long"


def _profile() -> Column:
    """A customer's profile as one value that sorts by origin."""
    return F.struct(*ORIGIN_SCHEMA.names, *BRONZE_COLUMNS[1:]).alias("profile")


def _landed_profiles(drops: DataFrame, passphrase: str | None) -> DataFrame:
    """The newest profile of each customer on each landing date: customer_id, landing_date, profile."""
    # Seconds since the epoch give the UTC date in any session time zone.
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("modification_time") / 86_400).cast("int"))
    dates = drops.select(F.col("path").alias("archive"), landed.alias("landing_date"))
    origin = ["archive", "member", "line_no", "element"]
    exported = F.to_date(F.regexp_extract("archive", r"/(\d{4}-\d{2}-\d{2})/", 1))
    parsed = parse_profiles(read_archives(drops, passphrase), keep=origin).where(is_customer())
    rows = parsed.withColumns({"export_date": exported, "element": F.col("element").cast("long")}).join(dates, "archive")
    return rows.groupBy("customer_id", "landing_date").agg(F.max(_profile()).alias("profile"))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def load_drops(spark: SparkSession, drops: DataFrame, root: str, passphrase: str | None = None) -> DataFrame:
    """Bring the customer table under `root` up to date with `drops`, a file listing of one or more
    landing dates, and return the log; see `load_log`.

    Dates count one after another, though they are loaded at once. Each customer counts once per date, by
    their newest profile there: new if the table lacks them, updated if that profile is newer than the
    table's, else outdated. A file that comes late for a date already loaded adds to that date's new and
    updated customers. A load that was interrupted can be run again; customers it had stored already
    are then missing in its log.
    """
    path = fresh_path(spark, "landed-profiles")
    write_table(_landed_profiles(drops, passphrase).withColumn("bucket", _bucket()), path)
    landed = read_table(spark, path)
    touched = [row.bucket for row in landed.select("bucket").distinct().collect()]
    stored = written_so_far(spark, f"{root}/customers", STORED_SCHEMA).where(F.col("bucket").isin(touched))
    stored = stored.select("customer_id", F.lit(None).cast("date").alias("landing_date"), _profile(), "bucket")

    # A customer has one row per date here, after the stored one.
    by_date = Window.partitionBy("customer_id").orderBy(F.col("landing_date").asc_nulls_first())
    before = F.max("profile").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    judged_path = fresh_path(spark, "judged-profiles")
    write_table(stored.unionByName(landed).withColumn("before", before), judged_path)
    judged = read_table(spark, judged_path)

    counts = judged.where("landing_date IS NOT NULL").groupBy("landing_date")
    changes = counts.agg(
        F.count_if(F.col("before").isNull()).alias("new"),
        F.count_if(F.col("profile") > F.col("before")).alias("updated"),
        F.count_if(F.col("profile") < F.col("before")).alias("outdated"),
    ).collect()
    changed = judged.where("landing_date IS NOT NULL AND (before IS NULL OR profile > before)")
    rewritten = [row.bucket for row in changed.select("bucket").distinct().collect()]
    if rewritten:
        newest = judged.where(F.col("bucket").isin(rewritten)).groupBy("bucket", "customer_id").agg(F.max("profile").alias("profile"))
        customers = newest.select("customer_id", "profile.*", "bucket").select(STORED_SCHEMA.names)
        (
            customers.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{root}/customers")
        )
    log = {row.landing_date: tuple(row) for row in written_so_far(spark, f"{root}/log", _log_schema()).collect()}
    for date, new, updated, outdated in changes:
        _, new_before, updated_before, outdated_before = log.get(date, (date, 0, 0, outdated))
        log[date] = (date, new_before + new, updated_before + updated, outdated_before)
    write_table(spark.createDataFrame(sorted(log.values()), LOG_SCHEMA).coalesce(1), f"{root}/log")
    discard(spark, path)
    discard(spark, judged_path)
    return load_log(spark, root)


def _log_schema() -> T.StructType:
    return T.StructType.fromDDL(LOG_SCHEMA)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """What each landing date changed: landing_date, new_customers, updated_customers,
    outdated_customers, and total_customers after it. One row per date, so one task adds them up."""
    total = F.sum("new_customers").over(Window.orderBy("landing_date")).alias("total_customers")
    return written_so_far(spark, f"{root}/log", _log_schema()).select("*", total)


def customer_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored customers: one row each, with the 12 bronze columns of their newest profile."""
    return written_so_far(spark, f"{root}/customers", STORED_SCHEMA).select(BRONZE_COLUMNS)


def daily_customer_load(
    spark: SparkSession, folder: str, passphrase: str | None = None, root: str | None = None
) -> DataFrame:
    """Load all landed drops into the customer table under `root`, or into a new one under the
    checkpoint folder, and return its log."""
    return load_drops(spark, export_jobs.drops(spark, folder), root or fresh_path(spark, "customer-table"), passphrase)
