"""Bronze, silver and gold stages and the pipeline that chains them.

Stages pass data only through tables under a lake folder the caller names, so each stage can
run alone from the previous stage's table, and a rerun replaces its outputs with the same
content. Quality figures are written as one-row tables beside the data instead of being
printed.

Passes over the data, per stage:

* bronze: one pass reads, parses, writes and counts missing values (the counts are observed
  metrics of the write); from lines, the one parse also feeds the quarantine of malformed lines;
* silver: one shuffle groups bronze by all 12 columns and writes the distinct rows with their
  copy counts; one scan of that table yields every quality figure and the fit; one pass writes
  silver, observing the violations left after the repair;
* gold: one scan answers the three one-number reports and one sizes the campaign, which is ranked
  with a distributed sort of its candidates only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelake.operators.calibration import repair_unit, unit_factor
from profilelake.operators.columns import conform
from profilelake.operators.quality import last_after_first, missing_counts, row_copies
from profilelake.operators.ranking import in_rank_order
from profilelake.plans import reports
from profilelake.schema import BRONZE_COLUMNS, PROFILE_COLUMNS
from profilelake.session import discard, fresh_path
from profilelake.sources.archives import read_archives
from profilelake.sources.json_lines import parse_profiles, parse_with_status
from profilelake.sources.tables import read_table, write_csv, write_table, write_text

VALUES_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("rank", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)


@dataclass(frozen=True)
class Lake:
    """Table locations under one lake folder."""

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self._path("bronze")

    @property
    def bronze_missing(self) -> str:
        return self._path("bronze_missing_report")

    @property
    def quarantine(self) -> str:
        return self._path("bronze_quarantine")

    @property
    def silver(self) -> str:
        return self._path("silver")

    @property
    def silver_log(self) -> str:
        return self._path("silver_quality_log")


@dataclass(frozen=True)
class Reports:
    """Report folders under one output folder."""

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def q1(self) -> str:
        return self._path("q1_card_revenue")

    @property
    def q2(self) -> str:
        return self._path("q2_card_share")

    @property
    def q3(self) -> str:
        return self._path("q3_device_avg_revenue")

    @property
    def q4(self) -> str:
        return self._path("q4_campaign_audience")


def write_bronze(spark: SparkSession, parsed: DataFrame, lake: Lake) -> dict:
    """Write the 12 bronze columns and, from the same pass, the missing-value report."""
    observation = Observation("bronze_missing")
    observed = parsed.observe(observation, *missing_counts(PROFILE_COLUMNS))
    write_table(conform(observed, BRONZE_COLUMNS), lake.bronze)
    report = dict(observation.get)
    ordered = ["n_rows", "rows_with_missing", *[f"{c}_missing" for c in PROFILE_COLUMNS]]
    row = [int(report.get(name) or 0) for name in ordered]
    schema = T.StructType([T.StructField(name, T.LongType(), False) for name in ordered])
    write_table(spark.createDataFrame([row], schema).coalesce(1), lake.bronze_missing)
    return dict(zip(ordered, row))


def run_bronze(spark: SparkSession, drops: DataFrame, lake_root: str, passphrase: str | None = None) -> dict:
    """Archives to the bronze table.

    Reads every complete ZIP archive of the file listing `drops` (plain, or protected by the
    password derived from `passphrase`), parses each line with the declared profile schema,
    reports missing values over the 41 fields without failing, and replaces the bronze table.
    Returns the missing-value report.
    """
    lines = read_archives(drops, passphrase)
    parsed = parse_profiles(lines)
    return write_bronze(spark, parsed, Lake(lake_root))


def run_bronze_from_lines(spark: SparkSession, lines: DataFrame, lake_root: str) -> dict:
    """Extracted JSON export lines to the bronze table, quarantining malformed lines.

    `lines` has the columns source_file, line_no and line; a file delivered twice gives its
    rows twice. Each line is parsed once: the parsed rows are written under the checkpoint
    folder for the bronze and quarantine writes, with the line's text kept only for malformed
    lines, and removed afterwards. Returns the missing-value report.
    """
    lake = Lake(lake_root)
    parsed = parse_with_status(lines, keep=["source_file", "line_no", "line"])
    compact = parsed.select(
        *[F.when(F.col("malformed"), F.col(c)).alias(c) for c in ("source_file", "line_no", "line")],
        "malformed",
        *PROFILE_COLUMNS,
    )
    path = fresh_path(spark, "parsed-lines")
    write_table(compact, path)
    stored = read_table(spark, path)
    report = write_bronze(spark, stored.select(*PROFILE_COLUMNS), lake)
    write_table(stored.where(F.col("malformed")).select("source_file", "line_no", "line"), lake.quarantine)
    discard(spark, path)
    return report


def _silver_figures(copies: DataFrame) -> dict:
    """Every silver quality figure and the unit fit, from one scan of the distinct rows.

    The fit runs on the single-order cohort's pairs: the regression aggregates skip a row
    whose x or y is null, so masking the other rows with null selects the cohort.
    """
    in_cohort = F.col("orders") == 1
    x = F.when(in_cohort, F.col("days_since_first_order").cast("double"))
    y = F.when(in_cohort, F.col("days_since_last_order").cast("double"))
    pair = x.isNotNull() & y.isNotNull()
    spread = F.var_pop(F.when(pair, x))
    return (
        copies.agg(
            F.count_if(F.col("copies") > 1).alias("duplicate_groups"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
            F.count_if(last_after_first()).alias("violations_before"),
            F.count_if(pair).alias("cohort_rows"),
            unit_factor(F.when(spread > 0, F.regr_slope(y, x))).alias("slope"),
            F.when(spread > 0, F.regr_intercept(y, x)).alias("intercept"),
        )
        .first()
        .asDict()
    )


def run_silver(spark: SparkSession, lake_root: str, raw_report: dict | None = None, scale: int = -1) -> dict:
    """Bronze to silver: deduplicate, count violations, fit the unit factor and repair.

    The distinct bronze rows and their copy counts are written once under the checkpoint folder
    and removed at the end; every figure and the silver table come from that table, so the deduplicating shuffle runs
    once. Returns the quality log, which is also written beside silver.
    """
    lake = Lake(lake_root)
    bronze = conform(read_table(spark, lake.bronze), BRONZE_COLUMNS)
    copies_path = fresh_path(spark, "silver-copies")
    write_table(row_copies(bronze), copies_path)
    copies = read_table(spark, copies_path)
    figures = _silver_figures(copies)
    factor = figures["slope"]
    repaired = factor is not None and factor != 0
    silver = repair_unit(copies.select(*BRONZE_COLUMNS), "days_since_last_order", factor, scale)
    observation = Observation("silver_violations")
    write_table(silver.observe(observation, F.count_if(last_after_first()).alias("violations_after")), lake.silver)
    discard(spark, copies_path)
    if raw_report is None:
        raw_report = read_table(spark, lake.bronze_missing).first().asDict()
    log = {
        "raw_rows": int(raw_report["n_rows"]),
        "rows_with_missing": int(raw_report["rows_with_missing"]),
        "duplicate_groups": int(figures["duplicate_groups"]),
        "silver_rows": int(figures["rows_after"]),
        "violations_before": int(figures["violations_before"]),
        "cohort_rows": int(figures["cohort_rows"]),
        "slope": factor,
        "repaired": repaired,
        "violations_after": int(observation.get.get("violations_after") or 0),
        "intercept": figures["intercept"],
        "rows_before": int(figures["rows_before"]),
    }
    write_table(spark.createDataFrame([log], SILVER_LOG_SCHEMA).select(*SILVER_LOG_COLUMNS).coalesce(1), lake.silver_log)
    return log


SILVER_LOG_COLUMNS = [
    "raw_rows",
    "rows_with_missing",
    "duplicate_groups",
    "silver_rows",
    "violations_before",
    "cohort_rows",
    "slope",
    "repaired",
    "violations_after",
]

SILVER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("raw_rows", T.LongType()),
        T.StructField("rows_with_missing", T.LongType()),
        T.StructField("duplicate_groups", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
        T.StructField("violations_before", T.LongType()),
        T.StructField("cohort_rows", T.LongType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("repaired", T.BooleanType()),
        T.StructField("violations_after", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("rows_before", T.LongType()),
    ]
)


def publish_reports(spark: SparkSession, silver: DataFrame, output_root: str) -> DataFrame:
    """Run the four reports on silver and replace each report folder.

    Q1 is a headed CSV of the formatted card revenue, Q2 a text folder with its sentence, Q3 and
    Q4 headed CSV. Returns one row per published value: report, rank, customer_id, value.
    """
    out = Reports(output_root)
    scalars = reports.report_scalars(silver).first()
    one_row = spark.createDataFrame(
        [
            (
                scalars["creditcard_revenue_formatted"],
                scalars["card_share_pct"],
                scalars["avg_revenue_from_ios_android_pc"],
            )
        ],
        "creditcard_revenue_formatted string, card_share_pct double, avg_revenue_from_ios_android_pc double",
    ).coalesce(1)
    write_csv(one_row.select("creditcard_revenue_formatted"), out.q1)
    write_text(reports.card_share_sentence(one_row), out.q2)
    write_csv(one_row.select("avg_revenue_from_ios_android_pc"), out.q3)
    audience = reports.campaign_audience(silver)
    write_csv(in_rank_order(audience).select("customer_id", "avg_cost_spent_by_customer"), out.q4)
    values = spark.createDataFrame(
        [
            ("q1", 1, None, scalars["creditcard_revenue"]),
            ("q2", 1, None, scalars["card_share_pct"]),
            ("q3", 1, None, scalars["avg_revenue_from_ios_android_pc"]),
        ],
        VALUES_SCHEMA,
    )
    campaign = audience.select(
        F.lit("q4").alias("report"), "rank", "customer_id", F.col("avg_cost_spent_by_customer").alias("value")
    )
    return values.unionByName(campaign)


def run_gold(spark: SparkSession, lake_root: str, output_root: str) -> DataFrame:
    """Silver to the published reports; see `publish_reports`."""
    return publish_reports(spark, read_table(spark, Lake(lake_root).silver), output_root)


def run_pipeline(
    spark: SparkSession,
    drops: DataFrame,
    lake_root: str,
    output_root: str,
    passphrase: str | None = None,
) -> DataFrame:
    """Archives to published reports: bronze, silver and gold in order, in one session."""
    raw = run_bronze(spark, drops, lake_root, passphrase)
    run_silver(spark, lake_root, raw_report=raw)
    return run_gold(spark, lake_root, output_root)


def run_pipeline_from_lines(spark: SparkSession, lines: DataFrame, lake_root: str, output_root: str) -> DataFrame:
    """Extracted export lines to published reports: bronze, silver and gold in order."""
    raw = run_bronze_from_lines(spark, lines, lake_root)
    run_silver(spark, lake_root, raw_report=raw)
    return run_gold(spark, lake_root, output_root)
