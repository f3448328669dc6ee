"""Jobs over the typed profile table `profile_records`.

Each job takes a Spark session and the folder holding the tables (`<folder>/<name>.parquet`) and
returns a lazy DataFrame; only scalars that shape a plan (the unit factor, a top-k size) are
computed eagerly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.functions import exact_mean, exact_sum, money_text, ratio, round_half_up
from profilelake.operators import calibration, columns, quality, ranking, sketches
from profilelake.plans import reports
from profilelake.schema import BRONZE_COLUMNS
from profilelake.session import discard, fresh_path
from profilelake.sources.tables import load, read_table, run_sql, write_csv, write_table, write_text

RECORDS = "profile_records"
X, Y = "days_since_first_order", "days_since_last_order"

# The card-revenue report as SQL over a view named customers. Revenue is summed exactly, or in
# floating point when a value or the total does not fit the decimal type.
CARD_REVENUE_SQL = """
WITH paid AS (
  SELECT revenue, TRY_CAST(revenue AS DECIMAL(38, 18)) AS exact
  FROM {customers}
  WHERE cc_payments = 1
)
SELECT ROUND(COALESCE(
  CASE WHEN EVERY(CAST(exact AS DOUBLE) <=> revenue) THEN CAST(TRY_SUM(exact) AS DOUBLE) END,
  SUM(revenue)
)) AS creditcard_revenue
FROM paid
"""


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw typed profile table, all 41 columns."""
    return load(spark, folder, RECORDS)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 bronze columns of every profile row, repeats kept."""
    return columns.conform(records(spark, folder), BRONZE_COLUMNS)


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct bronze rows."""
    return quality.deduplicate(bronze(spark, folder))


def unit_factor_value(spark: SparkSession, folder: str) -> float | None:
    """The fitted hours-for-days factor S (9 decimals), or None when the cohort cannot fit.

    Deduplicating only the single-order rows gives the same cohort as deduplicating first,
    and shuffles far less.
    """
    cohort = quality.deduplicate(calibration.single_order_cohort(bronze(spark, folder)))
    fit = calibration.fit_line(cohort, X, Y)
    return fit.select(calibration.unit_factor(F.col("slope"))).first()[0]


def silver(spark: SparkSession, folder: str, scale: int = -1) -> DataFrame:
    """Silver rows: distinct bronze rows with the last-order age repaired by S."""
    factor = unit_factor_value(spark, folder)
    return calibration.repair_unit(deduplicated(spark, folder), Y, factor, scale)


# Relational building blocks


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """n_rows: every row, repeats and all-null rows included."""
    return records(spark, folder).agg(F.count(F.lit(1)).alias("n_rows"))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """total_revenue: the exact sum of non-null revenue, as double; null when there is none."""
    return records(spark, folder).agg(exact_sum("revenue").alias("total_revenue"))


def mean_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """mean_revenue: exact sum of non-null revenue over their number, as double."""
    return records(spark, folder).agg(exact_mean("revenue").alias("mean_revenue"))


def rows_per_card_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per cc_payments value, null as its own group."""
    return records(spark, folder).groupBy("cc_payments").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """n_customers: distinct non-null customer ids, compared exactly as stored."""
    return records(spark, folder).agg(F.count_distinct("customer_id").alias("n_customers"))


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile table as stored."""
    return records(spark, folder)


def bronze_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 bronze columns in bronze order; a missing column fails the job."""
    return bronze(spark, folder)


def pruned_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile table without the 29 fields no report reads."""
    return columns.prune(records(spark, folder))


def suffixed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every column renamed with the suffix `_missing`."""
    return columns.add_suffix(records(spark, folder), "_missing")


def spend_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with spend_per_item = revenue / items, null for a zero or null divisor."""
    return bronze(spark, folder).withColumn("spend_per_item", ratio("revenue", "items"))


def card_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with the card flag exactly 1."""
    return bronze(spark, folder).where(reports.card_payer())


def female_item_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with female_items > 0."""
    return bronze(spark, folder).where(reports.female_buyer())


def last_after_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows whose recorded last-order age exceeds the first-order age."""
    return bronze(spark, folder).where(quality.last_after_first())


def device_users(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with any desktop, Android or iOS order."""
    return bronze(spark, folder).where(reports.device_user())


def revenue_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, revenue, items and their safe ratio."""
    return records(spark, folder).select(
        "customer_id", "revenue", "items", ratio("revenue", "items").alias("ratio")
    )


def rounded_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rounded half away from zero to whole units, cents and tens."""
    return records(spark, folder).select(
        "customer_id",
        "revenue",
        round_half_up("revenue", 0).alias("r0"),
        round_half_up("revenue", 2).alias("r2"),
        round_half_up("revenue", -1).alias("rm1"),
    )


def revenue_text(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue as text with thousands separators and two decimals."""
    return records(spark, folder).select("customer_id", "revenue", money_text("revenue").alias("revenue_text"))


# Quality


def raw_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw profile table, with n_rows and rows_with_missing."""
    return quality.missing_report(records(spark, folder))


def repeated_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows occurring more than once, with their number of copies."""
    return quality.repeated_rows(bronze(spark, folder))


def distinct_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row distinct of the bronze projection."""
    return deduplicated(spark, folder)


def bronze_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """duplicate_groups, rows_before and rows_after on the bronze projection."""
    return quality.duplicate_report(bronze(spark, folder))


def violations_before_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bronze rows whose last-order age exceeds the first-order age, as recorded."""
    return quality.count_violations(deduplicated(spark, folder))


def violations_after_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows still breaking the rule after the repair."""
    return quality.count_violations(silver(spark, folder))


def conflicting_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids held by two or more distinct bronze rows."""
    return quality.conflicting_ids(bronze(spark, folder))


# Calibration


def cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bronze rows of single-order customers."""
    return calibration.single_order_cohort(deduplicated(spark, folder))


def cohort_features(spark: SparkSession, folder: str) -> DataFrame:
    """customer_id, feature_0 (first-order age) and label (last-order age) as doubles, per
    distinct single-order row; nulls stay null."""
    assembled = calibration.with_features(cohort(spark, folder), [X])
    return assembled.select(
        "customer_id",
        *calibration.feature_columns(assembled),
        F.col(Y).cast("double").alias("label"),
    )


def unit_fit(spark: SparkSession, folder: str) -> DataFrame:
    """slope, intercept and n of the least-squares line over the single-order cohort."""
    return calibration.fit_line(cohort(spark, folder), X, Y)


def unit_fit_quality(spark: SparkSession, folder: str) -> DataFrame:
    """n, r2 and rmse of the unit fit."""
    return calibration.fit_quality(cohort(spark, folder), X, Y)


def unit_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The unit fit trained with MLlib's linear regression: slope, intercept and n."""
    return calibration.fit_model(cohort(spark, folder), X, Y)


def repaired_to_tens(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows: the last-order age divided by S and rounded to tens."""
    return silver(spark, folder, scale=-1)


def repaired_to_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bronze rows with the last-order age divided by S and rounded to whole days."""
    return silver(spark, folder, scale=0)


def repaired_by_row(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct bronze rows with the last-order age in days, repaired by each row's own unit.

    Values that were recorded in days are neither divided nor part of the fitted factor. The table at
    `output`, or a fresh one under the checkpoint folder, is replaced.
    """
    # Both fits and the repair read the distinct rows, so these are written once.
    path = fresh_path(spark, "distinct-bronze")
    write_table(deduplicated(spark, folder), path)
    repaired = calibration.repair_by_row(read_table(spark, path), X, Y, "orders")
    target = output or fresh_path(spark, "repaired-by-row")
    write_table(repaired, target)
    discard(spark, path)
    return read_table(spark, target)


# Reports


# Each report replaces the folder `output` with what it returns; without one it publishes to a
# fresh folder under the checkpoint folder.


def _computed(df: DataFrame) -> DataFrame:
    """The single row of a one-number report, computed once for publishing and returning."""
    return df.sparkSession.createDataFrame([df.first()], df.schema).coalesce(1)


def card_revenue_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Q1: card revenue rounded to a whole unit, as text with thousands separators; published as
    headed CSV."""
    revenue = _computed(reports.card_revenue(deduplicated(spark, folder)))
    write_csv(revenue, output or fresh_path(spark, "card-revenue"))
    return revenue


def card_revenue_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The card revenue from SQL over a view of the distinct bronze rows; no view is left."""
    return run_sql(spark, CARD_REVENUE_SQL, customers=deduplicated(spark, folder))


def card_share_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Q2: the card share of female-item buyers, in percent; published as a text folder with one
    sentence, or with none when there are no such buyers."""
    share = _computed(reports.card_share(deduplicated(spark, folder)))
    write_text(reports.card_share_sentence(share), output or fresh_path(spark, "card-share"))
    return share


def card_flag_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The card-flag breakdown of female-item buyers."""
    return reports.flag_groups(deduplicated(spark, folder))


def device_revenue_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Q3: mean revenue of desktop, Android and iOS customers; published as headed CSV."""
    mean = _computed(reports.device_avg_revenue(deduplicated(spark, folder)))
    write_csv(mean, output or fresh_path(spark, "device-revenue"))
    return mean


def device_report_message(spark: SparkSession, folder: str) -> DataFrame:
    """The Q3 sentence."""
    return reports.device_message(reports.device_avg_revenue(deduplicated(spark, folder)))


def campaign_audience_size(spark: SparkSession, folder: str) -> DataFrame:
    """eligible and audience of the campaign."""
    return reports.audience_size(deduplicated(spark, folder))


def campaign_scores_table(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of the distinct male-item buyers, written once under the checkpoint folder
    so that sizing and ranking the campaign share a single deduplicating shuffle."""
    path = fresh_path(spark, "campaign-scores")
    write_table(reports.campaign_scores(deduplicated(spark, folder)), path)
    return read_table(spark, path)


def campaign_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The top tenth of male-item buyers by rounded revenue per item, with their rank."""
    return reports.top_campaign(campaign_scores_table(spark, folder))


def campaign_audience_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Q4: the campaign audience, without ranks; published as headed CSV in rank order."""
    ranked = campaign_audience(spark, folder)
    columns = ["customer_id", "avg_cost_spent_by_customer"]
    write_csv(ranking.in_rank_order(ranked).select(columns), output or fresh_path(spark, "campaign-audience"))
    return ranked.select(columns)


def campaign_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every male-item buyer with rank, its exact position in the campaign order.

    Stored scores are ranked: a retried task then reads its rows in the same order again, so
    rows equal in score and id keep their places.
    """
    return ranking.rank_rows(campaign_scores_table(spark, folder), reports.campaign_order())


def campaign_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the campaign order, with rank."""
    scores = reports.campaign_scores(deduplicated(spark, folder))
    return ranking.preview(scores, reports.campaign_order(), 20)


def _top_by_revenue(spark: SparkSession, folder: str, fraction: Fraction) -> DataFrame:
    scored = records(spark, folder).select("customer_id", "revenue")
    return ranking.top_fraction(scored, "revenue", "customer_id", fraction).select("customer_id", "revenue")


def top_tenth_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The best tenth of all rows by revenue, ties by customer_id."""
    return _top_by_revenue(spark, folder, Fraction(1, 10))


def top_two_fifths_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The best 40% of all rows by revenue, ties by customer_id."""
    return _top_by_revenue(spark, folder, Fraction(2, 5))


# Sketches


def approx_customers(spark: SparkSession, folder: str) -> DataFrame:
    """n_customers_estimate: HyperLogLog++ count of distinct customer ids."""
    return sketches.approx_distinct(records(spark, folder), "customer_id", "n_customers_estimate")


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue over all rows."""
    return sketches.approx_quantiles(records(spark, folder), "revenue", [0.5, 0.9, 0.99], "revenue")


def approx_campaign_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the campaign score among male-item buyers."""
    scores = reports.campaign_scores(deduplicated(spark, folder))
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return sketches.approx_quantiles(scores, "avg_cost_spent_by_customer", deciles, "score")


# Further reports over the same profiles

PAYMENT_METHODS = ["cc_payments", "paypal_payments", "afterpay_payments", "apple_payments"]


def distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct raw profile rows, all 41 columns."""
    return quality.deduplicate(records(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method: profiles, the distinct profiles that used it (flag 1 or more), and
    share_pct, their percentage of all distinct profiles, to two places."""
    profiles = distinct_profiles(spark, folder)
    counts = profiles.agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(m) >= 1).alias(m) for m in PAYMENT_METHODS]
    )
    stacked = ", ".join(f"'{m.removesuffix('_payments')}', `{m}`" for m in PAYMENT_METHODS)
    return counts.selectExpr("_all", f"stack({len(PAYMENT_METHODS)}, {stacked}) AS (method, profiles)").select(
        "method",
        "profiles",
        F.round(F.try_divide(F.lit(100.0) * F.col("profiles"), F.col("_all").cast("double")), 2).alias("share_pct"),
    )


POPULATIONS = {"female": "female_items", "male": "male_items", "unisex": "unisex_items"}


def return_rate_by_population(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer population (female, male, unisex items > 0): profiles, items, returns and
    return_rate_pct = 100 x returns / items over distinct profiles with both counts set."""
    profiles = distinct_profiles(spark, folder).where(F.col("items").isNotNull() & F.col("returns").isNotNull())
    aggregates = []
    for name, column in POPULATIONS.items():
        member = F.col(column) > 0
        aggregates += [
            F.count_if(member).alias(f"{name}_profiles"),
            F.sum(F.when(member, F.col("items"))).alias(f"{name}_items"),
            F.sum(F.when(member, F.col("returns"))).alias(f"{name}_returns"),
        ]
    stacked = ", ".join(f"'{n}', {n}_profiles, {n}_items, {n}_returns" for n in POPULATIONS)
    rows = profiles.agg(*aggregates).selectExpr(
        f"stack({len(POPULATIONS)}, {stacked}) AS (population, profiles, items, returns)"
    )
    return rows.select(
        "population",
        "profiles",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
        F.round(F.try_divide(F.lit(100.0) * F.col("returns"), F.col("items").cast("double")), 2).alias(
            "return_rate_pct"
        ),
    )


DEVICE_CHANNELS = {"desktop": "desktop_orders", "android": "android_orders", "ios": "ios_orders"}


def campaign_audience_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """The Q4 audience per device channel: audience rows with any order on that channel (a
    customer can count in several) and their mean score."""
    scored = deduplicated(spark, folder).where(reports.male_buyer()).select(
        "customer_id",
        F.round(ratio("revenue", "items"), 2).alias("avg_cost_spent_by_customer"),
        *DEVICE_CHANNELS.values(),
    )
    path = fresh_path(spark, "campaign-devices")
    write_table(scored, path)
    audience = reports.top_campaign(read_table(spark, path))
    stacked = ", ".join(f"'{n}', {c}" for n, c in DEVICE_CHANNELS.items())
    per_channel = audience.selectExpr("avg_cost_spent_by_customer", f"stack({len(DEVICE_CHANNELS)}, {stacked}) AS (channel, orders)")
    return (
        per_channel.where(F.col("orders") > 0)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("audience_rows"),
            F.round(exact_mean("avg_cost_spent_by_customer"), 2).alias("mean_score"),
        )
    )


def customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each non-null customer id held by two or more distinct bronze rows: n_rows and the
    spread of revenue and orders between those rows, to judge which profile to trust."""
    distinct = deduplicated(spark, folder).where(F.col("customer_id").isNotNull())
    grouped = distinct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.min("orders").alias("min_orders"),
        F.max("orders").alias("max_orders"),
    )
    return grouped.where(F.col("n_rows") > 1)
