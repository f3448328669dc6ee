"""Jobs about customers: who they are now, how they changed, what they buy and whom to mail.

A profile export lists a customer again on every export date, some files arrive twice, and guests
share one placeholder id. These jobs turn those rows into one answer per customer. Each writes its
result to the folder `output`, replacing what was there, or to a fresh one under the checkpoint
folder, and returns it.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilelake.operators import calibration, quality
from profilelake.operators.clustering import cluster_points
from profilelake.operators.ranking import fifth_scores
from profilelake.plans import export_jobs, profile_jobs
from profilelake.schema import BRONZE_COLUMNS
from profilelake.session import fresh_path
from profilelake.sources.json_lines import parse_profiles
from profilelake.sources.tables import read_table, write_csv, write_table

GUEST_ID = "C000000000000"

# The ten product categories a profile counts items of.
CATEGORIES = [
    "wapp_items",
    "wftw_items",
    "mapp_items",
    "wacc_items",
    "macc_items",
    "mftw_items",
    "wspt_items",
    "mspt_items",
    "curvy_items",
    "sacc_items",
]

# A sketch has two to the power of this many registers.
SKETCH_BITS = 14

# What a customer's history compares; the two day counts grow by themselves.
HISTORY_COLUMNS = BRONZE_COLUMNS[3:]


def is_customer() -> Column:
    """Whether customer_id names one customer: it is set and is not the guest placeholder."""
    return F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_ID)


def _dated_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's exported profiles: customer_id, export_date and `profile`, a struct that
    sorts by export date, file, line and place in the line, and holds the other bronze columns."""
    parsed = parse_profiles(export_jobs.export_lines(spark, folder), keep=["source_file", "line_no", "element"])
    exported = F.to_date(F.regexp_extract("source_file", r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1))
    dated = parsed.where(is_customer()).withColumn("export_date", exported)
    position = ["export_date", "source_file", "line_no", "element"]
    return dated.select("customer_id", "export_date", F.struct(*position, *BRONZE_COLUMNS[1:]).alias("profile"))


def _stored(df: DataFrame, output: str | None, name: str) -> DataFrame:
    path = output or fresh_path(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path)


def current_customers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The customer table: each customer's profile from the latest export that lists them.

    The profile is taken whole; its nulls are not filled from older ones. Partial maxima fold a
    customer's profiles in each task before the shuffle.
    """
    latest = _dated_profiles(spark, folder).groupBy("customer_id").agg(F.max("profile").alias("profile"))
    columns = [F.col(f"profile.{c}") for c in ["export_date", *BRONZE_COLUMNS[1:]]]
    return _stored(latest.select("customer_id", *columns), output, "customers")


def summarise_exports(profiles: DataFrame, summaries: str) -> None:
    """Add a summary of the customers in `profiles` (customer_id, export_date) to the table `summaries`.

    It has one HyperLogLog sketch of 16 KB at most per export date. Later files of a date may be added
    on their own, and adding profiles twice changes no count.
    """
    sketches = profiles.groupBy("export_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    sketches.write.mode("append").parquet(summaries)


def customers_between(summaries: DataFrame) -> DataFrame:
    """For every two export dates, how many different customers the exports between them list.

    Both dates are included. The standard error is below 1%. Only summaries are read: each date gets the
    ones from it on, which are merged day after day.
    """
    daily = summaries.groupBy("export_date").agg(F.hll_union_agg("customers").alias("customers"))
    dates = sorted(row[0] for row in summaries.select("export_date").distinct().collect())
    known = F.lit(dates) if dates else F.array().cast("array<date>")
    earlier = F.filter(known, lambda date: date <= F.col("export_date"))
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(F.explode(earlier).alias("from_date"), F.col("export_date").alias("to_date"), "customers").select(
        "from_date", "to_date", F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("customers")
    )


def customers_by_export_range(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """How many different customers were seen in any range of export dates, from stored summaries."""
    path = summaries or fresh_path(spark, "export-summaries")
    summarise_exports(_dated_profiles(spark, folder).where("export_date IS NOT NULL"), path)
    return customers_between(read_table(spark, path))


def customer_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each customer's versions: the values that held from `valid_from` until before `valid_to`
    (null for the current version).

    One profile counts per customer and export date, so a customer's window holds no more rows
    than there are export dates.
    """
    daily = _dated_profiles(spark, folder).groupBy("customer_id", "export_date").agg(F.max("profile").alias("profile"))
    rows = daily.select("customer_id", F.col("export_date").alias("valid_from"), *[f"profile.{c}" for c in HISTORY_COLUMNS])
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    same = F.row_number().over(by_date) > 1
    for column in HISTORY_COLUMNS:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(by_date))
    versions = rows.withColumn("_same", same).where(~F.col("_same"))
    return _stored(
        versions.select("customer_id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), *HISTORY_COLUMNS),
        output,
        "customer-history",
    )


def _repaired_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with the last-order age in days, by the factor fitted over these customers."""
    customers = current_customers(spark, folder)
    cohort = calibration.single_order_cohort(customers)
    fit = calibration.fit_line(cohort, "days_since_first_order", "days_since_last_order")
    factor = fit.select(calibration.unit_factor(F.col("slope"))).first()[0]
    return calibration.repair_unit(customers, "days_since_last_order", factor)


def customer_value_scores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current customers scored 1 to 5 on how recently, how often and for how much they bought.

    The last-order age is repaired first. A score says in which fifth the share of customers with a
    worse value falls; equal values share a score.
    """
    measures = _repaired_customers(spark, folder).select("customer_id", "days_since_last_order", "orders", "revenue")
    scores = fifth_scores(
        measures,
        {
            "recency_score": -F.col("days_since_last_order"),
            "frequency_score": F.col("orders"),
            "revenue_score": F.col("revenue"),
        },
    )
    return _stored(scores, output, "customer-scores")


def win_back_list(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Customers whose last order is longer ago than their usual gap between orders, as headed CSV.

    The usual gap is the mean number of days between two orders. Customers with a single order, or
    whose orders all fell on one day, have none and are left out.
    """
    first, last = F.col("days_since_first_order"), F.col("days_since_last_order")
    late = (
        _repaired_customers(spark, folder)
        .where((F.col("orders") >= 2) & (first > last))
        .select("customer_id", last, ((first - last) / (F.col("orders") - 1)).alias("usual_gap"), "revenue")
        .where(last > F.col("usual_gap"))
    )
    listed = _stored(late, None, "win-back-list")
    write_csv(listed, output or fresh_path(spark, "win-back-csv"))
    return listed


def mailing_list(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The campaign audience to mail, as headed CSV: each customer once, with their best score.

    A customer is mailed if some profile says they subscribe to the newsletter and none says they
    do not. Nobody takes the place of a customer left out.
    """
    audience = profile_jobs.campaign_audience(spark, folder).where(is_customer())
    best = audience.groupBy("customer_id").agg(F.max("avg_cost_spent_by_customer").alias("avg_cost_spent_by_customer"))
    answer = F.lower(F.trim("is_newsletter_subscriber"))
    subscribers = (
        profile_jobs.records(spark, folder)
        .where(is_customer())
        .groupBy("customer_id")
        .agg(F.count_if(answer.isin("y", "yes")).alias("yes"), F.count_if(answer.isin("n", "no")).alias("no"))
        .where("yes > 0 AND no = 0")
    )
    mailed = _stored(best.join(subscribers, "customer_id", "left_semi"), None, "mailing-list")
    write_csv(mailed, output or fresh_path(spark, "mailing-list-csv"))
    return mailed


def unified_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer once, however their id is spelt: customer_id, spellings and profiles.

    Ids are the same but for spaces around them and the case of a to z. `spellings` lists the stored
    forms in byte order, and `profiles` counts the raw profiles under any of them. Profiles are counted per
    spelling first, so that a frequent id reaches its task as one row per spelling.
    """
    plain = F.translate(F.trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase)
    counted = profile_jobs.records(spark, folder).groupBy("customer_id").agg(F.count("*").alias("profiles"))
    spelt = counted.select(plain.alias("customer_id"), F.col("customer_id").alias("spelling"), "profiles")
    return (
        spelt.where(is_customer())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("spelling")).alias("spellings"), F.sum("profiles").alias("profiles"))
    )


def _total(*columns: str) -> Column:
    """Sum of counts, null if one is null; as decimals, which such a sum cannot overflow."""
    total = F.col(columns[0]).cast("decimal(20,0)")
    for column in columns[1:]:
        total = total + F.col(column).cast("decimal(20,0)")
    return total


def profile_rules() -> dict[str, Column]:
    """What makes a profile contradict itself, by rule. A rule that reads a null is not broken,
    but for negative_days, where either day count can break it."""
    devices = ["msite_orders", "desktop_orders", "android_orders", "ios_orders", "other_device_orders"]
    collections = ["work_orders", "home_orders", "parcelpoint_orders", "other_collection_orders"]
    return {
        "card_flag": ~F.col("cc_payments").isin(0, 1),
        "negative_days": (F.col("days_since_first_order") < 0) | (F.col("days_since_last_order") < 0),
        "item_total": _total("female_items", "male_items", "unisex_items") != F.col("items"),
        "device_total": _total(*devices) != F.col("orders"),
        "collection_total": _total(*collections) != F.col("orders"),
        "revenue_without_items": (F.col("items") == 0) & F.col("revenue").isNotNull() & (F.col("revenue") != 0),
    }


def quarantined_profiles(
    spark: SparkSession, folder: str, quarantine: str | None = None, clean: str | None = None
) -> DataFrame:
    """Set profiles that contradict themselves aside, with the rules they break.

    The bad rows, with all their columns and broken_rules, replace the table at `quarantine`; the
    others replace the table at `clean`. Returns customer_id and broken_rules of the bad rows.
    """
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in profile_rules().items()])
    checked = profile_jobs.records(spark, folder).withColumn("broken_rules", F.array_compact(names))
    write_table(checked.where(F.size("broken_rules") == 0).drop("broken_rules"), clean or fresh_path(spark, "clean-profiles"))
    bad = _stored(checked.where(F.size("broken_rules") > 0), quarantine, "bad-profiles")
    return bad.select("customer_id", "broken_rules")


def taste_segments(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct profiles in six segments by the shares of the product categories in their items."""
    profiles = quality.deduplicate(profile_jobs.records(spark, folder)).where("items > 0").dropna(subset=CATEGORIES)
    shares = profiles.select("customer_id", *[(F.col(c) / F.col("items")).alias(c) for c in CATEGORIES])
    stored = _stored(shares, None, "category-shares")
    return _stored(cluster_points(stored, CATEGORIES, 6, "segment"), output, "taste-segments")


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of product categories, how many customers bought each and both, and the lift: how
    much more often both are bought than if the two had nothing to do with each other.

    A customer's categories are one bit mask, so after one grouping by customer at most 1,024
    masks remain to count pairs from.
    """
    names = sorted(CATEGORIES)
    bits = {name: 1 << i for i, name in enumerate(names)}
    bought = F.lit(0)
    for name, bit in bits.items():
        bought = bought + F.when(F.col(name) > 0, bit).otherwise(0)
    customers = profile_jobs.records(spark, folder).where(is_customer())
    masks = customers.groupBy("customer_id").agg(F.bit_or(bought).alias("mask"))
    counts = masks.groupBy("mask").agg(F.count(F.lit(1)).alias("customers"))

    def buyers(mask: int) -> Column:
        held = F.col("mask").bitwiseAND(F.lit(mask)) == mask
        return F.coalesce(F.sum(F.when(held, F.col("customers"))), F.lit(0))

    pairs = [
        F.struct(
            F.lit(a).alias("category_a"),
            F.lit(b).alias("category_b"),
            buyers(bits[a]).alias("buyers_a"),
            buyers(bits[b]).alias("buyers_b"),
            buyers(bits[a] | bits[b]).alias("buyers_both"),
        )
        for a, b in combinations(names, 2)
    ]
    rows = counts.agg(buyers(0).alias("n"), F.array(*pairs).alias("pairs")).select("n", F.inline("pairs"))
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b")
    lift = F.try_divide(F.col("buyers_both").cast("double") * F.col("n"), expected)
    return rows.select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))
