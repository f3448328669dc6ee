"""The four gold business reports over silver profile rows.

Each report is a function of a silver DataFrame; `report_scalars` answers the three one-number
reports in a single aggregation pass.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelake.functions import any_positive, exact_mean, exact_sum, message, money_text, ratio
from profilelake.operators.ranking import fraction_size, score_profile, top_rows


def card_payer() -> Column:
    """Paid by card: the flag is exactly 1 (counts of 2 or more do not qualify)."""
    return F.col("cc_payments") == 1


def female_buyer() -> Column:
    return F.col("female_items") > 0


def male_buyer() -> Column:
    return F.col("male_items") > 0


def device_user() -> Column:
    """Any desktop, Android or iOS order; a null beside a positive count still passes."""
    return any_positive("desktop_orders", "android_orders", "ios_orders")


CAMPAIGN_FRACTION = Fraction(1, 10)

Q2_SENTENCE = "Q2: Percentage of customers who have purchased female items have paid by credit card=%s%%"
Q3_SENTENCE = "Q3: Average revenue from customers who used iOS|Android|DesktopPC is %s"


def _card_total(total: Column) -> Column:
    return F.round(total, 0)


def card_revenue_total(silver: DataFrame) -> DataFrame:
    """One row: creditcard_revenue, the exact revenue total of rows paid by card (flag exactly
    1), rounded to a whole unit; null when no such row has a revenue."""
    return silver.where(card_payer()).agg(_card_total(exact_sum("revenue")).alias("creditcard_revenue"))


def card_revenue(silver: DataFrame) -> DataFrame:
    """Q1. One row: creditcard_revenue_formatted, the card revenue as text, e.g. 1,234,569.00."""
    return silver.where(card_payer()).agg(money_text(_card_total(exact_sum("revenue"))).alias("creditcard_revenue_formatted"))


def _share(hits: Column, population: Column) -> Column:
    return F.round(F.try_divide(F.lit(100.0) * hits, population.cast("double")), 2)


def card_share(silver: DataFrame) -> DataFrame:
    """Q2. One row: card_share_pct, the percentage of female-item buyers who paid by card
    (flag exactly 1) among all of them; null when there are none."""
    return silver.where(female_buyer()).agg(
        _share(F.count_if(card_payer()), F.count(F.lit(1))).alias("card_share_pct")
    )


def card_share_sentence(share: DataFrame) -> DataFrame:
    """The published Q2 sentence for the share; a null share gives no line."""
    return share.select(message(Q2_SENTENCE, "card_share_pct").alias("value"))


def flag_groups(silver: DataFrame) -> DataFrame:
    """Rows per card-flag value among female-item buyers, null as its own group."""
    return silver.where(female_buyer()).groupBy("cc_payments").agg(F.count(F.lit(1)).alias("n_rows"))


def _mean_revenue(mean: Column) -> Column:
    return F.round(mean, 2)


def device_avg_revenue(silver: DataFrame) -> DataFrame:
    """Q3. One row: the mean revenue, to two decimals, of customers with any desktop, Android
    or iOS order; each row counts once with all its revenue."""
    return silver.where(device_user()).agg(
        _mean_revenue(exact_mean("revenue")).alias("avg_revenue_from_ios_android_pc")
    )


def device_message(mean: DataFrame) -> DataFrame:
    """The published Q3 sentence: the mean with two decimals."""
    return mean.select(message(Q3_SENTENCE, "avg_revenue_from_ios_android_pc").alias("message"))


def campaign_scores(silver: DataFrame) -> DataFrame:
    """Male-item buyers with their score: revenue per item rounded to two places, null when
    items is 0 or null or revenue is null."""
    return silver.where(male_buyer()).select(
        "customer_id", F.round(ratio("revenue", "items"), 2).alias("avg_cost_spent_by_customer")
    )


def campaign_order() -> list[Column]:
    """Score descending with nulls last, then customer_id ascending (byte order), nulls last."""
    return [F.col("avg_cost_spent_by_customer").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def audience_size(silver: DataFrame, fraction: Fraction = CAMPAIGN_FRACTION) -> DataFrame:
    """One row: eligible, the male-item buyers (null scores included), and audience, the share
    of them the campaign takes, floor(eligible x fraction)."""
    counted = silver.where(male_buyer()).agg(F.count(F.lit(1)).alias("eligible"))
    return counted.select(
        "eligible",
        F.expr(f"eligible * {fraction.numerator} div {fraction.denominator}").alias("audience"),
    )


def campaign_audience(silver: DataFrame, fraction: Fraction = CAMPAIGN_FRACTION) -> DataFrame:
    """Q4. The best floor(n x fraction) male-item buyers by score, ties broken by customer_id:
    rank, customer_id, avg_cost_spent_by_customer."""
    return top_campaign(campaign_scores(silver), fraction)


def top_campaign(scores: DataFrame, fraction: Fraction = CAMPAIGN_FRACTION) -> DataFrame:
    """The campaign cut of `campaign_scores` rows; see `campaign_audience`."""
    profile = score_profile(scores, "avg_cost_spent_by_customer")
    k = fraction_size(profile["rows"], fraction)
    return top_rows(
        scores,
        "avg_cost_spent_by_customer",
        "customer_id",
        k,
        scored_rows=profile["scored"],
        quantiles=profile["quantiles"],
    )


def report_scalars(silver: DataFrame) -> DataFrame:
    """One row with every one-number report, from one scan: creditcard_revenue,
    creditcard_revenue_formatted, card_share_pct and avg_revenue_from_ios_android_pc."""
    revenue = F.col("revenue")
    total = _card_total(exact_sum(F.when(card_payer(), revenue)))
    return silver.agg(
        total.alias("creditcard_revenue"),
        money_text(total).alias("creditcard_revenue_formatted"),
        _share(F.count_if(female_buyer() & card_payer()), F.count_if(female_buyer())).alias("card_share_pct"),
        _mean_revenue(exact_mean(F.when(device_user(), revenue))).alias("avg_revenue_from_ios_android_pc"),
    )
