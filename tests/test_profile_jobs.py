"""Each profile-table job against its DuckDB statement, over every row of the small tables and
of the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest
from helpers import assert_same_rows, duck

from profilelake.plans import duckdb_sql as sql
from profilelake.plans import profile_jobs as jobs
from profilelake.plans import stage_jobs

CASES = [
    (jobs.row_count, sql.ROW_COUNT_SQL),
    (jobs.total_revenue, sql.TOTAL_REVENUE_SQL),
    (jobs.mean_revenue, sql.MEAN_REVENUE_SQL),
    (jobs.rows_per_card_flag, sql.ROWS_PER_CARD_FLAG_SQL),
    (jobs.distinct_customers, sql.DISTINCT_CUSTOMERS_SQL),
    (jobs.stored_profiles, sql.STORED_PROFILES_SQL),
    (jobs.bronze_projection, sql.BRONZE_PROJECTION_SQL),
    (jobs.pruned_profiles, sql.BRONZE_PROJECTION_SQL),
    (jobs.suffixed_profiles, sql.SUFFIXED_PROFILES_SQL),
    (jobs.spend_per_item, sql.SPEND_PER_ITEM_SQL),
    (jobs.card_payers, sql.CARD_PAYERS_SQL),
    (jobs.female_item_buyers, sql.FEMALE_ITEM_BUYERS_SQL),
    (jobs.last_after_first_rows, sql.LAST_AFTER_FIRST_SQL),
    (jobs.device_users, sql.DEVICE_USERS_SQL),
    (jobs.revenue_per_item, sql.REVENUE_PER_ITEM_SQL),
    (jobs.rounded_revenue, sql.ROUNDED_REVENUE_SQL),
    (jobs.revenue_text, sql.REVENUE_TEXT_SQL),
    (jobs.raw_missing_report, sql.RAW_MISSING_REPORT_SQL),
    (jobs.repeated_bronze_rows, sql.REPEATED_BRONZE_ROWS_SQL),
    (jobs.distinct_bronze_rows, sql.DISTINCT_BRONZE_ROWS_SQL),
    (jobs.bronze_duplicate_report, sql.BRONZE_DUPLICATE_REPORT_SQL),
    (jobs.violations_before_repair, sql.VIOLATIONS_BEFORE_REPAIR_SQL),
    (jobs.violations_after_repair, sql.VIOLATIONS_AFTER_REPAIR_SQL),
    (jobs.conflicting_customer_ids, sql.CONFLICTING_CUSTOMER_IDS_SQL),
    (jobs.cohort_features, sql.COHORT_FEATURES_SQL),
    (jobs.unit_fit, sql.UNIT_FIT_SQL),
    (jobs.unit_fit_quality, sql.UNIT_FIT_QUALITY_SQL),
    (jobs.unit_model_fit, sql.UNIT_FIT_SQL),
    (jobs.repaired_to_tens, sql.REPAIRED_TO_TENS_SQL),
    (jobs.repaired_to_days, sql.REPAIRED_TO_DAYS_SQL),
    (jobs.repaired_by_row, sql.REPAIRED_BY_ROW_SQL),
    (jobs.card_revenue_report, sql.CARD_REVENUE_REPORT_SQL),
    (jobs.card_revenue_sql, sql.CARD_REVENUE_TOTAL_SQL),
    (jobs.card_share_report, sql.CARD_SHARE_REPORT_SQL),
    (jobs.card_flag_groups, sql.CARD_FLAG_GROUPS_SQL),
    (jobs.device_revenue_report, sql.DEVICE_REVENUE_REPORT_SQL),
    (jobs.device_report_message, sql.DEVICE_REPORT_MESSAGE_SQL),
    (jobs.campaign_audience_size, sql.CAMPAIGN_AUDIENCE_SIZE_SQL),
    (jobs.campaign_audience_report, sql.CAMPAIGN_AUDIENCE_SQL),
    (jobs.campaign_ranking, sql.CAMPAIGN_RANKING_SQL),
    (jobs.campaign_preview, sql.CAMPAIGN_PREVIEW_SQL),
    (jobs.top_tenth_by_revenue, sql.TOP_TENTH_BY_REVENUE_SQL),
    (jobs.top_two_fifths_by_revenue, sql.TOP_TWO_FIFTHS_BY_REVENUE_SQL),
    (stage_jobs.silver_from_records, sql.REPAIRED_TO_TENS_SQL),
    (stage_jobs.silver_quality_log, sql.SILVER_QUALITY_LOG_SQL),
    (stage_jobs.gold_from_records, sql.GOLD_VALUES_SQL),
    (stage_jobs.card_share_text, sql.CARD_SHARE_TEXT_SQL),
    (jobs.payment_method_mix, sql.PAYMENT_METHOD_MIX_SQL),
    (jobs.return_rate_by_population, sql.RETURN_RATE_BY_POPULATION_SQL),
    (jobs.campaign_audience_by_device, sql.CAMPAIGN_AUDIENCE_BY_DEVICE_SQL),
    (jobs.customer_conflicts, sql.CUSTOMER_CONFLICTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_duckdb(spark, folder, job, statement):
    assert_same_rows(job(spark, folder), duck(folder), statement)


def test_projection_of_a_missing_column_fails(spark, small):
    from profilelake.operators.columns import conform

    with pytest.raises(ValueError, match="no_such_column"):
        conform(jobs.records(spark, small), ["customer_id", "no_such_column"])


def test_deduplication_is_idempotent(spark, small):
    once = jobs.distinct_bronze_rows(spark, small)
    assert once.dropDuplicates().count() == once.count()


def test_results_do_not_depend_on_partitioning(spark, small):
    from profilelake.plans import reports
    from profilelake.sources.tables import load

    results = []
    for partitions in (1, 7, 23):
        rows = jobs.deduplicated(spark, small).repartition(partitions)
        audience = reports.campaign_audience(rows).orderBy("rank").collect()
        results.append((reports.report_scalars(rows).first(), audience))
    assert results[0][1] and results[1:] == results[:-1]
    assert load(spark, small, "profile_records").count() == jobs.row_count(spark, small).first()[0]


def test_sketches_stay_in_their_bounds(spark, small):
    exact = jobs.distinct_customers(spark, small).first()[0]
    estimate = jobs.approx_customers(spark, small).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    values = sorted(r[0] for r in jobs.records(spark, small).select("revenue").collect() if r[0] is not None)
    m = len(values)
    for p, v in jobs.approx_revenue_quantiles(spark, small).collect():
        target = -(-int(round(p * 1000)) * m // 1000)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.001 * m + 1
    deciles = jobs.approx_campaign_deciles(spark, small).collect()
    assert [p for p, _ in deciles] == [round(0.1 * i, 1) for i in range(1, 10)]
    ranking = jobs.campaign_ranking(spark, small).collect()
    scores = sorted(r.avg_cost_spent_by_customer for r in ranking if r.avg_cost_spent_by_customer is not None)
    # So few scores fit the sketch as they are.
    assert [v for _, v in deciles] == [scores[-(-i * len(scores) // 10) - 1] for i in range(1, 10)]
