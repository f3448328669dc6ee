"""The physical plans: filters and column pruning reach the Parquet scan, report plans run in
the JVM only, and the campaign ranking never ends in one task."""

from profilelake.plans import profile_jobs, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, small):
    plan = _plan(profile_jobs.card_payers(spark, small))
    assert "PushedFilters: [IsNotNull(cc_payments), EqualTo(cc_payments,1)]" in plan
    plan = _plan(profile_jobs.device_users(spark, small))
    assert "Or(" in plan and "PushedFilters" in plan


def test_only_needed_columns_are_read(spark, small):
    plan = _plan(profile_jobs.total_revenue(spark, small))
    assert "ReadSchema: struct<revenue:double>" in plan
    plan = _plan(profile_jobs.revenue_per_item(spark, small))
    assert "ReadSchema: struct<customer_id:string,items:bigint,revenue:double>" in plan


def test_reports_need_no_python_workers(spark, small):
    rows = profile_jobs.deduplicated(spark, small)
    for df in [reports.report_scalars(rows), reports.campaign_scores(rows), profile_jobs.unit_fit(spark, small)]:
        df.collect()
        plan = _plan(df)
        assert "isFinalPlan=true" in plan
        assert "Python" not in plan and "ArrowEvalPython" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_deduplication_combines_before_the_shuffle(spark, small):
    plan = _plan(profile_jobs.distinct_bronze_rows(spark, small))
    assert plan.count("HashAggregate") >= 2


def test_campaign_ranking_is_range_partitioned(spark, small):
    scores = reports.campaign_scores(profile_jobs.deduplicated(spark, small))
    from profilelake.operators.ranking import rank_rows

    ranked = rank_rows(scores, reports.campaign_order())
    plan = _plan(ranked)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
