"""Reports publish what they return, replace it on the next run, and sums lose no digit."""

import math
import os

import pytest
from helpers import multiset

from profilelake.functions import exact_mean, exact_sum
from profilelake.operators.ranking import rank_rows
from profilelake.plans import export_jobs, profile_jobs, reports
from profilelake.session import discard, fresh_path
from profilelake.sources.tables import read_csv, read_table, read_text, write_table
from profilelake.streaming import jobs as streams


@pytest.mark.parametrize(
    "report",
    [profile_jobs.card_revenue_report, profile_jobs.device_revenue_report, profile_jobs.campaign_audience_report],
)
def test_csv_reports_hold_what_they_return(spark, small, tmp_path, report):
    output = str(tmp_path / "report")
    for _ in range(2):
        returned = report(spark, small, output)
        assert multiset(read_csv(spark, output, returned.schema).collect()) == multiset(returned.collect())
        assert returned.count() > 0


def test_share_report_is_one_sentence(spark, small, tmp_path):
    output = str(tmp_path / "share")
    for _ in range(2):
        share = profile_jobs.card_share_report(spark, small, output).first()[0]
        assert [r.value for r in read_text(spark, output).collect()] == [reports.Q2_SENTENCE % f"{share:.2f}"]


def test_corrupt_lines_replace_the_quarantine(spark, small, tmp_path):
    output = str(tmp_path / "quarantine")
    for _ in range(2):
        returned = export_jobs.corrupt_export_lines(spark, small, output).collect()
        assert returned and multiset(read_table(spark, output).collect()) == multiset(returned)


@pytest.mark.parametrize(
    "values, total",
    [
        ([0.12345678901234, 0.1, None], 0.22345678901234),
        ([0.1] * 10, 1.0),
        ([1e30, 1.0], 1e30),
        ([1e-30, 1e-30], 2e-30),
        ([9e19, 9e19], 1.8e20),
        ([None], None),
        ([], None),
    ],
)
def test_sums_keep_every_digit(spark, values, total):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(exact_sum("v")).first()[0] == total


def test_sum_with_nan_is_nan(spark):
    df = spark.createDataFrame([(1.0,), (math.nan,)], "v double")
    assert math.isnan(df.agg(exact_sum("v")).first()[0])


def test_mean_to_the_last_digit(spark):
    df = spark.createDataFrame([(123.45,), (67.89,), (11.11,), (None,)], "v double")
    assert df.agg(exact_mean("v")).first()[0] == 202.45 / 3


def test_ranks_are_complete_with_a_third_of_the_rows_tied(spark):
    rows = [(5.0, "C1") if i % 3 == 0 else (float(i), f"C{i}") for i in range(3000)]
    path = fresh_path(spark, "scores")
    write_table(spark.createDataFrame(rows, "avg_cost_spent_by_customer double, customer_id string"), path)
    ranked = rank_rows(read_table(spark, path), reports.campaign_order()).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 3001))
    assert [(r[1], r[2]) for r in ranked] == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_only_own_folders_are_removed(spark, tmp_path):
    path = fresh_path(spark, "mine")
    write_table(spark.range(3), path)
    discard(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
    with pytest.raises(ValueError):
        discard(spark, str(tmp_path))
    assert tmp_path.exists()


def test_streams_over_a_table_without_files(spark, tmp_path):
    (tmp_path / "profile_lines.parquet").mkdir()
    assert streams.stream_bronze_from_lines(spark, str(tmp_path)).collect() == []
    assert streams.stream_distinct_profiles(spark, str(tmp_path)).collect() == []
    assert [tuple(r) for r in streams.stream_card_revenue(spark, str(tmp_path)).collect()] == [(None,)]
    assert streams.stream_missing_report(spark, str(tmp_path)).first()["n_rows"] == 0
