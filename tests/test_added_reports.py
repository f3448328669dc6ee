"""The payment, return, device and conflict reports over hand-worked profiles made up here."""

import pytest
from helpers import multiset

from profilelake.operators.sketches import approx_quantiles
from profilelake.plans import profile_jobs as jobs
from profilelake.schema import PROFILE_COLUMNS, PROFILE_SCHEMA
from profilelake.sources.tables import write_table


@pytest.fixture(scope="module")
def profiles(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("profiles"))
    rows = [
        {"customer_id": "A", "cc_payments": 1, "items": 4, "returns": 1, "female_items": 4, "orders": 1, "revenue": 10.0},
        {"customer_id": "A", "cc_payments": 1, "items": 4, "returns": 1, "female_items": 4, "orders": 1, "revenue": 10.0},
        {"customer_id": "A", "cc_payments": 2, "items": 4, "returns": 0, "female_items": 1, "male_items": 3, "orders": 2},
        {"customer_id": "B", "paypal_payments": 1, "items": 3, "returns": 3, "unisex_items": 3, "revenue": 5.0},
    ]
    # Ten more buyers make the campaign's tenth one row, the best score.
    rows += [
        {"customer_id": f"M{i}", "items": 1, "male_items": 1, "revenue": float(i), "ios_orders": 1, "desktop_orders": i % 2}
        for i in range(10)
    ]
    table = spark.createDataFrame([tuple(row.get(c) for c in PROFILE_COLUMNS) for row in rows], PROFILE_SCHEMA)
    write_table(table, f"{folder}/profile_records.parquet")
    return folder


def test_payment_method_mix(spark, profiles):
    assert multiset(jobs.payment_method_mix(spark, profiles).collect()) == multiset(
        [("cc", 2, 15.38), ("paypal", 1, 7.69), ("afterpay", 0, 0.0), ("apple", 0, 0.0)]
    )


def test_return_rate_by_population(spark, profiles):
    assert multiset(jobs.return_rate_by_population(spark, profiles).collect()) == multiset(
        [("female", 2, 8, 1, 12.5), ("male", 1, 4, 0, 0.0), ("unisex", 1, 3, 3, 100.0)]
    )


def test_campaign_audience_by_device(spark, profiles):
    assert multiset(jobs.campaign_audience_by_device(spark, profiles).collect()) == multiset(
        [("desktop", 1, 9.0), ("ios", 1, 9.0)]
    )


def test_customer_conflicts(spark, profiles):
    assert multiset(jobs.customer_conflicts(spark, profiles).collect()) == multiset([("A", 2, 10.0, 10.0, 1, 2)])


def test_quantiles_of_many_values_stay_close(spark):
    n = 400_000
    found = approx_quantiles(spark.range(0, n, 1, 300).selectExpr("id * 7919 % 400000 AS v"), "v", [0.1, 0.5, 0.99], "q")
    for p, value in found.collect():
        assert abs(value - p * n) <= 0.001 * n
    assert approx_quantiles(spark.range(0), "id", [0.5], "q").collect() == []
