"""Reports, quality checks and the repair on a few hand-checkable rows."""

from fractions import Fraction

import pytest

from profilelake.operators import calibration, quality
from profilelake.plans import reports
from profilelake.schema import BRONZE_SCHEMA

# Made up for the test: bronze rows with ties, nulls, a zero divisor and rounding halves.
EDGE_ROWS = [
    ("e1", 15, 360, 1, 1, 1, 1, 0, 1, 0, 0, 100.25),
    ("e2", 44, 1056, 1, 2, 0, 1, 1, 0, 1, 0, 200.00),
    ("e3", 100, 2400, 1, 2, 1, 0, 2, 0, 0, 1, 200.00),
    ("e3", 100, 2400, 1, 2, 1, 0, 2, 0, 0, 1, 200.00),
    ("e3", 100, 2400, 1, 2, 1, 0, 2, 0, 0, 1, 200.00),
    ("e4", 365, 96, 2, 2, 1, 1, 1, 0, 0, 0, 2.01),
    ("e5", 400, 600, 2, 0, 0, 0, 1, 1, 0, 0, 50.00),
    ("e6", 30, None, 1, 4, None, 2, 2, None, 0, 1, None),
    ("e7", 90, 240, 4, 4, 2, 3, 1, None, 0, 0, 1000.00),
    ("e8", 60, 120, 2, 2, 1, 0, 0, 1, 0, 0, 1234266.24),
    ("e8", 60, 120, 2, 2, 0, 0, 0, 1, 0, 0, 10.00),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(EDGE_ROWS, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def distinct(bronze):
    return quality.deduplicate(bronze)


def test_quality_figures(bronze, distinct):
    assert tuple(quality.duplicate_report(bronze).first()) == (1, 11, 9)
    assert quality.missing_report(bronze).first()["rows_with_missing"] == 2
    assert quality.count_violations(distinct).first()["violations"] == 7


def test_fit_and_repair(distinct):
    cohort = calibration.single_order_cohort(distinct)
    slope, intercept, n = calibration.fit_line(cohort, "days_since_first_order", "days_since_last_order").first()
    assert (round(slope, 9), n) == (24.0, 3)
    repaired = calibration.repair_unit(distinct, "days_since_last_order", 24.0)
    values = {(r.customer_id, r.revenue): r.days_since_last_order for r in repaired.collect()}
    assert values == {
        ("e1", 100.25): 20.0,
        ("e2", 200.0): 40.0,
        ("e3", 200.0): 100.0,
        ("e4", 2.01): 0.0,
        ("e5", 50.0): 30.0,
        ("e6", None): None,
        ("e7", 1000.0): 10.0,
        ("e8", 1234266.24): 10.0,
        ("e8", 10.0): 10.0,
    }
    assert quality.count_violations(repaired).first()["violations"] == 1


def test_one_number_reports(distinct):
    assert reports.card_revenue(distinct).first()[0] == "1,234,569.00"
    assert reports.card_share(distinct).first()[0] == 40.0
    assert reports.device_avg_revenue(distinct).first()[0] == 205804.42
    scalars = reports.report_scalars(distinct).first()
    assert (scalars.creditcard_revenue, scalars.card_share_pct, scalars.avg_revenue_from_ios_android_pc) == (
        1234569.0,
        40.0,
        205804.42,
    )


def test_campaign_ranking_and_cut(distinct):
    scores = reports.campaign_scores(distinct)
    ranked = sorted(
        (r["rank"], r.customer_id, r.avg_cost_spent_by_customer)
        for r in reports.campaign_audience(distinct, fraction=Fraction(1, 1)).collect()
    )
    assert ranked == [
        (1, "e7", 250.0),
        (2, "e2", 100.0),
        (3, "e3", 100.0),
        (4, "e4", 1.01),
        (5, "e5", None),
        (6, "e6", None),
    ]
    assert reports.campaign_audience(distinct).count() == 0
    cut = reports.campaign_audience(distinct, fraction=Fraction(2, 5)).collect()
    assert sorted(r.customer_id for r in cut) == ["e2", "e7"]
    assert scores.count() == 6


def test_messages_and_nulls(spark, distinct):
    assert reports.device_message(reports.device_avg_revenue(distinct)).first()[0] == (
        "Q3: Average revenue from customers who used iOS|Android|DesktopPC is 205804.42"
    )
    empty = distinct.limit(0)
    assert reports.card_share(empty).first()[0] is None
    assert reports.card_revenue(empty).first()[0] is None
    assert reports.device_message(reports.device_avg_revenue(empty)).first()[0] is None
    assert reports.card_share_sentence(reports.card_share(distinct)).first()[0] == (
        "Q2: Percentage of customers who have purchased female items have paid by credit card=40.00%"
    )


@pytest.mark.parametrize(
    "points,slope",
    [
        ([(15, 360), (44, 1056), (100, 2400), (365, 8760)], 24.0),
        ([(1, 31), (2, 52), (3, 82), (4, 101)], 24.0),
        ([(1, 24), (2, 48), (None, 5)], 24.0),
        ([(1, 24), (2, 48), (3, None)], 24.0),
        ([], None),
        ([(1, 24)], None),
        ([(1, 24), (1, 48)], None),
        ([(1, 24), (2, 24)], 0.0),
    ],
)
def test_degenerate_fits(spark, points, slope):
    df = spark.createDataFrame(points, "x bigint, y bigint")
    fitted = calibration.fit_line(df, "x", "y").select(calibration.unit_factor("slope")).first()[0]
    assert fitted == slope
    model = calibration.fit_model(df, "x", "y").first()
    if slope is None:
        assert model.slope is None and model.intercept is None
    else:
        assert model.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
    repaired = calibration.repair_unit(df, "y", fitted).collect()
    if not fitted:
        assert [r.y for r in repaired] == [None if y is None else float(y) for _, y in points]


def test_folding_copies_keeps_every_distinct_row(spark, bronze):
    from helpers import multiset

    many = bronze.unionByName(bronze).unionByName(bronze).repartition(3)
    folded = quality.fold_copies_in_batches(many)
    assert folded.schema == bronze.schema
    assert multiset(folded.dropDuplicates().collect()) == multiset(quality.deduplicate(bronze).collect())
    assert folded.count() <= many.count()


def test_folding_shrinks_a_hot_group_of_copies(spark, bronze):
    # A third of all rows are copies of one row.
    hot = spark.createDataFrame([EDGE_ROWS[0]] * 30_000, BRONZE_SCHEMA)
    others = spark.createDataFrame(EDGE_ROWS[1:] * 6_000, BRONZE_SCHEMA)
    rows = hot.unionByName(others).repartition(4)
    folded = quality.fold_copies_in_batches(rows)
    hot_left = folded.where(folded.customer_id == "e1").count()
    batch = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert hot_left <= 4 * (-(-rows.count() // (4 * batch)) + 1)
    assert folded.dropDuplicates().count() == quality.deduplicate(bronze).count()
