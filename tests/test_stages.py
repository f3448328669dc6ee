"""Stages run alone and chained, twice in one session, from tables the test writes."""

import pytest
from helpers import multiset
from zip_writer import zip_bytes

from profilelake.plans import export_jobs, profile_jobs, stages
from profilelake.schema import BRONZE_COLUMNS, DROP_SCHEMA
from profilelake.sources.json_lines import parse_profiles
from profilelake.sources.tables import read_table, read_text


def _values(df):
    return multiset(df.collect())


def test_pipeline_from_lines_twice_gives_the_same_tables(spark, small, tmp_path):
    lines = export_jobs.export_lines(spark, small)
    first = stages.run_pipeline_from_lines(spark, lines, str(tmp_path / "lake"), str(tmp_path / "out"))
    first_values = _values(first)
    lake = stages.Lake(str(tmp_path / "lake"))
    bronze = multiset(read_table(spark, lake.bronze).collect())
    silver = multiset(read_table(spark, lake.silver).collect())
    second = stages.run_pipeline_from_lines(spark, lines, str(tmp_path / "lake"), str(tmp_path / "out"))
    assert _values(second) == first_values
    assert multiset(read_table(spark, lake.bronze).collect()) == bronze
    assert multiset(read_table(spark, lake.silver).collect()) == silver
    assert bronze == multiset(parse_profiles(lines).select(*BRONZE_COLUMNS).collect())
    quarantine = read_table(spark, lake.quarantine)
    assert quarantine.columns == ["source_file", "line_no", "line"]
    from profilelake.sources.json_lines import corrupt_lines

    assert multiset(quarantine.collect()) == multiset(corrupt_lines(lines).collect())
    assert quarantine.count() > 0


def test_each_stage_runs_alone_from_the_previous_table(spark, small, tmp_path):
    lake = stages.Lake(str(tmp_path / "lake"))
    raw = stages.write_bronze(spark, profile_jobs.records(spark, small), lake)
    assert raw["n_rows"] == profile_jobs.records(spark, small).count()
    log = stages.run_silver(spark, lake.root)
    assert log["silver_rows"] == read_table(spark, lake.silver).count()
    assert log["raw_rows"] == raw["n_rows"]
    assert read_table(spark, lake.silver_log).count() == 1
    values = stages.run_gold(spark, lake.root, str(tmp_path / "out"))
    again = stages.run_gold(spark, lake.root, str(tmp_path / "out"))
    assert _values(values) == _values(again)
    expected = multiset(profile_jobs.repaired_to_tens(spark, small).collect())
    assert multiset(read_table(spark, lake.silver).collect()) == expected


def test_published_report_folders(spark, small, tmp_path):
    lake = stages.Lake(str(tmp_path / "lake"))
    stages.write_bronze(spark, profile_jobs.records(spark, small), lake)
    stages.run_silver(spark, lake.root)
    out = stages.Reports(str(tmp_path / "out"))
    values = {(r.report, r["rank"]): r for r in stages.run_gold(spark, lake.root, out.root).collect()}
    q1 = spark.read.option("header", True).csv(out.q1).collect()
    assert q1[0].creditcard_revenue_formatted == profile_jobs.card_revenue_report(spark, small).first()[0]
    q2 = [r.value for r in read_text(spark, out.q2).collect()]
    share = values[("q2", 1)].value
    assert q2 == [f"Q2: Percentage of customers who have purchased female items have paid by credit card={share:.2f}%"]
    q3 = spark.read.option("header", True).option("inferSchema", True).csv(out.q3).first()
    assert q3.avg_revenue_from_ios_android_pc == values[("q3", 1)].value
    q4 = spark.read.option("header", True).option("inferSchema", True).csv(out.q4).collect()
    campaign = sorted((k[1], v.customer_id, v.value) for k, v in values.items() if k[0] == "q4")
    assert [(r.customer_id, r.avg_cost_spent_by_customer) for r in q4] == [(c, v) for _, c, v in campaign]


def test_bronze_from_archives(spark, tmp_path):
    import datetime

    # Made up for the test: one plain archive of two profiles and one manifest.
    member = b'{"customer_id": "Z1", "orders": 1, "revenue": 5.5}\n[{"customer_id": "Z2"}]\n{"cut": \n'
    when = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    listing = spark.createDataFrame(
        [
            ("file:/l/a.zip", when, 0, bytearray(zip_bytes([("customers.json", member)]))),
            ("file:/l/manifest.txt", when, 0, bytearray(b"a.zip\n")),
        ],
        DROP_SCHEMA,
    )
    report = stages.run_bronze(spark, listing, str(tmp_path / "lake"))
    bronze = read_table(spark, stages.Lake(str(tmp_path / "lake")).bronze)
    assert bronze.columns == BRONZE_COLUMNS
    ids = sorted((r.customer_id or "") for r in bronze.collect())
    assert ids == ["", "Z1", "Z2"]
    assert report["n_rows"] == 3 and report["customer_id_missing"] == 1


def test_silver_without_a_fit_leaves_values(spark, tmp_path):
    from profilelake.schema import BRONZE_SCHEMA

    lake = stages.Lake(str(tmp_path / "lake"))
    # Made up for the test: no single-order customer, so no factor can be fitted.
    rows = [("A", 10, 240, 2, 1, 1, 1, 0, 1, 0, 0, 1.0), ("B", 20, 480, 3, 1, 0, 1, 0, 0, 0, 1, 2.0)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(lake.bronze)
    log = stages.run_silver(spark, lake.root, raw_report={"n_rows": 2, "rows_with_missing": 0})
    assert log["slope"] is None and log["repaired"] is False
    silver = sorted(r.days_since_last_order for r in read_table(spark, lake.silver).collect())
    assert silver == [240.0, 480.0]


@pytest.mark.parametrize("runs", [2])
def test_sql_over_view_leaves_no_view(spark, small, runs):
    results = [profile_jobs.card_revenue_sql(spark, small).first()[0] for _ in range(runs)]
    assert len(set(results)) == 1
    assert spark.catalog.listTables() == []


def test_pipeline_on_empty_input(spark, tmp_path):
    from profilelake.schema import LINE_SCHEMA

    lines = spark.createDataFrame([], LINE_SCHEMA)
    values = stages.run_pipeline_from_lines(spark, lines, str(tmp_path / "lake"), str(tmp_path / "out"))
    rows = {(r.report, r["rank"]): r.value for r in values.collect()}
    assert rows == {("q1", 1): None, ("q2", 1): None, ("q3", 1): None}
    out = stages.Reports(str(tmp_path / "out"))
    assert read_text(spark, out.q2).count() == 0
    log = read_table(spark, stages.Lake(str(tmp_path / "lake")).silver_log).first()
    assert (log.raw_rows, log.silver_rows, log.slope, log.repaired) == (0, 0, None, False)
