"""Customer jobs against DuckDB, plain Python and hand-worked export lines."""

import datetime
import json
import os
from collections import defaultdict

import pytest
from helpers import duck, multiset

from profilelake.operators.clustering import cluster_points
from profilelake.plans import customer_jobs as jobs
from profilelake.plans import duckdb_sql as sql
from profilelake.plans import export_jobs
from profilelake.schema import PROFILE_SCHEMA
from profilelake.sources.tables import read_csv, read_table, write_table

MAY_1, MAY_2, MAY_3, MAY_4 = (datetime.date(2026, 5, day) for day in range(1, 5))


def _lists_as_tuples(rows):
    return multiset([tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.mailing_list, sql.MAILING_LIST_SQL),
        (jobs.quarantined_profiles, sql.QUARANTINED_PROFILES_SQL),
        (jobs.category_affinity, sql.CATEGORY_AFFINITY_SQL),
        (jobs.unified_ids, sql.UNIFIED_IDS_SQL),
    ],
)
def test_matches_duckdb(spark, data_root, tables, job, statement):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {tables}")
    df, expected = job(spark, folder), duck(folder, ["profile_records"]).sql(statement)
    assert df.columns == expected.columns
    assert _lists_as_tuples(df.collect()) == _lists_as_tuples(expected.fetchall())


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Export lines made up for this test: a file delivered twice, late and repeated profiles."""
    folder = tmp_path_factory.mktemp("exports")
    first, second, third = (f"exports/2026-05-0{day}/profiles.json" for day in (1, 2, 3))
    a1 = {"customer_id": "A", "orders": 1, "items": 2, "revenue": 10.5, "days_since_first_order": 5}
    rows = [
        (first, 1, json.dumps(a1)),
        (first, 1, json.dumps(a1)),
        (first, 2, json.dumps({"customer_id": "C000000000000", "orders": 9})),
        (first, 3, json.dumps([{"customer_id": "B", "orders": 1}, {"customer_id": "B", "orders": 2}])),
        (second, 1, json.dumps(a1 | {"days_since_first_order": 6})),
        (third, 1, json.dumps(a1 | {"orders": 2, "revenue": None})),
        (third, 2, json.dumps({"orders": 4, "Orders": True, "seen": 1.5})),
        ("exports/2026-05-04/profiles.json", 1, json.dumps(a1)),
        (third, 3, "{broken"),
        (third, 4, " "),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    write_table(lines, f"{folder}/profile_lines.parquet")
    return str(folder)


def test_latest_profile_is_taken_whole(spark, exports, tmp_path):
    output = str(tmp_path / "customers")
    for _ in range(2):
        rows = {r.customer_id: r for r in jobs.current_customers(spark, exports, output).collect()}
        assert set(rows) == {"A", "B"}
        assert (rows["A"].export_date, rows["A"].orders, rows["A"].revenue) == (MAY_4, 1, 10.5)
        assert (rows["B"].export_date, rows["B"].orders, rows["B"].revenue) == (MAY_1, 2, None)
    assert read_table(spark, output).count() == 2


def test_history_starts_a_version_where_a_value_changes(spark, exports):
    rows = jobs.customer_history(spark, exports).select("customer_id", "valid_from", "valid_to", "orders", "revenue")
    assert multiset(rows.collect()) == multiset(
        [
            ("A", MAY_1, MAY_3, 1, 10.5),
            ("A", MAY_3, MAY_4, 2, None),
            ("A", MAY_4, None, 1, 10.5),
            ("B", MAY_1, None, 2, None),
        ]
    )


def test_fields_are_found_in_the_lines(spark, exports, tmp_path):
    output = str(tmp_path / "objects")
    found = {r.field: (r.type, r.n_values) for r in export_jobs.inferred_export_fields(spark, exports, output).collect()}
    assert found == {
        "customer_id": ("string", 8),
        "orders": ("bigint", 9),
        "Orders": ("boolean", 1),
        "seen": ("double", 1),
        "items": ("bigint", 5),
        "revenue": ("double", 4),
        "days_since_first_order": ("bigint", 5),
    }
    stored = read_table(spark, output)
    assert dict(stored.dtypes)["Orders"] == "boolean" and dict(stored.dtypes)["orders_2"] == "bigint"
    assert stored.count() == 9 and stored.where("seen = 1.5 AND Orders AND orders_2 = 4").count() == 1


def test_scores_follow_their_definition(spark, small):
    rows = jobs.customer_value_scores(spark, small).collect()
    measures = {"recency_score": 1, "frequency_score": 2, "revenue_score": 3}
    for name, place in measures.items():
        sign = -1 if name == "recency_score" else 1
        values = [sign * r[place] for r in rows if r[place] is not None]
        for r in rows:
            if r[place] is None:
                assert r[name] is None
            else:
                worse = sum(v < sign * r[place] for v in values)
                assert r[name] == 1 + 5 * worse // len(values)
    assert len(rows) > 20


def test_mailing_list_is_published(spark, small, tmp_path):
    output = str(tmp_path / "mail")
    mailed = jobs.mailing_list(spark, small, output)
    assert mailed.count() > 0
    assert multiset(read_csv(spark, output, mailed.schema).collect()) == multiset(mailed.collect())


def test_quarantine_and_clean_tables_hold_every_profile(spark, small, tmp_path):
    bad, clean = str(tmp_path / "bad"), str(tmp_path / "clean")
    jobs.quarantined_profiles(spark, small, bad, clean)
    stored = read_table(spark, bad)
    assert stored.columns == [*PROFILE_SCHEMA.names, "broken_rules"]
    profiles = read_table(spark, f"{small}/profile_records.parquet")
    assert multiset(stored.drop("broken_rules").unionByName(read_table(spark, clean)).collect()) == multiset(profiles.collect())


def test_rows_stand_nearest_to_their_own_segment(spark, small):
    rows = [tuple(r)[1:] for r in jobs.taste_segments(spark, small).collect()]
    groups = defaultdict(list)
    for *point, segment in rows:
        groups[segment].append(point)
    assert set(groups) == set(range(6))
    means = {s: [sum(axis) / len(points) for axis in zip(*points)] for s, points in groups.items()}

    def distance(point, segment):
        return sum((a - b) ** 2 for a, b in zip(point, means[segment])) ** 0.5

    misplaced = sum(min(distance(p, s) for s in means) < distance(p, own) - 1e-9 for *p, own in rows)
    assert misplaced <= 0.01 * len(rows)


@pytest.mark.parametrize("distinct", [0, 1, 5, 6, 7])
def test_few_points_fill_as_many_clusters_as_they_can(spark, distinct):
    rows = [(float(i), float(i * i)) for i in range(distinct) for _ in range(1 + 20 * (i == 0))]
    clustered = cluster_points(spark.createDataFrame(rows, "x double, y double"), ["x", "y"], 6, "cluster").collect()
    assert len(clustered) == len(rows)
    assert {r.cluster for r in clustered} == set(range(min(distinct, 6)))
    if distinct <= 6:
        assert len({(r.x, r.cluster) for r in clustered}) == distinct


def test_jobs_on_empty_tables(spark, tmp_path):
    write_table(spark.createDataFrame([], PROFILE_SCHEMA), f"{tmp_path}/profile_records.parquet")
    lines = spark.createDataFrame([], "source_file string, line_no bigint, line string")
    write_table(lines, f"{tmp_path}/profile_lines.parquet")
    folder = str(tmp_path)
    for job in [
        jobs.current_customers,
        jobs.customer_history,
        jobs.customer_value_scores,
        jobs.mailing_list,
        jobs.quarantined_profiles,
        jobs.taste_segments,
        export_jobs.inferred_export_fields,
    ]:
        assert job(spark, folder).collect() == []
    pairs = jobs.category_affinity(spark, folder).collect()
    assert len(pairs) == 45 and {tuple(r)[2:] for r in pairs} == {(0, 0, 0, None)}


def test_customers_of_any_export_range(spark, small):
    """Estimates against exact counts over the given lines."""
    seen = defaultdict(set)
    for row in jobs._dated_profiles(spark, small).select("export_date", "customer_id").collect():
        seen[row.export_date].add(row.customer_id)
    ranges = {(r.from_date, r.to_date): r.customers for r in jobs.customers_by_export_range(spark, small).collect()}
    assert set(ranges) == {(a, b) for a in seen for b in seen if a <= b}
    for (first, last), customers in ranges.items():
        exact = len(set().union(*(ids for date, ids in seen.items() if first <= date <= last)))
        assert abs(customers - exact) <= 0.05 * exact


def test_export_summaries_grow_by_single_deliveries(spark, tmp_path):
    path = str(tmp_path / "summaries")
    for rows in ([("A", MAY_1), ("B", MAY_1)], [("B", MAY_3), ("C", MAY_3)], [("D", MAY_1), ("A", MAY_1)]):
        jobs.summarise_exports(spark.createDataFrame(rows, "customer_id string, export_date date"), path)
    counts = multiset(jobs.customers_between(read_table(spark, path)).collect())
    assert counts == multiset([(MAY_1, MAY_1, 3), (MAY_1, MAY_3, 4), (MAY_3, MAY_3, 2)])
    assert jobs.customers_between(read_table(spark, path).limit(0)).count() == 0


def test_customers_are_won_back_after_their_usual_gap(spark, tmp_path):
    """Profiles made up for this test; last orders are recorded in hours, 24 to a day."""
    first_days = {f"single {days}": (days, 24 * days, 1) for days in (10, 50, 90)}
    others = {
        "late": (100, 24 * 60, 3),
        "in time": (100, 24 * 10, 3),
        "gap just reached": (100, 24 * 50, 2),
        "one day": (40, 24 * 40, 2),
        "unknown": (None, 24 * 40, 2),
    }
    lines = [
        json.dumps({"customer_id": name, "days_since_first_order": first, "days_since_last_order": last, "orders": orders})
        for name, (first, last, orders) in (first_days | others).items()
    ]
    rows = [("exports/2026-05-01/profiles.json", number, line) for number, line in enumerate(lines, 1)]
    write_table(
        spark.createDataFrame(rows, "source_file string, line_no bigint, line string"), str(tmp_path / "profile_lines.parquet")
    )
    output = str(tmp_path / "list")
    listed = jobs.win_back_list(spark, str(tmp_path), output)
    assert [tuple(row) for row in listed.collect()] == [("late", 60.0, 20.0, None)]
    assert read_csv(spark, output, listed.schema).collect() == listed.collect()
