"""Jobs over events and orders against DuckDB, and a busy user's events against plain Python."""

import datetime
import os
import random

import pytest
from helpers import duck, multiset

from profilelake.operators.sequences import first_steps, last_before
from profilelake.plans import duckdb_sql as sql
from profilelake.plans import order_jobs, visitor_jobs
from profilelake.schema import EVENT_SCHEMA
from profilelake.streaming import ingest
from profilelake.streaming.jobs import run, stream_visitor_sessions


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (visitor_jobs.purchase_funnel, sql.PURCHASE_FUNNEL_SQL),
        (visitor_jobs.last_error_before_purchase, sql.LAST_ERROR_BEFORE_PURCHASE_SQL),
        (order_jobs.profiles_from_orders, sql.PROFILES_FROM_ORDERS_SQL),
        (stream_visitor_sessions, sql.VISITOR_SESSIONS_SQL),
    ],
)
def test_matches_duckdb(spark, data_root, tables, job, statement):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {tables}")
    df, expected = job(spark, folder), duck(folder, ["events", "orders", "lineitem"]).sql(statement)
    assert df.columns == expected.columns
    assert multiset(df.collect()) == multiset(expected.fetchall())


SCHEMA = "user long, at timestamp_ntz, id long, kind string"


@pytest.fixture(scope="module")
def visits():
    """Events made up for this test: few times and ids, so many ties, and one user with a third of all."""
    draw = random.Random(5)
    start = datetime.datetime(2024, 3, 1)
    rows = []
    for _ in range(900):
        user = draw.choice([0, 0, 0, 0, *range(1, 9), None])
        at = draw.choice([None, *(start + datetime.timedelta(minutes=20 * draw.randrange(40)) for _ in range(20))])
        rows.append((user, at, draw.randrange(6), draw.choice("abcx")))
    return rows + rows[:50]


def test_steps_are_taken_in_order(spark, visits):
    expected = {}
    for user in {row[0] for row in visits if row[0] is not None and row[1] is not None}:
        place, reached = None, []
        for kind in "abc":
            later = [r[1:3] for r in visits if r[0] == user and r[1] and r[3] == kind and (place is None or r[1:3] > place)]
            if not later:
                break
            place = min(later)
            reached.append(place[0])
        expected[user] = reached
    found = first_steps(spark.createDataFrame(visits, SCHEMA), "user", "at", "id", "kind", list("abc"))
    assert {row.user: row.reached for row in found.collect()} == expected


def test_last_mark_before_each_event(spark, visits):
    expected = []
    for user, at, number in {row[:3] for row in visits if row[3] == "a"}:
        marks = [r[1:3] for r in visits if r[3] == "b" and user is not None and r[0] == user and at and r[1] and r[1] < at]
        expected.append((user, at, number, max(marks, default=None)))
    rows = spark.createDataFrame(visits, SCHEMA)
    found = last_before(rows.where("kind = 'a'"), rows.where("kind = 'b'"), "user", "at", "id")
    assert multiset((*row[:3], row[3] and tuple(row[3])) for row in found.collect()) == multiset(expected)


def test_no_events_give_no_rows(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert first_steps(rows, "user", "at", "id", "kind", ["a", "b"]).count() == 0
    assert last_before(rows, rows, "user", "at", "id").count() == 0


def _minute(n):
    return datetime.datetime(2024, 3, 1, 8) + datetime.timedelta(minutes=n)


def test_late_events_join_sessions_across_a_restart(spark, tmp_path):
    """Events made up for this test: gaps of exactly 30 minutes, sessions over several hours, a late event."""
    source, output, checkpoint = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))

    def deliver(rows):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run(lambda out, ck: ingest.collect_visits(ingest.events_stream(spark, source), out, ck, once=True), output, checkpoint)
        return multiset(ingest.sessions_so_far(spark, output).collect())

    first = [(n, _minute(30 * n), 1, "view") for n in range(6)]
    first += [(10, _minute(200), 1, "purchase"), (10, _minute(200), 1, "purchase"), (11, None, 1, "view")]
    assert deliver(first) == multiset([(1, _minute(0), _minute(150), 6, 0), (1, _minute(200), _minute(200), 1, 1)])
    late = [(12, _minute(175), 1, None), first[0], (13, _minute(3), None, "view"), (14, _minute(-31), 1, "view")]
    assert deliver(late) == multiset([(1, _minute(-31), _minute(-31), 1, 0), (1, _minute(0), _minute(200), 8, 1)])
