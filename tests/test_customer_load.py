"""The daily customer load against plain Python, day by day and all at once."""

import datetime
import json

import pytest
from helpers import multiset
from zip_writer import zip_bytes

from profilelake.plans import customer_load
from profilelake.schema import DROP_SCHEMA


def _file(export_day, landing_day, number, members):
    """A landed archive made up for the test; members are lists of export lines."""
    content = zip_bytes([(f"customers_{i}.json", "\n".join(lines).encode()) for i, lines in enumerate(members)])
    # Late in the evening UTC: the landing date must not depend on the session's time zone.
    when = datetime.datetime(2026, 5, landing_day, 23, 30, tzinfo=datetime.timezone.utc)
    return f"file:/landing/profile_drops/2026-05-{export_day:02d}/profiles_{number}.zip", when, len(content), bytearray(content)


def _line(*profiles):
    rows = [{"customer_id": customer, "orders": orders} for customer, orders in profiles]
    return json.dumps(rows if len(rows) > 1 else rows[0])


FILES = [
    _file(1, 1, 1, [[_line(("A", 1)), _line(("B", 1), ("B", 2)), _line(("C000000000000", 7))], [_line((None, 4)), "{broken"]]),
    _file(2, 2, 1, [[_line(("A", 3))], [_line(("C", 1))]]),
    # Exported before the profile that A already has, but landed later.
    _file(1, 3, 2, [[_line(("A", 9)), _line(("B", 5))]]),
    _file(3, 3, 1, [[_line(("D", 1)), _line(("a", 1))]]),
    _file(3, 4, 0, [[_line(("D", 8))]]),
]
DAY = [datetime.date(2026, 5, day) for day in range(5)[1:]]
LOG = [(DAY[0], 2, 0, 0, 2), (DAY[1], 1, 1, 0, 3), (DAY[2], 2, 1, 1, 5), (DAY[3], 0, 0, 1, 5)]
CUSTOMERS = {("A", 3), ("B", 5), ("C", 1), ("D", 1), ("a", 1)}


def _customers(spark, root):
    table = customer_load.customer_table(spark, root)
    assert table.columns[0] == "customer_id" and len(table.columns) == 12
    return multiset(table.select("customer_id", "orders").collect())


def test_all_days_at_once(spark, tmp_path):
    root = str(tmp_path / "table")
    log = customer_load.load_drops(spark, spark.createDataFrame(FILES, DROP_SCHEMA), root)
    assert sorted(map(tuple, log.collect())) == LOG
    assert _customers(spark, root) == multiset(CUSTOMERS)


def test_day_by_day_and_again(spark, tmp_path):
    root = str(tmp_path / "table")
    for day in (1, 2, 3, 4):
        files = [file for file in FILES if file[1].day == day]
        log = customer_load.load_drops(spark, spark.createDataFrame(files, DROP_SCHEMA), root)
    assert sorted(map(tuple, log.collect())) == LOG
    stored = {path: path.stat().st_mtime_ns for path in (tmp_path / "table" / "customers").rglob("*.parquet")}
    again = customer_load.load_drops(spark, spark.createDataFrame(FILES[1:3], DROP_SCHEMA), root)
    assert sorted(map(tuple, again.collect())) == LOG
    assert _customers(spark, root) == multiset(CUSTOMERS)
    assert stored == {path: path.stat().st_mtime_ns for path in (tmp_path / "table" / "customers").rglob("*.parquet")}


def test_the_order_of_loads_does_not_change_the_table(spark, tmp_path):
    root = str(tmp_path / "table")
    for files in (FILES[3:], FILES[:1], FILES[1:3]):
        customer_load.load_drops(spark, spark.createDataFrame(files, DROP_SCHEMA), root)
    assert _customers(spark, root) == multiset(CUSTOMERS)


@pytest.mark.parametrize("files", [[], [("file:/landing/2026-05-01/notes.txt", FILES[0][1], 1, bytearray(b"x"))]])
def test_drops_without_customers_leave_an_empty_table(spark, tmp_path, files):
    root = str(tmp_path / "table")
    assert customer_load.load_drops(spark, spark.createDataFrame(files, DROP_SCHEMA), root).collect() == []
    assert _customers(spark, root) == multiset([])
