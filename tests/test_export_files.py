"""Export files: what counts as one line, tables of several part files, repeats and late files."""

import datetime

import pytest
from helpers import multiset

from profilelake.plans import export_jobs, stage_jobs
from profilelake.sources.json_lines import corrupt_lines, parse_profiles
from profilelake.sources.tables import load
from profilelake.streaming import jobs

LINE_COLUMNS = "source_file string, line_no bigint, line string"


@pytest.mark.parametrize(
    ("line", "ids"),
    [
        # Deliberately malformed or repeated content, made up for this test.
        ('{"customer_id":"A"}],[{"customer_id":"B"}', None),
        ('[{"customer_id":"A"}],[{"customer_id":"B"}]', None),
        ('{"customer_id":"A"}}, {"customer_id":"B"}', None),
        ('{"customer_id":"A","notes":{"a":1,"a":2}}', ["A"]),
        ('{"customer_id":"A","customer_id":"B"}', ["B"]),
        ('[{"customer_id":"A"},{"customer_id":"B","notes":[1,"]"]}]', ["A", "B"]),
    ],
)
def test_a_line_is_one_whole_value(spark, line, ids):
    lines = spark.createDataFrame([("f", 1, line)], LINE_COLUMNS)
    assert [row.customer_id for row in parse_profiles(lines).collect()] == (ids or [None])
    assert corrupt_lines(lines).count() == (ids is None)


def test_streams_read_tables_of_several_files(spark, small, tmp_path):
    load(spark, small, "profile_lines").repartition(3).write.parquet(f"{tmp_path}/profile_lines.parquet")
    streamed = jobs.stream_bronze_from_lines(spark, str(tmp_path))
    assert multiset(streamed.collect()) == multiset(stage_jobs.bronze_from_lines(spark, small).collect())
    report = jobs.stream_missing_report(spark, str(tmp_path)).collect()
    assert multiset(report) == multiset(jobs.stream_missing_report(spark, small).collect())
    assert report[0].n_rows > 0


def test_repeated_deliveries(spark, tmp_path):
    rows = [("whole", 1), ("whole", 2), ("whole", 1), ("whole", 2), ("once", 1), ("part", 1), ("part", 1), ("part", 2)]
    table = spark.createDataFrame([(*row, "") for row in rows], LINE_COLUMNS)
    table.write.parquet(f"{tmp_path}/profile_lines.parquet")
    found = {tuple(row) for row in export_jobs.repeated_deliveries(spark, str(tmp_path)).collect()}
    assert found == {("whole", 2, 2, True), ("part", 2, 1, False)}


def test_late_drops(spark, tmp_path):
    utc = datetime.timezone.utc
    landed = {
        "2026-03-01/a.zip": datetime.datetime(2026, 3, 1, 23, 59, 59, tzinfo=utc),
        "2026-03-01/b.zip": datetime.datetime(2026, 3, 2, 0, 0, 0, tzinfo=utc),
        "2026-03-30/c.txt": datetime.datetime(2026, 4, 9, 12, tzinfo=utc),
    }
    rows = [(f"file:/landing/{path}", time, 0, b"") for path, time in landed.items()]
    schema = "path string, modification_time timestamp, length bigint, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/profile_drops.parquet")
    found = {row.path[14:]: row.days_late for row in export_jobs.late_drops(spark, str(tmp_path)).collect()}
    assert found == {"2026-03-01/b.zip": 1, "2026-03-30/c.txt": 10}
