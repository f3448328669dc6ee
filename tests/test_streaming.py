"""Streaming ingestion: results equal the batch jobs, and a restart neither loses nor repeats
input. The input files are built here from the small line table."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import multiset
from zip_writer import zip_bytes

from profilelake.operators import quality
from profilelake.plans import reports
from profilelake.schema import BRONZE_COLUMNS, PROFILE_COLUMNS
from profilelake.sources.json_lines import parse_profiles
from profilelake.sources.tables import load, read_table
from profilelake.streaming import ingest
from profilelake.streaming.jobs import run


@pytest.fixture(scope="module")
def line_rows(spark, small):
    return sorted(tuple(r) for r in load(spark, small, "profile_lines").collect())


def _write_lines(folder, name, rows):
    table = pa.table(
        {
            "source_file": [r[0] for r in rows],
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": [r[2] for r in rows],
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def _batch_bronze(spark, rows):
    frame = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    return parse_profiles(frame).select(*BRONZE_COLUMNS)


def _two_runs(spark, tmp_path, rows, start, repeat_first=False):
    source, output, checkpoint = (str(tmp_path / n) for n in ("source", "output", "checkpoint"))
    os.makedirs(source)
    half = len(rows) // 2
    _write_lines(source, "part-0.parquet", rows[:half])
    stream = ingest.lines_stream(spark, source)
    run(lambda out, ck: start(stream, out, ck), output, checkpoint)
    _write_lines(source, "part-1.parquet", rows[half:])
    if repeat_first:
        # The first file delivered a second time under another name.
        _write_lines(source, "part-0-again.parquet", rows[:half])
    run(lambda out, ck: start(ingest.lines_stream(spark, source), out, ck), output, checkpoint)
    return output


def test_bronze_from_lines_survives_restart(spark, tmp_path, line_rows):
    output = _two_runs(spark, tmp_path, line_rows, lambda s, o, c: ingest.ingest_lines(s, o, c, once=True))
    assert multiset(read_table(spark, output).collect()) == multiset(_batch_bronze(spark, line_rows).collect())


def test_distinct_rows_across_restart_and_redelivery(spark, tmp_path, line_rows):
    output = _two_runs(
        spark, tmp_path, line_rows, lambda s, o, c: ingest.distinct_profiles(s, o, c, once=True), repeat_first=True
    )
    expected = quality.deduplicate(_batch_bronze(spark, line_rows))
    assert multiset(read_table(spark, output).collect()) == multiset(expected.collect())


def test_running_card_revenue(spark, tmp_path, line_rows):
    output = _two_runs(
        spark, tmp_path, line_rows, lambda s, o, c: ingest.running_card_revenue(s, o, c, once=True), repeat_first=True
    )
    distinct = quality.deduplicate(_batch_bronze(spark, line_rows))
    expected = reports.card_revenue_total(distinct).first()[0]
    assert read_table(spark, output).first()[0] == expected


def test_running_missing_report(spark, tmp_path, line_rows):
    output = _two_runs(spark, tmp_path, line_rows, lambda s, o, c: ingest.running_missing_report(s, o, c, once=True))
    frame = spark.createDataFrame(line_rows, "source_file string, line_no bigint, line string")
    expected = quality.missing_report(parse_profiles(frame).select(*PROFILE_COLUMNS)).first()
    assert ingest.missing_report_so_far(spark, output).first() == expected


def test_landing_stream_accepts_late_files(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / n) for n in ("landing", "output", "checkpoint"))
    os.makedirs(os.path.join(landing, "2026-03-02"))
    # Made up for the test: two small drops, the second landing with an older timestamp.
    first = os.path.join(landing, "2026-03-02", "profiles_000.zip")
    with open(first, "wb") as handle:
        handle.write(zip_bytes([("customers.json", b'{"customer_id": "L1", "orders": 1}\n')]))

    def start(out, ck):
        return ingest.ingest_drops(ingest.landing_stream(spark, landing), out, ck, once=True)

    run(start, output, checkpoint)
    os.makedirs(os.path.join(landing, "2026-03-01"))
    late = os.path.join(landing, "2026-03-01", "profiles_001.zip")
    with open(late, "wb") as handle:
        handle.write(zip_bytes([("customers.json", b'{"customer_id": "L2", "orders": 2}\n')]))
    old = os.path.getmtime(first) - 40 * 86400
    os.utime(late, (old, old))
    run(start, output, checkpoint)
    run(start, output, checkpoint)
    rows = read_table(spark, output).select("customer_id", "orders").collect()
    assert sorted(map(tuple, rows)) == [("L1", 1), ("L2", 2)]
