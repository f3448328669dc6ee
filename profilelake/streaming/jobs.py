"""Streaming jobs over the given tables, run until every available row has been processed.

Each job streams the table's files, processes what is there with an available-now trigger,
and returns the result table it wrote. Output and progress live in a fresh folder under the
session's checkpoint folder; rerunning `run` with the same folders resumes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from profilelake.schema import BRONZE_SCHEMA
from profilelake.session import fresh_path
from profilelake.sources.tables import table_path
from profilelake.streaming import ingest

LINES = "profile_lines"
DROPS = "profile_drops"
EVENTS = "events"


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder to stream the table `name` from, and the file name to look for in it.

    A table stored as a folder of part files is streamed from that folder. A table stored as one
    file cannot be streamed by its own path, so its parent folder is, for that name only.
    """
    path = table_path(folder, name)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop).isDirectory():
        return path, None
    return folder, f"{name}.parquet"


def run(start: Callable[[str, str], StreamingQuery], output: str, checkpoint: str) -> None:
    """Start a query writing to `output` with progress in `checkpoint`; wait until it has
    processed all available input."""
    query = start(output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_fresh(
    spark: SparkSession,
    name: str,
    start: Callable[[str, str], StreamingQuery],
    schema: T.StructType = BRONZE_SCHEMA,
) -> DataFrame:
    root = fresh_path(spark, name)
    output, checkpoint = f"{root}/output", f"{root}/checkpoint"
    run(start, output, checkpoint)
    return ingest.written_so_far(spark, output, schema)


def stream_bronze_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table appended by streaming the export lines."""
    lines = ingest.lines_stream(spark, *table_files(spark, folder, LINES))
    return _run_fresh(spark, "stream-bronze-lines", lambda out, ck: ingest.ingest_lines(lines, out, ck, once=True))


def stream_bronze_from_drops(spark: SparkSession, folder: str, passphrase: str | None = None) -> DataFrame:
    """The bronze table appended by streaming the landed files."""
    drops = ingest.drops_stream(spark, *table_files(spark, folder, DROPS))
    return _run_fresh(
        spark,
        "stream-bronze-drops",
        lambda out, ck: ingest.ingest_drops(drops, out, ck, passphrase, once=True),
    )


def stream_distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct bronze rows of the streamed export lines."""
    lines = ingest.lines_stream(spark, *table_files(spark, folder, LINES))
    return _run_fresh(spark, "stream-distinct", lambda out, ck: ingest.distinct_profiles(lines, out, ck, once=True))


def stream_card_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The running card revenue after all streamed export lines."""
    lines = ingest.lines_stream(spark, *table_files(spark, folder, LINES))
    total = _run_fresh(
        spark,
        "stream-card-revenue",
        lambda out, ck: ingest.running_card_revenue(lines, out, ck, once=True),
        T.StructType([T.StructField("creditcard_revenue", T.DoubleType())]),
    )
    # One row, also when no micro-batch has run.
    return total.agg(F.max("creditcard_revenue").alias("creditcard_revenue"))


def stream_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The running missing-value counts after all streamed export lines."""
    lines = ingest.lines_stream(spark, *table_files(spark, folder, LINES))
    root = fresh_path(spark, "stream-missing")
    output, checkpoint = f"{root}/output", f"{root}/checkpoint"
    run(lambda out, ck: ingest.running_missing_report(lines, out, ck, once=True), output, checkpoint)
    return ingest.missing_report_so_far(spark, output)


def stream_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's sessions after all events have streamed in, whatever their order."""
    events = ingest.events_stream(spark, *table_files(spark, folder, EVENTS))
    root = fresh_path(spark, "stream-visits")
    output, checkpoint = f"{root}/output", f"{root}/checkpoint"
    run(lambda out, ck: ingest.collect_visits(events, out, ck, once=True), output, checkpoint)
    return ingest.sessions_so_far(spark, output)
