"""Continuous ingestion with Structured Streaming.

Sources are file streams: new Parquet files of export lines, new rows of a landed-file table,
or new files in a landing folder. Every query keeps its progress in a checkpoint folder, so a
stopped query restarts where it left off, and each input file is processed exactly once:

* append-only results (bronze rows, distinct rows) go to a Parquet file sink, whose commit log
  makes each micro-batch's files appear exactly once;
* running aggregates are kept in Spark's state store and each micro-batch replaces the result
  table with the current totals, so replaying a batch after a failure rewrites the same row.

Parsing is the same JVM-side code as in batch, so streaming and batch bronze tables agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from profilelake.functions import exact_sum
from profilelake.operators.columns import conform
from profilelake.operators.quality import fold_copies_in_batches, missing_counts
from profilelake.operators.sequences import session_starts
from profilelake.plans import reports
from profilelake.schema import BINARY_FILE_SCHEMA, BRONZE_COLUMNS, DROP_SCHEMA, EVENT_SCHEMA, LINE_SCHEMA, PROFILE_COLUMNS
from profilelake.sources.archives import read_archives
from profilelake.sources.json_lines import parse_profiles

# Files older than this, relative to the newest file seen, would otherwise be ignored by the
# file source; late drops must still count.
MAX_FILE_AGE = "36500d"


def _file_reader(spark: SparkSession, pattern: str | None, files_per_trigger: int | None):
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader


def lines_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of export-line rows from the Parquet files in `folder` whose names match
    `pattern` (all files when it is None)."""
    return _file_reader(spark, pattern, files_per_trigger).schema(LINE_SCHEMA).parquet(folder)


def drops_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed-file rows (path, modification_time, length, content) from the
    Parquet file listings in `folder` whose names match `pattern`."""
    return _file_reader(spark, pattern, files_per_trigger).schema(DROP_SCHEMA).parquet(folder)


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing anywhere under `folder`, with their bytes.

    Late files are accepted whatever their modification time.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def written_so_far(spark: SparkSession, output: str, schema: T.StructType | str) -> DataFrame:
    """The table a stream writes to `output`; empty before its first micro-batch."""
    try:
        written = spark.read.schema(schema).parquet(output)
        written.schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        written = spark.createDataFrame([], schema)
    return written


def _append(df: DataFrame, output: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _replace_each_batch(df: DataFrame, output: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Run a streaming aggregate in complete mode; each micro-batch replaces `output`."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def bronze_rows(lines: DataFrame) -> DataFrame:
    """Parsed profile objects of a line stream, cut to the 12 bronze columns."""
    return conform(parse_profiles(lines), BRONZE_COLUMNS)


def ingest_lines(lines: DataFrame, bronze_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append the bronze rows of a line stream to the bronze table at `bronze_path`."""
    return _append(bronze_rows(lines), bronze_path, checkpoint, once)


def ingest_drops(
    drops: DataFrame, bronze_path: str, checkpoint: str, passphrase: str | None = None, once: bool = False
) -> StreamingQuery:
    """Append the bronze rows of every archive in a stream of landed files.

    Files that are not ZIP archives are skipped; protected members open with the password
    derived from `passphrase`.
    """
    return _append(bronze_rows(read_archives(drops, passphrase)), bronze_path, checkpoint, once)


def distinct_profiles(lines: DataFrame, output: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append each distinct bronze row the first time it is seen, however often it arrives.

    The rows already seen are kept in the state store, which grows with the number of distinct
    rows; a RocksDB state store keeps it off the JVM heap. Copies are folded within each task
    before the deduplicating shuffle, so a heavily repeated row cannot swamp one task.
    """
    return _append(_distinct(bronze_rows(lines)), output, checkpoint, once)


def _distinct(rows: DataFrame) -> DataFrame:
    return fold_copies_in_batches(rows).dropDuplicates()


def running_card_revenue(lines: DataFrame, output: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keep a one-row table with creditcard_revenue: the exact revenue total of distinct card
    rows seen so far, rounded to a whole unit."""
    # Only card rows are kept in the state that tells copies apart.
    distinct = _distinct(bronze_rows(lines).where(reports.card_payer()))
    total = distinct.agg(F.round(exact_sum("revenue"), 0).alias("creditcard_revenue"))
    return _replace_each_batch(total, output, checkpoint, once)


def running_missing_report(lines: DataFrame, output: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keep missing-value counts over every parsed object seen so far.

    Each micro-batch counts its own objects with the batch aggregation and writes that one row
    under its batch id, replacing it if the batch is replayed after a failure; the running
    report is the sum over batches (`missing_report_so_far`).
    """
    parsed = parse_profiles(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(*missing_counts(PROFILE_COLUMNS))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def missing_report_so_far(spark: SparkSession, output: str) -> DataFrame:
    """The running missing-value report: the per-batch counts of `running_missing_report`
    summed; zeros before the first batch."""
    names = ["n_rows", "rows_with_missing", *[f"{c}_missing" for c in PROFILE_COLUMNS]]
    schema = T.StructType([T.StructField(n, T.LongType()) for n in names])
    batches = written_so_far(spark, output, schema)
    return batches.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def events_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of site events from the Parquet files in `folder` whose names match `pattern`."""
    return _file_reader(spark, pattern, files_per_trigger).schema(EVENT_SCHEMA).parquet(folder)


def collect_visits(events: DataFrame, output: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append the events that can belong to a session, those with a user and a time, to `output`.

    An event may come any time late and then extend a session or join two, so no session is ever final.
    Sessions are therefore cut from the collected events when they are asked for (`sessions_so_far`),
    and no state grows with the stream.
    """
    return _append(events.where("user_id IS NOT NULL AND ts IS NOT NULL"), output, checkpoint, once)


def sessions_so_far(spark: SparkSession, output: str, gap: str = "30 minutes") -> DataFrame:
    """The sessions of the events that `collect_visits` has written so far.

    One row per session: user_id, session_start, session_end, and the different events and purchases in it.
    """
    visits = session_starts(written_so_far(spark, output, EVENT_SCHEMA), "user_id", "ts", gap)
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    # Copies fold before the session's events are counted, so that a long session is counted in parts.
    events = visits.groupBy("user_id", "session_start", "event_id").agg(
        F.max("ts").alias("ts"), F.bool_or(bought).alias("bought")
    )
    return events.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count("event_id").alias("events"),
        F.count(F.when(F.col("bought"), F.col("event_id"))).alias("purchases"),
    )
