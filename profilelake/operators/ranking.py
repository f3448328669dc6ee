"""Exact global ranking and top fractions without funnelling rows into one task.

A global `row_number()` or `orderBy().limit(k)` ends in a single task, which a top tenth of a
large table cannot survive. Here rows are range-partitioned on the sort keys and sorted within
each partition; every row gets its position inside its partition, and the position of the first
row of each partition comes from the per-partition row counts (one small row per partition).
A per-row salt is the last range key, so even a value held by a third of all rows spreads
evenly over the partitions.

The range-sorted rows are written once to a table under the session's checkpoint folder; the
counts and the final ranks are read from it, so both always see the same partition layout, and
a lost executor cannot change a rank after the fact. The counts are one row per partition, so
their offsets are summed on the driver and broadcast back: their size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelake.operators.sketches import MERGE_TASKS
from profilelake.session import fresh_path

# monotonically_increasing_id() holds the partition index above bit 33, the row index below.
_ROW_INDEX_MASK = (1 << 33) - 1

# Candidate rows kept beyond k when a top fraction is prefiltered on an approximate cut,
# as a share of the scored rows. It dwarfs the sketch's rank error of about 0.2%.
_PREFILTER_MARGIN = 0.01
PREFILTER_SKETCH = 2_048

# Rows per range partition when the number of rows to rank is known, so partitions stay a few
# hundred megabytes however large the table; never fewer than the session's shuffle partitions.
ROWS_PER_RANGE_PARTITION = 2_000_000


def range_partitions(spark, expected_rows: int | None = None) -> int | None:
    """An explicit number of range partitions when `expected_rows` needs more than the
    session's shuffle partitions at ROWS_PER_RANGE_PARTITION rows each; otherwise None, and
    adaptive execution coalesces the configured partitions to its advisory size."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-expected_rows // ROWS_PER_RANGE_PARTITION) if expected_rows else 0
    return needed if needed > configured else None


def rank_rows(
    df: DataFrame,
    order: list[Column],
    rank: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add `rank`, each row's exact 1-based position in the order given by `order`.

    Rows equal in every key get consecutive, arbitrary positions. `partitions` sets the number
    of range partitions; by default adaptive execution sizes them, which keeps the order because
    it only merges neighbouring ranges.
    """
    return _ranked_with_total(df, order, rank, partitions)[0]


def _ranked_with_total(
    df: DataFrame, order: list[Column], rank: str, partitions: int | None
) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    columns = df.columns
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    keys = [*order, F.col("_salt")]
    spread = salted.repartitionByRange(partitions, *keys) if partitions else salted.repartitionByRange(*keys)
    ordered = spread.sortWithinPartitions(*keys)
    tagged = ordered.select(
        *columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_INDEX_MASK)).alias("_pos"),
    )
    path = fresh_path(spark, "ranked")
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = sorted(tuple(r) for r in stored.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, rows in sizes:
        offsets.append((part, total))
        total += rows
    table = spark.createDataFrame(offsets, "_part int, _offset bigint")
    ranked = stored.join(F.broadcast(table), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(rank), *columns
    )
    return ranked, total


def in_rank_order(ranked: DataFrame, rank: str = "rank") -> DataFrame:
    """Ranked rows in order across partitions, for writing them to files that keep the order.

    A row's rank tells its partition, so no range is sampled and all partitions are of one size.
    """
    last = ranked.agg(F.max(rank)).first()[0] or 0
    partition = F.floor((F.col(rank) - 1) / F.lit(ROWS_PER_RANGE_PARTITION)).cast("int")
    return ranked.repartitionById(max(1, -(-last // ROWS_PER_RANGE_PARTITION)), partition).sortWithinPartitions(rank)


def fraction_size(n: int, fraction: float | Fraction) -> int:
    """floor(n x fraction) in exact integer arithmetic (0.1 is one tenth, not a binary fraction)."""
    exact = fraction if isinstance(fraction, Fraction) else Fraction(str(fraction))
    return (n * exact.numerator) // exact.denominator


# Quantiles of the score from which the prefilter takes its cut: 0.000, 0.001, ..., 1.000.
QUANTILE_GRID = [i / 1000 for i in range(1001)]


def score_profile(df: DataFrame, score: str) -> dict:
    """What sizing a top-k takes, in one pass: rows, scored (non-null scores) and the score's
    approximate quantiles on QUANTILE_GRID (null when nothing is scored).

    The tasks' sketches are merged in two steps, so that the last task gets MERGE_TASKS of them at most.
    """
    tasks = df.select(F.col(score).cast("double").alias("score"), (F.spark_partition_id() % MERGE_TASKS).alias("task"))
    counts = [F.count(F.lit(1)).alias("rows"), F.count("score").alias("scored")]
    partial = tasks.groupBy("task").agg(*counts, F.kll_sketch_agg_double("score", PREFILTER_SKETCH).alias("sketch"))
    merged = partial.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("scored"), F.lit(0)).alias("scored"),
        F.kll_merge_agg_double("sketch", PREFILTER_SKETCH).alias("sketch"),
    )
    grid = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(p) for p in QUANTILE_GRID]))
    return merged.select("rows", "scored", F.when(F.col("scored") > 0, grid).alias("quantiles")).first().asDict()


def _cut(k: int, scored: int, quantiles: list | None) -> float | None:
    """A score at or below the k-th best one, with a margin, from the quantile grid."""
    if not scored or not quantiles or k >= scored:
        return None
    share = 1.0 - k / scored - _PREFILTER_MARGIN
    if share <= 0:
        return None
    return quantiles[int(share * 1000)]


def top_rows(
    df: DataFrame,
    score: str,
    tie_break: str,
    k: int,
    rank: str = "rank",
    scored_rows: int | None = None,
    quantiles: list | None = None,
    prefilter: bool = True,
) -> DataFrame:
    """The first k rows by `score` descending (nulls last), then `tie_break` ascending (nulls
    last), with their rank.

    When k is well below the number of scored rows, an approximate quantile of the score gives
    a cut that keeps every row of the first k plus a margin; only those candidates are ranked.
    Their ranks are exact, because every row ranked above a candidate is itself a candidate. If
    the cut ever keeps fewer than k rows, all rows are ranked instead. Pass `scored_rows` and
    `quantiles` from `score_profile` to save the pass that computes them.
    """
    order = [F.col(score).desc_nulls_last(), F.col(tie_break).asc_nulls_last()]
    if k <= 0:
        return rank_rows(df.limit(0), order, rank)
    candidates, expected = df, None
    if prefilter:
        if scored_rows is None or quantiles is None:
            profile = score_profile(df, score)
            scored_rows, quantiles = profile["scored"], profile["quantiles"]
        cut = _cut(k, scored_rows, quantiles)
        expected = max(k, scored_rows or 0)
        if cut is not None:
            candidates = df.where(F.col(score) >= F.lit(cut))
            expected = k + int(2 * _PREFILTER_MARGIN * scored_rows)
    spark = df.sparkSession
    ranked, total = _ranked_with_total(candidates, order, rank, range_partitions(spark, expected))
    if candidates is not df and total < k:
        ranked = rank_rows(df, order, rank)
    return ranked.where(F.col(rank) <= k)


def top_fraction(
    df: DataFrame,
    score: str,
    tie_break: str,
    fraction: float | Fraction = Fraction(1, 10),
    rank: str = "rank",
) -> DataFrame:
    """The best floor(n x fraction) rows, n counting every row, null scores included.

    One aggregation sizes the cut; the ranking then reads only the candidates.
    """
    profile = score_profile(df, score)
    k = fraction_size(profile["rows"], fraction)
    return top_rows(df, score, tie_break, k, rank, scored_rows=profile["scored"], quantiles=profile["quantiles"])


def preview(df: DataFrame, order: list[Column], n: int = 20, rank: str = "rank") -> DataFrame:
    """The first n rows of an order with their rank, for a fixed, small n.

    Spark runs this as a top-n in each task and one final merge of n rows per task.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(rank), *df.columns)


def fifth_scores(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Add a score from 1 to 5 per measure (score name: value, higher is better).

    The score is 1 + floor(5 x w / m) for m rows with a value and w of them strictly worse; a null
    value has a null score. `df` must be a stored table. A row reaches score s if the value at
    position ceil((s - 1) x m / 5), counted from the worst, is worse than its own; so one
    distributed ranking of all measures finds the four cuts of each, and no row is joined.
    """
    names = list(measures)
    values = F.array(*[value.cast("double") for value in measures.values()])
    stacked = df.select(F.posexplode(values).alias("measure", "value")).where(F.col("value").isNotNull())
    sizes = {row.measure: row["count"] for row in stacked.groupBy("measure").count().collect()}
    positions, start = {}, 0
    for measure in sorted(sizes):
        for score in range(2, 6):
            positions[measure, score] = start - (-(score - 1) * sizes[measure] // 5)
        start += sizes[measure]
    ranked = rank_rows(stacked, [F.col("measure"), F.col("value")], "position", range_partitions(df.sparkSession, start))
    wanted = ranked.where(F.col("position").isin(sorted(set(positions.values()))))
    found = {row.position: row.value for row in wanted.collect()}
    for measure, name in enumerate(names):
        value = measures[name].cast("double")
        score = F.lit(1).cast("bigint")
        for step in range(2, 6):
            if measure in sizes:
                score = score + (value > F.lit(found[positions[measure, step]])).cast("bigint")
        df = df.withColumn(name, F.when(value.isNotNull(), score))
    return df
