"""Document fingerprints: one-permutation MinHash over five-word shingles, in Spark functions only.

Each shingle is hashed once. The top bits of the hash choose one of 256 bins, and every bin keeps
its smallest hash. Empty bins borrow from bins that an independent hash of their number points to
(optimal densification), so that short texts compare as well as long ones. Of each bin the four
lowest bits are stored, as one hex digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelake.operators.ranking import rank_rows

SHINGLE_WORDS = 5
BINS = 256
BIN_SHIFT = 64 - 8
DIGIT_VALUES = 16

_PROBES = 6

# Documents are put in order within runs of this many ids; a run's last document is followed by the
# first of the next run.
RUN_IDS = 256


def _bin(value: Column) -> Column:
    """Bin of a hash. Signed order starts with bin 128, so bins are numbered from there."""
    return (F.shiftrightunsigned(value, BIN_SHIFT) + BINS // 2) % BINS


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """`docs` with the fingerprint of column `text` in column `name`, 256 hex digits.

    Words are separated by white space and taken as they are. A text of fewer than five words is
    one shingle, also if it has none; null counts as empty. Equal texts have equal fingerprints.
    """
    made = {step: f"_{name}_{step}" for step in ("words", "shingles", "sorted", "filled", "bins")}
    words, shingles, ordered, filled, bins = (F.col(column) for column in made.values())
    clean = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    shingle = lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE_WORDS)))
    starts_bin = lambda value, at: (at == 0) | (_bin(value) != _bin(F.get(ordered, at - 1)))

    def spread(value: Column, at: Column) -> Column:
        """The value followed by a null for each empty bin up to the next value's bin."""
        following = F.coalesce(_bin(F.get(filled, at + 1)), F.lit(BINS))
        own = F.when(at == 0, F.array_repeat(F.lit(None).cast("long"), _bin(value).cast("int")))
        gap = F.array_repeat(F.lit(None).cast("long"), (following - _bin(value) - 1).cast("int"))
        return F.concat(F.coalesce(own, F.array().cast("array<bigint>")), F.array(value), gap)

    def borrowed(value: Column, at: Column) -> Column:
        """The bin's own value, or that of the first filled bin its probes meet.

        If all probes meet empty bins, the filled bin with the least hash for this one lends.
        """
        probes = [F.get(bins, F.pmod(F.xxhash64(at, F.lit(i)), F.lit(BINS)).cast("int")) for i in range(_PROBES)]
        ranked = F.transform(filled, lambda x: F.struct(F.xxhash64(at, _bin(x)).alias("rank"), x.alias("value")))
        return F.coalesce(value, *probes, F.array_min(ranked)["value"])

    digit = lambda value: F.lower(F.hex(F.pmod(value, F.lit(DIGIT_VALUES))))
    return (
        docs.withColumn(made["words"], F.transform(F.split(clean, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word)))
        .withColumn(made["shingles"], F.transform(F.sequence(F.lit(0), last), shingle))
        .withColumn(made["sorted"], F.sort_array(shingles))
        .withColumn(made["filled"], F.filter(ordered, starts_bin))
        .withColumn(made["bins"], F.flatten(F.transform(filled, spread)))
        .withColumn(name, F.array_join(F.transform(bins, lambda x, at: digit(borrowed(x, at))), ""))
        .drop(*made.values())
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from their fingerprints (0 to 1).

    Unrelated bins agree in one of 16 cases by chance; the estimate is corrected for that.
    """
    agree = F.filter(F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: a == b), lambda same: same)
    chance = 1.0 / DIGIT_VALUES
    return F.greatest((F.size(agree) / float(BINS) - chance) / (1.0 - chance), F.lit(0.0))


def with_following(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with `following`, the `columns` of the document with the next larger doc_id.

    The last document is followed by the first. Documents without an id come before all others, in an
    order of their own, and none is lost; equal ids stand by the hash of the first of `columns`. Rows are sorted within runs of ids
    only, and the runs, far fewer where ids are dense, are ranked over all tasks.
    """
    # Runs of ids are numbered above -2^55; documents without an id are dealt over runs below that.
    tie = F.xxhash64(columns[0])
    without_id = F.pmod(tie, F.lit(2**61)) - F.lit(2**62)
    runs = docs.withColumn("_run", F.coalesce(F.floor(F.col("doc_id") / RUN_IDS), without_id)).repartition("_run")
    content = F.struct(*columns)
    heads = runs.groupBy("_run").agg(F.min_by(content, F.struct(F.isnotnull("doc_id"), "doc_id", tie)).alias("_head"))
    ranked = rank_rows(runs.select("_run").distinct(), [F.col("_run")])
    n_runs = ranked.agg(F.max("rank")).first()[0] or 1
    onward = ranked.select(F.col("_run").alias("_before"), (F.col("rank") % n_runs + 1).alias("rank"))
    heads = heads.join(ranked.join(onward, "rank"), "_run").select(F.col("_before").alias("_run"), "_head")
    within = Window.partitionBy("_run").orderBy(F.col("doc_id").asc_nulls_first(), tie)
    return (
        runs.withColumn("following", F.lead(content).over(within))
        .join(heads, "_run")
        .withColumn("following", F.coalesce("following", "_head"))
        .drop("_run", "_head")
    )
