"""Mixing sources to target weights, with exact quotas drawn by a hypergeometric splitting tree.

Every source is dealt into blocks of documents. Its target says how many block copies the mix
takes; a tree splits these quotas among the output shards, halving the shards at each level with
a multivariate-hypergeometric draw; each shard then gets its own disjoint run of the source's
permuted blocks and is shuffled within itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# A source has at least this many blocks, and the mix this many shards. Both grow with the table:
# there is a block for every `BLOCK_DOCS` documents, and a shard for every `SHARD_DOCS`.
BLOCKS_PER_SOURCE = 4_096
BLOCK_DOCS = 8_192
OUTPUT_SHARDS = 64
# How many orders of a source's blocks are tried, and the miss, as a share of the target, that ends it.
ORDERS = 16
NEAR_ENOUGH = 0.001
SHARD_DOCS = 131_072


def word_count(text: Column) -> Column:
    """Number of words `[^\\x20\\x09-\\x0D]+` of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """`sizes(source, source_size)` with the words each source gives to the mix, in `target`.

    Sources in code-point order, null last, weigh `weights` in turn, repeating. They share the
    total size; a source stops at `max_repeats` times its own size, and what it leaves is shared
    by weight among the others. This works on one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources in the order in which a rising common level brings them to their limits.
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = F.col("source_size") * float(max_repeats)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("limit", limit)
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("free", F.col("level") < F.col("limit_level"))
        .withColumn("common", F.min_by("level", F.when(F.col("free"), F.col("limit_level"))).over(everything))
        .withColumn(
            "target", F.when(F.col("free"), F.col("weight") * F.col("common")).otherwise(F.col("limit"))
        )
        .select("source", "source_size", "target")
    )


def filling(sizes: np.ndarray, order: np.ndarray, room: float) -> np.ndarray:
    """Which blocks go into `room` words if each, in this order, is taken when it still fits."""
    taken = np.zeros(len(sizes), bool)
    for block in order:
        if 0 < sizes[block] <= room:
            taken[block] = True
            room -= sizes[block]
    return taken


def block_copies(blocks: pd.DataFrame, seed: int) -> np.ndarray:
    """How often the mix takes each block of one source.

    All blocks are taken as often as the target covers the whole source. For the rest of the
    target, blocks in a permuted order are either taken or left out while they fit: a large block
    may be too much for the words to take, but not for those to leave. Of a source with few blocks
    several orders are tried, until the words taken are near enough to the target.
    """
    sizes = blocks["words"].to_numpy(np.int64)
    target, total = float(blocks["target"].iloc[0]), int(sizes.sum())
    whole = int(target // total) if total else 0
    left = target - whole * total
    draw = np.random.default_rng(seed)
    nearest, best = math.inf, np.zeros(len(sizes), bool)
    for _ in range(ORDERS):
        order = draw.permutation(len(sizes))
        for taken in filling(sizes, order, left), ~filling(sizes, order, total - left):
            miss = abs(int(sizes[taken].sum()) - left)
            if miss < nearest:
                nearest, best = miss, taken
        if nearest <= NEAR_ENOUGH * target:
            break
    return whole + best.astype(int)


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Share block quotas (one per source) among `shards`: a row per shard, columns as `quotas`.

    Shards are halved again and again; each half gets its share of the blocks, drawn without
    replacement, so that every row of the result is as random as a deal of all blocks.
    """
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    draws = int(quotas.sum()) * left_shards // shards
    left = np.random.default_rng((seed, shards)).multivariate_hypergeometric(
        quotas, draws, method="marginals"
    )
    return np.vstack(
        [
            split_quotas(left, left_shards, 2 * seed + 1),
            split_quotas(quotas - left, shards - left_shards, 2 * seed + 2),
        ]
    )


def dealt(docs: DataFrame, n_docs: int) -> DataFrame:
    """`docs(doc_id, text, source)` with the `size` and, within its source, the `block` of each row.

    `n_docs`, the number of all documents, tells how many blocks there are. Ids may be null or stand
    for several texts, so the text counts too.
    """
    blocks = max(BLOCKS_PER_SOURCE, math.ceil(n_docs / BLOCK_DOCS))
    return docs.withColumns(
        {
            "size": word_count(F.col("text")),
            "block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"),
        }
    )


def mix_plan(docs: DataFrame, seed: int = 0, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """How often and where the mix takes each block: `shards` has one entry per copy.

    `docs` has `source`, `block` and `size`; the plan has a row for each source and block, with
    the source's `source_size` and `target`.
    """
    blocks = docs.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = targets.withColumnRenamed("source", "of")
    planned = blocks.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.astype({"source": object}).sort_values("block", ignore_index=True)
        return group.assign(copies=block_copies(group, seed))

    drawn = planned.groupBy("source").applyInPandas(
        draw,
        "source string, block int, words long, source_size long, target double, copies int",
    )

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                order = sorted(range(len(row.quotas)), key=lambda i: row.sources[i] or "")
                quotas = np.array([row.quotas[i] for i in order], np.int64)
                shares = split_quotas(quotas, shards, seed).T
                yield pd.DataFrame(
                    {"source": [row.sources[i] for i in order], "shares": shares.tolist()}
                )

    # One number per source goes through the tree, however many documents there are. Names are
    # marked, so that the null source keeps its place in the lists.
    marked = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    quotas = drawn.groupBy(marked.alias("source")).agg(F.sum("copies").alias("quota"))
    shares = (
        quotas.agg(F.collect_list("source").alias("sources"), F.collect_list("quota").alias("quotas"))
        .mapInPandas(deal, "source string, shares array<int>")
        .withColumn("source", F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)))
    )

    def place(group: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
        group = group.astype({"source": object}).sort_values("block", ignore_index=True)
        copies = np.repeat(np.arange(len(group)), group["copies"])
        copies = np.random.default_rng(seed + 1).permutation(copies)
        drawn_for = np.repeat(np.arange(shards), share["shares"].iloc[0])
        by_block = drawn_for[np.argsort(copies, kind="stable")]
        placed = np.split(by_block, np.cumsum(group["copies"])[:-1])
        return group.assign(shards=placed).drop(columns=["words", "copies"])

    return (
        drawn.groupBy("source")
        .cogroup(shares.groupBy("source"))
        .applyInPandas(
            place, "source string, block int, source_size long, target double, shards array<int>"
        )
    )


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of `dealt` documents joined to the plan of their block."""
    plan = plan.withColumnsRenamed({"source": "plan_source", "block": "plan_block"})
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block"))
    return docs.join(plan, same).drop("plan_source", "plan_block")


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken (in words).

    `taken` counts repeats; no document is taken more than `MAX_REPEATS` times. A null text has
    size 0, and documents without a source are a source of their own. The same rows give the same
    mix, in whatever order they come. Rows that repeat a document are mixed like any others.
    """
    rows = dealt(docs.select("doc_id", "text", "source"), docs.count()).drop("text")
    return with_plan(rows, mix_plan(rows, seed)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = 0, shards: int | None = None) -> DataFrame:
    """The mixed documents themselves: a row per copy taken, with the columns of `docs`.

    Rows come in `shards` partitions, each a random sample of the mix in random order. Unless it is
    given, their number follows from that of the documents.
    """
    n_docs = docs.count()
    shards = shards or max(OUTPUT_SHARDS, math.ceil(n_docs / SHARD_DOCS))
    key = dealt(docs.select("doc_id", "text", "source"), n_docs).drop("text")
    plan = mix_plan(key, seed, shards).select("source", "block", "shards")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")
    taken = with_plan(dealt(rows, n_docs).drop("text", "size"), plan).select(
        "doc", "doc_id", F.posexplode("shards").alias("copy", "shard")
    )
    return (
        taken.repartition(shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", F.lit(seed)))
        .select("doc.*")
    )
