"""Near-duplicate texts by a chosen-path similarity join over five-word shingles.

Texts with equal shingle sets are folded into one set first. In every run, each set follows a path
of sampled shingles: sets that share the sampled shingle stay together, and groups that are still
large are split on another one. Small groups are compared by brute force, exactly. A pair of sets
above the similarity threshold stays together in one run with a known chance, so the number of
runs follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.llm.repeats import packed
from profilelake.llm.words import WordHashes, in_short_batches, split_words, window_hashes
from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
DEPTH = 3
GROUP_SETS = 256


def runs_needed(threshold: float, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with chance `recall`, at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back."""
    path = fresh_path(spark, name)
    write_table(df, path)
    return read_table(spark, path)


def row_key() -> Column:
    """Key of a document by its number and text: numbers may be null or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def shingles(words: list[bytes], known: WordHashes) -> np.ndarray:
    """Distinct shingle hashes of a text, sorted. Fewer than five words are one shingle."""
    hashes, _ = known.of([words])
    return np.unique(window_hashes(hashes, min(SHINGLE_WORDS, max(len(words), 1))))


def sketches(docs: DataFrame, n_samples: int) -> DataFrame:
    """The set key of every document and its sampled shingles: doc_id, key, set_key, samples."""
    kind = docs.schema["doc_id"].dataType

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        # Each odd factor orders all hashes anew; the least one is the sampled shingle.
        factors = np.random.default_rng(1).integers(1, 2**63, n_samples, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            keys, samples = [], []
            for text in batch["text"]:
                found = shingles(split_words(text), known)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                least = [np.multiply.outer(factors, part).min(axis=1) for part in np.split(found, range(4096, len(found), 4096)) if len(part)]
                samples.append(np.min(least, axis=0).view(np.int64) if least else np.zeros(n_samples, np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "set_key": keys, "samples": samples})

    # Ids travel as text, as pandas turns whole numbers beside nulls into floats.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), row_key().alias("key"), "text")
    read_rows = rows.mapInPandas(read, "doc_id string, key long, set_key binary, samples array<long>")
    return read_rows.withColumn("doc_id", F.col("doc_id").cast(kind))


def path_groups(sets: DataFrame, runs: int, depth: int = DEPTH) -> DataFrame:
    """Groups of sets that share their path: path, node, size. Sets that stay alone are left out."""
    spark = sets.sparkSession
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    members = sets.select("node", "samples", run).select(
        "node",
        F.xxhash64("run", F.get("samples", F.col("run") * depth)).alias("path"),
        F.slice("samples", F.col("run") * depth + 2, depth - 1).alias("rest"),
    )
    groups = []
    for level in range(depth):
        # Sizes are stored before the join, or Spark would not split a path that many sets follow.
        sizes = stored(spark, members.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "similarity-sizes")
        members = stored(spark, members.join(sizes, "path"), "similarity-paths")
        done = F.lit(True) if level == depth - 1 else F.col("size") <= GROUP_SETS
        groups.append(members.where(done).select("path", "node", "size"))
        if level < depth - 1:
            members = members.where(~done).select(
                "node", F.xxhash64("path", F.get("rest", F.lit(level))).alias("path"), "rest"
            )
    found = groups[0]
    for group in groups[1:]:
        found = found.union(group)
    # Several runs often end in the same group of sets; it is compared once.
    members_hash = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"hash{i}") for i in range(2)]
    kept = (
        found.groupBy("path")
        .agg(F.count("*").alias("n"), *members_hash)
        .groupBy("n", "hash0", "hash1")
        .agg(F.min("path").alias("path"))
        .select("path")
    )
    return stored(spark, found.join(stored(spark, kept, "similarity-kept"), "path"), "similarity-groups")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared shingles of every pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        first, end = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[first:end], column[first:end] - start] = 1
        out += held @ held.T
    return out


def link_group(path: int, group: pd.DataFrame, threshold: float, across: bool) -> pd.DataFrame:
    """Links found in one group: per set its linked texts and the least set it hangs together with.

    With `across`, two blocks of a large group meet, and only pairs of different sides count. Sets that met in several groups are linked in each, but counted in the first they share.
    """
    group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    sets = [np.frombuffer(content, np.uint64) for content in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if across:
        sides = group["side"].to_numpy()
        linked &= sides[:, None] != sides[None, :]
    paths = np.full((len(group), max(map(len, group["paths"]))), -1, np.int64)
    for row, (values, own) in enumerate(zip(paths, group["paths"], strict=True)):
        values[: len(own)] = own
    links = np.zeros(len(group), np.int64)
    left, right = np.nonzero(np.triu(linked))
    for start in range(0, len(left), 20_000):
        a, b = left[start : start + 20_000], right[start : start + 20_000]
        met = (paths[a][:, :, None] == paths[b][:, None, :]).any(axis=2) & (paths[a] != -1)
        first = paths[a, met.argmax(axis=1)] == path
        np.add.at(links, a[first], copies[b[first]])
        np.add.at(links, b[first], copies[a[first]])
    root, reached = np.arange(len(group)), None
    while reached is None or (reached != root).any():
        reached = root
        near = np.where(linked, root[None, :], len(group)).min(axis=1)
        root = np.minimum(root, near)
        root = root[root]
    out = pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})
    return out[linked.any(axis=1)]


def components(edges: DataFrame) -> DataFrame:
    """The least node each node hangs together with: node, root. `edges` has node and root.

    Alternates large-star and small-star steps until the edges are stars; nothing is collected. The
    least neighbours are stored before they are joined, so that Spark can split a node with many edges.
    """
    spark = edges.sparkSession
    edges = edges.where("node != root").distinct()
    before = None
    while True:
        edges = stored(spark, edges, "similarity-edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = stored(spark, least.select("node", F.least("node", "least").alias("least")), "similarity-least")
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = stored(spark, large, "similarity-large")
        least = stored(spark, large.groupBy("node").agg(F.min("root").alias("least")), "similarity-least")
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = small.union(least).where("node != root").distinct()


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every row of `docs(doc_id, text)`: doc_id, class_id, n_links.

    Two texts are linked if their sets of five-word shingles have a Jaccard similarity of at least
    `threshold`. Texts that hang together by links share a class, named after its smallest doc_id;
    a text like no other is a class of its own. `n_links` counts linked rows, copies included.
    Texts of fewer than five words are one shingle; those without words, and null, equal each
    other. A class whose rows all lack a doc_id has none either.
    """
    return text_classes(docs, threshold).select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each class, the row with the smallest doc_id."""
    kept = text_classes(docs, threshold).where("key = first_key").select(F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(kept, "_key").dropDuplicates(["_key"]).select(docs.columns)


def text_classes(docs: DataFrame, threshold: float) -> DataFrame:
    """What `near_duplicates` returns, with the key of every row and of the first row of its class."""
    docs = in_short_batches(docs)
    spark = docs.sparkSession
    runs = runs_needed(threshold)
    members = stored(spark, sketches(docs, runs * DEPTH), "similarity-sketches")
    sets = stored(
        spark,
        members.groupBy("set_key").agg(
            F.min("key").alias("node"),
            F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("samples").alias("samples"),
        ),
        "similarity-sets",
    )
    groups = path_groups(sets, runs)
    paths = groups.groupBy("node").agg(F.sort_array(F.collect_set("path")).alias("paths"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, unpack = WordHashes(), zstandard.ZstdDecompressor()
        for batch in batches:
            texts = [unpack.decompress(text) if text else b"" for text in batch.pop("text")]
            yield batch.assign(shingles=[shingles(text.split(), known).tobytes() for text in texts])

    texts = docs.select(row_key().alias("node"), packed("text").alias("text"))
    grouped_sets = (
        texts.join(paths.join(sets.select("node", "copies"), "node"), "node")
        .select("node", "copies", "paths", "text")
        .mapInPandas(read, "node long, copies long, paths array<long>, shingles binary")
    )
    # A group too large for one comparison is dealt into blocks, and every two blocks meet.
    blocks = F.ceil(F.col("size") / GROUP_SETS).cast("int")
    side = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = groups.select(
        "path", "node", side.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    ).select("path", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return link_group(key[0], group, threshold, across=key[1] != key[2])

    links = stored(
        spark,
        placed.join(grouped_sets, "node")
        .groupBy("path", "low", "high")
        .applyInPandas(compare, "node long, links long, root long"),
        "similarity-links",
    )
    roots = components(links.select("node", "root"))
    linked = sets.select("set_key", "node", "first", "copies").join(roots, "node", "left").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    classes = linked.groupBy("root").agg(F.min("first").alias("first"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    by_set = linked.drop("first").join(classes, "root").select(
        "set_key", F.col("first.doc_id").alias("class_id"), F.col("first.key").alias("first_key"), n_links.alias("n_links")
    )
    return members.select("doc_id", "key", "set_key").join(by_set, "set_key").drop("set_key")
