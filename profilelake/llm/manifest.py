"""Merkle manifest: a hash of every row and of the whole dataset, and the proof that joins them.

Rows are appended to a tree in order, one subtree per group. While a subtree is open, each of its
rows holds a partial witness: the siblings on its way up so far. When the next sibling is complete,
both witnesses grow by the other's hash. Tasks do this for aligned blocks of rows; the hashes of the
blocks are then appended to a tree of their own in the same way, until a group has one left, and last the
hashes of the groups. A row's witness in its block is extended by that of the block, and so on up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

# Nodes in a block, and the levels of the tree above them. Every block but a group's last is full.
BLOCK_LEVELS = 12
BLOCK_NODES = 1 << BLOCK_LEVELS

# monotonically_increasing_id() holds the row's number in its task below bit 33.
_ROW_INDEX_MASK = (1 << 33) - 1


def node_hash(*children: str) -> str:
    """Hash of a node from its children's hashes: SHA-256 of their hex digits, in hex."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: SHA-256 over its columns, each as its length in bytes, a colon and its value,
    or `-` if null. Numbers are written in decimal."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


class OpenSubtrees:
    """A tree that grows by appended nodes; every node's witness grows with it.

    Complete subtrees wait for a sibling of their size, the largest first. A witness lists, from the
    bottom up, `<` or `>` and the hash of the sibling that stands left or right, or `=` for none.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[tuple[int, int, str]] = []  # level, first node, hash

    def append(self, node: str) -> None:
        """Add the next node and join all subtrees that it completes."""
        self._open.append((0, len(self.witnesses), node))
        self.witnesses.append([])
        while len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
            self._join()

    def _join(self) -> None:
        level, middle, right = self._open.pop()
        _, first, left = self._open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(">" + right)
        for witness in self.witnesses[middle:]:
            witness.append("<" + left)
        self._open.append((level + 1, first, node_hash(left, right)))

    def close(self, levels: int | None = None) -> str:
        """Hash at the top: `levels` up, or where a single node is left. A node without a sibling is
        hashed alone."""
        while len(self._open) > 1 or (levels is not None and self._open[0][0] < levels):
            level, first, node = self._open.pop()
            if self._open and self._open[-1][0] == level:
                self._open.append((level, first, node))
                self._join()
                continue
            for witness in self.witnesses[first:]:
                witness.append("=")
            self._open.append((level + 1, first, node_hash(node)))
        return self._open[0][2]


def steps(witness: str) -> Iterator[tuple[str, str]]:
    """The levels of a witness given as text: its mark and the sibling's hash (empty for none)."""
    at = 0
    while at < len(witness):
        end = at + 1 + 64 * (witness[at] != "=")
        yield witness[at], witness[at + 1 : end]
        at = end


@F.pandas_udf(T.StringType())
def folded_root(leaves: pd.Series, witnesses: pd.Series) -> pd.Series:
    """The root that each leaf leads to with its witness; it is the dataset's if the row is unchanged."""
    roots = []
    for node, witness in zip(leaves, witnesses, strict=True):
        for mark, sibling in steps(witness):
            node = node_hash(sibling, node) if mark == "<" else node_hash(node, sibling)
        roots.append(node)
    return pd.Series(roots, dtype=object)


@F.pandas_udf(T.StringType())
def witness_hash(witnesses: pd.Series) -> pd.Series:
    """Hash of all siblings of a witness, from the bottom up."""
    return pd.Series([node_hash(*(sibling for _, sibling in steps(w))) for w in witnesses], dtype=object)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with place, each row's number in its `tree` from 0 in ascending `order`, and size, the
    rows of its tree.

    Rows are sorted over all tasks, so a tree may span many of them. Only the counts per task and tree
    are summed up, and each row is joined with those of its own task.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("tree", *order)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_INDEX_MASK))
    ordered = _stored(ordered.withColumns({"part": F.spark_partition_id(), "at": at}), "manifest-order")
    counts = ordered.groupBy("part", "tree").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offset = (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset")
    offsets = _stored(counts.select("part", "tree", offset, F.sum("n").over(whole).alias("size")), "manifest-offsets")
    numbered = ordered.join(offsets, ["part", "tree"]).withColumn("place", F.col("at") + F.col("offset"))
    return numbered.drop("part", "at", "offset")


def _per_block(nodes: DataFrame, read: Callable[[pa.Table, OpenSubtrees, str], dict], schema: str) -> DataFrame:
    """Grow the subtree of every block of `nodes(tree, block, place, size, leaf, ...)`; `read` gives the
    columns of `schema` from the block's rows, its subtree and the hash at its top."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        subtree = OpenSubtrees()
        for node in block["leaf"].to_pylist():
            subtree.append(node)
        # All of a tree's blocks reach the same level, unless it has a single one.
        top = subtree.close(BLOCK_LEVELS if block["size"][0].as_py() > BLOCK_NODES else None)
        return pa.table(read(block, subtree, top))

    return nodes.groupBy("tree", "block").applyInArrow(grow, schema)


def _with_witness(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`nodes(tree, place, size, leaf, ...)` with witness, subroot and root.

    `finish` gives these for the trees' own hashes, in a table like `nodes` with a row per tree.
    """
    blocks = nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))
    tops = _stored(
        _per_block(
            blocks.select("tree", "block", "place", "size", "leaf"),
            lambda block, _, top: {
                "tree": block["tree"][:1],
                "place": block["block"][:1],
                "size": [-(-block["size"][0].as_py() // BLOCK_NODES)],
                "leaf": [top],
            },
            "tree string, place long, size long, leaf string",
        ),
        "manifest-blocks",
    )
    above = finish(tops) if tops.where("size > 1").isEmpty() else _with_witness(tops, finish)
    above = _stored(
        above.select("tree", F.col("place").alias("block"), F.col("witness").alias("further"), "subroot", "root"),
        "manifest-witnesses",
    )
    joined = blocks.join(above, ["tree", "block"])
    kept = [c for c in joined.columns if c != "further"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in joined.select(kept).schema)

    def extended(block: pa.Table, subtree: OpenSubtrees, top: str) -> dict:
        further = block["further"][0].as_py()
        witnesses = ["".join(witness) + further for witness in subtree.witnesses]
        return {name: block[name] for name in kept} | {"witness": pa.array(witnesses, pa.string())}

    return _per_block(joined, extended, f"{schema}, witness string").drop("block")


def _across_trees(tops: DataFrame) -> DataFrame:
    """Witness and root of every tree in the tree over all of them: `tops` has a row per tree."""
    named = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf")
    # Nothing is above the last tree: its own hash is the root.
    last = lambda top: top.withColumns({"witness": F.lit(""), "subroot": F.col("leaf"), "root": F.col("leaf")})
    proofs = _with_witness(placed(named, ["name"]), last)
    return proofs.select(F.col("name").alias("tree"), F.lit(0).alias("place"), "witness", F.col("leaf").alias("subroot"), "root")


def dataset_manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add subroot, root and witness to `rows`, whose column `leaf` holds their hashes.

    The rows of each value of `group`, a text column, stand in ascending `order`. Every two
    consecutive hashes become their common hash and a last single one its own, until one is left,
    the group's subroot. The subroots, in byte order of their groups, become the root in the same way.
    Nulls of both columns come first, and rows equal in order stand by leaf. An empty table stays
    empty. With `folded_root`, a row's leaf and witness lead to the root again.
    """
    # Other columns of any name travel in one of their own.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree")
    added = ("subroot", "root", "witness")
    kept = F.struct(*(c for c in rows.columns if c not in added)).alias("kept")
    # Stored first, as sorting by range reads its input twice, and hashing whole rows costs most.
    packed = _stored(rows.select(tree, F.col(order).alias("by"), "leaf", kept), "manifest-leaves")
    proofs = _with_witness(placed(packed, ["by", "leaf"]), _across_trees)
    return proofs.select("kept.*", *added)
