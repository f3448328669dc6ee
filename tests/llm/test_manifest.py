"""The manifest against trees built level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from profilelake.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a tree, and of every node its siblings from the bottom up."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined, joined_under = [], []
        for i in range(0, len(nodes), 2):
            for side, own in enumerate(under[i : i + 2]):
                for leaf in own:
                    proofs[leaf] += nodes[i : i + 2][1 - side : 2 - side] if len(nodes[i : i + 2]) == 2 else []
            joined.append(digest(*nodes[i : i + 2]))
            joined_under.append(sum(under[i : i + 2], []))
        nodes, under = joined, joined_under
    return nodes[0], proofs


def expected(rows):
    """(doc_id, leaf) -> (subroot, root, hash of the siblings) of rows (doc_id, lang, leaf)."""
    groups = {}
    for doc_id, lang, leaf in rows:
        groups.setdefault((lang is not None, (lang or "").encode()), []).append((doc_id is not None, doc_id or 0, leaf))
    subtrees = {name: tree([leaf for *_, leaf in sorted(members)]) for name, members in groups.items()}
    names = sorted(subtrees)
    root, above = tree([subtrees[name][0] for name in names])
    out = []
    for name, further in zip(names, above):
        subroot, proofs = subtrees[name]
        for (has_id, doc_id, leaf), proof in zip(sorted(groups[name]), proofs):
            out.append((doc_id if has_id else None, leaf, subroot, root, digest(*proof, *further)))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 12])
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 13, "de": 8, None: 1, "é": 5, "z": 2}])
def test_equals_trees_built_at_once(spark, monkeypatch, levels, sizes):
    # Small blocks make several rounds of block hashes.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_NODES", 1 << levels)
    numbers = iter(random.Random(3).sample(range(10_000), sum(sizes.values())))
    rows = [(next(numbers), lang, digest(str(i), str(lang))) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", digest("no id")), (None, "en", digest("no id")), (rows[0][0], "en", digest("same id"))]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    table = table.withColumns({name: F.lit("clash") for name in ("tree", "place", "size", "block", "root", "by", "part")})
    found = manifest.dataset_manifest(table, "lang", "doc_id")
    found = found.select("*", manifest.witness_hash("witness").alias("proof"), manifest.folded_root("leaf", "witness").alias("folded"))
    collected = found.collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in collected), key=str) == expected(rows)
    assert all(row.folded == row.root and row.size == "clash" for row in collected)


def test_changed_rows_lead_elsewhere(spark):
    rows = spark.range(20).withColumn("lang", F.lit("en")).withColumn("leaf", manifest.leaf_hash(F.col("id")))
    proofs = manifest.dataset_manifest(rows, "lang", "id").withColumn("other", manifest.leaf_hash(F.col("id") + 1))
    found = proofs.select("root", manifest.folded_root("other", "witness").alias("folded")).collect()
    assert len(found) == 20 and all(row.folded != row.root for row in found)


def test_leaves_tell_nulls_and_lengths_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", None), (None, None), ("-", "é")]
    table = spark.createDataFrame(rows, "x string, y string")
    leaves = [row[0] for row in table.select(manifest.leaf_hash(F.col("x"), F.col("y"))).collect()]
    part = lambda value: "-" if value is None else f"{len(value.encode())}:{value}"
    assert leaves == [digest(part(x), part(y)) for x, y in rows]
    assert len(set(leaves)) == len(rows)


def test_an_empty_table_stays_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.dataset_manifest(empty, "lang", "doc_id").collect() == []
