"""Exact top-k search by inner product over integer term weights, with MaxScore pruning.

Every dimension is a query term with a posting list of the vectors' weights there. A term's score
bound is the most that the query's weight can make of the list's weights. The terms whose bounds
together cannot reach the k-th best score are non-essential: the essential lists are traversed
first, and the others are probed only for vectors that can still compete.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
TERM_STEP = 8
QUERY_BLOCK = 1_024

# Whole numbers below this are exact as floats, with which scores are faster to compute.
EXACT_FLOATS = 2.0**53


def scaled_weights(vector: Column, scale: int = 256) -> Column:
    """Integer weights floor(scale * x) of a vector; null if a component is null or not finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * F.lit(float(scale)))))


class Postings:
    """Posting lists of one shard's vectors, one for each dimension.

    A list is held as a column with a weight for each vector of the shard, zero where the vector
    has none. `tops` and `lows` are its largest and smallest weights, which bound what a term can
    add to a score.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.lists = np.ascontiguousarray(weights.T)
        self.tops = np.maximum(self.lists.max(axis=1), 0)
        self.lows = np.minimum(self.lists.min(axis=1), 0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, ties to smaller ids."""
        bounds = np.where(query > 0, query * self.tops, query * self.lows)
        terms = np.argsort(-bounds, kind="stable")
        # left[i]: the most that the terms from the i-th on can still add.
        left = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
        other = self.ids != query_id
        partial = np.zeros_like(self.lists[0])
        product = np.empty_like(partial)
        threshold, essential = -math.inf, 0
        while essential < len(terms) and left[essential] >= threshold:
            step = terms[essential : essential + TERM_STEP]
            for term in step:
                partial += np.multiply(self.lists[term], query[term], out=product)
            essential += len(step)
            threshold = max(threshold, self._reached(np.where(other, partial, -math.inf), query, k))
        rows = np.flatnonzero(other & (partial + left[essential] >= threshold))
        scores = partial[rows]
        for i in range(essential, len(terms)):
            scores += query[terms[i]] * self.lists[terms[i]][rows]
            competing = scores + left[i + 1] >= threshold
            rows, scores = rows[competing], scores[competing]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order].astype(np.int64)

    def _reached(self, partial: np.ndarray, query: np.ndarray, k: int) -> float:
        """The k-th best full score among the vectors that lead so far."""
        if len(partial) <= k + 1:
            return -math.inf
        leaders = np.argpartition(partial, -k)[-k:]
        return (self.weights[leaders] @ query).min()


def _matrix(weights: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(weights), width), np.int64)
    for row, values in zip(out, weights, strict=True):
        row[: len(values)] = values
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best partners of every query vector: query_id, rank (from 1), vec_id, score.

    `vectors` has an integer `vec_id` and integer `weights` (see `scaled_weights`); `is_query`
    marks the rows that are also queries. Rows with null id or weights take no part; a shorter
    vector counts as padded with zeros. Of rows that repeat an id, the one with the greatest
    weights counts. Scores are 64-bit integers.

    Blocks of queries meet shards of vectors of bounded size, each pair in a task of its own;
    the shards' answers are merged per query.
    """
    rows = (
        vectors.select("vec_id", "weights", is_query.alias("is_query"))
        .where(F.col("vec_id").isNotNull() & F.col("weights").isNotNull())
        .groupBy("vec_id")
        .agg(F.max(F.struct("weights", "is_query")).alias("row"))
        .select("vec_id", "row.weights", "row.is_query")
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards = max(1, math.ceil(n_rows / SHARD_ROWS))
    blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))
    key = F.xxhash64("vec_id")
    candidates = rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(key, F.lit(shards)).cast("int").alias("shard"),
        "vec_id",
        "weights",
    )
    queries = rows.where("is_query").select(
        F.pmod(key, F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        "vec_id",
        "weights",
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(asked["weights"].map(len).max(), held["weights"].map(len).max())
            wanted, weights = _matrix(asked["weights"], width), _matrix(held["weights"], width)
            if width * float(np.abs(wanted).max()) * float(np.abs(weights).max()) < EXACT_FLOATS:
                wanted, weights = wanted.astype(np.float64), weights.astype(np.float64)
            postings = Postings(held["vec_id"].to_numpy(), weights)
            for query_id, query in zip(asked["vec_id"], wanted, strict=True):
                ids, scores = postings.best(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat(found)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.groupBy("block", "shard")
        .cogroup(candidates.groupBy("block", "shard"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
