"""Removal of passages that repeat anywhere in the corpus, found by level-wise doubling.

A window of 35 words can only repeat if the half-length windows in it repeat. So half-length
windows are counted first, and only around those that repeat are full-length windows counted.
Of the half-length windows, a full one needs a single witness: the one with the least hash. Equal
full windows have equal witnesses, so about one position in ten is counted at the first level, and
no repeat is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelake.llm.words import WordHashes, in_short_batches, slices, split_words, window_hashes
from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

WINDOW_WORDS = 35
BATCH_WINDOWS = 500_000
ADDED = ("n_words", "n_removed", "kept")
WINDOW_COLUMNS = ("key", "at", "hash")
WINDOW_SCHEMA = "key long, at int, hash long"


def sliding(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """`pick` (np.minimum or np.maximum) over every run of `length` values."""
    reached = 1
    while reached < length:
        step = min(reached, length - reached)
        values = pick(values[:-step], values[step:])
        reached += step
    return values


def witnesses(hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Positions of the least hash in some run of `span` hashes that begins where `starts` is true."""
    if len(hashes) < span:
        return np.empty(0, np.int64)
    least = np.where(starts[: len(hashes) - span + 1], sliding(np.minimum, hashes, span), 0)
    edge = np.zeros(span - 1, np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), span) == hashes)


def covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in any of the runs [first, end)."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.clip(first, 0, size), 1)
    np.add.at(steps, np.clip(end, 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def window_starts(marks: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Starts of the full windows that hold a half-length window at one of `marks`."""
    spare = length - math.ceil(length / 2)
    return np.flatnonzero(covered(marks - spare, marks + 1, n_words - length + 1))


def half_windows(docs: DataFrame, length: int) -> DataFrame:
    """The witness windows of every document: key, at (word position), hash."""
    half = math.ceil(length / 2)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["key"].to_numpy()
            for part in slices(texts):
                words, bounds = known.of([split_words(text) for text in texts[part]])
                hashes = window_hashes(words, half)
                sizes = np.diff(bounds)
                left = np.repeat(bounds[1:], sizes) - np.arange(len(words))
                at = witnesses(hashes, left >= length, length - half + 1)
                owner = np.searchsorted(bounds, at, side="right") - 1
                yield pd.DataFrame(
                    {
                        "key": keys[part][owner],
                        "at": (at - bounds[owner]).astype(np.int32),
                        "hash": hashes[at].view(np.int64),
                    }
                )

    return docs.mapInPandas(read, WINDOW_SCHEMA)


def full_windows(docs: DataFrame, length: int) -> DataFrame:
    """Full-length windows around the marked half-length ones: key, at, hash.

    `docs` has key, packed (the compressed text) and marks.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, unpack = WordHashes(), zstandard.ZstdDecompressor()
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            held = 0
            for key, packed, marks in zip(batch["key"], batch["packed"], batch["marks"], strict=True):
                words, _ = known.of([unpack.decompress(packed).split()])
                at = window_starts(np.asarray(marks, np.int64), len(words), length)
                hashes = window_hashes(words, length)[at].view(np.int64)
                found.append((np.full(len(at), key), at.astype(np.int32), hashes))
                held += len(at)
                if held >= BATCH_WINDOWS:
                    yield pd.DataFrame(dict(zip(WINDOW_COLUMNS, map(np.concatenate, zip(*found)))))
                    found, held = [], 0
            if found:
                yield pd.DataFrame(dict(zip(WINDOW_COLUMNS, map(np.concatenate, zip(*found)))))

    return docs.select("key", "packed", "marks").mapInPandas(read, WINDOW_SCHEMA)


@F.pandas_udf(T.BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts compressed for their way through a shuffle."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return pd.Series([None if text is None else compress(text.encode()) for text in texts], dtype=object)


def positions(windows: DataFrame, name: str) -> DataFrame:
    """The positions of each document's windows as a list in column `name`."""
    return windows.groupBy("key").agg(F.collect_set("at").alias(name))


def repeated_windows(windows: DataFrame) -> DataFrame:
    """The windows whose hash occurs more than once.

    Their hashes are stored before the join: Spark splits one that a large share of the texts has over
    several tasks only if the join does not follow a grouping by the same key.
    """
    path = fresh_path(windows.sparkSession, "repeated-hashes")
    write_table(windows.groupBy("hash").count().where("count > 1").select("hash"), path)
    return windows.join(read_table(windows.sparkSession, path), "hash")


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with n_words, n_removed and kept, the text without words of repeated windows.

    Words are `[^\\x20\\x09-\\x0D]+`, unchanged. A window of `length` words repeats if its words
    also start anywhere else in the corpus, in the same document too; every copy is removed.
    `kept` is the text itself where nothing was removed, else the kept words joined by one space.
    A null text has no words and stays null. Rows equal in doc_id and text are copies of each
    other. Columns of `docs` with the names of the added ones are replaced.
    """
    docs = in_short_batches(docs)
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("key"), "text")

    halves = half_windows(texts, length)
    path = fresh_path(spark, "repeated-half-windows")
    write_table(positions(repeated_windows(halves), "marks"), path)
    marks = read_table(spark, path)

    # Most windows around a repeated half repeat as well, so only the exceptions are sent back.
    # Equal rows share a key, but each is counted, which makes their windows repeats.
    marked_texts = texts.select("key", packed("text").alias("packed")).join(marks, "key")
    lone = (
        full_windows(marked_texts, length)
        .groupBy("hash")
        .agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
        .where("n = 1")
    )
    found = marks.join(positions(lone, "lone"), "key", "left").withColumnsRenamed(
        {"key": "_key", "marks": "_marks", "lone": "_lone"}
    )

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, marks: pd.Series, lone: pd.Series) -> pd.DataFrame:
        rows = []
        unpack = zstandard.ZstdDecompressor().decompress
        for text, marked, excepted in zip(texts, marks, lone, strict=True):
            content = b"" if text is None else unpack(text)
            words, n_removed = content.split(), 0
            if marked is not None:
                starts = window_starts(np.asarray(marked, np.int64), len(words), length)
                if excepted is not None:
                    starts = np.setdiff1d(starts, np.asarray(excepted, np.int64))
                removed = covered(starts, starts + length, len(words))
                if n_removed := int(removed.sum()):
                    content = b" ".join(word for word, gone in zip(words, removed, strict=True) if not gone)
            rows.append((len(words), n_removed, None if text is None else content.decode()))
        return pd.DataFrame(rows, columns=list(ADDED))

    return (
        docs.drop(*ADDED)
        .withColumns({"_key": key, "_packed": packed("text")})
        .drop("text")
        .join(found, "_key", "left")
        .withColumn("_kept", keep("_packed", "_marks", "_lone"))
        .select(*(name for name in docs.columns if name not in (*ADDED, "text")), "_kept.*")
    )
