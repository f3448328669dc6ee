"""Spelling variants: words that differ by one letter from a much more frequent one.

Letters are hashed to a few symbols, so that few strings are one edit away from a word. The
one-edit neighbourhood of every reduced word is joined with the reduced vocabulary, and what meets
there is verified on the original words. Of two neighbouring reduced words only one lists the
other: the longer one by a deletion, or the one whose replaced symbol is greater; an insertion is
the deletion read from the other side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelake.llm.words import in_short_batches
from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

MIN_CHARS = 5
MIN_COUNT = 3
MIN_RATIO = 2
SYMBOLS = 8

# A reduced neighbour travels with its word, unless the word is longer than this; then it travels
# with the word's key, so that a very long word is not repeated for each of its letters.
CARRIED_CHARS = 64

# Letters A-Z, a-z and U+00C0 to U+00FF, each one byte in Latin-1.
LETTERS = re.compile(rb"[A-Za-z\xc0-\xff]+")
_NO_LETTER = re.compile(rb"[^A-Za-z\xc0-\xff]")
_PART_BYTES = 4_000_000
_COUNTED_WORDS = 300_000
_BLOCK_LETTERS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def letter_runs(text: str | None) -> Iterator[list[bytes]]:
    """The maximal runs of letters in a text, in Latin-1, a bounded part of the text at a time."""
    content = (text or "").encode("latin-1", "replace")
    start = 0
    while start < len(content):
        gap = _NO_LETTER.search(content, start + _PART_BYTES)
        end = gap.start() if gap else len(content)
        yield LETTERS.findall(content, start, end)
        start = end


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the whole texts and how often they occur: word, n.

    A word is a maximal run of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z lower-cased, of at
    least `min_chars` letters and `min_count` occurrences. Null and empty texts have none; every
    row of `docs(text)` counts, repeated rows too. Each task counts its words before the shuffle.
    """

    def table(counts: Counter) -> pd.DataFrame:
        words = pd.Series([word.decode("latin-1") for word in counts], dtype=object)
        return pd.DataFrame({"word": words, "n": pd.Series(list(counts.values()), dtype=np.int64)})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for runs in letter_runs(text):
                    # bytes.lower() changes A-Z alone.
                    counts.update(b" ".join(runs).lower().split(b" "))
                if len(counts) >= _COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    counted = in_short_batches(docs.select("text")).mapInPandas(read, "word string, n long")
    long_enough = counted.where(F.length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in `words` and their symbols, 1 to SYMBOLS."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, -(-len(places) * int(length) // _BLOCK_LETTERS)):
            if len(part):
                letters = "".join(words[i] for i in part).encode("utf-32-le", "surrogatepass")
                codes = np.frombuffer(letters, np.uint32).reshape(len(part), length).astype(np.uint64)
                yield part, (codes * np.uint64(2654435761) >> np.uint64(13)) % np.uint64(SYMBOLS) + np.uint64(1)


def _weighted(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of every place, and each symbol times the weight of its place. The sum of these over
    a word is the key of its reduced form."""
    weights = np.full(symbols.shape[1], _BASE)
    weights[0] = 1
    weights = np.multiply.accumulate(weights)[::-1]
    return weights, symbols * weights


def reduced_keys(words: list[str]) -> np.ndarray:
    """Key of the reduced form of every word; words with equal reduced forms have equal keys."""
    keys = np.empty(len(words), np.uint64)
    for places, symbols in _by_length(words):
        keys[places] = _weighted(symbols)[1].sum(axis=1, dtype=np.uint64)
    return keys


def neighbour_keys(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the reduced forms one edit below those of the words, in blocks: places in `words`, keys.

    A form is below another if it lacks one of its symbols or has a smaller symbol in one place.
    """
    for places, symbols in _by_length(words):
        weights, terms = _weighted(symbols)
        keys = terms.sum(axis=1, dtype=np.uint64)
        for symbol in range(1, SYMBOLS):
            row, at = np.nonzero(symbols > symbol)
            yield places[row], keys[row] - (symbols[row, at] - np.uint64(symbol)) * weights[at]
        # Leaving out any symbol of a run of equal ones gives the same form, so its last one goes.
        last = np.ones(symbols.shape, bool)
        last[:, :-1] = symbols[:, 1:] != symbols[:, :-1]
        row, at = np.nonzero(last)
        until = np.cumsum(terms, axis=1, dtype=np.uint64)
        before = (until - terms) * _INVERSE
        yield places[row], (before + keys[:, None] - until)[row, at]


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Words of `vocabulary(word, n)` that differ by exactly one inserted, deleted or replaced code
    point, both ways round: word, n, near, near_n. `vocabulary` is a stored table, each word once."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(reduced_keys(batch.column(0).to_pylist()).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, *batch.columns], ["key", "near", "near_n"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for places, keys in neighbour_keys(words):
                columns = [column.take(pa.array(places)) for column in batch.columns]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *columns], ["key", *batch.schema.names])

    reduced = vocabulary.select("word", "n").mapInArrow(own, "key long, near string, near_n long")
    is_long = F.length("word") > CARRIED_CHARS
    short = vocabulary.where(~is_long).select("word", "n").mapInArrow(around, "key long, word string, n long")
    # Only the numbers of long words are repeated; the words are joined to what they met.
    numbered = vocabulary.where(is_long).select("word", "n", F.xxhash64("word").alias("id"))
    long = numbered.select("word", "id").mapInArrow(
        lambda batches: (batch.drop_columns(["word"]) for batch in around(batches)), "key long, id long"
    )
    alike = reduced.withColumnsRenamed({"near": "word", "near_n": "n"})
    met = (
        short.join(reduced, "key")
        .unionByName(long.join(reduced, "key").join(numbered, "id").drop("id"))
        .unionByName(alike.join(reduced, "key").where("near < word"))
        .where(F.levenshtein("word", "near", 1) == 1)
    )
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select(F.inline(F.array(there, back)))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each word of `forms(word, form)` ends when forms are followed: word, root.

    Every step doubles the way that is known, so few steps reach the end of any chain.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = fresh_path(spark, "spelling-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = roots.join(onward, "root", "left")
        write_table(step.select("word", F.coalesce("further", "root").alias("root"), "further"), path)
        stored = read_table(spark, path)
        roots = stored.select("word", "root")
        if stored.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Every frequent word of `docs(text)` with its usual form: word, form, root, n, n_near, form_n.

    See `count_words` for what a word is. `n_near` counts the words one edit away. The form is the
    most frequent of them (of equals the first in code-point order), if it occurs at least
    `min_ratio` times (more than once) as often as the word; else form and form_n are null. `root`
    is where the forms lead in the end, the word itself if it has none. Tables without text or
    without frequent words give no rows; other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "vocabulary")
    write_table(count_words(docs, min_chars, min_count), path)
    vocabulary = read_table(spark, path)
    better: Column = F.when(F.col("near_n") >= min_ratio * F.col("n"), F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(better).alias("best"))
    path = fresh_path(spark, "spelling-forms")
    write_table(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.col("best.near").alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            (-F.col("best.order")).alias("form_n"),
        ),
        path,
    )
    forms = read_table(spark, path)
    roots = last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
