"""Words of texts as arrays of hashes, the common ground of the operators that compare passages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame

# Texts are worked on in slices of about this many characters, which bounds a task's memory
# however many rows an Arrow batch holds. A longer text is a slice of its own.
SLICE_CHARS = 1_000_000

# Rows that travel to Python together. Spark's default suits rows of a few numbers; of long texts,
# so many fill tens of megabytes several times over, in the executor and in its Python workers.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_DEFAULT_BATCH_ROWS = "10000"

_CACHED_WORDS = 200_000
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
_SHIFT = np.uint64(29)


def in_short_batches(texts: DataFrame) -> DataFrame:
    """`texts`, for work in Python: sets shorter Arrow batches in a session that has the default."""
    conf = texts.sparkSession.conf
    if conf.get(_BATCH_SETTING) == _DEFAULT_BATCH_ROWS:
        conf.set(_BATCH_SETTING, BATCH_ROWS)
    return texts


def slices(texts: Sequence[str | None], max_chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of `texts` holding about `max_chars` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > max_chars:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def split_words(text: str | None) -> list[bytes]:
    """The words `[^\\x20\\x09-\\x0D]+` of a text in UTF-8; none for null."""
    return (text or "").encode().split()


class WordHashes(dict):
    """64-bit hashes of words, remembered while the vocabulary is small."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value

    def of(self, texts: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in a row, and the bounds of each text within them."""
        bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(words) for words in texts], out=bounds[1:])
        hashes = np.fromiter(
            map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(bounds[-1])
        )
        return hashes, bounds


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows' hashes; the order matters."""
    mixed = left * _A
    mixed += (right ^ (right >> _SHIFT)) * _B
    mixed ^= mixed >> _HALF
    return mixed


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of `length` consecutive words, built by doubling the window."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    hashes, reached = words, 1
    while reached < length:
        step = min(reached, length - reached)
        hashes = combine(hashes[:-step], hashes[step:])
        reached += step
    return hashes
