"""Best-fit packing of documents into training sequences, keeping conflicting documents apart.

No sequence holds two documents of one source or two copies of one text. Each open sequence
carries a bitmap of its sources and one of its clusters of copies; a document goes to the fullest
sequence that has room and shares no bit with it.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelake.llm.mixing import word_count

CAPACITY = 2_048
SHARD_PIECES = 8_192


class Bins:
    """Open sequences of one shard, ordered by the room left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        # Room left -> source bitmap -> sequences as (number, cluster bitmap).
        self.open: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.count = 0

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's first word in it."""
        for room in self.rooms[bisect_left(self.rooms, length) :]:
            for sources, bins in self.open[room].items():
                if sources & source:
                    continue
                for at, (number, clusters) in enumerate(bins):
                    if not clusters & cluster:
                        del bins[at]
                        self._tidy(room, sources)
                        self._put(room - length, sources | source, (number, clusters | cluster))
                        return number, self.capacity - room
        self._put(self.capacity - length, source, (self.count, cluster))
        self.count += 1
        return self.count - 1, 0

    def _put(self, room: int, sources: int, entry: tuple[int, int]) -> None:
        if room not in self.open:
            self.open[room] = {}
            insort(self.rooms, room)
        self.open[room].setdefault(sources, []).append(entry)

    def _tidy(self, room: int, sources: int) -> None:
        if not self.open[room][sources]:
            del self.open[room][sources]
        if not self.open[room]:
            del self.open[room]
            del self.rooms[bisect_left(self.rooms, room)]


def bits(values: Iterable) -> list[int]:
    """One bit for each distinct value, the same for equal values; none for null."""
    numbers: dict = {}
    return [
        0 if pd.isna(value) else 1 << numbers.setdefault(value, len(numbers)) for value in values
    ]


def piece_texts(docs: DataFrame, capacity: int) -> DataFrame:
    """Texts of all pieces, once for each document and text: doc_id as text, cluster, piece, text."""
    # Possessive, so that long pieces are matched without recursion.
    piece = rf"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){{1,{capacity}}}+"
    texts = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("cluster"), "text"
    ).dropDuplicates(["doc_id", "cluster"])
    pieces = texts.select(
        "doc_id",
        "cluster",
        F.posexplode_outer(F.regexp_extract_all("text", F.lit(piece), F.lit(0))).alias("piece", "text"),
    )
    # A text without words has one piece without any.
    return pieces.select(
        "doc_id",
        "cluster",
        F.coalesce("piece", F.lit(0)).alias("piece"),
        F.coalesce(F.btrim("text", F.lit(" \t\n\v\f\r")), F.lit("")).alias("text"),
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, with_text: bool = False) -> DataFrame:
    """Pack `docs(doc_id, text, source)` into sequences of at most `capacity` words.

    Returns doc_id, piece, first_word, n_words, sequence_id, offset: words [first_word,
    first_word + n_words) of the text stand at `offset` of the sequence. A text longer than a
    sequence is cut into full pieces and a rest, and every word is placed once. A text without
    words takes a place of length 0. Documents without a source conflict with no source. Rows
    that repeat a document are copies of one text, and so go to different sequences. `with_text`
    adds the words of each piece, with the white space between them, in `text`.

    Pieces are dealt at random into shards of about `SHARD_PIECES`, each packed longest first.
    """
    n_words = F.col("size")
    # Ids travel as text, as pandas turns whole numbers beside nulls into floats.
    pieces = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),
        "source",
        F.xxhash64("text").alias("cluster"),
        word_count(F.col("text")).alias("size"),
    ).select(
        "doc_id",
        "source",
        "cluster",
        "size",
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.ceil(n_words / capacity) - 1, F.lit(0)).cast("int"))
        ).alias("piece"),
    )
    first = F.col("piece").cast("long") * capacity
    pieces = pieces.select(
        "doc_id",
        "source",
        "cluster",
        "piece",
        first.alias("first_word"),
        F.least(n_words - first, F.lit(capacity)).alias("n_words"),
    )
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))
    placed_columns = ["doc_id", "cluster", "piece", "first_word", "n_words", "sequence_id", "offset"]

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_words", "doc_id", "piece"], ascending=[False, True, True])
        bins = Bins(capacity)
        places = [
            bins.place(length, source, cluster)
            for length, source, cluster in zip(
                group["n_words"].tolist(), bits(group["source"]), bits(group["cluster"]), strict=True
            )
        ]
        group["sequence_id"] = [key[0] * 2**24 + number for number, _ in places]
        group["offset"] = [offset for _, offset in places]
        return group[placed_columns]

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard")
    placed = pieces.groupBy(shard).applyInPandas(
        pack,
        "doc_id string, cluster long, piece int, first_word long, n_words long, sequence_id long, offset long",
    )
    if with_text:
        names = {name: f"of_{name}" for name in ("doc_id", "cluster", "piece")}
        same = [F.col(name).eqNullSafe(F.col(of)) for name, of in names.items()]
        placed = placed.join(piece_texts(docs, capacity).withColumnsRenamed(names), same).drop(*names.values())
    return placed.drop("cluster").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
