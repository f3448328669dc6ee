"""Licence scan: notice phrases and SPDX identifier tags found in one pass over each text.

An Aho-Corasick automaton finds every phrase of the notice table and every identifier tag at
once. The expression after a tag (`MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`) is read
with the shunting-yard method.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

# Phrases every scan counts, as words of lower-cased text, with the label each stands for.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Further notices; they add labels but are not counted as base places.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0": "cc0",
    "public domain": "public-domain",
}

# How far a licence restricts reuse, by the start of its identifier, from 0 (free) to 1 (none
# allowed). The longest matching start counts.
RESTRICTION = {
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "bsl": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5

_TAG = "spdx license identifier"
_TAG_TEXT = re.compile(r"SPDX-License-Identifier[ \t]*:", re.IGNORECASE)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z and turns every ASCII byte that is no word character into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)

SCAN_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def restriction(label: str) -> float:
    """How far the licence `label` restricts reuse, from 0 to 1."""
    starts = [start for start in RESTRICTION if label.startswith(start)]
    return RESTRICTION[max(starts, key=len)] if starts else UNKNOWN_RESTRICTION


def expression_tokens(text: str, start: int) -> list[str]:
    """Tokens of the licence expression at `start`, up to the first that cannot continue it."""
    tokens: list[str] = []
    depth, operand_next = 0, True
    while found := _TOKEN.match(text, start):
        token = found[1].lower()
        if operand_next and token == "(":
            depth += 1
        elif operand_next and token != ")" and token not in _PRECEDENCE:
            operand_next = False
        elif not operand_next and token in _PRECEDENCE:
            operand_next = True
        elif not operand_next and token == ")" and depth:
            depth -= 1
        else:
            break
        tokens.append(token)
        start = found.end()
    while tokens and (tokens[-1] in _PRECEDENCE or tokens[-1] == "("):
        tokens.pop()
    return tokens


def evaluate(tokens: list[str]) -> tuple[set[str], float]:
    """Licences named by an expression, and the restriction it leaves to the user.

    `OR` lets the user choose the freer side, `AND` binds them to the stricter one, and the
    exception after `WITH` loosens its licence by a tenth. An unclosed bracket closes at the end.
    """
    values: list[tuple[set[str], float]] = []
    pending: list[str] = []

    def apply() -> None:
        operator = pending.pop()
        if operator == "(":
            return
        (right, strict_right), (left, strict_left) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, max(0.0, strict_left - 0.1)))
        else:
            choose = min if operator == "or" else max
            values.append((left | right, choose(strict_left, strict_right)))

    for token in tokens:
        if token == "(":
            pending.append(token)
        elif token == ")":
            while pending[-1] != "(":
                apply()
            pending.pop()
        elif token in _PRECEDENCE:
            while pending and _PRECEDENCE.get(pending[-1], 0) >= _PRECEDENCE[token]:
                apply()
            pending.append(token)
        else:
            values.append(({token}, restriction(token)))
    while pending:
        apply()
    return values[-1] if values else (set(), 0.0)


def phrase_automaton() -> ahocorasick.Automaton:
    """Automaton of all phrases, each closed in spaces so that it only matches whole words."""
    automaton = ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | BASE_PHRASES | {_TAG: ""}).items():
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, phrase in BASE_PHRASES))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One text's row of `SCAN_SCHEMA`."""
    words = (text or "").encode().translate(_FOLD).split()
    joined = f" {b' '.join(words).decode()} "
    n_base, first, last = 0, None, None
    base: set[str] = set()
    found: set[str] = set()
    tagged, seen, spaces = False, 0, 0
    for end, (length, label, is_base) in automaton.iter(joined):
        if not label:
            tagged = True
            continue
        found.add(label)
        if is_base:
            spaces += joined.count(" ", seen, end)
            seen = end
            start = spaces - length
            base.add(label)
            n_base += 1
            first = start if first is None else min(first, start)
            last = start if last is None else max(last, start)
    score = max(map(restriction, found), default=0.0)
    if tagged:
        for tag in _TAG_TEXT.finditer(text):
            named, strict = evaluate(expression_tokens(text, tag.end()))
            found |= named
            score = max(score, strict)
    return (
        len(words), n_base, first, last, ",".join(sorted(base)), ",".join(sorted(found)), score,
    )


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every text, one row per row of `docs`.

    Words are runs of digits, letters and non-ASCII characters of the text with A-Z lower-cased.
    `n_base`, `first_word` and `last_word` tell of the places of `BASE_PHRASES`; `labels` also
    holds the other notices and the licences of identifier tags. `score` is how far the strictest
    finding restricts reuse (0: nothing found, or free; 1: all rights reserved). A null text
    counts as empty; other columns of `docs` are left out.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = phrase_automaton()
        names = [field.split()[0] for field in SCAN_SCHEMA.split(", ")]
        for batch in batches:
            rows = [scan_text(text, automaton) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=names, index=batch.index)
            out[["first_word", "last_word"]] = out[["first_word", "last_word"]].astype("Int64")
            out.insert(0, "id", batch["id"])
            yield out

    # Ids travel as text, as pandas turns whole numbers beside nulls into floats.
    rows = docs.select(docs[id_column].cast("string").alias("id"), docs[text_column].alias("text"))
    found = rows.mapInPandas(scan, f"id string, {SCAN_SCHEMA}")
    kind = docs.schema[id_column].dataType
    return found.withColumn("id", found["id"].cast(kind)).withColumnRenamed("id", id_column)
