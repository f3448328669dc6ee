"""Spelling variants against a brute-force comparison of all words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from profilelake.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_chars=5, min_count=3):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    runs = [run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {w: n for w, n in Counter(runs).items() if n >= min_count and len(w) >= min_chars}
    forms, rows = {}, []
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best is not None and counts[best] >= 2 * n:
            forms[word] = best
        rows.append((word, n, len(near)))
    out = []
    for word, n, n_near in rows:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.append((word, form, root, n, n_near, counts.get(form)))
    return sorted(out)


def test_equals_comparing_all_words(spark):
    # Invented words: few letters, so that many are near each other, with accents and equal runs.
    rng = random.Random(5)
    stems = ["".join(rng.choices("abÀéÿ", k=rng.randint(4, 7))) for _ in range(60)]
    long = "ab" * 60
    words = [w for w in stems for _ in range(rng.choice((3, 3, 4, 6, 9, 20)))] + ["aaaaa"] * 3 + ["aaaaaa"] * 6
    # A chain: each word is the usual form of the one before.
    words += ["chain"] * 3 + ["chaine"] * 6 + ["chainee"] * 12 + ["chaineee"] * 30 + ["chaineeee"] * 60
    words += [long] * 3 + [long[:50] + long[51:]] * 7 + ["Straße", "straße", "STRAßE", "strasse"] * 3
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    texts += [None, "", "one-two", "œuvre \U0001f600uvre uvres"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns(
        {name: F.lit("clash") for name in ("word", "n", "near", "key", "root", "form")}
    )
    found = spelling_variants(docs).collect()
    assert sorted(map(tuple, found)) == expected(texts)
    assert any(row.form and row.form != row.root for row in found)


def test_no_frequent_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("lonely words here",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []


def test_long_texts_are_counted_in_parts_without_cutting_words(spark, monkeypatch):
    from profilelake.llm import spelling

    monkeypatch.setattr(spelling, "_PART_BYTES", 7)
    runs = [run for part in spelling.letter_runs("several words, none of which is cut") for run in part]
    assert runs == b"several words none of which is cut".split()
    assert count_words(spark.createDataFrame([("words " * 5,)], "text string")).collect() == [("words", 5)]
