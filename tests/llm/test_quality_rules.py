"""Text statistics against plain Python, and the learned rules on labelled texts held out of training."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from profilelake.llm.quality_rules import (
    CUTS,
    FEATURES,
    STATISTICS,
    counts_by_range,
    feature,
    judge_documents,
    learn_rules,
    text_statistics,
)
from profilelake.sources.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_capitals": sum(c.isupper() for c in text),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
    }


def test_statistics_equal_plain_python(spark):
    # Invented texts.
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "a b c d e", "a a a a a a a", "x\n x\nx\n\nx ", "é # É|\x0b<b> z", "one two\r\none two\r\n"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "D$ "], k=rng.randint(5, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumns({name: F.lit("clash") for name in ("n_words", "words", "lines")})
    rows = text_statistics(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = statistics(texts[row.doc_id])
        assert {name: row[name] for name in wanted} == wanted, texts[row.doc_id]


def test_rules_find_what_the_labels_say(spark):
    # Made-up texts: bad ones hold many symbols, or shout; good ones hold one symbol at most.
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(40)]
        kind = i % 6
        if kind == 0:
            words = [word + "$$" for word in words]
        if kind == 1:
            words = [word.upper() for word in words]
        rows.append((i, " ".join(words) + " #" * (i % 2), None if i % 5 == 0 else kind > 1, kind > 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean, truth boolean").repartition(3)
    found = {row.doc_id: row for row in judge_documents(table, table).collect()}
    assert len(found) == len(rows)
    # Thresholds come from labelled rows, so a few others may lie beyond them.
    assert sum(found[i].kept == truth for i, _, _, truth in rows) >= 0.98 * len(rows), {row.rule for row in found.values()}
    assert {row.rule.split()[0] for row in found.values() if row.rule} == {"symbols_per_char", "capitals_per_char"}


def test_tasks_hand_on_counts_and_not_rows(spark):
    # Made-up statistics.
    rows = spark.range(0, 6000, 1, 3).select(
        (F.col("id") % 3 == 0).alias("good"), *((F.col("id") % (7 + i)).alias(name) for i, name in enumerate(STATISTICS))
    )
    cuts = {name: [0.0, 0.5, 1.0, 2.5] for name in FEATURES}
    counts = counts_by_range(rows, cuts).collect()
    assert len(counts) <= 3 * len(FEATURES) * 5
    found, wanted = Counter(), Counter()
    for row in counts:
        found.update({(row.feature, row.range, False): row.bad, (row.feature, row.range, True): row.good})
    for row in rows.select("good", *(feature(name).alias(name) for name in FEATURES)).collect():
        wanted.update((name, sum(row[name] >= cut for cut in cuts[name]), row.good) for name in FEATURES)
    assert +found == wanted


def test_counts_are_exact_and_need_no_python_workers(spark, capsys):
    # Made-up statistics whose features fill every range of as many thresholds as are ever tried.
    rows = spark.range(0, 20_000, 1, 7).select(
        (F.col("id") % 3 == 0).alias("good"),
        *((1 + F.col("id") * (5 + i) % (90 + i)).alias(name) for i, name in enumerate(STATISTICS)),
    )
    cuts = {name: [(i + 1) / 16 for i in range(CUTS)] for name in FEATURES}
    counts = counts_by_range(rows, cuts)
    counts.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan
    found = {(row.feature, row.range): (row.bad, row.good) for row in counts.collect()}
    assert len(found) == len(FEATURES) * (CUTS + 1)
    wanted = Counter()
    for row in rows.select("good", *(feature(name).alias(name) for name in FEATURES)).collect():
        wanted.update((name, sum(row[name] >= cut for cut in cuts[name]), row.good) for name in FEATURES)
    assert found == {key: (wanted[*key, False], wanted[*key, True]) for key in found}
    assert sum(map(sum, found.values())) == 20_000 * len(FEATURES)


def test_labels_of_one_kind_give_no_rules(spark):
    docs = spark.createDataFrame([(i, f"some words of text number {i} with ten words in all") for i in range(20)], "doc_id long, text string")
    for good in (True, False, None):
        labelled = text_statistics(docs).withColumn("good", F.lit(good).cast("boolean"))
        assert learn_rules(labelled) == []
    assert learn_rules(labelled.limit(0)) == []
    odd = docs.union(spark.createDataFrame([(None, None), (None, "short"), (1, None)], docs.schema))
    judged = judge_documents(odd, odd.select("doc_id", F.lit(True).alias("good")).limit(0)).collect()
    assert sorted(row.kept for row in judged) == [False] * 3 + [True] * 20


def test_held_out_labels_are_met(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    labels = labels.withColumns({"good": F.col("quality") == 1, "held_out": F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0})
    judged = judge_documents(docs, labels.where("NOT held_out")).join(labels.where("held_out"), "doc_id").where("NOT base_failed")
    right, n = judged.agg(F.count_if(F.col("kept") == F.col("good")), F.count("*")).first()
    assert n > 80 and right / n >= 0.95
