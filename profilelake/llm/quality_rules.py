"""Quality rules of documents: a decision list learned from labelled statistics, in Spark functions only.

Rules are learned one after another (sequential covering). A rule grows by the threshold that best
tells the bad rows from the good ones it still covers, on two thirds of the labelled rows; its last
conditions are then pruned while that serves it on the other third, and the rows it covers are set
aside for the next one. Every step is one aggregation of all labelled rows, and there are at most
MAX_RULES * (MAX_CONDITIONS + 1) steps; only counts per feature and threshold leave a task. The finished
list is an ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelake.session import fresh_path
from profilelake.sources.tables import read_table, write_table

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Thresholds tried per feature, rules, and conditions of a rule; a rule must be right about this
# share of the rows it covers, also of those it was not grown on.
CUTS = 32
MAX_RULES = 16
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9

# What rules can look at, as ratios of the statistics, so that long and short texts compare.
FEATURES = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_distinct_words"
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with the statistics of column `text`, all long; columns with their names are replaced.

    Words are `[^\\x20\\x09-\\x0D]+`. n_words; word_chars, their code points; n_symbols, characters of
    `[#*$%&|<>]`; n_lines, lines with a word; n_dup_lines, those equal to an earlier one;
    n_repeat_words, words in five-word windows that occur more than once in the text; n_capitals, upper-case
    letters; n_distinct_words. A null text has the statistics of an empty one, all 0.
    """
    kept = [c for c in docs.columns if c not in STATISTICS]
    text, words, windows = F.col("_text"), F.col("_words"), F.col("_windows")
    space = F.lit(" \t\n\x0b\f\r")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, space) != "")
    window = lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(WINDOW_WORDS)))
    starts = F.when(
        F.size(words) >= WINDOW_WORDS, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)
    ).otherwise(F.array().cast("array<bigint>"))
    return (
        docs.select(F.struct(*kept).alias("_kept"), F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", F.filter(F.split(F.btrim(text, space), f"{SPACE}+"), lambda word: word != ""))
        .withColumns({"_lines": lines, "_windows": starts})
        # Only texts with a repeated window are searched for the places of these.
        .withColumn("_ordered", F.when(F.size(F.array_distinct(windows)) < F.size(windows), _by_window(windows)))
        .select(
            "_kept.*",
            *(
                value.cast("long").alias(name)
                for name, value in {
                    "n_words": F.size(words),
                    "word_chars": F.length(F.array_join(words, "")),
                    "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
                    "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
                    "n_repeat_words": F.coalesce(_covered_words(F.col("_ordered")), F.lit(0)),
                    "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
                    "n_lines": F.size("_lines"),
                    "n_distinct_words": F.size(F.array_distinct(words)),
                }.items()
            ),
        )
    )


def _by_window(windows: Column) -> Column:
    """Hash and place of every window, equal ones side by side."""
    return F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("hash"), at.alias("at"))))


def _covered_words(ordered: Column) -> Column:
    """Words that stand in a window with an equal one beside it in `ordered`."""
    same = lambda window, other: F.coalesce(window["hash"] == F.get(ordered, other)["hash"], F.lit(False))
    repeated = F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1))
    starts = F.sort_array(F.transform(repeated, lambda window: window["at"]))
    # Each window adds the words after the end of the one before it.
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    step = lambda so_far, at: F.struct(
        (so_far["words"] + at + WINDOW_WORDS - F.greatest(at, so_far["end"])).alias("words"),
        (at + WINDOW_WORDS).alias("end"),
    )
    return F.aggregate(starts, nothing, step, lambda total: total["words"])


def fails_base_rules() -> Column:
    """Whether a text is too short, or too much of it repeats, to be judged by learned rules."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))


def feature(name: str) -> Column:
    """A feature from the statistics; 0 for a text without words."""
    part, whole = FEATURES[name]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    """A threshold on a feature: at least it, or below it."""

    name: str
    cut: float
    at_least: bool

    def holds(self) -> Column:
        return feature(self.name) >= self.cut if self.at_least else feature(self.name) < self.cut

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.at_least else '<'} {self.cut:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    """Whether a text meets all conditions of a rule."""
    return reduce(lambda a, b: a & b, (condition.holds() for condition in rule), F.lit(True))


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that covers a text, in words; null if none does. Rules are tried in order."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        chosen = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Up to CUTS thresholds per feature, from the least to the greatest value of bad and of good rows."""
    shares = F.array(*(F.lit(i / (CUTS // 2 - 1)) for i in range(CUTS // 2)))
    found = rows.agg(
        *(
            F.percentile_approx(F.when(F.col("good") == good, feature(name)), shares, 1000).alias(f"{name} {good}")
            for name in FEATURES
            for good in (False, True)
        )
    ).first()
    return {name: sorted({*(found[f"{name} False"] or ()), *(found[f"{name} True"] or ())}) for name in FEATURES}


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """How much surer a rule is of the bad rows it keeps, in bits (FOIL's measure)."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def with_ranges(rows: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """`rows` with `ranges`, which holds per feature the number of its thresholds that the value reaches."""
    reached = lambda name: F.size(F.filter(F.lit(cuts[name]), lambda cut: cut <= feature(name)))
    return rows.withColumn("ranges", F.struct(*(reached(name).alias(name) for name in cuts)))


def counts_by_range(rows: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Bad and good rows per feature and range; ranges that `rows` already has are not worked out again.

    Each task counts its own rows, so what it hands on is one count per range, however many it reads.
    """
    if "ranges" not in rows.columns:
        rows = with_ranges(rows, cuts)

    def counted(name: str) -> Column:
        # A value per range and label. The counts are exact, as all of these values are tracked.
        value, most = 2 * F.col("ranges")[name] + F.col("good").cast("int"), F.lit(2 * (len(cuts[name]) + 1))
        return F.map_from_entries(F.call_function("approx_top_k", value, most, most))

    def listed(name: str) -> Column:
        count = lambda value: F.coalesce(F.element_at(name, value), F.lit(0).cast("long"))
        return F.transform(
            F.sequence(F.lit(0), F.lit(len(cuts[name]))),
            lambda at: F.struct(
                F.lit(name).alias("feature"), at.alias("range"), count(2 * at).alias("bad"), count(2 * at + 1).alias("good")
            ),
        )

    return rows.agg(*(counted(name).alias(name) for name in cuts)).select(F.inline(F.flatten(F.array(*map(listed, cuts)))))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most on `rows`, from one count per feature and range of values."""
    counts = counts_by_range(rows, cuts).collect()
    best, most = None, 1e-9
    for name in FEATURES:
        held = {row.range: (row.bad, row.good) for row in counts if row.feature == name}
        bad_all, good_all = (sum(pair[side] for pair in held.values()) for side in (0, 1))
        if not bad_all or not good_all:
            return None
        bad, good = bad_all, good_all
        for place, cut in enumerate(cuts[name]):
            below = held.get(place, (0, 0))
            bad, good = bad - below[0], good - below[1]
            for at_least, kept in ((True, (bad, good)), (False, (bad_all - bad, good_all - good))):
                if (gain := _gain(*kept, bad_all, good_all)) > most:
                    best, most = Condition(name, cut, at_least), gain
    return best


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """The best beginning of a rule on rows it was not grown on, and its share of bad rows there."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(
        *(F.count_if(covers(start) & (F.col("good") == good)) for start in starts for good in (False, True))
    ).first()
    worth = lambda bad, good: (bad - good) / (bad + good) if bad + good else -1.0
    scores = [worth(counts[2 * i], counts[2 * i + 1]) for i in range(len(starts))]
    best = max(range(len(starts)), key=lambda i: (scores[i], -i))
    return starts[best], (scores[best] + 1) / 2


def learn_rules(statistics: DataFrame) -> list[Rule]:
    """Rules that find the bad rows of `statistics`, which has `text_statistics` and a boolean `good`.

    Rows without a label are left out. There are no rules if the labels are all alike, or if none is
    right often enough.
    """
    labelled = statistics.where("good IS NOT NULL").select("good", *STATISTICS)
    # Rows are dealt by content, so that the rules do not depend on the order of the rows.
    spark = statistics.sparkSession
    path, ranges_path = fresh_path(spark, "labelled-statistics"), fresh_path(spark, "labelled-ranges")
    write_table(labelled.withColumn("held_back", F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) == 0), path)
    rows = read_table(spark, path)
    cuts, rules = _thresholds(rows), []
    write_table(with_ranges(rows, cuts), ranges_path)
    rows = read_table(spark, ranges_path)
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(rows.where(~F.col("held_back") & covers(rule)), cuts)
            if condition is None:
                break
            rule = (*rule, condition)
        if not rule:
            break
        rule, precision = _pruned(rows.where("held_back"), rule)
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        rows = rows.where(~covers(rule))
    return rules


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of `docs(doc_id, text)` with its statistics and whether it is good enough to keep.

    `labels(doc_id, good)` tells good from bad for some documents, one row each; the rules are learned
    from those that pass the base rules. Adds base_failed, kept, and rule, the learned rule that a
    rejected text meets. Without labels only the base rules reject. Rows without doc_id are judged
    like all others; other columns of `docs` are left out.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "document-statistics")
    write_table(text_statistics(docs.select("doc_id", "text")).drop("text"), path)
    rows = read_table(spark, path).withColumn("base_failed", fails_base_rules())
    rules = learn_rules(rows.where("NOT base_failed").join(labels.select("doc_id", "good"), "doc_id"))
    judged = rows.withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
