"""Exact distributed ranking and top fractions against sorting in Python."""

import random
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profilelake.operators import ranking


def _key(row):
    score, name = row
    return (score is None, -(score or 0.0), name is None, (name or "").encode("utf-8"))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        score = None if i % 17 == 0 else float(rng.choice([1.0, 2.5, 2.5, 3.25, 10.0, rng.randint(0, 500) / 4]))
        name = None if i % 23 == 0 else rng.choice(["C000000000000", f"C{i:05d}", "c1", "C1 ", "é", "Z"])
        rows.append((score, name))
    # One value held by a third of all rows, to exercise the salted range split.
    rows += [(7.0, "C000000000000")] * 1500
    return spark.createDataFrame(rows, "score double, name string").repartition(5)


def _order():
    return [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_last()]


def test_rank_rows_matches_sorting(scored):
    ranked = ranking.rank_rows(scored, _order()).collect()
    expected = sorted([tuple(r) for r in scored.collect()], key=_key)
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r.score, r.name) for r in got] == expected


@pytest.mark.parametrize("fraction", [Fraction(1, 10), Fraction(2, 5), Fraction(9, 10), Fraction(1, 1)])
def test_top_fraction_matches_sorting(scored, fraction):
    rows = [tuple(r) for r in scored.collect()]
    k = len(rows) * fraction.numerator // fraction.denominator
    expected = sorted(rows, key=_key)[:k]
    top = ranking.top_fraction(scored, "score", "name", fraction)
    got = sorted(top.collect(), key=lambda r: r["rank"])
    assert len(got) == k
    assert [(r.score, r.name) for r in got] == expected


def test_prefilter_and_full_ranking_agree(scored):
    with_cut = ranking.top_rows(scored, "score", "name", 321).drop("rank")
    without = ranking.top_rows(scored, "score", "name", 321, prefilter=False).drop("rank")
    assert sorted(map(tuple, with_cut.collect()), key=_key) == sorted(map(tuple, without.collect()), key=_key)


def test_fraction_size_is_exact():
    assert ranking.fraction_size(100, 0.29) == 29
    assert ranking.fraction_size(9, 0.1) == 0
    assert ranking.fraction_size(1999999, Fraction(1, 10)) == 199999
    assert ranking.fraction_size(7, Fraction(2, 5)) == 2


def test_empty_and_zero_k(spark, scored):
    assert ranking.top_rows(scored, "score", "name", 0).count() == 0
    empty = scored.limit(0)
    assert ranking.top_fraction(empty, "score", "name").count() == 0


def test_preview_is_the_head_of_the_ranking(scored):
    head = ranking.preview(scored, _order(), 20).collect()
    full = {r["rank"]: (r.score, r.name) for r in ranking.rank_rows(scored, _order()).collect()}
    assert [(r.score, r.name) for r in head] == [full[i] for i in range(1, 21)]


_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 1.5, 2.0, -3.25, 100.0])),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é", "a "])),
    ),
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_rows, numerator=st.integers(0, 5))
def test_top_fraction_property(spark, rows, numerator):
    frame = spark.createDataFrame(rows, "score double, name string")
    fraction = Fraction(numerator, 5)
    got = sorted(ranking.top_fraction(frame, "score", "name", fraction).collect(), key=lambda r: r["rank"])
    expected = sorted(rows, key=_key)[: len(rows) * numerator // 5]
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r.score, r.name) for r in got] == expected


def test_range_partitions_grow_with_known_rows(spark):
    assert ranking.range_partitions(spark) is None
    assert ranking.range_partitions(spark, 10) is None
    assert ranking.range_partitions(spark, 10**12) == 10**12 // ranking.ROWS_PER_RANGE_PARTITION


def test_explicit_and_adaptive_range_partitions_agree(scored):
    adaptive = ranking.rank_rows(scored, _order()).collect()
    explicit = ranking.rank_rows(scored, _order(), partitions=13).collect()
    assert sorted((r["rank"], r.score, r.name) for r in adaptive) == sorted(
        (r["rank"], r.score, r.name) for r in explicit
    )


def test_files_of_ranked_rows_keep_their_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE_PARTITION", 40)
    ranked = ranking.rank_rows(spark.range(100).repartition(5), [F.col("id").desc()])
    ranking.in_rank_order(ranked).select("rank").write.csv(str(tmp_path / "ranks"))
    files = sorted((tmp_path / "ranks").glob("part-*"))
    assert [int(rank) for file in files for rank in file.read_text().split()] == list(range(1, 101))
    assert len(files) == 3
    empty = spark.range(0).withColumn("rank", F.col("id"))
    assert ranking.in_rank_order(empty).collect() == []
