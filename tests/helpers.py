"""Shared test helpers: result comparison and DuckDB views over table folders."""

from __future__ import annotations

import collections
import math
from decimal import Decimal

import duckdb


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.12g}")
    return value


def multiset(rows):
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def duck(folder: str, names=("profile_records", "profile_lines", "profile_drops")):
    con = duckdb.connect()
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def assert_same_rows(df, con, sql):
    relation = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in relation.columns]
    got, expected = multiset(df.collect()), multiset(relation.fetchall())
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
