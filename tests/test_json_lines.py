"""JSON-line parsing against a brute-force parser built on Python's json module."""

import collections
import json
import os

import pytest
from helpers import multiset

from profilelake.schema import LINE_SCHEMA, PROFILE_FIELDS
from profilelake.sources import json_lines
from profilelake.sources.tables import load

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(name)


def brute_objects(line):
    """[] for a blank line, [None] for a malformed one, else the line's objects."""
    text = line.strip(" \t\r\n")
    if text == "":
        return []
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return [None]
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return value
    return [None]


def brute_value(obj, name, dtype):
    if obj is None or name not in obj:
        return None
    value = obj[name]
    kind = dtype.typeName()
    if kind == "long":
        ok = isinstance(value, int) and not isinstance(value, bool) and LONG_MIN <= value <= LONG_MAX
        return value if ok else None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def brute_rows(lines):
    for source_file, line_no, line in lines:
        for element, obj in enumerate(brute_objects(line)):
            yield (source_file, line_no, element, *[brute_value(obj, n, t) for n, t in PROFILE_FIELDS])


# Made up for the test: valid, blank, malformed and oddly typed export lines.
ODD_LINES = [
    '{"customer_id": "C1", "orders": 3, "revenue": 12.5}',
    '{"customer_id": "C2", "orders": "3", "items": 2.0, "revenue": 7}',
    '{"customer_id": 5, "orders": 1e2, "revenue": "1"}',
    '[{"customer_id": "A1", "orders": 1}, {"customer_id": "A2", "orders": 2}]',
    '{"customer_id": "C3", "orders": 3',
    "",
    "   ",
    " \t ",
    "null",
    "[1, 2]",
    "[]",
    "{'customer_id': 'C4'}",
    '{"customer_id": "C5"} trailing',
    '{"customer_id": "C6"}{"customer_id": "C7"}',
    '{"customer_id": "C8"}, {"customer_id": "C9"}',
    '{"customer_id": "C10", "revenue": NaN}',
    '{"customer_id": "dup", "customer_id": "dup2"}',
    '"just text"',
    '{"orders": 99999999999999999999, "customer_id": null}',
    '{"customer_id": "\\u00e9t\\u00e9 東京", "notes": "x", "export_batch": 7}',
    '  {"customer_id": " C11 ", "is_newsletter_subscriber": ""}  ',
    '{"customer_id": true, "orders": false, "items": null, "revenue": {"a": 1}}',
    '[{"customer_id": "B1"}, 3]',
]


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [("made-up.json", i + 1, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_odd_lines_parse_like_the_brute_force_parser(odd_lines):
    parsed = json_lines.parse_profiles(odd_lines, keep=["source_file", "line_no", "element"])
    expected = list(brute_rows([tuple(r) for r in odd_lines.collect()]))
    assert multiset(parsed.collect()) == multiset(expected)


def test_odd_lines_corrupt_set(odd_lines):
    corrupt = {r.line_no for r in json_lines.corrupt_lines(odd_lines).collect()}
    expected = {i + 1 for i, line in enumerate(ODD_LINES) if brute_objects(line) == [None]}
    assert corrupt == expected
    assert 6 not in corrupt and 7 not in corrupt and 11 not in corrupt


def test_conformance_counts_add_up(odd_lines):
    rows = json_lines.field_conformance(odd_lines).collect()
    objects = sum(1 for line in ODD_LINES for o in brute_objects(line) if o is not None)
    assert len(rows) == 41
    for row in rows:
        assert row.absent + row.nulls + row.wrong_kind + row.present_ok == objects
    orders = next(r for r in rows if r.field == "orders")
    # text, an exponent and a boolean; an integer beyond bigint is still an integer
    assert orders.wrong_kind == 3 and orders.nulls == 0


def test_unexpected_fields(odd_lines):
    found = {r.field: r.objects for r in json_lines.unexpected_fields(odd_lines).collect()}
    assert found == {"notes": 1, "export_batch": 1}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def line_table(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {request.param}")
    return load(spark, folder, "profile_lines")


def test_whole_line_table_parses_like_the_brute_force_parser(line_table):
    parsed = json_lines.parse_profiles(line_table, keep=["source_file", "line_no", "element"])
    lines = [tuple(r) for r in line_table.collect()]
    assert multiset(parsed.collect()) == multiset(brute_rows(lines))


def test_whole_line_table_quality_reports(line_table):
    lines = [tuple(r) for r in line_table.collect()]
    corrupt = json_lines.corrupt_lines(line_table).select("source_file", "line_no", "line")
    assert multiset(corrupt.collect()) == multiset(l for l in lines if brute_objects(l[2]) == [None])
    objects = [o for _, _, line in lines for o in brute_objects(line) if o is not None]
    known = {n for n, _ in PROFILE_FIELDS}
    extra = collections.Counter(k for o in objects for k in o if k not in known)
    found = {r.field: r.objects for r in json_lines.unexpected_fields(line_table).collect()}
    assert found == dict(extra)
    conformance = {r.field: r for r in json_lines.field_conformance(line_table).collect()}
    for name, dtype in PROFILE_FIELDS:
        absent = sum(1 for o in objects if name not in o)
        nulls = sum(1 for o in objects if name in o and o[name] is None)
        ok = sum(1 for o in objects if name in o and brute_value(o, name, dtype) is not None)
        row = conformance[name]
        assert (row.absent, row.nulls, row.present_ok) == (absent, nulls, ok), name
        assert row.wrong_kind == len(objects) - absent - nulls - ok


def _variant_only(lines):
    """parse_profiles with every value read from the variant, the path taken when the two
    parsers disagree about a valid line."""
    from pyspark.sql import functions as F

    classified = json_lines._classified(lines, "line", [])
    values = F.when(F.col("_valid"), F.transform("_objects", json_lines._variant_values)).when(
        ~F.col("_blank"), F.array(F.lit(None).cast(json_lines._VALUE_SCHEMA.elementType))
    )
    exploded = classified.select(F.explode(values).alias("_o"))
    return exploded.select(
        *[
            (json_lines.typed_field(F.col("_o")[n], t) if t.typeName() == "string" else F.col("_o")[n]).alias(n)
            for n, t in PROFILE_FIELDS
        ]
    )


def test_variant_values_agree_with_the_fast_path(odd_lines, line_table):
    for lines in (odd_lines, line_table):
        assert multiset(_variant_only(lines).collect()) == multiset(json_lines.parse_profiles(lines).collect())
