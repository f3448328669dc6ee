"""Sinks replace their folder and read back exactly."""

from helpers import multiset

from profilelake.schema import BRONZE_SCHEMA
from profilelake.sources.tables import read_csv, read_table, read_text, write_csv, write_table, write_text

# Made up for the test: empty and padded text, nulls, quotes and awkward doubles.
ROWS = [
    ("", 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1.5),
    (" C1 ", None, 2, 3, 4, 5, 6, 7, 8, 9, 10, None),
    (None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0.30000000000000004),
    ('a,"b"', 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, -2.5e-7),
    ("C2", 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1234567.891),
    ("C2", 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 1234567.891),
]


def test_csv_round_trip_replaces_the_folder(spark, tmp_path):
    path = str(tmp_path / "csv")
    spark.range(3).write.option("header", True).csv(path)
    df = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    write_csv(df, path)
    back = read_csv(spark, path, BRONZE_SCHEMA)
    assert multiset(back.collect()) == multiset(ROWS)
    header = spark.read.text(path).first().value
    assert header == ",".join(BRONZE_SCHEMA.names)


def test_parquet_overwrite(spark, tmp_path):
    path = str(tmp_path / "parquet")
    spark.range(3).write.parquet(path)
    write_table(spark.createDataFrame(ROWS, BRONZE_SCHEMA), path)
    back = read_table(spark, path)
    assert back.schema == BRONZE_SCHEMA
    assert multiset(back.collect()) == multiset(ROWS)


def test_text_report_skips_null_lines(spark, tmp_path):
    path = str(tmp_path / "text")
    write_text(spark.createDataFrame([("one line",), (None,)], "value string"), path)
    assert [r.value for r in read_text(spark, path).collect()] == ["one line"]
    write_text(spark.createDataFrame([(None,)], "value string"), path)
    assert read_text(spark, path).count() == 0
