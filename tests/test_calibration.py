"""Repair by each row's own unit, on made-up ages whose true unit is known."""

import random

from pyspark.sql import functions as F

from profilelake.operators.calibration import repair_by_row

SCHEMA = "first long, last long, orders long, truth string"


def _stored(spark, tmp_path, rows):
    path = str(tmp_path / "ages")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_rows_in_days_are_found_and_kept(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for i in range(2_000):
        first, in_days = rng.randint(2, 1_500), i % 12 == 0
        rows.append((first, first if in_days else 24 * first + rng.randint(0, 23), 1, "days" if in_days else "hours"))
    rows += [(100, 2_400, 3, "hours"), (100, 100, 3, "hours"), (100, None, 1, None), (None, 240, 1, "hours")]
    repaired = repair_by_row(_stored(spark, tmp_path, rows), "first", "last", "orders", scale=0).collect()
    assert len(repaired) == len(rows)
    assert all(row.unit == row.truth for row in repaired)
    assert all(abs(row["last"] - row["first"]) <= 1 for row in repaired if row.orders == 1 and row["first"] and row["last"])


def test_without_a_factor_ages_stay_as_recorded(spark, tmp_path):
    rows = [(5, 120, 1, None), (5, 121, 1, None), (7, 9, 2, None), (None, None, None, None)]
    repaired = repair_by_row(_stored(spark, tmp_path, rows), "first", "last", "orders")
    assert dict(repaired.dtypes)["last"] == "double"
    assert sorted(repaired.select(F.coalesce("last", F.lit(-1.0)), "unit").collect()) == [(-1.0, None), (9.0, None), (120.0, None), (121.0, None)]
