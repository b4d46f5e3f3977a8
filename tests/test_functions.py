"""Periods, cells, rounding and number text."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from streetlens.functions import cell_coordinate, decimal_text, is_daytime, is_rush_hour, round_hundredths


def test_rush_hour_and_daytime_edges(spark):
    times = ["06:59:59", "07:00:00", "09:59:59", "10:00:00", "17:00:00", "19:59:59", "20:00:00", "22:59:59", "23:00:00"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(f"2026-03-04T{t}"),) for t in times], "t timestamp")
    got = [(r["r"], r["d"]) for r in df.select(is_rush_hour("t").alias("r"), is_daytime("t").alias("d")).collect()]
    assert got == [
        (False, True),
        (True, True),
        (True, True),
        (False, True),
        (True, True),
        (True, True),
        (False, True),
        (False, True),
        (False, False),
    ]


def test_null_time_gives_null_tags(spark):
    df = spark.createDataFrame([(None,)], "t timestamp")
    r = df.select(is_rush_hour("t").alias("r"), is_daytime("t").alias("d")).first()
    assert r["r"] is None and r["d"] is None


def test_cells_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(40.501,), (40.504,), (40.506,), (40.505,), (-28.505,)], "x double")
    assert [r[0] for r in df.select(cell_coordinate("x")).collect()] == [40.5, 40.5, 40.51, 40.51, -28.51]


def test_decimal_text(spark):
    df = spark.createDataFrame([(24.5,), (130.0,), (10.0,), (0.1 + 0.2,), (47.7,)], "x double")
    assert [r[0] for r in df.select(decimal_text("x")).collect()] == ["24.5", "130.0", "10.0", "0.30000000000000004", "47.7"]
    assert df.select(F.lit(1)).count() == 5


def test_decimal_text_never_has_an_exponent(spark):
    cases = {10_000_000.0: "10000000.0", 12_345_678.25: "12345678.25", 1.5e20: "150000000000000000000.0", 0.0005: "0.0005", -0.000125: "-0.000125", 123456789.0: "123456789.0"}
    df = spark.createDataFrame([(x,) for x in cases], "x double")
    assert [r[0] for r in df.select(decimal_text("x")).collect()] == list(cases.values())


def test_hundredths_are_rounded_by_the_exact_value(spark):
    values = [2317.25 / 230, 3883.55 / 230, 0.125, 0.375, -0.125, 1.005, 0.0, 1e15 + 0.3, 9e300] + [w / 100 / 230 for w in range(50_000, 500_000, 37)]
    df = spark.createDataFrame([(x,) for x in values], "x double")
    exact = [float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) if abs(x) < 1e14 else x for x in values]
    found = [r[0] for r in df.select(round_hundredths(df.x)).collect()]
    assert found[:4] == [10.07, 16.89, 0.12, 0.38]
    assert found == exact
