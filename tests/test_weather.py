"""Provider payloads and the as-of weather overlay. Payloads are made up."""

import datetime as dt

from pyspark.sql import functions as F

from streetlens.operators.weather import normalize_fetches, source_mix, weather_overlay

T0 = dt.datetime(2026, 3, 4, 12, 0, 0)
PAYLOAD = '{"main": {"temp": %s, "feels_like": 20.0, "humidity": 55, "pressure": 1012}, "wind": {"speed": 3.5, "deg": 90}, "dt": 1}'


def _fetches(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, latitude double, longitude double, payload string")


def _readings(spark, rows):
    return spark.createDataFrame(
        rows,
        "partition int, offset bigint, sensor_id string, event_time timestamp, latitude double, longitude double, "
        "temperature double, humidity double, pressure double, wind_speed double",
    )


def test_incomplete_payloads_are_dropped(spark):
    fetches = _fetches(
        spark,
        [
            (1, T0, 40.5, 28.5, PAYLOAD % "21.5"),
            (1, T0, 40.5, 28.5, PAYLOAD % "21.5"),  # stored twice
            (2, T0, 40.5, 28.5, PAYLOAD % '"21.5"'),  # quoted temperature
            (3, T0, 40.5, 28.5, '{"cod": 429, "message": "too many requests"}'),
            (4, T0, 40.5, 28.5, None),
            (5, T0, 40.5, 28.5, '{"main": {"temp": 21.5, "humidity": 55, "pressure": 1012}}'),  # no wind
            (6, T0, 40.5, 28.5, (PAYLOAD % "21.5")[:-20]),  # cut short
        ],
    )
    rows = normalize_fetches(fetches).collect()
    assert [(r["fetch_id"], r["temperature"], r["humidity"], r["pressure"], r["wind_speed"]) for r in rows] == [
        (1, 21.5, 55.0, 1012.0, 3.5)
    ]
    assert (rows[0]["cell_latitude"], rows[0]["cell_longitude"]) == (40.5, 28.5)


def test_age_boundaries_cells_and_ties(spark):
    obs = normalize_fetches(
        _fetches(
            spark,
            [
                (10, T0, 40.501, 28.5, PAYLOAD % "10.0"),
                (11, T0, 40.501, 28.5, PAYLOAD % "11.0"),  # same time: larger id wins
                (12, T0 + dt.timedelta(seconds=700), 40.506, 28.5, PAYLOAD % "12.0"),
            ],
        )
    )

    def s(sec):
        return T0 + dt.timedelta(seconds=sec)

    readings = _readings(
        spark,
        [
            (0, 0, "W", s(0), 40.504, 28.5, 1.0, 2.0, 3.0, 4.0),  # age 0: match
            (0, 1, "W", s(599.999), 40.504, 28.5, 1.0, 2.0, 3.0, 4.0),  # just under 600 s
            (0, 2, "W", s(600), 40.504, 28.5, 1.0, 2.0, 3.0, 4.0),  # 600 s: too old
            (0, 3, "W", s(-1), 40.504, 28.5, 1.0, 2.0, 3.0, 4.0),  # observation in the future
            (0, 4, "W", s(60), 40.506, 28.5, 1.0, 2.0, 3.0, 4.0),  # other cell
            (0, 5, "W", s(800), 40.506, 28.5, 1.0, 2.0, 3.0, 4.0),  # other cell, 100 s old
            (0, 6, "W", s(10), None, None, 1.0, 2.0, 3.0, 4.0),  # no location
            (0, 7, "W", None, 40.504, 28.5, 1.0, 2.0, 3.0, 4.0),  # no time
        ],
    )
    got = {r["offset"]: (r["source"], r["fetch_id"], r["temperature"]) for r in weather_overlay(readings, obs).collect()}
    assert got == {
        0: ("observed", 11, 11.0),
        1: ("observed", 11, 11.0),
        2: ("simulated", None, 1.0),
        3: ("simulated", None, 1.0),
        4: ("simulated", None, 1.0),
        5: ("observed", 12, 12.0),
        6: ("simulated", None, 1.0),
        7: ("simulated", None, 1.0),
    }
    off = weather_overlay(readings, obs, enabled=False)
    assert off.where(F.col("source") == "observed").count() == 0 and off.count() == 8
    mix = source_mix(weather_overlay(readings, obs)).first()
    assert (mix["observed"], mix["simulated"]) == (3, 5)
    assert abs(mix["observed_pct"] - 37.5) < 1e-9


def test_source_mix_of_nothing_is_no_row(spark):
    empty = spark.createDataFrame([], "source string")
    assert source_mix(empty).count() == 0
