"""Moves and silent periods of sensors. Readings are made up."""

import datetime as dt

from streetlens.operators.sensors import location_changes, silent_periods

T0 = dt.datetime(2026, 3, 4, 23, 0, 0)
A, B, GLITCH = (40.5, 28.5), (40.6, 28.5), (41.0, 29.0)


def _readings(spark, rows):
    rows = [("t", sensor, *place, None if minute is None else T0 + dt.timedelta(minutes=minute)) for sensor, place, minute in rows]
    return spark.createDataFrame(rows, "topic string, sensor_id string, latitude double, longitude double, event_time timestamp")


def _minute(t):
    return (t - T0).total_seconds() / 60


def test_a_return_to_an_earlier_place_is_a_move(spark):
    # A until minute 20, B over midnight until minute 80, then A again.
    rows = [("S", A, m) for m in (0, 10, 20, 90, 100)] + [("S", B, m) for m in (30, 70, 80)]
    rows += [("S", GLITCH, 15), ("S", A, None), ("", B, 5), (None, B, 5), ("still", A, 0), ("still", A, 0), ("still", A, 200)]
    moves = location_changes(_readings(spark, rows)).orderBy("moved_at").collect()
    assert [(m["sensor_id"], _minute(m["last_seen_before"]), _minute(m["moved_at"]), m["to_latitude"]) for m in moves] == [
        ("S", 20, 30, 40.6),
        ("S", 80, 90, 40.5),
    ]
    assert [m["readings_at_new_place"] for m in moves] == [3, 5]
    assert all(abs(m["distance_km"] - 11.12) < 0.01 for m in moves)


def test_gaps_longer_than_the_minimum(spark):
    rows = [("S", A, m) for m in (0, 0, 30, 61, 62, 200)] + [("one", A, 0), ("S", A, None), (None, A, 900)]
    gaps = silent_periods(_readings(spark, rows), 1800).orderBy("gap_start").collect()
    assert [(_minute(g["gap_start"]), _minute(g["gap_end"]), g["gap_seconds"]) for g in gaps] == [(30, 61, 1860.0), (62, 200, 8280.0)]
