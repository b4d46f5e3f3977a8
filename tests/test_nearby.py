"""Nearest weather and congestion incidents against brute force. All readings are made up."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest

from streetlens.operators.incidents import congestion_incidents
from streetlens.operators.nearest_weather import places_to_ask, served_slots, with_nearest_weather

START = dt.datetime(2026, 3, 4, 8)
PLACE = "partition int, offset long, sensor_id string, event_time timestamp, latitude double, longitude double"
WEATHER = f"{PLACE}, temperature double, humidity double, pressure double, wind_speed double"


def km(a, b):
    part = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(1, part)))


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_nearest_weather_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    # Stations in town, at either side of the date line, and at a pole.
    places = [(40 + rng.random(), 28 + rng.random()) for _ in range(12)] + [(0.0, 179.99), (0.0, -179.98), (89.99, 10.0)]
    weather = [(0, i, f"W{i}", at(rng.randrange(7200)), *places[i % 15], 1.0 * i, 2.0, 3.0, 4.0) for i in range(150)]
    weather += [(1, i, f"V{i}", weather[i][3], *weather[i][4:6], 1.0, 2.0, 3.0, 4.0) for i in range(5)]  # same place and time
    weather += [(2, 0, "X", at(3000), 40.5, 28.5, None, 2.0, 3.0, 4.0), (2, 1, "X", None, 40.5, 28.5, 1.0, 2.0, 3.0, 4.0)]
    traffic = [(0, i, "T", at(rng.randrange(9000)), *rng.choice([(40 + rng.random(), 28 + rng.random()), (0.0, 180.0), (88.0, -170.0), (28.5, 400.5), places[3]])) for i in range(300)]
    traffic += [(1, 0, "T", None, 40.5, 28.5), (1, 1, "T", at(100), None, 28.5), (1, 2, "T", at(90_000), 40.5, 28.5)]
    found = with_nearest_weather(spark.createDataFrame(traffic, PLACE), spark.createDataFrame(weather, WEATHER)).collect()
    assert len(found) == len(traffic)
    usable = [w for w in weather if None not in w]
    for row in found:
        ranked = []
        if row.event_time and row.latitude is not None:
            age = lambda w: (row.event_time - w[3]).total_seconds()
            ranked = [(round(km((row.latitude, row.longitude), w[4:6]), 6), age(w), -w[0], -w[1]) for w in usable if 0 <= age(w) < 3600]
        if not ranked:
            assert row.weather_offset is None and row.distance_km is None and row.temperature is None
            continue
        best = min(ranked)
        assert (row.weather_partition, row.weather_offset) == (-best[2], -best[3])
        assert row.distance_km == pytest.approx(best[0], abs=1e-5)


def test_dense_weather_is_asked_at_the_nearest_place_only(spark):
    # 49 stations, some 3 km apart, each with ten readings in every ten minutes.
    stations = [(40 + i * 0.03, 28 + j * 0.03) for i in range(7) for j in range(7)]
    weather = [(0, n * 180 + k, "W", at(60 * k), *place, 1.0, 2.0, 3.0, 4.0) for n, place in enumerate(stations) for k in range(180)]
    spots = [(40.001 + i * 0.03, 28.002 + i * 0.03, slot) for i in range(7) for slot in range(3)]
    first = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) // 600 + 6
    asked = places_to_ask(spark.createDataFrame([(a, b, first + s) for a, b, s in spots], "latitude double, longitude double, slot long"), served_slots(spark.createDataFrame(weather, WEATHER)))
    found = asked.collect()
    assert len(found) == len(spots)
    assert all((r.at_latitude, r.at_longitude) == min(stations, key=lambda p: km((r.latitude, r.longitude), p)) for r in found)


def _incidents(spark, rows):
    jams = spark.createDataFrame([(0, i, s, at(t), la, lo, v) for i, (s, t, la, lo, v) in enumerate(rows)], f"{PLACE}, average_speed double")
    return sorted((r.offset, r.readings, r.sensors, r.min_speed, r.started_at, r.ended_at) for r in congestion_incidents(jams).collect())


def _brute_force(rows):
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if abs(a[1] - b[1]) <= 600 and km(a[2:4], b[2:4]) <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for g in set(group):
        mine = [(t, i, s, v) for i, (s, t, _, _, v) in enumerate(rows) if group[i] == g]
        out.append((min(mine)[1], len(mine), len({m[2] for m in mine} - {None}), min(m[3] for m in mine), at(min(mine)[0]), at(max(mine)[0])))
    return sorted(out)


def test_incidents_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["A", "B", None]), rng.randrange(20_000), 40.5 + rng.gauss(0, 0.05), 28.5 + rng.gauss(0, 0.05), rng.uniform(1, 24)) for _ in range(400)]
    got = _incidents(spark, rows)
    assert got == _brute_force(rows) and 20 < len(got) < 380
    assert _incidents(spark, rows[::-1][:0]) == []


def test_crowded_cells_are_linked_by_any_two_of_their_readings(spark):
    # Two crowds some 2 km apart. Only one reading of each, neither the first
    # nor the last of its part, brings them within reach.
    rng = random.Random(5)
    left = [("L", t, 40.5 + rng.random() * 1e-4, 28.5, 10.0) for t in range(0, 500)]
    right = [("R", t, 40.5 + rng.random() * 1e-4, 28.5250, 10.0) for t in range(0, 500)]
    assert len(_incidents(spark, left + right)) == 2
    bridge = [("L", 250, 40.5, 28.50095, 10.0), ("R", 250, 40.5, 28.5245, 10.0)]
    both = left + bridge + right
    assert km((40.5, 28.50095), (40.5, 28.5245)) < 2 < km((40.5, 28.5), (40.5, 28.5245))
    assert [r[:3] for r in _incidents(spark, both)] == [r[:3] for r in _brute_force(both)] == [(0, 1002, 2)]
