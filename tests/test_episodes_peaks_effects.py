"""Alert episodes, peak load and weather effects. All rows are made up."""

import datetime as dt
import random
from itertools import groupby

import numpy as np

from streetlens.operators.anomalies import RULE_TYPES
from streetlens.operators.effects import hourly_adjusted_effects
from streetlens.operators.episodes import alert_episodes
from streetlens.operators.peaks import peak_load
from streetlens.operators.usage import energy_usage

DAY = dt.datetime(2026, 3, 4)
TRAFFIC = (
    "partition int, offset long, log_time timestamp, sensor_id string, event_time timestamp, "
    "vehicle_count int, average_speed double, congestion_level string"
)
ENERGY = "partition int, offset long, sensor_id string, event_time timestamp, power_consumption double"


def _broken(vehicles, speed, level):
    speed_known = speed is not None
    return {
        "severe_congestion": level == "high" and speed_known and speed < 25,
        "high_volume": vehicles is not None and vehicles > 120,
        "speed_anomaly": speed_known and (speed < 15 or speed > 120),
    }


def test_episodes_equal_runs_over_each_sensors_whole_history(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        # Long runs, gaps of whole slots, and equal times that the position decides.
        calm = (i // 90) % 3 == 0
        at = DAY + dt.timedelta(minutes=i // 3 if i < 2000 else i)
        metrics = (50, 45.0, "low") if calm else (rng.choice([None, 130, 140, 150, 90]), rng.choice([10.0, 12.0, 20.0, None]), "high")
        rows.append((i % 2, i, DAY, rng.choice(["A", "A", "A", "B", "C", ""]), at, *metrics))
    rows += [(0, 9000, DAY, None, DAY, 150, 10.0, "high"), (0, 9001, DAY, "A", None, 150, 10.0, "high"), (0, 9002, DAY, "once", DAY, 150, 50.0, "low")]
    expected = set()
    for sensor in {r[3] for r in rows} - {None}:
        own = sorted((r for r in rows if r[3] == sensor and r[4]), key=lambda r: (r[4], r[2], r[0], r[1]))
        for rule in RULE_TYPES:
            at = 0
            for hit, run in groupby(own, key=lambda r: _broken(*r[5:])[rule]):
                run = list(run)
                at += len(run)
                if hit:
                    resolved = own[at][4] if at < len(own) else None
                    expected.add((rule, run[0][0], run[0][1], sensor, run[0][4], run[-1][4], len(run), resolved, resolved is None))
    found = [tuple(r) for r in alert_episodes(spark.createDataFrame(rows, TRAFFIC)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert max(r[6] for r in found) > 20 and any(r[8] for r in found)


def test_peak_goes_over_midnight_and_takes_the_earliest_moment(spark):
    hour = dt.timedelta(hours=1)
    rows = [
        (0, 0, "A", DAY + 22 * hour, 1000.0), (0, 1, "A", DAY + 26 * hour, 5.0),
        (0, 2, "B", DAY + 23 * hour, 500.0), (0, 3, "B", DAY + 25 * hour, 500.0), (0, 4, "B", DAY + 27 * hour, 9000.0),
        (0, 5, "C", DAY + 23 * hour, 7.0), (0, 6, "C", DAY + 23 * hour, 8.0),  # the first holds for no time, the second is the last
    ]
    found = sorted(tuple(r) for r in peak_load(spark.createDataFrame(rows, ENERGY)).collect())
    assert found == [
        (DAY.date(), 1500.0, DAY + 23 * hour, 2, 2.5),
        ((DAY + 24 * hour).date(), 1500.0, DAY + 24 * hour, 2, 3.5),
    ]


def test_peak_equals_the_sum_of_holds_at_every_moment(spark):
    rng = random.Random(8)
    rows = [(0, i, rng.choice("ABCDE"), DAY + dt.timedelta(seconds=rng.randrange(200_000)), round(rng.uniform(-5, 900), 2)) for i in range(600)]
    readings = spark.createDataFrame(rows, ENERGY)
    holds = []
    for sensor in "ABCDE":
        own = sorted((r for r in rows if r[2] == sensor), key=lambda r: (r[3], r[1]))
        holds += [(a[3], b[3], a[4]) for a, b in zip(own, own[1:]) if b[3] > a[3]]
    usage = {}
    for r in energy_usage(readings).collect():
        usage[r.usage_date] = usage.get(r.usage_date, 0) + r.energy_kwh
    found = peak_load(readings).collect()
    assert {r.usage_date for r in found} == set(usage)
    for r in found:
        start = dt.datetime.combine(r.usage_date, dt.time())
        moments = {start} | {h[0] for h in holds if h[0].date() == r.usage_date}
        at = {m: [p for a, b, p in holds if a <= m < b] for m in moments}
        loads = {m: sum(p) for m, p in at.items() if p}
        peak = max(loads.values())
        first = min(m for m, load in loads.items() if peak - load < 0.001)
        assert (r.peak_at, r.sensors) == (first, len(at[first]))
        assert abs(r.peak_power - peak) < 1e-6 and abs(r.energy_kwh - usage[r.usage_date]) < 1e-9


METRICS = ["temperature", "humidity"]
WEATHER = "event_time timestamp, speed double, vehicles int, temperature double, humidity double"


def _effects(spark, rows):
    return {(r.outcome, r.metric): (r.readings, r.effect) for r in hourly_adjusted_effects(spark.createDataFrame(rows, WEATHER), ["speed", "vehicles"], METRICS).collect()}


def test_effects_equal_least_squares_with_a_constant_per_hour(spark):
    rng = random.Random(2)
    rows = []
    for i in range(800):
        hour, t, h = i % 24, rng.uniform(-5, 30), rng.uniform(20, 100)
        vehicles = rng.randrange(100) if i % 5 else None
        rows.append((DAY + dt.timedelta(hours=i), 60 - 3 * hour - 0.5 * t + 0.02 * h + rng.gauss(0, 2), vehicles, t + hour, h))
    found = _effects(spark, rows)
    for k, outcome in ((1, "speed"), (2, "vehicles")):
        used = [r for r in rows if r[k] is not None]
        design = np.array([[r[3], r[4], *[float(r[0].hour == x) for x in range(24)]] for r in used])
        slopes = np.linalg.lstsq(design, np.array([float(r[k]) for r in used]), rcond=None)[0]
        for i, metric in enumerate(METRICS):
            n, effect = found[outcome, metric]
            assert n == len(used) and abs(effect - slopes[i]) < 1e-8
    # Neither another level of a metric nor of one hour changes anything.
    moved = [(r[0], r[1] + 40 * (r[0].hour == 7), r[2], r[3] + 1000, r[4]) for r in rows]
    assert all(abs(_effects(spark, moved)[key][1] - effect) < 1e-7 for key, (_, effect) in found.items())


def test_effects_are_null_where_rows_do_not_determine_them(spark):
    rng = random.Random(3)
    temperatures = [rng.uniform(0, 30) for _ in range(50)]
    dependent = [(DAY + dt.timedelta(hours=i), rng.uniform(0, 9), None, t, 3 * t + 7) for i, t in enumerate(temperatures * 2)]
    assert _effects(spark, dependent) == {("speed", m): (100, None) for m in METRICS} | {("vehicles", m): (0, None) for m in METRICS}
    constant = [(DAY, float(i), i, t, 55.0) for i, t in enumerate(temperatures)]
    assert {effect for _, effect in _effects(spark, constant).values()} == {None}
