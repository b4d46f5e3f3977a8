"""Forecasts learn only from earlier days and beat the mean; equal values are never unusual. All readings are made up."""

import datetime as dt
import random

from streetlens.operators.baselines import hourly_forecast, unusual_readings

START = dt.datetime(2026, 3, 1)
READING = "sensor_id string, event_time timestamp, log_time timestamp, power_consumption double"


def _readings(later=1.0):
    rng = random.Random(10)
    rows = []
    for i in range(900):
        at = START + dt.timedelta(minutes=rng.randrange(7 * 1440))
        sensor = rng.randrange(12)
        power = (3000 if 6 <= at.hour <= 22 else 900) * (1 + sensor / 10) * rng.uniform(0.8, 1.2)
        log = at + dt.timedelta(seconds=rng.choice([1, 1, 90_000]))
        rows.append((f"E{sensor}", at, log, power * (later if log >= START + dt.timedelta(days=6) else 1)))
    return rows + [("new", START + dt.timedelta(days=6, hours=3), START + dt.timedelta(days=6, hours=3), 1.0), (None, START, START, 1.0), ("E1", None, START, 1.0)]


def test_forecast_beats_the_mean_and_ignores_later_readings(spark):
    day = (START + dt.timedelta(days=6)).date()
    forecast = lambda rows: {(r.sensor_id, r.hour_start): r for r in hourly_forecast(spark.createDataFrame(rows, READING), day).collect()}
    rows = _readings()
    found = forecast(rows)
    assert len(found) == 12 * 24 and all(r.predicted_power is not None for r in found.values())
    known = [r for r in rows if r[0] and r[1] and max(r[1], r[2]).date() < day]
    mean = {s: sum(r[3] for r in known if r[0] == s) / sum(r[0] == s for r in known) for s in {r[0] for r in known}}
    measured = [r for r in found.values() if r.actual_power is not None]
    error = sum(abs(r.predicted_power - r.actual_power) for r in measured)
    assert len(measured) > 50 and error < 0.6 * sum(abs(mean[r.sensor_id] - r.actual_power) for r in measured)
    changed = forecast(_readings(later=50.0))
    assert {k: round(r.predicted_power, 6) for k, r in changed.items()} == {k: round(r.predicted_power, 6) for k, r in found.items()}
    assert hourly_forecast(spark.createDataFrame([], READING), day).count() == 0


def test_only_values_far_from_varied_baselines_are_unusual(spark):
    rows = [("t", 0, i, "m", "A", START + dt.timedelta(days=i % 9, minutes=i % 50), 10.0 + i % 2) for i in range(40)]
    rows += [("t", 0, 100, "m", "A", START, 90.0), ("t", 0, 101, "m", "A", START + dt.timedelta(hours=5), 900.0), ("t", 0, 102, "m", "", START, 900.0)]
    rows += [("t", 1, i, "m", "B", START, 0.1) for i in range(30)]  # equal values
    values = spark.createDataFrame(rows, "topic string, partition int, offset long, metric string, sensor_id string, event_time timestamp, value double")
    found = unusual_readings(values).collect()
    assert [(r.offset, r.value) for r in found] == [(100, 90.0)] and 6 < found[0].deviations < 7
