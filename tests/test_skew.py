"""Skewed input: one sensor holds most rows, one position is copied many
times, and a burst of messages shares one log time. All rows are made up.

Results must equal the reference SQL; the plans spread such hot groups
(partial aggregation, range-sorted arrival order) instead of sending them to
one task, and these checks guard the numbers while doing so.
"""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.plans.inputs import hourly_positions
from tests.builders import envelopes, traffic_record

QUERIES = [
    "congestion_windows",
    "sliding_windows",
    "current_state",
    "traffic_batch_archive",
    "message_sequence",
    "count_windows",
    "running_anomaly_totals",
    "late_dropped_rows",
    "traffic_stream_monitor",
    "congestion_window_stream",
    "sensor_directory",
    "sensor_downtime",
    "partition_offsets",
    "topic_inventory",
]


@pytest.fixture(scope="module")
def skewed_tables(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 4, 6, 0, 0)
    burst = start + dt.timedelta(hours=2)
    rows = []
    for i in range(3000):
        sensor = "HOT" if i % 5 < 2 else f"S{rng.randrange(20):02d}"
        log_time = burst if 1000 <= i < 1500 else start + dt.timedelta(seconds=7 * i)
        event = log_time - dt.timedelta(seconds=rng.choice([0, 1, 2, 30, 400, 4000]))
        record = traffic_record(
            sensor=sensor,
            count=rng.randrange(10, 200),
            speed=round(rng.uniform(5, 130), 2),
            level=rng.choice(["low", "medium", "high", "high", "HIGH"]),
            ts=event.strftime("%Y-%m-%dT%H:%M:%S.%f"),
        )
        rows.append((i % 3, i, log_time, record))
    hot_copy = rows[7]
    rows += [hot_copy] * 800
    folder = tempfile.mkdtemp(prefix="streetlens-skew-")
    envelopes(spark, rows).repartition(6).write.parquet(os.path.join(folder, "traffic_log.parquet"))
    for other in ["weather_log", "energy_log"]:
        spark.createDataFrame([], schemas.ENVELOPE).write.parquet(os.path.join(folder, f"{other}.parquet"))
    return folder


@pytest.fixture(scope="module")
def crowded_weather(spark):
    """One cell holds most weather readings and observations; many
    observations share a fetch time. Made-up values."""
    import json

    rng = random.Random(11)
    start = dt.datetime(2026, 3, 4, 0, 0, 0)
    rows, fetches = [], []
    for i in range(2500):
        crowded = i % 4 != 0
        lat = 40.501 if crowded else round(rng.uniform(40, 41), 6)
        lon = 28.502 if crowded else round(rng.uniform(28, 29), 6)
        t = start + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        rec = {
            "sensor_id": f"W{i % 7}",
            "sensor_type": "weather",
            "location": {"latitude": lat, "longitude": lon},
            "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S"),
            "temperature": 20.0,
            "humidity": 50.0,
            "pressure": 1010.0,
            "wind_speed": 5.0,
        }
        rows.append((i % 2, i, t, json.dumps(rec)))
    payload = '{"main": {"temp": %s, "humidity": 55, "pressure": 1012}, "wind": {"speed": 3.5}}'
    for j in range(600):
        t = start + dt.timedelta(seconds=rng.randrange(0, 6 * 3600) // 60 * 60)
        fetches.append((j, t, 40.5012, 28.5018, payload % (10 + j % 17)))
    folder = tempfile.mkdtemp(prefix="streetlens-crowded-")
    from streetlens import schemas

    envelopes(spark, rows, topic=schemas.WEATHER_TOPIC).write.parquet(os.path.join(folder, "weather_log.parquet"))
    spark.createDataFrame(
        fetches, "fetch_id bigint, fetched_at timestamp, latitude double, longitude double, payload string"
    ).write.parquet(os.path.join(folder, "weather_fetches.parquet"))
    return folder


def test_an_hour_of_a_sensor_is_summed_up_where_it_is(spark, skewed_tables, monkeypatch):
    monkeypatch.setattr("streetlens.plans.inputs.task_sized", lambda df: 16)
    readings = hourly_positions(spark, skewed_tables, schemas.TRAFFIC_TOPIC, ["sensor_id", "timestamp"])
    assert readings.count() == 3000
    placed = readings.select("sensor_id", F.date_trunc("hour", "event_time").alias("hour"), F.spark_partition_id().alias("part"))
    assert placed.groupBy("sensor_id", "hour").agg(F.count_distinct("part").alias("parts")).agg(F.max("parts")).first()[0] == 1
    assert placed.select("part").distinct().count() > 8
