"""Build small envelope tables for tests. All readings here are made up."""

from __future__ import annotations

import datetime as dt
import json

from streetlens import schemas

BASE_TIME = dt.datetime(2026, 3, 4, 7, 0, 0)


def traffic_record(sensor="S1", count=50, speed=45.5, level="low", ts="2026-03-04T07:00:00", **extra):
    rec = {"sensor_id": sensor, "sensor_type": "traffic", "location": {"latitude": 40.5, "longitude": 28.5}, "timestamp": ts}
    if count is not ...:
        rec["vehicle_count"] = count
    if speed is not ...:
        rec["average_speed"] = speed
    if level is not ...:
        rec["congestion_level"] = level
    rec.update(extra)
    return json.dumps(rec)


def envelopes(spark, values, topic=schemas.TRAFFIC_TOPIC, partition=0, start=BASE_TIME, step_seconds=1):
    """One envelope row per value (text, or None); offsets 0.. and log times
    ``step_seconds`` apart. A value may also be a tuple (partition, offset,
    log_time, text) to control the position."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            p, o, t, text = v
        else:
            p, o, t, text = partition, i, start + dt.timedelta(seconds=i * step_seconds), v
        key = None
        if text:
            try:
                key = json.loads(text).get("sensor_id") or None
            except (ValueError, AttributeError):
                key = None
        rows.append(
            (
                key.encode() if key else None,
                text.encode() if text is not None else None,
                topic,
                p,
                o,
                t,
            )
        )
    return spark.createDataFrame(rows, schemas.ENVELOPE)
