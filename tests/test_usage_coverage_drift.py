"""Energy over time, coverage by provider responses, and undeclared fields. All rows are made up."""

import datetime as dt
import json
import random

import pytest

from streetlens import schemas
from streetlens.operators import drift
from streetlens.operators.drift import schema_drift
from streetlens.operators.usage import energy_usage
from streetlens.operators.weather import fetch_coverage
from streetlens.plans import weather
from tests.builders import envelopes

DAY = dt.datetime(2026, 3, 4)
READING = "partition int, offset long, sensor_id string, event_time timestamp, power_consumption double"


def _usage(spark, rows):
    found = energy_usage(spark.createDataFrame(rows, READING)).collect()
    return {(r.sensor_id, r.usage_date.day): (round(r.energy_kwh, 9), round(r.metered_hours, 9)) for r in found}


def test_power_holds_until_the_next_reading_and_over_midnight(spark):
    hour = dt.timedelta(hours=1)
    rows = [
        (0, 0, "A", DAY + 22 * hour, 1000.0),
        (1, 0, "A", DAY + 23 * hour, 500.0),  # at one time with the next, which has the larger offset and holds
        (1, 1, "A", DAY + 23 * hour, 2000.0),
        (0, 2, "A", DAY + 74 * hour, 9000.0),  # the last one holds for no time
        (0, 3, "B", DAY, 100.0),
        (0, 4, "C", DAY, 100.0), (0, 5, "C", DAY, 200.0),
        (0, 6, "", DAY, 1.0), (0, 7, "", DAY + hour, 1.0), (0, 8, None, DAY, 1.0), (0, 9, "A", None, 1.0), (0, 10, "A", DAY, None),
    ]
    assert _usage(spark, rows) == {("A", 4): (3.0, 2.0), ("A", 5): (48.0, 24.0), ("A", 6): (48.0, 24.0), ("A", 7): (4.0, 2.0)}


def test_metered_hours_add_up_to_the_time_between_first_and_last(spark):
    rng = random.Random(9)
    times = sorted(rng.randrange(400_000) for _ in range(500))
    rows = [(0, i, "A", DAY + dt.timedelta(seconds=t), 3600.0) for i, t in enumerate(times)]
    found = _usage(spark, rows)
    hours = sum(h for _, h in found.values())
    assert hours == pytest.approx((times[-1] - times[0]) / 3600) and sum(e for e, _ in found.values()) == pytest.approx(3.6 * hours)


def test_covered_seconds_count_once_and_reach_into_the_next_hour(spark):
    at = lambda minute, second=0: DAY + dt.timedelta(minutes=minute, seconds=second)
    seen = [at(10), at(12), at(12), at(55), at(150)]  # 10:00-22:00 together; 55:00-65:00 in two hours
    observations = spark.createDataFrame([(t, 40.5, 28.5) for t in seen], "fetched_at timestamp, cell_latitude double, cell_longitude double")
    times = [at(9, 59), at(10), at(21, 59), at(22), at(64, 59), at(65), at(130), None]
    readings = spark.createDataFrame([(t, 40.501, 28.499) for t in times] + [(at(10), None, 28.5)], "event_time timestamp, latitude double, longitude double")
    rows = fetch_coverage(readings, {"some": observations, "none": observations.limit(0)}).collect()
    found = {(r.feed, r.hour_start.hour): (r.readings, r.observed, r.covered_seconds, r.available) for r in rows}
    assert found == {
        ("some", 0): (4, 2, 17 * 60, True), ("some", 1): (2, 1, 5 * 60, True), ("some", 2): (1, 0, 10 * 60, True),
        ("none", 0): (4, 0, 0, False), ("none", 1): (2, 0, 0, False), ("none", 2): (1, 0, 0, False),
    }


def test_coverage_explains_the_source_mix(spark, small_tables):
    observed = sum(r.observed for r in weather.weather_fetch_coverage(spark, small_tables).where("feed = 'fetches'").collect())
    assert observed == weather.source_mix(spark, small_tables).first().observed > 0


def test_undeclared_and_nested_fields_appear_with_their_types(spark):
    record = {"sensor_type": 7, "vehicle_count": "97", "average_speed": None, "location": {"latitude": 1, "longitude": "x", "at": {"a.b": [{"c": 1}], "": True}}, "new": 1.5}
    values = [json.dumps(record), json.dumps(record), '{"new": 2}', "{}", "[1]", '{"cut": ', None, '{"a": 1} x']
    log = envelopes(spark, values)
    rows = schema_drift(log.union(log), {schemas.TRAFFIC_TOPIC: schemas.TRAFFIC}).collect()
    found = {(r.field, r.json_type): (r.readings, r.declared) for r in rows}
    assert found == {
        ("sensor_type", "number"): (2, False), ("vehicle_count", "string"): (2, False), ("average_speed", "null"): (2, True),
        ("location", "object"): (2, True), ("location.latitude", "number"): (2, True), ("location.longitude", "string"): (2, False),
        ("location.at", "object"): (2, False), ("location.at.a.b", "array"): (2, False), ("location.at.", "boolean"): (2, False), ("new", "number"): (3, False),
    }
    new = next(r for r in rows if r.field == "new")
    assert (new.last_seen - new.first_seen).total_seconds() == 2


def test_rows_carry_no_more_for_records_of_many_fields(spark, monkeypatch):
    kept, keep = [], drift.checkpointed
    monkeypatch.setattr(drift, "checkpointed", lambda df: kept.append(keep(df)) or kept[-1])
    wide = {f"field_{i:03d}": i for i in range(200)}
    log = envelopes(spark, [json.dumps(wide), json.dumps(wide), json.dumps(wide | {"field_199": "x"})])
    found = {(r.field, r.json_type): r.readings for r in schema_drift(log, {schemas.TRAFFIC_TOPIC: schemas.TRAFFIC}).collect()}
    assert len(found) == 201 and (found["field_198", "number"], found["field_199", "number"], found["field_199", "string"]) == (3, 2, 1)
    assert {len(r.shape) for r in kept[0].select("shape").collect()} == {32}
