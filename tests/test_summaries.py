"""The three null policies of the traffic summaries and count windows.
Readings are made up."""

from streetlens import schemas
from streetlens.operators import sequence
from streetlens.operators.decode import decode_log
from streetlens.operators.summaries import sensor_summary
from streetlens.plans.archives import local_summary
from tests.builders import envelopes, traffic_record

ONE_SENSOR = [traffic_record(count=10, speed=30.0), traffic_record(count=20, speed=...), traffic_record(count=..., speed=60.0)]


def _readings(spark):
    return decode_log(envelopes(spark, ONE_SENSOR), schemas.TRAFFIC)


def test_all_rows_skip_null_values(spark):
    r = sensor_summary(_readings(spark)).first()
    assert (r["total_records"], r["avg_vehicles"], r["avg_speed"], r["max_vehicles"]) == (3, 15.0, 45.0, 20)


def test_valid_rows_only(spark):
    r = local_summary(_readings(spark)).first()
    assert (r["total_records"], r["avg_vehicles"], r["avg_speed"]) == (1, 10.0, 30.0)


def test_count_window_counts_missing_as_zero(spark):
    numbered = sequence.with_window_id(sequence.with_arrival_seq(_readings(spark)), size=3)
    r = sequence.window_sensor_stats(numbered).first()
    assert r["messages"] == 3
    assert r["total_vehicles"] / r["messages"] == 10.0
    assert r["total_speed"] / r["messages"] == 30.0


def test_undecodable_rows_fall_in_the_null_group(spark):
    df = decode_log(envelopes(spark, ONE_SENSOR + ["{bad", "", None]), schemas.TRAFFIC)
    groups = {r["sensor_id"]: r["total_records"] for r in sensor_summary(df).collect()}
    assert groups == {"S1": 3, None: 3}
