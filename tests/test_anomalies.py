"""Anomaly rules at their thresholds, alerts and alert lines. Readings are made up."""

from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators import anomalies
from streetlens.operators.decode import decode_log
from tests.builders import envelopes, traffic_record

# (count, speed, congestion, rules expected to fire)
BOUNDARIES = [
    (120, 25.0, "high", []),
    (120, 24.99, "high", ["severe_congestion"]),
    (121, 24.99, "medium", ["high_volume"]),
    (50, 15.0, "low", []),
    (50, 14.99, "low", ["speed_anomaly"]),
    (50, 120.0, "low", []),
    (50, 120.01, "low", ["speed_anomaly"]),
    (150, 10.0, "high", ["severe_congestion", "high_volume", "speed_anomaly"]),
    (50, 20.0, "HIGH", []),
    (..., ..., "high", []),
    (None, None, "high", []),
]


def _alerts(spark, cases):
    values = [traffic_record(count=c, speed=s, level=lv) for c, s, lv, _ in cases]
    return anomalies.alerts(decode_log(envelopes(spark, values), schemas.TRAFFIC))


def test_rule_boundaries(spark):
    got = {r["offset"]: [a["type"] for a in r["anomalies"]] for r in _alerts(spark, BOUNDARIES).collect()}
    for offset, (_, _, _, expected) in enumerate(BOUNDARIES):
        assert got.get(offset, []) == expected, BOUNDARIES[offset]


def test_reasons_and_lines(spark):
    cases = [(150, 10.0, "high", None), (131, 24.5, "low", None), (50, 130.0, "low", None)]
    lines = anomalies.alert_lines(_alerts(spark, cases)).orderBy("offset", "rule_no").collect()
    assert [(r["offset"], r["rule_no"], r["line"]) for r in lines] == [
        (0, 1, "[HIGH] severe_congestion: Speed 10.0 km/h with high congestion"),
        (0, 2, "[MEDIUM] high_volume: 150 vehicles detected"),
        (0, 3, "[MEDIUM] speed_anomaly: Unusual speed: 10.0 km/h"),
        (1, 1, "[MEDIUM] high_volume: 131 vehicles detected"),
        (2, 1, "[MEDIUM] speed_anomaly: Unusual speed: 130.0 km/h"),
    ]


def test_alert_carries_record_fields(spark):
    row = _alerts(spark, [(121, 30.0, "medium", None)]).first()
    assert row["sensor_id"] == "S1" and row["timestamp"] == "2026-03-04T07:00:00"
    assert (row["location"]["latitude"], row["location"]["longitude"]) == (40.5, 28.5)
    assert row["metrics"].asDict() == {"vehicle_count": 121, "average_speed": 30.0, "congestion_level": "medium"}


def test_rule_hits_by_group(spark):
    readings = decode_log(envelopes(spark, [traffic_record(count=c, speed=s, level=lv) for c, s, lv, _ in BOUNDARIES]), schemas.TRAFFIC)
    hits = {r["rule"]: (r["hits"], r["readings"]) for r in anomalies.rule_hits_by_group(readings, ["sensor_id"]).collect()}
    assert hits == {"severe_congestion": (2, 11), "high_volume": (2, 11), "speed_anomaly": (3, 11)}
    assert readings.where(F.col("sensor_id") == "S1").count() == 11
