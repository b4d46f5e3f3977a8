"""Decoding: typed fields, malformed values and event time.

The records and the cut-short or malformed values are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.timeparse import event_time
from streetlens.operators.decode import decode_log, distinct_positions
from tests.builders import envelopes, traffic_record


def _decoded(spark, values):
    return {r["offset"]: r for r in decode_log(envelopes(spark, values), schemas.TRAFFIC).collect()}


def test_typed_fields_and_wrong_types(spark):
    rows = _decoded(
        spark,
        [
            traffic_record(count=120, speed=35.5),
            traffic_record(count="97", speed=10),  # quoted count is the wrong type
            traffic_record(count=None, speed=None),  # explicit nulls
            traffic_record(count=..., speed=..., level=...),  # header only
        ],
    )
    assert (rows[0]["vehicle_count"], rows[0]["average_speed"]) == (120, 35.5)
    assert rows[1]["vehicle_count"] is None and rows[1]["average_speed"] == 10.0
    assert rows[1]["sensor_id"] == "S1" and rows[1]["congestion_level"] == "low"
    assert rows[2]["vehicle_count"] is None and rows[2]["average_speed"] is None
    assert rows[3]["is_object"] and rows[3]["vehicle_count"] is None


def test_malformed_values_give_all_null_fields(spark):
    cut_inside_nested = '{"sensor_id": "S9", "sensor_type": "traffic", "location": {"latitude": '
    cut_at_top = '{"sensor_id": "S9", "vehicle_count": 5, "average_sp'
    rows = _decoded(spark, [cut_inside_nested, cut_at_top, "", None, "[1, 2]", '"text"'])
    for offset in range(6):
        row = rows[offset]
        assert row["is_object"] is False
        assert all(row[f] is None for f in schemas.TRAFFIC.names), row


def test_exact_sensor_ids_are_kept(spark):
    ids = ["TRAFFIC_0001", "traffic_0001", "TRAFFIC_0001 ", "TRAFFIC_０００１", ""]
    rows = _decoded(spark, [traffic_record(sensor=i) for i in ids])
    assert [rows[k]["sensor_id"] for k in range(len(ids))] == ids


def test_event_time_accepts_only_iso_text(spark):
    cases = {
        "2026-03-04T07:15:02.123456": "2026-03-04 07:15:02.123456",
        "2026-03-04T07:15:02": "2026-03-04 07:15:02",
        "2026-03-04T07:15:02.1": "2026-03-04 07:15:02.100000",
        "2026-02-30T25:61:00": None,
        "N/A": None,
        "1772323200": None,
        "2026/03/04 10:00:00": None,
        "": None,
        "2026-03-04T07:15:02.1234567": None,
        "2026-03-04T07:15:02Z": None,
        "2026-03-04T24:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {
        r["t"]: r["s"]
        for r in df.select("t", F.date_format(event_time("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s")).collect()
    }
    for text, expected in cases.items():
        if expected is None:
            assert got[text] is None, text
        else:
            assert got[text] == (expected if "." in expected else expected + ".000000"), text


def test_replayed_copies_count_once(spark):
    value = traffic_record()
    import datetime as dt

    t = dt.datetime(2026, 3, 4, 7)
    df = envelopes(spark, [(0, 5, t, value), (0, 5, t, value), (0, 5, t, value), (1, 5, t, value)])
    assert distinct_positions(decode_log(df, schemas.TRAFFIC)).count() == 2


def test_steps_run_only_when_columns_exist(spark):
    from streetlens.operators.decode import has_columns, when_columns

    df = spark.createDataFrame([(1, 2.0)], "vehicle_count int, average_speed double")
    assert has_columns(df, ["vehicle_count"]) and not has_columns(df, ["location"])
    kept = when_columns(df, ["location"], lambda d: d.limit(0))
    assert kept.count() == 1
    applied = when_columns(df, ["vehicle_count"], lambda d: d.limit(0))
    assert applied.count() == 0
    fallback = when_columns(df, ["location"], lambda d: d, otherwise=lambda d: d.select("vehicle_count"))
    assert fallback.columns == ["vehicle_count"]


# Made-up values that are not the JSON a sensor would send.
@pytest.mark.parametrize(
    "value, whole, fields",
    [
        ('{"sensor_id": 42, "average_speed": 5.5}', True, (None, 5.5)),
        ('{"sensor_id": true, "average_speed": 5}', True, (None, 5.0)),
        ('{"sensor_id": {"a": 1}, "average_speed": 5}', True, (None, 5.0)),
        ('{"sensor_id": "42", "average_speed": "NaN"}', True, ("42", None)),
        ('{"sensor_id": "A", "average_speed": "Infinity"}', True, ("A", None)),
        ('{"sensor_id": "A", "average_speed": NaN}', False, (None, None)),
        ("{'sensor_id': 'A'}", False, (None, None)),
        ('{"sensor_id": "A"} junk', False, (None, None)),
        ('{"sensor_id": "A"}, {"sensor_id": "B"}', False, (None, None)),
    ],
)
def test_only_whole_json_objects_and_declared_types_count(spark, value, whole, fields):
    log = spark.createDataFrame([(None, value.encode(), "t", 0, 0, None)], schemas.ENVELOPE)
    row = decode_log(log, schemas.TRAFFIC).first()
    assert (row.is_object, (row.sensor_id, row.average_speed)) == (whole, fields)
