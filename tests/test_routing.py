"""Routing generator lines to topics. Lines are made up."""

import json

from streetlens.operators import routing

LINES = [
    (1, json.dumps({"sensor_id": "TRAFFIC_0001", "sensor_type": "traffic", "vehicle_count": 120})),
    (2, json.dumps({"sensor_id": "WEATHER_0001", "sensor_type": "weather", "temperature": 22.5})),
    (3, json.dumps({"sensor_id": "ENERGY_0001", "sensor_type": "energy", "power_consumption": 3500.5})),
    (4, json.dumps({"sensor_id": "P1", "sensor_type": "parking"})),
    (5, json.dumps({"sensor_id": "T2", "sensor_type": "Traffic"})),
    (6, json.dumps({"sensor_id": "T3"})),
    (7, json.dumps({"sensor_id": "T4", "sensor_type": None})),
    (8, "   "),
    (9, '{"sensor_id": "T5", "sensor_type": "traf'),
    (10, json.dumps({"sensor_id": "", "sensor_type": "traffic"})),
    (11, json.dumps({"sensor_type": "energy", "note": "ünïcode"}, ensure_ascii=False)),
]


def _routed(spark):
    return routing.route_lines(spark.createDataFrame(LINES, "line_no bigint, line string"))


def test_routes_and_rejects(spark):
    routed = _routed(spark)
    records = {r["line_no"]: (r["topic"], r["key"]) for r in routing.routed_records(routed).collect()}
    assert records == {
        1: ("traffic-sensors", b"TRAFFIC_0001"),
        2: ("weather-sensors", b"WEATHER_0001"),
        3: ("energy-sensors", b"ENERGY_0001"),
        10: ("traffic-sensors", None),
        11: ("energy-sensors", None),
    }
    rejects = {r["line_no"]: (r["reason"], r["sensor_type"]) for r in routing.rejected_lines(routed).collect()}
    assert rejects == {
        4: ("unknown_type", "parking"),
        5: ("unknown_type", "Traffic"),
        6: ("missing_type", None),
        7: ("missing_type", None),
        8: ("unparseable", None),
        9: ("unparseable", None),
    }
    assert len(records) + len(rejects) == len(LINES)


def test_value_decodes_to_the_same_record(spark):
    originals = dict(LINES)
    for r in routing.routed_records(_routed(spark)).collect():
        assert json.loads(bytes(r["value"]).decode("utf-8")) == json.loads(originals[r["line_no"]])


def test_publish_stats(spark):
    stats = {r["topic"]: (r["sent"], r["rejected"], r["failed"]) for r in routing.publish_stats(_routed(spark)).collect()}
    assert stats == {
        "traffic-sensors": (2, None, None),
        "weather-sensors": (1, None, None),
        "energy-sensors": (2, None, None),
        None: (5, 6, 0),
    }


def test_decode_undoes_encode(spark, tiny_tables):
    import os

    from streetlens import schemas
    from streetlens.operators.decode import decode_log
    from streetlens.sources.logs import read_log

    log = read_log(spark, os.path.join(tiny_tables, "traffic_log.parquet"))
    readings = decode_log(log, schemas.TRAFFIC).where("is_object").select(*schemas.TRAFFIC.names)
    encoded = routing.encode_envelope(readings, "traffic-sensors", schemas.TRAFFIC.names)
    envelopes = encoded.selectExpr("key", "value", "topic", "0 AS partition", "0L AS offset", "current_timestamp() AS timestamp")
    back = decode_log(envelopes, schemas.TRAFFIC).select(*schemas.TRAFFIC.names)
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0
    keys = encoded.where("key IS NULL").count()
    assert keys == readings.where("sensor_id IS NULL OR sensor_id = ''").count()
