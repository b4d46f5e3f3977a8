"""Incremental loads and deliveries, also when they fail. All messages are made up."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streetlens.plans import loads, producer
from streetlens.operators import routing
from streetlens.sources import tables
from tests.builders import BASE_TIME, envelopes, traffic_record


def _message(partition, offset, text=None):
    return partition, offset, BASE_TIME + dt.timedelta(seconds=offset), text or traffic_record(sensor=f"S{partition}-{offset}")


def _report(df):
    return [tuple(r) for r in df.orderBy("partition").collect()]


def test_a_load_adds_only_what_is_new(spark):
    root = os.path.join(tempfile.mkdtemp(), "archive")
    log = [_message(0, 5), _message(0, 9), _message(0, 9), _message(1, 0, "{cut")]
    assert _report(loads.load_new_messages(spark, lambda _: envelopes(spark, log), root)) == [(0, None, 2, 9), (1, None, 1, 0)]
    assert _report(loads.load_new_messages(spark, lambda _: envelopes(spark, log), root)) == [(0, 9, 0, 9), (1, 0, 0, 0)]
    log += [_message(0, 7), _message(0, 12), _message(2, 3)]  # 7 comes too late to be new
    asked = []
    assert _report(loads.load_new_messages(spark, lambda stored: asked.append(stored) or envelopes(spark, log), root)) == [(0, 9, 1, 12), (1, 0, 0, 0), (2, None, 1, 3)]
    assert asked == [{0: 9, 1: 0}]
    stored = tables.read_current(spark, root).collect()
    assert sorted((r.partition, r.offset, r.sensor_id) for r in stored if r.sensor_id) == [(0, 5, "S0-5"), (0, 9, "S0-9"), (0, 12, "S0-12"), (2, 3, "S2-3")]
    assert len(stored) == 5
    assert json.loads(loads.kafka_starts({0: 12}, [0, 1], "t")) == {"t": {"0": 13, "1": -2}}


def test_a_failed_load_changes_nothing(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(), "archive")
    loads.load_new_messages(spark, lambda _: envelopes(spark, [_message(0, 1)]), root)
    more = envelopes(spark, [_message(0, 1), _message(0, 2)])
    broken = more.withColumn("value", F.when(F.col("offset") == 2, F.raise_error(F.lit("lost connection"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost connection"):
        loads.load_new_messages(spark, lambda _: broken, root)
    with monkeypatch.context() as m:  # all written, but not published
        m.setattr(tables, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load_new_messages(spark, lambda _: more, root)
    assert loads.stored_offsets(spark, root) == {0: 1} and tables.read_current(spark, root).count() == 1
    assert _report(loads.load_new_messages(spark, lambda _: more, root)) == [(0, 1, 1, 2)]
    assert tables.read_current(spark, root).count() == 2


def test_the_report_tells_failed_deliveries_from_sent_ones(spark):
    kinds = ["traffic"] * 3 + ["weather"] * 2 + ["energy"] * 4 + ["parking", None]
    lines = [json.dumps({"sensor_id": "S", "sensor_type": k}) for k in kinds] + [" "]
    routed = routing.route_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    out, calls = tempfile.mkdtemp(), []

    def write(records):  # traffic goes at once, weather at the fourth try, energy never
        calls.append(1)
        if len(calls) not in (1, 5):
            raise OSError("broker away")
        records.write.mode("append").parquet(out)

    found = {tuple(r) for r in producer.publish_and_report(routed, write).collect()}
    assert found == {
        ("sent", "traffic-sensors", None, 3), ("sent", "weather-sensors", None, 2), ("failed", "energy-sensors", None, 4),
        ("rejected", None, "unknown_type", 1), ("rejected", None, "missing_type", 1), ("rejected", None, "unparseable", 1),
    }
    assert len(calls) == 9
    assert spark.read.parquet(out).count() == 5


def test_a_bad_record_fails_only_its_batch(spark):
    lines = [(i, json.dumps({"sensor_id": f"S{i}", "sensor_type": "traffic"})) for i in range(60)]
    records = routing.routed_records(routing.route_lines(spark.createDataFrame(lines, "line_no long, line string")))
    refuse = F.when(F.col("line_no") == 7, F.raise_error(F.lit("too large"))).otherwise(F.col("value"))
    write = lambda df: df.withColumn("value", refuse).write.format("noop").mode("overwrite").save()
    rows = producer.deliver(records, write, retries=1, batches=6).collect()
    failed = sum(r.records for r in rows if r.outcome == "failed")
    assert sum(r.records for r in rows) == 60 and 0 < failed < 30
