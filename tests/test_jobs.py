"""Jobs that write: snapshots, exports, loads, upserts and quarantine.
Hand-built readings are made up."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators import forecast, lookups
from streetlens.operators.decode import decode_log, distinct_positions, with_event_time
from streetlens.plans import archives, lookups as lookup_jobs, topics
from streetlens.sources import tables
from tests.builders import envelopes, traffic_record


def _new_dir(prefix):
    return tempfile.mkdtemp(prefix=f"streetlens-{prefix}-")


def test_json_lines_round_trip(spark, tiny_tables):
    folder = os.path.join(_new_dir("jsonl"), "out")
    lines = archives.jsonl_export(spark, tiny_tables, folder)
    positions = archives.traffic_positions(spark, tiny_tables).where("is_object")
    expected = {
        (r["partition"], r["offset"]): {k: v for k, v in r.asDict(recursive=True).items() if v is not None}
        for r in positions.select(*schemas.SNAPSHOT_COLUMNS, "partition", "offset").collect()
    }
    written = [json.loads(r["value"]) for r in spark.read.text(folder).collect()]
    assert len(written) == len(expected) == lines.count()
    for obj in written:
        want = dict(expected[(obj["partition"], obj["offset"])])
        if "location" in want:
            want["location"] = {k: v for k, v in want["location"].items() if v is not None}
        assert obj == want
    archives.jsonl_export(spark, tiny_tables, folder)
    assert spark.read.text(folder).count() == 2 * len(expected)


def test_daily_load_replaces_only_loaded_dates(spark, tiny_tables):
    root = os.path.join(_new_dir("daily"), "archive")
    report = {r["event_date"]: r for r in archives.daily_load(spark, tiny_tables, root).collect()}
    stored = {r["event_date"]: r["n"] for r in spark.read.parquet(root).groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    assert stored == {d: r["final_rows"] for d, r in report.items()}
    kept = [d for d, r in report.items() if not r["replaced"]]
    assert kept and all(report[d]["final_rows"] == report[d]["archive_rows"] for d in kept)
    again = {r["event_date"]: r for r in archives.daily_load(spark, tiny_tables, root).collect()}
    assert {d: r["final_rows"] for d, r in again.items()} == stored


def test_upsert_publishes_versions(spark, tiny_tables):
    root = os.path.join(_new_dir("upsert"), "archive")
    archives.archive_upsert_job(spark, tiny_tables, root)
    first = tables.current_version(spark, root)
    merged = tables.read_current(spark, root)
    archive = spark.read.parquet(os.path.join(tiny_tables, "traffic_archive.parquet"))
    positions = merged.select("partition", "offset")
    assert positions.count() == positions.distinct().count()
    assert merged.count() >= archive.count()
    archives.archive_upsert_job(spark, tiny_tables, root)
    assert tables.current_version(spark, root) != first
    assert tables.read_current(spark, root).count() == merged.count()


def _folder_with_log(spark, values):
    folder = _new_dir("log")
    envelopes(spark, values).write.parquet(os.path.join(folder, "traffic_log.parquet"))
    return folder


def test_local_archive_keeps_all_rows_when_none_is_valid(spark):
    folder = _folder_with_log(spark, [traffic_record(count=..., speed=...)] * 3)
    report = archives.traffic_local_archive_job(spark, folder)
    assert (report.total_records, report.valid_records) == (3, 0)
    assert spark.read.parquet(report.path).count() == 3
    assert report.summary.count() == 0


def test_local_archive_keeps_valid_rows_and_serves_one_sensor(spark):
    values = [traffic_record(sensor="S1"), traffic_record(sensor="S2"), traffic_record(sensor="S1", speed=...), traffic_record(sensor="S1")]
    report = archives.traffic_local_archive_job(spark, _folder_with_log(spark, values))
    assert (report.total_records, report.valid_records) == (4, 3)
    rows = lookup_jobs.stored_sensor_history(spark, report.path, "S1").orderBy("offset").collect()
    assert [(r["offset"], r["record_count"]) for r in rows] == [(0, 2), (3, 2)]


def test_a_log_of_any_origin_can_be_archived(spark):
    report = archives.archive_log(envelopes(spark, [traffic_record(), traffic_record(speed=50.5), None]))
    assert report.total_records == 3
    assert {r["sensor_id"]: r["total_records"] for r in report.summary.collect()} == {"S1": 2, None: 1}


def test_quarantine_holds_undecodable_positions(spark, tiny_tables):
    folder = os.path.join(_new_dir("quarantine"), "q")
    report = {r["topic"]: r["undecodable"] for r in topics.quality_report(spark, tiny_tables, folder).collect()}
    quarantined = spark.read.parquet(folder)
    counts = {r["topic"]: r["n"] for r in quarantined.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    assert counts == {t: n for t, n in report.items() if n}
    assert set(r["reason"] for r in quarantined.select("reason").distinct().collect()) <= {
        "null_value",
        "empty_value",
        "not_a_json_object",
    }


def test_preview_returns_distinct_positions(spark, tiny_tables):
    rows = lookup_jobs.preview_rows(spark, tiny_tables, n=7).collect()
    assert len(rows) == 7 and len({(r["partition"], r["offset"]) for r in rows}) == 7


def test_sensor_history_caps_rows_not_count(spark):
    t = dt.datetime(2026, 3, 4, 7)
    values = [(i % 2, i, t + dt.timedelta(seconds=i), traffic_record(sensor="S1")) for i in range(101)]
    values.append((0, 500, t, traffic_record(sensor="S2")))
    readings = distinct_positions(decode_log(envelopes(spark, values), schemas.TRAFFIC))
    got = lookups.sensor_history(readings, "S1").collect()
    assert len(got) == 100 and {r["record_count"] for r in got} == {101}
    assert [(r["partition"], r["offset"]) for r in got][:2] == [(0, 0), (0, 2)]
    assert lookups.sensor_history(readings, "S3").count() == 0


def test_next_readings_with_explicit_starts(spark, tiny_tables):
    rows = lookup_jobs.next_readings(spark, tiny_tables, starts={1: 0}, n=3).collect()
    assert [r["partition"] for r in rows] == [1, 1, 1]
    full = archives.traffic_positions(spark, tiny_tables).where("partition = 1").orderBy("log_time", "offset").limit(3)
    assert [r["offset"] for r in rows] == [r["offset"] for r in full.collect()]


def test_forecast_matches_a_direct_computation(spark, tiny_tables):
    readings = with_event_time(
        distinct_positions(decode_log(spark.read.parquet(os.path.join(tiny_tables, "traffic_log.parquet")), schemas.TRAFFIC))
    )
    hourly = forecast.hourly_congestion(readings)
    got = {r["sensor_id"]: r for r in forecast.forecast_next_hour(hourly).collect()}
    pdf = pd.DataFrame([r.asDict() for r in hourly.collect()])
    for sensor, g in pdf.groupby("sensor_id"):
        last = g["hour_start"].max()
        age = ((last - g["hour_start"]).dt.total_seconds() // 3600).astype(int)
        recent = g[age < 6]
        w = 0.5 ** age[age < 6]
        recent_share = (w * recent["high_share"]).sum() / w.sum()
        target = (last + pd.Timedelta(hours=1)).hour
        profile = g[g["hour_start"].dt.hour == target]["high_share"]
        share = recent_share if profile.empty else 0.5 * recent_share + 0.5 * profile.mean()
        assert abs(got[sensor]["predicted_high_share"] - share) < 1e-9, sensor
    assert set(got) == set(pdf["sensor_id"])
