"""Streaming jobs across several micro-batches and a restart.

The traffic log is cut into four chunks in arrival order, with replayed
copies of early positions added to a later chunk. The first two chunks are
streamed, the job stops, the other two land, and the job resumes from its
checkpoint. The final output must equal the reference result over the log.
"""

import json
import os
import tempfile
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.plans.reference_sql import reference_sql
from streetlens.sources.logs import read_log, stream_log
from streetlens.sources import tables
from streetlens.streaming import jobs
from streetlens.streaming.state import BatchStore, SeenPositions, read_sink
from tests.builders import envelopes
from tests.compare import duckdb_rows, mismatch, spark_rows

CHUNKS = 4


@pytest.fixture(scope="module")
def landing(spark, tiny_tables):
    """Write the chunks to a new folder; returns (folder, write_chunk)."""
    folder = tempfile.mkdtemp(prefix="streetlens-landing-")
    log = read_log(spark, os.path.join(tiny_tables, "traffic_log.parquet"))
    total = log.count()
    ordered = log.withColumn(
        "_chunk",
        F.floor(
            (F.row_number().over(Window.orderBy("timestamp", "partition", "offset")) - 1)
            * CHUNKS
            / total
        ),
    )
    replays = ordered.where(F.col("_chunk") == 0).limit(25).withColumn("_chunk", F.lit(2))
    chunks = ordered.unionByName(replays).persist()

    def write_chunk(k):
        chunks.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.parquet(os.path.join(folder, f"chunk={k}"))
        time.sleep(1.1)

    return folder, write_chunk


def _run_twice(spark, landing, start):
    folder, write_chunk = landing
    write_chunk(0)
    write_chunk(1)
    query = start(stream_log(spark, folder, max_files_per_trigger=1))
    query.awaitTermination()
    write_chunk(2)
    write_chunk(3)
    query = start(stream_log(spark, folder, max_files_per_trigger=1))
    query.awaitTermination()


def _expect(spark, name, df, tiny_tables):
    cols, rows = spark_rows(df)
    dcols, drows = duckdb_rows(reference_sql(name), tiny_tables)
    assert cols == dcols
    problem = mismatch(rows, drows)
    assert problem is None, problem


def test_builtin_watermark_closes_windows_between_batches(spark):
    """Spark's own watermark: one file per micro-batch, 5 s delay."""
    import datetime as dt

    from tests.builders import traffic_record

    folder = tempfile.mkdtemp(prefix="streetlens-watermark-")
    base = dt.datetime(2026, 3, 4, 10, 0, 0)
    batches = [["10:00:10", "10:00:50"], ["10:01:04"], ["10:00:20"], ["10:01:05"], ["10:00:30"], ["10:00:40"], ["10:01:30"]]
    offset = 0
    for i, times in enumerate(batches):
        values = []
        for t in times:
            values.append((0, offset, base + dt.timedelta(seconds=offset), traffic_record(level="high", ts=f"2026-03-04T{t}")))
            offset += 1
        envelopes(spark, values).coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))
        time.sleep(1.1)
    # Without replay de-duplication only closed windows reject rows: 10:00:20
    # and 10:00:30 still count, 10:00:40 is dropped, and the 10:01 window is
    # never closed. De-duplicating within the watermark also drops rows that
    # are behind the watermark while their window is open.
    for drop_replays, expected in [(False, [(0, 4)]), (True, [(0, 2)])]:
        root = tempfile.mkdtemp(prefix="streetlens-watermark-out-")
        query = jobs.start_congestion_windows_watermarked(
            stream_log(spark, folder, max_files_per_trigger=1),
            f"{root}/windows",
            f"{root}/checkpoint",
            drop_replays=drop_replays,
        )
        query.awaitTermination()
        rows = spark.read.parquet(f"{root}/windows").collect()
        assert [(r["window_start"].minute, r["high_congestion_count"]) for r in rows] == expected


def test_lagging_partitions_land_in_full_and_replays_once(spark, tmp_path):
    folder, value = str(tmp_path / "log"), b'{"sensor_id": "A", "vehicle_count": 1}'

    def land(part, rows):
        data = [(None, value, "traffic-sensors", p, o, datetime(2026, 3, 1, hour)) for p, o, hour in rows]
        spark.createDataFrame(data, schemas.ENVELOPE).coalesce(1).write.parquet(f"{folder}/part={part}")
        time.sleep(1.1)

    def run():
        stream = stream_log(spark, folder, max_files_per_trigger=1)
        jobs.start_replay_safe_ingest(stream, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()

    land(0, [(0, o, 12) for o in range(5)])
    land(1, [(1, o, 10) for o in range(5)])
    run()
    land(2, [(0, o, 12) for o in range(3, 8)] + [(1, 70_000, 9), (1, 70_000, 9)])
    land(3, [(1, o, 8) for o in range(5, 8)])
    run()
    found = sorted((r.partition, r.offset) for r in spark.read.parquet(str(tmp_path / "sink")).collect())
    assert found == [(p, o) for p in (0, 1) for o in range(8)] + [(1, 70_000)]


def test_positions_are_remembered_over_merges_and_repeated_batches(spark, tmp_path):
    seen = SeenPositions(BatchStore(spark, str(tmp_path)), merge_every=3)
    met = set()
    for batch_id in range(8):
        rows = [("t", p, o) for p in range(2) for o in (*range(batch_id * 5, batch_id * 5 + 9), 0, 32_768 * batch_id, 32_768 * batch_id + 1)]
        batch = spark.createDataFrame(rows * 2, "topic string, partition int, offset long")
        for _ in range(1 + batch_id % 2):  # a batch that is run again finds the same
            found = [tuple(r) for r in seen.first_copies(batch, batch_id).collect()]
            assert sorted(found) == sorted(set(rows) - met)
        met |= set(rows)
    assert seen.store.batches("merged") == [2, 5]


def _weather(second):
    """A weather reading made up for the test, some seconds after eight."""
    value = json.dumps({"sensor_id": "W", "temperature": 1.0, "timestamp": f"2026-03-04T08:{second // 60:02}:{second % 60:02}", "location": {"latitude": 40.5, "longitude": 28.5}})
    return 0, second, datetime(2026, 3, 4, 8) + timedelta(seconds=second), value


def test_a_provider_response_stored_late_still_counts(spark, tmp_path):
    log, fetches = str(tmp_path / "log"), str(tmp_path / "fetches")
    payload = '{"main": {"temp": %s, "humidity": 2, "pressure": 3}, "wind": {"speed": 4}}'

    def store(fetch_id, minute):
        row = (fetch_id, datetime(2026, 3, 4, 8, minute), 40.5, 28.5, payload % fetch_id)
        spark.createDataFrame([row], "fetch_id long, fetched_at timestamp, latitude double, longitude double, payload string").write.mode("append").parquet(fetches)

    def run(*seconds):
        envelopes(spark, [_weather(s) for s in seconds], schemas.WEATHER_TOPIC).coalesce(1).write.mode("append").parquet(log)
        query, step = jobs.start_weather_enrich_stream(stream_log(spark, log), fetches, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        return step

    def found():
        return {r.offset: r.fetch_id for r in read_sink(spark, str(tmp_path / "sink"), jobs.ENRICH_SCHEMA).collect()}

    store(10, 0)
    run(30, 1200)
    store(11, 19)  # serves the second reading, but is stored after its batch
    time.sleep(1.1)
    step = run(1230)
    assert found() == {30: 10, 1200: None, 1230: 11}
    assert step.revise() == [0]
    assert found() == {30: 10, 1200: 11, 1230: 11}
    assert step.revise() == []
