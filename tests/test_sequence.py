"""Arrival order, count windows, running totals and late rows. Hand-built
readings are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators import sequence
from streetlens.operators.decode import decode_log, distinct_positions, with_event_time
from streetlens.plans.sequence import late_rows
from streetlens.sources.logs import read_log
from tests.builders import envelopes, traffic_record


def _positions(spark, tiny_tables):
    log = read_log(spark, os.path.join(tiny_tables, "traffic_log.parquet"))
    return with_event_time(distinct_positions(decode_log(log, schemas.TRAFFIC)))


def test_sequence_is_gap_free_and_independent_of_partitioning(spark, tiny_tables):
    positions = _positions(spark, tiny_tables).select("log_time", "partition", "offset")
    expected = sorted(positions.collect(), key=lambda r: (r["log_time"], r["partition"], r["offset"]))
    expected = {(r["partition"], r["offset"]): i + 1 for i, r in enumerate(expected)}
    for parts in (1, 3, 7):
        got = sequence.with_arrival_seq(positions.repartition(parts)).collect()
        assert {(r["partition"], r["offset"]): r["seq"] for r in got} == expected


def test_busiest_ranking_breaks_ties_by_first_message(spark):
    t = dt.datetime(2026, 3, 4, 7)
    seq = [("C", 100), ("B", 60), ("A", 100), ("B", 60), ("D", 130)]
    values = [(0, i, t + dt.timedelta(seconds=i), traffic_record(sensor=s, count=c)) for i, (s, c) in enumerate(seq)]
    msgs = sequence.with_window_id(
        sequence.with_arrival_seq(decode_log(envelopes(spark, values), schemas.TRAFFIC)), size=4
    )
    full = msgs.where(F.col("window_id") < 5 // 4)
    ranked = sequence.busiest_per_window(sequence.window_sensor_stats(full)).orderBy("rank").collect()
    assert [(r["sensor_id"], r["rank"]) for r in ranked] == [("B", 1), ("C", 2), ("A", 3)]


def test_running_sums_across_blocks(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "idx long, v long")
    got = sequence.running_sums(df, "idx", ["v"], block=3).orderBy("idx").collect()
    total, expected = 0, []
    for i in range(20):
        total += i % 3
        expected.append(total)
    assert [r["v_total"] for r in got] == expected


def test_running_max_before_across_blocks(spark):
    vals = [5, 3, 9, None, 2, 11, 1, 4]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(vals)], "seq long, x long")
    got = [r["m"] for r in sequence.running_max_before(df, "seq", "x", block=3, name="m").orderBy("seq").collect()]
    assert got == [None, 5, 5, 9, 9, 9, 11, 11]


def test_late_rows_follow_the_per_message_watermark(spark):
    base = dt.datetime(2026, 3, 4, 10, 0, 0)
    times = ["10:00:10", "10:00:50", "10:01:04", "10:00:20", "10:01:05", "10:00:30", "10:00:40", "10:01:30"]
    values = [
        (0, i, base + dt.timedelta(seconds=i), traffic_record(ts=f"2026-03-04T{t}")) for i, t in enumerate(times)
    ]
    msgs = sequence.with_arrival_seq(with_event_time(decode_log(envelopes(spark, values), schemas.TRAFFIC)))
    late = late_rows(msgs).orderBy("offset").collect()
    assert [r["offset"] for r in late] == [5, 6]
    assert late[0]["watermark"] == dt.datetime(2026, 3, 4, 10, 1, 0)
    assert late[0]["window_end"] == dt.datetime(2026, 3, 4, 10, 1, 0)
