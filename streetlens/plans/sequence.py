"""Jobs that follow the traffic log in arrival order.

Arrival order is log time, then partition, then offset; every position
counts once. Count windows hold ``size`` consecutive messages (100 by
default) across all sensors; only full windows are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.operators import sequence
from streetlens.plans.inputs import TRAFFIC_METRICS, traffic_positions

WINDOW_SIZE = 100
# Event-time disorder the streaming window job allows, and its window size.
WATERMARK_DELAY_SECONDS = 5
WINDOW_SECONDS = 60


# Columns count windows, rules and rankings use; sequencing checkpoints its
# input, so it is given only these.
MESSAGE_COLUMNS = ["log_time", "partition", "offset", "sensor_id", "vehicle_count", "average_speed", "congestion_level"]


def full_window_messages(spark: SparkSession, tables_dir: str, size: int = WINDOW_SIZE) -> DataFrame:
    """Traffic positions with ``seq`` and ``window_id``, in full windows only
    (the trailing window that has not reached ``size`` messages is left out)."""
    messages = traffic_positions(spark, tables_dir, ["sensor_id", *TRAFFIC_METRICS]).select(*MESSAGE_COLUMNS)
    numbered, total = sequence.arrival_sequence(messages)
    return sequence.full_windows_only(sequence.with_window_id(numbered, size), F.lit(total), size)


def message_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic message numbered by arrival, gap-free from 1."""
    positions = traffic_positions(spark, tables_dir, []).select("log_time", "partition", "offset")
    return sequence.with_arrival_seq(positions).select("partition", "offset", "seq")


def count_windows(spark: SparkSession, tables_dir: str, size: int = WINDOW_SIZE) -> DataFrame:
    """Per full count window and sensor: messages, speed and vehicle sums, ``high`` count."""
    stats = sequence.window_sensor_stats(full_window_messages(spark, tables_dir, size))
    return stats.select("window_id", "sensor_id", "messages", "total_speed", "total_vehicles", "high_congestion_count")


def running_anomaly_totals(spark: SparkSession, tables_dir: str, size: int = WINDOW_SIZE) -> DataFrame:
    """At the end of each full count window: cumulative hits per rule and
    messages processed, never reset."""
    return sequence.window_rule_totals(full_window_messages(spark, tables_dir, size), size)


def late_rows(messages: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows a streaming event-time window job drops as late.

    The watermark for a message is the largest event time among earlier
    messages minus ``delay_seconds``. A message is late when the end of its
    window is at or before that watermark. ``messages`` must carry ``seq``.
    """
    with_max = sequence.running_max_before(messages, "seq", "event_time", name="_max_before")
    watermark = F.timestamp_micros(F.unix_micros("_max_before") - F.lit(delay_seconds * 1_000_000))
    window_end = F.window("event_time", f"{window_seconds} seconds").end
    marked = with_max.where(F.col("event_time").isNotNull()).select(
        "*", watermark.alias("watermark"), window_end.alias("window_end")
    )
    return marked.where(F.col("window_end") <= F.col("watermark"))


def late_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic readings the streaming 1-minute window job drops as late."""
    positions = traffic_positions(spark, tables_dir, ["sensor_id", "timestamp"]).select(
        "log_time", "partition", "offset", "sensor_id", "event_time"
    )
    late = late_rows(sequence.with_arrival_seq(positions))
    return late.select("partition", "offset", "sensor_id", "event_time", "window_end", "watermark")
