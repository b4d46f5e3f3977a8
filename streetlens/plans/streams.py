"""Streaming jobs run over a folder of tables.

Each function streams one stored topic log through its job until the
available input is consumed (``availableNow``), then returns the job's final
output. On a live system the same ``start_*`` functions run with a
processing-time trigger over a broker or a landing folder, and their
checkpoint and state folders let them stop and resume without loss or
repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetlens import schemas
from streetlens.operators import windows
from streetlens.plans.sequence import late_dropped_rows
from streetlens.plans.traffic import congestion_windows
from streetlens.session import new_work_path, table_path, use_utc
from streetlens.sources import tables
from streetlens.sources.logs import stream_log
from streetlens.streaming import dashboard, jobs
from streetlens.streaming.state import read_sink


def _log_stream(spark: SparkSession, tables_dir: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    return stream_log(spark, table_path(tables_dir, schemas.LOG_TABLE_OF_TOPIC[topic]), max_files_per_trigger)


def replay_safe_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the traffic log into a Parquet folder, each position exactly once."""
    root = root or new_work_path(spark, "ingest")
    envelopes = _log_stream(spark, tables_dir, schemas.TRAFFIC_TOPIC)
    query = jobs.start_replay_safe_ingest(envelopes, f"{root}/data", f"{root}/checkpoint")
    query.awaitTermination()
    return read_sink(spark, f"{root}/data", jobs.INGEST_SCHEMA)


def traffic_alert_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream nested traffic alerts to a durable sink; returns the sink's rows."""
    root = root or new_work_path(spark, "alerts")
    envelopes = _log_stream(spark, tables_dir, schemas.TRAFFIC_TOPIC)
    query = jobs.start_alert_stream(envelopes, f"{root}/data", f"{root}/checkpoint")
    query.awaitTermination()
    return read_sink(spark, f"{root}/data", jobs.ALERT_SCHEMA)


def live_sensor_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming per-sensor summary; returns the last published version."""
    root = root or new_work_path(spark, "live-summary")
    envelopes = _log_stream(spark, tables_dir, schemas.TRAFFIC_TOPIC)
    query = jobs.start_live_summary(envelopes, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    if tables.current_version(spark, f"{root}/table") is None:
        return spark.createDataFrame([], jobs.SUMMARY_SCHEMA)
    return tables.read_current(spark, f"{root}/table")


def congestion_window_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming 1-minute congestion windows; at end of input every window is closed."""
    root = root or new_work_path(spark, "window-stream")
    envelopes = _log_stream(spark, tables_dir, schemas.TRAFFIC_TOPIC)
    query, step = jobs.start_congestion_window_stream(envelopes, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return step.final_windows(spark)


def window_corrections(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Congestion windows that the stream missed or reported wrongly because of
    late readings, from what the stream wrote and the whole log."""
    streamed = congestion_window_stream(spark, tables_dir, root)
    return windows.window_corrections(congestion_windows(spark, tables_dir), streamed, late_dropped_rows(spark, tables_dir))


def traffic_stream_monitor(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming monitor: per full 100-message window, the five busiest sensors
    and the running rule totals."""
    root = root or new_work_path(spark, "monitor")
    envelopes = _log_stream(spark, tables_dir, schemas.TRAFFIC_TOPIC)
    query, step = jobs.start_stream_monitor(envelopes, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return step.report(spark)


def weather_enrich_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming weather enrichment; returns the enriched rows in the sink."""
    root = root or new_work_path(spark, "weather-stream")
    envelopes = _log_stream(spark, tables_dir, schemas.WEATHER_TOPIC)
    sink = f"{root}/data"
    query, step = jobs.start_weather_enrich_stream(
        envelopes, table_path(tables_dir, "weather_fetches"), sink, f"{root}/checkpoint"
    )
    query.awaitTermination()
    step.revise()
    return read_sink(spark, sink, jobs.ENRICH_SCHEMA)


def live_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming table of current traffic, weather and power use per district;
    returns the last published version."""
    root = root or new_work_path(spark, "dashboard")
    logs = {topic: _log_stream(spark, tables_dir, topic) for topic in schemas.SCHEMA_OF_TOPIC}
    query = dashboard.start_live_dashboard(logs, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return dashboard.read_dashboard(spark, f"{root}/table")
