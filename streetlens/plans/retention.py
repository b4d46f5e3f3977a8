"""Data retention: old traffic readings live on as hourly summaries.

Two tables change, the archive of raw readings and the summaries. The
summaries are stored first, under a name that says which state of the archive
they include. A run that stops between the two steps is finished by the next
one, which sees from the name that the readings are summed up already.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.timeparse import event_time
from streetlens.operators.windows import high_congestion
from streetlens.plans.archives import archive_upsert_job
from streetlens.session import new_work_path, use_utc
from streetlens.sources import tables
from streetlens.sources.logs import read_log_table

KEEP_DAYS = 7
_SUMS = ["readings", "vehicles", "vehicle_readings", "speeds", "speed_readings", "high_congestion_count"]
_HOURS = (
    "sensor_id string, hour_start timestamp, readings long, vehicles long, vehicle_readings long, max_vehicle_count int, "
    "speeds double, speed_readings long, high_congestion_count long"
)
_NAME = re.compile(r"hours-(?P<state>[0-9a-f]{16})-before-(?P<cutoff>[0-9]{4}-[0-9]{2}-[0-9]{2})-")


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Readings with an ``event_time`` summed up per sensor and UTC hour."""
    return readings.groupBy("sensor_id", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.sum("vehicle_count").alias("vehicles"),
        F.count("vehicle_count").alias("vehicle_readings"),
        F.max("vehicle_count").alias("max_vehicle_count"),
        F.sum("average_speed").alias("speeds"),
        F.count("average_speed").alias("speed_readings"),
        F.count_if(high_congestion()).alias("high_congestion_count"),
    )


def _state(spark: SparkSession, archive_root: str) -> str:
    return hashlib.sha256("\n".join(tables.current_parts(spark, archive_root)).encode()).hexdigest()[:16]


def _hours(spark: SparkSession, hours_root: str) -> DataFrame:
    if tables.current_version(spark, hours_root) is None:
        return spark.createDataFrame([], _HOURS)
    return tables.read_current(spark, hours_root, _HOURS)


def _drop_before(spark: SparkSession, archive_root: str, cutoff: dt.date) -> None:
    """Replace the archive by its rows from ``cutoff`` on and those without an event time."""
    rows = tables.read_current(spark, archive_root)
    at = event_time("timestamp")
    tables.write_version(rows.where(at.isNull() | (at >= F.lit(cutoff))), archive_root)


def store_summaries(spark: SparkSession, archive_root: str, hours_root: str, cutoff: dt.date) -> bool:
    """Add the archive's readings from before ``cutoff`` to the hourly summaries; False if there are none.

    Hours that were summed up earlier take in their late readings.
    """
    old = tables.read_current(spark, archive_root).withColumn("event_time", event_time("timestamp")).where(F.col("event_time") < F.lit(cutoff))
    if old.isEmpty():
        return False
    both = _hours(spark, hours_root).unionByName(hourly_sums(old))
    merged = both.groupBy("sensor_id", "hour_start").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("max_vehicle_count").alias("max_vehicle_count"))
    name = f"hours-{_state(spark, archive_root)}-before-{cutoff}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(f"{hours_root.rstrip('/')}/{name}")
    tables.publish(spark, hours_root, name)
    return True


def apply_retention(spark: SparkSession, archive_root: str, hours_root: str, cutoff: dt.date) -> None:
    """Reduce readings from before ``cutoff`` (00:00 UTC) to hourly summaries and take them out of the archive.

    Both are versioned tables (``sources.tables``); folders of earlier versions
    stay until their owner removes them. A second run changes neither table.
    """
    use_utc(spark)
    summed = _NAME.search(tables.current_version(spark, hours_root) or "")
    if summed and summed["state"] == _state(spark, archive_root):
        _drop_before(spark, archive_root, dt.date.fromisoformat(summed["cutoff"]))
    if store_summaries(spark, archive_root, hours_root, cutoff):
        _drop_before(spark, archive_root, cutoff)


def hourly_summaries(spark: SparkSession, hours_root: str) -> DataFrame:
    """The stored summaries, with means in place of sums."""
    return _hours(spark, hours_root).select(
        "sensor_id",
        "hour_start",
        "readings",
        F.try_divide("vehicles", "vehicle_readings").alias("avg_vehicle_count"),
        "max_vehicle_count",
        F.try_divide("speeds", "speed_readings").alias("avg_speed"),
        "high_congestion_count",
    )


def archive_retention(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None, hours_root: str | None = None) -> DataFrame:
    """Hourly summaries of the archive's old readings, after the log was merged into it.

    ``cutoff`` is by default 7 days before the date of the newest message; without messages nothing is reduced.
    """
    use_utc(spark)
    hours_root = hours_root or new_work_path(spark, "traffic-hours")
    if cutoff is None:
        newest = read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC).agg(F.to_date(F.max("timestamp"))).first()[0]
        cutoff = newest - dt.timedelta(days=KEEP_DAYS) if newest else None
    if cutoff is not None:
        apply_retention(spark, archive_upsert_job(spark, tables_dir), hours_root, cutoff)
    return hourly_summaries(spark, hours_root)
