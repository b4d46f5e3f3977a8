"""The traffic archive with all its earlier states.

The archive is a table of parts that only ever gains some. Each UTC date of log
time is loaded as one part and makes one version, so version ``n`` is the first
``n + 1`` parts. Nothing is copied to keep an old version readable, and a load
that fails before its part is added leaves the last version in force.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.timeparse import event_time
from streetlens.plans.inputs import log_positions
from streetlens.session import checkpointed, new_work_path, table_path, use_utc
from streetlens.sources import fs, tables
from streetlens.sources.logs import read_log_table

_ARCHIVE = (
    "sensor_id string, sensor_type string, vehicle_count int, average_speed double, congestion_level string, "
    "timestamp string, partition int, offset long"
)
_DATED_PART = r"load-[0-9a-f]+/log_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def part_date(part: str) -> dt.date | None:
    """The log date that a part of the archive was loaded for; None for one that the archive began with."""
    found = re.search(_DATED_PART, part)
    return dt.date.fromisoformat(found[1]) if found else None


def load_log_dates(spark: SparkSession, log: DataFrame, root: str) -> list[dt.date]:
    """Load a traffic log into the archive at ``root``, one version for each UTC date of its log times.

    Positions that the archive holds are not loaded again, so a date may add no
    rows; it makes a version all the same. The log is decoded and compared with the
    archive once for all dates. Returned are the dates.
    """
    use_utc(spark)
    dates = sorted(r[0] for r in log.select(F.to_date("timestamp")).distinct().collect())
    rows = log_positions(log, schemas.TRAFFIC_TOPIC, [c for c in schemas.LINEAGE_COLUMNS if c in schemas.TRAFFIC.names])
    held = read_archive(spark, root).select("partition", "offset")
    new = rows.join(held, ["partition", "offset"], "left_anti").select(*schemas.LINEAGE_COLUMNS, F.to_date("log_time").alias("log_date"))
    path = f"{root.rstrip('/')}/load-{uuid.uuid4().hex[:16]}"
    new.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    for date in dates:
        part = f"{path}/log_date={date}"
        if not fs.exists(spark, part):
            spark.createDataFrame([], _ARCHIVE).write.parquet(part)
        tables.add_part(spark, root, part)
    return dates


def read_archive(spark: SparkSession, root: str, version: int | None = None, log_date: dt.date | None = None) -> DataFrame:
    """The archive as of a version, or as it was once ``log_date`` was loaded; by default as it is now."""
    parts = tables.current_parts(spark, root)
    if version is not None:
        if not 0 <= version < len(parts):
            raise ValueError(f"the archive has versions 0 to {len(parts) - 1}, not {version}")
        parts = parts[: version + 1]
    if log_date is not None:
        parts = list(takewhile(lambda part: (part_date(part) or dt.date.min) <= log_date, parts))
    return spark.read.schema(_ARCHIVE).parquet(*parts) if parts else spark.createDataFrame([], _ARCHIVE)


def archive_states(spark: SparkSession, root: str) -> DataFrame:
    """What each version of the archive holds: rows added and in all, sensors, newest event time.

    The archive is read once. A row counts from the version whose part it is in,
    a sensor from the first version that has it.
    """
    parts = tables.current_parts(spark, root)
    keys = [(i, part_date(part), found[0] if (found := re.search(_DATED_PART, part)) else "") for i, part in enumerate(parts)]
    versions = spark.createDataFrame(keys, "version int, log_date date, part string")
    part = F.regexp_extract("_metadata.file_path", _DATED_PART, 0).alias("part")
    per_sensor = checkpointed(
        read_archive(spark, root)
        .select(part, "sensor_id", event_time("timestamp").alias("event_time"))
        .groupBy("part", "sensor_id")
        .agg(F.count("*").alias("rows"), F.max("event_time").alias("newest"))
        .join(versions, "part")
    )
    rows = per_sensor.groupBy("version").agg(F.sum("rows").alias("rows"), F.max("newest").alias("newest"))
    first = per_sensor.where("sensor_id IS NOT NULL").groupBy("sensor_id").agg(F.min("version").alias("version"))
    sensors = first.groupBy("version").agg(F.count("*").alias("first_seen"))
    each = versions.select("version", "log_date").unionByName(rows, allowMissingColumns=True).unionByName(sensors, allowMissingColumns=True)
    # One row per version from here on.
    states = each.groupBy("version").agg(
        F.max("log_date").alias("log_date"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("added"),
        F.coalesce(F.sum("first_seen"), F.lit(0)).alias("first_seen"),
        F.max("newest").alias("newest"),
    )
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return states.select(
        "version",
        "log_date",
        "added",
        F.sum("added").over(so_far).alias("records"),
        F.sum("first_seen").over(so_far).alias("sensors"),
        F.max("newest").over(so_far).alias("newest_event"),
    )


def archive_time_travel(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the traffic log day by day into the archive at ``root`` and report
    every version; a new archive begins with the stored ``traffic_archive``."""
    use_utc(spark)
    root = root or new_work_path(spark, "traffic-history")
    if not tables.current_parts(spark, root):
        tables.add_part(spark, root, table_path(tables_dir, "traffic_archive"))
    load_log_dates(spark, read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC), root)
    return archive_states(spark, root)
