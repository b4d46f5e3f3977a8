"""Lookup jobs over the traffic log: newest, next after a position, one
sensor's history, and a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators import lookups
from streetlens.operators.decode import decode_log, distinct_positions
from streetlens.plans.inputs import TRAFFIC_METRICS, traffic_positions
from streetlens.session import checkpointed, table_path, use_utc
from streetlens.sources.logs import read_log_table


def latest_readings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` traffic readings with the newest event times."""
    latest = lookups.latest_readings(traffic_positions(spark, tables_dir, ["sensor_id", *TRAFFIC_METRICS, "timestamp"]), n)
    return latest.select(
        "partition", "offset", "event_time", "sensor_id", "vehicle_count", "average_speed", "congestion_level"
    )


def next_readings(
    spark: SparkSession, tables_dir: str, starts: dict[int, int] | None = None, n: int = 10
) -> DataFrame:
    """The first ``n`` traffic messages at or after per-partition offsets.

    ``starts`` maps partition to start offset; by default every partition
    starts 4 below its largest offset (its last five positions). The starts
    become a filter on the stored position columns, so only the log's tail
    is read and decoded.
    """
    if starts is None:
        # One number per log partition, from the position columns only.
        envelope = read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC)
        tails = envelope.groupBy("partition").agg(F.max("offset").alias("last")).collect()
        starts = {r["partition"]: r["last"] - 4 for r in tails}
    readings = traffic_positions(spark, tables_dir, ["sensor_id", *TRAFFIC_METRICS, "timestamp"])
    out = readings.where(lookups.at_or_after(starts)).orderBy("log_time", "partition", "offset").limit(n)
    return out.select(
        "partition",
        "offset",
        "log_time",
        "sensor_id",
        "vehicle_count",
        "average_speed",
        "congestion_level",
        "timestamp",
    )


def lineage_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic positions in the lineage layout: no location, with position."""
    use_utc(spark)
    return lineage_rows(read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC))


def lineage_rows(log: DataFrame) -> DataFrame:
    """``lineage_positions`` of a traffic log from anywhere."""
    fields = [c for c in schemas.LINEAGE_COLUMNS if c in schemas.TRAFFIC.names]
    decoded = decode_log(log, schemas.TRAFFIC, fields)
    return distinct_positions(decoded.select("topic", *schemas.LINEAGE_COLUMNS)).select(*schemas.LINEAGE_COLUMNS)


def sensor_history(spark: SparkSession, tables_dir: str, sensor_id: str = "TRAFFIC_0042", limit: int = 100) -> DataFrame:
    """One sensor's first 100 stored rows in log order with its full count."""
    return lookups.sensor_history(lineage_positions(spark, tables_dir), sensor_id, limit)


def stored_sensor_history(spark: SparkSession, snapshot_path: str, sensor_id: str, limit: int | None = 100) -> DataFrame:
    """``sensor_history`` from a stored snapshot with lineage columns. The
    sensor is a filter on the scan; nothing is decoded."""
    return lookups.sensor_history(spark.read.parquet(snapshot_path), sensor_id, limit)


def stored_sensor_readings(spark: SparkSession, tables_dir: str, sensor_id: str = "TRAFFIC_0042") -> DataFrame:
    """Every reading of one sensor in the stored archive, with their number.
    An unknown sensor gives no rows, any other at least one."""
    return stored_sensor_history(spark, table_path(tables_dir, "traffic_archive"), sensor_id, limit=None)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few decoded traffic rows (distinct positions), in no set order.

    Reads only as many raw rows as it needs: it takes a small prefix of the
    log, keeps distinct positions, and doubles the prefix until it has
    ``n`` rows or the log is exhausted. The chosen rows are checkpointed so
    the returned frame is stable.
    """
    use_utc(spark)
    raw = read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC)
    take = max(n, 1)
    while True:
        prefix = checkpointed(raw.limit(take))
        kept = distinct_positions(decode_log(prefix, schemas.TRAFFIC)).select(
            "partition", "offset", *[c for c in schemas.LINEAGE_COLUMNS if c not in ("partition", "offset")]
        )
        if kept.count() >= n or prefix.count() < take:
            return kept.orderBy("partition", "offset").limit(n)
        take *= 2
