"""Jobs over all three topic logs: inventory, offsets, lag, quality, tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators import baselines, drift, quality, sensors, summaries
from streetlens.operators.decode import decode_log, with_event_time
from streetlens.functions.periods import is_daytime, is_rush_hour
from streetlens.plans.inputs import ALL_TOPICS, UNION_COLUMNS, log_envelopes, mixed_positions
from streetlens.session import checkpointed, new_work_path, use_utc
from streetlens.sources.logs import read_log_table


def topic_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics present in the logs with their partitions and distinct positions."""
    use_utc(spark)
    return summaries.topic_inventory(log_envelopes(spark, tables_dir))


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, positions, missing offsets, replays."""
    use_utc(spark)
    return summaries.partition_offsets(log_envelopes(spark, tables_dir))


def ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: distinct sensors, records, event-time span, records per second."""
    return summaries.ingest_rate(mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp"]))


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: late and ahead counts, mean and maximum log-minus-event lag."""
    return summaries.delivery_lag(mixed_positions(spark, tables_dir, fields=["timestamp"]))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lag median, p90 and p99 per topic and event date."""
    lagged = summaries.with_lag(mixed_positions(spark, tables_dir, fields=["timestamp"])).withColumn("event_date", F.to_date("event_time"))
    return summaries.quantiles(lagged, ["topic", "event_date"], "lag")


def approx_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per topic and event date."""
    readings = mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp"]).where(
        F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull()
    )
    dated = readings.withColumn("event_date", F.to_date("event_time"))
    return summaries.approx_distinct(dated, ["topic", "event_date"], "sensor_id")


def sensor_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor with its type, last known location, first/last seen, readings."""
    return summaries.sensor_directory(mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp", "location"]))


def union_readings(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The enabled sensor types as one feed with the union of their columns."""
    return mixed_positions(spark, tables_dir, topics).select(*UNION_COLUMNS)


def tag_periods(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Every reading tagged rush hour (7-9, 17-19) and daytime (6-22) in ``tz``."""
    readings = mixed_positions(spark, tables_dir, fields=["timestamp"])
    return readings.select(
        "topic",
        "partition",
        "offset",
        "event_time",
        is_rush_hour("event_time", tz).alias("rush_hour"),
        is_daytime("event_time", tz).alias("daytime"),
    )


def within_bounds(
    spark: SparkSession,
    tables_dir: str,
    latitude: tuple[float, float] = (40.0, 41.0),
    longitude: tuple[float, float] = (28.0, 29.0),
) -> DataFrame:
    """Readings located inside the city bounding box (inclusive)."""
    readings = mixed_positions(spark, tables_dir, fields=["sensor_id", "location"])
    inside = F.col("latitude").between(*latitude) & F.col("longitude").between(*longitude)
    return readings.where(inside).select("topic", "partition", "offset", "sensor_id", "latitude", "longitude")


def range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading metric outside its expected range for the period."""
    use_utc(spark)
    frames = []
    for topic in ALL_TOPICS:
        fields = ["sensor_id", "timestamp", *schemas.METRICS_OF_TOPIC[topic]]
        readings = mixed_positions(spark, tables_dir, [topic], fields)
        frames.append(quality.range_audit(readings, topic))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def quality_report(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per topic quality counts; undecodable positions go to a quarantine folder.

    Each log is read and decoded once. The per-position flags (a few narrow
    columns) are checkpointed, then both the quarantine and the report are
    derived from them, so the raw JSON is never parsed twice.
    """
    use_utc(spark)
    frames = []
    for topic in ALL_TOPICS:
        decoded = with_event_time(decode_log(read_log_table(spark, tables_dir, topic), schemas.SCHEMA_OF_TOPIC[topic]))
        frames.append(quality.position_quality(decoded, topic))
    per_position = frames[0]
    for other in frames[1:]:
        per_position = per_position.unionByName(other)
    per_position = checkpointed(per_position)
    quarantine_path = quarantine_path or new_work_path(spark, "quarantine")
    (
        per_position.where("undecodable")
        .select("topic", "partition", "offset", "reason")
        .write.mode("append")
        .partitionBy("topic")
        .parquet(quarantine_path)
    )
    return quality.quality_report(per_position)


def sensor_moves(spark: SparkSession, tables_dir: str, decimals: int = 4, min_readings: int = 3) -> DataFrame:
    """Sensors that started reporting from another place, with when and how far."""
    readings = mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp", "location"])
    return sensors.location_changes(readings, decimals, min_readings)


def sensor_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor ids that differ only by case, spaces or full-width characters."""
    return sensors.id_variants(mixed_positions(spark, tables_dir, fields=["sensor_id"]))


def swapped_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose coordinates fall in the city box only when swapped."""
    readings = mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp", "location"])
    return sensors.swapped_coordinates(readings)


def sensor_downtime(spark: SparkSession, tables_dir: str, min_gap_seconds: int = 1800) -> DataFrame:
    """Silent periods: gaps of more than 30 minutes between a sensor's
    consecutive readings, by event time, for every topic."""
    readings = mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp"])
    return sensors.silent_periods(readings, min_gap_seconds)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types each topic really carries, and whether its declared
    schema has them; the others are dropped or read as null when decoding."""
    use_utc(spark)
    return drift.schema_drift(log_envelopes(spark, tables_dir), schemas.SCHEMA_OF_TOPIC)


def unusual_readings(spark: SparkSession, tables_dir: str, max_deviations: float = 3.0) -> DataFrame:
    """Metric values that are unusual for their own sensor at that hour of the
    day, with the baseline they depart from."""
    numeric = {t: [m for m in metrics if schemas.SCHEMA_OF_TOPIC[t][m].dataType.typeName() != "string"] for t, metrics in schemas.METRICS_OF_TOPIC.items()}
    metrics = [m for names in numeric.values() for m in names]
    readings = mixed_positions(spark, tables_dir, fields=["sensor_id", "timestamp", *metrics])
    key = ["topic", "partition", "offset", "sensor_id", "event_time"]
    values = readings.select(*key, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(key, metrics, "metric", "value")
    found = baselines.unusual_readings(checkpointed(values.where("value IS NOT NULL")), max_deviations)
    return found.select("topic", "partition", "offset", "metric", "sensor_id", "event_time", "value", "baseline_mean", "baseline_stddev", "deviations")
