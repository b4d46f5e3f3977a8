"""Decoded inputs shared by the jobs: one row per log position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators.decode import decode_log, distinct_positions, with_event_time
from streetlens.session import table_path, task_sized, use_utc
from streetlens.sources.logs import read_log_table

# Record fields by use, for asking the decoder only for what a job needs.
TRAFFIC_METRICS = ["vehicle_count", "average_speed", "congestion_level"]

ALL_TOPICS = [schemas.TRAFFIC_TOPIC, schemas.WEATHER_TOPIC, schemas.ENERGY_TOPIC]

# Columns of the mixed feed of all sensor types, in output order.
UNION_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "sensor_id",
    "sensor_type",
    "latitude",
    "longitude",
    "event_time",
    "vehicle_count",
    "average_speed",
    "congestion_level",
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "power_consumption",
    "voltage",
    "current",
]


def topic_positions(spark: SparkSession, tables_dir: str, topic: str, fields: list[str] | None = None) -> DataFrame:
    """``log_positions`` of a topic's stored log."""
    use_utc(spark)
    return log_positions(read_log_table(spark, tables_dir, topic), topic, fields)


def hourly_positions(spark: SparkSession, tables_dir: str, topic: str, fields: list[str]) -> DataFrame:
    """``fields`` and ``event_time`` of each position, with what a sensor read in an hour in one partition.

    For jobs that put a reading into several groups close in time: these are
    then summed up before they are moved. ``fields`` include ``sensor_id`` and ``timestamp``.
    """
    use_utc(spark)
    envelope = read_log_table(spark, tables_dir, topic)
    decoded = with_event_time(decode_log(envelope, schemas.SCHEMA_OF_TOPIC[topic], fields))
    # Readings without a time are spread by their offset.
    hour = F.coalesce(F.floor(F.unix_micros("event_time") / 3_600_000_000), F.col("offset"))
    names = ["topic", "partition", "offset", "event_time", *[f for f in fields if f != "timestamp"]]
    kept = decoded.select(*names, F.xxhash64("sensor_id", hour).alias("near"))
    return distinct_positions(kept.repartition(task_sized(envelope), "near")).drop("near")


def log_positions(envelope: DataFrame, topic: str, fields: list[str] | None = None) -> DataFrame:
    """Decoded readings of one topic log, one row per position. ``envelope``
    is the log as ``read_log`` or ``read_kafka`` gives it.

    Output: ``topic, partition, offset, log_time``, the record ``fields``
    (all when None), ``is_object``, and ``event_time`` when ``timestamp`` is
    among the fields. An empty ``fields`` skips decoding: positions only.
    """
    if fields is not None and not fields:
        positions = envelope.select("topic", "partition", "offset", F.col("timestamp").alias("log_time"))
        return distinct_positions(positions)
    decoded = decode_log(envelope, schemas.SCHEMA_OF_TOPIC[topic], fields)
    names = [f for f in schemas.SCHEMA_OF_TOPIC[topic].names if fields is None or f in fields]
    kept = distinct_positions(decoded.select("topic", "partition", "offset", "log_time", *names, "is_object"))
    return with_event_time(kept) if "timestamp" in names else kept


def located(readings: DataFrame) -> DataFrame:
    """``readings`` with ``location`` as two columns, ``latitude`` and ``longitude``."""
    return readings.withColumns({c: F.col(f"location.{c}") for c in ("latitude", "longitude")}).drop("location")


def traffic_positions(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    return topic_positions(spark, tables_dir, schemas.TRAFFIC_TOPIC, fields)


def weather_positions(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    return topic_positions(spark, tables_dir, schemas.WEATHER_TOPIC, fields)


def energy_positions(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    return topic_positions(spark, tables_dir, schemas.ENERGY_TOPIC, fields)


def mixed_positions(
    spark: SparkSession, tables_dir: str, topics: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Readings of several topics as one feed with the union of their columns.

    Each position of each topic appears once; a column a topic lacks is null.
    ``fields`` limits decoding to those record fields a topic has (all when
    None); ``location`` becomes ``latitude`` and ``longitude``. Nothing is
    de-duplicated across topics.
    """
    frames = []
    for topic in topics or ALL_TOPICS:
        names = schemas.SCHEMA_OF_TOPIC[topic].names
        wanted = None if fields is None else [f for f in fields if f in names]
        df = topic_positions(spark, tables_dir, topic, wanted)
        location = (
            [F.col("location.latitude").alias("latitude"), F.col("location.longitude").alias("longitude")]
            if "location" in df.columns
            else []
        )
        frames.append(df.select(*[c for c in df.columns if c != "location"], *location))
    mixed = frames[0]
    for other in frames[1:]:
        mixed = mixed.unionByName(other, allowMissingColumns=True)
    return mixed


def log_envelopes(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Raw envelopes of several topic logs, stored rows (copies included)."""
    frames = [read_log_table(spark, tables_dir, t) for t in (topics or ALL_TOPICS)]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
