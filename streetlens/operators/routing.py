"""Routing raw generator records to topic logs.

Each raw line is parsed as one JSON object. Its ``sensor_type`` picks the
topic (``traffic`` -> ``traffic-sensors``, ``weather`` -> ``weather-sensors``,
``energy`` -> ``energy-sensors``; exact match, case and spaces matter). The
record is published unchanged as the UTF-8 value, keyed by its sensor id
(null key when the id is missing, null or empty). Lines that cannot be routed
are rejected with a reason: ``unparseable`` (blank or not a JSON object),
``missing_type`` (type absent or null) or ``unknown_type`` (any other value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators.decode import parse_record, record_field, whole_record


def topic_of_type(sensor_type: Column) -> Column:
    """The topic a sensor type routes to, or null for any other type."""
    mapping = F.create_map(*[x for kv in schemas.TOPIC_OF_TYPE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.try_element_at(mapping, sensor_type)


def route_lines(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """Every line with ``topic`` (null when rejected), ``key``, ``value``,
    ``reason`` (null when routed) and the raw ``sensor_type``."""
    staged = lines.withColumn("_parsed", parse_record(F.col(line_column), schemas.ROUTING_FIELDS))
    staged = staged.withColumn("_rec", whole_record(F.col("_parsed"), F.col(line_column)))
    flagged = staged.withColumn("_ok", F.col("_rec").isNotNull())
    sensor_type, sensor_id = (
        record_field(F.col("_rec"), F.col(line_column), schemas.ROUTING_FIELDS[name]) for name in ("sensor_type", "sensor_id")
    )
    topic = topic_of_type(sensor_type)
    reason = (
        F.when(~F.col("_ok"), F.lit("unparseable"))
        .when(sensor_type.isNull(), F.lit("missing_type"))
        .when(topic.isNull(), F.lit("unknown_type"))
    )
    return flagged.select(
        *[c for c in lines.columns],
        topic.alias("topic"),
        F.when(topic.isNotNull(), F.encode(F.nullif(sensor_id, F.lit("")), "UTF-8")).alias("key"),
        F.when(topic.isNotNull(), F.encode(F.col(line_column), "UTF-8")).alias("value"),
        reason.alias("reason"),
        sensor_type.alias("sensor_type"),
    )


def routed_records(routed: DataFrame) -> DataFrame:
    """Lines that found a topic: ``line_no, topic, key, value``."""
    return routed.where(F.col("topic").isNotNull()).select("line_no", "topic", "key", "value")


def rejected_lines(routed: DataFrame) -> DataFrame:
    """Lines that found no topic, with the reason and the raw type."""
    return routed.where(F.col("topic").isNull()).select(
        "line_no",
        "reason",
        F.when(F.col("reason") == F.lit("unknown_type"), F.col("sensor_type")).alias("sensor_type"),
        "line",
    )


def publish_stats(routed: DataFrame, failed: int = 0) -> DataFrame:
    """Sent per topic, plus a total row (null topic) with sent, rejected, failed.

    One pass over the lines: counts per topic (rejected lines form the
    null-topic group), then the total from that table of a few rows with a
    global aggregate, which yields its row even when there are no lines.
    """
    per_topic = routed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    sent_rows = per_topic.where(F.col("topic").isNotNull()).select(
        "topic",
        F.col("n").alias("sent"),
        F.lit(None).cast("bigint").alias("rejected"),
        F.lit(None).cast("bigint").alias("failed"),
    )
    total = per_topic.agg(
        F.coalesce(F.sum(F.when(F.col("topic").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce(F.sum(F.when(F.col("topic").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("rejected"),
    ).select(F.lit(None).cast("string").alias("topic"), "sent", "rejected", F.lit(failed).cast("bigint").alias("failed"))
    return sent_rows.unionByName(total)


def encode_envelope(readings: DataFrame, topic: str, fields: list[str]) -> DataFrame:
    """Readings back to log records: ``topic``, ``key`` (UTF-8 sensor id,
    null when missing or empty) and ``value`` (the record's ``fields`` as
    UTF-8 JSON; null fields are left out). Decoding the value under the
    same schema gives the fields back."""
    return readings.select(
        F.lit(topic).alias("topic"),
        F.encode(F.nullif(F.col("sensor_id"), F.lit("")), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*fields)), "UTF-8").alias("value"),
    )
