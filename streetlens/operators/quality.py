"""Range audit and data-quality report for decoded readings.

Expected ranges come from how the sensors behave (all bounds inclusive,
hours in UTC):

* traffic, hours 7-9 and 17-19: vehicle_count 80-150, average_speed 20-40;
  other hours: vehicle_count 20-60, average_speed 40-80;
* weather: temperature 15-30, humidity 40-80, pressure 1000-1025,
  wind_speed 0-25;
* energy: power_consumption 2000-5000 in hours 6-22, else 500-1500;
  voltage 220-240.

A null value is never flagged; a period-dependent range is skipped when the
event time is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.periods import is_daytime, is_rush_hour

# Fixed ranges: topic -> [(metric, low, high)].
FIXED_RANGES = {
    schemas.WEATHER_TOPIC: [
        ("temperature", 15.0, 30.0),
        ("humidity", 40.0, 80.0),
        ("pressure", 1000.0, 1025.0),
        ("wind_speed", 0.0, 25.0),
    ],
    schemas.ENERGY_TOPIC: [("voltage", 220.0, 240.0)],
}

# Period ranges: topic -> [(metric, period, (low, high) in period, (low, high) outside)].
PERIOD_RANGES = {
    schemas.TRAFFIC_TOPIC: [
        ("vehicle_count", "rush_hour", (80.0, 150.0), (20.0, 60.0)),
        ("average_speed", "rush_hour", (20.0, 40.0), (40.0, 80.0)),
    ],
    schemas.ENERGY_TOPIC: [("power_consumption", "daytime", (2000.0, 5000.0), (500.0, 1500.0))],
}

_PERIODS = {"rush_hour": is_rush_hour, "daytime": is_daytime}


def _range_checks(topic: str) -> list[Column]:
    checks = []
    for metric, period, inside, outside in PERIOD_RANGES.get(topic, []):
        flag = _PERIODS[period]("event_time")
        low = F.when(flag, F.lit(inside[0])).when(~flag, F.lit(outside[0]))
        high = F.when(flag, F.lit(inside[1])).when(~flag, F.lit(outside[1]))
        checks.append((metric, low, high))
    for metric, low, high in FIXED_RANGES.get(topic, []):
        checks.append((metric, F.lit(low), F.lit(high)))
    order = schemas.METRICS_OF_TOPIC[topic]
    checks.sort(key=lambda c: order.index(c[0]))
    return [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("value"),
            low.alias("low"),
            high.alias("high"),
        )
        for metric, low, high in checks
    ]


def range_violations(topic: str) -> Column:
    """Array of ``{metric, value, low, high}`` for out-of-range metrics of a row."""
    return F.filter(
        F.array(*_range_checks(topic)),
        lambda c: c["value"].isNotNull()
        & c["low"].isNotNull()
        & ((c["value"] < c["low"]) | (c["value"] > c["high"])),
    )


def range_audit(readings: DataFrame, topic: str) -> DataFrame:
    """One row per reading and out-of-range metric, with the bounds applied.

    A narrow transformation: no shuffle, it runs where the rows are.
    """
    flagged = readings.select("topic", "partition", "offset", "sensor_id", F.explode(range_violations(topic)).alias("v"))
    return flagged.select("topic", "partition", "offset", "sensor_id", "v.metric", "v.value", "v.low", "v.high")


def undecodable_reason(value_text: Column) -> Column:
    """Why a value is not a JSON object: null, empty or malformed."""
    return (
        F.when(value_text.isNull(), F.lit("null_value"))
        .when(value_text == F.lit(""), F.lit("empty_value"))
        .otherwise(F.lit("not_a_json_object"))
    )


def position_quality(decoded: DataFrame, topic: str) -> DataFrame:
    """One row per position with its copy count and quality flags.

    ``decoded`` holds every stored row (copies included) with ``is_object``,
    the topic's fields, ``event_time`` and ``value_text``. The aggregate
    that collapses copies keeps only narrow flag columns.
    """
    metrics = schemas.METRICS_OF_TOPIC[topic]
    all_null = F.lit(True)
    for m in metrics:
        all_null = all_null & F.col(m).isNull()
    flags = decoded.select(
        "topic",
        "partition",
        "offset",
        (~F.col("is_object")).alias("undecodable"),
        F.when(~F.col("is_object"), undecodable_reason(F.col("value_text"))).alias("reason"),
        (F.col("is_object") & all_null).alias("header_only"),
        (F.col("is_object") & F.col("event_time").isNull()).alias("missing_time"),
        (F.col("is_object") & (F.col("sensor_id").isNull() | (F.col("sensor_id") == F.lit("")))).alias("missing_id"),
        (F.size(range_violations(topic)) > 0).alias("out_of_range"),
    )
    # Copies of a position are exact copies, so their flags agree: grouping
    # by position and flags counts the copies in one hash aggregate.
    return flags.groupBy(
        "topic", "partition", "offset", "undecodable", "reason", "header_only", "missing_time", "missing_id", "out_of_range"
    ).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(per_position: DataFrame) -> DataFrame:
    """Per topic: stored rows, positions, replays and the quality counts."""
    return per_position.groupBy("topic").agg(
        F.sum("copies").cast("bigint").alias("stored"),
        F.count(F.lit(1)).alias("positions"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("replayed"),
        F.count_if("undecodable").alias("undecodable"),
        F.count_if("header_only").alias("header_only"),
        F.count_if("missing_time").alias("missing_time"),
        F.count_if("missing_id").alias("missing_id"),
        F.count_if("out_of_range").alias("out_of_range"),
    )
