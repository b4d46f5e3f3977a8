"""Summaries over topic logs and decoded readings.

Every summary is a grouped aggregate, so Spark computes a partial aggregate
in each task and shuffles only one row per group and task; a sensor or
partition holding a large share of the rows costs no extra shuffle volume.
Distinct counts over positions first collapse rows to positions (a keyed
aggregate on the well-spread position key), then count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.functions.timeparse import lag_seconds


def sensor_summary(readings: DataFrame) -> DataFrame:
    """Per sensor id (null ids one group): records, mean count and speed, max count.

    Means skip null values and are null when the group has none.
    """
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("vehicle_count").alias("avg_vehicles"),
        F.avg("average_speed").alias("avg_speed"),
        F.max("vehicle_count").alias("max_vehicles"),
    )


def topic_inventory(envelopes: DataFrame) -> DataFrame:
    """Per topic present: distinct partitions and distinct positions.

    ``topic_count`` repeats the number of topics on every row. The window
    that computes it runs over the already-aggregated rows (one per topic).
    """
    positions = envelopes.select("topic", "partition", "offset").dropDuplicates()
    per_topic = positions.groupBy("topic").agg(
        F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return per_topic.withColumn("topic_count", F.count(F.lit(1)).over(Window.partitionBy()))


def partition_offsets(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: offset range, positions held, gaps and replays."""
    per_position = envelopes.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_log_time"),
        F.max("timestamp").alias("last_log_time"),
    )
    per_partition = per_position.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("copies").alias("stored"),
        F.min("first_log_time").alias("first_log_time"),
        F.max("last_log_time").alias("last_log_time"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "positions",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions")).alias("missing"),
        (F.col("stored") - F.col("positions")).alias("replayed"),
        "first_log_time",
        "last_log_time",
    )


def ingest_rate(readings: DataFrame) -> DataFrame:
    """Per topic: sensors, records, event-time span and records per second."""
    per_topic = readings.groupBy("topic").agg(
        F.count_distinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("records"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    elapsed = lag_seconds("last_event", "first_event")
    return per_topic.select(
        "topic",
        "sensors",
        "records",
        "first_event",
        "last_event",
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, F.col("records") / elapsed).alias("records_per_second"),
    )


def with_lag(readings: DataFrame) -> DataFrame:
    """Rows with an event time, plus ``lag``: log time minus event time, seconds."""
    return readings.where(F.col("event_time").isNotNull()).withColumn("lag", lag_seconds("log_time", "event_time"))


def delivery_lag(readings: DataFrame, late_after: float = 5.0, very_late_after: float = 600.0) -> DataFrame:
    """Per topic: how far log times trail event times."""
    lagged = with_lag(readings)
    return lagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lag") > late_after).alias("over_5s"),
        F.count_if(F.col("lag") > very_late_after).alias("over_10min"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def quantiles(df: DataFrame, group: list[str], value: str, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group, with an exact row count.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most 1/10,000 of the group's rows and each
    returned value is an observed one.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    names = ["p" + str(round(p * 100)) for p in probabilities]
    return agg.select(*group, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, group: list[str], column: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct ``column`` values per group (HyperLogLog++).

    A 1% relative standard deviation keeps estimates well inside 5% of the
    exact count; the sketch is a fixed ~16 KB per group whatever the volume.
    """
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(column, relative_error).alias("sensors"),
    )


def sensor_directory(readings: DataFrame) -> DataFrame:
    """Per sensor id and topic: readings, first and last seen, last location.

    The location is that of the reading with the largest event time among
    readings with both coordinates, ties by later log time, then larger
    partition and offset. ``max_by`` carries one candidate per task into
    the shuffle.
    """
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = F.when(
        has_coords,
        F.struct(
            F.col("event_time").isNotNull().alias("has_time"),
            F.col("event_time"),
            F.col("log_time"),
            F.col("partition"),
            F.col("offset"),
        ),
    )
    agg = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "topic")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max_by(F.struct("latitude", "longitude"), order).alias("loc"),
        )
    )
    return agg.select(
        "sensor_id",
        F.regexp_replace("topic", "-sensors$", "").alias("sensor_type"),
        "readings",
        "first_seen",
        "last_seen",
        F.col("loc.latitude").alias("latitude"),
        F.col("loc.longitude").alias("longitude"),
    )
