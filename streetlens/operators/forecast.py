"""Next-hour congestion forecast per traffic sensor.

Each sensor's readings are rolled up to hourly aggregates (readings, share
of readings with congestion exactly ``high``, mean speed). The forecast for
the hour after the sensor's latest hour blends two signals:

* the recent level: an exponentially weighted mean of the last
  ``recent_hours`` hourly values, weight ``decay ** age`` with age 0 for the
  latest hour;
* the daily profile: the sensor's mean of the same value over all earlier
  days at the forecast hour of day (traffic follows the clock: rush hours
  7-9 and 17-19).

``forecast = recent_weight * recent + (1 - recent_weight) * profile``; when
the sensor has no history at that hour of day the recent level is used
alone. The predicted level is ``high`` from a share of 0.5, ``medium`` from
0.2, else ``low``.

Everything is grouped aggregation and joins on the sensor key, so the work
is spread by sensor and hour; a busy sensor adds rows to its hourly groups,
never a larger single group than one hour of its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIGH_SHARE_FOR_HIGH = 0.5
HIGH_SHARE_FOR_MEDIUM = 0.2


def hourly_congestion(readings: DataFrame) -> DataFrame:
    """Per sensor and event hour: readings, high share, mean speed and count."""
    rows = readings.where(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull())
    hourly = rows.groupBy("sensor_id", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(F.col("congestion_level") == F.lit("high"), 1.0).otherwise(0.0)).alias("high_share"),
        F.avg("average_speed").alias("avg_speed"),
        F.avg("vehicle_count").alias("avg_vehicles"),
    )
    return hourly


def forecast_next_hour(
    hourly: DataFrame, recent_hours: int = 6, decay: float = 0.5, recent_weight: float = 0.5
) -> DataFrame:
    """Forecast the hour after each sensor's latest hour from ``hourly``.

    ``hourly`` is read twice (recent level and daily profile); pass a
    materialized table (the plan checkpoints it) so the readings are not
    decoded twice."""
    # One row per sensor and hour: a sensor's window holds at most the hours
    # of the period, however many readings it sent.
    with_last = hourly.withColumn("last_hour", F.max("hour_start").over(Window.partitionBy("sensor_id")))
    with_age = with_last.withColumn(
        "age", ((F.unix_seconds("last_hour") - F.unix_seconds("hour_start")) / 3600).cast("int")
    )
    recent = (
        with_age.where(F.col("age") < recent_hours)
        .withColumn("w", F.pow(F.lit(decay), F.col("age")))
        .groupBy("sensor_id", "last_hour")
        .agg(
            (F.sum(F.col("w") * F.col("high_share")) / F.sum("w")).alias("recent_high_share"),
            (F.sum(F.when(F.col("avg_speed").isNotNull(), F.col("w") * F.col("avg_speed"))) / F.sum(F.when(F.col("avg_speed").isNotNull(), F.col("w")))).alias("recent_speed"),
            F.count(F.lit(1)).alias("recent_hours_used"),
        )
        .withColumn("forecast_hour", F.col("last_hour") + F.expr("INTERVAL 1 HOUR"))
    )
    profile = hourly.groupBy("sensor_id", F.hour("hour_start").alias("hour_of_day")).agg(
        F.avg("high_share").alias("profile_high_share"),
        F.avg("avg_speed").alias("profile_speed"),
        F.count(F.lit(1)).alias("profile_days"),
    )
    joined = recent.withColumn("hour_of_day", F.hour("forecast_hour")).join(
        profile, ["sensor_id", "hour_of_day"], "left"
    )
    share = F.when(
        F.col("profile_high_share").isNull(), F.col("recent_high_share")
    ).otherwise(F.lit(recent_weight) * F.col("recent_high_share") + F.lit(1 - recent_weight) * F.col("profile_high_share"))
    speed = F.when(F.col("profile_speed").isNull(), F.col("recent_speed")).otherwise(
        F.lit(recent_weight) * F.col("recent_speed") + F.lit(1 - recent_weight) * F.col("profile_speed")
    )
    out = joined.select(
        "sensor_id",
        "forecast_hour",
        share.alias("predicted_high_share"),
        speed.alias("predicted_avg_speed"),
        "recent_high_share",
        "profile_high_share",
        "recent_hours_used",
        F.coalesce(F.col("profile_days"), F.lit(0)).alias("profile_days"),
    )
    level = (
        F.when(F.col("predicted_high_share") >= HIGH_SHARE_FOR_HIGH, F.lit("high"))
        .when(F.col("predicted_high_share") >= HIGH_SHARE_FOR_MEDIUM, F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return out.withColumn("predicted_level", level)
