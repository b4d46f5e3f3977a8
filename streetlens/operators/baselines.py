"""What is usual for a sensor at an hour of the day: readings far from it, and a forecast by it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sensor's own mean for an hour weighs as much as the shape shared by all sensors once it rests on this many readings.
SHARED_READINGS = 4.0


def unusual_readings(values: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Values more than ``max_deviations`` standard deviations from their baseline.

    ``values`` has ``topic, partition, offset, metric, sensor_id, event_time,
    value``. The baseline is the mean and sample standard deviation of all values of the
    same topic, sensor, metric and UTC hour of the day. Added are
    ``baseline_mean, baseline_stddev`` and ``deviations``, negative below the
    mean. Where all values are equal nothing is unusual. Rows without time,
    value or sensor id are ignored. ``values`` is read twice.
    """
    usable = values.dropna(subset=["event_time", "value", "sensor_id"]).where("sensor_id != ''").withColumn("hour", F.hour("event_time"))
    group = ["topic", "sensor_id", "metric", "hour"]
    baselines = usable.groupBy(*group).agg(
        F.avg("value").alias("baseline_mean"), F.stddev_samp("value").alias("baseline_stddev"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    deviations = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev")
    joined = usable.join(baselines.where("low < high"), group).withColumn("deviations", deviations)
    return joined.where(F.abs("deviations") > max_deviations).drop("hour", "low", "high")


def hourly_forecast(readings: DataFrame, day: dt.date) -> DataFrame:
    """``sensor_id, hour_start, predicted_power, actual_power`` for each hour of ``day``.

    ``readings`` has ``sensor_id, event_time, log_time, power_consumption``. Only
    those both measured and logged before ``day`` are learned from. Power
    follows the time of day, so a prediction is the sensor's mean at that hour,
    drawn towards the hour's mean over all sensors at the sensor's level the fewer
    readings it has. ``actual_power`` is the mean then measured, null if none.
    """
    usable = readings.dropna(subset=["event_time", "power_consumption", "sensor_id"]).where("sensor_id != ''")
    start = F.lit(day).cast("timestamp")
    power, hour = F.col("power_consumption"), F.hour("event_time")
    known = usable.where((F.col("event_time") < start) & (F.col("log_time") < start))
    own = known.groupBy("sensor_id", hour.alias("hour")).agg(F.sum(power).alias("total"), F.count("*").alias("n"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    shared = own.groupBy("hour").agg((F.sum("total") / F.sum("n")).alias("usual"))
    # A sensor's level: its power over what all sensors use at the hours it was read.
    level = own.join(shared, "hour").groupBy("sensor_id").agg(
        F.sum("total").alias("used"), F.sum("n").alias("readings"), F.sum(F.col("usual") * F.col("n")).alias("expected")
    )
    ratio, mean = F.try_divide("used", "expected"), F.col("used") / F.col("readings")
    like_others = F.coalesce(ratio * F.col("usual"), mean)
    own_total, own_n = F.coalesce("total", F.lit(0.0)), F.coalesce("n", F.lit(0))
    predicted = level.select("*", hours).join(shared, "hour", "left").join(own, ["sensor_id", "hour"], "left").select(
        "sensor_id", "hour", ((own_total + like_others * SHARED_READINGS) / (own_n + SHARED_READINGS)).alias("predicted_power")
    )
    measured = usable.where(F.to_date("event_time") == F.lit(day)).groupBy("sensor_id", hour.alias("hour")).agg(F.avg(power).alias("actual_power"))
    at = F.timestamp_seconds(F.unix_seconds(start) + F.col("hour") * 3600)
    return predicted.join(measured, ["sensor_id", "hour"], "left").select("sensor_id", at.alias("hour_start"), "predicted_power", "actual_power")
