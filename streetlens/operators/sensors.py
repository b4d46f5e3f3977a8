"""Sensor identity and placement checks.

* ``location_changes``: each time a sensor starts reporting from another
  place (coordinates rounded to ``decimals`` places, about 11 m at 4), returns
  to an earlier one included. Places seen fewer than ``min_readings`` times
  are ignored as glitches.
* ``id_variants``: ids that differ only by letter case, surrounding spaces or
  full-width characters, which a sensor fleet treats as distinct ids.
* ``swapped_coordinates``: readings whose latitude and longitude fall in the
  city box only after swapping them.

All of them aggregate before any window, so a busy sensor adds rows to its
groups, not to a single task; windows run over one sensor's distinct times of
one day, or its days, or its time slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlens.session import checkpointed

EARTH_RADIUS_KM = 6371.0088

# Full-width forms of ASCII digits, letters and the underscore, and their
# ASCII counterparts, in the same order.
FULL_WIDTH = "０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ＿"
ASCII = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def location_changes(readings: DataFrame, decimals: int = 4, min_readings: int = 3) -> DataFrame:
    """One row per move of a sensor between two places it reported from.

    Readings without an id (null or empty) belong to no one sensor and are
    left out. ``readings`` needs ``topic, sensor_id, latitude, longitude, event_time``.
    """
    located = readings.where(
        F.col("sensor_id").isNotNull()
        & (F.col("sensor_id") != F.lit(""))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("event_time").isNotNull()
    )
    place = ["topic", "sensor_id", "latitude", "longitude"]
    moments = checkpointed(
        located.groupBy(
            "topic",
            "sensor_id",
            F.round("latitude", decimals).alias("latitude"),
            F.round("longitude", decimals).alias("longitude"),
            "event_time",
        ).agg(F.count(F.lit(1)).alias("n"))
    )
    steady = moments.groupBy(*place).agg(F.sum("n").alias("readings")).where(F.col("readings") >= min_readings)
    sightings = moments.join(steady, place).withColumn("day", F.to_date("event_time"))
    # The reading before is looked up within the day, and for a day's first
    # one in a table of each day's last, so no window holds a whole history.
    sighting = F.struct("event_time", "latitude", "longitude")
    in_day = Window.partitionBy("topic", "sensor_id", "day").orderBy("event_time", "latitude", "longitude")
    by_day = Window.partitionBy("topic", "sensor_id").orderBy("day")
    days = sightings.groupBy("topic", "sensor_id", "day").agg(F.max(sighting).alias("_last"))
    day_before = days.select("topic", "sensor_id", "day", F.lag("_last").over(by_day).alias("_day_before"))
    elsewhere = (F.col("latitude") != F.col("_from.latitude")) | (F.col("longitude") != F.col("_from.longitude"))
    moves = (
        sightings.withColumn("_from", F.lag(sighting).over(in_day))
        .where(F.col("_from").isNull() | elsewhere)
        .join(day_before, ["topic", "sensor_id", "day"])
        .withColumn("_from", F.coalesce("_from", "_day_before"))
        .where(elsewhere)
    )
    return moves.select(
        "topic",
        "sensor_id",
        F.col("event_time").alias("moved_at"),
        F.col("_from.event_time").alias("last_seen_before"),
        F.col("_from.latitude").alias("from_latitude"),
        F.col("_from.longitude").alias("from_longitude"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        haversine_km(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude")).alias(
            "distance_km"
        ),
        F.col("readings").alias("readings_at_new_place"),
    )


def canonical_id(sensor_id: Column) -> Column:
    """Upper-case, trimmed id with full-width characters made ASCII."""
    return F.upper(F.trim(F.translate(sensor_id, FULL_WIDTH, ASCII)))


def id_variants(readings: DataFrame) -> DataFrame:
    """Ids sharing a canonical form with another id, with their reading counts."""
    per_id = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("topic", "sensor_id")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("canonical_id", canonical_id(F.col("sensor_id")))
    )
    # Windows over distinct ids: a canonical group holds only its variants.
    counted = per_id.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("topic", "canonical_id")))
    return counted.where(F.col("variants") > 1).select("topic", "canonical_id", "sensor_id", "readings", "variants")


def swapped_coordinates(
    readings: DataFrame,
    latitude: tuple[float, float] = (40.0, 41.0),
    longitude: tuple[float, float] = (28.0, 29.0),
) -> DataFrame:
    """Per topic, sensor and event date: readings located in the box only
    with latitude and longitude swapped."""
    swapped = F.col("latitude").between(*longitude) & F.col("longitude").between(*latitude)
    return (
        readings.where(swapped)
        .groupBy("topic", "sensor_id", F.to_date("event_time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def silent_periods(readings: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between a sensor's consecutive
    readings, by event time.

    A reportable gap always crosses a boundary between time slots of
    ``min_gap_seconds``, so each slot's first and last reading are enough,
    however busy the sensor.
    ``readings`` needs ``topic, sensor_id, event_time``; rows without an id
    (null or empty) or without an event time are left out.
    """
    timed = readings.where(
        F.col("sensor_id").isNotNull() & (F.col("sensor_id") != F.lit("")) & F.col("event_time").isNotNull()
    )
    slot = F.floor(F.unix_micros("event_time") / F.lit(max(1, min_gap_seconds * 1_000_000)))
    slots = timed.groupBy("topic", "sensor_id", slot.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    in_order = Window.partitionBy("topic", "sensor_id").orderBy("slot")
    gaps = slots.select(
        "topic", "sensor_id", F.lag("last").over(in_order).alias("gap_start"), F.col("first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return gaps.select("topic", "sensor_id", "gap_start", "gap_end", seconds.alias("gap_seconds")).where(
        F.col("gap_seconds") > F.lit(float(min_gap_seconds))
    )
