"""The weather at the place and time of any reading.

Weather is known where weather sensors stand, and each reading of one is good
for a while. A traffic reading takes the nearest place with a usable reading.

Places are matched first, once for each place and ten minutes that traffic was
read in, however many readings that are. This search widens step by step: it
begins with places close by, and only what found nothing within the step's
reach goes on to the next. Then traffic and weather readings of a matched place
are lined up by time, and each traffic reading takes the last weather before it.
So the rows that move are as many as the readings, also where either are dense.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.operators.nearby import EARTH_KM, blocks_in_reach, great_circle_km, home_block
from streetlens.operators.weather import WEATHER_METRICS
from streetlens.session import checkpointed, task_sized

MAX_AGE_SECONDS = 3600
#: How far each step of the search looks. The last one spans the globe.
REACHES_KM = (1.0, 10.0, 40.0, 250.0, 2 * EARTH_KM)
_SLOTS_PER_AGE = 6
_MICROS = 1_000_000


def served_slots(weather: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """``at_latitude, at_longitude, slot, throughout``: the time slots in which a place can have a usable reading.

    A slot is a sixth of the maximum age. ``throughout`` says that there is one
    at any time of the slot; else there may be for a part of it.
    """
    age = max_age_seconds * _MICROS
    width = age // _SLOTS_PER_AGE
    read = weather.select(
        F.col("latitude").alias("at_latitude"), F.col("longitude").alias("at_longitude"), F.floor(F.unix_micros("event_time") / width).alias("slot")
    ).distinct()
    later = F.explode(F.sequence(F.lit(0), F.lit(-(-age // width)))).alias("later")
    return (
        read.select("*", later)
        .groupBy("at_latitude", "at_longitude", (F.col("slot") + F.col("later")).alias("slot"))
        .agg(F.max(F.col("later").between(1, _SLOTS_PER_AGE - 1)).alias("throughout"))
    )


def places_to_ask(spots: DataFrame, served: DataFrame, reaches_km: tuple[float, ...] = REACHES_KM) -> DataFrame:
    """``latitude, longitude, slot, at_latitude, at_longitude, km``: where the nearest usable reading of a spot can be.

    ``spots`` has distinct ``latitude, longitude, slot``; ``served`` is as
    ``served_slots`` returns it. For each spot these are the nearest place that
    is served throughout the slot, those as near, and any nearer one that is served for a part.
    """
    here = F.col("latitude"), F.col("longitude")
    spot = ["latitude", "longitude", "slot"]
    found = []
    for reach in reaches_km:
        around = served.withColumn("block", F.explode(blocks_in_reach(F.col("at_latitude"), F.col("at_longitude"), reach)))
        # All that a spot meets shares its block, so it is compared where it was joined.
        enough = F.min(F.when(F.col("throughout"), F.col("km"))).over(Window.partitionBy("block", *spot))
        near = (
            spots.withColumn("block", home_block(*here, reach))
            .join(around, ["block", "slot"])
            .withColumn("km", great_circle_km(*here, F.col("at_latitude"), F.col("at_longitude")))
            .withColumn("enough", enough)
        )
        if reach >= 2 * EARTH_KM:
            found.append(near.where("enough IS NULL OR km <= enough"))
            break
        # A straight line of this length through the globe is the reach of the step.
        sure = F.sin(F.col("enough") / (2 * EARTH_KM)) * (2 * EARTH_KM) < reach
        found.append(checkpointed(near.where(sure & (F.col("km") <= F.col("enough"))).select(*spot, "at_latitude", "at_longitude", "km")))
        spots = checkpointed(spots.join(found[-1], spot, "left_anti"))
        if spots.isEmpty():
            break
    return reduce(DataFrame.union, [f.select(*spot, "at_latitude", "at_longitude", "km") for f in found])


def with_nearest_weather(
    readings: DataFrame, weather: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS, reaches_km: tuple[float, ...] = REACHES_KM
) -> DataFrame:
    """``readings`` with the nearest weather reading less than ``max_age_seconds`` older.

    Both inputs have ``partition, offset, sensor_id, event_time, latitude,
    longitude``, and ``weather`` the four metrics; ``reaches_km`` ends with
    one that spans the globe. A weather reading serves if nothing of it is null
    and it is not from after the reading. Equally near ones: the newest, then the
    one with the larger partition and offset. Added are ``weather_partition,
    weather_offset, weather_sensor_id, distance_km`` and the metrics, null
    where none serves. Every reading stays, also one without place or time.

    ``readings`` are read several times; store them first if they are costly to make.
    """
    placed = ["event_time", "latitude", "longitude"]
    age = max_age_seconds * _MICROS
    micros = F.unix_micros("event_time")
    weather = checkpointed(weather.dropna(subset=[*placed, *WEATHER_METRICS]))
    timed = readings.dropna(subset=placed).select(
        "partition", "offset", micros.alias("micros"), F.floor(micros / (age // _SLOTS_PER_AGE)).alias("slot"), "latitude", "longitude"
    )
    spots = checkpointed(timed.select("latitude", "longitude", "slot").distinct())
    places = places_to_ask(spots, checkpointed(served_slots(weather, max_age_seconds)), reaches_km)
    period = F.floor(F.col("micros") / age)
    asked = timed.join(places, ["latitude", "longitude", "slot"]).select(
        "at_latitude", "at_longitude", period.alias("period"), "micros", F.struct("partition", "offset", "km").alias("asks")
    )
    w = F.struct(micros.alias("micros"), "partition", "offset", "sensor_id", *WEATHER_METRICS).alias("w")
    told = weather.select(F.col("latitude").alias("at_latitude"), F.col("longitude").alias("at_longitude"), micros.alias("micros"), w)
    # A reading can serve in its own period and in the next.
    told = told.withColumn("period", F.explode(F.array(period, period + 1)))
    in_time = Window.partitionBy("near", "at_latitude", "at_longitude", "period").orderBy("micros", F.col("asks").isNotNull(), "w.partition", "w.offset")
    # Spark deals out no window by a plain column of doubles, so a hash of the place stands for it.
    near = F.xxhash64("at_latitude", "at_longitude", "period")
    lines = asked.unionByName(told, allowMissingColumns=True).withColumn("near", near).repartition(task_sized(readings), "near")
    newest = F.last("w", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (
        lines.withColumn("w", newest)
        .where(F.col("asks").isNotNull() & (F.col("w.micros") > F.col("micros") - age))
        .select("asks.*", "w")
    )
    nearest = Window.partitionBy("partition", "offset").orderBy("km", F.desc("w.micros"), F.desc("w.partition"), F.desc("w.offset"))
    served = met.withColumn("rank", F.row_number().over(nearest)).where("rank = 1").select(
        "partition",
        "offset",
        F.col("w.partition").alias("weather_partition"),
        F.col("w.offset").alias("weather_offset"),
        F.col("w.sensor_id").alias("weather_sensor_id"),
        F.col("km").alias("distance_km"),
        *[F.col(f"w.{m}").alias(m) for m in WEATHER_METRICS],
    )
    return readings.join(served, ["partition", "offset"], "left")
