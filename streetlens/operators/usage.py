"""A metered value summed over time: each reading holds until the sensor's next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Readings are put in order within slots of this length, so a busy sensor is many small groups. A day has whole slots.
SLOT_SECONDS = 600
_MICROS = 1_000_000
_DAY = 86_400 * _MICROS


def energy_usage(readings: DataFrame) -> DataFrame:
    """``sensor_id, usage_date, energy_kwh, metered_hours``: energy used per sensor and UTC date.

    ``readings`` has ``partition, offset, sensor_id, event_time,
    power_consumption`` (watts). A reading's power holds until the sensor's next reading by
    time, then position, however long that is; the last one holds for no time.
    A hold over midnight counts in each date with its part. Dates without held
    time have no row. Readings without time, power or sensor id are ignored.
    """
    usable = readings.dropna(subset=["event_time", "power_consumption", "sensor_id"]).where("sensor_id != ''")
    micros = F.unix_micros("event_time")
    rows = usable.select(
        "sensor_id",
        F.floor(micros / (SLOT_SECONDS * _MICROS)).alias("slot"),
        F.struct(micros.alias("at"), "partition", "offset", F.col("power_consumption").alias("power")).alias("r"),
    )
    following = F.lead("r.at").over(Window.partitionBy("sensor_id", "slot").orderBy("r"))
    held = F.coalesce(following - F.col("r.at"), F.lit(0))
    slots = (
        rows.select("sensor_id", "slot", "r", held.alias("held"))
        .groupBy("sensor_id", "slot")
        .agg(F.min("r.at").alias("first"), F.max("r").alias("last"), F.sum(F.col("r.power") * F.col("held")).alias("energy"), F.sum("held").alias("held"))
    )
    # One row per slot is left to put in order; the last reading of each holds until the next slot's first.
    until = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("slot"))
    slots = slots.withColumn("until", F.coalesce(until, "last.at"))
    days = F.explode(F.sequence(F.floor(F.col("last.at") / _DAY), F.floor(F.col("until") / _DAY)))
    between = slots.select("sensor_id", "last", "until", days.alias("day")).withColumn(
        "held", F.least("until", (F.col("day") + 1) * _DAY) - F.greatest(F.col("last.at"), F.col("day") * _DAY)
    )
    parts = between.select("sensor_id", "day", (F.col("last.power") * F.col("held")).alias("energy"), "held").union(
        slots.select("sensor_id", F.floor(F.col("slot") * SLOT_SECONDS / 86_400), "energy", "held")
    )
    daily = parts.groupBy("sensor_id", "day").agg(F.sum("energy").alias("energy"), F.sum("held").alias("held")).where("held > 0")
    hour = 3600.0 * _MICROS
    return daily.select(
        "sensor_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date"),
        (F.col("energy") / (hour * 1000)).alias("energy_kwh"),
        (F.col("held") / hour).alias("metered_hours"),
    )
