"""The load of all meters together, and when it was highest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.operators.usage import SLOT_SECONDS
from streetlens.session import checkpointed

#: Loads closer than this to the highest one (watts) count as equally high.
SAME_LOAD = 0.001
#: Moments are summed up in order within slots of this length.
MOMENT_SLOT_SECONDS = 60
_MICROS = 1_000_000
_DAY = 86_400 * _MICROS
# Sums of exact decimals do not drift. Powers count up to this size (watts).
_WATTS = "decimal(29,9)"
_MOST_WATTS = 1e19


def power_holds(readings: DataFrame) -> DataFrame:
    """``sensor_id, since, until, power``: how long each reading's power holds, in microseconds.

    It holds until the sensor's next reading by time, then position; holds of no
    time are left out. ``readings`` and those that count are as in ``energy_usage``.
    """
    at = F.unix_micros("event_time")
    rows = readings.dropna(subset=["event_time", "power_consumption", "sensor_id"]).where("sensor_id != ''").select(
        "sensor_id",
        F.floor(at / (SLOT_SECONDS * _MICROS)).alias("slot"),
        F.struct(at.alias("at"), "partition", "offset", F.col("power_consumption").alias("power")).alias("r"),
    )
    slot = Window.partitionBy("sensor_id", "slot")
    placed = checkpointed(
        rows.select("sensor_id", "slot", "r", F.lead("r.at").over(slot.orderBy("r")).alias("until"), F.min("r.at").over(slot).alias("slot_since"))
    )
    # The last reading of a slot, one per slot, holds until the first of the sensor's next slot.
    next_slot = F.lead("slot_since").over(Window.partitionBy("sensor_id").orderBy("slot"))
    last = placed.where("until IS NULL").withColumn("until", next_slot)
    holds = placed.where("until IS NOT NULL").unionByName(last)
    return holds.select("sensor_id", F.col("r.at").alias("since"), "until", F.col("r.power").alias("power")).where("until > since")


def peak_load(readings: DataFrame) -> DataFrame:
    """Per UTC date the highest total power, when it was first reached, by how many sensors, and the date's energy.

    The load at a moment is the sum of all holds (``power_holds``) that include
    it; a hold has its start but not its end. Holds are cut at midnight, so each
    date is summed up by itself, and within it first by minute, so that no task
    gets a whole date. Dates without a hold have no row.
    """
    day = F.explode(F.sequence(F.floor(F.col("since") / _DAY), F.floor((F.col("until") - 1) / _DAY))).alias("day")
    parts = power_holds(readings).select("since", "until", "power", day).select(
        "day", "power", F.greatest("since", F.col("day") * _DAY).alias("since"), F.least("until", (F.col("day") + 1) * _DAY).alias("until")
    )
    watts = F.greatest(F.least("power", F.lit(_MOST_WATTS)), F.lit(-_MOST_WATTS)).cast(_WATTS)
    begin = F.struct(F.col("since").alias("at"), watts.alias("watts"), F.lit(1).alias("sensors"))
    end = F.struct(F.col("until").alias("at"), (-watts).alias("watts"), F.lit(-1).alias("sensors"))
    energy = (F.col("power") * (F.col("until") - F.col("since"))).alias("energy")
    changes = parts.select("day", F.inline(F.array(begin.withField("energy", energy), end.withField("energy", F.lit(0.0)))))
    sums = [F.sum(c).alias(c) for c in ("watts", "sensors", "energy")]
    moments = checkpointed(changes.groupBy("day", "at", F.floor(F.col("at") / (MOMENT_SLOT_SECONDS * _MICROS)).alias("slot")).agg(*sums))

    slots = moments.groupBy("day", "slot").agg(*sums)
    earlier = Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select("day", "slot", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("watts", "sensors")])
    so_far = Window.partitionBy("day", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = checkpointed(
        moments.join(before, ["day", "slot"])
        .select("day", "at", *[(F.col(f"{c}_before") + F.sum(c).over(so_far)).alias(c) for c in ("watts", "sensors")])
        .where("sensors > 0")
    )
    peaks = loads.groupBy("day").agg(F.max("watts").alias("peak"))
    first = (
        loads.join(peaks, "day")
        .where(F.col("peak") - F.col("watts") < F.lit(SAME_LOAD).cast(_WATTS))
        .groupBy("day")
        .agg(F.max("peak").alias("peak"), F.min(F.struct("at", "sensors")).alias("m"))
    )
    return first.join(slots.groupBy("day").agg(F.sum("energy").alias("energy")), "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date"),
        F.col("peak").cast("double").alias("peak_power"),
        F.timestamp_micros("m.at").alias("peak_at"),
        "m.sensors",
        (F.col("energy") / (3600.0 * _MICROS * 1000)).alias("energy_kwh"),
    )
