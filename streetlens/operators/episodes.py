"""Episodes: unbroken runs of readings in which a sensor breaks a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.operators.anomalies import Rule, traffic_rules
from streetlens.operators.usage import SLOT_SECONDS
from streetlens.session import checkpointed

_MICROS = 1_000_000


def alert_episodes(readings: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per longest run of a sensor's readings that all break the same rule.

    ``readings`` has ``partition, offset, log_time, sensor_id, event_time`` and
    the columns of the rules. They follow each other by event time, then log time,
    partition and offset; those without sensor id or event time take no part. An
    episode is named by ``rule`` and the position of its first reading. It is
    resolved by the sensor's next reading, and ``active`` while there is none.

    Runs are found within slots of time, so a busy sensor is many small groups.
    Only runs that touch the edge of a slot, at most two for each rule and slot,
    are then put together.
    """
    rules = rules or traffic_rules()
    at = F.unix_micros("event_time")
    rows = readings.dropna(subset=["event_time", "sensor_id"]).select(
        "sensor_id",
        F.floor(at / (SLOT_SECONDS * _MICROS)).alias("slot"),
        F.struct(at.alias("at"), "log_time", "partition", "offset").alias("r"),
        *[rule.fired().alias(rule.type) for rule in rules],
    )
    slot = Window.partitionBy("sensor_id", "slot").orderBy("r")
    so_far = slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Readings of a run have the same number of unbroken ones before them.
    counted = rows.withColumns(
        {"next_at": F.lead("r.at").over(slot), "place": F.row_number().over(slot)}
        | {f"{rule.type}_run": F.count_if(~F.col(rule.type)).over(so_far) for rule in rules}
    )
    member = [F.when(F.col(rule.type), F.struct(F.lit(rule.type).alias("rule"), F.col(f"{rule.type}_run").alias("run"))) for rule in rules]
    # The first reading of a slot also stands for the slot itself, under no rule.
    opening = F.when(F.col("place") == 1, F.struct(F.lit(None).cast("string").alias("rule"), F.lit(0).cast("long").alias("run")))
    runs = (
        counted.select("sensor_id", "slot", "r", "next_at", F.inline(F.array_compact(F.array(*member, opening))))
        .groupBy("sensor_id", "slot", "rule", "run")
        .agg(F.min("r").alias("first"), F.max("r").alias("last"), F.count("*").alias("readings"), F.max_by("next_at", "r").alias("next_at"))
    )
    return _joined_runs(checkpointed(runs))


def _joined_runs(runs: DataFrame) -> DataFrame:
    """Episodes from the runs of each slot."""
    in_time = Window.partitionBy("sensor_id").orderBy("slot")
    slots = runs.where("rule IS NULL").select(
        "sensor_id", "slot", F.row_number().over(in_time).alias("place"), F.lead("first.at").over(in_time).alias("next_slot_at")
    )
    found = runs.where("rule IS NOT NULL")
    at_edge = (F.col("run") == 0) | F.col("next_at").isNull()
    by_rule = Window.partitionBy("sensor_id", "rule").orderBy("slot", "run")
    follows = (F.col("run") == 0) & (F.lag("place").over(by_rule) == F.col("place") - 1) & F.lag("next_at").over(by_rule).isNull()
    edges = found.where(at_edge).join(slots, ["sensor_id", "slot"]).withColumn("begins", F.when(follows, 0).otherwise(1))
    joined = (
        edges.withColumn("episode", F.sum("begins").over(by_rule))
        .groupBy("sensor_id", "rule", "episode")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("readings").alias("readings"),
            F.max_by(F.coalesce("next_at", "next_slot_at"), "last").alias("next_at"),
        )
    )
    episodes = found.where(~at_edge).select(*joined.drop("episode").columns).unionByName(joined.drop("episode"))
    return episodes.select(
        "rule",
        "first.partition",
        "first.offset",
        "sensor_id",
        F.timestamp_micros("first.at").alias("started_at"),
        F.timestamp_micros("last.at").alias("last_seen_at"),
        "readings",
        F.timestamp_micros("next_at").alias("resolved_at"),
        F.col("next_at").isNull().alias("active"),
    )
