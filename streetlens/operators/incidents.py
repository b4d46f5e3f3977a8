"""Congestion incidents: severe readings chained by distance and time.

Readings are first put into cells so small in space and time that any two in
one cell are linked, so a crowded cell is one node and its readings are never
compared with each other. Cells are linked through a few of their readings: the
earliest and the latest of each part of a cell. Only where that leaves two
parts apart that lie close enough for some other pair to be linked are all
their readings compared.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.operators.components import components
from streetlens.operators.nearby import blocks_in_reach, cube, great_circle_km, home_block, straight_km, surface_km
from streetlens.session import checkpointed

MAX_KM = 2.0
MAX_SECONDS = 600
#: A cell is divided into this many parts along each side.
_PARTS = 4


def jam_readings(readings: DataFrame, max_speed: float = 25.0) -> DataFrame:
    """Traffic readings of high congestion below ``max_speed`` that have a place and time."""
    jam = (F.col("congestion_level") == "high") & (F.col("average_speed") < max_speed)
    return readings.where(jam).dropna(subset=["event_time", "latitude", "longitude"])


def _meeting(points: DataFrame, max_km: float, linked: Column) -> DataFrame:
    """Pairs ``l, r`` of points of different nodes, at most ``max_km`` and one time slot apart, that are ``linked``."""
    here = F.col("p.latitude"), F.col("p.longitude")
    points = points.select(F.struct(*points.columns).alias("p"))
    left = points.select(F.col("p").alias("l"), home_block(*here, max_km).alias("block"), F.col("p.slot").alias("slot"))
    right = points.select(F.col("p").alias("r"), F.explode(blocks_in_reach(*here, max_km)).alias("block"), F.col("p.slot").alias("from"))
    right = right.select("r", "block", F.explode(F.array(F.col("from"), F.col("from") + 1)).alias("slot"))
    return left.join(right, ["block", "slot"]).where((F.col("l.node") != F.col("r.node")) & linked)


def congestion_incidents(jams: DataFrame, max_km: float = MAX_KM, max_seconds: int = MAX_SECONDS) -> DataFrame:
    """One row per incident: a largest set of jam readings connected through links.

    Two readings are linked when they are at most ``max_km`` and ``max_seconds``
    apart. ``jams`` has ``partition, offset, sensor_id, event_time, latitude,
    longitude, average_speed``. An incident is named by ``partition, offset`` of
    its earliest reading (ties: the smaller position) and has its ``started_at,
    ended_at``, numbers of ``readings`` and ``sensors``, and ``min_speed``.
    """
    here = F.col("latitude"), F.col("longitude")
    side = straight_km(max_km) / sqrt(3) * (1 - 1e-9)  # then no two places in a cube are farther apart than max_km
    rows = jams.select("partition", "offset", "sensor_id", "event_time", *here, "average_speed")
    rows = rows.withColumns({"micros": F.unix_micros("event_time"), "part": cube(*here, side / _PARTS)})
    rows = rows.withColumn("slot", F.floor(F.col("micros") / (max_seconds * 1_000_000)))
    rows = checkpointed(rows.withColumn("node", F.xxhash64(cube(*here, side), "slot")))

    def linked(a: str, b: str, more_km: float = 0.0) -> Column:
        km = great_circle_km(F.col(f"{a}.latitude"), F.col(f"{a}.longitude"), F.col(f"{b}.latitude"), F.col(f"{b}.longitude"))
        return km <= max_km + more_km

    def in_time(a: Column, b: Column) -> Column:
        return F.abs(a - b) <= max_seconds * 1_000_000

    spot = F.struct("micros", "latitude", "longitude")
    parts = checkpointed(
        rows.groupBy("node", "slot", "part").agg(F.min(spot).alias("first"), F.max(spot).alias("last"), F.count("*").alias("n"))
    )
    ends = parts.select("node", "slot", F.explode(F.array_distinct(F.array("first", "last"))).alias("e")).select("node", "slot", "e.*")
    near = _meeting(ends, max_km, linked("l", "r") & in_time(F.col("l.micros"), F.col("r.micros")))
    links = checkpointed(near.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct())
    groups = checkpointed(components(links))

    # Parts of different groups that other readings than their first and last could link.
    width = surface_km(side / _PARTS * sqrt(3))
    grouped = parts.join(groups, "node", "left").select(
        F.coalesce("component", "node").alias("node"), F.col("node").alias("cell"), "slot", "part", "n",
        "first.latitude", "first.longitude", F.col("first.micros").alias("from"), F.col("last.micros").alias("to"),
    )
    apart = F.greatest(F.col("l.from"), F.col("r.from")) - F.least(F.col("l.to"), F.col("r.to"))
    open_pairs = _meeting(grouped, max_km + 2 * width, linked("l", "r", 2 * width) & (apart <= max_seconds * 1_000_000) & ((F.col("l.n") > 2) | (F.col("r.n") > 2)))
    open_pairs = open_pairs.select(*[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "lr" for c in ("cell", "part")]).distinct()
    spots = rows.select(F.col("node").alias("cell"), "part", spot.alias("spot")).distinct()
    for s in "lr":
        open_pairs = open_pairs.join(spots.select(F.col("cell").alias(f"{s}_cell"), F.col("part").alias(f"{s}_part"), F.col("spot").alias(s)), [f"{s}_cell", f"{s}_part"])
    more = open_pairs.where(linked("l", "r") & in_time(F.col("l.micros"), F.col("r.micros")))
    more = checkpointed(more.select(F.col("l_cell").alias("a"), F.col("r_cell").alias("b")).distinct())
    if not more.isEmpty():
        groups = checkpointed(components(links.union(more)))

    first = F.min(F.struct("event_time", "partition", "offset"))
    incidents = rows.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("incident")).agg(
        first.alias("first"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("average_speed").alias("min_speed"),
    )
    return incidents.select("first.partition", "first.offset", F.col("first.event_time").alias("started_at"), "ended_at", "readings", "sensors", "min_speed")
