"""Weather observations and the weather overlay.

Stored provider responses are flattened into observations. A reading is
then matched with the newest observation of its location cell that is at
most ``max_age`` old (default 600 s, exclusive) and not in its future; a
matched reading takes the four observed metrics, others keep their own.

For the as-of match, observations are gathered by cell and time slot, one row
for each. Slots are ``max_age`` wide and every observation is put into its own
and the next one, so a reading finds all that are young enough in the row of
its slot. That is a plain equi-join, which adaptive execution splits where one
cell has very many readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.cells import cell_coordinate
from streetlens.operators.decode import parse_record, whole_record

WEATHER_METRICS = ["temperature", "humidity", "pressure", "wind_speed"]
MAX_AGE_SECONDS = 600
# Number of groups that readings without a location or time are spread over.
_SPREAD = 4096


def normalize_fetches(fetches: DataFrame) -> DataFrame:
    """Flatten stored provider payloads into observations; drop incomplete ones.

    Copies of a fetch (same ``fetch_id``) count once. A payload is complete
    when it is a JSON object with numbers (not quoted) at ``main.temp``,
    ``main.humidity``, ``main.pressure`` and ``wind.speed``.
    """
    parsed = fetches.select(
        "fetch_id",
        "fetched_at",
        "latitude",
        "longitude",
        "payload",
        F.explode(F.array(parse_record(F.col("payload"), schemas.PROVIDER_PAYLOAD))).alias("_parsed"),
    ).withColumn("_rec", whole_record(F.col("_parsed"), F.col("payload")))
    flat = parsed.where(F.col("_rec").isNotNull()).select(
        "fetch_id",
        "fetched_at",
        "latitude",
        "longitude",
        cell_coordinate("latitude").alias("cell_latitude"),
        cell_coordinate("longitude").alias("cell_longitude"),
        F.col("_rec.main.temp").alias("temperature"),
        F.col("_rec.main.humidity").alias("humidity"),
        F.col("_rec.main.pressure").alias("pressure"),
        F.col("_rec.wind.speed").alias("wind_speed"),
    )
    complete = F.lit(True)
    for m in WEATHER_METRICS:
        complete = complete & F.col(m).isNotNull()
    # Copies of a fetch are exact copies: a distinct over the parsed, narrow
    # columns keeps one (a hash aggregate; the payload text is not shuffled).
    return flat.where(complete).distinct()


def _bucket(ts_col: str, width: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width * 1_000_000)).cast("bigint")


def weather_overlay(
    readings: DataFrame,
    observations: DataFrame,
    max_age_seconds: int = MAX_AGE_SECONDS,
    enabled: bool = True,
) -> DataFrame:
    """Overlay observed metrics on weather readings.

    ``readings``: ``partition, offset, sensor_id, event_time, latitude,
    longitude`` and the four metrics. ``observations``: output of
    ``normalize_fetches``. Output: ``partition, offset, sensor_id,
    event_time``, the four metrics, ``source`` (``observed`` or
    ``simulated``) and ``fetch_id``. Readings without location or event
    time, and all readings when ``enabled`` is false, stay simulated.
    """
    out_cols = ["partition", "offset", "sensor_id", "event_time", *WEATHER_METRICS]
    if not enabled:
        return readings.select(*out_cols, F.lit("simulated").alias("source"), F.lit(None).cast("bigint").alias("fetch_id"))

    locatable = F.coalesce(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("event_time").isNotNull(),
        F.lit(False),
    )
    # Readings without a cell or time match nothing. Their slots are negative
    # numbers that no observation has, many of them, so they share no one task.
    no_slot = -1 - F.pmod(F.xxhash64("partition", "offset"), F.lit(_SPREAD))
    placed = readings.select(
        F.when(locatable, cell_coordinate("latitude")).alias("cell_latitude"),
        F.when(locatable, cell_coordinate("longitude")).alias("cell_longitude"),
        F.when(locatable, _bucket("event_time", max_age_seconds)).otherwise(no_slot).alias("slot"),
        F.struct(*out_cols).alias("reading"),
    )
    # Of observations made at the same moment the one with the largest id counts.
    moments = observations.groupBy("cell_latitude", "cell_longitude", "fetched_at").agg(
        F.max(F.struct("fetched_at", "fetch_id", *WEATHER_METRICS)).alias("obs")
    )
    slot = _bucket("fetched_at", max_age_seconds)
    slots = (
        moments.withColumn("slot", F.explode(F.array(slot, slot + 1)))
        .groupBy("cell_latitude", "cell_longitude", "slot")
        .agg(F.collect_list("obs").alias("observed"))
    )
    past = F.filter("observed", lambda o: o["fetched_at"] <= F.col("reading.event_time"))
    matched = placed.join(slots, ["cell_latitude", "cell_longitude", "slot"], "left").select(
        "reading", F.array_max(past).alias("latest")
    )
    age_ok = F.col("latest").isNotNull() & (
        F.unix_micros("reading.event_time") - F.unix_micros("latest.fetched_at") < F.lit(max_age_seconds * 1_000_000)
    )
    enriched = matched.select(
        *[F.col(f"reading.{c}").alias(c) for c in ["partition", "offset", "sensor_id", "event_time"]],
        *[F.when(age_ok, F.col(f"latest.{m}")).otherwise(F.col(f"reading.{m}")).alias(m) for m in WEATHER_METRICS],
        F.when(age_ok, F.lit("observed")).otherwise(F.lit("simulated")).alias("source"),
        F.when(age_ok, F.col("latest.fetch_id")).alias("fetch_id"),
    )
    return enriched


def source_mix(enriched: DataFrame) -> DataFrame:
    """Observed versus simulated rows, with percentages; no row for no input."""
    agg = enriched.agg(
        F.count_if(F.col("source") == F.lit("observed")).alias("observed"),
        F.count_if(F.col("source") == F.lit("simulated")).alias("simulated"),
        F.count(F.lit(1)).alias("_n"),
    )
    total = F.col("observed") + F.col("simulated")
    return agg.where(F.col("_n") > 0).select(
        "observed",
        "simulated",
        (F.col("observed") * F.lit(100.0) / total).alias("observed_pct"),
        (F.col("simulated") * F.lit(100.0) / total).alias("simulated_pct"),
    )


def fetch_coverage(readings: DataFrame, feeds: dict[str, DataFrame], max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """How well stored provider responses cover the weather readings of each cell and hour.

    ``readings`` has ``event_time, latitude, longitude``; ``feeds`` maps a name to
    observations (``normalize_fetches``). Output, for each feed, cell and hour with
    readings: ``feed, cell_latitude, cell_longitude, hour_start, readings``, those
    ``observed`` (an observation was at hand), ``covered_seconds`` of the hour
    with one at hand, and ``available`` (any). ``max_age_seconds`` divides an hour.

    In a slot as long as the maximum age, observations of the slot before serve
    from its start, and its own to its end. So the latest of the former and the
    earliest of the latter tell what is covered, however many there are.
    """
    width = max_age_seconds * 1_000_000
    cell = ["cell_latitude", "cell_longitude"]
    seen = reduce(DataFrame.unionByName, [o.select(F.lit(name).alias("feed"), *cell, F.unix_micros("fetched_at").alias("at")) for name, o in feeds.items()])
    slots = seen.groupBy("feed", *cell, F.floor(F.col("at") / width).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    own = slots.select("feed", *cell, "slot", F.col("first").alias("since"), F.lit(None).cast("long").alias("until"))
    carried = slots.select("feed", *cell, F.col("slot") + 1, F.lit(None).cast("long"), F.col("last") + width)
    served = own.union(carried).groupBy("feed", *cell, "slot").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    start, end = F.col("slot") * width, (F.col("slot") + 1) * width
    open_time = F.greatest(F.coalesce("since", end) - F.coalesce("until", start), F.lit(0))
    hour = F.floor(F.col("slot") * max_age_seconds / 3600)
    covered = served.groupBy("feed", *cell, hour.alias("hour")).agg((F.sum(width - open_time) / 1e6).alias("covered_seconds"))

    placed = readings.dropna(subset=["event_time", "latitude", "longitude"]).select(
        cell_coordinate("latitude").alias("cell_latitude"),
        cell_coordinate("longitude").alias("cell_longitude"),
        F.unix_micros("event_time").alias("at"),
        F.explode(F.array(*[F.lit(name) for name in feeds])).alias("feed"),
    )
    placed = placed.withColumns({"slot": F.floor(F.col("at") / width), "hour": F.floor(F.col("at") / 3.6e9)})
    observed = F.coalesce(F.col("at") >= F.col("since"), F.lit(False)) | F.coalesce(F.col("at") < F.col("until"), F.lit(False))
    counted = (
        placed.join(served, ["feed", *cell, "slot"], "left")
        .groupBy("feed", *cell, "hour")
        .agg(F.count("*").alias("readings"), F.count_if(observed).alias("observed"))
    )
    seconds = F.coalesce("covered_seconds", F.lit(0.0))
    return counted.join(covered, ["feed", *cell, "hour"], "left").select(
        "feed", *cell, F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "readings", "observed", seconds.alias("covered_seconds"), (seconds > 0).alias("available")
    )
