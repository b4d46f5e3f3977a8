"""Weather jobs: provider observations, the overlay and daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.operators import effects, nearest_weather, weather
from streetlens.plans.inputs import TRAFFIC_METRICS, located, table, traffic_positions, weather_positions
from streetlens.session import stored


def normalize_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored provider payloads flattened to observations; incomplete ones dropped."""
    return weather.normalize_fetches(table(spark, tables_dir, "weather_fetches"))


def enrichment_readings(readings: DataFrame) -> DataFrame:
    """Weather readings in the shape the overlay takes."""
    return readings.select(
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        *weather.WEATHER_METRICS,
    )


def weather_hybrid_enrich(
    spark: SparkSession, tables_dir: str, max_age_seconds: int = weather.MAX_AGE_SECONDS, enabled: bool = True
) -> DataFrame:
    """Weather readings with the newest same-cell observation under 10 minutes old
    replacing their own metrics; ``enabled=False`` leaves every row simulated."""
    fields = ["sensor_id", *weather.WEATHER_METRICS, "timestamp", "location"]
    readings = enrichment_readings(weather_positions(spark, tables_dir, fields))
    observations = normalize_weather(spark, tables_dir)
    return weather.weather_overlay(readings, observations, max_age_seconds, enabled)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of observed versus simulated weather readings."""
    return weather.source_mix(weather_hybrid_enrich(spark, tables_dir))


def weather_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum, mean and maximum of each weather metric per sensor."""
    fields = ["sensor_id", *weather.WEATHER_METRICS, "timestamp"]
    readings = weather_positions(spark, tables_dir, fields).where(F.col("event_time").isNotNull())
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in weather.WEATHER_METRICS:
        aggs += [F.min(m).alias(f"min_{m}"), F.avg(m).alias(f"avg_{m}"), F.max(m).alias(f"max_{m}")]
    return readings.groupBy("sensor_id", F.to_date("event_time").alias("event_date")).agg(*aggs)


def traffic_with_weather(spark: SparkSession, tables_dir: str, max_age_seconds: int = nearest_weather.MAX_AGE_SECONDS) -> DataFrame:
    """Every traffic reading with the weather at its place and time: that of the
    nearest weather sensor with a complete reading less than an hour old."""
    traffic = located(traffic_positions(spark, tables_dir, ["sensor_id", *TRAFFIC_METRICS, "timestamp", "location"]))
    traffic = stored(traffic.select("partition", "offset", "sensor_id", "event_time", *TRAFFIC_METRICS, "latitude", "longitude"), "traffic")
    readings = located(weather_positions(spark, tables_dir, ["sensor_id", *weather.WEATHER_METRICS, "timestamp", "location"]))
    return nearest_weather.with_nearest_weather(traffic, readings, max_age_seconds).select(
        "partition",
        "offset",
        "sensor_id",
        "event_time",
        *TRAFFIC_METRICS,
        "weather_partition",
        "weather_offset",
        "weather_sensor_id",
        "distance_km",
        *weather.WEATHER_METRICS,
    )


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in traffic speed and volume per unit of each weather metric, with
    the usual level of every hour of the day taken out."""
    rows = traffic_with_weather(spark, tables_dir).where(F.col("weather_offset").isNotNull())
    return effects.hourly_adjusted_effects(rows, ["average_speed", "vehicle_count"], weather.WEATHER_METRICS)


def weather_fetch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather sensor cell and hour, how far either store of provider
    responses had an observation at hand; explains the observed share in ``source_mix``."""
    readings = located(weather_positions(spark, tables_dir, ["timestamp", "location"]))
    feeds = {name: weather.normalize_fetches(table(spark, tables_dir, f"weather_{name}")) for name in ("fetches", "polls")}
    return weather.fetch_coverage(readings, feeds)
