"""Traffic jobs: windows, alerts, rule statistics and hourly analytics.

All read the traffic log, decode it under the traffic schema and count every
log position once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.cells import cell_coordinate
from streetlens.functions.periods import is_rush_hour
from streetlens.operators import anomalies, episodes, forecast, incidents, windows
from streetlens.plans.inputs import TRAFFIC_METRICS, hourly_positions, located, traffic_positions
from streetlens.session import checkpointed

# Fields of the window, analytics and forecast jobs.
WINDOW_FIELDS = ["sensor_id", *TRAFFIC_METRICS, "timestamp"]
# Fields of an alert: everything but the sensor type.
ALERT_FIELDS = ["sensor_id", *TRAFFIC_METRICS, "timestamp", "location"]


def congestion_windows(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Per sensor and tumbling event-time window (1 minute): mean count, mean
    speed and high-congestion count, for windows with a ``high`` reading."""
    return windows.congestion_windows(traffic_positions(spark, tables_dir, WINDOW_FIELDS), size=size)


def sliding_windows(
    spark: SparkSession, tables_dir: str, size: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """As ``congestion_windows`` over sliding windows (5 minutes every minute)."""
    return windows.congestion_windows(hourly_positions(spark, tables_dir, schemas.TRAFFIC_TOPIC, WINDOW_FIELDS), size=size, slide=slide)


def congestion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and event date: readings and ``high`` readings, where any."""
    return windows.congestion_counts(traffic_positions(spark, tables_dir, ["sensor_id", "congestion_level", "timestamp"]))


def traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested alert per reading that breaks a rule (batch form of the alert stream)."""
    return anomalies.alerts(traffic_positions(spark, tables_dir, ALERT_FIELDS))


def alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``[SEVERITY] type: reason`` line per broken rule of each reading."""
    return anomalies.alert_lines(traffic_alerts(spark, tables_dir))


def rule_hits_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and rule with hits: hits, the sensor's readings and the rate."""
    hits = anomalies.rule_hits_by_group(traffic_positions(spark, tables_dir, ["sensor_id", *TRAFFIC_METRICS]), ["sensor_id"])
    return hits.where(F.col("hits") > 0).select("sensor_id", "rule", "hits", "readings", "hit_rate")


def alerts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule hits in rush hours versus other hours, with the rate per reading.

    Every rule has a row for either period, if there are readings at all; a
    period without readings has no rate. One pass: the counts of both periods
    form a single row, which is then taken apart.
    """
    readings = traffic_positions(spark, tables_dir, [*TRAFFIC_METRICS, "timestamp"]).where(F.col("event_time").isNotNull())
    tagged = readings.withColumn("rush_hour", is_rush_hour("event_time"))
    rules = anomalies.traffic_rules()
    rush = F.col("rush_hour")
    counts = [F.count("*").alias("total"), F.count_if(rush).alias("rush")]
    for rule in rules:
        counts += [F.count_if(rule.fired()).alias(rule.type), F.count_if(rule.fired() & rush).alias(f"rush_{rule.type}")]
    totals = tagged.agg(*counts).where("total > 0")
    rows = []
    for rule in rules:
        inside = F.col(f"rush_{rule.type}")
        for flag, n, hits in ((True, F.col("rush"), inside), (False, F.col("total") - F.col("rush"), F.col(rule.type) - inside)):
            rows.append(F.struct(F.lit(rule.type).alias("rule"), F.lit(flag).alias("rush_hour"), n.alias("readings"), hits.alias("hits")))
    return totals.select(F.inline(F.array(*rows))).withColumn("hit_rate", F.try_divide("hits", "readings"))


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest reading of every sensor with the rules it breaks (active alerts).

    The newest reading is the one with the largest event time, ties broken
    by later log time, then larger partition and offset. ``max_by`` keeps
    one candidate per sensor in each task before the shuffle, so a busy
    sensor costs no more than a quiet one.
    """
    readings = traffic_positions(spark, tables_dir, ALERT_FIELDS).where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    )
    order = F.struct("event_time", "log_time", "partition", "offset")
    row = F.struct(
        "event_time",
        "vehicle_count",
        "average_speed",
        "congestion_level",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
    )
    newest = readings.groupBy("sensor_id").agg(F.max_by(row, order).alias("r")).select("sensor_id", "r.*")
    return newest.select("*", anomalies.anomalies_column().alias("anomalies"))


def congestion_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 0.01-degree location cell: readings, sensors, ``high`` readings, mean speed."""
    readings = traffic_positions(spark, tables_dir, ["sensor_id", "average_speed", "congestion_level", "location"]).where(
        F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull()
    )
    return readings.groupBy(
        cell_coordinate("location.latitude").alias("cell_latitude"),
        cell_coordinate("location.longitude").alias("cell_longitude"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.count_if(windows.high_congestion()).alias("high_congestion_count"),
        F.avg("average_speed").alias("avg_speed"),
    )


def traffic_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume, speed and share of ``high`` congestion, tagged rush hour."""
    readings = traffic_positions(spark, tables_dir, [*TRAFFIC_METRICS, "timestamp"]).where(F.col("event_time").isNotNull())
    hourly = readings.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("vehicle_count").cast("bigint").alias("total_vehicles"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("average_speed").alias("avg_speed"),
        F.count_if(windows.high_congestion()).alias("high_readings"),
    )
    return hourly.select(
        "hour_start",
        is_rush_hour("hour_start").alias("rush_hour"),
        "readings",
        "total_vehicles",
        "avg_vehicle_count",
        "avg_speed",
        (F.col("high_readings") / F.col("readings")).alias("high_share"),
    )


def speed_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per sensor.

    ``percentile_approx`` keeps a bounded sketch per sensor and merges the
    sketches after the shuffle; with ``accuracy`` 10,000 the rank error is
    at most 0.01% of the sensor's readings, and every value returned is an
    observed speed.
    """
    readings = traffic_positions(spark, tables_dir, ["sensor_id", "average_speed"]).where(F.col("average_speed").isNotNull())
    q = F.percentile_approx("average_speed", [0.5, 0.9, 0.99], accuracy)
    agg = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return agg.select(
        "sensor_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def congestion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted high-congestion share, level and mean speed for the hour after
    each sensor's latest reading, from its recent hours and daily profile."""
    hourly = forecast.hourly_congestion(traffic_positions(spark, tables_dir, WINDOW_FIELDS))
    # One row per sensor and hour, read by two branches: materialize it once.
    return forecast.forecast_next_hour(checkpointed(hourly))


def congestion_incidents(
    spark: SparkSession, tables_dir: str, max_km: float = incidents.MAX_KM, max_seconds: int = incidents.MAX_SECONDS
) -> DataFrame:
    """Severe congestion readings grouped into incidents: one row per jam, with
    its start, end, readings, sensors and lowest speed."""
    fields = ["sensor_id", "average_speed", "congestion_level", "timestamp", "location"]
    jams = incidents.jam_readings(located(traffic_positions(spark, tables_dir, fields)))
    return incidents.congestion_incidents(jams, max_km, max_seconds)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of readings that break a rule, per sensor and rule, with
    their start and end. Active ones are the anomalies in ``current_state``."""
    return episodes.alert_episodes(traffic_positions(spark, tables_dir, WINDOW_FIELDS))
