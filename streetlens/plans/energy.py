"""Energy jobs: daily consumption by period and the derived current check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.functions.numbers import round_hundredths
from streetlens.functions.periods import is_daytime
from streetlens import schemas
from streetlens.operators import baselines, peaks, usage
from streetlens.plans.inputs import energy_positions
from streetlens.session import checkpointed, use_utc
from streetlens.sources.logs import read_log_table

# Nominal mains voltage used to derive current from power.
NOMINAL_VOLTAGE = 230.0
# Reported and derived current agree when closer than this (amperes).
CURRENT_TOLERANCE = 0.005


def energy_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean and peak power per sensor, split into daytime (6-22) and night."""
    fields = ["sensor_id", "power_consumption", "timestamp"]
    readings = energy_positions(spark, tables_dir, fields).where(F.col("event_time").isNotNull())
    return readings.groupBy(
        "sensor_id", F.to_date("event_time").alias("event_date"), is_daytime("event_time").alias("daytime")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("power_consumption").alias("avg_power"),
        F.max("power_consumption").alias("peak_power"),
    )


def energy_current(spark: SparkSession, tables_dir: str, nominal_voltage: float = NOMINAL_VOLTAGE) -> DataFrame:
    """Current derived as power over the nominal voltage, compared with the
    reported one. Rounded to 2 decimals by its exact value; voltage is unused."""
    fields = ["sensor_id", "power_consumption", "current"]
    readings = energy_positions(spark, tables_dir, fields).where(F.col("power_consumption").isNotNull())
    derived = round_hundredths(F.col("power_consumption") / F.lit(nominal_voltage))
    return readings.select(
        "partition",
        "offset",
        "sensor_id",
        "power_consumption",
        "current",
        derived.alias("derived_current"),
    ).withColumn(
        "consistent",
        F.when(F.col("current").isNotNull(), F.abs(F.col("current") - F.col("derived_current")) < F.lit(CURRENT_TOLERANCE)),
    )


def energy_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy used per sensor and date in kilowatt-hours, with the hours metered."""
    return usage.energy_usage(energy_positions(spark, tables_dir, ["sensor_id", "power_consumption", "timestamp"]))


def peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date the highest power drawn by all sensors together, and when."""
    return peaks.peak_load(energy_positions(spark, tables_dir, ["sensor_id", "power_consumption", "timestamp"]))


def energy_forecast(spark: SparkSession, tables_dir: str, forecast_date: dt.date | None = None) -> DataFrame:
    """Power per energy sensor and hour of ``forecast_date``, predicted from the
    days before, next to what was measured. The default is the log's last date."""
    use_utc(spark)
    if forecast_date is None:
        forecast_date = read_log_table(spark, tables_dir, schemas.ENERGY_TOPIC).agg(F.to_date(F.max("timestamp"))).first()[0] or dt.date.today()
    readings = energy_positions(spark, tables_dir, ["sensor_id", "power_consumption", "timestamp"])
    return baselines.hourly_forecast(checkpointed(readings), forecast_date)
