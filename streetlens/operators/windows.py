"""Event-time windows over traffic readings.

``congestion_windows`` is the windowed congestion report: per sensor and
window, the mean vehicle count, the mean speed and the number of readings
whose congestion level is exactly ``high``; only windows with at least one
such reading are kept. Means skip null values but cover every reading in the
window. Tumbling windows have ``slide == size``; sliding windows put a
reading in every window that contains it.

The grouping key includes the window, so one busy sensor spreads over many
small groups, and the partial aggregate runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"


def high_congestion() -> Column:
    """True when the congestion level is exactly ``high`` (case and spaces matter)."""
    return F.coalesce(F.col("congestion_level") == F.lit(HIGH), F.lit(False))


def congestion_aggregates() -> list[Column]:
    return [
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("average_speed").alias("avg_speed"),
        F.count_if(high_congestion()).alias("high_congestion_count"),
    ]


def congestion_windows(
    readings: DataFrame,
    size: str = "1 minute",
    slide: str | None = None,
    time_column: str = "event_time",
) -> DataFrame:
    """Per sensor and event-time window: means and the high-congestion count.

    Rows with a null time are ignored. Output columns: ``sensor_id,
    window_start, window_end, avg_vehicle_count, avg_speed,
    high_congestion_count``.
    """
    window = F.window(time_column, size, slide) if slide else F.window(time_column, size)
    grouped = (
        readings.where(F.col(time_column).isNotNull())
        .groupBy("sensor_id", window.alias("w"))
        .agg(*congestion_aggregates())
        .where(F.col("high_congestion_count") > 0)
    )
    return grouped.select(
        "sensor_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "avg_vehicle_count",
        "avg_speed",
        "high_congestion_count",
    )


def congestion_counts(readings: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Per sensor and event date: readings and high-congestion readings.

    Keeps only pairs with at least one ``high`` reading; null times ignored.
    """
    return (
        readings.where(F.col(time_column).isNotNull())
        .groupBy("sensor_id", F.to_date(time_column).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(high_congestion()).alias("high_congestion_count"))
        .where(F.col("high_congestion_count") > 0)
    )


def window_corrections(complete: DataFrame, streamed: DataFrame, late: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Windows of ``complete`` that ``streamed`` lacks or reports with other values.

    Both are as ``congestion_windows`` returns them; ``late`` has the readings
    that the stream left out (``sensor_id, window_end``), and only their windows
    can differ. ``status`` is ``missed`` or ``changed``. Means within a relative
    1e-9 are equal, so another order of summing makes no row.
    """
    measures = ["avg_vehicle_count", "avg_speed", "high_congestion_count"]
    start = F.timestamp_micros(F.unix_micros("window_end") - window_seconds * 1_000_000)
    left_out = late.groupBy(F.col("sensor_id").alias("late_id"), start.alias("late_start")).agg(F.count("*").alias("late_readings"))
    seen = streamed.select(
        F.col("sensor_id").alias("seen_id"), F.col("window_start").alias("seen_start"), *[F.col(m).alias(f"streamed_{m}") for m in measures]
    )

    def same_window(name: str) -> Column:
        return F.col("sensor_id").eqNullSafe(F.col(f"{name}_id")) & (F.col("window_start") == F.col(f"{name}_start"))

    def same_mean(name: str) -> Column:
        ours, theirs = F.col(name), F.col(f"streamed_{name}")
        close = F.abs(ours - theirs) <= 1e-9 * F.greatest(F.abs(ours), F.abs(theirs))
        return F.coalesce(close, ours.isNull() & theirs.isNull())

    same = same_mean("avg_vehicle_count") & same_mean("avg_speed") & (F.col("high_congestion_count") == F.col("streamed_high_congestion_count"))
    missed = F.col("seen_start").isNull()
    both = complete.join(left_out, same_window("late")).join(seen, same_window("seen"), "left").where(missed | ~same)
    return both.select(
        "sensor_id",
        "window_start",
        F.when(missed, "missed").otherwise("changed").alias("status"),
        "late_readings",
        *[c for m in measures for c in (m, f"streamed_{m}")],
    )
