"""Point lookups over stored readings: newest, after a log position, one
sensor's history.

Each is a top-k or a filter; Spark plans an ordered limit as a per-task
top-k followed by a final merge of those few rows, so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetlens.session import checkpointed


def latest_readings(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` readings with the newest event times (ties: later log time,
    larger partition, larger offset)."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .orderBy(F.desc("event_time"), F.desc("log_time"), F.desc("partition"), F.desc("offset"))
        .limit(n)
    )


def at_or_after(starts: dict[int, int]) -> Column:
    """Filter for rows at or after a start offset of their partition.

    Built from literals on the raw ``partition`` and ``offset`` columns, so
    Parquet min/max statistics skip every row group below the starts.
    Partitions without a start match nothing.
    """
    cond = F.lit(False)
    for partition, offset in sorted(starts.items()):
        cond = cond | ((F.col("partition") == F.lit(int(partition))) & (F.col("offset") >= F.lit(int(offset))))
    return cond


def after(ends: dict[int, int]) -> Column:
    """Filter for rows beyond the last offset of their partition; all rows of partitions without one."""
    new = ~F.col("partition").isin(list(ends)) if ends else F.lit(True)
    return new | at_or_after({partition: offset + 1 for partition, offset in ends.items()})


def sensor_history(readings: DataFrame, sensor_id: str, limit: int | None = 100) -> DataFrame:
    """One sensor's first ``limit`` rows by partition and offset (all when None), each with
    ``record_count``: the number of all its rows. Exact id match; no rows
    for an unknown sensor.

    The sensor's rows are checkpointed once, then the count (one number) and
    the first rows (an ordered limit: a per-task top-k) are read from them,
    so the log is decoded once and the sensor's rows are never gathered in
    one task.
    """
    matches = checkpointed(readings.where(F.col("sensor_id") == F.lit(sensor_id)))
    count = matches.count()
    first = matches if limit is None else matches.orderBy("partition", "offset").limit(limit)
    return first.withColumn("record_count", F.lit(count).cast("bigint"))
