"""Arrival order: message numbers, count windows and running totals.

Messages are ordered by log time, then partition, then offset. Numbering
them gap-free needs a global order, and a window function without a
partition key would send every row to one task. Instead:

1. ``orderBy`` range-partitions the rows on the full (time, partition,
   offset) key. Spark samples the key to pick the ranges, and because the
   key is unique per position, even a burst of rows with one log time is
   split evenly across tasks.
2. The sorted rows are checkpointed to the shared folder. That fixes which
   rows sit in which partition, and in which order, so the next steps can
   rely on partition ids and survive the loss of an executor.
3. Each row's place inside its partition comes from
   ``monotonically_increasing_id`` (partition id in the upper bits, row
   number in the lower 33 bits). A table of partition sizes (one row per
   partition) gives each partition's first number.

Running totals over a dense index (message or window number) use two
levels: totals per block of consecutive indexes, a running total over the
blocks (one row per block), and a running total inside each block. Every
window function is partitioned by block, so no task holds more than one
block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlens.operators.anomalies import Rule, traffic_rules
from streetlens.session import checkpointed

ARRIVAL_ORDER = ["log_time", "partition", "offset"]
_ROW_BITS = 33


def arrival_sequence(df: DataFrame, order: list[str] | None = None, base: int = 0) -> tuple[DataFrame, int]:
    """Add ``seq``: 1-based, gap-free rank by ``order``, plus ``base``; also
    return the number of rows.

    Independent of how the input is split. The input must not contain two
    rows with the same ``order`` key (de-duplicate positions first), and
    should hold only the columns needed afterwards: the sorted rows are
    checkpointed as they are.
    """
    order = order or ARRIVAL_ORDER
    ordered = checkpointed(df.orderBy(*order))
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftrightunsigned("_mid", _ROW_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    # One row per partition of the sorted data (hundreds to thousands of
    # numbers, whatever the row count): each partition's first number is
    # the sum of the sizes before it.
    sizes = sorted((r["_part"], r["_n"]) for r in ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, total = [], 0
    for part, n in sizes:
        starts.append((int(part), total))
        total += int(n)
    start_df = df.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    numbered = ids.join(F.broadcast(start_df), "_part").withColumn(
        "seq", (F.lit(base) + F.col("_start") + F.col("_local") + 1).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_local", "_start"), total


def with_arrival_seq(df: DataFrame, order: list[str] | None = None, base: int = 0) -> DataFrame:
    """``arrival_sequence`` without the row count."""
    return arrival_sequence(df, order, base)[0]


def with_window_id(df: DataFrame, size: int = 100, seq: str = "seq") -> DataFrame:
    """Add ``window_id = (seq - 1) div size``."""
    return df.withColumn("window_id", F.floor((F.col(seq) - 1) / F.lit(size)).cast("bigint"))


def full_windows_only(df: DataFrame, total_messages: Column, size: int = 100) -> DataFrame:
    """Keep rows of windows that hold ``size`` messages (drop the trailing one)."""
    return df.where(F.col("window_id") < F.floor(total_messages / F.lit(size)))


def running_sums(df: DataFrame, index: str, values: list[str], block: int = 4096, suffix: str = "_total") -> DataFrame:
    """Add inclusive running sums of ``values`` over the dense ``index`` order."""
    blocked = df.withColumn("_block", F.floor(F.col(index) / F.lit(block)).cast("bigint"))
    per_block = blocked.groupBy("_block").agg(*[F.sum(v).alias(f"_b_{v}") for v in values])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_starts = per_block.select(
        "_block", *[F.coalesce(F.sum(f"_b_{v}").over(before), F.lit(0)).alias(f"_s_{v}") for v in values]
    )
    inside = Window.partitionBy("_block").orderBy(index).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = blocked.join(block_starts, "_block")
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_s_{v}") + F.sum(v).over(inside)).cast("bigint").alias(v + suffix) for v in values],
    )
    return out


def running_max_before(df: DataFrame, index: str, value: str, block: int = 100_000, name: str = "max_before") -> DataFrame:
    """Add the largest ``value`` among rows with a smaller ``index`` (null if none)."""
    blocked = df.withColumn("_block", F.floor((F.col(index) - 1) / F.lit(block)).cast("bigint"))
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_bmax"))
    before_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_starts = per_block.select("_block", F.max("_bmax").over(before_blocks).alias("_prior"))
    inside = Window.partitionBy("_block").orderBy(index).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.join(block_starts, "_block")
    return joined.select(*df.columns, F.greatest(F.col("_prior"), F.max(value).over(inside)).alias(name))


def window_sensor_stats(messages: DataFrame) -> DataFrame:
    """Per count window and sensor: messages, sums (0 when all null), ``high``
    count and the number of the sensor's first message in the window."""
    return messages.groupBy("window_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("average_speed"), F.lit(0.0)).alias("total_speed"),
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("total_vehicles"),
        F.count_if(F.coalesce(F.col("congestion_level") == F.lit("high"), F.lit(False))).alias("high_congestion_count"),
        F.min("seq").alias("first_seq"),
    )


def busiest_per_window(stats: DataFrame, top: int = 5) -> DataFrame:
    """Top sensors of each window by total vehicles (ties: earlier first
    message). Spark limits each window's group before the final sort."""
    w = Window.partitionBy("window_id").orderBy(F.desc("total_vehicles"), F.asc("first_seq"))
    ranked = stats.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top)


def window_rule_totals(
    messages: DataFrame, size: int = 100, rules: list[Rule] | None = None, base: tuple[int, ...] | None = None
) -> DataFrame:
    """Per count window: cumulative hits of each rule up to the window's last
    message (``<rule>_total``, starting from ``base``) and ``total_processed``."""
    rules = rules or traffic_rules()
    base = base or tuple(0 for _ in rules)
    per_window = messages.groupBy("window_id").agg(*[F.count_if(r.fired()).alias(r.type) for r in rules])
    totals = running_sums(per_window, "window_id", [r.type for r in rules])
    return totals.select(
        "window_id",
        *[(F.col(r.type + "_total") + F.lit(b)).cast("bigint").alias(r.type + "_total") for r, b in zip(rules, base)],
        ((F.col("window_id") + 1) * F.lit(size)).cast("bigint").alias("total_processed"),
    )


def count_window_report(
    messages: DataFrame, size: int = 100, top: int = 5, base: tuple[int, ...] | None = None
) -> DataFrame:
    """Each count window's busiest sensors with the running rule totals at
    the window's end. Averages count missing metrics as 0."""
    rules = traffic_rules()
    busiest = busiest_per_window(window_sensor_stats(messages), top)
    joined = busiest.join(window_rule_totals(messages, size, rules, base), "window_id")
    return joined.select(
        "window_id",
        F.col("rank").cast("int").alias("rank"),
        "sensor_id",
        "total_vehicles",
        (F.col("total_vehicles") / F.col("messages")).alias("avg_vehicles"),
        (F.col("total_speed") / F.col("messages")).alias("avg_speed"),
        "high_congestion_count",
        *[r.type + "_total" for r in rules],
        "total_processed",
    )
