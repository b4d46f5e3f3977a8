"""Parquet snapshots, partitioned archives and JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetlens.sources import fs, tables


def read_snapshot(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """Read Parquet snapshots as one table, columns matched by name; a column
    that one layout lacks is null there."""
    merged = spark.read.parquet(path)
    for other in more:
        merged = merged.unionByName(spark.read.parquet(other), allowMissingColumns=True)
    return merged


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table a job wrote, with the schema it wrote.

    A write of no rows (partitioned, or with no output files) leaves nothing
    to infer a schema from; the known schema makes it read as empty.
    """
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_snapshot(df: DataFrame, root: str, sort_within: list[str] | None = None) -> str:
    """Replace the snapshot at ``root`` with ``df``; returns the new version's path.

    The rows go to a new version folder that is then published (see
    ``sources.tables``): readers switch atomically, and the previous
    snapshot is left in place, never deleted. Sorting each file by
    ``sort_within`` keeps Parquet min/max statistics tight, so later
    equality lookups (one sensor) skip most row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    return tables.write_version(df, root)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], replace_touched_only: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_by`` columns.

    With ``replace_touched_only`` only the partitions present in ``df`` are
    replaced and all others are kept (dynamic partition overwrite). Rows are
    rebalanced by the partition columns first, so each output partition is
    written by few tasks, and adaptive execution splits a hot partition
    instead of sending it to one task.
    """
    mode = "dynamic" if replace_touched_only else "static"
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_json_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Append one text line per row to a folder; earlier files are untouched."""
    lines.select(column).write.mode("append").text(path)
