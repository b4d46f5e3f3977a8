"""Archive jobs: snapshots, the lineage archive, daily loads and exports.

* ``traffic_batch_archive`` decodes the whole traffic log, replaces the
  Parquet snapshot and summarizes per sensor.
* ``traffic_local_archive`` keeps log positions as lineage, keeps valid
  readings (count and speed both present), writes a snapshot of as many files
  as the data needs and summarizes the valid rows.
* ``daily_load`` loads decoded traffic into a date-partitioned archive,
  replacing only the dates it loads, and verifies the stored counts.
* ``archive_upsert`` merges new readings into the archive by log position.
* ``all_topics_archive`` writes every topic, partitioned by topic and date.
* ``jsonl_export`` appends decoded readings as JSON lines.

Writing jobs take an output path; when none is given they write to a new
folder under the session's shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.functions.timeparse import event_time
from streetlens.operators.decode import when_columns
from streetlens.operators.summaries import sensor_summary
from streetlens.plans.inputs import ALL_TOPICS, UNION_COLUMNS, log_positions, mixed_positions, table, traffic_positions
from streetlens.plans.lookups import lineage_positions
from streetlens.session import checkpointed, new_work_path, table_path, use_utc
from streetlens.sources import fs, snapshots, tables
from streetlens.sources.logs import read_log_table


@dataclass
class ArchiveReport:
    """What an archive job wrote and what it found. ``path`` is the
    published snapshot version."""

    path: str
    total_records: int
    valid_records: int | None
    summary: DataFrame


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded traffic positions in the snapshot layout."""
    return traffic_positions(spark, tables_dir).select(*schemas.SNAPSHOT_COLUMNS)


def traffic_batch_archive_job(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> ArchiveReport:
    """``archive_log`` of the stored traffic log."""
    use_utc(spark)
    return archive_log(read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC), snapshot_path)


def archive_log(log: DataFrame, snapshot_path: str | None = None) -> ArchiveReport:
    """Decode a whole traffic log (from a folder or from Kafka), replace the
    snapshot, summarize per sensor.

    The summary and the record count are read back from the snapshot just
    written, so the log is decoded once.
    """
    spark = log.sparkSession
    root = snapshot_path or new_work_path(spark, "traffic-snapshot")
    rows = log_positions(log, schemas.TRAFFIC_TOPIC).select(*schemas.SNAPSHOT_COLUMNS)
    path = snapshots.write_snapshot(rows, root, sort_within=["sensor_id"])
    written = snapshots.read_written(spark, path, rows.schema)
    return ArchiveReport(path, written.count(), None, sensor_summary(written))


def traffic_batch_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor summary of the freshly written traffic snapshot."""
    return traffic_batch_archive_job(spark, tables_dir).summary


def local_summary(readings: DataFrame) -> DataFrame:
    """Per-sensor summary of valid readings (count and speed both present)."""
    valid = readings.where(F.col("vehicle_count").isNotNull() & F.col("average_speed").isNotNull())
    return sensor_summary(valid)


def traffic_local_archive_job(
    spark: SparkSession, tables_dir: str, snapshot_path: str | None = None
) -> ArchiveReport:
    """Decode with lineage, keep valid rows, write a snapshot, summarize.

    The log is decoded once. Files are sorted by sensor, so a lookup of one
    sensor (``lookups.stored_sensor_history``) skips most of the snapshot. When no row is valid
    the snapshot keeps every row and the summary is empty.
    """
    rows = checkpointed(lineage_positions(spark, tables_dir))
    is_valid = F.col("vehicle_count").isNotNull() & F.col("average_speed").isNotNull()
    counts = rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(is_valid).alias("valid")).first()
    total, valid = int(counts["total"]), int(counts["valid"])
    kept = rows.where(is_valid) if valid > 0 else rows
    root = snapshot_path or new_work_path(spark, "traffic-local-snapshot")
    path = snapshots.write_snapshot(kept, root, sort_within=["sensor_id"])
    return ArchiveReport(path, total, valid, local_summary(snapshots.read_written(spark, path, kept.schema)))


def traffic_local_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor summary of valid traffic readings, after writing the snapshot."""
    return traffic_local_archive_job(spark, tables_dir).summary


def top_active_sensors(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten sensors with most valid readings, ranked 1-10.

    Ties by sensor id ascending (binary order, null last). The ordered
    limit keeps ``top`` rows per task, so ranking runs on ten rows only.
    """
    summary = local_summary(lineage_positions(spark, tables_dir))
    leaders = summary.orderBy(F.desc("total_records"), F.asc_nulls_last("sensor_id")).limit(top)
    w = Window.orderBy(F.desc("total_records"), F.asc_nulls_last("sensor_id"))
    return leaders.withColumn("rank", F.row_number().over(w).cast("int"))


def snapshot_profile(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """One-row profile of the traffic snapshot read from Parquet: row count,
    column names, distinct sensors and the five most frequent ids."""
    if snapshot_path is None:
        snapshot_path = traffic_batch_archive_job(spark, tables_dir).path
    snap = snapshots.read_written(spark, snapshot_path, snapshot_schema(spark, tables_dir))
    totals = snap.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("d")).first()
    counts = snap.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("records"))
    top5 = counts.orderBy(F.desc("records"), F.asc("sensor_id")).limit(5)
    ranked = top5.agg(F.sort_array(F.collect_list(F.struct((-F.col("records")).alias("k"), "sensor_id", "records"))).alias("t"))
    top_sensors = ranked.select(
        F.transform("t", lambda x: F.struct(x["sensor_id"].alias("sensor_id"), x["records"].alias("records"))).alias(
            "top_sensors"
        )
    )
    columns = F.array(*[F.lit(c) for c in snap.columns]).alias("columns")
    return top_sensors.select(
        F.lit(totals["n"]).cast("bigint").alias("total_records"),
        columns,
        F.lit(totals["d"]).cast("bigint").alias("unique_sensors"),
        "top_sensors",
    )


def merge_snapshots(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The lineage-layout archive and the location-layout snapshot as one table.

    Both are read in place, matched by column name; a column one layout
    lacks is null there. Every row of both is kept.
    """
    if snapshot_path is None:
        snapshot_path = traffic_batch_archive_job(spark, tables_dir).path
    archive_path = table_path(tables_dir, "traffic_archive")
    merged = snapshots.read_snapshot(spark, archive_path, snapshot_path)
    # A snapshot of no rows adds no location column; the layout stays fixed.
    merged = when_columns(
        merged, ["location"], lambda df: df, lambda df: df.withColumn("location", F.lit(None).cast(schemas.LOCATION))
    )
    return merged.select(*schemas.LINEAGE_COLUMNS, "location")


def upsert_by_position(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``updates``, plus archive rows whose position is not updated."""
    kept = archive.join(updates.select("partition", "offset"), ["partition", "offset"], "left_anti")
    return updates.select(*schemas.LINEAGE_COLUMNS).unionByName(kept.select(*schemas.LINEAGE_COLUMNS))


def archive_upsert_job(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> str:
    """Upsert decoded traffic into the archive by (partition, offset) and
    publish the merged table as a new version of ``table_root``."""
    use_utc(spark)
    archive = table(spark, tables_dir, "traffic_archive")
    if table_root is not None and tables.current_version(spark, table_root):
        archive = tables.read_current(spark, table_root)
    merged = upsert_by_position(archive, checkpointed(lineage_positions(spark, tables_dir)))
    root = table_root or new_work_path(spark, "traffic-archive")
    tables.write_version(merged, root)
    return root


def archive_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after upserting the traffic log by log position."""
    root = archive_upsert_job(spark, tables_dir)
    return tables.read_current(spark, root, table(spark, tables_dir, "traffic_archive").select(*schemas.LINEAGE_COLUMNS).schema)


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date(event_time(F.col("timestamp"))))


def daily_load(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Load decoded traffic into the date-partitioned archive, replacing only
    the dates loaded, then reconcile stored counts per date.

    When ``table_root`` holds no archive yet it is first materialized,
    partitioned by date, from the stored lineage archive. Per-date counts
    before the load are checkpointed first, so they describe the archive
    as it was. Raises ``ValueError`` when a stored count differs from the
    expected one.
    """
    use_utc(spark)
    root = table_root or new_work_path(spark, "traffic-daily")
    if not fs.exists(spark, root):
        initial = _with_event_date(table(spark, tables_dir, "traffic_archive"))
        snapshots.write_partitioned(initial, root, ["event_date"], replace_touched_only=False)
    stored = snapshots.read_written(spark, root, _daily_schema(spark, tables_dir))
    before = checkpointed(stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("archive_rows")))
    loaded = checkpointed(_with_event_date(lineage_positions(spark, tables_dir)))
    new = checkpointed(loaded.groupBy("event_date").agg(F.count(F.lit(1)).alias("loaded_rows")))
    snapshots.write_partitioned(loaded, root, ["event_date"], replace_touched_only=True)
    stored = (
        snapshots.read_written(spark, root, _daily_schema(spark, tables_dir))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    report = _null_safe_full_join(before, new, "event_date").select(
        "event_date",
        F.coalesce("archive_rows", F.lit(0)).alias("archive_rows"),
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
        F.col("loaded_rows").isNotNull().alias("replaced"),
    )
    report = report.withColumn(
        "final_rows", F.when(F.col("replaced"), F.col("loaded_rows")).otherwise(F.col("archive_rows"))
    )
    check = _null_safe_full_join(report, stored, "event_date")
    differs = ~F.coalesce(F.col("final_rows"), F.lit(0)).eqNullSafe(F.coalesce(F.col("stored_rows"), F.lit(0)))
    bad = check.where(differs).select("event_date").limit(5).collect()
    if bad:
        raise ValueError(f"daily load mismatch on dates {[r['event_date'] for r in bad]}")
    return checkpointed(report)


def _null_safe_full_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key`` where a null key matches a null key."""
    r = right.withColumnRenamed(key, "_rk")
    joined = left.join(r, left[key].eqNullSafe(r["_rk"]), "full_outer")
    return joined.withColumn(key, F.coalesce(left[key], F.col("_rk"))).drop("_rk")


def _all_topics_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mixed_positions(spark, tables_dir, ALL_TOPICS).select(*UNION_COLUMNS)
    return rows.withColumn("event_date", F.to_date("event_time"))


def _daily_schema(spark: SparkSession, tables_dir: str):
    return _with_event_date(table(spark, tables_dir, "traffic_archive")).schema


def snapshot_schema(spark: SparkSession, tables_dir: str):
    return snapshot_rows(spark, tables_dir).schema


def all_topics_archive_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> str:
    """Write every topic's decoded positions partitioned by topic and UTC
    event date (null date for unreadable times), with lineage columns,
    replacing only the partitions written."""
    rows = _all_topics_rows(spark, tables_dir)
    root = root or new_work_path(spark, "all-topics")
    snapshots.write_partitioned(rows, root, ["topic", "event_date"], replace_touched_only=True)
    return root


def all_topics_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct sensors of every written (topic, event_date) partition."""
    root = all_topics_archive_job(spark, tables_dir)
    stored = snapshots.read_written(spark, root, _all_topics_rows(spark, tables_dir).schema)
    return stored.groupBy("topic", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sensor_id").alias("sensors")
    )


def json_lines(readings: DataFrame) -> DataFrame:
    """One JSON object per decodable reading: its non-null decoded fields
    (location nested), plus partition and offset."""
    fields = [c for c in schemas.SNAPSHOT_COLUMNS]
    objects = readings.where("is_object").select(
        "partition",
        "offset",
        F.to_json(F.struct(*fields, "partition", "offset")).alias("line"),
    )
    return objects


def jsonl_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append decoded traffic readings to a JSON-lines folder; returns the lines."""
    lines = checkpointed(json_lines(traffic_positions(spark, tables_dir)))
    snapshots.append_json_lines(lines, folder or new_work_path(spark, "traffic-jsonl"))
    return lines
