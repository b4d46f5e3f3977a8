"""Incremental load of the traffic topic into the archive.

A run reads only what lies after the last offset stored of each partition and
adds it to the archive as a new part. The offsets it reached are stored beside
the part, and one small pointer file makes both count at once. A run that fails
before that leaves the archive and its offsets as they were.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens import schemas
from streetlens.operators.lookups import after
from streetlens.plans.lookups import lineage_rows
from streetlens.session import new_work_path, table_path, use_utc
from streetlens.sources import tables
from streetlens.sources.logs import read_log_table
from streetlens.sources.snapshots import read_written

_OFFSETS = "partition int, offset long"
_REPORT = "partition int, stored_through long, loaded long, new_end long"


def stored_offsets(spark: SparkSession, root: str) -> dict[int, int]:
    """The last stored offset of each partition of the archive at ``root``.

    They stand beside the newest part that a load added; only an archive without
    one is searched. One number per partition comes to the driver.
    """
    parts = tables.current_parts(spark, root)
    loads = [part for part in parts if part.rsplit("/", 1)[-1].startswith("load-")]
    if loads:
        rows = spark.read.schema(_OFFSETS).parquet(f"{loads[-1]}-offsets")
    elif parts:
        rows = tables.read_current(spark, root).groupBy("partition").agg(F.max("offset").alias("offset"))
    else:
        return {}
    return {r["partition"]: r["offset"] for r in rows.collect()}


def kafka_starts(stored: dict[int, int], partitions: list[int], topic: str = schemas.TRAFFIC_TOPIC) -> str:
    """``starting_offsets`` for ``read_kafka`` that continue after the stored offsets; -2 is a partition's beginning."""
    return json.dumps({topic: {str(p): stored[p] + 1 if p in stored else -2 for p in partitions}})


def load_new_messages(spark: SparkSession, read: Callable[[dict[int, int]], DataFrame], root: str) -> DataFrame:
    """Add the messages after the stored offsets to the archive at ``root``.

    ``read`` gets the stored offsets and returns the traffic log in the message
    envelope, from a stored table or a broker; what it returns of older
    messages is left out, and copies count once. Returned is one row per
    partition: ``stored_through`` before, messages ``loaded``, and ``new_end``.
    """
    stored = stored_offsets(spark, root)
    name = f"load-{uuid.uuid4().hex[:16]}"
    path = f"{root.rstrip('/')}/{name}"
    rows = lineage_rows(read(stored).where(after(stored)))
    rows.write.parquet(path)
    written = read_written(spark, path, rows.schema).groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("end"))
    loaded = {r["partition"]: (r["n"], r["end"]) for r in written.collect()}
    report = [(p, stored.get(p), *loaded.get(p, (0, stored.get(p)))) for p in sorted(stored.keys() | loaded.keys())]
    if loaded:
        spark.createDataFrame([(p, end) for p, _, _, end in report], _OFFSETS).write.parquet(f"{path}-offsets")
        tables.add_part(spark, root, name)
    return spark.createDataFrame(report, _REPORT)


def incremental_topic_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load new traffic messages into the archive at ``root``; a new one begins with the stored ``traffic_archive``."""
    use_utc(spark)
    root = root or new_work_path(spark, "traffic-loads")
    if not tables.current_parts(spark, root):
        tables.add_part(spark, root, table_path(tables_dir, "traffic_archive"))
    return load_new_messages(spark, lambda stored: read_log_table(spark, tables_dir, schemas.TRAFFIC_TOPIC), root)
