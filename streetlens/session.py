"""Session helpers: time zone and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``), keep streaming checkpoints
or write intermediate tables need a folder that every executor can reach. On
a cluster that is the folder named by ``spark.checkpoint.dir``; streetlens
reads it from the session and never invents a machine-local one there. Only
when Spark runs in local mode and no folder is configured does it create a
private temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Log times and event-time text are UTC; dates, hours and printed
    timestamps must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Order of preference: the SparkContext checkpoint folder if one is set,
    then the ``spark.checkpoint.dir`` setting. In local mode with neither, a
    new temporary folder is created and registered. On a cluster with neither
    an error is raised, because a machine-local folder would be lost with the
    executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by all executors; "
            "streetlens keeps checkpoints and intermediate tables there."
        )
    local = tempfile.mkdtemp(prefix="streetlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/streetlens-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables.

    A table is stored either as ``<name>.parquet`` (a file or a folder) or
    as a plain folder ``<name>``.
    """
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    if os.path.exists(local):
        return candidate
    plain = f"{base}/{name}"
    plain_local = plain[len("file:"):] if plain.startswith("file:") else plain
    if os.path.exists(plain_local):
        return plain
    return candidate


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder.

    Cuts the lineage: later reads use the stored rows, also after an
    executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder.

    As ``checkpointed``, but packed, and later reads take only the columns they need.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_sized(df: DataFrame, rows_per_task: int = 250_000) -> int:
    """Number of partitions that gives each at most some ``rows_per_task`` rows of ``df``.

    For steps that hold their partition's rows in memory. Spark sizes partitions
    by packed bytes, and rows that pack well take many times as much once read.
    """
    return max(2, df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task + 1)
