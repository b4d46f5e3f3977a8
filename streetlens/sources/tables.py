"""Versioned Parquet tables with an atomic switch between versions.

A plain Parquet folder cannot be replaced atomically: readers may see a
half-written folder. A versioned table keeps each version in its own folder
under the table root. Publishing a version adds a small pointer file under
``_published/`` (created by an atomic rename, named so that later ones sort
later); the live version is the one the newest pointer names. Writing and
publishing never overwrite or delete anything, so earlier versions stay
readable until their owner removes them.

A pointer may name several folders, one a line: the table is then all of them.
That is how rows are added without writing the rest again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from streetlens.sources import fs

_PUBLISHED = "_published"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` (a folder name under ``root``) the live one."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fs.write_new_text(spark, f"{root.rstrip('/')}/{_PUBLISHED}/{name}", version)


def current_parts(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders that make up the table at ``root`` (none if nothing is published)."""
    pointers = sorted(n for n in fs.list_names(spark, f"{root.rstrip('/')}/{_PUBLISHED}") if not n.startswith("."))
    if not pointers:
        return []
    names = fs.read_text(spark, f"{root.rstrip('/')}/{_PUBLISHED}/{pointers[-1]}") or ""
    return [name if "/" in name else f"{root.rstrip('/')}/{name}" for name in names.split("\n") if name]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the live version of the table at ``root``, or of its last part (None if none)."""
    return next(reversed(current_parts(spark, root)), None)


def add_part(spark: SparkSession, root: str, part: str) -> None:
    """Make ``part`` (a folder name under ``root``, or the path of a table kept
    elsewhere) part of the table, in one step. Nothing else is written again."""
    publish(spark, root, "\n".join([*current_parts(spark, root), part]))


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The live version; ``schema`` reads a version of no rows as empty."""
    parts = current_parts(spark, root)
    if not parts:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*parts)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version, then publish it; returns its path."""
    name = f"version-{uuid.uuid4().hex[:16]}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    publish(df.sparkSession, root, name)
    return path
