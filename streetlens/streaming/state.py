"""Per-micro-batch state and sinks for ``foreachBatch`` jobs.

Some streaming jobs carry state that Spark's built-in stateful operators do
not express: a watermark that advances with every message, or message-count
windows that span micro-batches. They run in ``foreachBatch`` and keep their
state as small Parquet tables written under the job's state folder, one
version per batch id.

Every write is keyed by the batch id and overwrites that batch's output, and
a batch reads the state of the newest earlier batch. When Spark re-runs a
batch after a failure, it reads the same input state and rewrites the same
outputs, so each result lands exactly once.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.sources import fs

_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")


class BatchStore:
    """Versioned per-batch tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        """Folder of table ``name`` as written by batch ``batch_id``."""
        return f"{self.root}/{name}/batch_id={batch_id}"

    def _is_written(self, name: str, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.path(name, batch_id)}/_SUCCESS")

    def latest_before(self, name: str, batch_id: int | None) -> int | None:
        """The newest complete batch, or the newest before ``batch_id``.

        That is nearly always the batch right before, which is tried first, so
        the work does not grow with the number of batches.
        """
        if batch_id and self._is_written(name, batch_id - 1):
            return batch_id - 1
        matches = (_BATCH_DIR.match(entry) for entry in fs.list_names(self.spark, f"{self.root}/{name}"))
        ids = sorted((int(m.group(1)) for m in matches if m), reverse=True)
        return next((i for i in ids if (batch_id is None or i < batch_id) and self._is_written(name, i)), None)

    def read(self, name: str, batch_id: int, schema=None) -> DataFrame:
        """Table ``name`` of batch ``batch_id``; ``schema`` reads one of no rows."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name, batch_id))

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def latest(self, name: str) -> int | None:
        return self.latest_before(name, None)

    def batches(self, name: str) -> list[int]:
        """Ids of all complete batches of table ``name``."""
        matches = (_BATCH_DIR.match(entry) for entry in fs.list_names(self.spark, f"{self.root}/{name}"))
        return sorted(i for i in (int(m.group(1)) for m in matches if m) if self._is_written(name, i))


class SeenPositions:
    """Which log positions a stream has met, one bit each, kept for good.

    Each batch stores the bits of its own positions, as bitmaps of 32,768
    offsets of a partition. Every ``merge_every`` batches all of them are merged
    into one table, so a batch reads that and the few stored since. Runs of
    seen positions are runs of ones, which Parquet keeps in next to no space.
    """

    _POSITION = ["topic", "partition"]
    _SCHEMA = "topic string, partition int, block long, bits binary"

    def __init__(self, store: BatchStore, merge_every: int = 20):
        self.store = store
        self.merge_every = merge_every

    def _before(self, batch_id: int) -> DataFrame:
        merged = self.store.latest_before("merged", batch_id)
        names = [("merged", merged)] if merged is not None else []
        names += [("met", i) for i in range(0 if merged is None else merged + 1, batch_id)]
        frames = [self.store.read(name, i, self._SCHEMA) for name, i in names]
        return reduce(DataFrame.union, frames, self.store.spark.createDataFrame([], self._SCHEMA))

    def first_copies(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose position no earlier batch had, each position
        once. ``batch`` is read more than once; copies are exact copies."""
        key = [*self._POSITION, "block"]
        placed = batch.withColumns({"block": F.bitmap_bucket_number("offset"), "bit": F.bitmap_bit_position("offset")})
        self.store.write(placed.groupBy(*key).agg(F.bitmap_construct_agg("bit").alias("bits")), "met", batch_id)
        met = self.store.read("met", batch_id, self._SCHEMA)
        before = self._before(batch_id)
        known = before.join(met.select(*key), key, "left_semi").groupBy(*key).agg(F.bitmap_or_agg("bits").alias("bits"))
        if batch_id % self.merge_every == self.merge_every - 1:
            self.store.write(before.union(met).groupBy(*key).agg(F.bitmap_or_agg("bits").alias("bits")), "merged", batch_id)
        byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.call_function("getbit", byte, (F.col("bit") % 8).cast("int")) == 1
        new = placed.join(known, key, "left").where(F.col("bits").isNull() | ~is_set)
        return new.select(*batch.columns).distinct()


def append_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of a sink partitioned by batch id.

    Only that batch's partition is replaced, so a re-run batch overwrites
    its own rows and never duplicates them.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(sink)
    )


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows of a batch-partitioned sink (``schema`` as DDL), without the
    batch id; empty when nothing has been written yet."""
    columns = [f.name for f in T.StructType.fromDDL(schema).fields]
    if not fs.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*columns)
