"""Links between similar rows: who meets whom, and what the links connect.

Similar rows are found in groups that share a key. Comparing every two rows of
a group stays inside tasks of bounded size: a large group is cut into blocks,
and each two blocks meet in a task of their own. Tasks return counts, and a
tree of links in place of all of them, so results grow with the rows of a
group and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.session import checkpointed

BLOCK_ROWS = 1_000
_BATCH_ROWS = 10_000


def meeting(rows: DataFrame, key: str, id_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal out ``rows`` so that every two rows of a key meet in exactly one task.

    Adds ``task`` and ``side``. Within a task, rows of side 0 are to be
    compared with each other, rows of side 1 with those of side 2. Rows that
    are alone in their group are left out.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    own, other = F.col("_own"), F.col("_other")
    met = (
        rows.join(sizes, key)
        .withColumn("_own", F.pmod(F.xxhash64(F.lit(7), id_col), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    side = F.when(own == other, 0).when(own < other, 1).otherwise(2)
    return met.select(*rows.columns, F.xxhash64(key, F.least(own, other), F.greatest(own, other)).alias("task"), side.alias("side"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut: each table holds one or more whole ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _apart(groups: pa.Table, key: str) -> Iterator[pa.Table]:
    cuts = np.flatnonzero(np.diff(groups[key].to_numpy())) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(groups)]):
        if stop > start:
            yield groups.slice(start, stop - start)


def by_task(rows: DataFrame, compare: Callable[[pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Run ``compare`` on the rows of each task, whole; it returns columns of ``schema``.

    Tasks are small and many, so they are sorted within partitions and cut
    apart here, which costs less than a call from Spark for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict[str, np.ndarray]] = []
        n = 0

        def together() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in out]) for name in out[0]})

        for task in (t for groups in whole_groups(batches, "task") for t in _apart(groups, "task")):
            out.append(found := compare(task))
            n += len(next(iter(found.values())))
            if n >= _BATCH_ROWS:
                yield together()
                out, n = [], 0
        if out:
            yield together()

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def to_compare(side: np.ndarray) -> np.ndarray:
    """Which pairs of a task's rows are this task's to compare."""
    allowed = (side[:, None] + side[None, :]) % 3 == 0
    np.fill_diagonal(allowed, False)
    return allowed


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of the symmetric matrix ``linked``, the least id it is connected to."""
    low = ids.copy()
    touched = np.flatnonzero(linked.any(1))
    near = linked[np.ix_(touched, touched)]
    while len(touched):
        mine = low[touched]
        new = np.minimum(mine, np.where(near, mine[None, :], np.iinfo(np.int64).max).min(1))
        if (new == mine).all():
            break
        low[touched] = new
    return low


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the least node it is connected to.

    Alternates between linking each node's larger neighbours, then its smaller
    ones, to its least neighbour until every component is a star. Each round
    is checkpointed; the number of rounds grows with the logarithm of the size.
    """
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = checkpointed(small.where("u != v").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def least_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component_id``: for the linked ``classes`` (node, first), the least
    ``first`` of all classes they are connected to."""
    groups = checkpointed(components(links))
    least = groups.join(classes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("component_id"))
    return groups.join(least, "component").select("node", "component_id", "component")
