"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions, where the E8 lattice
gives the roundest cells there are. Vectors that share a cell, or a cell next
to theirs, in any of several tables are compared by cosine.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.links import by_task, least_ids, meeting, roots, to_compare
from streetlens.llm.texthash import mix
from streetlens.session import checkpointed, table_path

MIN_COSINE = 0.93
#: Tables, neighbouring cells probed in each, and cells per standard deviation
#: of a projected coordinate. Two vectors of cosine 0.93 then share a cell with
#: a probability over 0.99.
TABLES, PROBES, SCALE = 6, 3, 0.53


@cache
def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    pairs = [(i, j, s, t) for i, j in combinations(range(8), 2) for s, t in product((1.0, -1.0), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, s, t) in zip(whole, pairs):
        row[i], row[j] = s, t
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.vstack([whole, half])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, then re-round the worst coordinate."""
    near = np.round(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x[odd] - near[odd]).argmax(1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1.0, -1.0)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: the better of the even integer points
    and the same shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """For unit vectors, the hashes of the cells they fall in or lie close to: ``tables * (1 + probes)`` each."""
    n, dim = vectors.shape
    out = []
    for table in range(tables):
        rng = np.random.default_rng([dim, table])
        x = vectors @ rng.normal(size=(dim, 8)) * scale + rng.random(8)
        home = nearest_lattice_point(x)
        closest = np.argsort(-(x - home) @ _neighbours().T, axis=1)[:, :probes]
        cells = np.concatenate([home[:, None], home[:, None] + _neighbours()[closest]], axis=1)
        doubled = np.round(cells * 2).astype(np.int64).astype(np.uint64)
        key = np.full(doubled.shape[:2], table, np.uint64)
        for i in range(8):
            key = mix(key + doubled[:, :, i])
        out.append(key)
    return np.concatenate(out, axis=1).view(np.int64) if n else np.zeros((0, tables * (1 + probes)), np.int64)


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells_of(vector: Column) -> Column:
    """The cells of a vector, as an array of hashes."""

    @F.arrow_udf("array<long>")
    def cells(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        out: list = [None] * len(vectors)
        for dim in np.unique(sizes):
            at = np.flatnonzero(sizes == dim)
            for i, found in zip(at, lattice_cells(_unit(vectors.take(pa.array(at))))):
                out[i] = np.unique(found)
        return pa.array(out, pa.list_(pa.int64()))

    return cells(vector)


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Vectors of one label and length are linked from ``min_cosine`` on.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    least id reachable over links, and ``kept`` marks the row with that id.
    Rows with a null id or label, and vectors that are null, empty, all zero or
    have null or non-finite components, link with nothing. Exact copies are
    compared once for all. Other columns are not carried.
    """
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _comparable(F.col("vector"))
    rows = rows.withColumn("content", F.when(usable, F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64("vector", "label").alias("y"))))
    classes = checkpointed(
        rows.where("content IS NOT NULL").groupBy("content")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min("label").alias("label"), F.min("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def linked(task: pa.Table) -> np.ndarray:
        x = _unit(task["vector"])
        return (x @ x.T >= min_cosine) & to_compare(task["side"].to_numpy())

    def link(task: pa.Table) -> dict[str, np.ndarray]:
        node = task["node"].to_numpy()
        return {"a": node, "b": roots(linked(task), node)}

    def count(task: pa.Table) -> dict[str, np.ndarray]:
        return {"node": task["node"].to_numpy(), "n": linked(task) @ task["copies"].to_numpy()}

    near = classes.select("node", "vector", "label", F.explode(_cells_of(F.col("vector"))).alias("near"))
    near = near.select("node", "vector", F.xxhash64("label", F.size("vector"), "near").alias("cell"))
    groups = checkpointed(least_ids(classes, by_task(meeting(near, "cell", "node"), link, "a long, b long")))
    members = classes.join(groups, "node").select("node", "copies", "vector", "component")
    links = by_task(meeting(members, "component", "node"), count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    found = classes.select("content", "node", "first", "copies").join(groups, "node", "left").join(links, "node", "left")
    joined = rows.select("vec_id", "content").join(found, "content", "left")
    component = F.coalesce("component_id", "first", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return link_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
