"""Hard negatives: for an anchor and each of its closest matches, the best rows
of another label that score nearly as well as the match.

A score is the inner product of two vectors. Anchors form a spanning tree of
short edges. Along an edge the score of a row changes by no more than the
edge's length times the row's own length, so what is known at one anchor
bounds the scores at the next, and only rows whose bounds reach into the
wanted range are scored again. Bounds only ever leave out rows that cannot
count, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetlens.session import checkpointed

#: Vector components in a block of rows and in a block of anchors; a task holds one of each.
ROW_VALUES, ANCHOR_VALUES = 1 << 21, 1 << 17
_EXACT = float(2**53)
_TREE = "place int, parent int, edge double"


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest edges that connect all rows of ``x``: the order to visit them,
    the place in that order of each one's parent (-1 for the first), and the edge's length.

    Larger branches are visited last, so few parents wait for children at a time.
    """
    n = len(x)
    nearest, parent = np.full(n, np.inf), np.full(n, -1)
    outside, joined, at = np.ones(n, bool), [], 0
    for _ in range(n):
        outside[at] = False
        joined.append(at)
        away = np.linalg.norm(x - x[at], axis=1)
        closer = outside & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.where(outside, nearest, np.inf).argmin())
    size = np.ones(n, int)
    children: list[list[int]] = [[] for _ in range(n)]
    for i in reversed(joined[1:]):
        size[parent[i]] += size[i]
        children[parent[i]].append(i)
    order, open_ = [], [0]
    while open_:
        order.append(i := open_.pop())
        open_ += sorted(children[i], key=lambda c: -size[c])
    place = np.empty(n, int)
    place[order] = np.arange(n)
    up = np.array([-1 if i == 0 else place[parent[i]] for i in order])
    return np.array(order), up, np.where(up < 0, 0.0, nearest[order])


def _scores(x: np.ndarray, anchor: np.ndarray, limit: float) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits, the ends of that range."""
    if limit < _EXACT:
        return (x @ anchor).astype(np.int64)
    whole = [int(a) for a in anchor]
    sums = (sum(int(v) * a for v, a in zip(row, whole)) for row in x)
    return np.array([max(min(s, 2**63 - 1), -(2**63)) for s in sums], np.int64)


def bounded_scores(
    anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor in tree order, the rows that ``wanted(anchor, low, high)`` picks by their bounds, and their scores."""
    length, anchor_length = np.linalg.norm(rows, axis=1), np.linalg.norm(anchors, axis=1)
    waiting = np.bincount(parent[parent >= 0], minlength=len(anchors))
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i, anchor in enumerate(anchors):
        most = length * anchor_length[i] * (1 + 1e-9)
        low, high = -most, most
        if parent[i] >= 0:
            drift = edge[i] * length * (1 + 1e-9)
            before = known[parent[i]]
            low, high = np.maximum(low, before[0] - drift), np.minimum(high, before[1] + drift)
            waiting[parent[i]] -= 1
            if not waiting[parent[i]]:
                del known[parent[i]]
        at = np.flatnonzero(wanted(i, low, high))
        limit = float(most.max(initial=0.0))
        scores = _scores(rows, anchor, limit)[at] if 2 * len(at) > len(rows) and limit < _EXACT else _scores(rows[at], anchor, limit)
        if waiting[i]:
            low[at] = high[at] = scores
            known[i] = low, high
        yield i, at, scores


def _matrix(vectors: pa.ChunkedArray, steps: int) -> np.ndarray:
    flat = vectors.combine_chunks()
    return np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1) * steps)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by the smaller id."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return near[np.lexsort((ids[near], -scores[near]))][:n]
    return np.lexsort((ids, -scores))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are rounded down to ``1 / steps``, and scores are inner
    products in those steps, exact whole numbers. An anchor's positives are the
    ``n_positives`` rows of its label that score highest. For each, the
    ``n_negatives`` best rows of other labels follow that score at least
    ``min_percent`` of the positive and no more than it. Ties go to the smaller id.

    Rows with a null id or label, or a vector that is null or holds null or
    non-finite components, take no part. Of rows with one id the least counts.
    Vectors of different lengths are not compared. Anchors without positives,
    and positives without negatives, give no rows.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))).alias("r")
    )
    rows = checkpointed(rows.select("id", "r.*", F.size("r.vector").alias("dim")))
    totals = rows.agg(F.sum("dim"), F.sum(F.when(F.col("anchor"), F.col("dim")))).first()
    row_blocks, anchor_blocks = (max(1, -(-(total or 0) // values)) for total, values in zip(totals, (ROW_VALUES, ANCHOR_VALUES)))

    def tree(block: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(_matrix(block["vector"], steps))
        out = block.take(order)
        for name, values in (("place", np.arange(len(order))), ("parent", parent)):
            out = out.append_column(name, pa.array(values, pa.int32()))
        return out.append_column("edge", pa.array(edge, pa.float64()))

    def block_of(n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(n)).cast("int")

    kind = dict(rows.dtypes)["vector"]
    anchors = rows.where("anchor").select("id", "label", "vector", "dim", block_of(anchor_blocks).alias("anchor_block"))
    anchors = checkpointed(anchors.groupBy("dim", "anchor_block").applyInArrow(tree, f"id long, label long, vector {kind}, dim int, anchor_block int, {_TREE}"))
    # Every block of rows meets every block of anchors once.
    key = ["dim", "anchor_block", "row_block"]
    dealt = rows.select("id", "label", "vector", "dim", block_of(row_blocks).alias("row_block"))
    dealt = dealt.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))).groupBy(*key)

    def met(anchors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = anchors.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
        return spread.groupBy(*key).cogroup(dealt).applyInArrow(compare, schema)

    def scored(anchors: pa.Table, rows: pa.Table, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(anchors) or not len(rows):
            return iter(())
        return bounded_scores(_matrix(anchors["vector"], steps), anchors["parent"].to_numpy(), anchors["edge"].to_numpy(), _matrix(rows["vector"], steps), wanted)

    def positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("place")
        own, own_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == own_label[i]) & (ids != own[i])
            sure = low[same]
            least = np.partition(sure, len(sure) - n_positives)[len(sure) - n_positives] if len(sure) > n_positives else -np.inf
            return same & (high >= least)

        out = [np.zeros((3, 0), np.int64)]
        for i, at, scores in scored(anchors, rows, wanted):
            best = _first(ids[at], scores, n_positives)
            out.append(np.stack([np.full(len(best), own[i]), ids[at][best], scores[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "score"), np.concatenate(out, axis=1))))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = met(anchors, positives, "anchor_id long, positive_id long, score long").withColumn("n", F.row_number().over(best)).where(F.col("n") <= n_positives)
    matches = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", "positive_id")).alias("matches"))

    def negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("place")
        own_label, matches = anchors["label"].to_numpy(), [m or [] for m in anchors["matches"].to_pylist()]
        own, ids, labels = anchors["id"].to_numpy(), rows["id"].to_numpy(), rows["label"].to_numpy()

        def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if not matches[i]:
                return np.zeros(len(ids), bool)
            scores = [m["score"] for m in matches[i]]
            return (labels != own_label[i]) & (high * 100 >= min_percent * min(scores)) & (low <= max(scores))

        out = [np.zeros((5, 0), np.int64)]
        for i, at, scores in scored(anchors, rows, wanted):
            for m in matches[i]:
                least = -(-min_percent * m["score"] // 100)
                inside = np.flatnonzero((scores >= least) & (scores <= m["score"]))
                best = inside[_first(ids[at][inside], scores[inside], n_negatives)]
                same = [np.full(len(best), v) for v in (own[i], m["positive_id"], m["score"])]
                out.append(np.stack([*same, ids[at][best], scores[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), np.concatenate(out, axis=1))))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    # An anchor without positives stays: others have their bounds from it.
    mined = met(anchors.join(matches, "id", "left"), negatives, schema).withColumn("rank", rank).where(F.col("rank") <= n_negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
