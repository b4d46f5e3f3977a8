"""Near-duplicate documents: a similarity join on five-word windows.

Documents are compared as sets of the windows they hold. A chosen-path join
brings similar ones together: sets are split again and again by tokens sampled
from them, alike for all sets, so similar sets take the same path; small
groups are compared at once. One run misses some pairs, so runs are repeated
until few are left. What the runs connect is then compared exactly.
"""

from __future__ import annotations

from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.links import by_task, least_ids, meeting, roots, to_compare
from streetlens.llm.texthash import TextBlock, mix, text_blocks, text_udf
from streetlens.session import checkpointed, table_path

MIN_SIMILARITY = 0.8
RECALL = 0.995
#: Least window hashes kept of each set, one per hash function. Their share in
#: common estimates the similarity; ``SLACK`` is three standard deviations.
SKETCH = 64
SLACK = 0.15
MAX_DEPTH = 3
SMALL_GROUP = 200
_MULTIPLIERS = np.random.default_rng(6).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct five-word window, ordered by text.

    A text of one to four words counts as a single window; one without words has none.
    """
    at, hashes = block.shingles()
    text = block.word_text[at]
    short = np.flatnonzero(~np.isin(np.arange(block.n_texts), text) & (np.bincount(block.word_text, minlength=block.n_texts) > 0))
    if len(short):
        words = block.span_hash(*block.words)
        chosen = np.isin(block.word_text, short)
        place = np.arange(len(words)) - np.searchsorted(block.word_text, block.word_text)
        whole = np.zeros(block.n_texts, np.uint64)
        np.add.at(whole, block.word_text[chosen], mix(words[chosen] + place[chosen].astype(np.uint64)))
        text, hashes = np.append(text, short), np.append(hashes, whole[short])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _profile(text: Column) -> Column:
    """Two hashes ``x, y`` of a text's set of windows, and its sketch; null without words."""

    @text_udf("x long, y long, sketch binary")
    def profile(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            text, hashes = window_sets(block)
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            full = text[starts]
            x, y = np.zeros((2, block.n_texts), np.uint64)
            sketch = np.zeros((block.n_texts, SKETCH), np.uint32)
            if len(starts):
                x[full], y[full] = np.add.reduceat(mix(hashes), starts), np.add.reduceat(mix(~hashes), starts)
                for i, m in enumerate(_MULTIPLIERS):
                    sketch[full, i] = np.minimum.reduceat(hashes * m, starts) >> np.uint64(32)
            empty = np.ones(block.n_texts, bool)
            empty[full] = False
            kept = pa.array([None if e else s.tobytes() for e, s in zip(empty, sketch)], pa.binary())
            parts.append(pa.StructArray.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64)), kept], ["x", "y", "sketch"], mask=pa.array(empty)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("x", pa.int64()), ("y", pa.int64()), ("sketch", pa.binary())]))

    return profile(text)


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SKETCH)


def _next_paths(sketch: Column, paths: Column, similarity: float) -> Column:
    """Extend each path by the sketch's tokens that the path samples, 1 / similarity of them on average."""

    @text_udf("array<long>")
    def extend(sketches: pa.Array, at: pa.Array) -> pa.Array:
        if not len(sketches):
            return pa.array([], pa.list_(pa.int64()))
        tokens = mix(_sketches(sketches).astype(np.uint64) + (np.arange(SKETCH, dtype=np.uint64) << np.uint64(32)))
        row = np.repeat(np.arange(len(at)), np.diff(at.offsets.to_numpy()))
        path = at.flatten().to_numpy().view(np.uint64)
        limit = np.uint64(int(2**64 / (similarity * SKETCH)))
        rows, found = [], []
        for i in range(SKETCH):
            step = mix(path + tokens[row, i])
            chosen = step < limit
            rows.append(row[chosen])
            found.append(mix(step[chosen]))
        rows, found = np.concatenate(rows), np.concatenate(found)
        order = np.argsort(rows, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(at)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found[order].view(np.int64)))

    return extend(sketch, paths)


def runs_needed(recall: float, depth: int) -> int:
    """Runs until a pair at the least similarity has met with probability ``recall``.

    A shared token is sampled once per level on average, so a pair survives a
    level with ``1 - exp(-p)``, where ``p`` is its chance below.
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - exp(-met)
    return ceil(log(1 - recall) / log(1 - met))


def _chosen_paths(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``node, path``: the groups in which sets are to be compared."""
    runs = F.array(*[F.lit(run) for run in range(runs_needed(recall, MAX_DEPTH))]).cast("array<long>")
    sketches = classes.select("node", "sketch")
    paths = sketches.select("node", F.explode(_next_paths(F.col("sketch"), runs, similarity)).alias("path"))
    done = None
    for _ in range(MAX_DEPTH - 1):
        paths = checkpointed(paths)
        sizes = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        sized = checkpointed(paths.join(sizes, "path"))
        small = sized.where(F.col("n") <= SMALL_GROUP).select("node", "path")
        done = small if done is None else done.union(small)
        large = sized.where(F.col("n") > SMALL_GROUP).join(sketches, "node")
        paths = large.select("node", F.explode(_next_paths(F.col("sketch"), F.array("path"), similarity)).alias("path"))
    return done.union(paths)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    sizes = [len(s) for s in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    again = times[column] > 1
    row, column = row[again], (np.cumsum(times > 1) - 1)[column[again]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def link_documents(
    docs: DataFrame,
    similarity: float = MIN_SIMILARITY,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, class_id, n_links, kept``.

    Documents are linked where the Jaccard similarity of their sets of
    five-word windows is at least ``similarity``. ``n_links`` counts the other
    rows linked directly, copies included; ``class_id`` is the least id
    reachable over links, and ``kept`` marks the row with that id. Texts of
    fewer than five words are linked with their copies only. Rows with a null
    id, and null texts and those without a word, link with nothing. Copies are
    compared once for all. Other columns are not carried.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = checkpointed(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), _profile(F.col("text")).alias("p")).select("doc_id", "text_hash", "p.*"))
    classes = checkpointed(
        profiles.where("doc_id IS NOT NULL AND sketch IS NOT NULL").groupBy("x", "y")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
        .select("x", "y", F.col("one.doc_id").alias("first"), F.col("one.text_hash").alias("text_hash"), "copies", "sketch", F.monotonically_increasing_id().alias("node"))
    )

    def link_sketches(task: pa.Table) -> dict[str, np.ndarray]:
        node, sketch = task["node"].to_numpy(), _sketches(task["sketch"])
        rows_at_once = max(1, (1 << 22) // sketch.size)
        same = np.concatenate([(sketch[i : i + rows_at_once, None] == sketch[None]).sum(2) for i in range(0, len(sketch), rows_at_once)])
        return {"a": node, "b": roots((same >= (similarity - SLACK) * SKETCH) & to_compare(task["side"].to_numpy()), node)}

    near = _chosen_paths(classes, similarity, recall).join(classes.select("node", "sketch"), "node")
    groups = checkpointed(least_ids(classes, by_task(meeting(near, "path", "node"), link_sketches, "a long, b long")))

    def link_sets(task: pa.Table) -> dict[str, np.ndarray]:
        node = task["node"].to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in task["windows"].to_pylist()]
        size = np.array([len(s) for s in sets], float)
        shared = _shared(sets)
        linked = (shared / (size[:, None] + size[None] - shared) >= similarity) & to_compare(task["side"].to_numpy())
        return {"a": node, "b": roots(linked, node), "n": linked @ task["copies"].to_numpy()}

    wanted = classes.join(groups, "node").select("node", "copies", "component", F.col("first").alias("doc_id"), "text_hash")
    texts = rows.withColumn("text_hash", F.xxhash64("text")).join(wanted, ["doc_id", "text_hash"])
    sets = texts.select("node", "copies", "component", _windows(F.col("text")).alias("windows")).dropDuplicates(["node"])
    links = checkpointed(by_task(meeting(sets, "component", "node"), link_sets, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    found = classes.select("x", "y", "node", "first", "copies").join(least_ids(classes, links), "node", "left").join(counts, "node", "left")
    keyed = profiles.select("doc_id", F.when(F.col("doc_id").isNotNull() & F.col("sketch").isNotNull(), F.col("x")).alias("x"), "y")
    class_id = F.coalesce("component_id", "first", "doc_id")
    return keyed.join(found, ["x", "y"], "left").select(
        "doc_id",
        class_id.alias("class_id"),
        (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input's rows and columns, one document of each group of near duplicates.

    The one with the least id stays, in a single row. Rows with a null id all stay.
    """
    kept = link_documents(docs, id_col=id_col, text_col=text_col, **options).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"))
    return rows.join(kept, "id").dropDuplicates(["id"]).select("doc.*").union(docs.where(F.col(id_col).isNull()))


def _windows(text: Column) -> Column:
    """A text's distinct window hashes, as the bytes of 64-bit numbers."""

    @text_udf("binary")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            text, hashes = window_sets(block)
            ends = np.searchsorted(text, np.arange(1, block.n_texts))
            out += [part.tobytes() for part in np.split(hashes, ends)]
        return pa.array(out, pa.binary())

    return windows(text)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return link_documents(spark.read.parquet(table_path(tables_dir, "documents")))
