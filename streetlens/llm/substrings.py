"""Remove long passages that occur earlier in the corpus, to the byte.

A passage repeats where the longest previous factor, the longest match with an
earlier position, reaches a minimum length. That takes the suffixes in sorted
order, but sorting every suffix of a corpus would move many times its size.
So the suffix order is built in parts. Every window of the minimum length has
an anchor, the least-hashed short string in it; equal windows have equal
anchors, so each part holds the windows of one anchor string. Where anchors'
whole surroundings are equal, the later one is settled without its text. The
rest, mostly the ends of repeated passages, is sorted. A phrase may be in very
many documents, each time among other words; its windows are too many to sort
in one place and are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.links import whole_groups
from streetlens.llm.texthash import TextBlock, mix, text_blocks
from streetlens.session import checkpointed, table_path

MIN_BYTES = 100
_ANCHOR_SHARE = 0.32
#: Anchors with more different surroundings than this are not sorted in one task.
COMMON_SPANS = 1_000
_SPANS = "key long, around long, doc_id long, version int, start int, stop int, settled boolean"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, from running minima of
    blocks of that width, forwards and backwards."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchored_spans(block: TextBlock, length: int = MIN_BYTES) -> dict[str, np.ndarray]:
    """All windows of ``length`` bytes, gathered by anchor.

    Each row is a run of windows with one anchor: the text they are in, the
    bytes from ``start`` to ``stop`` that they cover, the anchor's hash as
    ``key``, and the hash of the bytes as ``around``.
    """
    size = max(8, int(length * _ANCHOR_SHARE))
    n = len(block.data) - length + 1
    inside = np.zeros(max(n, 0) + 1, np.int8)
    sizes = np.diff(block.offsets)
    long_enough = sizes >= length
    if not long_enough.any():
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "stop", "key", "around")}
    inside[block.offsets[:-1][long_enough]] += 1
    inside[block.offsets[1:][long_enough] - length + 1] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    at = np.arange(len(block.data) - size + 1)
    hashes = block.span_hash(at, at + size)
    bits = np.uint64(len(block.data).bit_length())
    least = _sliding_min((hashes >> bits << bits) | at.astype(np.uint64), length - size + 1)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    begins[block.offsets[:-1][long_enough]] = True
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    stop = np.flatnonzero(ends) + length
    return {"text": block.text_of(start), "start": start, "stop": stop, "key": hashes[anchor[start]].view(np.int64), "around": block.span_hash(start, stop).view(np.int64)}


def _later_copies(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose surroundings also occur at an earlier place; and rows that are
    the first with theirs, but share the anchor with others."""
    order = np.lexsort((rows["start"], rows["version"], rows["doc_id"], rows["around"], rows["key"]))
    sorted_ = {k: rows[k][order] for k in ("key", "around", "doc_id", "version", "start")}
    differs = {k: np.append(True, v[1:] != v[:-1]) for k, v in sorted_.items()} if len(order) else {k: np.zeros(0, bool) for k in sorted_}
    new_key, new_text = differs["key"], differs["key"] | differs["around"]
    new_place = new_text | differs["doc_id"] | differs["version"] | differs["start"]
    group, place = np.cumsum(new_text), np.cumsum(new_place)
    later = place > place[np.flatnonzero(new_text)][group - 1] if len(order) else new_key
    per_key = np.bincount(np.cumsum(new_key), new_text) if len(order) else np.zeros(1)
    out = np.zeros((2, len(order)), bool)
    out[0, order] = later
    out[1, order] = ~later & (per_key[np.cumsum(new_key)] > 1)
    return out[0], out[1]


def _settled_here(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Spans with the later copies among them settled, and then spread out, so
    a passage held by very many documents does not meet in one task."""
    later, _ = _later_copies(rows)
    spread = mix(rows["doc_id"].astype(np.uint64) + rows["start"].astype(np.uint64)).view(np.int64)
    rows = rows | {"key": np.where(later, spread, rows["key"]), "settled": later}
    return pa.RecordBatch.from_pydict({k: pa.array(rows[k]) for k in ("key", "around", "doc_id", "version", "start", "stop", "settled")})


def _spans_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchored spans of a batch of documents."""
    for batch in batches:
        start = 0
        for block in text_blocks(batch.column("text"), 1 << 20):
            rows = anchored_spans(block, length)
            text = rows.pop("text")
            for name in ("start", "stop"):
                rows[name] = (rows[name] - block.offsets[text]).astype(np.int32)
            rows["doc_id"] = batch.column("doc_id").to_numpy()[start + text]
            rows["version"] = batch.column("version").to_numpy()[start + text]
            yield _settled_here(rows)
            start += block.n_texts


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all spans with one anchor: later copies as settled, and those left to sort.

    Spans come sorted by anchor, surroundings and place. Of those before a
    batch only ``head`` matters, the first with the last surroundings, so a
    common anchor takes no more memory than a rare one.
    """
    head: dict[str, np.ndarray] = {}
    passed_on = False
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        before = rows["settled"]
        if before.any():
            yield pa.RecordBatch.from_pydict({k: pa.array(v[before]) for k, v in rows.items()})
        if before.all():
            continue
        rows = {k: np.concatenate([head.get(k, v[:0]), v[~before]]) for k, v in rows.items()}
        later, unclear = _later_copies(rows)
        rows["settled"] = later
        wanted = later | unclear
        wanted[0] &= not passed_on
        yield pa.RecordBatch.from_pydict({k: pa.array(v[wanted]) for k, v in rows.items()})
        at = int(np.argmax((rows["key"] == rows["key"][-1]) & (rows["around"] == rows["around"][-1])))
        passed_on = bool(wanted[at]) or (at == 0 and passed_on)
        head = {k: v[at : at + 1] for k, v in rows.items()}


def previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Longest previous factor of each suffix, up to the bytes given.

    ``suffixes`` has a row of bytes for each position, in text order. They are
    put in suffix order as a linked list. Positions then leave it from the last
    to the first, so the neighbours of the one that leaves are the previous and
    the next smaller position in suffix order, its longest earlier matches.
    """
    n, width = suffixes.shape
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    differs = suffixes[order[1:]] != suffixes[order[:-1]]
    common = [0, *np.where(differs.any(1), differs.argmax(1), width).tolist(), 0]
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before, after = list(range(-1, n)), list(range(1, n + 2))
    out = np.zeros(n, np.int32)
    for i, r in zip(range(n - 1, -1, -1), rank[::-1].tolist()):
        low, high = before[r], after[r]
        left, right = common[r], common[high]
        out[i] = left if left > right else right
        common[high] = left if left < right else right
        before[high] = low
        if low >= 0:
            after[low] = high
    return out


def _sort_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that have an earlier match, by suffix order within each anchor."""
    for groups in whole_groups(batches, "key"):
        place = ["doc_id", "version", "start"]
        table = groups.group_by(["key", *place]).aggregate([("bytes", "min")]).rename_columns(["key", *place, "bytes"]).sort_by([(c, "ascending") for c in place])
        texts = table["bytes"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        row = np.repeat(np.arange(len(texts)), sizes - length + 1)
        data = np.frombuffer(b"".join(texts), np.uint8)
        first = np.cumsum(sizes) - sizes
        inner = np.arange(len(row)) - np.searchsorted(row, row)
        windows = np.lib.stride_tricks.sliding_window_view(data, length)[first[row] + inner]
        hit = np.flatnonzero(previous_factors(windows) >= length)
        cut = np.append(True, (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])) if len(hit) else np.zeros(0, bool)
        begin, end = hit[cut], hit[np.append(cut[1:], True)] if len(hit) else hit
        start = table["start"].to_numpy()[row[begin]] + inner[begin]
        stop = table["start"].to_numpy()[row[end]] + inner[end] + length
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(table["doc_id"].to_numpy()[row[begin]]), "version": pa.array(table["version"].to_numpy()[row[begin]]),
            "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32()),
        })


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted span of a text."""
    for batch in batches:
        for row in batch.select(["doc_id", "version", "packed", "spans"]).to_pylist():
            text = _unpacked(row["packed"])
            spans = row["spans"]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([s["key"] for s in spans], pa.int64()), "doc_id": pa.array([row["doc_id"]] * len(spans), pa.int64()),
                "version": pa.array([row["version"]] * len(spans), pa.int32()), "start": pa.array([s["start"] for s in spans], pa.int32()),
                "bytes": pa.array([text[s["start"] : s["stop"]] for s in spans], pa.binary()),
            })


def _single_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each window of the wanted spans as a span of its own, with its hash as key."""
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {k: [] for k in ("key", "doc_id", "version", "start")}
        for row in batch.select(["doc_id", "version", "packed", "spans"]).to_pylist():
            text = np.frombuffer(_unpacked(row["packed"]), np.uint8)
            at = np.concatenate([np.arange(s["start"], s["stop"] - length + 1) for s in row["spans"]])
            found["key"].append(TextBlock(text, np.array([0, len(text)])).span_hash(at, at + length).view(np.int64))
            found["doc_id"].append(np.full(len(at), row["doc_id"], np.int64))
            found["version"].append(np.full(len(at), row["version"], np.int32))
            found["start"].append(at.astype(np.int32))
        if found["key"]:
            rows = {k: np.concatenate(v) for k, v in found.items()}
            yield _settled_here(rows | {"around": rows["key"], "stop": rows["start"] + np.int32(length)})


def _packed(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd", 1)
    return pa.array([len(t).to_bytes(4, "little") + codec.compress(t, asbytes=True) for t in (s.as_buffer().to_pybytes() if s.is_valid else b"" for s in texts)], pa.binary())


def _unpacked(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:4], "little")
    return pa.Codec("zstd").decompress(packed[4:], size, asbytes=True) if size else b""


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text", common_spans: int = COMMON_SPANS) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, removed, kept``.

    Removes each byte covered by a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or further ahead in the same one.
    Strings are judged on the input and never reach over the end of a text.
    ``removed`` holds start and stop of the runs of removed bytes, ``kept`` the
    other bytes, which may begin or end inside a character. A null text is
    empty. Rows with a null id are compared with nothing. Rows of one id with
    different texts are told apart by a hash of the text; rows with equal id
    and text are one document. Other columns are not carried.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.pmod(F.xxhash64(text_col), F.lit(1 << 15)).cast("int").alias("version"), F.col(text_col).alias("text"))
    spans = rows.where("doc_id IS NOT NULL").mapInArrow(partial(_spans_of, length=length), _SPANS)

    def settled(spans: DataFrame) -> DataFrame:
        return spans.repartition("key").sortWithinPartitions("key", "around", "doc_id", "version", "start").mapInArrow(_settle, _SPANS)

    found = checkpointed(settled(spans))
    unclear = found.where("NOT settled").select("key", "doc_id", "version", "start", "stop")
    common = checkpointed(unclear.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > common_spans).select("key"))
    pack = F.arrow_udf(_packed, "binary")
    packed = rows.select("doc_id", "version", pack("text").alias("packed"))

    def with_texts(spans: DataFrame) -> DataFrame:
        return packed.join(spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("key", "start", "stop")).alias("spans")), ["doc_id", "version"])

    again = settled(with_texts(unclear.join(common, "key")).mapInArrow(partial(_single_windows, length=length), _SPANS)).where("settled")
    texts = with_texts(unclear.join(common, "key", "left_anti")).mapInArrow(_cut_out, "key long, doc_id long, version int, start int, bytes binary")
    sorted_out = texts.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_sort_out, length=length), "doc_id long, version int, start int, stop int")
    every = found.where("settled").select("doc_id", "version", "start", "stop").union(sorted_out).union(again.select("doc_id", "version", "start", "stop"))
    removed = every.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    @F.arrow_udf("n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")
    def cut(packs: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for packed_text, found_spans in zip(packs.to_pylist(), spans):
            text = _unpacked(packed_text)
            runs: list[list[int]] = []
            if found_spans.is_valid:
                start, stop = (found_spans.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(stop[order])
                fresh = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                runs = np.column_stack([start[fresh], reach[np.append(fresh[1:], len(start)) - 1]]).tolist()
            stops = [0, *(r[1] for r in runs)]
            kept = b"".join(text[a:b] for a, b in zip(stops, [*(r[0] for r in runs), len(text)]))
            out.append({"n_bytes": len(text), "removed": [{"start": a, "stop": b} for a, b in runs], "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())]))

    return packed.join(removed, ["doc_id", "version"], "left").select("doc_id", cut("packed", "spans").alias("c")).select("doc_id", "c.*")


def documents_without_copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    left = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return left.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
