"""Pack documents into sequences of fixed length, best fit first.

A sequence never holds two documents of one source or of one group of
duplicates, so that neighbours in a training sequence differ. Documents go
from long to short into the sequence whose free room fits them most tightly
among those without a conflict.
"""

from __future__ import annotations

from collections import defaultdict
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.mixing import word_count
from streetlens.llm.ngrams import link_documents
from streetlens.llm.texthash import text_blocks, text_udf
from streetlens.session import checkpointed, table_path

SEQUENCE_WORDS = 2048
PIECES_PER_SHARD = 5_000


class Bins:
    """Open sequences, found by free room, source and duplicate group.

    Each room, source and group has a bitmap over the bins (bit i: bin i has
    that room, or holds that source or group). The successor search goes up
    from the wanted room through the occupied ones until a bin is left after
    the conflicting ones are masked out.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0
        self.by_room: dict[int, int] = defaultdict(int)
        self.by_source: dict = defaultdict(int)
        self.by_group: dict = defaultdict(int)
        self.free: list[int] = []

    def place(self, size: int, source, group) -> tuple[int, int]:
        """Bin and offset for a document; null sources and groups never conflict."""
        taken = (self.by_source[source] if source is not None else 0) | (self.by_group[group] if group is not None else 0)
        higher, room, found = self.rooms >> size, size, 0
        while higher:
            step = (higher & -higher).bit_length() - 1
            room += step
            found = self.by_room[room] & ~taken
            if found:
                break
            higher >>= step + 1
            room += 1
        if found:
            at = (found & -found).bit_length() - 1
            self._move(at, room, room - size)
        else:
            at, room = len(self.free), self.capacity
            self.free.append(room)
            self._move(at, None, room - size)
        if source is not None:
            self.by_source[source] |= 1 << at
        if group is not None:
            self.by_group[group] |= 1 << at
        return at, self.capacity - room

    def _move(self, at: int, old: int | None, new: int) -> None:
        if old is not None:
            self.by_room[old] &= ~(1 << at)
            if not self.by_room[old]:
                self.rooms &= ~(1 << old)
        self.by_room[new] |= 1 << at
        self.rooms |= 1 << new
        self.free[at] = new


def duplicate_group(text: Column) -> Column:
    """A key that copies share: the least hash of the text's five-word windows
    (of its words if it has fewer). Null without words.

    Near copies can differ in it, so it serves documents that are already freed
    of them; ``near_duplicate_groups`` finds the groups of any others.
    """

    @text_udf("long")
    def least(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            low = np.full(block.n_texts, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(low, block.word_text, block.span_hash(*block.words) | np.uint64(1 << 63))
            at, hashes = block.shingles()
            np.minimum.at(low, block.word_text[at], hashes >> np.uint64(1))
            empty = np.bincount(block.word_text, minlength=block.n_texts) == 0
            out.append(pa.array(low.view(np.int64), mask=empty))
        return pa.concat_arrays(out) if out else pa.array([], pa.int64())

    return least(text)


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``text_hash, dup_group`` of every text that has copies or near copies among ``docs``."""
    texts = docs.select(F.xxhash64(text_col).alias("doc_id"), F.col(text_col).alias("text"))
    linked = link_documents(texts, **options).where("n_links > 0")
    return checkpointed(linked.select(F.col("doc_id").alias("text_hash"), F.col("class_id").alias("dup_group")).distinct())


def pack(
    docs: DataFrame,
    group: Column | DataFrame | None = None,
    capacity: int = SEQUENCE_WORDS,
    pieces_per_shard: int = PIECES_PER_SHARD,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Where each document goes: ``row_id, doc_id, text_hash, piece,
    first_word, n_words, bin, bin_offset``, a row per piece.

    A document longer than ``capacity`` is cut into pieces of that many words
    and a rest; a full piece is a sequence by itself. Documents without words
    (null text too) take no room and get no row. Pieces are dealt at random
    into shards of about ``pieces_per_shard`` that are packed side by side, so
    the work of one task is bounded. Repeated rows are packed each on its own,
    told apart by ``row_id``.

    ``group`` tells which documents are duplicates: a column of ``docs``, or a
    table as ``near_duplicate_groups`` gives it. Without it, ``duplicate_group``
    does, which is enough where near duplicates are gone.
    """
    grouped = isinstance(group, DataFrame)
    own_group = F.lit(None) if grouped else duplicate_group(F.col(text_col)) if group is None else group
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        own_group.alias("dup_group"),
    ).where("size > 0").withColumn("row_id", F.monotonically_increasing_id())
    if grouped:
        rows = rows.drop("dup_group").join(group, "text_hash", "left").withColumn("dup_group", F.coalesce("dup_group", "text_hash"))
    rows = checkpointed(rows)
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("size") - 1) / capacity).cast("int")))).select(
        "row_id", "doc_id", "text_hash", "source", "dup_group", "piece",
        (F.col("piece").cast("long") * capacity).alias("first_word"),
        F.least(F.lit(capacity), F.col("size") - F.col("piece").cast("long") * capacity).alias("n_words"),
    )
    shards = rows.agg(F.sum(F.ceil(F.col("size") / capacity))).first()[0] or 0
    shard = F.pmod(F.xxhash64("row_id", "piece"), F.lit(max(1, -(-shards // pieces_per_shard))))

    def fit(key: tuple[Any, ...], part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["n_words", "row_id", "piece"], ascending=[False, True, True])
        bins = Bins(capacity)
        source = [None if pd.isna(s) else s for s in part["source"]]
        group = [None if pd.isna(g) else g for g in part["dup_group"]]
        placed = [bins.place(*x) for x in zip(part["n_words"].tolist(), source, group)]
        out = part[["row_id", "doc_id", "text_hash", "piece", "first_word", "n_words"]].copy()
        out["bin"] = [(int(key[0]) << 32) + at for at, _ in placed]
        out["bin_offset"] = [offset for _, offset in placed]
        return out

    kind = f"row_id long, doc_id {docs.select(id_col).dtypes[0][1]}, text_hash long, piece int, first_word long, n_words long, bin long, bin_offset long"
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(fit, kind)


def sequences(docs: DataFrame, packed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The packed sequences with their texts: ``bin, n_words, documents``.

    ``documents`` holds ``bin_offset, doc_id, piece, text`` in order. Pieces of
    a long document follow each other without loss: each ends where the next
    one's first word starts.
    """

    @text_udf("string")
    def piece_of(texts: pa.Array, first: pa.Array, count: pa.Array) -> pa.Array:
        out, row = [], 0
        for block in text_blocks(texts):
            bounds = np.searchsorted(block.word_text, np.arange(block.n_texts + 1))
            for i in range(block.n_texts):
                starts = block.words[0][bounds[i] : bounds[i + 1]]
                a, b = first[row].as_py(), first[row].as_py() + count[row].as_py()
                begin = starts[a] if a else block.offsets[i]
                end = starts[b] if b < len(starts) else block.offsets[i + 1]
                out.append(block.data[begin:end].tobytes().decode())
                row += 1
        return pa.array(out, pa.string())

    key = ["doc_id", "text_hash"]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).dropDuplicates(key)
    same = F.col("p.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("p.text_hash") == F.col("t.text_hash"))
    placed = packed.alias("p").join(texts.alias("t"), same).select("p.*", piece_of("text", "first_word", "n_words").alias("text"))
    inside = F.sort_array(F.collect_list(F.struct("bin_offset", "doc_id", "piece", "text")))
    return placed.groupBy("bin").agg(F.sum("n_words").alias("n_words"), inside.alias("documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(docs, near_duplicate_groups(docs))
