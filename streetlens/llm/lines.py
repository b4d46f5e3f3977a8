"""Remove passages that a document shares with an earlier one, line by line.

Each short run of lines leads to the first document that holds it. The two are
aligned by patience diff, and the common blocks go from the later one. The
first document with a passage therefore always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.texthash import run_hash, text_blocks, text_udf
from streetlens.session import checkpointed, table_path

MIN_BLOCK_WORDS = 20


def short_runs(words: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last line of the shortest runs of ``min_words`` words
    that start or end at each line, inside one text.

    Every line of a longer run lies in a short one that is part of it.
    """
    n, total = len(words), np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    line = np.arange(n)
    first = np.concatenate([line, np.searchsorted(total, total[1:] - min_words, "right") - 1])
    after = np.concatenate([np.searchsorted(total, total[:-1] + min_words), line + 1])
    inside = (first >= 0) & (after <= n)
    first, after = np.divmod(np.unique(first[inside] * (n + 1) + after[inside]), n + 1)
    whole = text[first] == text[after - 1]
    return first[whole], after[whole]


def _lines_of(text: Column, min_words: int) -> Column:
    """Hash and number of words of each line of a text, and the hashes of its
    short runs of lines; none for a null or empty one."""

    @text_udf("hashes array<long>, words array<int>, runs array<long>")
    def lines(texts: pa.Array) -> pa.Array:
        hashes, words, runs, sizes, n_runs = [], [], [], [], []
        for block in text_blocks(texts):
            first, after = block.lines
            text, line = block.text_of(first), block.span_hash(first, after)
            hashes.append(line.view(np.int64))
            words.append(np.bincount(np.searchsorted(first, block.words[0], "right") - 1, minlength=len(first)).astype(np.int32))
            sizes.append(np.bincount(text, minlength=block.n_texts))
            start, stop = short_runs(words[-1], text, min_words)
            runs.append(run_hash(line, start, stop).view(np.int64))
            n_runs.append(np.bincount(text[start], minlength=block.n_texts))
        columns = ((np.int64, hashes, sizes), (np.int32, words, sizes), (np.int64, runs, n_runs))
        lists = [pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *n])), pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *parts]))) for kind, parts, n in columns]
        return pa.StructArray.from_arrays(lists, ["hashes", "words", "runs"])

    return lines(text)


def _longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    top_at: list[int] = []
    before: list[int] = []
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        before.append(top_at[pile - 1] if pile else -1)
        tops[pile : pile + 1], top_at[pile : pile + 1] = [v], [i]
    out, i = [], top_at[-1] if top_at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def common_lines(later: list[int], earlier: list[int]) -> list[int | None]:
    """Patience diff: for each line of ``later``, its place in ``earlier``.

    Equal lines at both ends of a stretch belong together; in between, lines
    that either side holds once are the anchors, and the stretches between
    anchors are aligned in the same way.
    """
    place: list[int | None] = [None] * len(later)
    open_ = [(0, len(later), 0, len(earlier))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            place[a] = b
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            place[a_end] = b_end
        if a == a_end or b == b_end:
            continue
        in_later, in_earlier = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        where = {line: i for i, line in enumerate(earlier[b:b_end], b) if in_earlier[line] == 1 and in_later.get(line) == 1}
        anchors = [i for i in range(a, a_end) if later[i] in where]
        anchors = [anchors[i] for i in _longest_increasing([where[later[i]] for i in anchors])]
        for i in anchors:
            place[i] = where[later[i]]
        if anchors:
            stops = [(a - 1, b - 1), *((i, place[i]) for i in anchors), (a_end, b_end)]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(stops[:-1], stops[1:])]
    return place


def common_blocks(place: list[int | None], words: list[int], min_words: int) -> list[int]:
    """The aligned lines in runs, unbroken on both sides, of at least ``min_words`` words."""
    out, run, held = [], [], 0
    for i, at in enumerate([*place, None]):
        if run and (at is None or at != place[run[-1]] + 1):
            out += run if held >= min_words else []
            run, held = [], 0
        if at is not None:
            run.append(i)
            held += words[i]
    return out


def place_of(stretch: list[int], earlier: list[int], where: dict[int, list[int]]) -> int | None:
    """Where ``earlier`` first holds a stretch of lines in a row, looked up by the rarest of them."""
    i = min(range(len(stretch)), key=lambda i: len(where.get(stretch[i], ())))
    starts = (at - i for at in where.get(stretch[i], ()) if at >= i)
    return next((at for at in starts if earlier[at : at + len(stretch)] == stretch), None)


def shared_lines(later: list[int], words: list[int], earlier: list[int], earlier_runs: list[int], min_words: int) -> list[int]:
    """The lines of ``later`` in blocks of at least ``min_words`` words that ``earlier`` holds too.

    Patience diff settles most pairs. It keeps the order of both sides, so a
    block that is moved, or held more often than before, can be left. What is
    left and has a short run in common is aligned again, each such block by itself.
    """
    gone = np.zeros(len(later), bool)
    gone[common_blocks(common_lines(later, earlier), words, min_words)] = True
    held = set(earlier)
    if any(line in held for line, removed in zip(later, gone) if not removed):
        first, after = short_runs(np.array(words), np.zeros(len(words), np.int64), min_words)
        again = np.isin(run_hash(np.array(later, np.int64).view(np.uint64), first, after), np.array(earlier_runs, np.int64).view(np.uint64))
        where: dict[int, list[int]] = {}
        for at, line in enumerate(earlier):
            where.setdefault(line, []).append(at)
        for a, b in zip(first[again].tolist(), after[again].tolist()):
            at = None if gone[a:b].all() else place_of(later[a:b], earlier, where)
            if at is not None:
                end = at + b - a
                while b < len(later) and end < len(earlier) and later[b] == earlier[end]:
                    b, end = b + 1, end + 1
                gone[a:b] = True
    return np.flatnonzero(gone).tolist()


def repeated_lines(
    docs: DataFrame,
    min_words: int = MIN_BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, text_hash, removed``: per document with blocks to remove, the
    numbers of their lines, from 0.

    A document is aligned with the first holder of each of its short runs of
    lines, never with all others that share one. Every repeated block is made
    of such runs, so none is missed, however common its lines are.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), _lines_of(F.col(text_col), min_words).alias("l"))
    lined = checkpointed(rows.where("doc_id IS NOT NULL AND size(l.hashes) > 0").select(F.struct("doc_id", "text_hash").alias("doc"), "l.*").dropDuplicates(["doc"]))
    runs = lined.select("doc", F.explode(F.array_distinct("runs")).alias("run"))
    first = checkpointed(runs.groupBy("run").agg(F.min("doc").alias("earlier"), F.count("*").alias("docs")).where("docs > 1"))
    pairs = runs.join(first, "run").where("earlier < doc").select("doc", "earlier").distinct()

    @text_udf("array<int>")
    def align(later: pa.Array, words: pa.Array, earlier: pa.Array, earlier_runs: pa.Array) -> pa.Array:
        each = zip(later.to_pylist(), words.to_pylist(), earlier.to_pylist(), earlier_runs.to_pylist())
        return pa.array([shared_lines(*pair, min_words) for pair in each], pa.list_(pa.int32()))

    met = checkpointed(pairs).join(lined.drop("runs"), "doc").join(lined.select(F.col("doc").alias("earlier"), F.col("hashes").alias("earlier_hashes"), F.col("runs").alias("earlier_runs")), "earlier")
    found = met.select("doc", align("hashes", "words", "earlier_hashes", "earlier_runs").alias("lines")).where("size(lines) > 0")
    return found.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("removed")).select("doc.*", "removed")


def line_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: ``doc`` (its columns), ``removed`` (numbers of the
    lines that go, or null) and ``text`` without them.

    Earlier means a smaller id; of one id, texts are ordered by hash. Rows with
    equal id and text count as one document and get the same result. Null texts
    stay null, rows with a null id stay as they are, and a text that is all
    repeated becomes empty.
    """
    gone = repeated_lines(docs, id_col=id_col, text_col=text_col, **options).select(F.struct("doc_id", "text_hash").alias("key"), "removed")
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")).alias("key"))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, "key", "left").select("doc", "removed", text.alias("text"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input's rows and columns with repeated blocks gone from the text;
    documents of which nothing is left are dropped. A column ``n_chars`` is kept true."""
    cleaned = line_dedup(docs, id_col, text_col, **options).where(r"removed IS NULL OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    doc = F.col("doc").withField(f"`{text_col}`", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(F.col("removed").isNull(), F.col("doc.n_chars")).otherwise(F.char_length("text")))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return line_dedup(docs).select("doc.doc_id", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed", "text")
