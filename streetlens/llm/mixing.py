"""Mix sources to target weights, repeating or thinning their documents.

Every source has a weight. Its target is its share of the wanted total, but at
most a set number of epochs over the source; what a capped source leaves over
is shared among the others by weight until no target exceeds its cap. A
target of 1.4 epochs takes every document once and a seeded choice of
documents with 0.4 of the source's size once more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetlens.session import checkpointed, table_path

DOCS_PER_BUCKET = 5_000
MAX_SOURCES = 100_000
MAX_EPOCHS = 2.0


@dataclass
class SourceShare:
    source: str | None
    size: int
    docs: int
    target: float = 0.0

    @property
    def epochs(self) -> float:
        return self.target / self.size if self.size else 0.0


def fill(shares: list[SourceShare], weights: list[float], total: float, max_epochs: float) -> None:
    """Set the targets: clamp sources at their cap, reshare the excess by weight, repeat."""
    open_ = [i for i, w in enumerate(weights) if w > 0 and shares[i].size]
    rest = total
    while open_:
        level = rest / sum(weights[i] for i in open_)
        over = [i for i in open_ if level * weights[i] > max_epochs * shares[i].size]
        for i in over or open_:
            shares[i].target = max_epochs * shares[i].size if over else level * weights[i]
        if not over:
            return
        rest -= sum(shares[i].target for i in over)
        open_ = [i for i in open_ if i not in set(over)]


def word_count(text: Column) -> Column:
    """Words between spaces and control characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(*cycle: float) -> Callable[[list[str | None]], list[float]]:
    """Weights for sources in code point order, null last, repeating ``cycle``."""
    return lambda sources: [cycle[i % len(cycle)] for i in range(len(sources))]


def mix_plan(
    docs: DataFrame,
    weights: Callable[[list[str | None]], list[float]],
    share: float,
    size: Column | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """A small table with a row per source: ``mix_source, source_size, target,
    whole, last``.

    A document is taken ``whole`` times, and once more if its seeded hash is at
    most ``last``. The hashes come in buckets; bucket totals tell in which
    bucket the wanted size is reached, and only that one is put in order.
    The driver sees one row per source, at most ``MAX_SOURCES``.
    """
    spark = docs.sparkSession
    order = document_hash(F.col(id_col), seed)
    sized = checkpointed(docs.select(F.col(source_col).alias("source"), order.alias("h"), (word_count(F.col(text_col)) if size is None else size).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    shares = sorted((SourceShare(*r) for r in totals), key=lambda s: (s.source is None, s.source or ""))
    fill(shares, weights([s.source for s in shares]), share * sum(s.size for s in shares), max_epochs)

    buckets = max(1, max((s.docs for s in shares), default=0) // DOCS_PER_BUCKET)
    need = spark.createDataFrame(
        [(s.source, s.size, s.target, int(s.epochs), (s.epochs - int(s.epochs)) * s.size) for s in shares],
        "mix_source string, source_size long, target double, whole int, need double",
    )
    sized = sized.withColumn("bucket", F.floor((F.col("h") / F.lit(2.0**63) + 1) / 2 * buckets))
    so_far = Window.partitionBy("source").orderBy("bucket")
    reached = (
        sized.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
        .withColumn("before", F.sum("held").over(so_far) - F.col("held"))
        .join(F.broadcast(need), F.col("source").eqNullSafe(F.col("mix_source")))
        .where("before < need AND need <= before + held")
        .select("mix_source", F.col("bucket").alias("last_bucket"), (F.col("need") - F.col("before")).alias("short"))
    )
    in_order = Window.partitionBy("source").orderBy("h").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        sized.join(F.broadcast(reached), F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("bucket") == F.col("last_bucket")))
        .withColumn("upto", F.sum("size").over(in_order))
        .withColumn("take", F.col("upto") - F.col("size") / 2 <= F.col("short"))
        .groupBy(F.col("source").alias("s"))
        .agg(F.max(F.when(F.col("take"), F.col("h"))).alias("inside"), F.min("h").alias("first"))
        .select("s", F.coalesce("inside", F.col("first") - 1).alias("last"))
    )
    plan = need.join(last, F.col("mix_source").eqNullSafe(F.col("s")), "left")
    return checkpointed(plan.select("mix_source", "source_size", "target", "whole", "last"))


def document_hash(id_: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_)


def times_taken(h: Column) -> Column:
    """How often the mix takes a document of hash ``h``, given its source's row of the plan."""
    return F.col("whole") + F.coalesce((h <= F.col("last")).cast("int"), F.lit(0))


def mix_report(docs: DataFrame, plan: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: its size in words and how many of them the mix takes.

    Null text has size 0; a null source is a source of its own. Rows with equal
    ids share their fate. Other columns are not carried.
    """
    sized = docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    joined = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")), "left")
    return joined.select(id_col, "size", "source_size", "target", (F.col("size") * times_taken(document_hash(F.col(id_col), seed))).alias("taken"), "source")


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents as the mix takes them: a row for each time, with the input's columns."""
    rows = docs.select(F.struct("*").alias("doc"), document_hash(F.col(id_col), seed).alias("h"), F.col(source_col).alias("source"))
    joined = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")))
    return joined.select(F.explode(F.array_repeat("doc", times_taken(F.col("h")))).alias("doc")).select("doc.*")


def source_mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to one and a half times their total size, with
    source weights 3, 1, 2, repeating, and at most two epochs of any source."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_report(docs, mix_plan(docs, cycling_weights(3, 1, 2), share=1.5))
