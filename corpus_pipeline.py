"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. Between stages they
are stored as Parquet in the shared folder, so a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm import langid, lines, mixing, ngrams, packing
from streetlens.session import new_work_path, table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in."""
    model = langid.fit_languages(docs.where(~langid.is_held_out(F.col("doc_id"))))
    return langid.in_known_language(docs, model)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return lines.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngrams.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until the sources have their weights."""
    return mixing.mixed_documents(docs, mixing.mix_plan(docs, mixing.cycling_weights(3, 1, 2), share=1.5))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 words, each with its documents' texts."""
    return packing.sequences(docs, packing.pack(docs))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unrepeated_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = new_work_path(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
