"""Topic logs in the message-log envelope.

A topic log holds ``key, value, topic, partition, offset, timestamp``: the
columns Spark's Kafka source returns. The same operators run on a live broker
(``read_kafka`` / ``stream_kafka``) or on an envelope table stored as Parquet
(``read_log`` / ``stream_log``), which is how logs are archived and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetlens import schemas
from streetlens.session import table_path
from streetlens.sources import fs


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of an envelope table stored as Parquet."""
    return spark.read.parquet(path).select(*schemas.ENVELOPE.names)


def read_log_table(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Bounded read of the stored log of ``topic`` from a folder of tables."""
    return read_log(spark, table_path(tables_dir, schemas.LOG_TABLE_OF_TOPIC[topic]))


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Bounded read of Kafka topics, earliest to latest offset by default.

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
        .select(*schemas.ENVELOPE.names)
    )


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of an envelope table as new Parquet files land in it.

    ``path`` is a folder of Parquet files, or one Parquet file (then its
    folder is watched for that file name only).
    """
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, name = fs.parent_and_name(spark, path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*schemas.ENVELOPE.names)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Unbounded read of Kafka topics; the query checkpoint keeps offsets."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*schemas.ENVELOPE.names)
    )
