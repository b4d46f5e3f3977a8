"""Producer jobs: route raw generator lines to topics and publish them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streetlens.operators import routing
from streetlens.plans.inputs import table
from streetlens.schemas import TOPIC_OF_TYPE
from streetlens.session import checkpointed, new_work_path


def routed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_lines(table(spark, tables_dir, "record_lines"))


@dataclass
class PublishReport:
    records: DataFrame
    rejects: DataFrame
    reject_reasons: DataFrame
    stats: DataFrame
    destination: str


def publish(
    routed: DataFrame,
    destination: str,
    kafka_servers: str | None = None,
) -> None:
    """Publish routed records, keyed by sensor id, to their topics.

    With ``kafka_servers`` the records go to Kafka (the connector must be on
    the classpath); otherwise they are appended as Parquet under
    ``destination``, one folder per topic. Any failed write fails the job,
    so a finished job has delivered every routed record.
    """
    send(routing.routed_records(routed), destination, kafka_servers)


def send(records: DataFrame, destination: str, kafka_servers: str | None = None) -> None:
    """Write routed records to Kafka, or append them as Parquet."""
    if kafka_servers:
        (
            records.select("topic", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("kafka.acks", "all")
            .option("kafka.retries", "3")
            .option("kafka.compression.type", "gzip")
            .save()
        )
    else:
        records.write.mode("append").partitionBy("topic").parquet(destination)


def record_publish_job(
    spark: SparkSession, tables_dir: str, destination: str | None = None, kafka_servers: str | None = None
) -> PublishReport:
    """Route and publish every generator line; report sent, rejected, failed.

    A delivery that fails for good fails the job, so a report always has 0 failed.
    """
    routed = routed_lines(spark, tables_dir)
    destination = destination or new_work_path(spark, "published")
    publish(routed, destination, kafka_servers)
    return PublishReport(
        records=routing.routed_records(routed),
        rejects=routing.rejected_lines(routed),
        reject_reasons=routing.rejected_lines(routed).groupBy("reason").agg(F.count(F.lit(1)).alias("lines")),
        stats=routing.publish_stats(routed, failed=0),
        destination=destination,
    )


def record_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the generator lines; returns the routed records (one per line)."""
    return record_publish_job(spark, tables_dir).records


def route_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generator lines that cannot be routed, with the reason."""
    return routing.rejected_lines(routed_lines(spark, tables_dir))


def publish_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the generator lines; returns the records sent per topic, and
    the sent, rejected and failed totals."""
    return record_publish_job(spark, tables_dir).stats


def deliver(records: DataFrame, write: Callable[[DataFrame], None], retries: int = 3, batches: int = 1) -> DataFrame:
    """``outcome, topic, records``: write each topic's records, and count what was ``sent`` and what ``failed``.

    A topic goes out in ``batches`` writes. One that fails is tried again up to
    ``retries`` times; then its records count as failed and the others go on.
    More batches keep a fault that sticks to some records from failing a whole
    topic. ``write`` does its work in one action, which counts the sent records. With a sink that keeps
    parts of a failed write, as Kafka does, a record may arrive more than once.
    """
    outcomes = []
    for topic in TOPIC_OF_TYPE.values():
        for batch in range(batches):
            mine = records.where((F.col("topic") == topic) & (F.pmod(F.xxhash64("line_no"), F.lit(batches)) == batch))
            for _ in range(1 + retries):
                written = Observation()
                try:
                    write(mine.observe(written, F.count("*").alias("records")))
                except (PySparkException, Py4JJavaError, OSError):
                    continue
                outcomes.append(("sent", topic, written.get["records"]))
                break
            else:
                outcomes.append(("failed", topic, mine.count()))
    return records.sparkSession.createDataFrame(outcomes, "outcome string, topic string, records long")


def publish_and_report(routed: DataFrame, write: Callable[[DataFrame], None], retries: int = 3, batches: int = 1) -> DataFrame:
    """``outcome, topic, reason, records``: what became of every routed line,
    ``sent`` or ``failed`` per topic and ``rejected`` per reason."""
    routed = checkpointed(routed)
    delivered = deliver(routing.routed_records(routed), write, retries, batches)
    rejected = routed.where(F.col("topic").isNull()).select(F.lit("rejected").alias("outcome"), F.lit(None).cast("string").alias("topic"), "reason", F.lit(1).alias("records"))
    every = rejected.unionByName(delivered.withColumn("reason", F.lit(None).cast("string")))
    return every.groupBy("outcome", "topic", "reason").agg(F.sum("records").alias("records")).where("records > 0")


def producer_report(spark: SparkSession, tables_dir: str, destination: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Publish the generator lines and report what became of each, also when deliveries fail."""
    destination = destination or new_work_path(spark, "published")
    return publish_and_report(routed_lines(spark, tables_dir), partial(send, destination=destination, kafka_servers=kafka_servers))
