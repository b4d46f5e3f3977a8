"""The live dashboard: what all sensors of a district report right now.

A sensor counts with its newest reading only. The newest reading of every
sensor is carried from batch to batch; taking the newer of two gives the same
result in any order and however often a message comes, so neither late messages
nor replays nor a repeated batch change the table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streetlens import schemas
from streetlens.functions.cells import cell_coordinate
from streetlens.sources import tables
from streetlens.streaming.jobs import AVAILABLE_NOW, decoded_stream
from streetlens.streaming.state import BatchStore

DISTRICT_DECIMALS = 1
DASHBOARD_SCHEMA = (
    "district_latitude DOUBLE, district_longitude DOUBLE, traffic_sensors BIGINT, congested_sensors BIGINT, "
    "avg_speed DOUBLE, avg_temperature DOUBLE, total_power DOUBLE, updated_at TIMESTAMP"
)
_METRICS = {"average_speed": "double", "congestion_level": "string", "temperature": "double", "power_consumption": "double"}


def sensor_readings(envelopes: DataFrame, topic: str) -> DataFrame:
    """``topic, sensor_id, r`` for each usable reading; the larger ``r`` is the newer reading."""
    schema = schemas.SCHEMA_OF_TOPIC[topic]
    held = [m for m in _METRICS if m in schema.names]
    rows = decoded_stream(envelopes, schema, ["sensor_id", "timestamp", "location", *held])
    metrics = [(F.col(m) if m in held else F.lit(None).cast(kind)).alias(m) for m, kind in _METRICS.items()]
    place = [F.col(f"location.{c}").alias(c) for c in ("latitude", "longitude")]
    usable = "sensor_id != '' AND event_time IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL"
    return rows.where(usable).select("topic", "sensor_id", F.struct("event_time", "log_time", "partition", "offset", *place, *metrics).alias("r"))


def districts(newest: DataFrame) -> DataFrame:
    """One row per district from the newest reading of each sensor."""
    is_traffic = F.col("topic") == schemas.TRAFFIC_TOPIC
    return newest.groupBy(
        cell_coordinate("r.latitude", DISTRICT_DECIMALS).alias("district_latitude"),
        cell_coordinate("r.longitude", DISTRICT_DECIMALS).alias("district_longitude"),
    ).agg(
        F.count_if(is_traffic).alias("traffic_sensors"),
        F.count_if(is_traffic & F.col("r.congestion_level").eqNullSafe("high")).alias("congested_sensors"),
        F.avg("r.average_speed").alias("avg_speed"),
        F.avg("r.temperature").alias("avg_temperature"),
        F.sum("r.power_consumption").alias("total_power"),
        F.max("r.event_time").alias("updated_at"),
    )


def start_live_dashboard(logs: dict[str, DataFrame], table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``table_root`` current from the streamed log of each topic in ``logs``.

    Every micro-batch publishes the whole table, one row per district, as a new
    version. The newest readings are kept in ``<checkpoint>-newest``.
    """
    readings = reduce(DataFrame.unionByName, [sensor_readings(log, topic) for topic, log in logs.items()])
    store = BatchStore(readings.sparkSession, f"{checkpoint.rstrip('/')}-newest")

    def step(batch: DataFrame, batch_id: int) -> None:
        before = store.latest_before("sensors", batch_id)
        known = batch if before is None else batch.unionByName(store.read("sensors", before, batch.schema))
        store.write(known.groupBy("topic", "sensor_id").agg(F.max("r").alias("r")), "sensors", batch_id)
        name = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        districts(store.read("sensors", batch_id, batch.schema)).write.parquet(f"{table_root.rstrip('/')}/{name}")
        tables.publish(batch.sparkSession, table_root, name)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.outputMode("append").foreachBatch(step).start()


def read_dashboard(spark: SparkSession, table_root: str) -> DataFrame:
    """The table as last published; empty before the first micro-batch."""
    if tables.current_version(spark, table_root) is None:
        return spark.createDataFrame([], DASHBOARD_SCHEMA)
    return tables.read_current(spark, table_root, DASHBOARD_SCHEMA)
