"""Declared schemas for every record streetlens reads or writes.

JSON is always decoded under one of these schemas and never inferred, so a
malformed or drifting record can only null fields, never change a column's
type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Header fields shared by every sensor type, in record order.
HEADER_FIELDS = [
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
]

TRAFFIC = T.StructType(
    HEADER_FIELDS
    + [
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
    ]
)

WEATHER = T.StructType(
    HEADER_FIELDS
    + [
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
    ]
)

ENERGY = T.StructType(
    HEADER_FIELDS
    + [
        T.StructField("power_consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("current", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
    ]
)

# Topic names and the sensor type each one carries.
TRAFFIC_TOPIC = "traffic-sensors"
WEATHER_TOPIC = "weather-sensors"
ENERGY_TOPIC = "energy-sensors"

TOPIC_OF_TYPE = {
    "traffic": TRAFFIC_TOPIC,
    "weather": WEATHER_TOPIC,
    "energy": ENERGY_TOPIC,
}

SCHEMA_OF_TOPIC = {
    TRAFFIC_TOPIC: TRAFFIC,
    WEATHER_TOPIC: WEATHER,
    ENERGY_TOPIC: ENERGY,
}

# Measurement fields of each topic, in record order.
METRICS_OF_TOPIC = {
    TRAFFIC_TOPIC: ["vehicle_count", "average_speed", "congestion_level"],
    WEATHER_TOPIC: ["temperature", "humidity", "pressure", "wind_speed"],
    ENERGY_TOPIC: ["power_consumption", "voltage", "current"],
}

# Table name of each topic log in a folder of tables.
LOG_TABLE_OF_TOPIC = {
    TRAFFIC_TOPIC: "traffic_log",
    WEATHER_TOPIC: "weather_log",
    ENERGY_TOPIC: "energy_log",
}

# The message-log envelope: what a Kafka source returns.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Columns of the traffic snapshot written by the batch archive job.
SNAPSHOT_COLUMNS = [
    "sensor_id",
    "sensor_type",
    "vehicle_count",
    "average_speed",
    "congestion_level",
    "timestamp",
    "location",
]

# Columns of the older lineage-layout traffic archive: no location, with the
# log position each row came from.
LINEAGE_COLUMNS = [
    "sensor_id",
    "sensor_type",
    "vehicle_count",
    "average_speed",
    "congestion_level",
    "timestamp",
    "partition",
    "offset",
]

# Stored weather-provider response: the parts streetlens reads.
PROVIDER_PAYLOAD = T.StructType(
    [
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("humidity", T.DoubleType()),
                    T.StructField("pressure", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    ]
)

# Raw generator line: only the fields needed to route it.
ROUTING_FIELDS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
    ]
)
