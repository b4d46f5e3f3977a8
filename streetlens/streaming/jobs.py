"""Streaming jobs over topic logs.

All jobs read an envelope stream (``sources.logs.stream_log`` for Parquet
files landing in a folder, ``stream_kafka`` for a broker), drop replayed
copies of a log position and decode the rest. Which positions have been seen
is kept for good, one bit each, so a copy never counts twice and a message
is never lost, however far its partition lags behind the others.

* ``start_replay_safe_ingest``: decoded positions to a Parquet sink; each position lands exactly once across replays and restarts.
* ``start_alert_stream``: one nested alert per offending reading, appended
  to a Parquet sink.
* ``start_live_summary``: per-sensor summary, republished as a new table
  version after every micro-batch.
* ``start_congestion_window_stream``: 1-minute congestion windows with a
  watermark that advances with every message (largest event time seen so
  far minus 5 s), appending each window once it closes.
* ``start_congestion_windows_watermarked``: the same windows with Spark's
  built-in event-time watermark, which advances between micro-batches.
* ``start_stream_monitor``: 100-message count windows across micro-batches:
  the five busiest sensors of each full window with running rule totals,
  plus an alert per offending message.
* ``start_weather_enrich_stream``: weather readings overlaid with the newest
  same-cell observation under 10 minutes old, also one stored later.

Restarting a job with the same checkpoint and state folders resumes where
it stopped: the checkpoint holds the source position and Spark's operator
state, the state folders hold the ``foreachBatch`` state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streetlens import schemas
from streetlens.operators import anomalies, sequence, weather, windows
from streetlens.operators.decode import decode_log, with_event_time
from streetlens.sources import tables
from streetlens.streaming.state import BatchStore, SeenPositions, append_batch, read_sink

AVAILABLE_NOW = {"availableNow": True}

ALERT_SCHEMA = (
    "partition INT, offset BIGINT, sensor_id STRING, timestamp STRING, "
    "location STRUCT<latitude: DOUBLE, longitude: DOUBLE>, "
    "metrics STRUCT<vehicle_count: INT, average_speed: DOUBLE, congestion_level: STRING>, "
    "anomalies ARRAY<STRUCT<type: STRING, severity: STRING, reason: STRING>>"
)
INGEST_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, sensor_id STRING, sensor_type STRING, vehicle_count INT, "
    "average_speed DOUBLE, congestion_level STRING, timestamp STRING, latitude DOUBLE, longitude DOUBLE"
)
SUMMARY_SCHEMA = "sensor_id STRING, total_records BIGINT, avg_vehicles DOUBLE, avg_speed DOUBLE, max_vehicles INT"
WINDOW_SCHEMA = (
    "sensor_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_vehicle_count DOUBLE, "
    "avg_speed DOUBLE, high_congestion_count BIGINT"
)
MONITOR_SCHEMA = (
    "window_id BIGINT, rank INT, sensor_id STRING, total_vehicles BIGINT, avg_vehicles DOUBLE, avg_speed DOUBLE, "
    "high_congestion_count BIGINT, severe_congestion_total BIGINT, high_volume_total BIGINT, "
    "speed_anomaly_total BIGINT, total_processed BIGINT"
)
ENRICH_SCHEMA = (
    "partition INT, offset BIGINT, sensor_id STRING, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE, "
    "pressure DOUBLE, wind_speed DOUBLE, source STRING, fetch_id BIGINT"
)
_READINGS = (
    "partition INT, offset BIGINT, sensor_id STRING, event_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, "
    "temperature DOUBLE, humidity DOUBLE, pressure DOUBLE, wind_speed DOUBLE"
)
# Column names of the alert and enrichment sinks, in schema order.
ALERT_COLUMNS = ["partition", "offset", "sensor_id", "timestamp", "location", "metrics", "anomalies"]
ENRICH_COLUMNS = [
    "partition",
    "offset",
    "sensor_id",
    "event_time",
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "source",
    "fetch_id",
]

# Record fields of an alert, and of the count-window and summary jobs.
ALERT_FIELDS = ["sensor_id", "vehicle_count", "average_speed", "congestion_level", "timestamp", "location"]
WINDOW_FIELDS = ["sensor_id", "vehicle_count", "average_speed", "congestion_level", "timestamp"]
SUMMARY_FIELDS = ["sensor_id", "vehicle_count", "average_speed"]


def decoded_stream(envelopes: DataFrame, schema: T.StructType, fields: list[str] | None = None) -> DataFrame:
    """Decode a log stream (only ``fields`` when given), copies included."""
    decoded = decode_log(envelopes, schema, fields)
    names = [n for n in schema.names if fields is None or n in fields]
    rows = decoded.select("topic", "partition", "offset", "log_time", *names)
    return with_event_time(rows) if "timestamp" in names else rows


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or AVAILABLE_NOW))


def start_steps(readings: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Hand each micro-batch of a decoded stream to ``step``, with every log position once over the whole stream.

    The positions seen are kept beside the checkpoint, in ``<checkpoint>-positions``.
    """
    seen = SeenPositions(BatchStore(readings.sparkSession, f"{checkpoint.rstrip('/')}-positions"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        step(seen.first_copies(batch, batch_id), batch_id)
        batch.unpersist()

    return _writer(readings, checkpoint, trigger).outputMode("append").foreachBatch(run).start()


def start_replay_safe_ingest(
    envelopes: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decoded traffic positions, location flattened, to a Parquet sink partitioned by batch id."""
    rows = decoded_stream(envelopes, schemas.TRAFFIC).select(
        "topic",
        "partition",
        "offset",
        "sensor_id",
        "sensor_type",
        "vehicle_count",
        "average_speed",
        "congestion_level",
        "timestamp",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
    )
    return start_steps(rows, lambda batch, batch_id: append_batch(batch, sink, batch_id), checkpoint, trigger)


def start_alert_stream(
    envelopes: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    sink_format: str = "parquet",
) -> StreamingQuery:
    """Nested alerts of offending traffic readings, appended to a sink.

    ``sink_format`` is ``parquet`` (a durable sink at ``sink``, partitioned by
    batch id, in which each alert lands once) or ``console`` (prints each
    micro-batch's first alerts; for watching a stream, not for keeping it).
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        alerts = anomalies.alerts(batch)
        if sink_format == "console":
            alerts.show(truncate=False)
        else:
            append_batch(alerts, sink, batch_id)

    return start_steps(decoded_stream(envelopes, schemas.TRAFFIC, ALERT_FIELDS), step, checkpoint, trigger)


def start_congestion_windows_watermarked(
    envelopes: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    size: str = "1 minute",
    delay: str = "5 seconds",
    drop_replays: bool = True,
) -> StreamingQuery:
    """Congestion windows with Spark's built-in event-time watermark.

    ``withWatermark(event_time, delay)`` plus a windowed aggregate in append
    mode: each window is written once the watermark passes its end, and rows
    for windows already closed are dropped (the query's progress reports
    them as ``numRowsDroppedByWatermark``). Spark moves the watermark
    between micro-batches, not per message, so a late row can still count
    if it arrives in the batch that closes its window; use
    ``start_congestion_window_stream`` for a per-message watermark.

    With ``drop_replays`` replayed positions are dropped within the same
    watermark; that de-duplication also drops any row older than the
    watermark, even when its window is still open. Without it every stored
    copy is counted and only closed windows reject rows.
    """
    fields = ["sensor_id", "vehicle_count", "average_speed", "congestion_level", "timestamp"]
    readings = with_event_time(decode_log(envelopes, schemas.TRAFFIC, fields)).where(F.col("event_time").isNotNull())
    readings = readings.withWatermark("event_time", delay)
    if drop_replays:
        readings = readings.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    result = (
        readings.groupBy("sensor_id", F.window("event_time", size).alias("w"))
        .agg(*windows.congestion_aggregates())
        .where(F.col("high_congestion_count") > 0)
        .select(
            "sensor_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "avg_vehicle_count",
            "avg_speed",
            "high_congestion_count",
        )
    )
    return _writer(result, checkpoint, trigger).format("parquet").option("path", sink).outputMode("append").start()


def start_live_summary(
    envelopes: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-sensor traffic summary, republished after every micro-batch.

    Counts and sums per sensor are carried from batch to batch in
    ``<checkpoint>-totals``. Each batch writes the complete summary as a new
    version of the table at ``table_root`` and then switches the table's pointer to it. A
    batch that runs again writes another version, as readers may still use the first.
    """
    store = BatchStore(envelopes.sparkSession, f"{checkpoint.rstrip('/')}-totals")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("sensor_id").agg(
            F.count("*").alias("records"),
            F.count("vehicle_count").alias("n_vehicles"),
            F.sum("vehicle_count").alias("vehicles"),
            F.count("average_speed").alias("n_speeds"),
            F.sum("average_speed").alias("speeds"),
            F.max("vehicle_count").alias("max_vehicles"),
        )
        before = store.latest_before("totals", batch_id)
        if before is not None:
            both = new.unionByName(store.read("totals", before, new.schema))
            sums = [F.sum(c).alias(c) for c in ("records", "n_vehicles", "vehicles", "n_speeds", "speeds")]
            new = both.groupBy("sensor_id").agg(*sums, F.max("max_vehicles").alias("max_vehicles"))
        store.write(new, "totals", batch_id)
        totals = store.read("totals", batch_id, new.schema)
        summary = totals.select(
            "sensor_id",
            F.col("records").alias("total_records"),
            F.try_divide("vehicles", "n_vehicles").alias("avg_vehicles"),
            F.try_divide("speeds", "n_speeds").alias("avg_speed"),
            "max_vehicles",
        )
        name = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        summary.write.parquet(f"{table_root.rstrip('/')}/{name}")
        tables.publish(batch.sparkSession, table_root, name)

    return start_steps(decoded_stream(envelopes, schemas.TRAFFIC, SUMMARY_FIELDS), step, checkpoint, trigger)


_OPEN_WINDOWS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_vehicles", T.LongType()),
        T.StructField("sum_vehicles", T.LongType()),
        T.StructField("n_speed", T.LongType()),
        T.StructField("sum_speed", T.DoubleType()),
        T.StructField("high", T.LongType()),
    ]
)
_WINDOW_META = T.StructType([T.StructField("max_event_micros", T.LongType())])


def _window_output(partials: DataFrame, size_seconds: int) -> DataFrame:
    return partials.where(F.col("high") > 0).select(
        "sensor_id",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_seconds * 1_000_000)).alias("window_end"),
        (F.col("sum_vehicles") / F.col("n_vehicles")).alias("avg_vehicle_count"),
        (F.col("sum_speed") / F.col("n_speed")).alias("avg_speed"),
        F.col("high").alias("high_congestion_count"),
    )


class CongestionWindowStep:
    """``foreachBatch`` step of the congestion window stream.

    Within a batch, messages are put in arrival order (log time, partition,
    offset) and each one's watermark is the largest event time among all
    earlier messages, this batch's and the carried maximum, minus the delay.
    Late messages (window end at or before their watermark) are dropped;
    the others are folded into the open windows. Windows that the new
    watermark closes are appended to the sink; the rest stay open.
    """

    def __init__(self, spark: SparkSession, root: str, size_seconds: int = 60, delay_seconds: int = 5):
        self.store = BatchStore(spark, f"{root.rstrip('/')}/state")
        self.sink = f"{root.rstrip('/')}/windows"
        self.size = size_seconds
        self.delay = delay_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        size_us, delay_us = self.size * 1_000_000, self.delay * 1_000_000
        prev = self.store.latest_before("meta", batch_id)
        prev_max = None
        open_prev = spark.createDataFrame([], _OPEN_WINDOWS)
        if prev is not None:
            prev_max = self.store.read("meta", prev, _WINDOW_META).first()[0]
            open_prev = self.store.read("open", prev, _OPEN_WINDOWS)

        rows = batch.select(
            "log_time", "partition", "offset", "sensor_id", "vehicle_count", "average_speed", "congestion_level", "event_time"
        ).persist()
        numbered = sequence.with_arrival_seq(rows)
        marked = sequence.running_max_before(numbered, "seq", "event_time", name="_max_before")
        prior = F.unix_micros("_max_before")
        if prev_max is not None:
            prior = F.greatest(prior, F.lit(prev_max))
        watermark = prior - F.lit(delay_us)
        start = F.window("event_time", f"{self.size} seconds").start
        kept = marked.where(F.col("event_time").isNotNull()).withColumn("window_start", start)
        late = F.coalesce(F.unix_micros("window_start") + F.lit(size_us) <= watermark, F.lit(False))
        partial = kept.where(~late).groupBy("sensor_id", "window_start").agg(
            F.count("vehicle_count").alias("n_vehicles"),
            F.sum("vehicle_count").cast("bigint").alias("sum_vehicles"),
            F.count("average_speed").alias("n_speed"),
            F.sum("average_speed").alias("sum_speed"),
            F.count_if(F.coalesce(F.col("congestion_level") == F.lit("high"), F.lit(False))).alias("high"),
        )
        merged = (
            open_prev.unionByName(partial)
            .groupBy("sensor_id", "window_start")
            .agg(*[F.sum(c).alias(c) for c in ["n_vehicles", "sum_vehicles", "n_speed", "sum_speed", "high"]])
        )
        merged = merged.select([F.col(f.name).cast(f.dataType) for f in _OPEN_WINDOWS.fields]).persist()

        batch_max = rows.agg(F.max(F.unix_micros("event_time"))).first()[0]
        candidates = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(candidates) if candidates else None
        if new_max is None:
            closed = merged.limit(0)
            still_open = merged
        else:
            closing = F.unix_micros("window_start") + F.lit(size_us) <= F.lit(new_max - delay_us)
            closed = merged.where(closing)
            still_open = merged.where(~closing)
        append_batch(_window_output(closed, self.size), self.sink, batch_id)
        self.store.write(still_open, "open", batch_id)
        self.store.write(spark.createDataFrame([(new_max,)], _WINDOW_META), "meta", batch_id)
        merged.unpersist()
        rows.unpersist()

    def final_windows(self, spark: SparkSession) -> DataFrame:
        """Every window appended so far plus, as at end of input, the windows
        still open (end of input closes them all)."""
        emitted = read_sink(spark, self.sink, WINDOW_SCHEMA)
        last = self.store.latest("open")
        if last is None:
            return emitted
        still_open = self.store.read("open", last, _OPEN_WINDOWS)
        return emitted.unionByName(_window_output(still_open, self.size))


def start_congestion_window_stream(
    envelopes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, CongestionWindowStep]:
    """Start the window stream; windows land in ``<root>/windows``."""
    step = CongestionWindowStep(envelopes.sparkSession, root)
    return start_steps(decoded_stream(envelopes, schemas.TRAFFIC, WINDOW_FIELDS), step, checkpoint, trigger), step


_MONITOR_META = T.StructType(
    [
        T.StructField("processed", T.LongType()),
        T.StructField("severe_congestion", T.LongType()),
        T.StructField("high_volume", T.LongType()),
        T.StructField("speed_anomaly", T.LongType()),
    ]
)
_MONITOR_PARTIAL = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("congestion_level", T.StringType()),
    ]
)


class StreamMonitorStep:
    """``foreachBatch`` step of the count-window monitor.

    Carries across batches: messages processed, rule totals up to the last
    full window, and the messages of the window still filling up. Each batch
    numbers its messages after the carried count, reports every window it
    completes, appends an alert per offending message, and stores the rest.
    """

    def __init__(self, spark: SparkSession, root: str, size: int = 100, top: int = 5):
        base = root.rstrip("/")
        self.store = BatchStore(spark, f"{base}/state")
        self.sink = f"{base}/windows"
        self.alerts_sink = f"{base}/alerts"
        self.size = size
        self.top = top

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self.store.latest_before("meta", batch_id)
        processed, base = 0, (0, 0, 0)
        carried = spark.createDataFrame([], _MONITOR_PARTIAL)
        if prev is not None:
            meta = self.store.read("meta", prev, _MONITOR_META).first()
            processed = int(meta["processed"])
            base = (int(meta["severe_congestion"]), int(meta["high_volume"]), int(meta["speed_anomaly"]))
            carried = self.store.read("partial", prev, _MONITOR_PARTIAL)

        rows = batch.select(
            "log_time",
            "partition",
            "offset",
            "sensor_id",
            "timestamp",
            "location",
            "vehicle_count",
            "average_speed",
            "congestion_level",
        ).persist()
        append_batch(anomalies.alerts(rows).select(*ALERT_COLUMNS), self.alerts_sink, batch_id)
        numbered, arrived = sequence.arrival_sequence(
            rows.select("log_time", "partition", "offset", *[f.name for f in _MONITOR_PARTIAL.fields if f.name != "seq"]),
            base=processed,
        )
        messages = carried.unionByName(numbered.select(*_MONITOR_PARTIAL.names)).persist()
        total = processed + arrived
        full = total // self.size
        windowed = sequence.with_window_id(messages, self.size)
        done = windowed.where(F.col("window_id") < F.lit(full))
        append_batch(sequence.count_window_report(done, self.size, self.top, base), self.sink, batch_id)
        rules = anomalies.traffic_rules()
        hits = done.agg(*[F.count_if(r.fired()).alias(r.type) for r in rules]).first()
        new_base = tuple(b + int(hits[r.type] or 0) for r, b in zip(rules, base))
        self.store.write(windowed.where(F.col("window_id") >= F.lit(full)).select(*_MONITOR_PARTIAL.names), "partial", batch_id)
        self.store.write(spark.createDataFrame([(total, *new_base)], _MONITOR_META), "meta", batch_id)
        messages.unpersist()
        rows.unpersist()

    def report(self, spark: SparkSession) -> DataFrame:
        return read_sink(spark, self.sink, MONITOR_SCHEMA)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return read_sink(spark, self.alerts_sink, ALERT_SCHEMA)


def start_stream_monitor(
    envelopes: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    size: int = 100,
) -> tuple[StreamingQuery, StreamMonitorStep]:
    """Start the count-window monitor; reports land in ``<root>/windows`` and
    alerts in ``<root>/alerts``."""
    step = StreamMonitorStep(envelopes.sparkSession, root, size)
    return start_steps(decoded_stream(envelopes, schemas.TRAFFIC, ALERT_FIELDS), step, checkpoint, trigger), step


class WeatherEnrichStep:
    """``foreachBatch`` step: overlay each batch of weather readings with the
    stored observations. Only observations from the batch's time range (less
    the maximum age) are read, and the filter reaches the Parquet scan.

    A provider response may be stored after the readings it serves. So each batch
    keeps its readings and how many responses it saw for its hours, and
    ``revise`` overlays those batches again for which there are more by now.
    """

    def __init__(self, spark: SparkSession, fetches_path: str, sink: str, root: str, max_age_seconds: int = weather.MAX_AGE_SECONDS):
        self.store = BatchStore(spark, root)
        self.fetches_path = fetches_path
        self.sink = sink
        self.max_age = max_age_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        location = [F.col(f"location.{c}").alias(c) for c in ("latitude", "longitude")]
        self.store.write(batch.select("partition", "offset", "sensor_id", "event_time", *location, *weather.WEATHER_METRICS), "readings", batch_id)
        self._enrich(batch_id)

    def _enrich(self, batch_id: int) -> None:
        readings = self.store.read("readings", batch_id, _READINGS)
        oldest = F.min("event_time") - F.expr(f"INTERVAL {self.max_age} SECONDS")
        since, until = readings.agg(F.date_trunc("hour", oldest), F.date_trunc("hour", F.max("event_time")) + F.expr("INTERVAL 1 HOUR")).first()
        fetches = self.store.spark.read.parquet(self.fetches_path).where((F.col("fetched_at") >= F.lit(since)) & (F.col("fetched_at") < F.lit(until)))
        # Counted before they are used: what arrives in between is found by the next revision.
        span = F.lit(since).cast("timestamp").alias("since"), F.lit(until).cast("timestamp").alias("until")
        self.store.write(fetches.agg(F.count("*").alias("n")).select("n", *span), "responses", batch_id)
        enriched = weather.weather_overlay(readings, weather.normalize_fetches(fetches), self.max_age)
        append_batch(enriched.select(*ENRICH_COLUMNS), self.sink, batch_id)

    def revise(self) -> list[int]:
        """Overlay again the batches that responses stored since can reach; returns their ids.

        One number for each hour with responses, and one row for each batch, come to the driver.
        """
        fetches = self.store.spark.read.parquet(self.fetches_path)
        hourly = fetches.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).count().collect()
        late = []
        for batch_id in self.store.batches("responses"):
            seen = self.store.read("responses", batch_id, "n LONG, since TIMESTAMP, until TIMESTAMP").first()
            if seen.since and sum(r["count"] for r in hourly if seen.since <= r.hour < seen.until) != seen.n:
                self._enrich(batch_id)
                late.append(batch_id)
        return late


def start_weather_enrich_stream(
    envelopes: DataFrame,
    fetches_path: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, WeatherEnrichStep]:
    """Start the weather enrichment stream; enriched rows land in ``sink``,
    partitioned by batch id. Call the step's ``revise`` when the stream ends, or
    from time to time, to take in provider responses that were stored late."""
    step = WeatherEnrichStep(envelopes.sparkSession, fetches_path, sink, f"{checkpoint.rstrip('/')}-readings")
    fields = ["sensor_id", *weather.WEATHER_METRICS, "timestamp", "location"]
    return start_steps(decoded_stream(envelopes, schemas.WEATHER, fields), step, checkpoint, trigger), step
