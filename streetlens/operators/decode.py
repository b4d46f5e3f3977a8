"""Decoding log values into typed readings.

Each value is UTF-8 JSON decoded under a declared schema (never inferred):

* a field that is missing, null or of the wrong JSON type (a quoted number
  too) is null; the other fields of the record are kept;
* a value that is null, empty, cut short, followed by other text or not a
  JSON object gives all-null fields and
  ``is_object = false``.

The envelope's own ``timestamp`` (the log append time) is renamed
``log_time`` so it cannot be confused with the record's ``timestamp`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.functions.timeparse import event_time

_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unparsed", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
# Text that a JSON number, boolean, array or object would leave in a string field.
_NOT_QUOTED = r"(?s)^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)$"

POSITION = ["topic", "partition", "offset"]


def parse_record(text: Column, schema: T.StructType) -> Column:
    """The text parsed under ``schema``, for ``whole_record`` to judge.

    It is parsed as the only field of an outer object, so nothing may follow it.
    """
    outer = T.StructType([T.StructField("record", schema), T.StructField("unparsed", T.StringType())])
    return F.from_json(_as_field(text), outer, _STRICT)


def _as_field(text: Column) -> Column:
    return F.concat(F.lit('{"record":'), text, F.lit("}"))


def whole_record(parsed: Column, text: Column) -> Column:
    """The record that ``parse_record`` found; null unless the text is one JSON object.

    The parser also flags objects with a field of another type, and keeps what
    it read of some that are cut short. Only flagged texts are parsed again.
    """
    # A case of its own, as Spark would evaluate both sides of an "or" for every text.
    return F.when(parsed["unparsed"].isNull(), parsed["record"]).when(
        F.try_parse_json(_as_field(text)).isNotNull(), parsed["record"]
    )


def record_variant(text: Column) -> Column:
    """The record as a variant, with whatever fields it has; null unless the text is one JSON object."""
    record = F.try_variant_get(F.try_parse_json(_as_field(text)), "$.record", "variant")
    return F.when(F.schema_of_variant(record).startswith("OBJECT"), record)


def record_field(record: Column, text: Column, field: T.StructField) -> Column:
    """A field of a parsed record, null if it has another JSON type than declared.

    The parser turns numbers and the like into text for string fields. Values
    that could have come about so are looked up again with their types.
    """
    value = record[field.name]
    if not isinstance(field.dataType, T.StringType):
        return value
    typed = F.try_variant_get(F.try_parse_json(text), f"$.{field.name}", "variant")
    quoted = ~F.coalesce(value.rlike(_NOT_QUOTED), F.lit(False))
    return F.when(quoted, value).when(F.schema_of_variant(typed) == "STRING", value)


def select_fields(schema: T.StructType, fields: list[str] | None) -> T.StructType:
    """The part of ``schema`` holding ``fields`` (all when None), in schema order."""
    if fields is None:
        return schema
    unknown = set(fields) - set(schema.names)
    if unknown:
        raise ValueError(f"fields not in the schema: {sorted(unknown)}")
    return T.StructType([f for f in schema.fields if f.name in fields])


def decode_log(envelope: DataFrame, schema: T.StructType, fields: list[str] | None = None) -> DataFrame:
    """Decode every envelope row of a topic log.

    Output: ``topic, partition, offset, log_time, key``, the schema's fields
    in order (only ``fields`` when given), ``is_object`` (the value was a
    JSON object) and ``value_text`` (the value as text). Asking for fewer
    fields makes the JSON parser build fewer values; whether a value is a
    JSON object does not depend on which fields are asked for. Columns a
    caller does not use are pruned by the optimizer.
    """
    schema = select_fields(schema, fields)
    staged = envelope.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("log_time"),
        "key",
        F.col("value").cast("string").alias("_text"),
    )
    # The parse sits in a one-row explode: filters written on decoded fields
    # stop there instead of being copied below it with the parse inlined,
    # which would parse every value twice.
    staged = staged.select("*", F.explode(F.array(parse_record(F.col("_text"), schema))).alias("_parsed"))
    staged = staged.withColumn("_rec", whole_record(F.col("_parsed"), F.col("_text")))
    is_object = F.col("_rec").isNotNull()
    return staged.select(
        "topic",
        "partition",
        "offset",
        "log_time",
        "key",
        *[record_field(F.col("_rec"), F.col("_text"), f).alias(f.name) for f in schema.fields],
        is_object.alias("is_object"),
        F.col("_text").alias("value_text"),
    )


def distinct_positions(df: DataFrame, position: list[str] | None = None, exact_copies: bool = True) -> DataFrame:
    """Keep one row per log position.

    Replayed copies of a position are exact copies, so every column of a
    copy is equal and a plain ``distinct`` over the columns already chosen
    keeps one row per position. It runs as a hash aggregate with a map-side
    partial step, so a position copied many times costs one row per task
    before the shuffle. Select the needed columns first: nothing is pruned
    through a ``distinct``. With ``exact_copies=False`` rows of a position
    may differ and one of them is kept (a sort-based aggregate).
    """
    if exact_copies:
        return df.distinct()
    return df.dropDuplicates(position or POSITION)


def with_event_time(df: DataFrame, text_column: str = "timestamp") -> DataFrame:
    """Add ``event_time``: the record's time text as a UTC instant or null."""
    return df.withColumn("event_time", event_time(F.col(text_column)))


def has_columns(df: DataFrame, columns: list[str]) -> bool:
    """True when every name in ``columns`` is a top-level column of ``df``."""
    return set(columns) <= set(df.columns)


def when_columns(df: DataFrame, columns: list[str], step, otherwise=None) -> DataFrame:
    """Apply ``step`` only when ``df`` has ``columns``.

    Snapshots of different ages carry different columns; a step that needs
    a column the input lacks is skipped (``otherwise(df)`` when given,
    else ``df`` unchanged) instead of failing the job. The check reads the
    schema only; no data is touched.
    """
    if has_columns(df, columns):
        return step(df)
    return otherwise(df) if otherwise is not None else df
