"""What fields records really carry, whatever the schema says.

The schema of a record, read from the record itself, is the same for nearly all
records of a topic. So records are counted by their schema, and fields are
listed from one example of each, which is a small table however long the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.operators.decode import record_variant
from streetlens.session import checkpointed, task_sized

#: JSON type of each declared type; any other is a number.
_DECLARED = {"string": "string", "struct": "object", "boolean": "boolean", "array": "array"}


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    out = F.when(F.lit(False), "")
    for variant, name in names.items():
        out = out.when(kind == variant, name)
    return out.otherwise("number")


def declared_fields(schema: T.StructType, above: str = "") -> dict[str, str]:
    """JSON type of each field of a schema, those inside objects by their path."""
    out = {}
    for field in schema.fields:
        out[above + field.name] = _DECLARED.get(field.dataType.typeName(), "number")
        if isinstance(field.dataType, T.StructType):
            out |= declared_fields(field.dataType, f"{above}{field.name}.")
    return out


def schema_drift(envelope: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """``topic, field, json_type, readings, first_seen, last_seen, declared`` of every field found.

    A field inside an object is named by its path (``location.latitude``);
    array elements are not entered. ``readings`` counts log positions, copies
    once. ``declared`` says whether the topic's schema has the field with this type;
    null fits any. Values that are not JSON objects are left out.
    """
    position = ["topic", "partition", "offset"]
    text = F.col("value").cast("string")
    # A digest tells shapes apart as well as the long text does, and every row carries it.
    shape = F.unhex(F.sha2(F.schema_of_variant(record_variant(text)), 256)).alias("shape")
    found = envelope.select(*position, "timestamp", shape).repartition(task_sized(envelope), *position).distinct()
    shapes = checkpointed(
        found.groupBy("topic", "shape").agg(
            F.count("*").alias("readings"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
            F.min(F.struct("partition", "offset")).alias("example"),
        )
    ).where("shape IS NOT NULL")
    examples = envelope.join(shapes.select("topic", "shape", "example.*"), position).select("topic", "shape", record_variant(text).alias("value"))
    spark = envelope.sparkSession
    level = checkpointed(examples.dropDuplicates(["topic", "shape"]).withColumn("above", F.lit("")))
    levels = []
    while not level.isEmpty():
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select(F.col("key"), F.col("value").alias("inner")))
        fields = checkpointed(inside.select("topic", "shape", F.concat("above", "key").alias("field"), json_type(F.col("inner")).alias("json_type"), "inner"))
        levels.append(fields.drop("inner"))
        level = fields.where("json_type = 'object'").select("topic", "shape", F.col("inner").alias("value"), F.concat("field", F.lit(".")).alias("above"))
    fields = levels[0] if levels else spark.createDataFrame([], "topic string, shape string, field string, json_type string")
    for more in levels[1:]:
        fields = fields.union(more)
    known = [F.lit(text) for topic, schema in schemas.items() for field, kind in declared_fields(schema).items() for text in (f"{topic} {field}", kind)]
    expected = F.try_element_at(F.create_map(*known), F.concat_ws(" ", "topic", "field"))
    is_declared = expected.isNotNull() & F.col("json_type").isin("null", expected)
    return (
        fields.join(shapes, ["topic", "shape"])
        .groupBy("topic", "field", "json_type")
        .agg(F.sum("readings").alias("readings"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        .withColumn("declared", is_declared)
    )
