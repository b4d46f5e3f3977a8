"""Fill-in-the-middle training texts: a document's middle moved to its end.

A document is cut twice, at places drawn from its id, between units of text
(characters, or whatever a pattern says). One match of the repeated unit keeps
the end of every repetition; that gives the number of units and both cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.texthash import text_udf
from streetlens.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A match keeps about 130 bytes for each repetition, so longer texts are matched this many units at a time.
MATCHED_UNITS = 1_000_000


def unit_ends(text: str, unit: regex.Pattern) -> list[int] | np.ndarray:
    """Where each unit of the text ends. ``unit`` is a compiled ``(...)*`` that fits the whole text."""
    if len(text) <= MATCHED_UNITS:
        return unit.fullmatch(text).ends(1)
    some = regex.compile(f"{unit.pattern[:-1]}{{1,{MATCHED_UNITS}}}", unit.flags)
    ends, at = [], 0
    while at < len(text):
        match = some.match(text, at)
        ends.append(np.array(match.ends(1), np.int32))
        at = match.end()
    return np.concatenate(ends)


def _draws(seed: int, id_col: Column, n: int) -> list[Column]:
    """``n`` whole numbers below 2^32 that follow from the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(n)]


def fill_in_middle(
    documents: DataFrame,
    unit: str = ".",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, text, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's units; ``unit`` is a pattern whose repetition must
    fit any text. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain`` (the text as it is, without cuts). Plain are
    ``plain_percent`` of the documents, and those that are empty or contain a
    marker, which could not be told from the markers set here. A null text is
    empty. Rows with one id are cut by the same draws. Other columns are not carried.
    """
    repeated = regex.compile(f"({unit})*", regex.DOTALL)

    @text_udf("n long, first int, second int")
    def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        found = []
        for text, *draws in zip(texts, one.to_pylist(), two.to_pylist()):
            ends = unit_ends(text.as_py(), repeated)
            at = sorted(draw % (len(ends) + 1) for draw in draws)
            found.append((len(ends), *(int(ends[i - 1]) if i else 0 for i in at)))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(columns[0]), *(pa.array(c.astype(np.int32)) for c in columns[1:])], ["n", "first", "second"])

    one, two, plain, order = _draws(seed, F.col(id_col), 4)
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = documents.select(F.col(id_col), text.alias("text"), one.alias("one"), two.alias("two"), plain.alias("plain"), order.alias("order"))
    cut = cut.withColumn("cut", cuts("text", "one", "two"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    is_plain = (F.col("text") == "") | marked | (F.col("plain") % 100 >= 100 - plain_percent)
    form = F.when(is_plain, "plain").when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.char_length("text")))
    formed = cut.withColumn("form", form)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
    cut_up = F.col("form") != "plain"
    return formed.select(
        id_col,
        "text",
        F.col("cut.n").alias("n"),
        "form",
        F.when(cut_up, first).cast("long").alias("prefix_chars"),
        F.when(cut_up, second - first).cast("long").alias("middle_chars"),
        output.otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document's text, put together again from the training text."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for filling in the middle, as digests of the training text and of what is rebuilt from it."""
    cut = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    whole = F.sha2(restored(F.col("output"), F.col("form")), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), whole.alias("restored_sha256"))
