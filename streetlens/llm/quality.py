"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; policies are versioned sets of rules applied to
those bits, so changing a policy, comparing two, or asking what a rule costs
never reads a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.texthash import SHINGLE_WORDS, TextBlock, mix, text_blocks, text_udf
from streetlens.session import table_path

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``fails`` (SQL over the measures) holds."""

    name: str
    bit: int
    fails: str


#: Bits are never reused, so that stored ledgers keep their meaning.
RULES = (
    Rule("few_words", 0, "n_words < 10"),
    Rule("repeated_words", 1, "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", 4, "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that documents must pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {r.name: r.bit for r in rules}
        return sum(1 << bits[name] for name in set(self.rules))


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(r.name for r in RULES))


def _distinct_per_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(hashes + text.astype(np.uint64))


def _measure_block(block: TextBlock) -> list[np.ndarray]:
    n, words = block.n_texts, block.word_text
    code_points = (block.data & 0xC0) != 0x80
    first, after = block.lines
    with_word = np.unique(np.searchsorted(first, block.words[0], "right") - 1)
    line_text = block.text_of(first[with_word])
    line_keys = _distinct_per_text(line_text, block.span_hash(first[with_word], after[with_word]))
    _, kept = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_text, minlength=n)

    at, hashes = block.shingles()
    _, inverse, times = np.unique(_distinct_per_text(words[at], hashes), return_inverse=True, return_counts=True)
    again = at[times[inverse] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    cover[again] += 1
    cover[again + SHINGLE_WORDS] -= 1
    repeated = words[np.cumsum(cover[:-1]) > 0]
    return [
        np.bincount(words, minlength=n),
        block.per_text(code_points & ~block.is_space),
        block.per_text(_IS_SYMBOL[block.data]),
        n_lines,
        n_lines - np.bincount(line_text[kept], minlength=n),
        np.bincount(repeated, minlength=n),
    ]


def measures(text: Column) -> Column:
    """Struct of the ``MEASURES`` of a text, all zero for a null or empty one.

    ``word_chars`` counts code points in words; ``n_lines`` lines that hold a
    word and ``n_dup_lines`` those equal to an earlier one; ``n_repeat_words``
    words inside a window of five words that the text holds twice or more.
    """

    @text_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure_block(b) for b in text_blocks(texts)] or [[np.zeros(0, np.int64)] * len(MEASURES)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], MEASURES)

    return measure(text)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: the id, the measures and ``failed_bits``.

    Other columns are not carried, so their names cannot clash. Repeated rows
    and ids give a row each; a null id stays null.
    """
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("m")).select(id_col, "m.*")
    bits = sum((F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(0).cast("long") for r in rules), F.lit(0).cast("long"))
    return measured.withColumn("failed_bits", bits)


def passes(policy: Policy, failed_bits: str | Column = "failed_bits", rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    bits = F.col(failed_bits) if isinstance(failed_bits, str) else failed_bits
    return bits.bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy costs.

    Per rule: documents that fail it, that fail no other rule of the policy
    (``only_this``), and that the policy would keep without it. The ledger is
    first summed by its bit patterns, of which there are few. An empty ledger
    gives no rows.
    """
    chosen = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if r.name in policy.rules])
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy.mask(rules))).alias("bits")).agg(F.count("*").alias("n"))
    per_rule = patterns.select("bits", "n", F.inline(chosen))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return per_rule.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this"),
        F.coalesce(F.sum(F.when((F.col("bits") == 0) | (F.col("bits") == F.col("bit")), F.col("n"))), F.lit(0)).alias("kept_without"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality ledger of all documents with the verdicts of two policies:
    ``base_failed`` (too short or repetitive) and ``kept`` (all rules pass)."""
    ledger = quality_ledger(spark.read.parquet(table_path(tables_dir, "documents")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "n_lines", "failed_bits",
    )
