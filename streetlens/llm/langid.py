"""Language of texts, also of texts that switch between languages.

A model holds how likely each language's words are, by letter trigrams, and
which scripts a language is written in. A text's words are scored for the
languages of their script; the best sequence of languages, where each switch
costs a penalty, labels spans of the text. The language with most letters is
the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.texthash import bounded_batches, mix, text_blocks, text_udf
from streetlens.session import table_path

#: First code points of runs of letters of one script; 0 is any other script.
SCRIPTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_STARTS = np.array([0, *(at for at, _ in SCRIPTS)], np.uint32)
_SCRIPT_IDS = np.array([_SCRIPT_NAMES.index("other"), *(_SCRIPT_NAMES.index(name) for _, name in SCRIPTS)])

TRIGRAM_BITS = 16
SAMPLE_PER_LANGUAGE = 2_000
SLICE_CHARS = 1 << 18
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5
_SCRIPT_SHARE = 0.01


@dataclass
class LanguageModel:
    """``scores[trigram hash, language]`` are log-likelihoods; ``uses[script, language]``
    tells whether a language is written in a script. Its size is fixed by
    ``TRIGRAM_BITS`` and the number of languages."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words (runs of letters) in the texts: first and one-past-last
    position, text, script; and the trigram hash at each position."""
    joined = "\n".join(["", *texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[chars]
    shown = np.where(letter, chars, 32).astype(np.uint64)
    trigrams = np.zeros(len(chars), np.int64)
    packed = (shown[:-2] << np.uint64(42)) | (shown[1:-1] << np.uint64(21)) | shown[2:]
    trigrams[1:-1] = mix(packed) >> np.uint64(64 - TRIGRAM_BITS)
    edge = np.diff(letter.astype(np.int8))
    first, after = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    script = _SCRIPT_IDS[np.searchsorted(_SCRIPT_STARTS, chars[first], "right") - 1]
    return first, after, np.searchsorted(starts, first, "right") - 1, script, trigrams


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.fill_null(""))


def _strings(texts: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Blocks of texts as strings, lower-cased, each with the number of its first text and where in that it starts.

    A text longer than ``SLICE_CHARS`` comes as several blocks, cut at spaces
    where it has any, so that memory does not follow its length.
    """
    start, lowered = 0, _lowered(texts)
    for block in text_blocks(lowered):
        strings = lowered.slice(start, block.n_texts).to_pylist()
        at = 0
        while len(strings) == 1 and len(strings[0]) - at > SLICE_CHARS:
            end = strings[0].rfind(" ", at, at + SLICE_CHARS) + 1 or at + SLICE_CHARS
            yield start, at, [strings[0][at:end]]
            at = end
        yield start, at, [strings[0][at:]] if at else strings
        start += block.n_texts


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language.

    About ``per_language`` texts of each language, chosen by the hash of their
    text, are enough to know its trigrams; they are counted where they are
    stored, and the driver gets the counts. Without labelled rows the model
    knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    rank = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (rank < min(1.0, per_language / n)))

    def count(batches):
        counts = np.zeros((len(languages), 1 << TRIGRAM_BITS), np.int64)
        scripts = np.zeros((len(languages), len(_SCRIPT_NAMES)), np.int64)
        for batch in batches:
            langs = np.array([languages.index(x) for x in batch.column(1).to_pylist()], np.int64)
            for start, _, texts in _strings(batch.column(0)):
                first, after, text, script, trigrams = _letters(texts)
                lang = langs[start + text]
                at = np.repeat(first - np.cumsum(after - first) + (after - first), after - first) + np.arange((after - first).sum())
                np.add.at(counts, (np.repeat(lang, after - first), trigrams[at]), 1)
                np.add.at(scripts, (lang, script), after - first)
        for kind, table in (("trigram", counts), ("script", scripts)):
            lang, key = np.nonzero(table)
            if len(lang):
                yield pa.RecordBatch.from_pydict({"kind": pa.array([kind] * len(lang)), "lang": pa.array(lang, pa.int32()), "key": pa.array(key, pa.int32()), "n": pa.array(table[lang, key], pa.int64())})

    bounded_batches()
    counted = rows.where(chosen).mapInArrow(count, "kind string, lang int, key int, n long")
    found = counted.groupBy("kind", "lang", "key").agg(F.sum("n").alias("n")).toArrow()
    grams = np.full((1 << TRIGRAM_BITS, len(languages)), 0.5, np.float64)
    scripts = np.zeros((len(_SCRIPT_NAMES), len(languages)))
    for kind, table in (("trigram", grams), ("script", scripts)):
        part = found.filter(pc.equal(found["kind"], kind))
        table[part["key"].to_numpy(), part["lang"].to_numpy()] += part["n"].to_numpy()
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), scripts >= _SCRIPT_SHARE * scripts.sum(0).clip(1))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises the scores less the penalties (Viterbi)."""
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum(np.minimum.accumulate(np.vstack([gain[:1] * 0, gain[:-1]]), axis=0), 0)
    if (gain - low).max() <= penalty / 2:  # k runs pay for k - 1 switches, so two that gain half each can pay for one
        return np.full(len(scores), best)
    totals = [[0.0] * scores.shape[1]]
    for word in scores.tolist():
        least = max(totals[-1]) - penalty
        totals.append([(t if t > least else least) + s for t, s in zip(totals[-1], word)])
    path = np.empty(len(scores), np.int64)
    at = totals[-1].index(max(totals[-1]))
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        top = max(totals[i])
        if totals[i][at] <= top - penalty:
            at = totals[i].index(top)
    return path


@dataclass
class _Label:
    """Letters of a text by the language of their span, those in a script of that language, and the spans."""

    letters: np.ndarray
    known: np.ndarray
    spans: list[dict] = field(default_factory=list)

    def add(self, other: _Label) -> None:
        """Take in the slice of the text that follows."""
        self.letters += other.letters
        self.known += other.known
        if self.spans and other.spans and self.spans[-1]["lang"] == other.spans[0]["lang"]:
            self.spans[-1]["end"] = other.spans.pop(0)["end"]
        self.spans += other.spans

    def row(self, languages: list[str]) -> dict:
        if not self.spans:
            return {"lang": "und", "score": 0.0, "spans": []}
        lang = int(self.letters.argmax())
        return {"lang": languages[lang], "score": float(self.known[lang] / self.letters.sum()), "spans": self.spans}


def _label(model: LanguageModel, texts: list[str], penalty: float, offset: int = 0) -> list[_Label]:
    first, after, text, script, trigrams = _letters(texts)
    n = len(model.languages)
    sums = np.zeros((len(trigrams) + 1, n))
    np.cumsum(model.scores[trigrams], axis=0, dtype=np.float64, out=sums[1:])
    scores = sums[after] - sums[first]
    narrowed = model.uses[script]
    narrowed |= ~narrowed.any(1)[:, None]
    scores = np.where(narrowed, scores, scores.min(1, keepdims=True, initial=0.0) - penalty)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)]) - offset
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a == b or not n:
            out.append(_Label(np.zeros(n), np.zeros(n)))
            continue
        path, sizes = best_path(scores[a:b], penalty), after[a:b] - first[a:b]
        turns = [0, *(np.flatnonzero(np.diff(path)) + 1), b - a]
        spans = [{"start": int(first[a + x] - starts[i]), "end": int(after[a + y - 1] - starts[i]), "lang": model.languages[path[x]]} for x, y in zip(turns[:-1], turns[1:])]
        out.append(_Label(np.bincount(path, sizes, n), np.bincount(path, sizes * model.uses[script[a:b], path], n), spans))
    return out


def label_texts(model: LanguageModel, texts: pa.Array, penalty: float = SWITCH_PENALTY) -> list[dict]:
    """``lang, score, spans`` of each text; see ``language_of``."""
    found: list[_Label] = []
    for _, at, block in _strings(texts):
        labels = _label(model, block, penalty, at)
        if at:
            found[-1].add(labels[0])
        else:
            found += labels
    return [label.row(model.languages) for label in found]


def language_of(spark: SparkSession, model: LanguageModel, text: Column, penalty: float = SWITCH_PENALTY) -> Column:
    """Struct ``lang, score, spans`` of a text.

    ``score`` is the share of its letters that lie in spans of ``lang`` and in
    a script of that language. ``spans`` holds start, end (in characters of the
    lower-cased text) and language of each run of words. Null texts and texts
    without a letter are ``und`` with score 0. Very long texts are labelled slice
    by slice.
    """
    shared = spark.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    @text_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def label(texts: pa.Array) -> pa.Array:
        return pa.array(label_texts(shared.value, texts, penalty), kind)

    return label(text)


def is_held_out(id_: Column, folds: int = 5) -> Column:
    """One document in ``folds`` is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % folds == 0, F.lit(False))


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE, text_col: str = "text") -> DataFrame:
    """The input's rows whose text is, by at least ``min_score`` of its letters,
    in one language of the model. Null texts and texts without a letter go."""
    rows = docs.select(F.struct("*").alias("doc"), language_of(docs.sparkSession, model, F.col(text_col)).alias("l"))
    return rows.where(F.col("l.score") >= min_score).select("doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), language_of(spark, model, F.col("text")).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"), F.size("l.spans").alias("n_spans")
    )
