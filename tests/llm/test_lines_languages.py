"""Alignment of two documents, and languages of long texts. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from streetlens.llm import langid, lines
from streetlens.llm.texthash import run_hash
from tests.llm.corpus import frame

MIN_WORDS = 20


def _shared(later, words, earlier):
    first, after = lines.short_runs(np.array([words[x] for x in earlier]), np.zeros(len(earlier), np.int64), MIN_WORDS)
    runs = run_hash(np.array(earlier, np.int64).view(np.uint64), first, after).view(np.int64).tolist()
    return lines.shared_lines(later, [words[x] for x in later], earlier, runs, MIN_WORDS)


def test_aligned_blocks_equal_all_common_runs():
    rng = random.Random(6)
    words = [0, 3, 8, 9, 12, 19, 25]
    left_by_patience = 0
    for _ in range(1500):
        earlier, later = ([rng.randrange(len(words)) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        held = {tuple(earlier[i:j]) for i in range(len(earlier)) for j in range(i + 1, len(earlier) + 1)}
        gone = set()
        for i in range(len(later)):
            for j in range(i + 1, len(later) + 1):
                if tuple(later[i:j]) in held and sum(words[x] for x in later[i:j]) >= MIN_WORDS:
                    gone |= set(range(i, j))
        found = _shared(later, words, earlier)
        # A line without words at the edge of a block may go with it or stay.
        assert {i for i in found if words[later[i]]} == {i for i in gone if words[later[i]]} and set(found) <= gone
        left_by_patience += len(lines.common_blocks(lines.common_lines(later, earlier), [words[x] for x in later], MIN_WORDS)) < len(found)
    assert left_by_patience > 50


def test_without_an_alignment_nothing_goes(monkeypatch):
    words = [5] * 12
    moved = [5, 6, 7, 8, 9, 0, 1, 2, 3, 4]
    assert _shared(moved, words, list(range(10))) == list(range(10))
    monkeypatch.setattr(lines, "common_lines", lambda later, earlier: [None] * len(later))
    monkeypatch.setattr(lines, "place_of", lambda *_: None)
    assert _shared(moved, words, list(range(10))) == []


def test_long_texts_get_the_same_label_in_slices(spark, monkeypatch):
    rng = random.Random(1)
    stems = {"aa": "bakudomi", "bb": "xezwygyr"}
    text = {lang: " ".join("".join(rng.choices(stem, k=5)) for _ in range(400)) for lang, stem in stems.items()}
    model = langid.fit_languages(frame(spark, [(i, text[lang], lang, None, None, None, None, None) for i, lang in enumerate(stems)]))
    texts = pa.array([text["aa"], None, f"{text['aa']} {text['bb']} {text['bb']}", "", "42", text["bb"].replace(" ", "")])
    whole = langid.label_texts(model, texts)
    assert [row["lang"] for row in whole] == ["aa", "und", "bb", "und", "und", "bb"]
    monkeypatch.setattr(langid, "SLICE_CHARS", 300)
    monkeypatch.setattr(langid, "text_blocks", lambda t: [b for i in range(len(t)) for b in lines.text_blocks(t.slice(i, 1))])
    sliced = langid.label_texts(model, texts)
    assert [row["lang"] for row in sliced] == [row["lang"] for row in whole]
    assert [row["spans"] for row in sliced[:5]] == [row["spans"] for row in whole[:5]]
    assert all(abs(a["score"] - b["score"]) < 1e-9 for a, b in zip(sliced, whole))
