"""Cutting documents for infilling, and hard negatives by brute force. All rows are made up."""

import hashlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from streetlens.llm import infill, negatives
from tests.llm.corpus import documents, frame


def _cut(text, doc_id):
    """The rule written out for characters."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_and_restored(spark):
    rows = documents() + [(1000 + i, t, "en", "a", 1, "x", "y", 2) for i, t in enumerate(["x<S>", "<", "<P", ">", "a\r\n\x00b", "🙂é" * 40])]
    cut = infill.fill_in_middle(frame(spark, rows))
    found = cut.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    expected = sorted(((r[0] if r[0] is not None else -1, *_cut(r[1] or "", "" if r[0] is None else r[0])) for r in rows), key=repr)
    got = sorted(((r.doc_id if r.doc_id is not None else -1, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=repr)
    assert got == expected
    assert all(r.back == r.text for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(frame(spark).limit(0)).count() == 0


def test_other_units_and_texts_matched_in_parts(spark, monkeypatch):
    words = regex.compile(r"(\S+\s*|\s+)*", regex.DOTALL)
    text = " one two\n\nthree  four"
    assert [text[a:b] for a, b in zip([0, *infill.unit_ends(text, words)], infill.unit_ends(text, words))] == [" ", "one ", "two\n\n", "three  ", "four"]
    whole = list(infill.unit_ends(text * 50, words))
    monkeypatch.setattr(infill, "MATCHED_UNITS", 7)
    assert list(infill.unit_ends(text * 50, words)) == whole
    cut = infill.fill_in_middle(frame(spark), unit=r"\S+\s*|\s+").where("form != 'plain'").collect()
    assert cut and all(r.prefix_chars == 0 or r.prefix_chars == len(r.text) or r.text[r.prefix_chars - 1].isspace() or not r.text[r.prefix_chars].strip() for r in cut)


def _brute_force(rows):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, (_, v) in usable.items()}
    out = set()
    for a in (i for i in usable if i % 10 == 0):
        score = {i: max(-(2**63), min(2**63 - 1, sum(p * q for p, q in zip(whole[a], whole[i])))) for i in usable if len(whole[i]) == len(whole[a])}
        best = sorted((i for i in score if i != a and usable[i][0] == usable[a][0]), key=lambda i: (-score[i], i))[:5]
        for p in best:
            near = [i for i in score if usable[i][0] != usable[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            for rank, i in enumerate(sorted(near, key=lambda i: (-score[i], i))[:5], 1):
                out.add((a, p, rank, i, score[p], score[i]))
    return out


@pytest.mark.parametrize("blocks", [None, (900, 90)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:  # many small blocks of rows and anchors
        monkeypatch.setattr(negatives, "ROW_VALUES", blocks[0])
        monkeypatch.setattr(negatives, "ANCHOR_VALUES", blocks[1])
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.3], int(rng.integers(3))) for i in range(300)]
    rows += [(400 + i, rows[5][1], i % 2) for i in range(25)]  # copies, all ties
    rows += [(600, [1e15] * 16, 1), (601, [1e14] * 16, 2), (602, [1e14] * 16, 1)]  # products beyond what doubles hold exactly
    rows += [(610, [1.0, 2.0], 1), (611, [1.0, 2.0], 1), (612, [1.0, 1.9], 2), (620, None, 1), (630, [float("nan")] * 16, 1), (640, [None] * 16, 1), (650, rows[3][1], None), (None, rows[3][1], 1), (660, [], 1)]
    rows += [rows[0], (10, rows[11][1], 0)]  # a repeated row, and another with an id in use
    wide = [(*r, "x", 1) for r in rows]
    given = spark.createDataFrame(wide, "vec_id long, embedding array<double>, label int, id string, rank int")
    found = negatives.hard_negatives(given, F.col("vec_id") % 10 == 0)
    expected = _brute_force(rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and len(expected) > 300
    assert set(got) == expected
    assert negatives.hard_negatives(given.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_leave_out_most_rows():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 32)) * 100
    rows = np.round(centres[rng.integers(20, size=4000)] + rng.normal(size=(4000, 32)))
    order, parent, edge = negatives.spanning_tree(rows[:200])
    assert sorted(order) == list(range(200)) and (parent[1:] < np.arange(1, 200)).all() and parent[0] == -1
    scored = 0
    for i, at, scores in negatives.bounded_scores(rows[:200][order], parent, edge, rows, lambda i, low, high: high > 250_000):
        full = rows @ rows[order[i]]
        assert set(np.flatnonzero(full > 250_000)) <= set(at) and (full[at] == scores).all()
        scored += len(at)
    assert scored < 0.2 * 200 * 4000
