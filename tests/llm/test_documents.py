"""Document operators against brute-force versions on small, odd rows."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from streetlens.llm import langid, lines, mixing, ngrams, packing, quality, substrings
from tests.llm.corpus import WORD, documents, frame, words


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark).cache()


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect() if r[key] is not None}


def test_quality_measures(docs):
    found = by_id(quality.quality_ledger(docs))
    for id_, text, *_ in documents():
        if id_ is None:
            continue
        tokens = WORD.findall(text or "")
        windows = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        held = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[id_]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(tokens), sum(map(len, tokens)), len(covered))
        assert (r.n_lines, r.n_dup_lines) == (len(held), len(held) - len(set(held)))
        assert bool(r.failed_bits & 1) == (len(tokens) < 10)


def test_ablation_counts(docs):
    ledger = quality.quality_ledger(docs)
    bits = [r.failed_bits for r in ledger.collect()]
    for row in quality.ablation(ledger, quality.STANDARD).collect():
        bit = next(1 << r.bit for r in quality.RULES if r.name == row["rule"])
        assert row.failed == sum(bool(b & bit) for b in bits)
        assert row.only_this == sum(b == bit for b in bits)
        assert row.kept_without == sum(b & ~bit == 0 for b in bits)


def _windows(text):
    tokens = WORD.findall(text or "")
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)} or ({tuple(tokens)} if tokens else set())


def test_near_duplicates_are_all_linked(docs):
    sets = {i: _windows(t) for i, t, *_ in documents() if i is not None}
    links = defaultdict(set)
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and a and b and len(a & b) / len(a | b) >= 0.8:
                links[i].add(j)
    found = by_id(ngrams.link_documents(docs))
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert (found[i].n_links, found[i].class_id, found[i].kept) == (len(links[i]), min(seen), min(seen) == i)
    kept = ngrams.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in sets if found[i].kept)


def test_many_near_copies_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SMALL_GROUP", 5)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:100], f"edit{i}", *base[101:]]), "en", "a", 0, "", "", 0) for i in range(30)]
    found = ngrams.link_documents(frame(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


def test_repeated_lines_go_from_the_later_document(docs):
    first, gone = {}, by_id(lines.line_dedup(docs).selectExpr("doc.doc_id", "removed", "text"))
    for id_, text, *_ in documents():
        if id_ is None:
            continue
        row, split = gone[id_], (text or "").split("\n")
        removed = set(row.removed or [])
        for i, line in enumerate(split):
            n = len(WORD.findall(line))
            if i in removed:
                assert n == 0 or first[line] < id_
            elif n >= lines.MIN_BLOCK_WORDS:
                assert first.get(line, id_) == id_
        assert row.text == (None if text is None else "\n".join(x for i, x in enumerate(split) if i not in removed))
        for line in split:
            first.setdefault(line, id_)


def test_common_passages_of_short_lines_go(spark):
    passage = [" ".join(f"p{i}w{j}" for j in range(9)) for i in range(7)]
    alone = [(i, line, "en", "a", 0, "", "", 0) for i, line in enumerate(passage)]
    rows = [(10 + i, "\n".join([f"rare {i // 2}", *passage, f"own {i}"]), "en", "a", 0, "", "", 0) for i in range(60)]
    found = by_id(lines.line_dedup(frame(spark, alone + rows)).selectExpr("doc.doc_id", "removed"))
    assert sorted(i for i, r in found.items() if r.removed is None) == [*range(7), 10]
    assert all(set(found[i].removed) >= set(range(1, 8)) for i in range(11, 70))


def test_patience_alignment():
    assert lines.common_lines([1, 2, 3, 9, 4], [1, 2, 7, 3, 4]) == [0, 1, 3, None, 4]
    assert lines.common_lines([5, 5, 1, 5], [5, 1]) == [0, None, 1, None]
    assert lines.common_lines([], [1]) == []
    assert lines.common_blocks([0, 1, 3, None, 4], [10, 10, 5, 1, 30], 20) == [0, 1, 4]


def test_moved_and_repeated_passages_go(spark):
    rng = random.Random(2)
    line = {name: " ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 9), ("b", 12), ("c", 3), ("d", 25), ("", 0))}
    texts = [["c", "d", "a"], ["a", "d", "b", "d", "c"]] + [rng.choices(list(line), k=rng.randrange(1, 9)) for _ in range(60)]
    rows = [(i, "\n".join([f"own {i}", *(line[x] for x in t), f"end {i}"]), "en", "a", 0, "", "", 0) for i, t in enumerate(texts)]
    found, seen = by_id(lines.line_dedup(frame(spark, rows)).selectExpr("doc.doc_id", "removed")), set()
    for i, text, *_ in rows:
        split = text.split("\n")
        runs = {(a, b): tuple(split[a:b]) for b in range(len(split) + 1) for a in range(b) if len(" ".join(split[a:b]).split()) >= 20}
        assert set(found[i].removed or []) == {x for (a, b), run in runs.items() if run in seen for x in range(a, b)}
        seen |= set(runs.values())


@pytest.mark.parametrize("common_spans", [1, substrings.COMMON_SPANS])
def test_repeated_passages_to_the_byte(docs, common_spans):
    rows = sorted((i, t) for i, t, *_ in documents() if i is not None and t is not None)
    seen, found = set(), by_id(substrings.remove_repeats(docs, common_spans=common_spans))
    for id_, text in rows:
        data = text.encode()
        cover = bytearray(len(data))
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                cover[i : i + 100] = b"\1" * 100
            seen.add(piece)
        assert bytes(found[id_].kept) == bytes(b for b, c in zip(data, cover) if not c)
        runs = [(r.start, r.stop) for r in found[id_].removed]
        assert sum(b - a for a, b in runs) == sum(cover)
        assert all(b < c for (_, b), (c, _) in zip(runs[:-1], runs[1:]))


def test_targets_fill_to_their_caps():
    shares = [mixing.SourceShare(s, n, 1) for s, n in (("a", 100), ("b", 1000), ("c", 0), ("d", 500))]
    mixing.fill(shares, [3, 1, 2, 2], 1500, 2.0)
    assert [s.target for s in shares] == pytest.approx([200, 1300 / 3, 0, 2600 / 3])
    mixing.fill(shares, [1, 1, 1, 1], 10_000, 2.0)
    assert [s.target for s in shares] == [200, 2000, 0, 1000]


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 200), "en", ["a", "b", None][i % 3], 0, "", "", 0) for i in range(1200)]
    docs = frame(spark, rows)
    plan = mixing.mix_plan(docs, mixing.cycling_weights(3, 1, 2), share=1.5)
    report = mixing.mix_report(docs, plan).collect()
    assert sorted(report) == sorted(mixing.mix_report(docs, mixing.mix_plan(docs, mixing.cycling_weights(3, 1, 2), share=1.5)).collect())
    taken = Counter()
    for r in report:
        taken[r.source, r.target] += r.taken
        assert r.taken % r.size == 0 and r.taken <= 2 * r.size
    assert all(abs(n - target) <= 200 for (_, target), n in taken.items())
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.taken // r.size for r in report)


def test_sequences_hold_every_word_once_without_conflicts(docs):
    packed = packing.pack(docs, capacity=100, pieces_per_shard=40)
    sizes = Counter()
    held = defaultdict(list)
    source = {r[0]: r[3] for r in documents()}
    for p in packed.collect():
        sizes[p.doc_id] += p.n_words
        held[p.bin].append(p)
    want = Counter()
    for id_, text, *_ in documents():
        want[id_] += len(WORD.findall(text or ""))
    assert sizes == Counter({k: v for k, v in want.items() if v})
    for pieces in held.values():
        assert sum(p.n_words for p in pieces) <= 100
        named = [source[p.doc_id] for p in pieces if source[p.doc_id] is not None]
        assert len(named) == len(set(named))
    texts = defaultdict(str)
    rows = [d for r in packing.sequences(docs, packed).collect() for d in r.documents if d.doc_id is not None]
    for d in sorted(rows, key=lambda d: (d.doc_id, d.piece)):
        texts[d.doc_id] += d.text
    assert texts == {i: t for i, t, *_ in documents() if i is not None and want[i]}


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng, rows = random.Random(4), []
    for i in range(40):
        tokens = words(rng, 1024)
        changed = [f"changed{j}" if j % 50 == 25 else token for j, token in enumerate(tokens)]
        rows += [(2 * i + j, " ".join(t), "en", None, 0, "", "", 0) for j, t in enumerate((tokens, changed))]
    frame(spark, rows).write.parquet(str(tmp_path / "documents"))
    held = defaultdict(list)
    for p in packing.packed_documents(spark, str(tmp_path)).collect():
        held[p.bin].append(p.doc_id // 2)
    assert sorted(x for pair in held.values() for x in pair) == sorted([*range(40)] * 2)
    assert all(len(pair) == len(set(pair)) for pair in held.values())


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    bins = packing.Bins(10)
    assert [bins.place(*x) for x in ((6, "a", 1), (7, "b", 2), (3, "b", 3), (3, "c", 2), (1, None, None))] == [(0, 0), (1, 0), (0, 6), (2, 0), (0, 9)]


def test_languages_and_mixed_texts(spark):
    english = "the house and the garden were quiet when they came back from the sea with their friends"
    german = "das haus und der garten waren still als sie mit ihren freunden vom meer zurückkamen"
    russian = "дом и сад были тихими когда они вернулись с моря"
    rows = [(i, " ".join(text.split()[i % 5 :]), lang, "", 0, "", "", 0) for i in range(20) for lang, text in (("en", english), ("de", german), ("ru", russian))]
    model = langid.fit_languages(frame(spark, rows))
    odd = [english, german, russian, f"{english} {german}", None, "", "123 ...", "漢字"]
    docs = frame(spark, [(i, t, None, None, None, None, None, None) for i, t in enumerate(odd)])
    found = [r.l for r in docs.select("doc_id", langid.language_of(spark, model, docs.text).alias("l")).orderBy("doc_id").collect()]
    assert [f.lang for f in found[:3]] == ["en", "de", "ru"]
    assert [s.lang for s in found[3].spans] == ["en", "de"] and abs(found[3].spans[1].start - len(english)) < 12
    assert [(f.lang, f.score) for f in found[4:7]] == [("und", 0.0)] * 3
    assert found[7].lang in model.languages and found[7].score == 0
    assert langid.in_known_language(docs, model).columns == docs.columns


def test_span_search_equals_trying_every_path():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(30):
        scores = rng.normal(size=(7, 3)) * 3
        value = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - 4 * sum(a != b for a, b in zip(path[:-1], path[1:]))
        best = max(value(p) for p in itertools.product(range(3), repeat=7))
        assert math.isclose(value(langid.best_path(scores, 4.0)), best)
    assert langid.best_path(np.array([[0.0, 9.0, -20.0], [0.0, -20.0, 9.0]]), 12.0).tolist() == [1, 2]


def test_empty_tables(spark):
    docs = frame(spark, [])
    plan = mixing.mix_plan(docs, mixing.cycling_weights(1), share=1.0)
    model = langid.fit_languages(docs)
    for result in (
        quality.quality_ledger(docs), quality.ablation(quality.quality_ledger(docs), quality.BASE), ngrams.link_documents(docs),
        ngrams.without_near_duplicates(docs), lines.without_repeated_lines(docs), substrings.remove_repeats(docs), mixing.mix_report(docs, plan),
        mixing.mixed_documents(docs, plan), packing.sequences(docs, packing.pack(docs)), langid.in_known_language(docs, model),
    ):
        assert result.collect() == []


def test_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, [(1, text, "en", "a", 0, "", "", 0)] * 3 + [(1, text + " more", "en", "a", 0, "", "", 0)])
    assert {(r.class_id, r.n_links) for r in ngrams.link_documents(docs).collect()} == {(1, 3)}
    assert ngrams.without_near_duplicates(docs).count() == 1
    assert lines.line_dedup(docs).count() == 4
    assert [r.removed for r in substrings.remove_repeats(docs).collect()].count([]) >= 1
    assert sum(r.n_words for r in packing.pack(docs).collect()) == 241


def test_hashes_do_not_depend_on_the_block():
    import pyarrow as pa

    from streetlens.llm.texthash import text_blocks

    texts = pa.array(["x y", None, "same line here", "", "é same line here"])
    hashes = [set(b.span_hash(*b.words).tolist()) for size in (1, 1 << 20) for b in text_blocks(texts.slice(2), size)]
    assert len(set.union(*hashes)) == 4 and hashlib.sha256(b"").hexdigest()
