"""URL rules, embeddings and chat formatting on small, odd rows."""

import re
from collections import defaultdict

import numpy as np
import pytest

from streetlens.llm import chat, embeddings, urls


def test_urls(spark):
    given = {
        "http://a.EXAMPLE.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/1": ("m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://example.com/en": ("example.com", "/en", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "ftp://x.net/es/?a://b": ("x.net", "/es/", "net/es/", "block"),
        "x.net/fr/": ("", "", None, "allow"),
        "http://É.net/fr/é\n": ("É.net", "/fr/é\n", "net/fr/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(given)], "page_id long, url string, host string, verdict string")
    found = urls.judge_urls(pages, urls.SITE_RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(given.values())
    assert urls.judge_urls(pages.limit(0), urls.SITE_RULES).count() == 0


def test_url_rules_may_end_inside_a_segment_and_block_wins_ties():
    trie = urls.UrlTrie([("allow", "a.b/pre"), ("block", "a.b/pre"), ("allow", "a.b/pre/x/"), ("block", "b/")])
    assert trie.match("a.b", "/prefix")[1] == "block"
    assert trie.match("a.b", "/pre/x/y") == ("a.b/pre/x/", "allow")
    assert trie.match("c.b", "/pre") == ("b/", "block")
    with pytest.raises(ValueError):
        urls.UrlTrie([("deny", "b/")])


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)) * 2
    near = embeddings.nearest_lattice_point(x)
    doubled = np.round(near * 2).astype(int)
    assert ((doubled % 2 == doubled[:, :1] % 2).all(1) & (near.sum(1) % 2 == 0)).all()
    around = near[:, None] + embeddings._neighbours()[None]
    assert (((x[:, None] - around) ** 2).sum(2).min(1) >= ((x - near) ** 2).sum(1) - 1e-9).all()


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0.0, 0.15, 0.25, 0.3)]
    rows = [(i, [float(x) for x in v], i // 4 % 2, 0) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[5][1], 1, 0) for i in range(4)]
    rows += [(300, None, 1, 0), (301, [], 1, 0), (302, [0.0] * 16, 1, 0), (303, [float("nan")] * 16, 1, 0), (304, [None] * 16, 1, 0), (305, rows[5][1], None, 0), (306, [1.0, 2.0], 1, 0), (307, [float("inf")] + [1.0] * 15, 1, 0)]
    found = {r.vec_id: r for r in embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n int")).collect()}
    usable = [r for r in rows if r[0] < 300]
    unit = np.array([r[1] for r in usable]) / np.linalg.norm([r[1] for r in usable], axis=1)[:, None]
    same = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in usable])[:, None] == np.array([r[2] for r in usable])[None])
    np.fill_diagonal(same, False)
    links = defaultdict(set, {r[0]: {usable[j][0] for j in np.flatnonzero(same[i])} for i, r in enumerate(usable)})
    assert sum(map(len, links.values())) > 50
    for id_, *_ in rows:
        seen, todo = {id_}, [id_]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert (found[id_].n_links, found[id_].component_id, found[id_].kept) == (len(links[id_]), min(seen), min(seen) == id_)


# Chat turns made up for the test; some quote the template's control strings.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "user", None), (1, 3, "assistant", r"<\/s> <\\s> 🙂"),
    (2, 0, "system", "[ROLE]x[/ROLE]"), (2, 1, None, ""), (3, 0, "assistant", ""), (None, 0, "user", "x"), (4, None, "user", "b"), (4, None, "user", "a"),
]


def test_formatted_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    texts = {r.conv_id: r for r in formatted.select("conv_id", "formatted", "spans", "rewritten_at").collect()}
    plain = lambda s: re.sub(rf"([<\[])\\(\\*)(?={chat._CONTROL})", r"\1\2", s)
    for conv in (1, 2, 3, 4, None):
        want = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in TURNS if c == conv)
        row = texts[conv]
        assert row.rewritten_at is None
        assert [(s.role, plain(row.formatted[s.text_start : s.text_end])) for s in row.spans] == [(r, t) for _, r, t in want]
    assert texts[1].formatted.count("</s>") == 2
    read = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert read[1].loss_chars == len(TURNS[1][3]) + len(TURNS[3][3])


def test_templates_that_rewrite_history_are_found():
    last_only = lambda turns: "".join(f"{role}:{text if i == len(turns) - 1 else '...'};" for i, (role, text) in enumerate(turns))
    text, spans, rewritten = chat.locate_turns(last_only, [("user", "a"), ("assistant", "b"), ("user", "c")])
    assert rewritten == 1 and len(spans) == 1 and text == "user:...;assistant:...;user:c;"
