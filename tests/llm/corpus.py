"""Small documents made up for the tests, odd ones included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, removed string, doc string, h int"


def words(rng, n, stem="word"):
    return [f"{stem}{rng.randrange(5000)}" for _ in range(n)]


def documents():
    """Copies, near copies, shared passages, and nulls, empty, blank and long texts.
    The last columns have names that operators use themselves."""
    rng = random.Random(5)
    texts = []
    passage = " ".join(words(rng, 60, "passage"))
    for i in range(40):
        lines = [" ".join(words(rng, rng.randrange(5, 40))) for _ in range(rng.randrange(1, 6))]
        if i % 5 == 0:
            lines.insert(rng.randrange(len(lines) + 1), passage)
        texts.append("\n".join(lines))
    for i in range(0, 12):  # near copies: one word in a hundred differs
        tokens = texts[i].split(" ")
        if len(tokens) > 60:
            tokens[len(tokens) // 2] = "changed"
        texts.append(" ".join(tokens))
    texts += [texts[3]] * 5 + [None, None, "", "", " \n\t ", "one", "one", "two words", "été ä ß 漢字 🙂 " * 12, "a b c d e " * 30]
    texts.append(" ".join(words(rng, 9000, "long")))
    sources = ["a", "b", None, "é", "a", "a"]
    rows = [(i, t, None if i % 7 == 0 else "en", sources[i % 6], 1, "x", "y", 2) for i, t in enumerate(texts)]
    return rows + [(None, texts[0], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
