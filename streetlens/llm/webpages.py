"""Main text of web pages, by what the pages of a host have in common.

Pages of a host come from a few templates. A token is an element with its
place in the page, or a text with that of its element. Tokens that occur
equally often on exactly the same pages form a class, and a class with several
elements is a template: its elements nest in each other, its texts are the
fixed wording, and what is left between them are the slots that each page fills.
The slot with the article is chosen for the host as a whole, so a page with a
short article and a long menu is cut like its neighbours. Names that sites give
to menus, adverts, comments and the like tell which parts of a slot to leave out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.llm.texthash import text_udf
from streetlens.llm.urls import url_host
from streetlens.session import table_path

#: A class needs this many elements to be a template, and pages this different before its texts count as fixed wording.
MIN_ELEMENTS, MIN_PAGES = 3, 8
#: Templates of fewer pages of a host than this share are left to the pages themselves.
MIN_SHARE = 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end where the next one of the same kind begins.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Elements that are parts of a text and never hold a whole one.
TEXT_PARTS = frozenset("p li dt dd option h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl figure figcaption".split())
#: Elements, and words in their names, that hold something other than the article.
BESIDE_TAGS = frozenset("head nav footer aside form menu dialog button header".split())
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay "
    "newsletter subscribe subscription nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead "
    "comment comments disqus reply replies respond share sharing social related recommended widget pagination pager login signup search".split()
)
_HEADERS = frozenset(("header", "masthead", "banner"))

TEXT, PART, ELEMENT, MAIN, ARTICLE = range(5)


class Element(NamedTuple):
    token: int
    parent: int
    kind: int
    beside: bool


def _token(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\t".join(map(str, parts))) - (1 << 63)


@lru_cache(10_000)
def _named(tag: str, attributes: str) -> tuple[str, int, frozenset[str]]:
    """Label and kind of an element, and why it may hold something other than the article."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    words = {w.lower() for w in _WORDS.findall(names)}
    beside = (words & BESIDE_WORDS) | ({tag} & BESIDE_TAGS)
    if not words & BESIDE_WORDS and (tag == "article" or "articlebody" in names.lower()):
        return f"{tag} {names}", ARTICLE, frozenset()
    if tag in ("main", "html", "body"):
        return f"{tag} {names}", MAIN if tag == "main" else ELEMENT, frozenset()
    return f"{tag} {names}", PART if tag in TEXT_PARTS else ELEMENT, frozenset(beside)


def outline(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its blocks of text, each with the number of its element."""
    elements, blocks = [Element(0, 0, ELEMENT, False)], []
    open_, depth, run, at = [("", 0)], Counter(), [], 0
    articles = 0

    def close(until: str) -> None:
        nonlocal articles
        while True:
            tag, i = open_.pop()
            depth[tag] -= 1
            articles -= elements[i].kind > ELEMENT
            if tag == until:
                return

    def end_block() -> None:
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((open_[-1][1], text))

    for match in _MARKUP.finditer(page):
        run.append(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            run.append(" ")
        if not tag or tag == "br":
            continue
        label, kind, beside = _named(tag, match["attributes"]) if tag not in INLINE or "=" in match["attributes"] else ("", 0, ())
        if tag in INLINE and not beside and not (match["end"] and depth[tag]):
            continue
        end_block()
        if match["end"]:
            if depth[tag]:
                close(tag)
            continue
        if open_[-1][0] == "p" and tag not in INLINE or open_[-1][0] == tag and tag in UNCLOSED:
            close(open_[-1][0])
        if tag in EMPTY:
            continue
        # The header of an article is part of it.
        aside = bool(beside - _HEADERS if articles else beside)
        parent = open_[-1][1]
        elements.append(Element(_token(elements[parent].token, label), parent, kind, aside))
        articles += kind > ELEMENT
        depth[tag] += 1
        open_.append((tag, len(elements) - 1))
    run.append(page[at:])
    end_block()
    # What encloses an article is not beside it, whatever its name.
    around: set[int] = set()
    for i, element in enumerate(elements):
        while element.kind > ELEMENT and i not in around:
            around.add(i)
            i = elements[i].parent
    return [e._replace(beside=False) if i in around else e for i, e in enumerate(elements)], blocks


def page_tokens(page: str) -> list[tuple[int, int, int, int, int]]:
    """``token, parent, kind, occurrences, characters`` of a page's elements and texts.
    Characters of an element count all text in it, but for parts beside the article."""
    elements, blocks = outline(page)
    beside, chars = [False] * len(elements), [0] * len(elements)
    for i, element in enumerate(elements):
        beside[i] = element.beside or (i > 0 and beside[element.parent])
    found: dict[int, list[int]] = {}
    for i, text in blocks:
        if not beside[i]:
            chars[i] += len(text)
            found.setdefault(_token(elements[i].token, text, ""), [elements[i].token, TEXT, 0, len(text)])[2] += 1
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
    for i, element in enumerate(elements):
        if not beside[i]:
            row = found.setdefault(element.token, [elements[element.parent].token, element.kind, 0, 0])
            row[2] += 1
            row[3] += chars[i]
    return [(token, *row) for token, row in found.items()]


def article_slot(tokens: list[tuple[int, int, int, int]]) -> tuple[int, list[int]]:
    """The element that holds the article, and the fixed texts, of a template's ``token, parent, kind, characters``.

    It is an element marked as article, else as main part, with most text.
    Without marks, it is the innermost element with most of the text that is not fixed.
    """
    elements = {token: [parent, kind, chars] for token, parent, kind, chars in tokens if kind != TEXT}
    fixed = [(token, parent, chars) for token, parent, kind, chars in tokens if kind == TEXT]
    for _, at, chars in fixed:
        while at in elements:
            elements[at][2] -= chars
            if not at:
                break
            at = elements[at][0]
    inside = defaultdict(list)
    for token, (parent, kind, _) in elements.items():
        if token and kind > PART:
            inside[parent].append(token)
    marked = [(kind, chars, token) for token, (_, kind, chars) in elements.items() if kind > ELEMENT]
    slot = max(marked)[2] if marked else 0
    while not marked and inside[slot]:
        child = max(inside[slot], key=lambda t: (elements[t][2], t))
        if 2 * elements[child][2] <= elements[slot][2]:
            break
        slot = child
    # Where most of the slot seems fixed, the pages are near copies of one article.
    left = elements[slot][2] if slot in elements else 0
    below = sum(chars for token, at, chars in fixed if _within(at, slot, elements))
    return slot, [token for token, _, _ in fixed] if left > below else []


def _within(at: int, slot: int, elements: dict[int, list[int]]) -> bool:
    while at != slot and at in elements and at:
        at = elements[at][0]
    return at == slot


def main_text(page: str, slot: int | None, fixed: set[int]) -> str:
    """The blocks of text in the article's slot. A page without that slot is its own template."""
    elements, blocks = outline(page)
    if slot is None or all(e.token != slot for e in elements):
        own = [(token, parent, kind, chars) for token, parent, kind, _, chars in page_tokens(page) if kind != TEXT]
        slot = article_slot(own)[0]
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = element.token == slot or (i > 0 and inside[element.parent] and not element.beside)
    return "\n".join(text for i, text in blocks if inside[i] and not (fixed and _token(elements[i].token, text, "") in fixed))


def _host_templates(pages: DataFrame) -> DataFrame:
    """``host, slots``: for each template of a host, most pages first, its article slot and fixed texts."""

    @text_udf("array<struct<token:long,parent:long,kind:int,n:int,chars:long>>")
    def tokens(html: pa.Array) -> pa.Array:
        kind = pa.struct([("token", pa.int64()), ("parent", pa.int64()), ("kind", pa.int32()), ("n", pa.int32()), ("chars", pa.int64())])
        return pa.array([[dict(zip(("token", "parent", "kind", "n", "chars"), t)) for t in page_tokens(page.as_py())] for page in html], pa.list_(kind))

    @F.arrow_udf("struct<slot:long,fixed:array<long>>")
    def slots(templates: pa.Array) -> pa.Array:
        found = [article_slot([(t["token"], t["parent"], t["kind"], t["chars"]) for t in template]) for template in templates.to_pylist()]
        return pa.array([{"slot": slot, "fixed": fixed} for slot, fixed in found], pa.struct([("slot", pa.int64()), ("fixed", pa.list_(pa.int64()))]))

    each = pages.select("host", F.xxhash64("html").alias("page"), F.explode(tokens("html")).alias("t")).select("host", "page", "t.*")
    # Two sums of hashes of page and occurrences stand for the vector of a token's occurrences on all pages.
    vector = F.xxhash64("page", "n")
    one_of_64 = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("page", F.lit(64)).cast("int"))
    counted = each.groupBy("host", "token", "parent", "kind").agg(
        F.count("*").alias("pages"),
        F.sum(vector.bitwiseAND(0x7FFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned(vector, 33)).alias("high"),
        F.bit_count(F.bit_or(one_of_64)).alias("different"),
        F.sum("chars").alias("chars"),
    )
    usual = counted.where((F.col("kind") != TEXT) | (F.col("different") >= MIN_PAGES))
    classes = usual.groupBy("host", "pages", "low", "high").agg(
        F.count_if(F.col("kind") != TEXT).alias("elements"), F.collect_list(F.struct("token", "parent", "kind", "chars")).alias("template")
    )
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    templates = classes.where(F.col("elements") >= MIN_ELEMENTS).join(sizes, "host").where(F.col("pages") >= MIN_SHARE * F.col("all_pages"))
    found = templates.select("host", "pages", slots("template").alias("s"))
    return found.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("pages", "s")), asc=False).alias("slots"))


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text``, the text of its article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out. Character references are decoded, white space
    in a block becomes one space, and blocks are joined by line feeds. A page
    that is null or has no article gives an empty text. Pages without a URL
    share one template, and repeated pages count once when texts are judged
    fixed. Elements that are not closed end with the one around them. Other
    columns are not carried.
    """
    given = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )

    @text_udf("string")
    def text(html: pa.Array, slots: pa.Array) -> pa.Array:
        out = []
        for page, templates in zip(html, slots):
            page = page.as_py()
            known = [(t["s"]["slot"], set(t["s"]["fixed"])) for t in templates.as_py() or []]
            here = {e.token for e in outline(page)[0]} if len(known) > 1 else None
            slot, fixed = next((k for k in known if here is None or k[0] in here), (None, set()))
            out.append(main_text(page, slot, fixed))
        return pa.array(out, pa.string())

    return given.join(_host_templates(given), "host", "left").select("page_id", "url", text("html", "slots").alias("text"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page, with its length."""
    found = extract_articles(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
