"""Allow and block lists for URLs, matched by host and path.

Rules are written ``host/path``. They form a trie over the host's labels from
the last one to the first, followed by the segments of the path. The most
specific rule wins: first the longer host, then the longer path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetlens.session import table_path

MAX_RULES = 1_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


class _Node:
    __slots__ = ("below", "paths", "ends")

    def __init__(self):
        self.below: dict[str, _Node] = {}
        self.paths: _Node | None = None
        #: Last, unfinished path segment -> (rule, verdict).
        self.ends: dict[str, tuple[str, str]] = {}


class UrlTrie:
    """``(verdict, "host/path")`` rules, at most ``MAX_RULES`` of them.

    The trie is sent to every executor, hence the bound. Of two rules with one
    text, block wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root = _Node()
        for n, (verdict, rule) in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} URL rules")
            if verdict not in ("allow", "block") or "/" not in rule:
                raise ValueError(f"not a URL rule: {verdict} {rule}")
            host, _, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            *segments, last = path.split("/")
            node = node.paths
            for segment in segments:
                node = node.below.setdefault(segment, _Node())
            if node.ends.get(last, ("", ""))[1] != "block":
                node.ends[last] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict."""
        hosts, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.paths is not None:
                hosts.append(node.paths)
        if not path.startswith("/"):
            return None
        segments = path[1:].split("/")
        for node in reversed(hosts):
            found = None
            for segment in segments:
                fitting = [end for end in node.ends if segment.startswith(end)] if node.ends else ()
                found = node.ends[max(fitting, key=len)] if fitting else found
                node = node.below.get(segment)
                if node is None:
                    break
            if found:
                return found
        return None


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null or where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: id, host, path, winning rule and verdict.

    A URL that no rule fits (null and malformed ones too) has a null rule and
    the ``default`` verdict. Other columns are not carried.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [trie.value.match(h, p) or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    return parts.withColumn("found", judge("host", "path")).select(id_col, "host", "path", "found.*")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page judged by the site rules."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), SITE_RULES)
