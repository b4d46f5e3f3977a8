"""Chat conversations as training text, with a loss mask over assistant turns.

A chat template is any function from a list of turns to text; nothing about
its format is assumed. The place of a turn is found by rendering the
conversation turn by turn: what one more turn adds to the output is that
turn's span. A template that changes what it wrote for earlier turns is
detected, since then there is no such span.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Control strings of the bracket template, as one pattern. Inside a text each
#: gets a backslash after its first character, or one more if it has some.
_CONTROL = r"/?s>|/?INST\]|/?ROLE\]"
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_PROBE = "\x1a"

_SPANS = "array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>"


def bracket_template(turns: list[Turn]) -> str:
    """``[INST] user text [/INST]<s>assistant text</s>``; other roles name themselves."""
    out = []
    for role, text in turns:
        text = _ESCAPE.sub(r"\1\\\2", text)
        if role == "assistant":
            out.append(f"<s>{text}</s>")
        elif role == "user":
            out.append(f"[INST] {text} [/INST]")
        else:
            out.append(f"[INST] [ROLE]{_ESCAPE.sub(r'\1\\\2', role)}[/ROLE] {text} [/INST]")
    return "".join(out)


def unescaped(text: Column) -> Column:
    """The text as it was before the bracket template escaped it."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[str, int, int, int, int]], int | None]:
    """The rendered text, the spans of its turns, and the first turn that rewrote history.

    A span holds the role, then start and end of the turn and of its text in
    the output. Where a turn's text begins is seen by rendering the turn once
    more with a one-character text. Spans end before a turn that rewrites.
    """
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        now = template(turns[: i + 1])
        probe = template([*turns[:i], (role, _PROBE)])
        at = probe.find(_PROBE, len(before))
        tail = len(probe) - at - 1
        if not now.startswith(before) or at < 0 or len(now) - tail < at:
            return template(turns), spans, i
        spans.append((role, len(before), len(now), at, len(now) - tail))
        before = now
    return before, spans, None


def format_conversations(
    turns: DataFrame,
    template: Template = bracket_template,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, spans, rewritten_at``.

    Turns go by turn number; equal numbers by role, then text, and a null
    number first. A null role or text is empty; rows with a null conversation
    id form one conversation. Offsets in ``spans`` count characters.
    ``rewritten_at`` is the first turn, from 0, that made the template change
    earlier output, else null; spans then cover only the turns before it. A
    conversation is one training text, so it is brought together in one row.
    """

    @F.arrow_udf(f"formatted string, spans {_SPANS}, rewritten_at int")
    def render(conversations: pa.Array) -> pa.Array:
        rows = []
        for conversation in conversations.to_pylist():
            text, spans, rewritten = locate_turns(template, [(t["role"], t["text"]) for t in conversation])
            rows.append({"formatted": text, "spans": [dict(zip(("role", "start", "end", "text_start", "text_end"), s)) for s in spans], "rewritten_at": rewritten})
        span = pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("start", "end", "text_start", "text_end"))])
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("spans", pa.list_(span)), ("rewritten_at", pa.int32())]))

    row = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return grouped.select("conv_id", render("turns").alias("r")).select("conv_id", "r.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted text of each conversation holds.

    Everything is cut from ``formatted`` by its spans: ``turns_sha256`` over
    role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` over the assistant texts, which are what a model is trained
    to produce.
    """
    def text(s: Column) -> Column:
        return unescaped(F.substring(F.col("formatted"), s["text_start"] + 1, s["text_end"] - s["text_start"]))

    every = F.transform("spans", lambda s: F.concat(s["role"], F.lit("\n"), text(s), F.lit("\n")))
    loss = F.transform(F.filter("spans", lambda s: s["role"] == "assistant"), text)
    return formatted.withColumns({"every": F.array_join(every, ""), "loss": F.array_join(loss, "")}).select(
        "conv_id",
        F.size("spans").cast("long").alias("n_turns"),
        F.sha2("every", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "rewritten_at",
    )
