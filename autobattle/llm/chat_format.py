"""Format conversations for training with any chat template, and mark what to learn.

A template is a function from turns ``(role, text)`` to a string.  It is used as
a black box: rendering one turn more at a time and comparing each output with
the one before shows which characters a turn added.  A template whose output
for more turns doesn't begin with its earlier output rewrites history (some
drop earlier thoughts, or move the system prompt).  Such conversations are
reported and get no spans, since a model would be trained on texts that it
never sees in use.

``instruction_template`` is a template whose output can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Span = tuple[int, int]
Template = Callable[[list[Turn]], str]

# A control string of the instruction template, with any backslashes after its bracket.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]|ROLE[ \]]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]|ROLE[ \]]))")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|\[ROLE (?P<role>[^\]]*)\] (?P<other>.*?) \[/ROLE\]", re.DOTALL
)


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like a control string."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[Turn]) -> str:
    """``<s>[INST] question [/INST] answer</s>``; turns of other roles name them."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            parts.append(f" {escape(text)}</s>")
        else:
            parts.append(f"[ROLE {quote(role, safe='')}] {escape(text)} [/ROLE]")
    return "".join(parts)


def read_instructions(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` rendered."""
    turns, at = [], len("<s>")
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if found is None:
            raise ValueError(f"no turn at character {at}")
        role = found.lastgroup if found["other"] is None else unquote(found["role"])
        turns.append((role, unescape(found[found.lastgroup])))
        at = found.end()
    return turns


@dataclass(frozen=True)
class Layout:
    """A rendered conversation: each turn's span and, inside it, that of the turn's text.

    ``rewritten_at`` is the first turn that changes earlier output when it is
    rendered, or doesn't show its text yet; the spans end before it.
    """

    formatted: str
    turns: list[Span]
    texts: list[Span]
    rewritten_at: int | None = None


def lay_out(template: Template, turns: list[Turn]) -> Layout:
    """Render every prefix of a conversation and locate its turns by comparison."""
    before = template([])
    spans, texts = [], []
    for i, (role, _) in enumerate(turns):
        after = template(turns[: i + 1])
        # Two texts that differ in their only character show where the turn's text begins, and what follows it.
        probe, other = (template([*turns[:i], (role, letter)]) for letter in "xy")
        start = len(before)
        while start < min(len(probe), len(other)) and probe[start] == other[start]:
            start += 1
        stop = len(after) - (len(probe) - start - 1)
        kept = all(text.startswith(before) for text in (after, probe, other))
        if not kept or start == len(probe) or stop < start or after[len(before) : start] != probe[len(before) : start] or after[stop:] != probe[start + 1 :]:
            return Layout(template(turns), spans, texts, i)
        spans.append((len(before), len(after)))
        texts.append((start, stop))
        before = after
    return Layout(before, spans, texts)


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, list[Turn]]]:
    rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"]))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        yield conv_id, [(role, text) for _, role, text in turns]


_SPANS = "array<struct<start:long,stop:long>>"
FORMATTED = f"conv_id long, formatted string, turn_spans {_SPANS}, loss_spans {_SPANS}, rewritten_at int"
ROWS_OUT = 500


def format_conversations(turns: DataFrame, template: Template = instruction_template, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render each conversation of ``(conv_id long, turn, role, text)``: one row with ``FORMATTED`` columns.

    Spans count code points of ``formatted``.  ``loss_spans`` cover the texts of
    the roles in ``learn``, as rendered, without what the template puts around
    them.  A conversation whose template rewrites history has
    ``rewritten_at`` (the first such turn, from 0) and null spans.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own.  A null role or text counts as empty.  Rows with
    a null ``conv_id`` are left out.  Other columns are ignored.  A task holds one
    conversation at a time.
    """
    ordered = (
        turns.where(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conv_id, conversation in _conversations(batches):
            out = lay_out(template, conversation)
            spans = learned = None
            if out.rewritten_at is None:
                spans = [{"start": a, "stop": b} for a, b in out.turns]
                learned = [{"start": a, "stop": b} for (role, _), (a, b) in zip(conversation, out.texts) if role in learn]
            rows.append((conv_id, out.formatted, spans, learned, out.rewritten_at))
            if len(rows) == ROWS_OUT:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    return ordered.select("conv_id", "role", "text").mapInPandas(render, FORMATTED)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["conv_id", "formatted", "turn_spans", "loss_spans", "rewritten_at"])
    return out.astype({"conv_id": "int64", "rewritten_at": "Int32"})
