"""The chat template ``<turn>role<text>text</turn>``, with reversible escaping of its control tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, split, struct, transform

from tarnview.llm.expressions import with_text_slicer

OPEN, TEXT, CLOSE = "<turn>", "<text>", "</turn>"

#: Template overhead per turn: three control tokens plus the role.
TOKENS_PER_TURN = 4

_CONTROL_PATTERN = "(?=/?turn>|text>)"


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of every control token, including already escaped ones."""
    return regexp_replace(text, rf"<(\\*+){_CONTROL_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, rf"<\\(\\*+){_CONTROL_PATTERN}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with ``role`` and ``text`` fields."""

    def parse_turn(parts: Column) -> Column:
        return struct(
            unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text")
        )

    turns = F.filter(split(formatted, CLOSE), lambda turn: turn != "")
    return transform(
        transform(turns, lambda turn: split(turn, f"{OPEN}|{TEXT}")), parse_turn
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss mask span."""
    return with_text_slicer(
        formatted,
        lambda slicer: transform(
            spans, lambda span: unescape(slicer(span.start, span.end))
        ),
    )
