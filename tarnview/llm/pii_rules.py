"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    split,
    struct,
    transform,
    when,
)

from tarnview.llm.expressions import contains_any_char, let, find_matches, total


@dataclass(frozen=True)
class PiiRule:
    """A regex and validator for one kind of PII.

    Matches are leftmost and non-overlapping. A match that fails ``valid`` is dropped, not retried.

    Attributes:
        needs: Required substring. Texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str = ""

    def spans(self, text: Column) -> Column:
        matches = find_matches(
            when(text.contains(self.needs), text).otherwise(""), self.pattern
        )
        valid_matches = F.filter(matches, lambda match: self.valid(match.value))
        return transform(
            valid_matches, lambda match: span(self.kind, match.start, match.end)
        )


def span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct. Offsets are in code points, and ``end`` is exclusive."""
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def rule_spans(text: Column) -> Column:
    """Return the spans matched by all `RULES`, ordered by rule and then by start offset."""
    # Every rule requires a digit or an @, so one prefilter scan skips all four searches for texts with neither.
    prefiltered = when(contains_any_char(text, f"{digits}@"), text).otherwise("")
    return let(
        prefiltered,
        lambda search_text: concat(*(rule.spans(search_text) for rule in RULES)),
    )


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return regexp_count(value, lit("[0-9]")).between(min_digits, max_digits)


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = total(
        weighted, lambda product: when(product > 9, product - 9).otherwise(product)
    )
    return _has_digit_count(value, 16, 19) & (luhn_sum % 10 == 0)


# The possessive quantifiers and lookbehind guards do not change what matches. They keep matching
# linear and prevent stack overflows on long runs of letters or digits.
RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        needs="@",
    ),
    PiiRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiRule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _has_digit_count(value, 8, 15),
        needs="+",
    ),
)
