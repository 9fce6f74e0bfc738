"""String and array column expressions that run in near-linear time in the input length."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

_UTF32_BOM = b"\x00\x00\xfe\xff"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, without letting filter pushdown evaluate the struct twice."""
    inlined = inline(F.array(struct_col))
    field_names = df.select(inlined).columns
    replaced_cols = [df[name] for name in df.columns if name.lower() in field_names]
    return df.select("*", inlined).drop(*replaced_cols)


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` as a single query plan node. ``values`` must not be empty."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integer results of applying ``func`` to each array element."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute an inclusive prefix scan in ``log2(size)`` passes, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def contains_any_char(text: Column, char_class: str) -> Column:
    """Check whether ``text`` contains a character in ``char_class``.

    Uses a single anchored scan instead of retrying the regex at every position.
    """
    return text.rlike(rf"\A(?>[^{char_class}]*)[{char_class}]")


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not produce empty matches.

    Each match is a struct of ``start``, ``end`` (code point offsets, end exclusive) and ``value``.
    If ``context_chars`` is set, ``before`` and ``after`` contain up to that many surrounding
    characters, stopping at the adjacent match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            fields = [
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            ]
            if context_chars:
                fields.append(right(gaps[i], lit(context_chars)).alias("before"))
                fields.append(left(gaps[i + 1], lit(context_chars)).alias("after"))
            return struct(*fields)

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths), build_match)

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        ),
    )


def find_match_ends(text: Column, pattern: str, match_indices: Column) -> Column:
    """Return the ``end`` offsets of the `find_matches` results at ``match_indices``.

    Indices must be zero-based, distinct and ascending. The other matches only have their lengths
    computed, once each, which is much cheaper than computing offsets for all of them.
    """

    def compute_ends(segments: Column, indices: Column) -> Column:
        def compute_offset_delta(match_index: Column, i: Column) -> Column:
            segment_indices = sequence(
                coalesce(get(indices, i - 1) + 1, lit(0)), match_index
            )
            return total(segment_indices, lambda j: length(segments[j])).cast("int")

        return prefix_scan(transform(indices, compute_offset_delta))

    match_segments = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{pattern})"), 0)
    return let(
        match_segments,
        lambda segments: let(
            match_indices, lambda indices: compute_ends(segments, indices)
        ),
    )


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` slices ``text`` by code point offsets.

    The fixed-width UTF-32 encoding avoids scanning from the start of the text for each slice.
    """

    def bind_slicer(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), slice_bytes), "UTF-32")

        return body(slice_text)

    return let(encode(text, "UTF-32"), bind_slicer)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each ``[start, end)`` span in ``text``. Overlapping spans are merged and use the first replacement."""

    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        slicer: Callable[[Column, Column], Column],
    ) -> Column:
        segments = transform(
            sorted_spans,
            lambda span, i: when(
                span.start >= max_ends[i],
                concat(slicer(max_ends[i], span.start), span.put),
            ),
        )
        return concat(
            array_join(segments, ""), slicer(element_at(max_ends, -1), length(text))
        )

    def replace(sorted_spans: Column) -> Column:
        running_max = prefix_scan(
            concat(F.array(lit(0)), sorted_spans["end"]), greatest
        )
        return let(
            running_max,
            lambda max_ends: with_text_slicer(
                text, lambda slicer: rebuild_text(sorted_spans, max_ends, slicer)
            ),
        )

    replacement_spans = transform(
        spans,
        lambda span: struct(
            span.start.alias("start"),
            span.end.alias("end"),
            replacement(span).alias("put"),
        ),
    )
    return when(size(spans) > 0, let(sort_array(replacement_spans), replace)).otherwise(
        text
    )
