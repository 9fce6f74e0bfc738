"""Split conversations into training windows that fit a token budget.

Prefix sums give each turn its start and end token offsets within the conversation. Sliding frames
are sized to the budget and overlap by the history allowance, and a turn is new in the first frame
that contains its end offset. Turns are therefore assigned to windows arithmetically, and no task
needs to load an entire conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tarnview.llm.chat_template import CLOSE, OPEN, TEXT, TOKENS_PER_TURN, escape
from tarnview.llm.expressions import prefix_scan, text_or_empty, total
from tarnview.llm.staging import (
    ROW_ID,
    StagedData,
    stage_with_row_ids,
    running_row_index,
    scan,
    stage,
)
from tarnview.operators.ordered import RunningMin, Total
from tarnview.operators.skew import salted_join

SYSTEM, ASSISTANT = "system", "assistant"


def rough_token_count(text: Column) -> Column:
    """Estimate the token count without a tokenizer.

    Each run of up to four ASCII letters or digits is one token, as is any other non-whitespace character.
    """
    return regexp_count(text, lit(r"[A-Za-z0-9]{1,4}|\S"))


def format_windows(
    turns_df: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = rough_token_count,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows of complete turns.

    Each window repeats the conversation's leading system turn, if any, and up to ``history`` tokens
    of preceding turns as context. Each turn is new in exactly one window, and the loss mask covers
    only the text of new assistant turns. Turns are never truncated: a turn that does not fit
    alongside the system turn gets its own window, which exceeds ``budget``.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by a hash of role and text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no windows.

    Returns:
        One row per window, with ``conv_id``; ``first_turn``, the index of the first new turn in the
        conversation; ``text``; ``n_tokens``; ``n_repeated``, the number of leading turns repeated as
        context; and ``loss_spans``, with ``start`` and ``end`` offsets in code points.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive, and the history not negative")
    role = text_or_empty("role")
    body = escape(text_or_empty())
    staged_turns = stage_with_row_ids(
        turns_df.select(
            # Wrap the ID in a struct to make equality comparisons null-safe.
            struct(col("conv_id").alias("id")).alias("conversation"),
            struct(
                col("turn").isNull(),
                col("turn").alias("number"),
                xxhash64(role, text_or_empty()),
            ).alias("order"),
            role.alias("role"),
            body.alias("body"),
            (count_tokens(body).cast("bigint") + TOKENS_PER_TURN).alias("tokens"),
        )
    )
    assignments = _assign_turns_to_windows(
        stage(_with_token_offsets(staged_turns, budget, history))
    )
    contents_df = staged_turns.rows.select(ROW_ID, "role", "body", "tokens")
    joined_df = salted_join(
        assignments.rows, contents_df, [ROW_ID], row_count=assignments.count
    )
    sorted_turns = sort_array(
        collect_list(struct("index", "is_new", "role", "body", "tokens"))
    )
    return _render_windows(
        joined_df.groupBy("conversation", "first_turn").agg(sorted_turns.alias("turns"))
    )


def _with_token_offsets(
    staged_turns: StagedData, budget: int, history: int
) -> DataFrame:
    """Compute each turn's token offsets, relative to the end of the system turn, and its frame width and overlap."""
    tokens = col("tokens")
    opening_candidate = struct(
        "order", ROW_ID, when(col("role") == SYSTEM, tokens).alias("system_tokens")
    )
    cumulative_df = scan(
        staged_turns.rows.drop("body"),
        ["conversation"],
        ["order", ROW_ID],
        staged_turns.count,
        index=running_row_index(),
        through=Total(tokens),
        opening=RunningMin(opening_candidate),
    )
    system_tokens = coalesce("opening.system_tokens", lit(0))
    frame_width = greatest(budget - system_tokens, lit(1))
    return cumulative_df.select(
        ROW_ID,
        "conversation",
        "index",
        when(system_tokens > 0, col("opening")[ROW_ID]).alias("system_row"),
        (col("through") - system_tokens - tokens).alias("start"),
        (col("through") - system_tokens).alias("end"),
        frame_width.alias("width"),
        least(lit(history), floor(frame_width / 2)).alias("overlap"),
    )


def _first_frame_index(end_offset: Column) -> Column:
    """Return the index of the first frame that ends at or after ``end_offset``."""
    stride = col("width") - col("overlap")
    return call_function(
        "div", greatest(end_offset - col("overlap") - 1, lit(0)), stride
    )


def _assign_turns_to_windows(offsets: StagedData) -> StagedData:
    """Return turn-to-window assignments with ``conversation``, ``first_turn``, ``index``, ``is_new`` and `ROW_ID`."""
    start = greatest("start", lit(0))
    end = col("end")
    frame = _first_frame_index(col("end"))
    # A turn that starts before its frame would overflow it, so it gets its own window.
    overflows_frame = start < frame * (col("width") - col("overlap"))
    windows_df = offsets.rows.groupBy(
        "conversation", "system_row", "width", "overlap", frame, overflows_frame
    ).agg(
        F.min("index").alias("first_turn"),
        least(
            F.min(start),
            greatest(F.min(start) - col("overlap"), F.max(end) - col("width")),
        ).alias("since"),
        F.max(end).alias("until"),
    )
    frames = explode(
        sequence(_first_frame_index(col("since")), _first_frame_index(col("until")))
    ).alias("frame")
    turns_df = offsets.rows.filter(end > 0).select(
        ROW_ID, "conversation", "index", "start", "end", frame.alias("frame")
    )
    matched_df = (
        windows_df.select("conversation", "first_turn", "since", "until", frames)
        .join(turns_df, ["conversation", "frame"])
        .filter((start >= col("since")) & (end <= col("until")))
        .select("conversation", "first_turn", "index", ROW_ID)
    )
    system_df = windows_df.filter(col("system_row").isNotNull()).select(
        "conversation", "first_turn", lit(0), "system_row"
    )
    return stage(
        matched_df.union(system_df).withColumn(
            "is_new", col("index") >= col("first_turn")
        )
    )


def _render_windows(windows_df: DataFrame) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return concat(lit(OPEN), escape(turn.role), lit(TEXT), turn.body, lit(CLOSE))

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        body_end = turn_end - len(CLOSE)
        is_target = turn.is_new & (turn.role == ASSISTANT)
        return when(
            is_target,
            struct(
                (body_end - length(turn.body)).alias("start"), body_end.alias("end")
            ),
        )

    turns = col("turns")
    rendered_turns = col("pieces")
    turn_ends = prefix_scan(
        transform(rendered_turns, lambda turn_text: length(turn_text))
    )
    return windows_df.withColumn("pieces", transform(turns, render_turn)).select(
        col("conversation.id").alias("conv_id"),
        "first_turn",
        array_join(rendered_turns, "").alias("text"),
        total(turns.tokens).alias("n_tokens"),
        size(F.filter(turns.is_new, lambda is_new: ~is_new)).alias("n_repeated"),
        array_compact(zip_with(turns, turn_ends, get_loss_span)).alias("loss_spans"),
    )
