"""Best-fit decreasing packing of pieces into sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so the packing of the whole corpus depends only on the
length histogram. Spark computes the histogram, the driver packs it into runs, and Spark assigns each
piece by its rank among pieces of the same length. The result matches a single global best-fit
decreasing pass, while the size of the plan depends only on the capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarnview.llm.staging import (
    ROW_ID,
    join_by_row_id,
    stage_with_row_ids,
    running_row_index,
    scan,
)


class PackingRun(NamedTuple):
    """Equal-length ``pieces``, assigned ``per_sequence`` at a time to consecutive sequences at offset ``filled``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    filled: int


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity with a segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, sequences: range) -> None:
        """Register ``sequences`` with a remaining capacity of ``free_space``."""
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of sequences with the least remaining capacity that fits ``length``, in logarithmic time."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._by_room[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_runs(
    counts_by_length: Mapping[int, int], capacity: int
) -> Iterator[PackingRun]:
    """Yield best-fit decreasing runs. A sequence remains the best fit for a length until no more such pieces fit."""
    sequences = OpenSequences(capacity)
    sequences.put(capacity, range(sum(counts_by_length.values())))
    for length, count in sorted(counts_by_length.items(), reverse=True):
        num_assigned = 0
        while num_remaining := count - num_assigned:
            free_space, best_fit = sequences.take_tightest(length)
            per_sequence = min(free_space // length, num_remaining)
            num_sequences = min(len(best_fit), num_remaining // per_sequence)
            yield PackingRun(
                length,
                num_assigned,
                num_sequences * per_sequence,
                best_fit.start,
                per_sequence,
                capacity - free_space,
            )
            sequences.put(free_space, best_fit[num_sequences:])
            sequences.put(free_space - per_sequence * length, best_fit[:num_sequences])
            num_assigned += num_sequences * per_sequence


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    id_cols: Sequence[str] = ("doc_id", "piece"),
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Both start at 0 and leave no gaps. Pieces of equal length are ordered by a seeded hash of
    ``id_cols``, which may be null or duplicated; every row still gets a unique position. Pieces with a
    null or zero length use no capacity and get a null position. Any other length raises ``ValueError``.
    Existing columns with the added names are replaced. Empty input produces empty output.
    """
    staged_pieces = stage_with_row_ids(pieces)
    length = col("length")
    hashed = staged_pieces.rows.select(
        ROW_ID, length.cast("bigint"), xxhash64(lit(seed), *id_cols).alias("drawn")
    )
    valid_length = when(length.between(1, capacity), length)
    counts = dict(hashed.filter(length != 0).groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have a length outside 0 to {capacity}")

    runs = [run._asdict() for run in best_fit_runs(counts, capacity)]
    schema = pa.schema([(name, pa.int64()) for name in PackingRun._fields])
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(runs, schema)
    ).withColumnRenamed("length", "of")
    ranked = scan(
        hashed,
        ["length"],
        ["drawn", ROW_ID],
        staged_pieces.count,
        rank=running_row_index(),
    )
    rank_in_run = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    assigned = ranked.join(
        broadcast(plan),
        (length == col("of")) & rank_in_run.between(0, col("pieces") - 1),
        "left",
    )
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_run, per_sequence
    )
    offset = col("filled") + rank_in_run % per_sequence * length
    return join_by_row_id(
        staged_pieces,
        assigned.select(
            ROW_ID, sequence_id.alias("sequence_id"), offset.alias("offset")
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    pieces = col("pieces")
    return sequences.select(
        "sequence_id",
        flatten(pieces.ids).alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )
