"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

The benchmark is processed in blocks of bounded size, with two passes over the corpus per block. The
first counts the block's shingles to rank them by frequency, and the second joins the corpus with the
broadcast `WindowIndex`. Documents are never shuffled, so duplicates and common passages cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    floor,
    length,
    size,
    sort_array,
    struct,
)

from tarnview.llm.batches import (
    concat_ranges,
    iter_range_chunks,
    ship_package,
    iter_text_chunks,
    make_text_udf,
    to_list_array,
)
from tarnview.llm.expressions import text_or_empty
from tarnview.llm.staging import ROW_ID, discard, stage_with_row_ids, scan, stage
from tarnview.llm.window_index import WindowIndex, Windows
from tarnview.llm.words import SPLIT_ON_PUNCTUATION, Words
from tarnview.operators.ordered import Total

#: Bytes of benchmark text per block. Items are assigned by start offset, so the last one may overrun it.
#: A block's index is about ten times this size.
BLOCK_BYTES = 8 << 20

_ITEMS_PER_STEP = 1_000_000


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words`` and the sorted arrays ``hit_words`` (zero-based word positions) and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A window is ``window_words`` consecutive words of a benchmark item's ``text``, or the entire text
    if it is shorter. It matches a document span of the same length if at least a ``containment``
    fraction of its shingles appear at the same positions, so 1 requires every word to match. All
    words in a matching span count as hits. Words are compared by their 64-bit hashes.

    Null texts have no words. Each row is evaluated independently on its full text, so duplicate rows
    get identical results. Item IDs are deduplicated, and an item with a null ``item_id`` produces
    hits but is not listed. An empty benchmark produces no hits, and empty input produces an empty
    result. Existing columns with the same names as the added ones are overwritten.
    """
    hits = col(ROW_ID)
    columns = {
        "n_words": hits.n_words,
        **{name: sort_array(hits[name]) for name in ("hit_words", "item_ids")},
    }
    return (
        _with_hits(docs_df, benchmark_df, window_words, containment, block_bytes)
        .withColumns(columns)
        .drop(ROW_ID)
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents for which `mark_contamination` finds no hits, preserving the input schema."""
    marked_df = _with_hits(
        docs_df, benchmark_df, window_words, containment, block_bytes
    )
    return marked_df.filter(size(col(ROW_ID).hit_words) == 0).drop(ROW_ID)


def _with_hits(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int,
    containment: float,
    block_bytes: int,
) -> DataFrame:
    """Add the merged results of all benchmark blocks as a struct in the `ROW_ID` column."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and the containment must lie in (0, 1]"
        )
    items = stage_with_row_ids(
        benchmark_df.select(
            "item_id", text_or_empty().cast("binary").alias("text")
        ).distinct()
    )
    offsets_df = scan(
        items.rows,
        [],
        [ROW_ID],
        items.count,
        before=Total(length("text") + 8, inclusive=False),
    )
    blocks = stage(
        offsets_df.withColumn("block", floor(col("before") / block_bytes)),
        last=F.max("block"),
    )
    marked_df = previous_staged = None
    for block_id in range((blocks.measured["last"] or 0) + 1):
        hits = _hits_column(
            docs_df,
            blocks.rows.filter(col("block") == block_id),
            window_words,
            containment,
        )
        if marked_df is None:
            marked_df = docs_df.withColumn(ROW_ID, hits)
            continue
        staged = stage(marked_df)
        if previous_staged:
            discard(previous_staged)
        previous_staged, temp_col = staged, f"{ROW_ID}_new"
        merged = (
            array_union(col(ROW_ID)[name], col(temp_col)[name]).alias(name)
            for name in ("hit_words", "item_ids")
        )
        marked_df = (
            staged.rows.withColumn(temp_col, hits)
            .withColumn(ROW_ID, struct(f"{ROW_ID}.n_words", *merged))
            .drop(temp_col)
        )
    discard(items, blocks)
    return marked_df


def _hits_column(
    docs_df: DataFrame, items_df: DataFrame, window_words: int, containment: float
) -> Column:
    spark = docs_df.sparkSession
    block = items_df.select("item_id", "text").toArrow()
    windows = Windows.of(block["text"].to_pylist(), window_words)
    index = WindowIndex.of(windows, _shingle_frequencies(docs_df, windows), containment)
    index_bc = spark.sparkContext.broadcast(
        (index, block["item_id"].combine_chunks().dictionary_encode())
    )
    id_type = items_df.schema["item_id"].dataType.simpleString()
    result_schema = f"n_words bigint, hit_words array<int>, item_ids array<{id_type}>"
    return make_text_udf(
        spark, partial(_probe_benchmark_index, index_bc), result_schema
    )("text")


def _shingle_frequencies(docs_df: DataFrame, windows: Windows) -> np.ndarray:
    """Count how often each shingle in ``windows`` occurs in the corpus."""
    shingles, _ = windows.shingles()
    ship_package(docs_df.sparkSession)
    shingles_bc = docs_df.sparkSession.sparkContext.broadcast(shingles)
    counts_df = docs_df.select("text").mapInArrow(
        partial(_count_shingles, shingles_bc), "shingle bigint, times bigint"
    )
    totals = counts_df.groupBy("shingle").agg(F.sum("times").alias("times")).toArrow()
    shingles_bc.unpersist()
    frequencies = np.zeros(len(shingles.hashes), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["times"].to_numpy()
    return frequencies


def _count_shingles(
    shingles: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            _, shingle_ids = shingles.value.find(Words.of(texts, SPLIT_ON_PUNCTUATION))
            yield pa.record_batch(
                list(np.unique(shingle_ids, return_counts=True)), ["shingle", "times"]
            )


def _probe_benchmark_index(shared: Broadcast, texts: list[bytes]) -> pa.Array:
    index, item_ids = shared.value
    windows = index.windows
    words = Words.of(texts, SPLIT_ON_PUNCTUATION)
    id_codes = item_ids.indices.fill_null(-1).to_numpy()
    id_count = max(len(item_ids.dictionary), 1)
    is_hit = np.zeros(len(words.hashes), bool)
    text_item_keys = np.empty(0, np.int64)
    for starts, matched_windows in index.occurrences(words):
        is_hit[concat_ranges(starts, windows.sizes[matched_windows])] = True
        text_idx, window_idx = np.divmod(
            np.unique(words.text_at(starts) * len(windows.starts) + matched_windows),
            len(windows.starts),
        )
        item_starts = windows.item_bounds[window_idx]
        for pair_idx, item_pos in iter_range_chunks(
            item_starts,
            windows.item_bounds[window_idx + 1] - item_starts,
            _ITEMS_PER_STEP,
        ):
            codes = id_codes[windows.items[item_pos]]
            text_item_keys = np.union1d(
                text_item_keys, (text_idx[pair_idx] * id_count + codes)[codes >= 0]
            )

    hits = np.flatnonzero(is_hit)
    word_positions = (hits - words.bounds[words.text_at(hits)]).astype(np.int32)
    text_idx, codes = np.divmod(text_item_keys, id_count)
    columns = {
        "n_words": pa.array(words.counts),
        "hit_words": to_list_array(word_positions, np.searchsorted(hits, words.bounds)),
        "item_ids": to_list_array(
            item_ids.dictionary.take(codes),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
