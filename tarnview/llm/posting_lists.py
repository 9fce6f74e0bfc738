"""Merge the posting lists of MinHash signature coordinates in tiles of bounded size.

Each list's members are hash-partitioned into blocks, and a tile is a pair of blocks. The component
with the largest weight in a list gets dedicated blocks, which are never compared with each other.
The cost of a large near-duplicate cluster is therefore its size times the number of members from
other components in its lists, rather than quadratic in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from tarnview.llm.batches import (
    from_list_array,
    concat_ranges,
    iter_range_chunks,
    run_bounds,
    to_list_array,
    rebatch_by_key,
)
from tarnview.llm.minhash import SimilarityConfig
from tarnview.llm.staging import StagedData
from tarnview.operators.skew import shuffle_partitions, salted_join

#: A member's weight is its shingle count plus `MEMBER_WEIGHT`. This limits a block to about
#: 1,000 members or 8 MB of shingle sets.
BLOCK_WEIGHT = 1_000_000
MEMBER_WEIGHT = 1_000

_PAIRS_PER_STEP = 8192
_ROWS_PER_MERGE = 2048


def find_multi_component_lists(members: DataFrame) -> DataFrame:
    """Return the posting lists that contain more than one ``component``, with their block counts."""
    weight = col("weight")
    largest = F.max(struct("weight", "component"))
    postings = members.select(
        explode("prefix").alias("token"), "component", "n_shingles"
    )
    weights = postings.groupBy("token", "component").agg(
        F.sum(col("n_shingles") + MEMBER_WEIGHT).alias("weight")
    )
    posting_lists = weights.groupBy("token").agg(
        largest.component.alias("main"),
        ceil(largest.weight / BLOCK_WEIGHT).alias("main_blocks"),
        ceil((F.sum(weight) - largest.weight) / BLOCK_WEIGHT).alias("other_blocks"),
    )
    return posting_lists.filter(col("other_blocks") > 0)


def links_between_components(
    members: StagedData,
    posting_lists: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all components that have similar members in a shared posting list."""
    num_partitions = shuffle_partitions(posting_lists.sparkSession)
    tiles = _assign_tiles(members, posting_lists, similarity).repartition(
        num_partitions, "tile"
    )
    candidates = tiles.sortWithinPartitions("tile", "side", "component").mapInArrow(
        partial(_count_collisions, similarity),
        "tile bigint, node bigint, component bigint, partners array<bigint>",
    )
    with_shingles = (
        candidates.join(shingle_sets, "node")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "node")
    )
    return with_shingles.mapInArrow(
        partial(_verify_candidates, similarity), "a bigint, b bigint"
    )


def _assign_tiles(
    members: StagedData, posting_lists: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each posting to every tile of its block. ``side`` is 0 for a self-paired block, else -1 or 1."""
    postings = members.rows.select(
        "node", "component", posexplode("prefix").alias("rank", "token")
    )
    postings = salted_join(
        postings, posting_lists, ["token"], row_count=members.measured["postings"]
    )
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    is_main = col("component") == col("main")
    block = when(is_main, other_blocks + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, other_blocks)
    )
    num_tiles = when(is_main, other_blocks).otherwise(other_blocks + col("main_blocks"))
    assignments = postings.groupBy("node").agg(
        collect_list(
            struct("token", "rank", block.alias("block"), num_tiles.alias("reach"))
        ).alias("places")
    )
    assigned = members.rows.join(assignments, "node").select("*", inline("places"))
    return assigned.withColumn(
        "facing", explode(sequence(lit(0), col("reach") - 1))
    ).select(
        xxhash64("token", least("block", "facing"), greatest("block", "facing")).alias(
            "tile"
        ),
        signum(col("block") - col("facing")).cast("tinyint").alias("side"),
        "node",
        "component",
        "n_shingles",
        "low_bytes",
        F.slice("prefix", 1, col("rank")).alias("rarer"),
        F.slice("prefix_coordinates", 1, col("rank")).alias("rarer_coordinates"),
    )


def _count_collisions(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        bounds = run_bounds(batch["tile"].to_numpy())
        for start, end in pairwise(bounds[run_bounds(bounds[:-1] // _ROWS_PER_MERGE)]):
            tiles = batch.slice(start, end - start)
            left, right = _find_candidate_pairs(tiles, similarity)
            candidate_rows = np.union1d(left, right)
            partners = to_list_array(
                tiles["node"].take(right),
                np.append(np.searchsorted(left, candidate_rows), len(left)),
            )
            yield tiles.select(["tile", "node", "component"]).take(
                candidate_rows
            ).append_column("partners", partners)


def _find_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the row pairs that meet ``min_collisions`` and whose rarest shared posting list is the current one.

    Collisions in unmerged lists are estimated from the signatures' low bytes, which can
    overcount but never undercount.
    """
    tile, side, component, size = (
        tiles[name].to_numpy() for name in ("tile", "side", "component", "n_shingles")
    )
    low_bytes = from_list_array(tiles["low_bytes"])[0].reshape(len(tiles), -1)
    tokens, offsets = from_list_array(tiles["rarer"])
    coordinates, columns = np.unique(
        from_list_array(tiles["rarer_coordinates"])[0], return_inverse=True
    )
    rarer_tokens = np.repeat(
        -1 - np.arange(len(tiles), dtype=np.int32)[:, None], len(coordinates), axis=1
    )
    rarer_tokens[np.repeat(np.arange(len(tiles)), np.diff(offsets)), columns] = (
        np.unique(tokens, return_inverse=True)[1]
    )

    # Skip the remaining rows of the same component, or of the same block if the tile has two blocks.
    starts = np.where(
        side == 0, _run_ends(tile, side, component), _run_ends(tile, side)
    )
    pairs = [np.empty((2, 0), np.int64)]
    for a, b in iter_range_chunks(starts, _run_ends(tile) - starts, _PAIRS_PER_STEP):
        sizes = size[a], size[b]
        is_eligible = (component[a] != component[b]) & similarity.reached(
            np.minimum(*sizes), np.maximum(*sizes)
        )
        a, b = a[is_eligible], b[is_eligible]
        is_rarest_shared = (
            rarer_tokens.take(a, axis=0) != rarer_tokens.take(b, axis=0)
        ).all(axis=1)
        a, b = a[is_rarest_shared], b[is_rarest_shared]
        collisions = (low_bytes.take(a, axis=0) == low_bytes.take(b, axis=0)).sum(
            axis=1, dtype=np.int16
        )
        pairs.append(np.stack([a, b])[:, collisions >= similarity.min_collisions])
    return np.concatenate(pairs, axis=1)


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    bounds = run_bounds(*columns)
    return np.repeat(bounds[1:], np.diff(bounds))


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = (
            batch.slice(start, end - start)
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy()))
        )
        edges = [
            edge for tile in tiles for edge in _find_spanning_edges(tile, similarity)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _find_spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield component edges verified by exact Jaccard similarity, skipping pairs that are already connected."""
    nodes = tile["node"].to_numpy()
    component = tile["component"].to_numpy().copy()
    partners, partner_offsets = from_list_array(tile["partners"])
    shingles, offsets = from_list_array(tile["shingles"])
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(unique_shingles), -1, np.int32)
    for row in np.flatnonzero(np.diff(partner_offsets)):
        candidates = np.searchsorted(
            nodes, partners[partner_offsets[row] : partner_offsets[row + 1]]
        )
        candidates = candidates[component[candidates] != component[row]]
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for matched_component in np.unique(
            component[
                candidates[
                    similarity.reached(
                        overlap, sizes[row] + sizes[candidates] - overlap
                    )
                ]
            ]
        ):
            yield component[row], matched_component
            component[component == matched_component] = component[row]
