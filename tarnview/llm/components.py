"""Connected components by iterative local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tarnview.llm.batches import ship_package
from tarnview.llm.staging import StagedData, discard, stage
from tarnview.operators.skew import salted_join

#: Contraction stops when at most this many edges (8 MB) remain. A single task processes the rest.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges_df: DataFrame, last_links: int = MAX_LOCAL_EDGES
) -> StagedData:
    """Return ``node`` and ``component`` for an undirected edge list with integer endpoints ``a`` and ``b``.

    Each component is identified by one of its node IDs. Each iteration merges every node into its
    neighbour with the lowest random priority. This shrinks any graph by a constant factor, so long
    chains need only a logarithmic number of iterations. Edges of high-degree nodes are aggregated
    map-side.
    """
    ship_package(edges_df.sparkSession)
    edges = stage(_deduplicate_edges(edges_df))
    mappings = []
    while edges.count > last_links:
        node_edges_df = edges.rows.select(
            explode(array("a", "b")).alias("node"), "a", "b"
        )
        endpoints = (
            struct(
                xxhash64(c, lit(len(mappings))).alias("priority"), col(c).alias("id")
            )
            for c in "ab"
        )
        mapping = stage(
            node_edges_df.groupBy("node").agg(
                F.min(least(*endpoints))["id"].alias("component")
            )
        )
        contracted = stage(
            _deduplicate_edges(
                relabel(
                    relabel(edges.rows, "a", mapping, edges.count),
                    "b",
                    mapping,
                    edges.count,
                )
            )
        )
        mappings.append(mapping)
        discard(edges)
        edges = contracted

    labels = stage(
        edges.rows.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    for mapping in reversed(mappings):
        previous_labels = labels
        labels = stage(relabel(mapping.rows, "component", labels, mapping.count))
        discard(previous_labels, mapping)
    discard(edges)
    return labels


def relabel(
    df: DataFrame, node_col: str, labels: StagedData, row_count: int
) -> DataFrame:
    """Replace the node IDs in ``node_col`` with their component IDs. Unlabelled nodes are unchanged."""
    if not labels.count:
        return df
    lookup_df = labels.rows.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    joined_df = salted_join(df, lookup_df, [node_col], "left", row_count=row_count)
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).select(
        *df.columns
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_df.filter(col("a") != col("b")).distinct()


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoint_indices = endpoint_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while ((endpoint_roots := parents[endpoint_indices])[0] != endpoint_roots[1]).any():
        np.minimum.at(parents, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
