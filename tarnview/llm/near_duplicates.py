"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed by every coordinate-value pair (token) of its signature. Similar nodes
   collide in at least `SimilarityConfig.min_collisions` posting lists, so their prefixes (each node's
   rarest tokens) must overlap. The long posting lists outside the prefixes are never merged.
3. Each node is compared with a representative, the most typical member of its posting lists. This
   connects groups of near duplicates with one comparison per member.
4. Posting lists that still span several components are merged in full, skipping connected pairs.

Every edge meets the minimum collision count and is verified on the full shingle sets. No posting list is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tarnview.llm.batches import make_text_udf
from tarnview.llm.components import connected_components, relabel
from tarnview.llm.expressions import let, total
from tarnview.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from tarnview.llm.posting_lists import (
    links_between_components,
    find_multi_component_lists,
)
from tarnview.llm.staging import (
    ROW_ID,
    StagedData,
    join_by_row_id,
    discard,
    stage_with_row_ids,
    stage,
)
from tarnview.operators.skew import salted_join


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is ``kept``.
    Exactly one row per component is kept, even if that row is duplicated; null ids sort last. Documents
    with null text or no words match nothing, and long documents are compared without truncation.
    Existing columns with these names are replaced. Empty input produces empty output.
    """
    staged_docs = stage_with_row_ids(docs)
    return join_by_row_id(staged_docs, _compute_dedup_results(staged_docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `mark_near_duplicates` keeps, with only their original columns."""
    staged_docs = stage_with_row_ids(docs)
    duplicates = _compute_dedup_results(staged_docs, similarity).filter(~col("kept"))
    return staged_docs.rows.join(duplicates, ROW_ID, "left_anti").drop(ROW_ID)


def _compute_dedup_results(
    staged_docs: StagedData, similarity: SimilarityConfig
) -> DataFrame:
    sketch_udf = make_text_udf(
        staged_docs.rows.sparkSession, similarity.sketches, SKETCH_SCHEMA
    )
    sketches = stage(
        staged_docs.rows.select(
            ROW_ID, "doc_id", sketch_udf("text").alias("sketch")
        ).select(ROW_ID, "doc_id", "sketch.*")
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_ID)
    has_words = col("n_shingles") > 0
    nodes = stage(
        sketches.rows.filter(has_words)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min(sort_key).alias("first"), first("signature").alias("signature"))
        .withColumn("node", col("first")[ROW_ID])
    )

    labeled = nodes.rows.select("fingerprint", "first", col("node").alias("component"))
    for labels in _label_nodes(nodes, staged_docs.rows, similarity):
        labeled = relabel(labeled, "component", labels, nodes.count)
    labeled = stage(labeled)
    discard(nodes)
    canonical_docs = labeled.rows.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_lookup = salted_join(
        labeled.rows.drop("first"),
        canonical_docs,
        ["component"],
        row_count=labeled.count,
    )
    documents = sketches.rows.drop("signature")
    matched = salted_join(
        documents.filter(has_words),
        canonical_lookup.drop("component"),
        ["fingerprint"],
        row_count=staged_docs.count,
    )
    all_docs = matched.unionByName(
        documents.filter(~has_words).withColumn("first", sort_key)
    )
    canonical = col("first")
    return all_docs.select(
        ROW_ID,
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        (col(ROW_ID) == canonical[ROW_ID]).alias("kept"),
    )


def _label_nodes(
    nodes: StagedData, docs: DataFrame, similarity: SimilarityConfig
) -> list[StagedData]:
    """Return label mappings that, applied in order, map each node to its connected component."""
    prefix_index = _build_prefix_index(nodes, docs, similarity)
    label_maps = [
        connected_components(_edges_to_representatives(prefix_index, similarity))
    ]
    low_bytes = transform(
        "signature", lambda token: (token.bitwiseAND(255) - 128).cast("tinyint")
    ).alias("low_bytes")
    members = prefix_index.rows.select(
        "node", "n_shingles", "prefix", "prefix_coordinates", low_bytes
    )
    members = relabel(
        members.withColumn("component", col("node")),
        "component",
        label_maps[0],
        prefix_index.count,
    )
    members = _stage_with_postings(members)
    posting_lists = stage(find_multi_component_lists(members.rows))
    if posting_lists.count:
        shingle_sets = prefix_index.rows.select("node", "shingles")
        label_maps.append(
            connected_components(
                links_between_components(
                    members, posting_lists.rows, shingle_sets, similarity
                )
            )
        )
    discard(prefix_index, members, posting_lists)
    return label_maps


def _build_prefix_index(
    nodes: StagedData, docs: DataFrame, similarity: SimilarityConfig
) -> StagedData:
    """Return the nodes that share enough tokens to have an edge, with their prefixes and full shingle sets.

    Tokens unique to one node are the rarest but cannot produce a match, so they are omitted from the prefix.
    """
    postings = nodes.rows.select("node", explode("signature").alias("token"))
    shared_tokens = stage(postings.groupBy("token").count().filter(col("count") > 1))
    shared_postings = salted_join(
        postings,
        shared_tokens.rows.hint("shuffle_hash"),
        ["token"],
        row_count=nodes.count * similarity.coordinates,
    )
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    num_extra_tokens = size("tokens") - similarity.min_collisions
    prefixes = stage(
        shared_postings.groupBy("node")
        .agg(tokens_by_frequency.alias("tokens"), F.sum("count").alias("typicality"))
        .filter(num_extra_tokens >= 0)
        .select(
            "node",
            "typicality",
            F.slice("tokens", 1, num_extra_tokens + 1).alias("prefix"),
        )
    )
    shingle_udf = make_text_udf(
        docs.sparkSession, similarity.shingle_sets, "array<bigint>"
    )
    texts = docs.select(col(ROW_ID).alias("node"), "text")
    coordinates = transform(
        "prefix", lambda token: array_position("signature", token).cast("smallint")
    )
    prefix_index = _stage_with_postings(
        prefixes.rows.join(nodes.rows.select("node", "n_shingles", "signature"), "node")
        .join(texts, "node")
        .withColumns(
            {"prefix_coordinates": coordinates, "shingles": shingle_udf("text")}
        )
        .drop("text")
    )
    discard(shared_tokens, prefixes)
    return prefix_index


def _stage_with_postings(nodes: DataFrame) -> StagedData:
    return stage(nodes, postings=coalesce(F.sum(size("prefix")), lit(0)))


def _edges_to_representatives(
    prefix_index: StagedData, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge from each node to the most frequent representative of its posting lists, if they are similar."""
    postings = prefix_index.rows.select(
        "node", "typicality", explode("prefix").alias("token")
    )
    representatives = postings.groupBy("token").agg(
        F.max(struct("typicality", "node")).alias("leader")
    )
    joined = salted_join(
        postings.drop("typicality"),
        representatives,
        ["token"],
        row_count=prefix_index.measured["postings"],
    )
    pair_counts = (
        joined.filter(col("node") != col("leader.node"))
        .groupBy("node", "leader")
        .count()
    )
    pairs = stage(
        pair_counts.groupBy("node")
        .agg(F.max(struct("count", "leader")).leader.node)
        .toDF("a", "b")
    )

    def select_node_features(side: str) -> DataFrame:
        return prefix_index.rows.select(
            "node", struct("n_shingles", "signature", "shingles")
        ).toDF(side, f"of_{side}")

    a, b = col("of_a"), col("of_b")
    collisions = total(
        zip_with(a.signature, b.signature, lambda x, y: (x == y).cast("int"))
    )
    meets_threshold = let(
        size(array_intersect(a.shingles, b.shingles)).cast("bigint"),
        lambda overlap: similarity.reached(
            overlap, a.n_shingles + b.n_shingles - overlap
        ),
    )
    candidates = salted_join(
        pairs.rows, select_node_features("b"), ["b"], row_count=pairs.count
    ).join(select_node_features("a"), "a")
    return candidates.filter(
        (collisions >= similarity.min_collisions) & meets_threshold
    ).select("a", "b")
