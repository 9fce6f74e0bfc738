import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tarnview.llm.components import connected_components
from tarnview.llm.minhash import SimilarityConfig
from tarnview.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, words
from tests.support import to_multiset, frame


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(texts, similarity):
    shingle_size = similarity.shingle_words
    shingles = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    threshold = Fraction(str(similarity.threshold))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = reference_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def make_near_duplicate_texts():
    """Generate clusters above and below the threshold, a transitive chain, and texts with shared boilerplate."""
    rng = random.Random(0)

    def apply_random_edits(original, num_edits):
        tokens = list(original)
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(40)}"
        return " ".join(tokens)

    cluster_texts = [
        apply_random_edits(words(cluster, 100), rng.randrange(5))
        for cluster, size in enumerate([2, 3, 5, 90])
        for _ in range(size)
    ]
    chain_texts = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 200, 7)
    ]
    boilerplate_texts = [
        f"{prose('passage', 120)} {prose(seed, rng.randrange(5, 40))}"
        for seed in range(100, 140)
    ]
    sizes = [("a", 22), ("a", 19), ("b", 22), ("b", 18)]
    boundary_texts = [
        " ".join(f"{prefix}{i}" for i in range(size)) for prefix, size in sizes
    ]
    long_text = prose("long", 30_000)
    texts = (
        cluster_texts
        + chain_texts
        + boilerplate_texts
        + boundary_texts
        + [long_text, long_text.upper() + " more"]
        + 2 * EDGE_CASE_TEXTS
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_weight"),
    [(SimilarityConfig(3, 0.85), 10_000), (SimilarityConfig(), 10**6)],
)
def test_clusters_match_brute_force_pairwise_comparison(
    spark, monkeypatch, similarity, block_weight
):
    monkeypatch.setattr("tarnview.llm.posting_lists.BLOCK_WEIGHT", block_weight)
    texts = make_near_duplicate_texts()
    assert to_multiset(
        mark_near_duplicates(documents(spark, texts), similarity).drop("text")
    ) == to_multiset(brute_force_near_duplicates(texts, similarity))


def test_keeps_one_row_per_cluster_despite_null_or_duplicate_ids_and_column_collisions(
    spark, as_if_large
):
    rows = [
        (None, prose(1)),
        (5, prose(1)),
        (5, prose(1)),
        (5, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
    ]
    docs_df = frame(spark, [*rows, (7, None), (7, None)], DOCUMENT_SCHEMA)
    deduped_df = drop_near_duplicates(
        docs_df.withColumns({"kept": lit("mine"), "node": lit(0)})
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*row, "mine", 0) for row in [rows[1], rows[3], rows[4], (7, None), (7, None)]
    )


def test_large_cluster_is_deduplicated_without_merging_posting_lists(
    spark, monkeypatch
):
    monkeypatch.delattr("tarnview.llm.near_duplicates.links_between_components")
    docs_df = spark.range(1500).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(prose(0)), "id").alias("text")
    )
    assert to_multiset(drop_near_duplicates(docs_df).select("doc_id")) == to_multiset(
        [(0,)]
    )


def test_finds_connected_components_using_only_contraction(spark, as_if_large):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(100, n) for n in range(101, 140)]
        + [(-5, -6), (-6, -5), (7, 7)]
    )
    actual = dict(
        connected_components(
            frame(spark, edges, "a bigint, b bigint"), last_links=0
        ).rows.collect()
    )
    expected = reference_connected_components(actual, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert len(set(actual.values())) == 3 and all(
        expected[node] == expected[label] for node, label in actual.items()
    )


def test_min_collisions_is_derived_from_miss_rate():
    assert SimilarityConfig(threshold=1).min_collisions == 128
    assert (
        SimilarityConfig(miss_rate=1e-9).min_collisions
        < SimilarityConfig(miss_rate=1e-3).min_collisions
        < 0.8 * 128
    )
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(coordinates=4)
