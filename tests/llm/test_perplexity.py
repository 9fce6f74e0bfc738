import math
import re
from collections import Counter, defaultdict
from itertools import product
from operator import itemgetter
from statistics import median

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tarnview.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, _ModelShard
from tarnview.llm.ngram_shards import (
    BEGIN,
    Packet,
    iter_packets,
    batch_packets,
    partition_into_packets,
    sum_by_key,
)
from tarnview.llm.perplexity_filter import held_out_perplexity, threshold_by_language
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_records,
    words,
)
from tests.support import to_multiset, frame

ID = itemgetter("doc_id")
TRAINING_TEXTS = [prose(seed) for seed in range(60)] + ["ka lo, ka lo, mi!", None]


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in self.split(text))
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown_words = len(word_counts) - len(self.known)
        trigrams = Counter(ngram for text in texts for ngram in self.trigrams(text))
        bigrams = Counter(ngram[1:] for ngram in trigrams)
        self.after = defaultdict(Counter)
        self.discounts = {}
        for context_size, ngrams in enumerate(
            [Counter(ngram[1:] for ngram in bigrams), bigrams, trigrams]
        ):
            for ngram, count in ngrams.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(ngrams.values())
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimated = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            self.discounts[context_size] = [
                0,
                *(estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS),
            ]

    @staticmethod
    def split(text):
        return re.findall(
            rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+", (text or "").encode().lower()
        )

    def trigrams(self, text):
        tokens = [
            "<s>",
            "<s>",
            *(word if word in self.known else "<unk>" for word in self.split(text)),
            "</s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        next_counts = self.after[context]
        discounts = self.discounts[len(context)]
        if not next_counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            next_counts[word]
            - discounts[min(next_counts[word], 3)]
            + backoff_mass * lower_order_prob
        ) / next_counts.total()

    def perplexity(self, text):
        probabilities = [
            self.probability(ngram[:2], ngram[2])
            / (self.unknown_words + 1 if ngram[2] == "<unk>" else 1)
            for ngram in self.trigrams(text)
        ]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey.fit(documents(spark, TRAINING_TEXTS), words_per_shard=1000)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS)
    for context in [("<s>", "<s>"), (b"ka", b"lo"), ("<unk>", b"mi")]:
        probabilities = [
            reference.probability(context, word)
            for word in [*reference.known, "<unk>", "</s>"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_sharded_perplexity_matches_reference_model(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[:3],
        *map(prose, range(100, 110)),
        "KA lo, zz ka",
        "ka lo " * 1500,
    ]
    rows = [*enumerate(texts), (None, prose(7)), (None, prose(7)), (0, prose(8))]
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"perplexity": lit("old"), "key": lit(1)}
    )
    actual = collect_records(model.with_perplexity(docs_df, passes=2))
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS)
    assert to_multiset((row["doc_id"], row["text"]) for row in actual) == to_multiset(
        rows
    )
    for row in actual:
        assert row["perplexity"] == pytest.approx(
            reference.perplexity(row["text"]), rel=1e-5
        )


def test_large_vocabulary_retains_all_words_seen_twice(spark):
    rare_texts = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in range(0, 270_000, 1000)
    ]
    train_texts = [*TRAINING_TEXTS, *rare_texts, *rare_texts]
    texts = [
        rare_texts[0],
        rare_texts[-1],
        "w7 w5 w269999 ka",
        "never seen before",
        prose(100),
    ]
    scored_df = KneserNey.fit(documents(spark, train_texts)).with_perplexity(
        documents(spark, texts)
    )
    actual = [row["perplexity"] for row in sorted(collect_records(scored_df), key=ID)]
    assert actual == pytest.approx(
        list(map(ReferenceKneserNeyModel(train_texts).perplexity, texts)), rel=1e-5
    )


def test_packets_round_trip_word_ids_of_any_bit_width():
    ngrams = list(product([2**64 - 1, 5, 2**40, 0, 2**18], repeat=3))
    keys, counts = sum_by_key(
        [(np.array(ngrams * 2, np.uint64).T, np.ones(2 * len(ngrams), np.int64))]
    )
    keys, (counts,) = Packet.of(0, 0, keys, counts).open()
    assert list(map(tuple, keys.T.tolist())) == sorted(ngrams) and set(counts) == {2}


@given(
    st.lists(
        st.tuples(
            st.integers(0, 4), *[st.integers(0, 2) | st.integers(0, 2**64 - 1)] * 3
        ),
        max_size=40,
    )
)
def test_keys_are_partitioned_by_shard_and_stably_sorted(rows):
    shard_ids, *keys = np.array(rows, np.uint64).reshape(-1, 4).T
    actual = []
    for packet in iter_packets(
        [
            partition_into_packets(
                0, shard_ids.astype(np.uint8), keys, np.arange(len(rows))
            )
        ]
    ):
        ngrams, (indices,) = packet.open()
        actual += [
            (packet.shard, *ngram, index)
            for ngram, index in zip(ngrams.T.tolist(), indices.tolist())
        ]
    assert actual == sorted((*row, index) for index, row in enumerate(rows))


def test_small_packets_are_grouped_into_size_limited_batches():
    packets = [Packet(shard, 0, 0, bytes(1000), b"") for shard in range(3000)]
    batches = list(batch_packets(packets))
    assert list(iter_packets(batches)) == packets
    assert len(batches) == 3


def test_scoring_deduplicates_bigram_lookups_and_skips_trigrams_of_unseen_bigrams(
    model, monkeypatch
):
    tables_by_shard = defaultdict(dict)
    for row in model.pairs.rows.union(model.lower_orders.rows).collect():
        tables_by_shard[row.shard][row.kind] = Packet(*row)
    shards = [
        _ModelShard(model.pair_discounts, tables) for tables in tables_by_shard.values()
    ]
    lookups, get_indexer = [], pd.Index.get_indexer
    monkeypatch.setattr(
        pd.Index,
        "get_indexer",
        lambda index, keys: lookups.extend(keys) or get_indexer(index, keys),
    )

    trigrams = np.array(
        [(BEGIN, BEGIN, BEGIN), *((2**40, 2**40, word) for word in range(1000))],
        np.uint64,
    ).T
    scores = sum(shard.score(trigrams) for shard in shards)
    assert scores[0] < 0 and not scores[1:].any()
    assert len(lookups) == 2 * len(shards) + 1


def test_filter_drops_only_corrupted_text_without_bias_toward_training_text(spark):
    # Corrupt the text by reversing each word and appending a symbol.
    corrupted_texts = [
        " ".join(word[::-1] + "#" for word in words(seed, 80)) for seed in range(10)
    ]
    docs_df = documents(spark, [*map(prose, range(90)), *corrupted_texts]).withColumn(
        "lang", lit("xx")
    )
    actual = sorted(
        collect_records(
            threshold_by_language(
                held_out_perplexity(docs_df, docs_df.where("doc_id < 60")), 0.9
            )
        ),
        key=ID,
    )
    assert [row["kept"] for row in actual] == [True] * 90 + [False] * 10
    train_median, unseen_median = (
        median(row["perplexity"] for row in rows)
        for rows in (actual[:60], actual[60:90])
    )
    assert train_median == pytest.approx(unseen_median, rel=0.25)


def test_quantiles_are_computed_per_language_and_ties_are_treated_equally(
    spark, any_size
):
    expected = [
        *(
            ("low", 10.0 + n, ["head", "middle", "tail"][n // 2], n < 3)
            for n in range(6)
        ),
        *((None, 500.0, "head", True) for _ in range(5)),
        (None, 900.0, "tail", False),
    ]
    scored_df = frame(
        spark,
        [(*row[:2], "old") for row in expected],
        "lang string, perplexity double, band string",
    )
    assert to_multiset(threshold_by_language(scored_df, 0.5)) == to_multiset(expected)
    relaxed_df = threshold_by_language(
        scored_df, 0.5, trusted=scored_df.where("perplexity = 14")
    )
    assert to_multiset(
        relaxed_df.where("NOT kept").select("perplexity")
    ) == to_multiset([(15,), (900,)])
