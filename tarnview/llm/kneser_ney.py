"""A distributed interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Counts are sharded by bigram, similar to Brants et al. (2007). For a trigram ``u v w``::

    p(w | u v) = backoff(u v) * (surplus(u v w) + p(w | v))
               = backoff(u v) * gain(u v w) * backoff(v) * p(w)

The last two factors each depend on one word and are applied when a text is joined with the vocabulary.
The gain is 1 unless ``v w`` was observed, so the shard of ``v w`` only needs the words of its own bigrams.
That shard also applies ``backoff(v w)`` for the next word. No word or n-gram table is collected
to the driver, so their size is not limited by driver memory.

Words are runs of letters and digits or runs of ASCII punctuation, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    log,
    pmod,
    rint,
    sequence,
    when,
    xxhash64,
)

from tarnview.llm import ngram_shards as sharded
from tarnview.llm import vocabulary
from tarnview.llm.batches import run_bounds, ship_package
from tarnview.llm.expressions import long_array_literal
from tarnview.llm.ngram_shards import (
    BEGIN,
    END,
    FIRST_WORD,
    PACKET_SCHEMA,
    UNKNOWN,
    Packet,
)
from tarnview.llm.staging import ROW_ID, StagedData, discard, stage
from tarnview.operators.skew import shuffle_partitions

#: Discounts for counts of 1, 2, and 3 or more, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNTS, _BACKOFFS, _SURPLUSES, _LOWER_ORDERS, _REQUESTS, _TEXT_KEYS, _ANSWERS = range(
    7
)
_FIXED_POINT_SCALE = 1_000_000
_BIGRAM_STATISTICS = (
    "total",
    "once",
    "twice",
    "thrice",
    "four_times",
    "followers",
    "predecessors",
)


@dataclass(frozen=True)
class KneserNey:
    """A trained model whose tables are stored as packets in the scratch directory.

    Attributes:
        words: The id and weight of each word. The weight is ``log(p(w) * backoff(w))`` scaled by 1e6.
        pairs: The backoffs and surpluses, sharded by bigram.
        lower_orders: The total, backoff and probability of the words in each bigram shard.
        marks: The weights of the special tokens `BEGIN`, `END` and `UNKNOWN`.
    """

    words: StagedData
    pairs: StagedData
    lower_orders: StagedData
    shards: int
    pair_discounts: np.ndarray
    marks: dict[int, int]

    @classmethod
    def fit(cls, train_df: DataFrame, words_per_shard: int = 1_500_000) -> KneserNey:
        """Fit the model on all trigrams of a trusted corpus, without pruning.

        The vocabulary contains every word that occurs at least twice, with no size cap. The remaining
        words split the probability of the unknown token, so rare noise does not score as fluent text.
        """
        spark = train_df.sparkSession
        texts = train_df.select(xxhash64("text").alias("key"), "text")
        ship_package(spark)
        is_known = col("times") > 1
        word_counts = stage(
            vocabulary.count_words(texts),
            tokens=F.sum("times"),
            known=count_if(is_known),
        )
        vocab_size = word_counts.measured["known"] or 0
        shards = max(
            (word_counts.measured["tokens"] or 0) // words_per_shard + 1,
            shuffle_partitions(spark),
        )
        word_ids = stage(
            vocabulary.assign_word_ids(word_counts.rows.where(is_known), shards)
        )
        discard(word_counts)

        unweighted_vocab = vocabulary.entries(
            word_ids.rows.withColumn("weight", lit(0))
        )
        bigrams = _build_bigram_tables(
            vocabulary.encode(texts, unweighted_vocab, shards), shards
        )
        schema = ", ".join(
            f"{name} bigint" for name in ("shard", "word", *_BIGRAM_STATISTICS)
        )
        statistics = stage(
            bigrams.rows.where(col("kind") == _SURPLUSES).mapInArrow(
                _compute_bigram_statistics, schema
            )
        )
        word_params, discounts = _estimate_lower_orders(
            statistics.rows, vocab_size, word_counts.count - vocab_size
        )

        # Each word has at most one row per shard, so the join has no hot keys.
        shard_words = statistics.rows.select("shard", "word").join(
            word_params.rows, "word"
        )
        value_cols = (
            col(name).cast("float") for name in ("total", "backoff", "unigram")
        )
        lower_orders = stage(
            sharded.rows_to_packets(
                shard_words.select("shard", "word", *value_cols), _LOWER_ORDERS
            )
        )
        words = stage(vocabulary.entries(word_ids.rows.join(word_params.rows, "word")))
        special_token_weights = dict(
            word_params.rows.where(col("word") < FIRST_WORD)
            .select("word", "weight")
            .collect()
        )
        discard(word_ids, statistics, word_params)
        return cls(
            words, bigrams, lower_orders, shards, discounts, special_token_weights
        )

    def with_perplexity(self, docs: DataFrame, passes: int = 1) -> DataFrame:
        """Add a per-word ``perplexity`` column, counting the end token as a word.

        A null or empty text is scored on the end token alone. The corpus is joined in ``passes``
        sequential chunks. More passes need less shuffle space and do not affect the result.
        """
        keyed_docs = docs.withColumn(ROW_ID, xxhash64("doc_id", "text"))
        texts = keyed_docs.select(col(ROW_ID).alias("key"), "text")
        chunks = [
            self._score(texts.where(pmod("key", lit(passes)) == i))
            for i in range(passes)
        ]
        scores = reduce(DataFrame.union, (chunk.rows for chunk in chunks)).toDF(
            ROW_ID, "perplexity"
        )
        return keyed_docs.drop("perplexity").join(scores, ROW_ID).drop(ROW_ID)

    def discard(self) -> None:
        """Delete the model's staged tables. Documents that were already scored remain readable."""
        discard(self.words, self.pairs, self.lower_orders)

    def _tasks_per_shard(self, blocks: DataFrame) -> list[int]:
        """Return the task count for each shard. A shard with a hot bigram is replicated across several tasks."""
        request_sizes = blocks.mapInArrow(
            partial(_compute_request_sizes, self.shards), "shard bigint, size bigint"
        )
        size_by_shard = dict(request_sizes.groupBy("shard").sum("size").collect())
        avg_size = sum(size_by_shard.values()) // self.shards + 1
        return [
            max(size_by_shard.get(shard, 0) // avg_size, 1)
            for shard in range(self.shards)
        ]

    def _score(self, texts: DataFrame) -> StagedData:
        """Score texts in blocks. Each shard responds to a block's request with one packet of partial sums."""
        blocks = stage(
            vocabulary.encode(texts, self.words.rows, self.shards, self.marks[UNKNOWN])
        )
        task_counts = self._tasks_per_shard(blocks.rows)
        shard = col("shard")
        task_offsets = long_array_literal(accumulate(task_counts, initial=0)).cast(
            "array<int>"
        )
        first_task = task_offsets[shard]
        num_tasks = task_offsets[shard + 1] - task_offsets[shard]
        weights = self.pairs.rows.union(self.lower_orders.rows)
        weights = weights.withColumn(
            "task", explode(sequence(first_task, first_task + num_tasks - 1))
        )
        boundary_weight = self.marks[BEGIN] + self.marks[END]
        requests = blocks.rows.mapInArrow(
            partial(_build_score_requests, boundary_weight, self.shards), PACKET_SCHEMA
        )
        requests = requests.withColumn(
            "task", first_task + pmod(F.hash("sender"), num_tasks)
        )
        shuffled = sharded.deliver(weights.union(requests), sum(task_counts), "task")
        responses = sharded.deliver(
            shuffled.mapInArrow(
                partial(_process_score_requests, self.pair_discounts), PACKET_SCHEMA
            ),
            self.shards,
        )
        scores = stage(
            responses.mapInArrow(
                _aggregate_scores, "key bigint, perplexity double"
            ).dropDuplicates(["key"])
        )
        discard(blocks)
        return scores


def estimate_discounts(*freq_counts: int | None) -> np.ndarray:
    """Estimate discounts for counts of 0 to 3 from the number of n-grams that occur one to four times."""
    discounts = FALLBACK_DISCOUNTS
    if all(freq_counts):
        scale = freq_counts[0] / (freq_counts[0] + 2 * freq_counts[1])
        estimated = [
            count - (count + 1) * scale * freq_counts[count] / freq_counts[count - 1]
            for count in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    return np.array([0.0, *discounts])


def _build_bigram_tables(blocks: DataFrame, shards: int) -> StagedData:
    """Build one backoff packet and one surplus packet per shard, omitting empty ones."""
    packets = sharded.deliver(
        blocks.mapInArrow(partial(_count_trigrams, shards), PACKET_SCHEMA), shards
    )
    freq_aggs = {f"seen_{freq}": F.sum(col("seen")[freq]) for freq in range(1, 5)}
    counts = stage(
        packets.mapInArrow(_sum_counts, f"{PACKET_SCHEMA}, seen array<bigint>"),
        **freq_aggs,
    )
    discounts = estimate_discounts(*(counts.measured[name] for name in freq_aggs))
    weights = counts.rows.drop("seen").mapInArrow(
        partial(_compute_weights, discounts, shards), PACKET_SCHEMA
    )
    bigrams = stage(
        sharded.deliver(weights, shards).mapInArrow(_merge_weights, PACKET_SCHEMA)
    )
    discard(counts)
    return bigrams


def _estimate_lower_orders(
    statistics: DataFrame, vocab_size: int, num_oov_words: int
) -> tuple[StagedData, np.ndarray]:
    """Return ``total``, ``backoff``, ``unigram`` and ``weight`` per word and special token, plus the bigram discounts."""
    word = col("word")
    total, once, twice, _, _, followers, predecessors = map(col, _BIGRAM_STATISTICS)
    special_tokens = statistics.sparkSession.range(FIRST_WORD, numPartitions=1).toDF(
        "word"
    )
    with_special_tokens = statistics.unionByName(
        special_tokens, allowMissingColumns=True
    ).fillna(0)
    sum_aggs = {name: F.sum(name) for name in _BIGRAM_STATISTICS}
    freq_aggs = {f"seen_{freq}": count_if(predecessors == freq) for freq in range(1, 5)}
    word_stats = (
        with_special_tokens.groupBy("word")
        .agg(*sum_aggs.values())
        .toDF("word", *sum_aggs)
    )
    staged_stats = stage(
        word_stats, often=count_if(predecessors >= 3), **sum_aggs, **freq_aggs
    )
    metrics = staged_stats.measured

    discounts = estimate_discounts(*(metrics[name] for name in _BIGRAM_STATISTICS[1:5]))
    backoff_mass = sum(
        count * discount
        for count, discount in zip(
            (once, twice, followers - once - twice), discounts[1:].tolist()
        )
    )
    backoff = when(total > 0, backoff_mass / total).otherwise(1.0)

    unigram_discounts = estimate_discounts(
        *(metrics[name] for name in freq_aggs)
    ).tolist()
    uniform_mass = (
        unigram_discounts[1] * metrics["seen_1"]
        + unigram_discounts[2] * metrics["seen_2"]
        + unigram_discounts[3] * metrics["often"]
    )
    discounted = predecessors - lit(unigram_discounts)[least(predecessors, lit(3))]
    unigram = (discounted + (uniform_mass or 1) / (vocab_size + FIRST_WORD - 1)) / max(
        metrics["predecessors"], 1
    )

    oov_penalty = when(word == UNKNOWN, math.log(num_oov_words + 1)).otherwise(0)
    weight = log(backoff) + when(word != BEGIN, log(unigram) - oov_penalty).otherwise(0)
    params_df = staged_stats.rows.select(
        word, total, backoff, unigram, rint(_FIXED_POINT_SCALE * weight).cast("bigint")
    )
    word_params = stage(params_df.toDF("word", "total", "backoff", "unigram", "weight"))
    discard(staged_stats)
    return word_params, discounts


def _count_trigrams(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in vocabulary.decode_blocks(batches):
        keys, _ = sharded.trigrams(block.words, block.counts)
        keys = keys.compress(keys[2] != BEGIN, 1)
        keys, counts = sharded.sum_by_key([(keys, np.ones(keys.shape[1], np.int64))])
        yield sharded.partition_into_packets(
            _COUNTS, sharded.assign_shards(keys, shards), keys, counts, is_sorted=True
        )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, packets in sharded.received(batches):
        keys, (counts,) = sharded.sum_by_key(packet.open() for packet in packets)
        freq_counts = np.bincount(np.minimum(counts, 5), minlength=5)
        yield sharded.packets_to_batch(
            [Packet.of(shard, _COUNTS, keys, counts)]
        ).append_column("seen", pa.array([freq_counts]))


def _compute_weights(
    discounts: np.ndarray, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each context's backoff to its own shard, and each surplus, keyed by ``v w u``, to the shard of ``v w``."""
    for packet in sharded.iter_packets(batches):
        keys, (counts,) = packet.open()
        bounds = run_bounds(*keys[:2])
        applied_discounts = discounts[np.minimum(counts, 3)]
        backoff_mass = np.add.reduceat(applied_discounts, bounds[:-1])
        backoffs = np.log(backoff_mass / np.add.reduceat(counts, bounds[:-1])).astype(
            np.float32
        )
        yield sharded.packets_to_batch(
            [
                Packet.of(
                    packet.shard, _BACKOFFS, keys[:2].take(bounds[:-1], 1), backoffs
                )
            ]
        )

        surpluses = (
            (counts - applied_discounts) / np.repeat(backoff_mass, np.diff(bounds))
        ).astype(np.float32)
        yield sharded.partition_into_packets(
            _SURPLUSES,
            sharded.assign_shards(keys[1:], shards),
            [*keys[1:], keys[0]],
            surpluses,
        )


def _merge_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (shard, kind), packets in groupby(
        sharded.iter_packets(batches), attrgetter("shard", "kind")
    ):
        merged = sharded.sum_by_key(packet.open(np.float32) for packet in packets)
        yield sharded.packets_to_batch([Packet.of(shard, kind, *merged)])


def _compute_bigram_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate bigram statistics by shard and word, using continuation counts (distinct preceding words)."""
    for packet in sharded.iter_packets(batches):
        bigrams = packet.open(np.float32)[0][:2].view(np.int64)
        bounds = run_bounds(*bigrams)
        words, word_indices = np.unique(
            bigrams.take(bounds[:-1], 1), return_inverse=True
        )
        (first, second), counts = word_indices.reshape(2, -1), np.diff(bounds)
        terms = (counts, *(counts == freq for freq in range(1, 5)), None)
        sums = [
            *(np.bincount(first, term, len(words)) for term in terms),
            np.bincount(second, None, len(words)),
        ]
        columns = [
            np.full(len(words), packet.shard),
            words,
            *(sum_.astype(np.int64) for sum_ in sums),
        ]
        yield pa.record_batch(columns, ["shard", "word", *_BIGRAM_STATISTICS])


def _build_score_requests(
    ends: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each block's text keys, lengths and weights, then its trigrams as ``v w u`` with their text index."""
    for block in vocabulary.decode_blocks(batches):
        address = block.address
        text_metadata = np.stack([block.keys, block.counts + 1, block.weights + ends])
        yield sharded.packets_to_batch(
            [
                Packet.of(
                    address % shards,
                    _TEXT_KEYS,
                    np.arange(len(block.keys)),
                    text_metadata,
                    address,
                )
            ]
        )
        keys, text_indices = sharded.trigrams(block.words, block.counts)
        yield sharded.partition_into_packets(
            _REQUESTS,
            sharded.assign_shards(keys[1:], shards),
            [*keys[1:], keys[0]],
            text_indices,
            address,
        )


def _compute_request_sizes(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(shards, np.int64)
    for block in vocabulary.decode_blocks(batches):
        second = sharded.add_boundary_markers(block.words, block.counts)
        first = np.roll(second, 1)
        first[second == BEGIN] = BEGIN
        sizes += np.bincount(
            sharded.assign_shards([first, second], shards), minlength=shards
        )
    yield pa.record_batch({"shard": np.arange(shards), "size": sizes})


def _process_score_requests(
    discounts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, packets in sharded.received(batches):
        yield from sharded.batch_packets(_compute_partial_scores(discounts, packets))


def _compute_partial_scores(
    discounts: np.ndarray, packets: Iterator[Packet]
) -> Iterator[Packet]:
    tables, model_shard = {}, None
    for packet in packets:
        if packet.kind == _TEXT_KEYS:
            yield packet._replace(shard=packet.sender)
        elif packet.kind == _REQUESTS:
            model_shard = model_shard or _ModelShard(discounts, tables)
            request_keys, (text_indices,) = packet.open()
            unique_indices = np.flatnonzero(np.bincount(text_indices))
            sums = np.bincount(text_indices, model_shard.score(request_keys))[
                unique_indices
            ].astype(np.int64)
            yield Packet.of(packet.sender, _ANSWERS, unique_indices, sums)
        else:
            tables[packet.kind] = packet


def _aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine partial scores into perplexities. Duplicate blocks scale both sums equally, preserving their ratio."""
    for _, packets in sharded.received(batches):
        log_probability = word_counts = 0
        for packet in packets:
            (text_indices,), values = packet.open()
            if packet.kind == _TEXT_KEYS:
                keys = values[0]
                word_counts = word_counts + values[1]
                log_probability = log_probability + values[2]
            else:
                log_probability[text_indices] += values[0]
        yield pa.record_batch(
            {
                "key": keys,
                "perplexity": np.exp(
                    -log_probability / word_counts / _FIXED_POINT_SCALE
                ),
            }
        )


class _ModelShard:
    """One shard of the model, holding additive log weights for its bigrams and trigrams."""

    def __init__(self, discounts: np.ndarray, tables: dict[int, Packet]) -> None:
        contexts = np.empty((2, 0), np.uint64)
        bigram_weights = np.empty(0)
        trigrams = np.empty((3, 0), np.uint64)
        trigram_weights = np.empty(0)
        if _BACKOFFS in tables:
            contexts, (backoffs,) = tables[_BACKOFFS].open(np.float32)
            bigram_weights = backoffs.astype(np.float64)
        if _SURPLUSES in tables:
            trigrams, (surpluses,) = tables[_SURPLUSES].open(np.float32)
            (words,), word_params = tables[_LOWER_ORDERS].open(np.float32)
            totals, backoffs, unigrams = word_params.astype(np.float64)
            bounds = run_bounds(*trigrams[:2])
            bigrams = trigrams[:2].take(bounds[:-1], 1)
            predecessors = np.diff(bounds)
            first, second = map(pd.Index(words).get_indexer, bigrams)
            backoff_probs = backoffs[first] * unigrams[second]
            bigram_probs = (
                predecessors - discounts[np.minimum(predecessors, 3)]
            ) / totals[first] + backoff_probs
            gains = np.log(bigram_probs / backoff_probs)
            trigram_weights = np.log1p(
                surpluses / np.repeat(bigram_probs, predecessors)
            )
            # Apart from (BEGIN, BEGIN), the contexts are the bigrams that do not end in END, in the same order.
            is_end = bigrams[1] == END
            bigram_weights[contexts[1] != BEGIN] += gains[~is_end]
            contexts = np.hstack([contexts, bigrams[:, is_end]])
            bigram_weights = np.append(bigram_weights, gains[is_end])
        self._pairs = _LogWeightTable(contexts, bigram_weights)
        self._trigrams = _LogWeightTable(trigrams, trigram_weights)

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Return ``log(gain(u v w) * backoff(v w))``, scaled by 1e6, for each key ``v w u``.

        Consecutive equal bigrams are looked up once. A trigram is looked up only if its bigram was observed.
        """
        bounds = run_bounds(*keys[:2])
        run_results = self._pairs.look_up(keys[:2].take(bounds[:-1], 1))
        log_weights, is_seen = (
            np.repeat(result, np.diff(bounds)) for result in run_results
        )
        seen_indices = np.flatnonzero(is_seen)
        log_weights[seen_indices] += self._trigrams.look_up(keys.take(seen_indices, 1))[
            0
        ]
        return np.rint(_FIXED_POINT_SCALE * log_weights)


class _LogWeightTable:
    """A lookup table of log weights, keyed by n-gram hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        index = pd.Index(sharded.hash_keys(keys))
        if not index.is_unique:
            index, values = index.drop_duplicates(), values[~index.duplicated()]
        # Missing keys get index -1, which selects the appended zero.
        self._known = index
        self._values = np.append(values, 0)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's log weight and whether the key was found."""
        indices = self._known.get_indexer(sharded.hash_keys(keys))
        return self._values[indices], indices >= 0
