"""A vocabulary of any size, sharded by 64-bit word hash, and the join that encodes texts as word ids.

Each block of texts looks up each distinct word only once, so frequent words do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, shiftrightunsigned

from tarnview.llm import ngram_shards as sharded
from tarnview.llm.batches import counts_to_bounds, iter_text_chunks
from tarnview.llm.ngram_shards import FIRST_WORD, PACKET_SCHEMA, UNKNOWN, Packet
from tarnview.llm.words import ISOLATE_PUNCTUATION, Words

_ENTRIES, _REQUESTS, _ANSWERS, _BLOCK = range(4)
_TEXTS_PER_CHUNK = 1024
_CHUNKS_PER_BLOCK = 2


class Block(NamedTuple):
    """A batch of texts stored as a flat ``words`` array, with a key, word count and total word weight per text."""

    keys: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, packet: Packet) -> Block:
        text_metadata, (words,) = packet.open()
        return cls(*text_metadata[1:].view(np.int64), words)

    @property
    def address(self) -> int:
        """The routing key for lookup responses. Only identical blocks share an address."""
        return xxhash.xxh3_64_intdigest(self.keys) >> 1

    def packed(self, shards: int) -> pa.RecordBatch:
        text_metadata = np.stack(
            [np.arange(len(self.keys)), self.keys, self.counts, self.weights]
        )
        return sharded.packets_to_batch(
            [
                Packet.of(
                    self.address % shards,
                    _BLOCK,
                    text_metadata,
                    self.words,
                    self.address,
                )
            ]
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` and occurrence count (``times``) of each distinct word."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "hash bigint, times bigint"
    )
    return partial_counts.groupBy("hash").agg(F.sum("times").alias("times"))


def assign_word_ids(counts: DataFrame, shards: int) -> DataFrame:
    """Return each word's ``shard``, ``hash`` and id (``word``). Frequent words get small ids, which compress well."""
    rank = (
        row_number()
        .over(Window.partitionBy("shard").orderBy(desc("times"), "hash"))
        .cast("bigint")
        - 1
    )
    with_shard = counts.withColumn(
        "shard", pmod(shiftrightunsigned("hash", 1), lit(shards))
    )
    # Compute the unsigned hash modulo the number of shards.
    with_shard = with_shard.withColumn(
        "shard", (2 * col("shard") + col("hash").bitwiseAND(1)) % shards
    )
    return with_shard.select(
        "shard", "hash", (FIRST_WORD + rank * shards + col("shard")).alias("word")
    )


def entries(words: DataFrame) -> DataFrame:
    """Build the vocabulary packets for `encode` from `assign_word_ids` output with an integer ``weight`` column."""
    return sharded.rows_to_packets(
        words.select("shard", "hash", "word", col("weight").cast("bigint")), _ENTRIES
    )


def encode(
    texts: DataFrame, vocab_entries: DataFrame, shards: int, unknown_weight: int = 0
) -> DataFrame:
    """Encode texts as ids from ``vocab_entries``, one packet per `Block`. Rows with the same ``key`` must have the same text."""
    # Sort so that a retried task splits its texts into the same blocks.
    requests = texts.sortWithinPartitions("key").mapInArrow(
        partial(_request_ids, shards), PACKET_SCHEMA
    )
    responses = sharded.deliver(vocab_entries.union(requests), shards).mapInArrow(
        _resolve_id_requests, PACKET_SCHEMA
    )
    return sharded.deliver(responses, shards).mapInArrow(
        partial(_apply_global_ids, unknown_weight, shards), PACKET_SCHEMA
    )


def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the packets produced by `encode` into blocks."""
    return map(Block.of, sharded.iter_packets(batches))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in batched(
        (texts for batch in batches for _, texts in iter_text_chunks(batch["text"])), 8
    ):
        word_hashes = np.concatenate(
            [Words.of(texts, ISOLATE_PUNCTUATION).hashes for texts in chunks]
        )
        yield pa.record_batch(
            list(np.unique(word_hashes.view(np.int64), return_counts=True)),
            ["hash", "times"],
        )


def _request_ids(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block encoded with local ids, followed by per-shard lookup requests for the corresponding hashes."""
    for chunks in batched(_tokenize_texts(batches), _CHUNKS_PER_BLOCK):
        keys, counts, word_hashes = map(np.concatenate, zip(*chunks))
        local_ids, hashes = pd.factorize(word_hashes, size_hint=len(word_hashes) // 8)
        block = Block(keys, counts, np.zeros_like(keys), local_ids)
        shard_ids = sharded.assign_shards([hashes], shards)
        yield block.packed(shards)
        yield sharded.partition_into_packets(
            _REQUESTS,
            shard_ids,
            [np.arange(len(hashes))],
            hashes,
            block.address,
            is_sorted=True,
        )


def _tokenize_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the keys, word counts and word hashes for each chunk of texts."""
    for batch in batches:
        for offset, texts in iter_text_chunks(batch["text"], _TEXTS_PER_CHUNK):
            words = Words.of(texts, ISOLATE_PUNCTUATION)
            yield batch["key"].to_numpy()[
                offset : offset + len(texts)
            ], words.counts, words.hashes


def _resolve_id_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sharded.batch_packets(
        response
        for _, packets in sharded.received(batches)
        for response in _look_up_shard_ids(packets)
    )


def _look_up_shard_ids(packets: Iterator[Packet]) -> Iterator[Packet]:
    """Yield one shard's lookup responses. Requests arrive sorted by local id, so responses need no sorting."""
    vocab_index = None
    for packet in packets:
        if packet.kind == _ENTRIES:
            (hashes,), values = packet.open()
            vocab_index = pd.Index(hashes)
        elif packet.kind == _BLOCK:
            yield packet._replace(shard=packet.sender)
        elif vocab_index is not None:
            local_ids, (hashes,) = packet.open(np.uint64)
            positions = vocab_index.get_indexer(hashes)
            matched = np.flatnonzero(positions >= 0)
            yield Packet.of(
                packet.sender,
                _ANSWERS,
                local_ids.take(matched, 1),
                values.take(positions[matched], 1),
            )


def _apply_global_ids(
    unknown_weight: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, packets in sharded.received(batches):
        responses = []
        for packet in packets:
            if packet.kind == _ANSWERS:
                responses.append(packet.open())
                continue
            block = Block.of(packet)
            lookup_table = np.repeat(
                [[UNKNOWN], [unknown_weight]], block.words.max(initial=0) + 1, 1
            )
            for (local_ids,), values in responses:
                lookup_table[:, local_ids] = values
            ids, weights = lookup_table.take(block.words, 1)
            yield block._replace(
                words=ids,
                weights=np.diff(
                    counts_to_bounds(weights)[counts_to_bounds(block.counts)]
                ),
            ).packed(shards)
