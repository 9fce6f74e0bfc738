"""Tokenize documents into pieces of token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tarnview.llm.batches import (
    counts_to_bounds,
    from_list_array,
    concat_ranges,
    ship_package,
    iter_text_chunks,
    to_list_array,
)
from tarnview.llm.words import hash_slices

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids array<int>"
_MAX_CACHED_TOKEN_IDS = 6_000_000
_WORDS_PER_CALL = 256

_SPACE, _LETTER, _STOP, _OTHER = range(4)
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _STOP: ".,!?;:#$%&*",
}
_BYTE_CLASSES = bytes(
    next(
        (kind for kind in _CHARS_BY_CLASS if chr(byte) in _CHARS_BY_CLASS[kind]), _OTHER
    )
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document, so a null or empty text yields one token. Only documents
    longer than ``max_tokens`` are split, and every piece except the last is full. Every row is
    tokenized regardless of its id; other columns are ignored.

    Use ``by_word`` with tokenizers that drop whitespace and split both on it and between a letter and
    punctuation. For those it produces the same ids many times faster, because each worker caches
    token ids by 64-bit word hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"]):
                ids, bounds = (
                    encoder.by_word(texts) if by_word else encoder.whole(texts)
                )
                yield _build_piece_batch(
                    batch["doc_id"].slice(offset),
                    np.insert(ids, bounds[1:], end_id),
                    bounds,
                    max_tokens,
                )

    schema = StructType(
        [docs.select("doc_id").schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of token ids encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, bounds = from_list_array(id_lists)
        values = values.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(bounds)],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(ids)


def _build_piece_batch(
    doc_ids: pa.Array, terminated_ids: np.ndarray, bounds: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": to_list_array(terminated_ids, counts_to_bounds(piece_lengths)),
        }
    )


class _Encoder:
    """Encodes texts as a flat array of token ids, plus the offsets that delimit each text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), counts_to_bounds(
            [len(ids) for ids in encoded]
        )

    def by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b" ".join([b"", *texts, b" " * 7])
        starts, lengths = _find_words(data)
        word_codes, hashes = pd.factorize(hash_slices(data, starts, lengths), sort=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[word_codes] = np.arange(len(word_codes))
        if len(self._ids) > _MAX_CACHED_TOKEN_IDS:
            self._forget()
        is_uncached = (
            self._hashes.take(np.searchsorted(self._hashes, hashes), mode="clip")
            != hashes
        )
        spans = zip(
            starts[unique_indices[is_uncached]].tolist(),
            lengths[unique_indices[is_uncached]].tolist(),
        )
        self._remember(
            hashes[is_uncached],
            [data[start : start + length].decode() for start, length in spans],
        )

        cache_indices = np.searchsorted(self._hashes, hashes)
        token_offsets = self._firsts[cache_indices][word_codes]
        token_counts = self._counts[cache_indices][word_codes]
        word_bounds = np.searchsorted(
            starts, counts_to_bounds([len(text) + 1 for text in texts])
        )
        return (
            self._ids[concat_ranges(token_offsets, token_counts)],
            counts_to_bounds(token_counts)[word_bounds],
        )

    def _forget(self) -> None:
        """Reset the cache. The sorted hashes start with a sentinel so lookups always have an entry to compare with."""
        self._hashes = np.zeros(1, np.uint64)
        self._firsts = self._counts = self._ids = np.zeros(1, np.int32)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, counts = [self._ids], [np.empty(0, np.int64)]
        for word_batch in batched(words, _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        counts = np.concatenate(counts)
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._firsts = np.insert(
            self._firsts, insert_indices, len(self._ids) + counts_to_bounds(counts)[:-1]
        )
        self._counts = np.insert(self._counts, insert_indices, counts)
        self._ids = np.concatenate(ids)


def _find_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word in ``data``, which must begin and end with whitespace."""
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    before, after = classes[:-1], classes[1:]
    boundaries = (
        np.flatnonzero(
            ((before == _SPACE) != (after == _SPACE))
            | (before == _LETTER) & (after == _STOP)
        )
        + 1
    )
    is_word = classes[boundaries[:-1]] != _SPACE
    return boundaries[:-1][is_word], np.diff(boundaries)[is_word]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker's encoder, whose word cache is reused across tasks."""
    return _Encoder(definition)
