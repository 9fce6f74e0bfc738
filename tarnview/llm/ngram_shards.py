"""N-grams as columns of word ids, and the compressed packets used to shuffle them to their shards.

One row per n-gram would shuffle many times the size of the text. Instead, a packet holds all of one
task's data for one shard, sorted and delta-encoded. Keys and values are arrays with one row per field
and one column per entry. Each id is 64 bits wide, but only its significant bytes are serialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarnview.llm.batches import counts_to_bounds, run_bounds
from tarnview.llm.words import mix64

#: Word ids. Vocabulary ids start after the three special tokens.
BEGIN, END, UNKNOWN, FIRST_WORD = range(4)

PACKET_SCHEMA = "shard bigint, kind int, sender bigint, keys binary, values binary"

_BATCH_BYTES = 1 << 20
_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.int32(),
        "sender": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)


class Packet(NamedTuple):
    """Sorted keys and their values for one shard, with the sender's address for responses."""

    shard: int
    kind: int
    sender: int
    keys: bytes
    values: bytes

    @classmethod
    def of(
        cls,
        shard: int,
        kind: int,
        keys: np.ndarray,
        values: np.ndarray,
        sender: int = 0,
    ) -> Packet:
        deltas = _delta_encode(np.atleast_2d(keys).view(np.uint64))
        return cls(
            shard, kind, sender, _compress(deltas), _compress(np.atleast_2d(values))
        )

    def open(self, dtype: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
        return _delta_decode(_decompress(self.keys, np.uint64)), _decompress(
            self.values, dtype
        )


def trigrams(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the three word ids and the text index of every trigram. ``counts`` is the number of words per text.

    Each text is padded with three `BEGIN` tokens, so its first trigram predicts no word.
    """
    bounds = counts_to_bounds(counts + 2)
    keys = np.empty((3, bounds[-1]), np.uint64)
    keys[2] = add_boundary_markers(words, counts)
    for field in (1, 0):
        keys[field, 1:] = keys[field + 1, :-1]
        keys[field, bounds[:-1]] = BEGIN
    return keys, np.repeat(_downcast(np.arange(len(counts))), counts + 2)


def add_boundary_markers(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return ``words`` with `BEGIN` inserted before each text and `END` after it."""
    bounds = counts_to_bounds(counts + 2)
    ids = np.full(bounds[-1], UNKNOWN, np.uint64)
    ids[bounds[:-1]], ids[bounds[1:] - 1] = BEGIN, END
    ids[ids == UNKNOWN] = words
    return ids


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash each key to 64 bits. Single-field keys are returned unchanged."""
    return reduce(lambda acc, field: mix64(acc) + field, keys)


def ascending(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key, using a stable sort."""
    order = _radix_argsort(keys)
    return keys.take(order, -1), values.take(order, -1)


def assign_shards(keys: Sequence[np.ndarray], num_shards: int) -> np.ndarray:
    """Return the shard id of each key. Multi-word keys are sharded by their first two words."""
    if len(keys) == 1:
        return _downcast(keys[0] % num_shards)
    # Use in-place multiplicative hashing to avoid a division.
    hashes = keys[0] * 0xBF58476D1CE4E5B9
    hashes += keys[1]
    hashes *= 0x9E3779B97F4A7C15
    hashes >>= 32
    hashes *= num_shards
    hashes >>= 32
    return _downcast(hashes)


def partition_into_packets(
    kind: int,
    shard_ids: np.ndarray,
    keys: Sequence[np.ndarray],
    values: np.ndarray,
    sender: int = 0,
    is_sorted: bool = False,
) -> pa.RecordBatch:
    """Partition keys and values into one packet per shard. A single sort both partitions and orders the keys."""
    keys = [_downcast(field) for field in keys]
    order = _radix_argsort([shard_ids] if is_sorted else [shard_ids, *keys])
    keys, values = np.stack(
        [field.take(order) for field in keys], dtype=np.uint64
    ), values.take(order, -1)
    return packets_to_batch(
        Packet.of(shard, kind, keys[:, start:end], values[..., start:end], sender)
        for shard, (start, end) in enumerate(
            pairwise(counts_to_bounds(np.bincount(shard_ids)))
        )
        if end > start
    )


def packets_to_batch(packets: Iterable[Packet]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [packet._asdict() for packet in packets], _PACKET_ARROW_SCHEMA
    )


def batch_packets(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    """Buffer packets into batches of bounded size, since per-batch overhead exceeds the cost of a small packet."""
    buffer, buffered_bytes = [], 0
    for packet in packets:
        buffer.append(packet)
        buffered_bytes += len(packet.keys) + len(packet.values)
        if buffered_bytes >= _BATCH_BYTES:
            yield packets_to_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield packets_to_batch(buffer)


def rows_to_packets(df: DataFrame, kind: int) -> DataFrame:
    """Build one packet per shard from rows containing a ``shard``, a 64-bit key and values of a single type."""

    def pack(table: pa.Table) -> pa.Table:
        shard, keys, *values = (column.to_numpy() for column in table.columns)
        packet = Packet.of(
            int(shard[0]),
            kind,
            *ascending(keys.view(np.uint64)[None], np.stack(values)),
        )
        return pa.Table.from_batches([packets_to_batch([packet])])

    return df.groupBy("shard").applyInArrow(pack, PACKET_SCHEMA)


def deliver(
    packets: DataFrame, num_partitions: int, partition_col: str = "shard"
) -> DataFrame:
    """Repartition packets by ``partition_col`` and sort each partition in the order that `received` expects."""
    partitioned = packets.repartitionById(
        num_partitions, (col(partition_col) % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "kind").select(*Packet._fields)


def received(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Packet]]]:
    """Lazily group a partition's packets by shard."""
    return groupby(iter_packets(batches), attrgetter("shard"))


def iter_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
    for batch in batches:
        yield from map(Packet, *(batch[name].to_pylist() for name in Packet._fields))


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key across one or more chunks, sorted by key. Memory scales with the number of distinct keys."""
    buffer, num_unmerged = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_unmerged += chunk[0].shape[1]
        if num_unmerged > max(buffer[0][0].shape[1], 1 << 20):
            buffer = [_merge_partial_sums(buffer)]
            num_unmerged = 0
    return _merge_partial_sums(buffer)


def _merge_partial_sums(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = ascending(*(np.concatenate(arrays, -1) for arrays in zip(*chunks)))
    starts = run_bounds(*keys)[:-1]
    return keys.take(starts, -1), np.add.reduceat(values, starts, -1)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _radix_argsort(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return stable sort indices using a least-significant-digit radix sort.

    NumPy's integer sort is many times faster than argsort, so each digit stores its index in its low bits.
    """
    indices = np.arange(len(keys[0]), dtype=np.uint64)
    index_bits = len(indices).bit_length()
    order = None
    for digit in _iter_radix_digits(keys, 64 - index_bits):
        digit = digit if order is None else digit.take(order)
        digit <<= index_bits
        digit |= indices
        digit.sort()
        digit &= (1 << index_bits) - 1
        order = (
            digit.view(np.int64) if order is None else order.take(digit.view(np.int64))
        )
    return order


def _iter_radix_digits(keys: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Yield the significant bits of all fields as ``width``-bit digits, lowest first. Bits above ``width`` are undefined."""
    digit = np.zeros(len(keys[0]), np.uint64)
    used_bits = 0
    for field in keys[::-1]:
        field_bits = int(field.max(initial=1)).bit_length()
        digit |= np.left_shift(field, used_bits, dtype=np.uint64)
        used_bits += field_bits
        while used_bits > width:
            yield digit
            used_bits -= width
            digit = np.right_shift(field, field_bits - used_bits, dtype=np.uint64)
    yield digit


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    """Encode each field as a delta from the previous key, keeping the full value where an earlier field changed."""
    deltas, same_prefix = keys.copy(), True
    for field, delta in zip(keys, deltas):
        delta[1:] -= field[:-1] * same_prefix
        same_prefix = same_prefix & (delta[1:] == 0)
    return deltas


def _delta_decode(deltas: np.ndarray) -> np.ndarray:
    """Invert `_delta_encode` in place."""
    prefix_changed = np.zeros(deltas.shape[1], bool)
    for field in deltas:
        starts = np.flatnonzero(prefix_changed[1:]) + 1
        prefix_changed |= field != 0
        if len(starts):
            run_totals = field.cumsum().take(starts - 1)
            run_totals[1:] -= run_totals[:-1]
            field[starts] -= run_totals
        field.cumsum(out=field)
    return deltas


def _compress(fields: np.ndarray) -> bytes:
    """Compress fields with zstd. Small integers compress best as byte planes, repeated float weights as whole values."""
    planes = fields = np.ascontiguousarray(fields)
    itemsize = fields.itemsize
    widths = [itemsize] * len(fields)
    if fields.dtype.kind != "f":
        widths = [
            (max_value.bit_length() + 7) // 8
            for max_value in fields.view(f"u{itemsize}").max(1, initial=1).tolist()
        ]
        planes = [
            field[offset::itemsize]
            for field, width in zip(fields.view(np.uint8), widths)
            for offset in range(width)
        ]
    stream = zstandard.ZstdCompressor(1).compressobj(sum(widths) * fields.shape[1])
    blocks = []
    for plane in planes:
        # On a strided array, `tobytes` is many times slower than `copy`.
        blocks += [
            stream.compress(plane.copy()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([bytes([len(widths), *widths]), *blocks, stream.flush()])


def _decompress(compressed: bytes, dtype: type) -> np.ndarray:
    widths = compressed[1 : 1 + compressed[0]]
    data = np.frombuffer(zstandard.decompress(compressed[1 + len(widths) :]), np.uint8)
    if np.dtype(dtype).kind == "f":
        return data.view(dtype).reshape(len(widths), -1)
    planes = iter(data.reshape(sum(widths), -1))
    fields = np.zeros((len(widths), len(data) // sum(widths)), dtype)
    for field, width in zip(fields.view(np.uint8), widths):
        for offset in range(width):
            field[offset::8] = next(planes)
    return fields
