"""Vectorised tokenisation and shingling of text batches into NumPy arrays of 64-bit hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from tarnview.llm.batches import counts_to_bounds, concat_ranges

_WHITESPACE = string.whitespace.encode()
_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Each table maps bytes to character classes. A word is a run of one class; class 0 marks delimiters.
SPLIT_ON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
SPLIT_ON_PUNCTUATION = bytes(byte not in _PUNCTUATION for byte in range(256))
ISOLATE_PUNCTUATION = bytes(
    0 if byte in _WHITESPACE else 2 if byte in _PUNCTUATION else 1
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, with ASCII letters lower-cased before hashing.

    The words of text ``i`` are ``hashes[bounds[i] : bounds[i + 1]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], class_table: bytes) -> Words:
        """Tokenise UTF-8 ``texts`` and hash each word."""
        data = b" ".join([b"", *texts, b" " * 7]).lower()
        classes = np.frombuffer(data.translate(class_table), np.uint8)
        transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_word = classes[transitions[:-1]] != 0
        starts = transitions[:-1][is_word]
        lengths = np.diff(transitions)[is_word]
        bounds = np.searchsorted(
            starts, counts_to_bounds([len(text) + 1 for text in texts])
        )
        return cls(hash_slices(data, starts, lengths), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each position, ignoring text boundaries."""
        count = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, size):
            hashes = mix64(hashes) + self.hashes[offset : offset + count]
        return hashes

    def runs_at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash the n-grams of ``sizes`` words at ``starts``, using the same hash function as `runs`."""
        hashes = self.hashes[starts]
        for offset in range(1, sizes.max(initial=0)):
            hashes = np.where(
                offset < sizes,
                mix64(hashes) + self.hashes.take(starts + offset, mode="clip"),
                hashes,
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, sizes and per-text bounds of all sliding windows of ``size`` words.

        A text shorter than ``size`` produces one window, or none if it has no words.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return (
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(np.minimum(self.counts, size), counts),
            counts_to_bounds(counts),
        )


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices in eight-byte blocks. ``data`` needs seven bytes of padding after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        values = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(mix64(values) + remaining_bytes.view(np.uint64))

    # Most words fit in one block, so only longer words need their block hashes summed.
    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_blocks = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_blocks)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_indices], tail_blocks) + offsets,
        np.repeat(lengths[long_indices], tail_blocks) - offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, counts_to_bounds(tail_blocks)[:-1]
    )
    return hashes
