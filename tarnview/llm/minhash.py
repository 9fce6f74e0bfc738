"""Shingle sets, MinHash signatures and Jaccard similarity thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tarnview.llm.batches import counts_to_bounds, run_bounds, to_list_array
from tarnview.llm.words import SPLIT_ON_WHITESPACE, Words, mix64

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<bigint>"

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of ``shingle_words``-word shingles with Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words``
    yields one shingle, and a text without words yields none. Shingles are compared by 64-bit hash.

    Attributes:
        coordinates: The length of a MinHash signature.
        miss_rate: The maximum probability that a pair exactly at the threshold is missed as a candidate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for this threshold and miss rate"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The number of coordinates two signatures must share, computed as a binomial quantile."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def reached[Size: (Column, np.ndarray)](
        self, intersection_size: Size, union_size: Size
    ) -> Size:
        """Check whether ``intersection_size / union_size`` meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return intersection_size * denominator >= union_size * numerator

    def shingle_sets(self, texts: list[bytes]) -> pa.Array:
        """Return the distinct shingle hashes of each text in ascending order."""
        sets = list(self._sets(texts))
        values = np.concatenate([np.empty(0, np.uint64), *sets])
        return to_list_array(
            values.view(np.int64),
            counts_to_bounds([len(shingles) for shingles in sets]),
        )

    def sketches(self, texts: list[bytes]) -> pa.Array:
        """Compute a `SKETCH_SCHEMA` struct for each text. Identical shingle sets have the same fingerprint.

        Signature values are hashed with their coordinates, so each identifies a coordinate-value pair.
        """
        multipliers = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        min_hashes = np.full(
            (len(texts), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        sizes, fingerprints = [], []
        for row, shingles in zip(min_hashes, self._sets(texts)):
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = (
                    multipliers[:, None] * shingles[start : start + _SHINGLES_PER_STEP]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        signatures = to_list_array(
            mix64(min_hashes + multipliers).view(np.int64).ravel(),
            np.arange(len(texts) + 1) * self.coordinates,
        )
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(fingerprints, pa.binary()),
            signatures,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "signature"]
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words = Words.of(texts, SPLIT_ON_WHITESPACE)
        starts, sizes, bounds = words.windows(self.shingle_words)
        shingles = mix64(words.runs_at(starts, sizes))
        for start, end in pairwise(bounds):
            sorted_shingles = np.sort(shingles[start:end])
            yield sorted_shingles[run_bounds(sorted_shingles)[:-1]]
