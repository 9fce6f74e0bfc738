"""A prefix-filtered index of benchmark windows (Chaudhuri et al., 2006; Xiao et al., 2008).

A window is represented as a set of shingles, each tagged with its offset. A document span that
contains ``needed`` of a window's ``n`` shingles must contain one of the ``n - needed + 1`` rarest,
so only those are indexed. As a result, common phrases generate no candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tarnview.llm.batches import concat_ranges, iter_range_chunks, run_bounds
from tarnview.llm.words import SPLIT_ON_PUNCTUATION, Words

SHINGLE_WORDS = 3

_CANDIDATES_PER_STEP = 100_000


@dataclass(frozen=True)
class Shingles:
    """A vocabulary of distinct shingles. A window shorter than `SHINGLE_WORDS` words forms one shorter shingle."""

    hashes: pd.Index
    sizes: tuple[int, ...]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of the shingles found in ``words``."""
        matches = [np.empty((2, 0), np.int64)]
        for size in self.sizes:
            shingle_ids = self.hashes.get_indexer(words.runs(size))
            positions = np.flatnonzero(shingle_ids >= 0)
            matches.append(np.stack([positions, shingle_ids[positions]]))
        return tuple(np.concatenate(matches, axis=1))


@dataclass(frozen=True)
class Windows:
    """Distinct windows of benchmark items. Window ``i`` occurs in ``items[item_bounds[i] : item_bounds[i + 1]]``."""

    words: Words
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], window_words: int) -> Windows:
        words = Words.of(texts, SPLIT_ON_PUNCTUATION)
        starts, sizes, _ = words.windows(window_words)
        hashes = words.runs_at(starts, sizes)
        order = np.argsort(hashes, kind="stable")
        bounds = run_bounds(hashes[order])
        unique_indices = order[bounds[:-1]]
        return cls(
            words,
            starts[unique_indices],
            sizes[unique_indices],
            words.text_at(starts[order]),
            bounds,
        )

    @property
    def shingle_counts(self) -> np.ndarray:
        return np.maximum(self.sizes - SHINGLE_WORDS + 1, 1)

    def shingles(self) -> tuple[Shingles, np.ndarray]:
        """Return the items' distinct shingles and the ID of the shingle starting at each word position."""
        starts, sizes, _ = self.words.windows(
            min(SHINGLE_WORDS, self.sizes.max(initial=1))
        )
        shingle_ids = np.zeros(len(self.words.hashes), np.int32)
        shingle_ids[starts], hashes = pd.factorize(self.words.runs_at(starts, sizes))
        return Shingles(pd.Index(hashes), tuple(np.unique(sizes).tolist())), shingle_ids


@dataclass(frozen=True)
class WindowIndex:
    """An inverted index from prefix shingles to windows.

    The posting list of prefix shingle ``i`` is ``posted[bounds[i] : bounds[i + 1]]``. The parallel
    ``offsets`` array holds the shingle's offset within each window.
    """

    windows: Windows
    needed: np.ndarray
    prefixes: Shingles
    bounds: np.ndarray
    posted: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, windows: Windows, frequencies: np.ndarray, containment: float
    ) -> WindowIndex:
        """Index ``windows``, given the corpus frequency of each shingle in `Windows.shingles`."""
        shingles, shingle_ids = windows.shingles()
        counts = windows.shingle_counts
        min_overlap = np.ceil(counts * containment - 1e-9).astype(np.int64)
        frequency_ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(
            np.int32
        )[shingle_ids]
        rank_matrix = np.full(
            (len(counts), counts.max(initial=1)), len(frequencies), np.int32
        )
        for offset, column in enumerate(rank_matrix.T):
            column[offset < counts] = frequency_ranks[
                windows.starts[offset < counts] + offset
            ]
        window_ids = np.repeat(np.arange(len(counts)), counts - min_overlap + 1)
        offsets = np.argsort(rank_matrix, axis=1, kind="stable")[
            window_ids, concat_ranges(0, counts - min_overlap + 1)
        ]
        prefix_ids = shingle_ids[windows.starts[window_ids] + offsets]
        order = np.argsort(prefix_ids, kind="stable")
        bounds = run_bounds(prefix_ids[order])
        prefixes = Shingles(
            shingles.hashes[prefix_ids[order[bounds[:-1]]]], shingles.sizes
        )
        return cls(
            windows, min_overlap, prefixes, bounds, window_ids[order], offsets[order]
        )

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of the windows matched in ``words``, in batches."""
        positions, prefix_ids = self.prefixes.find(words)
        text_ids = words.text_at(positions)
        posting_starts = self.bounds[prefix_ids]
        for hits, postings in iter_range_chunks(
            posting_starts,
            self.bounds[prefix_ids + 1] - posting_starts,
            _CANDIDATES_PER_STEP,
        ):
            window_ids = self.posted[postings]
            starts = positions[hits] - self.offsets[postings]
            # Discard candidates whose window would start before the beginning of the document
            # or extend past its end.
            in_bounds = starts >= words.bounds[text_ids[hits]]
            in_bounds &= (
                starts + self.windows.sizes[window_ids]
                <= words.bounds[text_ids[hits] + 1]
            )
            window_ids = window_ids[in_bounds]
            starts = starts[in_bounds]
            is_match = (
                self._shared_shingles(words, starts, window_ids)
                >= self.needed[window_ids]
            )
            yield starts[is_match], window_ids[is_match]

    def _shared_shingles(
        self, words: Words, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        sizes = self.windows.sizes[window_ids, None]
        offsets = np.arange(sizes.max(initial=SHINGLE_WORDS))
        document_hashes = words.hashes.take(starts[:, None] + offsets, mode="clip")
        window_hashes = self.windows.words.hashes.take(
            self.windows.starts[window_ids, None] + offsets, mode="clip"
        )
        word_matches = (document_hashes == window_hashes) | (offsets >= sizes)
        shingle_hits = np.lib.stride_tricks.sliding_window_view(
            word_matches, SHINGLE_WORDS, axis=1
        ).all(axis=2)
        return (
            shingle_hits
            & (offsets[: shingle_hits.shape[1]] <= np.maximum(sizes - SHINGLE_WORDS, 0))
        ).sum(axis=1)
