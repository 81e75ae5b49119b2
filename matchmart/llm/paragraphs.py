"""Split texts into paragraphs and compute their MinHash LSH band keys.

A passage is often pasted into the middle of a line, where line-level comparison would miss it. Each
text is therefore split into both lines and overlapping paragraphs that start at content-defined
anchors: the shingle with the minimum hash in each window of ``stride`` shingles (winnowing;
Schleimer et al., 2003). Every copy of a passage then has the same anchors, regardless of position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matchmart.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    mix_hash64,
    run_start_mask,
    gather_slices,
)
from matchmart.llm.words import GOLDEN_RATIO_64, shingles, split_words


class LshBanding(NamedTuple):
    """LSH parameters: paragraphs collide if all ``rows`` MinHashes match in any of ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 24) -> LshBanding:
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
        )

    def chance(self, similarity: float) -> float:
        """Return the collision probability for two paragraphs with this Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute one row of band keys per shingle set. All sets must be non-empty."""
        values = shingle_sets.values.astype(np.uint32)
        set_starts = shingle_sets.offsets[:-1]
        seeds = mix_hash64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        keys = np.zeros((self.bands, shingle_sets.n_rows), np.uint64)
        for i, seed in enumerate(seeds):
            min_hashes = np.minimum.reduceat(
                values * (seed.astype(np.uint32) | np.uint32(1)), set_starts
            )
            keys[i // self.rows] += mix_hash64(min_hashes + seed)
        return keys.T


class Paragraphs(NamedTuple):
    """The source row index, word span and shingles of each paragraph, ordered by source row."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shingles: RaggedArray


class ParagraphSplitter(NamedTuple):
    """Splits texts so that all copies of ``passage_words`` consecutive words share a paragraph."""

    passage_words: int
    shingle_words: int

    @property
    def stride(self) -> int:
        """The maximum distance in words between consecutive anchors."""
        return self.passage_words // 2

    @property
    def paragraph_words(self) -> int:
        """The word count of an anchored paragraph, and the minimum for a line to be a paragraph."""
        return self.passage_words - self.stride + 1

    def paragraphs_in(self, n_bytes: int) -> int:
        """Estimate the paragraph count, assuming two per stride and five bytes per word."""
        return 2 * n_bytes // (5 * self.stride)

    def cut(self, column: ArrowColumn) -> Paragraphs:
        """Split each text into lines and anchored paragraphs."""
        words = split_words(column)
        ngrams = shingles(words.hashes, self.shingle_words)
        n_words = words.hashes.lengths

        lines = words.line_starts(RaggedArray.from_binary(column))
        line_starts = lines.values - words.hashes.offsets[lines.owners]
        line_ends = line_starts + np.diff(lines.values, append=len(words.starts))
        owners, starts = self._anchors(ngrams)
        anchored_spans = (owners, starts, starts + self.paragraph_words)
        owners, starts, ends = spans = np.hstack(
            [(lines.owners, line_starts, line_ends), anchored_spans]
        )
        spans = spans[
            :, (ends - starts >= self.paragraph_words) & (ends <= n_words[owners])
        ]
        spans = spans[:, np.lexsort(spans[::-1])]
        owners, starts, ends = spans[:, run_start_mask(*spans)]
        paragraph_shingles = gather_slices(
            ngrams.values,
            ngrams.offsets[owners] + starts,
            ends - starts - self.shingle_words + 1,
        )
        return Paragraphs(owners, starts, ends, paragraph_shingles)

    def _anchors(self, ngrams: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and word offset of shingles that are window minima in their text."""
        owners, lookahead = ngrams.owners, self.stride - 1
        if len(owners) <= lookahead:
            return owners[:0], owners[:0]
        window_mins = _sliding_window_reduce(np.minimum, ngrams.values, self.stride)
        window_mins[owners[: len(window_mins)] != owners[lookahead:]] = 0
        anchors = np.flatnonzero(
            _sliding_window_reduce(
                np.maximum, np.pad(window_mins, lookahead), self.stride
            )
            == ngrams.values
        )
        owners = owners[anchors]
        starts = anchors - ngrams.offsets[owners]

        # In a run of one repeated word every shingle is a minimum, so downsample equal paragraphs.
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ngrams.values)))
        ends = np.minimum(
            anchors + self.paragraph_words - self.shingle_words + 1,
            len(prefix_sums) - 1,
        )
        is_new = run_start_mask(
            owners, prefix_sums[ends] - prefix_sums[anchors], 2 * starts // self.stride
        )
        return owners[is_new], starts[is_new]


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values
