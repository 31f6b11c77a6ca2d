"""Word shingling, MinHash signatures and task-local pairwise comparison within a tile of candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tenantsync.llm.arrays import (
    combine_hashes,
    hash_words,
    mix64,
    counts_to_offsets,
    ragged_indices,
    text_chunk_ranges,
)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.

    A signature has ``bands`` integers, each packing ``band_size`` truncated MinHash values. Texts that share a band
    form a candidate pair, which is pruned once its posterior probability of reaching the threshold falls below
    ``tolerance``. With the defaults, the false negative rate is about 1 in 100,000 for a pair exactly at the
    threshold and about 1 in 50 million at 0.85. Lower thresholds require smaller bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.band_size <= 10):
            raise ValueError(
                "threshold must be above 0 and at most 1, and band_size from 1 to 10"
            )
        if (1 - self.threshold**self.band_size) ** self.bands > 1e-3:
            raise ValueError(
                f"These bands would miss pairs at {self.threshold}; take more of them or smaller ones"
            )

    @property
    def value_bits(self) -> int:
        return 60 // self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes, including duplicates, and the shingle count for each text."""
        word_hashes, word_counts = hash_words(texts)
        text_indices, _ = ragged_indices(word_counts)
        padding = self.shingle_words - 1
        padded = np.zeros(len(word_hashes) + padding * len(texts), np.uint64)
        padded[np.arange(len(word_hashes)) + padding * text_indices] = word_hashes
        hashes = padded[: len(padded) - padding]
        for offset in range(1, self.shingle_words):
            hashes = combine_hashes(
                hashes, padded[offset : len(padded) - padding + offset]
            )
        counts = np.maximum(word_counts - padding, word_counts > 0)
        text_indices, positions = ragged_indices(counts)
        return (
            hashes[counts_to_offsets(word_counts + padding)[text_indices] + positions],
            counts,
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes for each text. Every text must have at least one shingle."""
        for start, stop in text_chunk_ranges(texts):
            shingles, counts = self.shingles(texts[start:stop])
            for sorted_hashes in map(
                np.sort, np.split(shingles, counts_to_offsets(counts)[1:-1])
            ):
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures as one row of bands per text. Every text must have at least one shingle."""
        values = shingles.astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1]
        multipliers = (
            mix64(
                np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        truncated = mix64(minhashes.astype(np.uint64)) >> (64 - self.value_bits)
        shifts = np.arange(self.band_size, dtype=np.uint64) * self.value_bits
        return (
            (truncated.reshape(len(counts), self.bands, self.band_size) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def least_agreements(self) -> list[int]:
        """Return the minimum cumulative number of matching MinHash values needed to retain a pair after each band.

        Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass
        at or above t equals the Binomial(n + 1, t) CDF evaluated at m.
        """
        min_matches, p = [], self.threshold
        for band in range(1, self.bands + 1):
            trials = band * self.band_size + 1
            pmf = (
                math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(trials - 1)
            )
            min_matches.append(
                sum(posterior < self.tolerance for posterior in accumulate(pmf))
            )
        return min_matches

    def surviving_pairs(
        self,
        signatures: np.ndarray,
        tile_bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidate pairs band by band, pruning those unlikely to reach the threshold as early as possible.

        A pair that matches on a band earlier than its tile's band is also dropped, as that band's tile handles it.
        """
        bitmasks = [
            ((1 << self.value_bits) - 1) << (i * self.value_bits)
            for i in range(self.band_size)
        ]
        match_counts = np.zeros(len(left), np.int16)
        for band, min_matches in enumerate(self.least_agreements()):
            values = np.ascontiguousarray(signatures[:, band])
            diff_bits = values[left] ^ values[right]
            for bitmask in bitmasks:
                match_counts += diff_bits & bitmask == 0
            keep_mask = (match_counts >= min_matches) & (
                (diff_bits != 0) | (tile_bands[left] <= band)
            )
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right


def jaccard_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of non-empty sets. Diagonal entries are not valid.

    Intersection sizes come from multiplying the incidence matrix by its transpose. Only elements in at least two
    sets get a column, and columns are processed in chunks of bounded size.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements, set_indices = (
        elements[order],
        np.repeat(np.arange(len(sets)), sizes)[order],
    )
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    column_count = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for first_column in range(0, column_count, chunk_size):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + chunk_size]
        )
        incidence = np.zeros(
            (len(sets), min(chunk_size, column_count - first_column)), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - first_column] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def label_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node ID in its component, given edges (``left``, ``right``)."""
    roots = np.arange(size)
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
