"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) ranges. A range may exceed ``target_size`` by less than its last item's size."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [
            *np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist(),
            len(sizes),
        ]
    )


def text_chunk_ranges(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Group whole texts into ranges of about ``target_bytes`` to bound working memory regardless of batch size."""
    return chunk_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["text"], target_bytes):
            yield batch[start:stop]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(rows[key], rows[key][-1]).as_py()
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with the hash of its last element."""
    return mix64(prefix_hashes * 0x9E3779B97F4A7C15 + element_hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text word counts. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    return words.filter(non_empty).dictionary_encode(), np.bincount(
        text_indices[non_empty], minlength=len(texts)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts with :func:`split_words` and return the hash of each lowercased word and per-text word counts."""
    words, counts = split_words(texts)
    return (
        hash_strings(pc.utf8_lower(words.dictionary))[words.indices.to_numpy()],
        counts,
    )
