"""Exact token counts for a corpus, with a bounded set of frequent tokens that every task keeps in memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.arrays import split_words, iter_text_chunks
from tenantsync.llm.frames import approx_top_k_condition, valid_utf8_text
from tenantsync.runtime import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
# Each distinct token is processed once per chunk, so larger chunks are more efficient.
TOKEN_CHUNK_BYTES = 1 << 22

_LONGEST_COMMON_TOKEN_BYTES = 64


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts, dictionary-encoded as ``indices`` into ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their counts ``n``: ``common`` tokens in memory, most frequent first, and ``rare`` in a DataFrame."""

    common: pa.Table
    rare: DataFrame
    tokens: int
    types: int


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split on ASCII whitespace, and append END to each text. Nulls are treated as empty."""
    words, counts = split_words(pc.ascii_lower(texts))
    indices = np.insert(
        words.indices.to_numpy(), np.cumsum(counts), len(words.dictionary)
    )
    return Tokens(
        pa.concat_arrays([words.dictionary, pa.array([END], words.dictionary.type)]),
        indices,
        counts + 1,
    )


def count_tokens(docs: DataFrame, max_common: int = 1 << 18) -> Vocabulary:
    """Count the occurrences of each token in the ``text`` column."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, TOKEN_CHUNK_BYTES):
            tokens = tokenize(chunk["text"])
            yield pa.record_batch(
                {"token": tokens.distinct, "n": np.bincount(tokens.indices)}
            )

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_per_chunk, "token string, n long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    total_tokens, vocab_size = counts.agg(F.sum("n"), F.count("*")).first()
    is_common = approx_top_k_condition(counts, "n", max_common) & (
        F.octet_length("token") <= _LONGEST_COMMON_TOKEN_BYTES
    )
    common = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    return Vocabulary(common, counts.filter(~is_common), total_tokens or 0, vocab_size)
