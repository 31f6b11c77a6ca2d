"""A bounded-size Bloom filter over 64-bit hashes, used to prune non-matching keys before a join.

A hash's high bits select a 64-bit row, and its low bits select three bit positions in that row. The false positive
rate grows with the number of hashes, which costs time but never drops a match.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_SHIFTS = (0, 6, 12)


def build_bloom_table(df: DataFrame, key_col: str, row_bits: int) -> DataFrame:
    """Build the Bloom filter as a DataFrame of its non-empty rows, at most ``2 ** row_bits`` of them."""
    return df.groupBy(_row(key_col, row_bits).alias("bloom_row")).agg(
        F.bit_or(_bit_mask(key_col)).alias("bloom_bits")
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key_col: str, row_bits: int
) -> DataFrame:
    """Keep the rows whose ``key_col`` occurs in ``keys_df``, plus some false positives, without shuffling ``df``."""
    has_bits = F.col("bloom_bits").bitwiseAND(_bit_mask(key_col)) == _bit_mask(key_col)
    bloom_table = F.broadcast(build_bloom_table(keys_df, key_col, row_bits))
    return df.join(
        bloom_table,
        (_row(key_col, row_bits) == F.col("bloom_row")) & has_bits,
        "left_semi",
    )


def build_bloom_array(df: DataFrame, key_col: str, row_bits: int) -> np.ndarray:
    """Collect the Bloom filter into a dense array for :func:`might_contain`."""
    bloom_table = build_bloom_table(df, key_col, row_bits).toArrow()
    bloom_filter = np.zeros(1 << row_bits, np.int64)
    bloom_filter[bloom_table["bloom_row"].to_numpy()] = bloom_table[
        "bloom_bits"
    ].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    rows = bloom_filter[
        (hashes >> (65 - len(bloom_filter).bit_length())) & (len(bloom_filter) - 1)
    ]
    return (
        reduce(
            np.bitwise_and,
            (rows >> ((hashes >> shift) & 63) for shift in _HASH_SHIFTS),
            1,
        )
        == 1
    )


def _row(key_col: str, row_bits: int) -> Column:
    return F.shiftrightunsigned(key_col, 64 - row_bits)


def _bit_mask(key_col: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_col}, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
    )
