"""Row hashing for checksums and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync.functions.cleaning import NESTED_TYPES, to_lossless_json


def row_hash(df: DataFrame, columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns. Different seeds produce independent hashes.

    Spark's hash functions skip nulls and empty arrays, so ``(null, 'a')`` and ``('a', null)`` would collide.
    To avoid this, each value is prefixed with a null flag and nested values are hashed as JSON.
    """
    hash_inputs: list[Column | str] = [F.lit(seed)]
    for name in columns:
        is_nested = isinstance(df.schema[name].dataType, NESTED_TYPES)
        hash_inputs += [F.isnull(name), to_lossless_json(name) if is_nested else name]
    return F.xxhash64(*hash_inputs)
