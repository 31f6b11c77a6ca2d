"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_join_key"


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. A balanced tree keeps planning fast even with thousands of inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    left_df = union_all(dfs[:midpoint], allow_missing)
    right_df = union_all(dfs[midpoint:], allow_missing)
    return left_df.unionByName(right_df, allowMissingColumns=allow_missing)


def join_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table that has one row per key.

    Comparing the keys as a struct makes the join null-safe and also enables skew handling. ``lookup_df`` is
    usually aggregated by the same keys, so a join on the plain columns would reuse its partitioning, but AQE
    only splits a skewed key of ``df`` when both sides are freshly shuffled. Auto-broadcast still applies.
    """
    join_key = F.struct(*keys)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return df.join(
        lookup_df.select(join_key.alias(_KEY), *value_cols),
        join_key == F.col(_KEY),
        how,
    ).drop(_KEY)


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key not in ``existing_df``, shuffling ``df`` only once. Keys must not be null."""
    return (
        df.dropDuplicates(list(keys))
        .join(existing_df.select(*keys), list(keys), "left_anti")
        .select(*df.columns)
    )


def join_dimension(
    df: DataFrame,
    dim_df: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
    prefix: str = "dim_",
) -> DataFrame:
    """Join ``df`` to a dimension table. ``on`` maps columns of ``df`` to columns of ``dim_df``.

    Null keys never match. ``prefix`` is added to dimension column names that collide with those of ``df``.
    """
    rename_map = {name: prefix + name for name in dim_df.columns if name in df.columns}
    if collisions := sorted(set(rename_map.values()) & {*df.columns, *dim_df.columns}):
        raise ValueError(
            f"The prefix {prefix!r} gives names that are taken: {collisions}"
        )
    condition = [
        F.col(fact_col) == F.col(rename_map.get(dim_col, dim_col))
        for fact_col, dim_col in on.items()
    ]
    return df.join(dim_df.withColumnsRenamed(rename_map), condition, how)
