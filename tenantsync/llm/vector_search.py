"""Exact top-k search by inner product over integer vectors, with one KD-tree per shard.

Vectors are hash-partitioned into shards by id, so identical vectors don't cause skew. Each query first searches one
shard. Its kth score there is a lower bound on its final kth score, and is used to prune the trees of all other shards.
Each task holds one shard and one block of queries, regardless of table size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantsync.llm import kd_tree
from tenantsync.llm.arrays import to_list_array, ragged_indices
from tenantsync.runtime import materialize, materialize_with_aggregate

_LONG = np.iinfo(np.int64)
_SEARCH_RESULT_SCHEMA = (
    "query long, query_id long, vec_ids array<long>, scores array<long>"
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the top ``k`` of ``vectors`` (``vec_id``, ``vector``) for each of ``queries`` (``query_id``, ``vector``).

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k`` rows if there are fewer
    candidates. Ties are broken by ascending ``vec_id``. Scores are exact within the long range and saturate beyond it.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates can
    occupy several ranks, identical queries are deduplicated, and queries that share only their id are searched
    separately. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    points, point_count = materialize_with_aggregate(
        _usable(vectors, "vec_id"), "vectors", "count(*)"
    )
    indexed_queries = (
        _usable(queries, "query_id")
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    query_df, query_count = materialize_with_aggregate(
        indexed_queries, "queries", "count(*)"
    )
    num_shards = max(1, math.ceil(point_count / shard_rows))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)))
    query_df = query_df.withColumn(
        "home", F.pmod(F.xxhash64("query"), F.lit(num_shards))
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, exclude_self, leaf_size)

    def search_shards(shard_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(1, math.ceil(queries_per_shard / block_rows))
        replicas = points.withColumn("block", _explode_range(num_blocks)).groupBy(
            "shard", "block"
        )
        query_blocks = shard_queries.withColumn(
            "block", F.pmod(F.xxhash64("query", "shard"), F.lit(num_blocks))
        )
        return replicas.cogroup(query_blocks.groupBy("shard", "block")).applyInArrow(
            search_tile, _SEARCH_RESULT_SCHEMA
        )

    initial_queries = query_df.withColumns(
        {"shard": F.col("home"), "floor": F.lit(_LONG.min)}
    )
    initial_hits = materialize(
        search_shards(initial_queries, query_count / num_shards), "nearest-at-home"
    )
    lower_bounds = initial_hits.select("query", F.get("scores", k - 1).alias("floor"))
    bounded = query_df.join(lower_bounds, "query", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_LONG.min))
    )
    other_hits = search_shards(
        bounded.withColumn("shard", _explode_range(num_shards)).filter("shard <> home"),
        query_count,
    )

    hits = initial_hits.unionByName(other_hits).select(
        "query", "query_id", F.inline(F.arrays_zip("vec_ids", "scores"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("scores"), "vec_ids")
    )
    ranked = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.selectExpr("query_id", "rank", "vec_ids AS vec_id", "scores AS score")


def _usable(df: DataFrame, id_column: str) -> DataFrame:
    typed = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.isnotnull(id_column) & F.forall("vector", lambda x: x.isNotNull())
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, exclude_self: bool, leaf_size: int
) -> pa.Table:
    scores = np.zeros((len(block), 0))
    ids = np.zeros((len(block), 0), np.int64)
    if len(shard) and len(block):
        vectors = (
            shard["vector"].chunks + block["vector"].cast(shard["vector"].type).chunks
        )
        matrix = _as_matrix(pa.concat_arrays(vectors))
        tree = kd_tree.build_kd_tree(
            shard["vec_id"].to_numpy(), matrix[: len(shard)], leaf_size
        )
        lower_bounds = block["floor"].to_numpy()
        lower_bounds = np.where(
            lower_bounds == _LONG.min, -np.inf, lower_bounds.astype(matrix.dtype)
        )
        excluded_ids = block["query_id"].to_numpy() if exclude_self else None
        scores, ids = kd_tree.search(
            tree, matrix[len(shard) :], k, lower_bounds, excluded_ids
        )
    is_hit = np.isfinite(scores)
    int_scores = (
        scores[is_hit].astype(np.longdouble).clip(_LONG.min, _LONG.max).astype(np.int64)
    )
    hits = {
        "vec_ids": to_list_array(ids[is_hit], is_hit.sum(axis=1)),
        "scores": to_list_array(int_scores, is_hit.sum(axis=1)),
    }
    return pa.table({"query": block["query"], "query_id": block["query_id"], **hits})


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix. Use the faster float64 if sums stay exact (below 2 ** 53), otherwise longdouble."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = max(1, lengths.max())
    score_upper_bound = np.abs(values.astype(float)).max(initial=0) ** 2 * width
    matrix = np.zeros(
        (len(vectors), width),
        np.float64 if score_upper_bound < 2**53 else np.longdouble,
    )
    matrix[ragged_indices(lengths)] = values
    return matrix
