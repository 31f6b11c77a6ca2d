"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared scratch storage, which keeps query plans small and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.joins import join_by_key, union_all
from tenantsync.runtime import materialize_with_aggregate


def resolve_roots(nodes_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Resolve the root of each node in a per-tenant parent-child hierarchy.

    Returns the tenant, the key, ``root`` (the full root row as a struct) and ``depth``. A node whose parent
    is null or unknown is a root. ``root`` and ``depth`` are null for nodes in a cycle and their descendants.

    Uses pointer jumping: each iteration points every unresolved node to its ancestor's ancestor, doubling the
    distance covered. If an iteration resolves no nodes, only cycles and their descendants remain.
    """
    parents_df = nodes_df.select(
        TENANT, F.col(key_col).alias(parent_col), F.lit(True).alias("_known")
    )
    row_struct = F.struct(*nodes_df.columns)
    initial_df = join_by_key(nodes_df, parents_df, [TENANT, parent_col]).select(
        TENANT,
        key_col,
        F.col(parent_col).alias("ancestor"),
        F.expr("if(_known, 1L, 0L) AS depth"),
        F.when(F.isnull("_known"), row_struct).alias("root"),
    )
    current_df, unresolved_count = materialize_with_aggregate(
        initial_df, "hierarchy", "count_if(root IS NULL)"
    )
    resolved_dfs, previous_count = [], None
    while unresolved_count and unresolved_count != previous_count:
        ancestors_df = union_all([*resolved_dfs, current_df]).selectExpr(
            TENANT, f"{key_col} AS ancestor", "struct(ancestor, depth, root) AS above"
        )
        next_df = join_by_key(
            current_df.filter("root IS NULL"),
            ancestors_df,
            [TENANT, "ancestor"],
            "inner",
        ).selectExpr(
            TENANT,
            key_col,
            "above.ancestor",
            "depth + above.depth AS depth",
            "above.root",
        )
        resolved_dfs.append(current_df.filter("root IS NOT NULL"))
        previous_count = unresolved_count
        current_df, unresolved_count = materialize_with_aggregate(
            next_df, "hierarchy", "count_if(root IS NULL)"
        )
    depth_sql = "CAST(if(root IS NULL, NULL, depth) AS INT) AS depth"
    return union_all([*resolved_dfs, current_df]).selectExpr(
        TENANT, key_col, "root", depth_sql
    )


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the minimum node ID in its connected component.

    Returns ``node`` and ``component``, omitting the minimum node of each component. Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is
    an aggregation and a join, so no task collects an adjacency list and the edge count never grows.
    """
    edges_df = (
        edge_list_df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges_df, changed_count = materialize_with_aggregate(
        edges_df.distinct(), "components", "count(*)"
    )
    while changed_count:
        min_neighbor_df = edges_df.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("least")
        )
        large_star_df = join_by_key(edges_df, min_neighbor_df, ["low"]).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        min_neighbor_df = large_star_df.groupBy("high").agg(F.min("low").alias("least"))
        small_star_df = join_by_key(
            large_star_df, min_neighbor_df, ["high"], "inner"
        ).selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges_df, changed_count = materialize_with_aggregate(
            deduplicated_df, "components", "count_if(moved)"
        )
    return edges_df.selectExpr("high AS node", "low AS component")
