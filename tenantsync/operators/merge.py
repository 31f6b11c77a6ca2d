"""Deduplication, upserts and comparison of row versions by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import identifier_sql
from tenantsync.operators.joins import join_by_key

ACTION = "action"
BLOCKS_UPDATE = "_defends"


def _rank(order_cols: Sequence[Column]) -> Column:
    """Combine the ordering columns into one sortable struct. Nulls sort as oldest."""
    return F.struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(order_cols))
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, breaking ties deterministically on the row's values.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(_rank(order_cols).alias("_rank"), *value_cols)).alias("_newest")
    )
    return latest_df.selectExpr(
        *(
            ("" if name in keys else "_newest.") + identifier_sql(name)
            for name in df.columns
        )
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
) -> DataFrame:
    """Upsert changes into the target table. Keys in ``changes_df`` must not be null.

    The latest change for a key replaces all its target rows unless one of them is newer; on a tie, the change
    is applied. Other rows are preserved, including duplicates. The target is only joined to subsets of the
    changes, so it is not shuffled when the changes are small enough for Spark to broadcast.
    """
    upsert_keys_df = filter_unblocked_keys(
        changes_df.select(*keys).distinct(),
        challenged_rows(target_df, changes_df, keys, order_cols),
        keys,
    )
    upserts_df = join_by_key(
        get_latest_versions(changes_df, keys, order_cols),
        upsert_keys_df,
        keys,
        "left_semi",
    )
    return join_by_key(target_df, upsert_keys_df, keys, "left_anti").unionByName(
        upserts_df
    )


def challenged_rows(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
) -> DataFrame:
    """Return target rows with incoming changes. ``BLOCKS_UPDATE`` flags rows newer than all their key's changes."""
    latest_changes_df = changes_df.groupBy(*keys).agg(
        F.max(_rank(order_cols)).alias("_challenger")
    )
    matched_df = join_by_key(target_df, latest_changes_df, keys, "inner")
    return matched_df.withColumn(
        BLOCKS_UPDATE, _rank(order_cols) > F.col("_challenger")
    ).drop("_challenger")


def filter_unblocked_keys(
    df: DataFrame, matched_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys a merge would write: those not flagged ``BLOCKS_UPDATE`` by :func:`challenged_rows`."""
    return df.join(
        matched_df.filter(BLOCKS_UPDATE).select(*keys).distinct(),
        list(keys),
        "left_anti",
    ).select(*df.columns)


def compare_by_key(
    previous_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two keyed tables, labeling each key ``inserted``, ``deleted``, ``updated`` or ``unchanged``.

    Returns the previous values for deleted keys and the current values for all others.
    """
    value_cols = [name for name in current_df.columns if name not in keys]
    old_df = previous_df.select(
        F.struct(*keys).alias("key"), F.struct(*value_cols).alias("old")
    )
    new_df = current_df.select(
        F.struct(*keys).alias("key"), F.struct(*value_cols).alias("new")
    )
    diff_df = old_df.join(new_df, "key", "full").selectExpr(
        "key",
        "coalesce(new, old) AS shown",
        f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                 WHEN old = new THEN 'unchanged' ELSE 'updated' END AS {ACTION}""",
    )
    return diff_df.select("key.*", "shown.*", ACTION)


def compute_daily_merge_outcomes(
    versions_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    arrival_col: str,
) -> DataFrame:
    """Compute per-tenant outcome counts for merging each daily batch in order, without running the merges.

    Each key is aggregated to one row per day first, so window partitions are bounded by the number of days.
    """
    daily_df = versions_df.groupBy(
        *keys, F.col(arrival_col).cast("date").alias("batch_day")
    ).agg(F.count("*").alias("staged_rows"), F.max(_rank(order_cols)).alias("staged"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("batch_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.withColumn("landed", F.max("staged").over(preceding_window))
        .groupBy(TENANT, "batch_day")
        .agg(
            F.expr("sum(staged_rows) AS staged_rows"),
            F.expr("count_if(landed IS NULL) AS inserted_keys"),
            F.expr("count_if(staged > landed) AS updated_keys"),
            F.expr("count_if(staged <= landed) AS stale_keys"),
        )
    )
