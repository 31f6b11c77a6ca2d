"""SCD Type 2 history, column-level changes and as-of joins over the row versions that a merge overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.operators.merge import get_latest_versions
from tenantsync.operators.ordered import Ordering
from tenantsync.sources.catalog import TableSpec


def build_scd2_history(
    versions_df: DataFrame, table: TableSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one row per key and period in which the tracked columns are unchanged.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Versions with a null cursor cannot be ordered
    in time and are ignored.
    """
    keys = table.row_key
    time_col = table.cursor
    tracked_values = F.struct(*tracked_cols)
    ordering = Ordering.fit(versions_df, keys, [time_col])
    lagged_df = ordering.scan(
        _deduplicate_versions(versions_df, table, tracked_cols),
        previous={"_before": tracked_values},
    )
    period_starts_df = lagged_df.filter(
        ~F.col("_before").eqNullSafe(tracked_values)
    ).drop("_before")
    periods_df = ordering.scan(
        period_starts_df,
        following={"valid_to": F.col(time_col)},
        total_before={"_earlier": F.lit(1)},
    )
    return periods_df.select(
        *keys,
        F.expr("CAST(_earlier + 1 AS INT) AS period_no"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_column_changes(
    versions_df: DataFrame, table: TableSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version and changed tracked column, with the old and new values as strings."""
    keys = table.row_key
    order_cols = [table.cursor, *table.tie_breakers]
    distinct_df = versions_df.select(*keys, *order_cols, *tracked_cols).distinct()
    lagged_df = Ordering.fit(versions_df, keys, order_cols).scan(
        distinct_df, previous={"_before": F.struct(*tracked_cols)}
    )
    change_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_before.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    ]
    changes_df = lagged_df.filter("_before IS NOT NULL").select(
        *keys, *order_cols, F.inline(F.array(*change_structs))
    )
    return changes_df.filter("old_value IS DISTINCT FROM new_value")


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    table: TableSpec,
    on: Sequence[str],
    at: str,
    attach: Sequence[str],
) -> DataFrame:
    """Join each distinct row to the ``attach`` columns of the version in effect at its ``at`` timestamp.

    ``on`` lists the columns of ``df`` that reference the keys of ``table``. Rows and versions are unioned
    into one timeline per key, so the join costs a sort regardless of how many versions a key has.
    """
    keys = [TENANT, *on]
    payload_cols = [name for name in df.columns if name not in (*keys, at)]
    lookups_df = df.select(
        *keys, at, F.struct(F.lit(True).alias("_present"), *payload_cols).alias("_row")
    )

    def build_timeline(
        lookup_rows_df: DataFrame, version_rows_df: DataFrame
    ) -> DataFrame:
        keyed_df = version_rows_df.dropna(subset=table.row_key).select(
            *table.row_key, table.cursor, F.struct(*attach)
        )
        return lookup_rows_df.unionByName(
            keyed_df.toDF(*keys, at, "_version"), allowMissingColumns=True
        )

    # Versions have a null _row and nulls sort first, so a version precedes rows with the same timestamp.
    ordering = Ordering.fit(build_timeline(lookups_df, versions_df), keys, [at, "_row"])
    timeline_df = build_timeline(
        lookups_df.distinct(), _deduplicate_versions(versions_df, table, attach)
    )
    matched_df = ordering.scan(
        timeline_df, previous={"_in_force": F.col("_version")}
    ).filter("_row IS NOT NULL")
    return matched_df.select(
        *(f"_row.{name}" if name in payload_cols else name for name in df.columns),
        "_in_force.*",
    )


def _deduplicate_versions(
    versions_df: DataFrame, table: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate versions by key and non-null cursor value, using the same precedence as a merge."""
    dedup_keys = [*table.row_key, table.cursor]
    required_cols = dict.fromkeys([*dedup_keys, *table.tie_breakers, *columns])
    with_cursor_df = versions_df.filter(F.isnotnull(table.cursor)).select(
        *required_cols
    )
    return get_latest_versions(with_cursor_df, dedup_keys, table.version_order())
