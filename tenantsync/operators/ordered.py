"""Exact, skew-resistant window functions for groups of any size.

A standard window sorts each group in one task, which does not scale when one tenant or key holds a third of
all rows. This module samples the data to find large groups and range-partitions them into slices. Windows run
within each slice, and one summary row per slice propagates values across slice boundaries. Sampling affects
only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import materialize_with_aggregate

PLAIN_WINDOW_ROWS = 250_000
MIN_SLICE_ROWS = 5_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 200_000
_SLICES_PER_CORE = 16
_SAMPLES_PER_SLICE = 32
_FEWEST_CUTS = 4

_SLICE = "_slice"
_NOTHING: Mapping[str, Column] = MappingProxyType({})


@dataclass(frozen=True)
class Ordering:
    """A window specification partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``cuts`` holds the sorted boundaries at which each new slice starts, for large groups only. Their number is
    capped at roughly ``MAX_SLICES`` for any input, so the boundaries and slice summaries can be broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Ordering:
        """Choose slice boundaries by sampling ``df``. They can be reused for DataFrames derived from it."""
        spark, row_count = df.sparkSession, df.count()
        if row_count <= PLAIN_WINDOW_ROWS:
            return cls(keys, order)
        target_slice_rows = row_count // (
            _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        slice_rows = max(
            min(target_slice_rows, MAX_SLICE_ROWS),
            MIN_SLICE_ROWS,
            row_count // MAX_SLICES,
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_df = df.select(*keys, F.struct(*order).alias("_position")).sample(
            stride / slice_rows, seed=1
        )
        ranked_df = sample_df.withColumn(
            "_n", F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        )
        groups = ranked_df.filter(f"_n % {stride} = 0").groupBy(*keys)
        boundaries_df = groups.agg(
            F.sort_array(F.collect_set("_position")).alias("_cuts")
        )
        large_groups_df = boundaries_df.filter(F.size("_cuts") >= _FEWEST_CUTS)
        materialized_df, max_boundaries = materialize_with_aggregate(
            large_groups_df, "window-cuts", "max(size(_cuts))"
        )
        return (
            cls(keys, order, materialized_df, max_boundaries)
            if max_boundaries
            else cls(keys, order)
        )

    def scan(
        self,
        df: DataFrame,
        previous: Mapping[str, Column] = _NOTHING,
        following: Mapping[str, Column] = _NOTHING,
        total_before: Mapping[str, Column] = _NOTHING,
    ) -> DataFrame:
        """Add the named window columns. The ``order`` values must be unique within each group.

        ``previous`` gives the last non-null value among preceding rows. ``following`` gives the next row's
        value, which must never be null. ``total_before`` gives the running sum of preceding rows, starting at 0.
        """
        partition_cols = self.keys if self.cuts is None else [*self.keys, _SLICE]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        window_exprs = {
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        }
        window_exprs |= {
            name: F.lead(value).over(window) for name, value in following.items()
        }
        window_exprs |= {
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in total_before.items()
        }
        if self.cuts is None:
            return df.withColumns(window_exprs)

        within_slice_df = self._with_slice(df, "left").withColumns(window_exprs)
        cross_slice_df = self._carried(
            self._with_slice(df, "inner"), previous, following, total_before
        )
        merged_exprs = {
            name: F.coalesce(name, f"_carried_{name}")
            for name in (*previous, *following)
        }
        merged_exprs |= {
            name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))
            for name in total_before
        }
        joined_df = join_by_key(
            within_slice_df, F.broadcast(cross_slice_df), partition_cols
        ).withColumns(merged_exprs)
        return joined_df.select(*df.columns, *merged_exprs)

    def _with_slice(self, df: DataFrame, how: str) -> DataFrame:
        """Assign each row a slice ID by binary search over its group's boundaries; null for unsliced groups."""
        sliced_df = join_by_key(df, F.broadcast(self.cuts), self.keys, how)
        sliced_df = sliced_df.withColumns(
            {
                "_found": F.when(F.isnotnull("_cuts"), 0),
                "_position": F.struct(*self.order),
            }
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            step_sql = (
                f"if(get(_cuts, _found + {(1 << bit) - 1}) <= _position, {1 << bit}, 0)"
            )
            sliced_df = sliced_df.withColumn("_found", F.expr(f"_found + {step_sql}"))
        # The explode is an optimizer barrier that stops the steps being inlined into an exponentially large expression.
        return sliced_df.select(*df.columns, F.explode(F.array("_found")).alias(_SLICE))

    def _carried(
        self,
        sliced_df: DataFrame,
        previous: Mapping[str, Column],
        following: Mapping[str, Column],
        total_before: Mapping[str, Column],
    ) -> DataFrame:
        """For each slice, compute the contribution of the group's other slices to each output column."""

        def sort_key_if_not_null(value: Column) -> Column:
            return F.when(value.isNotNull(), F.struct(*self.order))

        values = [*previous.values(), *following.values(), *total_before.values()]
        contributing_df = sliced_df.filter(reduce(or_, map(F.isnotnull, values)))
        summaries_df = contributing_df.groupBy(*self.keys, _SLICE).agg(
            *(
                F.max_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in previous.items()
            ),
            *(
                F.min_by(value, sort_key_if_not_null(value)).alias(name)
                for name, value in following.items()
            ),
            *(F.sum(value).alias(name) for name, value in total_before.items()),
        )
        slice_ids_df = self.cuts.select(
            *self.keys, F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias(_SLICE)
        )
        group_window = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_window = group_window.orderBy(_SLICE)
        following_window = group_window.orderBy(F.desc(_SLICE))
        return join_by_key(slice_ids_df, summaries_df, [*self.keys, _SLICE]).select(
            *self.keys,
            _SLICE,
            *(
                F.last(name, ignorenulls=True)
                .over(preceding_window)
                .alias(f"_carried_{name}")
                for name in previous
            ),
            *(
                F.last(name, ignorenulls=True)
                .over(following_window)
                .alias(f"_carried_{name}")
                for name in following
            ),
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in total_before
            ),
        )
