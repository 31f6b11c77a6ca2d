"""Approximate aggregations using bounded-size sketches that each task builds before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.hashing import row_hash
from tenantsync.functions.timestamps import format_month
from tenantsync.operators.extract import list_tenants
from tenantsync.runtime import materialize

# Sketch sizes. Standard errors are about 0.8% for counts and overlaps, and 0.01% of the rows for ranks.
_HLL_BITS = 14
_THETA_BITS = 12
_KLL_SIZE = 16384

_SAMPLES_AT_THRESHOLD = 400

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 8


def estimate_distinct_rows(df: DataFrame) -> DataFrame:
    """Return the exact ``source_rows`` count and an estimate of ``distinct_rows``, ignoring the tenant column."""
    fingerprint = row_hash(df, [name for name in df.columns if name != TENANT])
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(fingerprint, _HLL_BITS))
    return df.agg(
        F.count("*").alias("source_rows"),
        F.least(estimate, F.count("*")).alias("distinct_rows"),
    )


def estimate_tenant_overlap(df: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of distinct rows for each tenant pair, using one theta sketch per tenant.

    Sketches are joined instead of rows, so the cost of the pairwise comparison is independent of table size.
    """
    fingerprint = row_hash(df, [name for name in df.columns if name != TENANT])
    sketches = df.groupBy(TENANT).agg(
        F.theta_sketch_agg(fingerprint, _THETA_BITS).alias("sketch")
    )
    sketches = materialize(sketches, "tenant-sketches")
    other_tenant = F.explode(F.lit(list_tenants(sketches)).cast("array<string>"))
    tenant_pairs = sketches.select(
        F.col(TENANT).alias("tenant_a"), other_tenant.alias("tenant_b")
    ).filter("tenant_a < tenant_b")
    repartitioned_pairs = tenant_pairs.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "tenant_a", "tenant_b"
    )
    joined_df = repartitioned_pairs.join(sketches.toDF("tenant_a", "a"), "tenant_a")
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_BITS + 1))
    similarity = F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity")
    return joined_df.join(sketches.toDF("tenant_b", "b"), "tenant_b").select(
        "tenant_a", "tenant_b", similarity
    )


def estimate_quantiles(
    df: DataFrame, value: Column, ranks: Mapping[int, float]
) -> DataFrame:
    """Estimate quantiles of an integer column per tenant, one for each labelled rank. Nulls are ignored.

    Returns ``label``, ``quantile`` and the exact ``row_count``. A KLL sketch returns actual input values,
    whereas ``percentile_approx`` uses floating point and loses precision beyond 53 bits.
    """
    values_df = df.select(TENANT, value.alias("value")).filter("value IS NOT NULL")
    sketches = values_df.groupBy(TENANT).agg(
        F.kll_sketch_agg_bigint("value", _KLL_SIZE).alias("sketch"),
        F.count("*").alias("row_count"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(ranks.values())))
    labelled_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(ranks)), quantiles)
    ).alias("label", "quantile")
    return sketches.select(TENANT, labelled_quantiles, "row_count")


def find_heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    min_fraction: float,
    total_rows: int | None = None,
) -> DataFrame:
    """Return the non-null keys found in more than ``min_fraction`` of all rows, with their exact ``row_count``.

    Candidates are the keys that exceed half that fraction in a sample; a true heavy hitter is expected to clear this
    cutoff by ten standard deviations. Only the candidates, at most about ``2 / min_fraction``, are broadcast and
    counted exactly.
    """
    threshold = min_fraction * (df.count() if total_rows is None else total_rows)
    keys_df = df.select(*keys).dropna()
    if threshold > _SAMPLES_AT_THRESHOLD:
        sample_counts = (
            keys_df.sample(_SAMPLES_AT_THRESHOLD / threshold, seed=1)
            .groupBy(*keys)
            .count()
        )
        candidates = sample_counts.filter(F.col("count") > _SAMPLES_AT_THRESHOLD / 2)
        keys_df = keys_df.join(F.broadcast(candidates), list(keys), "left_semi")
    return (
        keys_df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > threshold)
    )


def build_daily_distinct_sketches(
    df: DataFrame, value_column: str, time_column: str
) -> DataFrame:
    """Compute the row count and an HLL sketch of tenant-scoped distinct values per tenant and day."""
    by_tenant_day = df.dropna(subset=[value_column, time_column]).groupBy(
        TENANT, F.col(time_column).cast("date").alias("day")
    )
    sketch = F.hll_sketch_agg(F.xxhash64(TENANT, value_column), _HLL_BITS)
    return by_tenant_day.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_monthly_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per tenant and month, labelling subtotals and the grand total ``*``."""
    monthly_cube = daily_sketches.withColumn("month", format_month(F.col("day"))).cube(
        TENANT, "month"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return monthly_cube.agg(
        F.sum("row_count").alias("row_count"), estimate.alias("estimate")
    ).fillna("*")


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter of the keys as a table of 64-bit words, so no single node has to hold it all.

    Each key sets bits in a single word. The false positive rate is about 1 in 700.
    """
    num_words = df.count() // _KEYS_PER_WORD + 1
    words_df = (
        df.select(*_bloom_word_and_mask(keys, num_words))
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )
    return words_df.withColumn("words", F.lit(num_words).cast("bigint"))


def find_keys_not_in_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Return the non-null keys definitely absent from a :func:`build_bloom_filter` result, with their ``row_count``.

    The filter is probed before aggregating, so only absent keys are shuffled for counting.
    """
    missing_keys = df.select(*keys).dropna()
    if first_row := bloom_filter.first():
        joined_df = missing_keys.select(
            "*", *_bloom_word_and_mask(keys, first_row.words)
        ).join(bloom_filter, "word", "left")
        missing_keys = joined_df.filter("bits IS NULL OR bits & mask <> mask")
    return missing_keys.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _bloom_word_and_mask(keys: Sequence[str], num_words: int) -> list[Column]:
    """Return a key's word index and bit mask. Each 6-bit slice of a second hash selects one bit of the word."""
    columns_sql = ", ".join(keys)
    bit_exprs = [
        f"shiftleft(1L, CAST(xxhash64(2, {columns_sql}) >>> {6 * n} & 63 AS INT))"
        for n in range(_BITS_PER_KEY)
    ]
    return [
        F.expr(f"pmod(xxhash64(1, {columns_sql}), {num_words}L) AS word"),
        F.expr(f"{' | '.join(bit_exprs)} AS mask"),
    ]
