"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync.runtime import materialize_lookup


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated once per row.

    The optimizer inlines a plain column's expression into the filters and lambdas that reference it. Wrapping the
    expression in a generator prevents this.
    """
    return F.explode(F.array(expr))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate an expensive struct once and add the given fields as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return (
        df.withColumn(temp_col, evaluate_once(struct))
        .withColumns(fields)
        .drop(temp_col)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``. Texts are shuffled only if many ids are excluded."""
    temp_col = temp_column_name()
    excluded_ids = materialize_lookup(
        excluded.select(F.col("doc_id").alias(temp_col)).distinct(),
        "unwanted-documents",
    )
    return docs.join(
        excluded_ids, F.col("doc_id").eqNullSafe(F.col(temp_col)), "left_anti"
    )


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD. Spark tolerates invalid bytes, but Python does not."""
    return F.make_valid_utf8("text").alias("text")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def approx_top_k_condition(df: DataFrame, value_col: str, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` rows, those with the largest positive ``value_col``.

    The cutoff comes from a log-scale histogram of a few hundred buckets. This avoids a sort, which would gather
    every task's top rows in one place.
    """
    bucket_expr = F.floor(F.log2(value_col) * 16)
    total = 0
    for bucket, count in sorted(
        df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        total += count
        if total > limit:
            return bucket_expr > bucket
    return F.lit(True)
