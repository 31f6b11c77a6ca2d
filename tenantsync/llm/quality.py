"""Perplexity-based quality filtering with a Kneser-Ney model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantsync.llm.kneser_ney import KneserNeyModel, perplexities
from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import materialize, materialize_lookup

# Bucket perplexities in steps of about 0.01 percent to bound the size of each language's histogram.
_STEPS_PER_LOG_UNIT = 10_000


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2_000
) -> DataFrame:
    """Return the deduplicated texts of up to ``max_documents`` trusted document ids.

    An id is trusted if its minimum ``quality`` in ``labels`` is 1 and it is never labeled ``toxic``. Ids are selected
    by hash, so the sample is deterministic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = doc_labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    sampled_ids = materialize_lookup(
        trusted_ids.orderBy(F.xxhash64("doc_id")).limit(max_documents), "trusted-ids"
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id", "left_semi")
        .select("text")
        .dropna()
        .distinct()
    )


def classify_quality(
    docs: DataFrame, model: KneserNeyModel, quantile: float = 0.9
) -> DataFrame:
    """Mark a document as ``keep`` if its perplexity is at or below the given quantile for its ``lang``.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the language's ``threshold`` and ``keep`` for every
    row. Ties at the threshold are all kept, duplicate rows are counted separately, rows with a null language form
    their own group, and null text is treated as empty. Texts are never truncated, other columns are ignored, and
    empty input produces no rows. Texts in the model's training set have much lower perplexity than others.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"quantile must be above 0 and at most 1, got {quantile}")
    scored = materialize(perplexities(docs, model), "perplexities")
    scored = scored.withColumn(
        "step", F.ceil(F.log("perplexity") * _STEPS_PER_LOG_UNIT)
    )

    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)
    histogram = (
        scored.groupBy("lang", "step").count().withColumn("share", cumulative_share)
    )
    thresholds = (
        histogram.filter(F.col("share") >= quantile)
        .groupBy("lang")
        .agg(F.min("step").alias("last_step"))
    )

    joined = join_by_key(
        scored, materialize_lookup(thresholds, "quality-thresholds"), ["lang"]
    )
    threshold = F.exp(F.col("last_step") / _STEPS_PER_LOG_UNIT).alias("threshold")
    return joined.select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        threshold,
        F.expr("step <= last_step AS keep"),
    )
