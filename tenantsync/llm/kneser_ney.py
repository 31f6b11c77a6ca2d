"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), trained and applied with joins.

Texts are lowercased, split on ASCII whitespace and wrapped in start and end tokens. N-grams are keyed by 64-bit
hashes. Each n-gram seen in training gets a weight: the log ratio of its last word's probability to the back-off
estimate, plus its own log back-off weight as a context. A text's log-probability is then that of the same number of
unknown words, plus the weights of all its n-grams found in the model. Scoring thus reduces to an inner join and a sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.arrays import (
    to_list_array,
    combine_hashes,
    hash_words,
    ragged_indices,
    iter_text_chunks,
    text_chunk_ranges,
)
from tenantsync.llm.bloom import build_bloom_array, might_contain
from tenantsync.llm.frames import approx_top_k_condition, valid_utf8_text
from tenantsync.operators.joins import join_by_key, union_all
from tenantsync.runtime import materialize

# Used when an order's counts are too sparse or too uniform to estimate discounts from.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_EMPTY, _START, _END = 0, 1, 2
_FILTER_ROW_BITS = 20


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``grams`` has ``gram``, ``weight`` and ``expected`` (the smoothed count). Logs are natural."""

    order: int
    grams: DataFrame
    unknown_log_probability: float
    start_weight: float


class _NGrams(NamedTuple):
    """Hashed n-grams of one order in a batch of texts. Contexts omit the last word, and suffixes omit the first."""

    owners: np.ndarray
    hashes: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    at_start: np.ndarray


def train_kneser_ney(corpus: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on the ``text`` column. Null texts are treated as empty, and duplicate rows are all counted.

    An empty corpus yields a model containing only the unknown word, for which every perplexity is 1.
    """

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for n, grams in enumerate(_extract_ngrams(chunk["text"], order), 1):
                hashes = {
                    "gram": grams.hashes,
                    "context": grams.contexts,
                    "suffix": grams.suffixes,
                }
                increments = (grams.at_start | (n == order)).astype(np.int64)
                yield pa.record_batch(
                    {
                        "n": np.full(len(increments), n, np.int32),
                        **hashes,
                        "count": increments,
                    }
                )

    schema = "n int, gram long, context long, suffix long, count long"
    raw_counts = corpus.select(valid_utf8_text()).mapInArrow(emit_ngrams, schema)
    raw_counts = materialize(
        raw_counts.groupBy("n", "gram", "context", "suffix").agg(
            F.sum("count").alias("count")
        ),
        "n-grams",
    )
    uniform_prob = 1 / (raw_counts.where("n = 1").count() + 1)

    counts = [
        _with_discounts(_adjusted_counts(raw_counts, n, order))
        for n in range(1, order + 1)
    ]
    context_aggs = [
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("back_off"),
    ]
    contexts = [
        materialize(grams.groupBy("context").agg(*context_aggs), "contexts")
        for grams in counts
    ]

    weight_tables = []
    for n, grams in enumerate(counts, 1):
        grams = join_by_key(grams, contexts[n - 1], ["context"], "inner")
        if weight_tables:
            grams = grams.join(
                weight_tables[-1].selectExpr(
                    "gram AS suffix", "probability AS shorter"
                ),
                "suffix",
            )
        back_off_prob = F.col("back_off") * (
            F.col("shorter") if weight_tables else uniform_prob
        )
        probability = (F.col("count") - F.col("discount")) / F.col(
            "total"
        ) + back_off_prob
        weight = F.log(probability / back_off_prob)
        expected = probability * F.col("total")
        columns = {"probability": probability, "weight": weight, "expected": expected}
        grams = grams.select(
            "gram", *(expr.cast("float").alias(name) for name, expr in columns.items())
        )
        if n < order:
            grams = grams.join(
                contexts[n].selectExpr("context AS gram", "back_off"), "gram", "left"
            )
            grams = grams.withColumn(
                "weight", F.expr("float(weight + ln(coalesce(back_off, 1)))")
            ).drop("back_off")
        weight_tables.append(materialize(grams, "n-gram-weights"))

    initial_contexts = union_all(contexts[:2]).where(
        F.col("context").isin(_EMPTY, _START)
    )
    back_offs = {row.context: row.back_off for row in initial_contexts.collect()}
    unknown_prob = back_offs.get(_EMPTY, 1.0) * uniform_prob
    start_back_off = back_offs.get(_START, 1.0)
    return KneserNeyModel(
        order,
        union_all(weight_tables).drop("probability"),
        math.log(unknown_prob),
        math.log(start_back_off),
    )


def perplexities(
    docs: DataFrame, model: KneserNeyModel, max_hot_grams: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` (words plus the end token) and ``perplexity`` for every row.

    To avoid partition skew, up to ``max_hot_grams`` of the most frequent n-grams are broadcast and looked up
    map-side. The rest are pruned with a Bloom filter and joined to the model by hash. Null texts are treated as
    empty, and every row is scored independently, including duplicates.
    """
    is_hot = approx_top_k_condition(model.grams, "expected", max_hot_grams)
    hot = model.grams.where(is_hot).toArrow()
    cold = model.grams.where(~is_hot)
    lookups = (
        hot["gram"].to_numpy(),
        hot["weight"].to_numpy(),
        build_bloom_array(model.grams, "gram", _FILTER_ROW_BITS),
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(lookups)
    order = model.order

    @F.arrow_udf("n_tokens long, hot_weight double, cold_grams array<long>")
    def score_hot_grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hot_hashes, hot_weights, bloom_filter = broadcast_lookups.value
        hot_index = pd.Index(hot_hashes)
        for texts in batches:
            for start, stop in text_chunk_ranges(texts):
                yield _look_up_ngrams(
                    texts[start:stop], order, hot_index, hot_weights, bloom_filter
                )

    partial_scores = docs.select(
        "doc_id", "lang", score_hot_grams(valid_utf8_text()).alias("local")
    ).select("doc_id", "lang", "local.*")
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "n-gram-requests",
    )
    cold_matches = partial_scores.select(
        "row", F.explode("cold_grams").alias("gram")
    ).join(cold, "gram")
    scores = partial_scores.join(
        cold_matches.groupBy("row").agg(F.sum("weight").alias("cold_weight")),
        "row",
        "left",
    )
    weight = (
        model.start_weight + F.col("hot_weight") + F.coalesce("cold_weight", F.lit(0.0))
    )
    perplexity = F.exp(-model.unknown_log_probability - weight / F.col("n_tokens"))
    return scores.select("doc_id", "lang", "n_tokens", perplexity.alias("perplexity"))


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts.get(count) for count in range(1, 5)):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _adjusted_counts(raw_counts: DataFrame, n: int, order: int) -> DataFrame:
    """Return continuation counts (distinct preceding words), or raw counts for top-order and text-initial n-grams."""
    grams = raw_counts.where(F.col("n") == n).drop("n")
    if n == order:
        return grams
    continuations = (
        raw_counts.where(F.col("n") == n + 1)
        .groupBy(F.col("suffix").alias("gram"))
        .agg(F.count("*").alias("preceded"))
    )
    adjusted = grams.join(continuations, "gram", "left").withColumn(
        "count", F.coalesce("preceded", "count")
    )
    return materialize(adjusted.drop("preceded"), "adjusted-counts")


def _with_discounts(grams: DataFrame) -> DataFrame:
    count_of_counts = (
        grams.where("count <= 4").groupBy("count").agg(F.count("*")).collect()
    )
    discount_by_count = F.lit(list(discounts(dict(count_of_counts))))
    return grams.withColumn(
        "discount", discount_by_count[F.least("count", F.lit(3)).cast("int") - 1]
    )


def _extract_ngrams(texts: pa.Array, order: int) -> Iterator[_NGrams]:
    word_hashes, word_counts = hash_words(texts)
    text_indices, positions = ragged_indices(word_counts + 2)
    tokens = np.where(positions == 0, _START, _END).astype(np.uint64)
    tokens[(positions > 0) & (positions <= word_counts[text_indices])] = word_hashes
    suffixes = np.full_like(tokens, _EMPTY)
    for n in range(1, order + 1):
        contexts = np.roll(suffixes, 1)
        hashes = combine_hashes(contexts, tokens) if n > 1 else tokens
        is_complete = positions >= max(1, n - 1)
        hash_arrays = (
            array[is_complete].view(np.int64) for array in (hashes, contexts, suffixes)
        )
        yield _NGrams(
            text_indices[is_complete], *hash_arrays, positions[is_complete] == n - 1
        )
        suffixes = hashes


def _look_up_ngrams(
    texts: pa.Array,
    order: int,
    hot_index: pd.Index,
    hot_weights: np.ndarray,
    bloom_filter: np.ndarray,
) -> pa.Array:
    by_order = list(_extract_ngrams(texts, order))
    bloom_masks = [might_contain(bloom_filter, grams.hashes) for grams in by_order]
    hashes = np.concatenate(
        [grams.hashes[mask] for grams, mask in zip(by_order, bloom_masks, strict=True)]
    )
    text_indices = np.concatenate(
        [grams.owners[mask] for grams, mask in zip(by_order, bloom_masks, strict=True)]
    )
    hot_positions = hot_index.get_indexer(hashes)
    is_cold = hot_positions < 0
    n_tokens = np.bincount(by_order[0].owners, minlength=len(texts))
    hot_weight = np.bincount(
        text_indices[~is_cold], hot_weights[hot_positions[~is_cold]], len(texts)
    ).astype(float)
    cold_hashes_by_text = hashes[is_cold][
        np.argsort(text_indices[is_cold], kind="stable")
    ]
    cold_grams = to_list_array(
        cold_hashes_by_text, np.bincount(text_indices[is_cold], minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [n_tokens, hot_weight, cold_grams], ["n_tokens", "hot_weight", "cold_grams"]
    )
