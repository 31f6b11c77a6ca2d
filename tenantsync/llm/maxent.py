"""Distributed training and document scoring for a hashed maximum-entropy language model.

A token's probability is its slot's probability under the class-factored softmax, multiplied by its add-one smoothed
relative frequency within that slot in the training data. Training uses iterative parameter mixing (McDonald, Hall
and Mann, 2010): each task takes gradient steps on its own partition, and the weight updates are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    iter_text_chunks,
    text_chunk_ranges,
)
from tenantsync.llm.frames import valid_utf8_text
from tenantsync.llm.softmax import SoftmaxConfig, FactoredSoftmax
from tenantsync.llm.vocabulary import (
    TOKEN_CHUNK_BYTES,
    Vocabulary,
    count_tokens,
    tokenize,
)
from tenantsync.runtime import materialize

# Weights are split into WEIGHT_BLOCKS blocks, each averaged by tree aggregation over FAN_IN tasks at a time.
WEIGHT_BLOCKS = 256
FAN_IN = 1024


@dataclass(frozen=True)
class MaxEntModel:
    """Model parameters. ``slot_masses`` sums add-one token counts per slot; shared slots add 1 for unknown tokens."""

    design: SoftmaxConfig
    vocabulary: Vocabulary
    frequent: pa.Array
    slot_masses: np.ndarray
    weights: np.ndarray


def train_maxent(
    docs: DataFrame,
    config: SoftmaxConfig = SoftmaxConfig(),
    mixings: int = 3,
    rate: float = 0.05,
    max_common: int = 1 << 18,
) -> MaxEntModel:
    """Train for one epoch on the ``text`` column, averaging weights across tasks in ``mixings`` rounds.

    Null text is treated as empty, and duplicate rows are counted each time. ``max_common`` limits how many token
    counts are broadcast for scoring; the rest are looked up with a join. Frequency ties are broken
    lexicographically. Empty input produces a model with an empty vocabulary.
    """
    vocabulary = count_tokens(docs, max_common)
    frequent = pa.array(
        vocabulary.common["token"][: config.shortlist].to_pylist(), pa.string()
    )
    model = MaxEntModel(
        config,
        vocabulary,
        frequent,
        _compute_slot_masses(config, vocabulary, frequent),
        config.zero_weights(),
    )
    for shard in range(mixings):
        texts = docs.filter(F.pmod(F.xxhash64("text"), F.lit(mixings)) == shard).select(
            valid_utf8_text()
        )
        model = replace(
            model,
            weights=model.weights + _compute_mean_weight_update(texts, model, rate),
        )
    return model


def score_texts(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Score the full ``text`` of each row independently, including duplicates. Null text is treated as empty.

    Returns ``doc_id``, ``n_tokens`` (words plus the end-of-text token), ``n_known`` (tokens seen in training),
    ``score`` (the text's log10 probability under the model) and ``base_score`` (the same under an add-one unigram
    baseline). Other columns are ignored, and empty input produces empty output.
    """
    config = model.design
    frequent = model.frequent
    masses = model.slot_masses
    vocabulary = model.vocabulary
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, vocabulary.common)
    )

    @F.arrow_udf(
        "n_tokens long, slot_score double, common_score double, others array<string>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, common = broadcast_model.value
        softmax = FactoredSoftmax(config, masses, weights)
        for texts in batches:
            for start, stop in text_chunk_ranges(texts, TOKEN_CHUNK_BYTES):
                tokens = tokenize(texts[start:stop])
                features, slots = config.examples(tokens, frequent)
                slot_scores = softmax.log_probabilities(features, slots) / math.log(
                    10
                ) - np.log10(masses[slots])
                counts = (
                    common["n"]
                    .take(pc.index_in(tokens.distinct, common["token"]))
                    .fill_null(0)
                    .to_numpy()
                )
                is_uncommon = counts[tokens.indices] == 0
                starts = counts_to_offsets(tokens.per_text)[:-1]
                uncommon_tokens = tokens.distinct.take(tokens.indices[is_uncommon])
                fields = {
                    "n_tokens": tokens.per_text,
                    "slot_score": np.add.reduceat(slot_scores, starts),
                    "common_score": np.add.reduceat(
                        np.log10(counts + 1)[tokens.indices], starts
                    ),
                    "others": to_list_array(
                        uncommon_tokens,
                        np.add.reduceat(is_uncommon, starts, dtype=np.int64),
                    ),
                }
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    partial_scores = docs.select(
        "doc_id", score_batches(valid_utf8_text()).alias("local")
    ).select("doc_id", "local.*")
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    matched = partial_scores.select("row", F.explode("others").alias("token")).join(
        vocabulary.rare, "token"
    )
    rare_scores = matched.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.expr("sum(log10(n + 1)) AS rare_score")
    )
    count_score = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - size(others) + coalesce(n_rare, 0) AS n_known"),
        (
            count_score
            - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.types + 1)
        ).alias("base_score"),
        (count_score + F.col("slot_score")).alias("score"),
    )


def _compute_slot_masses(
    config: SoftmaxConfig, vocabulary: Vocabulary, frequent: pa.Array
) -> np.ndarray:
    @F.arrow_udf("long")
    def assign_slots(tokens: pa.Array) -> pa.Array:
        return pa.array(config.place(tokens, frequent)[0])

    masses = (np.arange(config.slots) >= config.slots // 2).astype(float)
    common_slots, _ = config.place(
        vocabulary.common["token"].combine_chunks(), frequent
    )
    np.add.at(masses, common_slots, vocabulary.common["n"].to_numpy() + 1)
    for slot, mass in (
        vocabulary.rare.groupBy(assign_slots("token"))
        .agg(F.sum(F.col("n") + 1))
        .collect()
    ):
        masses[slot] += mass
    return masses


def _compute_mean_weight_update(
    texts: DataFrame, model: MaxEntModel, rate: float
) -> np.ndarray:
    """Train on each partition and return the mean weight update, weighted by each partition's token count."""
    config = model.design
    frequent = model.frequent
    masses = model.slot_masses
    initial_weights = texts.sparkSession.sparkContext.broadcast(model.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        softmax, n_tokens = (
            FactoredSoftmax(config, masses, initial_weights.value.copy()),
            0,
        )
        for chunk in iter_text_chunks(batches, TOKEN_CHUNK_BYTES):
            features, slots = config.examples(tokenize(chunk["text"]), frequent)
            softmax.learn(features, slots, rate)
            n_tokens += len(slots)
        if n_tokens:
            blocks = np.array_split(
                (softmax.weights - initial_weights.value).astype(np.float16).ravel(),
                WEIGHT_BLOCKS,
            )
            rows = [
                {"block": i, "tokens": n_tokens, "change": block.tobytes()}
                for i, block in enumerate(blocks)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    schema = "block long, tokens long, change binary"
    changes = texts.mapInArrow(train_partition, schema).withColumn(
        "team", F.spark_partition_id().cast("long")
    )
    n_groups = texts.rdd.getNumPartitions()
    while n_groups > 1:
        grouped = changes.withColumn("team", F.expr(f"team DIV {FAN_IN}")).groupBy(
            "block", "team"
        )
        changes, n_groups = grouped.applyInArrow(
            _average_weight_updates, f"{schema}, team long"
        ), math.ceil(n_groups / FAN_IN)
    blocks = [row.change for row in sorted(changes.collect())]
    initial_weights.unpersist()
    if not blocks:
        return config.zero_weights()
    return np.frombuffer(b"".join(blocks), np.float16).reshape(model.weights.shape)


def _average_weight_updates(changes: pa.Table) -> pa.Table:
    n_tokens = changes["tokens"].to_numpy()
    stacked = np.stack(
        [np.frombuffer(change, np.float16) for change in changes["change"].to_pylist()]
    )
    mean = ((n_tokens / n_tokens.sum()).astype(np.float32) @ stacked).astype(np.float16)
    return pa.Table.from_pylist(
        [
            changes[:1].to_pylist()[0]
            | {"tokens": n_tokens.sum(), "change": mean.tobytes()}
        ]
    )
