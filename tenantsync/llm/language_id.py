"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text. Feature hashing fixes the model size at one row of buckets per
language, so the log-probability matrix can be broadcast and scoring requires no shuffle.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.llm.arrays import counts_to_offsets, text_chunk_ranges
from tenantsync.llm.frames import (
    evaluate_once,
    temp_column_name,
    valid_utf8_text,
    with_struct_fields,
)
from tenantsync.runtime import collect_control_rows, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_CHUNK_BYTES = 1 << 18
_DOCUMENT_COUNT = -1
_PREDICTED = ("lang_pred", "score", "coverage")


@dataclass(frozen=True)
class CharNGrams:
    """Feature hasher that maps n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of non-letter characters is collapsed to a single space.
    """

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def hashed(
        self, texts: pa.Array, folding_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket IDs indexed by n-gram length and end position, along with the offsets of the texts.

        A text with no letters occupies one position. Positions with no n-gram get the sentinel bucket ``buckets``.
        """
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        starts = counts_to_offsets([len(text) for text in padded])[:-1]
        codes = folding_table[
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        ]
        keep_mask = (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
        keep_mask[starts] = True
        codes = codes[keep_mask]
        offsets = counts_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
        bucket_ids = np.empty((self.longest, len(codes)), np.intp)
        rolling_hash = np.zeros_like(codes)
        for lookback in range(self.longest):
            rolling_hash = (
                np.roll(rolling_hash ^ (rolling_hash >> 15), 1) + codes
            ) * np.uint32(0x9E3779B1)
            bucket_ids[lookback] = rolling_hash >> (32 - self.bits)
            incomplete_positions = offsets[:-1, None] + np.arange(lookback)
            bucket_ids[
                lookback, incomplete_positions[incomplete_positions < len(codes)]
            ] = self.buckets
        bucket_ids[0, codes == _SPACE] = self.buckets
        return bucket_ids, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` is a language-by-bucket matrix, with zeros for unseen buckets."""

    grams: CharNGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @property
    def typical(self) -> np.ndarray:
        """Per-language mask of the buckets that are more likely than under a uniform distribution."""
        return (self.log_likelihoods < 0) & (
            self.log_likelihoods > -np.log(self.grams.buckets)
        )


def train_language_model(
    docs: DataFrame, ngrams: CharNGrams = CharNGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. If no rows
    remain, the model has no languages. Raises an error if there are more than MAX_LANGUAGES languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = _build_case_folding_table()
        doc_counts = Counter()
        counts = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for start, stop in text_chunk_ranges(texts, _CHUNK_BYTES):
                    features, offsets = ngrams.hashed(texts[start:stop], folding_table)
                    counts[language] += np.bincount(
                        features.ravel(), minlength=ngrams.buckets + 1
                    )
                    doc_counts[language] += np.count_nonzero(np.diff(offsets) > 1)
        for language, doc_count in (+doc_counts).items():
            seen = np.flatnonzero(counts[language][:-1])
            buckets = np.append(seen, _DOCUMENT_COUNT)
            totals = np.append(counts[language][seen], doc_count)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": totals,
                }
            )

    labelled = docs.select("lang", "text").dropna().select("lang", valid_utf8_text())
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    sizes = sorted(
        collect_control_rows(
            totals.filter(F.col("bucket") == _DOCUMENT_COUNT),
            "languages",
            MAX_LANGUAGES,
        )
    )
    languages = tuple(row.lang for row in sizes)
    bucket_counts = totals.filter(F.col("bucket") != _DOCUMENT_COUNT).toArrow()
    counts = np.zeros((len(languages), ngrams.buckets + 1))
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()

    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array([row.n for row in sizes], float)
    return LanguageModel(
        ngrams, languages, np.log(priors / priors.sum()), log_likelihoods
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the most probable language of ``text``), ``score`` (its posterior) and ``coverage``.

    The posterior is normalized over the trained languages only, so it can be near 1 for a text in an unseen
    language. In that case ``coverage``, the fraction of n-grams that are typical of the predicted language, is low.

    Null texts and texts with no letters get ``und`` and zeros, as do all texts if the model has no languages.
    Ties resolve to the first language in sort order. Each row, including duplicates, is scored independently and
    without truncation. Existing columns with the three output names are overwritten and all others are preserved.
    Empty input produces empty output.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model), _PREDICTED
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    min_coverage: float = 0.2,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``, unmodified.

    ``languages`` defaults to all of the model's languages. The default ``min_coverage`` rejects texts in a script
    the model was not trained on; for a trained language, unigram matches alone exceed that threshold.
    """
    pred_col = temp_column_name()
    is_confident = (F.col(pred_col)["score"] >= min_score) & (
        F.col(pred_col)["coverage"] >= min_coverage
    )
    is_target_language = F.col(pred_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    predictions = docs.withColumn(
        pred_col, evaluate_once(_predict_language(docs.sparkSession, model))
    )
    return predictions.filter(is_target_language & is_confident).drop(pred_col)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(_PREDICTED, (UNDETERMINED, 0.0, 0.0))
            )
        )
    ngrams = model.grams
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]
    broadcast_model = spark.sparkContext.broadcast(
        (model.log_likelihoods, model.typical)
    )

    @F.arrow_udf("lang_pred string, score double, coverage double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folding_table, (weights, typical) = (
            _build_case_folding_table(),
            broadcast_model.value,
        )
        for texts in batches:
            for start, stop in text_chunk_ranges(texts, _CHUNK_BYTES):
                features, offsets = ngrams.hashed(texts[start:stop], folding_table)
                log_probs = [
                    np.add.reduceat(
                        row[features].sum(axis=0), offsets[:-1], dtype=float
                    )
                    for row in weights
                ]
                log_joint = np.stack(log_probs, axis=1) + log_priors
                posterior = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
                best_indices = log_joint.argmax(axis=1)
                has_letter = np.diff(offsets) > 1
                predicted_labels = pa.array(labels).take(
                    np.where(has_letter, best_indices, len(labels) - 1)
                )
                coverage = _compute_coverage(typical, best_indices, features, offsets)
                yield pa.StructArray.from_arrays(
                    [predicted_labels, posterior * has_letter, coverage], _PREDICTED
                )

    return predict(valid_utf8_text())


def _compute_coverage(
    typical: np.ndarray,
    languages: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each text's n-grams that are typical of its given language, or 0 if it has no n-grams."""
    width = typical.shape[1]
    is_typical = typical.take(features + np.repeat(languages * width, np.diff(offsets)))
    is_ngram = features < width - 1
    matched, total = (
        np.add.reduceat(mask, offsets[:-1], 1, np.int64).sum(axis=0)
        for mask in (is_typical, is_ngram)
    )
    return matched / np.maximum(total, 1)


def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all other characters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    uppercase = np.flatnonzero(is_letter & np.char.isupper(code_points.view("U1")))
    folding_table = np.where(is_letter, code_points, _SPACE)
    folding_table[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return folding_table
