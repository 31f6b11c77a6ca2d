"""Corpus queries built from the text operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.llm.decontamination import find_overlaps
from tenantsync.llm.jaccard_join import similarity_classes
from tenantsync.llm.kneser_ney import train_kneser_ney
from tenantsync.llm.language_id import identify_language, train_language_model
from tenantsync.llm.license_scan import scan_licenses
from tenantsync.llm.maxent import score_texts, train_maxent
from tenantsync.llm.pieces import PieceModel, load_piece_model, sample_segmentations
from tenantsync.llm.quality import classify_quality, sample_trusted_documents
from tenantsync.llm.secret_scan import KINDS, LITERAL, PATTERNS, find_secrets
from tenantsync.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tenantsync.llm.vector_search import quantize, top_inner_products
from tenantsync.operators.joins import join_by_key

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_corpus_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from ``model_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on URL rules or its host's propagated trust and distrust scores."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret counts and spans for each document, with a SHA-256 digest of the regex-matched spans."""
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_secret_spans(_filter_secrets_by_kind(*PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_secret_spans(F.col("secrets")).alias("spans"),
        F.size(_filter_secrets_by_kind(LITERAL)).cast("long").alias("n_literal"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors by quantized inner product for every 50th ``vec_id``, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0").toDF("query_id", "vector"), k=5
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a model of trusted text and compare it to its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(
        docs,
        train_kneser_ney(
            sample_trusted_documents(docs, read_table(spark, data_dir, "labels"))
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of directly linked documents."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap in words."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    stats = overlaps.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("n_words").alias("longest"),
    )
    joined = join_by_key(docs.select("doc_id"), stats, ["doc_id"]).fillna(
        0, ["n_items", "longest"]
    )
    return joined.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "longest AS overlap_words"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. ``base_labels`` has exact phrase matches; ``labels`` adds template matches."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), LICENSE_PHRASES
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.col("containment"))
        .alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4)
    )
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document, with a round-trip decoding check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_corpus_piece_model()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. One in seven is held out of training for model comparison."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(7)
    )
    model = train_maxent(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _is_held_out(num_folds: int) -> Column:
    """Null for a row without an id, which is thus not learned from either."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 2).alias("held_out")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_secret_spans(secrets: Column) -> Column:
    """Format full-match spans as comma-separated ``kind:start:end``, sorted by start and then by KINDS order."""

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        rank = F.array_position(F.lit(list(KINDS)), kind)
        return F.struct(
            start, rank, end, F.concat_ws(":", kind, start, end).alias("span")
        )

    return F.array_join(
        F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
    )
