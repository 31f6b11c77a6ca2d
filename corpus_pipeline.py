"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables, and
processes the full output of the previous stage. Every stage except the last preserves the columns of ``docs``,
including any extra columns. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantsync.llm.decontamination import drop_contaminated
from tenantsync.llm.jaccard_join import drop_near_duplicates
from tenantsync.llm.language_id import filter_by_language, train_language_model
from tenantsync.llm.pieces import sample_segmentations
from tenantsync.llm.queries import load_corpus_piece_model, read_table
from tenantsync.llm.secret_scan import redact_secrets
from tenantsync.runtime import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus's labels and drop documents it cannot confidently classify.

    Documents are dropped if their text is null, has no letters or uses a script outside the known languages.
    Unlabeled documents can be kept, but if the corpus has no labels at all, every document is dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id and all null ids."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` from the redacted text. No rows are dropped; null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sampled segmentations of each document as piece ids. Empty text yields no ids; null text yields null."""
    return sample_segmentations(docs, load_corpus_piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
