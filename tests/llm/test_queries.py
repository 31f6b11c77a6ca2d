import zlib

import pytest
from pyspark.sql import functions as F

from tenantsync.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, collect_multiset, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, queries_sql.URL_RULES_APPLIED),
        (queries.secret_spans, queries_sql.SECRET_COUNTS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_LINKS),
        (queries.document_licenses, queries_sql.LICENSE_PHRASE_POSITIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    columns, _ = run_sql(data_dir, f"FROM ({statement}) LIMIT 0")
    assert_matches_sql(
        columns, collect_multiset(query(spark, data_dir), *columns), data_dir, statement
    )


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    predictions = predictions.select(
        "doc_id", "held_out", F.expr("lang = lang_pred AS right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out_correct = [row.right for row in predictions if row.held_out]
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    held_out = queries.language_model_scores(spark, data_dir).filter("held_out")
    gain = held_out.agg(F.expr("sum(score - base_score) / sum(n_tokens)")).first()[0]
    assert gain > 0.2


def test_quality_filter_mostly_rejects_documents_labelled_low_quality(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    classified_docs = queries.document_quality(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        classified_docs.groupBy("quality")
        .agg(F.avg(F.col("keep").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.4


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    normalize_sql = r"regexp_replace({}.text, '\s+', ' ', 'g')"
    contains_item_sql = f"EXISTS (FROM benchmark b WHERE contains({normalize_sql.format('d')}, {normalize_sql.format('b')}))"
    _, expected = run_sql(
        data_dir, f"SELECT doc_id, {contains_item_sql} FROM documents d"
    )
    assert any(flagged for _, flagged in expected)
    assert collect_multiset(
        queries.benchmark_overlaps(spark, data_dir), "doc_id", "contaminated"
    ) == dict.fromkeys(expected, 1)
