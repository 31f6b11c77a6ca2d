import pytest

from tenantsync.llm.decontamination import drop_contaminated
from tenantsync.llm.jaccard_join import similarity_classes
from tenantsync.llm.kneser_ney import perplexities, train_kneser_ney
from tenantsync.llm.language_id import identify_language, train_language_model
from tenantsync.llm.license_scan import scan_licenses
from tenantsync.llm.maxent import score_texts, train_maxent
from tenantsync.llm.pieces import sample_segmentations
from tenantsync.llm.queries import load_corpus_piece_model
from tenantsync.llm.secret_scan import find_secrets

OPERATORS = {
    "decontamination": lambda docs: drop_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "jaccard_join": similarity_classes,
    "kneser_ney": lambda docs: perplexities(docs, train_kneser_ney(docs, order=1)),
    "language_id": lambda docs: identify_language(docs, train_language_model(docs)),
    "license_scan": scan_licenses,
    "maxent": lambda docs: score_texts(docs, train_maxent(docs, mixings=1)),
    "pieces": lambda docs: sample_segmentations(
        docs, load_corpus_piece_model(), samples=1
    ),
    "secret_scan": find_secrets,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_invalid_utf8(spark, name):
    # The text intentionally contains invalid UTF-8 bytes.
    docs = spark.range(0, 1, 1, 1).selectExpr(
        "id AS doc_id", "'en' AS lang", "string(X'613D20FFC32062') AS text"
    )
    assert len(OPERATORS[name](docs).drop("text").collect()) == 1
