import math
import re
from collections import Counter

import pytest

from tenantsync.llm import language_id
from tenantsync.llm.language_id import (
    CharNGrams,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.helpers import collect_multiset, get_physical_plan, values
from tests.llm.corpus import documents

LABELLED = [
    (1, "The weather is fine, and the sea is warm.", "en"),
    (2, "Where is the way to the station?", "en"),
    (3, "Das Wetter ist schön, und das Meer ist warm.", "de"),
    (4, "Погода хорошая, и море тёплое.", "ru"),
]
IGNORED = [(5, "no label here", None), (6, None, "fr"), (7, "12 + 34", "it")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, *LABELLED, *IGNORED), CharNGrams(bits=20)
    )


def extract_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    ngrams = (
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def predict_naive_bayes(text):
    counts = {lang: Counter() for _, _, lang in LABELLED}
    for _, example, lang in LABELLED:
        counts[lang].update(extract_ngrams(example))
    vocab = set().union(*counts.values())
    priors = Counter(lang for _, _, lang in LABELLED)
    known_ngrams = [ngram for ngram in extract_ngrams(text) if ngram in vocab]
    joint = {
        lang: priors[lang]
        * math.prod(
            (freqs[ngram] + 0.1) / (freqs.total() + 0.1 * len(vocab))
            for ngram in known_ngrams
        )
        for lang, freqs in counts.items()
    }
    return max(joint, key=joint.get), max(joint.values()) / sum(joint.values())


def test_predictions_match_naive_bayes_without_hashing(spark, model):
    texts = ["warm", "a", "IST", "Море", "the Meer", "w 1 w", "日本語"]
    for row in identify_language(documents(spark, *enumerate(texts)), model).collect():
        language, posterior = predict_naive_bayes(row.text)
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(posterior, rel=1e-4),
        )


def test_training_ignores_rows_without_labels_or_letters(model):
    assert model.languages == ("de", "en", "ru")


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "42 !?"),
        (None, "the way"),
        (4, "das Meer " * 200_000),
        (5, "the"),
        (5, "the"),
    ]
    predictions = identify_language(documents(spark, *rows), model)
    expected = {
        (1, "und"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
        (None, "en"): 1,
        (4, "de"): 1,
        (5, "en"): 2,
    }
    assert collect_multiset(predictions, "doc_id", "lang_pred") == expected
    assert values(predictions.filter("lang_pred = 'und'"), "score") == [0, 0, 0]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, (1, "same", "nl"), (2, "same", "af"))
    assert collect_multiset(
        identify_language(docs, train_language_model(docs)), "lang_pred", "score"
    ) == {("af", 0.5): 2}


def test_empty_tables(spark, model):
    untrained = train_language_model(documents(spark))
    assert values(
        identify_language(documents(spark, (1, "text")), untrained), "lang_pred"
    ) == ["und"]
    assert filter_by_language(documents(spark, (1, "text")), untrained).isEmpty()
    assert identify_language(documents(spark), model).isEmpty()


def test_filter_keeps_rows_unchanged_and_scores_them_once(spark, model):
    docs = documents(
        spark, (1, "the sea is fine"), (2, "das Meer"), (3, "日本語"), (4, None)
    )
    filtered_docs = filter_by_language(docs, model)
    assert collect_multiset(filtered_docs) == collect_multiset(
        docs.filter("doc_id <= 2")
    )
    assert get_physical_plan(filtered_docs).count("ArrowEvalPython") == 1
    assert values(filter_by_language(docs, model, languages=["de"]), "doc_id") == [2]


def test_unknown_script_is_rejected_despite_class_imbalance(spark):
    english_rows = [(doc_id, LABELLED[doc_id % 2][1], "en") for doc_id in range(9)]
    imbalanced_model = train_language_model(
        documents(spark, *english_rows, LABELLED[2])
    )
    docs = documents(
        spark,
        (1, "the sea is warm"),
        (2, "Η θάλασσα είναι ζεστή"),
        (3, "日本語"),
        (4, None),
    )
    predictions = {
        row.doc_id: row for row in identify_language(docs, imbalanced_model).collect()
    }
    assert (predictions[3].lang_pred, predictions[3].score) == (
        "en",
        pytest.approx(0.9),
    )
    assert [predictions[doc_id].coverage for doc_id in (1, 2, 3, 4)] == pytest.approx(
        [1, 0, 0, 0], abs=0.05
    )
    assert values(filter_by_language(docs, imbalanced_model), "doc_id") == [1]


def test_script_seen_only_in_one_mislabelled_text_is_rejected(spark):
    docs = documents(
        spark, (1, LABELLED[0][1] * 20_000, "en"), (2, "Η θάλασσα είναι ζεστή", "en")
    )
    assert values(filter_by_language(docs, train_language_model(docs)), "doc_id") == [1]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most 2 languages"):
        train_language_model(documents(spark, *LABELLED))
