import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tenantsync.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    discounts,
    perplexities,
    train_kneser_ney,
)
from tenantsync.llm.quality import classify_quality, sample_trusted_documents
from tests.helpers import collect_multiset, create_df, values
from tests.llm.corpus import documents


def generate_zipf_text(seed, num_words):
    return " ".join(
        Random(seed).choices(
            [f"w{rank}" for rank in range(200)],
            [1 / n for n in range(1, 201)],
            k=num_words,
        )
    )


TRUSTED_TEXTS = [generate_zipf_text(seed, seed % 50) for seed in range(150)]


class ReferenceLanguageModel:
    """Recursive reference implementation of the modified Kneser-Ney language model."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for ngram, count in ngram_counts.items():
            self.following[ngram[:-1]][ngram[-1]] += count
        for suffix in {
            ngram[start:] for ngram in ngram_counts for start in range(len(ngram) - 1)
        }:
            self.following[suffix[1:-1]][suffix[-1]] += 1
        counts = [
            (len(context), count)
            for context, words in self.following.items()
            for count in words.values()
        ]
        self.discounts = [
            (
                0,
                *discounts(
                    Counter(count for context_len, count in counts if context_len == n)
                ),
            )
            for n in range(order)
        ]

    def grams(self, text):
        tokens = ("<s>", *(text or "").lower().split(), "</s>")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following[ngram[:-1]]
        order_discounts = self.discounts[len(ngram) - 1]
        backoff_prob = self.probability(ngram[1:])
        ngram_count = counts[ngram[-1]]
        backoff_mass = sum(order_discounts[min(count, 3)] for count in counts.values())
        return (
            (
                ngram_count
                - order_discounts[min(ngram_count, 3)]
                + backoff_mass * backoff_prob
            )
            / counts.total()
            if counts
            else backoff_prob
        )

    def perplexity(self, text):
        counts = Counter(self.grams(text))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / counts.total()
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(documents(spark, *enumerate(TRUSTED_TEXTS)))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 25, 4: 10}) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        discounts({1: 9, 2: 1})
        == discounts({1: 9, 2: 1, 3: 50, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(TRUSTED_TEXTS, 3)
    words = [*reference.following[()], "unknown"]
    assert sum(
        reference.probability(("w0", "w1", word)) for word in words
    ) == pytest.approx(1)


@pytest.mark.parametrize("hot_grams", [0, 300, 10**6])
def test_perplexities_match_reference_for_any_hot_ngram_limit(spark, model, hot_grams):
    texts = [
        None,
        "",
        "W0 w1\nw0",
        "never seen",
        TRUSTED_TEXTS[40],
        generate_zipf_text(900, 60),
        "w0 w1 w7 " * 60_000,
    ]
    reference = ReferenceLanguageModel(TRUSTED_TEXTS, 3)
    docs = documents(spark, *enumerate(texts), (5, texts[5]), (None, texts[0]))
    scored_rows = perplexities(docs, model, hot_grams).collect()
    assert len(scored_rows) == 9
    for row in scored_rows:
        assert row.perplexity == pytest.approx(
            reference.perplexity(texts[row.doc_id or 0]), rel=1e-5
        )


@pytest.mark.parametrize("order", [1, 4])
def test_perplexities_match_reference_for_other_ngram_orders(spark, order):
    model = train_kneser_ney(documents(spark, *enumerate(TRUSTED_TEXTS)), order)
    text = f"{TRUSTED_TEXTS[20]} w3 new w0"
    result = perplexities(documents(spark, (1, text)), model).first().perplexity
    assert result == pytest.approx(
        ReferenceLanguageModel(TRUSTED_TEXTS, order).perplexity(text), rel=1e-5
    )


def test_applies_per_language_threshold_and_keeps_ties(spark, model):
    english_rows = [
        (1, "w0 w0 w0", "en"),
        (2, "w1 w0 w2", "en"),
        (3, "w190 w150", "en"),
        (4, "x y z", "en"),
    ]
    other_rows = [
        (5, "x y z", "de"),
        (6, "x y z", "de"),
        (6, "x y z", "de"),
        (7, "w0 w0", None),
        (8, "x y z", None),
    ]
    result = classify_quality(
        documents(spark, *english_rows, *other_rows), model, quantile=0.5
    )
    assert values(result.filter("keep"), "doc_id") == [1, 2, 5, 6, 6, 7]


def test_empty_tables(spark, model):
    assert classify_quality(documents(spark), model).isEmpty()
    result = classify_quality(
        documents(spark, (1, "text")), train_kneser_ney(documents(spark))
    )
    assert collect_multiset(result, "perplexity", "keep") == {(1.0, True): 1}


def test_trusted_sample_contains_only_high_quality_non_toxic_texts(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (6, 1, 0),
        (6, 0, 0),
    ]
    labels_df = create_df(
        spark, "doc_id long, quality int, toxic int", *labels, (None, 1, 0)
    )
    docs = documents(spark, *((doc_id, f"text {doc_id}") for doc_id in range(8)))
    assert values(sample_trusted_documents(docs, labels_df), "text") == [
        "text 1",
        "text 2",
    ]
    assert sample_trusted_documents(docs, labels_df, max_documents=1).count() <= 1
