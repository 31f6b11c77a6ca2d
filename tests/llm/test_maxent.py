import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tenantsync.llm import maxent
from tenantsync.llm.maxent import score_texts, train_maxent
from tenantsync.llm.softmax import SoftmaxConfig, FactoredSoftmax
from tests.helpers import collect_multiset
from tests.llm.corpus import documents, prose

SMALL_CONFIG = SoftmaxConfig(classes=8, class_size=8, bits=12)


def tokens(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), None]


def generate_skip_gram_triples(seed):
    """Generate word triples where the first word determines the third and the second is independent."""
    rng = Random(seed)
    return " ".join(
        f"ask{(n := rng.randrange(6))} gap{rng.randrange(6)} echo{n}"
        for _ in range(2000)
    )


@pytest.mark.parametrize("max_common", [0, 20, 1000])
def test_counts_and_base_scores_are_exact_for_any_common_token_limit(spark, max_common):
    train_texts = [
        None,
        "",
        "É é A a\x0ba b </s>",
        "x" * 100,
        *(prose(seed % 25, 40, 300) for seed in range(30)),
    ]
    texts = [*train_texts[:6], "unseen É W1", prose(99, 200_000, 600)]
    model = train_maxent(
        documents(spark, *enumerate(train_texts)),
        SMALL_CONFIG,
        mixings=1,
        max_common=max_common,
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.vocabulary.tokens, model.vocabulary.types) == (
        counts.total(),
        len(counts),
    )
    scored_rows = score_texts(
        documents(spark, *enumerate(texts), (5, texts[5]), (None, None)), model
    ).collect()
    assert len(scored_rows) == len(texts) + 2
    for row in scored_rows:
        freqs, normalizer = [
            counts[token] for token in tokens(texts[row.doc_id or 0])
        ], counts.total() + len(counts) + 1
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / normalizer) for count in freqs), rel=1e-9
        )
        assert -math.inf < row.score < 0


def test_ngram_and_skip_gram_features_each_reduce_held_out_perplexity(
    spark, monkeypatch
):
    monkeypatch.setattr(maxent, "FAN_IN", 2)
    monkeypatch.setattr(maxent, "WEIGHT_BLOCKS", 5)
    train_docs = documents(
        spark, *((seed, generate_skip_gram_triples(seed)) for seed in range(60))
    ).repartition(3)

    def compute_triple_perplexities(features):
        model = train_maxent(
            train_docs, SoftmaxConfig(8, 8, features, bits=12), mixings=2
        )
        row = score_texts(
            documents(spark, (1, generate_skip_gram_triples(999))), model
        ).first()
        return 10 ** (-row.base_score / 2000), 10 ** (-row.score / 2000)

    assert compute_triple_perplexities(((1,),)) == pytest.approx((18**3, 6**3), rel=0.2)
    assert compute_triple_perplexities(((1,), (2,)))[1] == pytest.approx(6**2, rel=0.2)


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=SMALL_CONFIG.zero_weights().shape).astype(np.float32)
    softmax = FactoredSoftmax(
        SMALL_CONFIG, rng.integers(0, 9, SMALL_CONFIG.slots), weights
    )
    log_probabilities = softmax.log_probabilities(
        np.tile([5, 80, 7, 4095], (SMALL_CONFIG.slots, 1)),
        np.arange(SMALL_CONFIG.slots),
    )
    assert np.exp(log_probabilities).sum() == pytest.approx(1, rel=1e-5)


def test_weight_update_matches_finite_difference_gradient():
    features = np.array([[1, 2], [1, 3], [1, 2]])
    slots = np.array([3, 40, 9])
    masses = np.ones(SMALL_CONFIG.slots)
    softmax = FactoredSoftmax(SMALL_CONFIG, masses, SMALL_CONFIG.zero_weights())
    softmax.learn(features, slots, rate=1e-4)
    for index in np.flatnonzero(softmax.weights):
        delta = SMALL_CONFIG.zero_weights()
        delta[index] = 0.01
        logp_plus, logp_minus = (
            FactoredSoftmax(SMALL_CONFIG, masses, w)
            .log_probabilities(features, slots)
            .sum()
            for w in (delta, -delta)
        )
        assert softmax.weights[index] / 1e-4 == pytest.approx(
            (logp_plus - logp_minus) / 0.02, abs=2e-3
        )


def test_empty_tables(spark):
    model = train_maxent(documents(spark), SMALL_CONFIG, mixings=1)
    assert collect_multiset(
        score_texts(documents(spark, (1, "a b")), model),
        "n_tokens",
        "n_known",
        "base_score",
    ) == {(3, 0, 0): 1}
    assert score_texts(documents(spark), model).isEmpty()
