import math
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tenantsync.llm.piece_lattice import Lattice, PieceTrie
from tenantsync.llm.pieces import decode_pieces, sample_segmentations
from tenantsync.llm.queries import PIECE_MODEL_FILE, load_corpus_piece_model
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import documents, prose, with_clashing_columns

# A small vocabulary in which "a" and "b" have equal scores. ID 6 is the byte fallback.
SURFACES = [b"a", b"b", b"ab", b"ba", b" ", b" a"]
SCORES = np.log([0.3, 0.3, 0.15, 0.05, 0.1, 0.1, 1.0])
TRIE = PieceTrie({surface: piece_id for piece_id, surface in enumerate(SURFACES)})


@pytest.fixture(scope="module")
def model():
    return load_corpus_piece_model()


def segmentations(text):
    prefixes = [
        (piece_id, len(surface))
        for piece_id, surface in enumerate(SURFACES)
        if text.startswith(surface)
    ] or [(6, 1)]
    return (
        [
            (piece_id, *rest)
            for piece_id, size in prefixes
            for rest in segmentations(text[size:])
        ]
        if text
        else [()]
    )


def segmentation_probabilities(text):
    weights = {path: math.exp(SCORES[list(path)].sum()) for path in segmentations(text)}
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def draw(texts, k):
    return list(
        Lattice(texts, TRIE, SCORES, np.full(256, 6)).sample(
            np.arange(len(texts), dtype=np.uint64), k
        )
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("ab x", max_size=7).map(str.encode), min_size=1, max_size=3))
def test_returns_each_segmentation_once_when_sample_size_exceeds_population(texts):
    for text, samples in zip(texts, draw(texts, 25), strict=True):
        expected = segmentation_probabilities(text)
        assert len(samples) == len(expected) and all(
            sample.log_inclusion == 0 for sample in samples
        )
        assert {
            tuple(sample.ids): math.exp(sample.log_probability) for sample in samples
        } == pytest.approx(expected)


def test_samples_without_replacement_with_unbiased_weights():
    probs = segmentation_probabilities(b"aba ab")
    draws = draw([b"aba ab"] * 12_000, 3)
    observed = Counter(
        tuple(tuple(sample.ids) for sample in samples) for samples in draws
    )
    expected = {
        (a, b, c): len(draws)
        * probs[a]
        * probs[b]
        / (1 - probs[a])
        * probs[c]
        / (1 - probs[a] - probs[b])
        for a in probs
        for b in probs.keys() - {a}
        for c in probs.keys() - {a, b}
    }
    chi_square = sum(
        (observed[outcome] - count) ** 2 / count for outcome, count in expected.items()
    )
    assert observed.keys() <= expected.keys() and chi_square < 1.25 * len(expected)
    estimates = Counter()
    for ids, log_probability, log_inclusion in (
        sample for samples in draws for sample in samples
    ):
        estimates[tuple(ids)] += math.exp(log_probability - log_inclusion) / len(draws)
    assert estimates == pytest.approx(probs, abs=0.012)


def test_samples_round_trip_through_decode_pieces_and_sentencepiece(spark, model):
    texts = [
        "Hello world",
        "  two\r\n\tlines  ",
        " ",
        "a\x00▁b <s> <0x41>",
        "日本語🙂ﬁ",
    ]
    texts += ["x" * 5000, prose(1, 100_000)]
    samples = decode_pieces(
        sample_segmentations(documents(spark, *enumerate(texts)), model), model
    ).collect()
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    for row in samples:
        assert (
            row.round_trip
            and row.text == processor.decode(row.ids) == texts[row.doc_id]
        )
        assert row.log_probability <= 0 and row.log_inclusion <= 0
    assert (
        len({(row.doc_id, tuple(row.ids)) for row in samples})
        == len(samples)
        > len(texts)
    )


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    def collect_samples(docs, seed=0):
        samples = sample_segmentations(docs, model, alpha=0.2, seed=seed)
        return collect_multiset(samples.selectExpr("doc_id", "sample", "string(ids)"))

    docs = documents(
        spark,
        *((doc_id, "segmentations of the same sentence") for doc_id in range(6)),
        (9, "other words"),
    )
    baseline = collect_samples(docs)
    assert (
        baseline
        == collect_samples(docs.repartition(5))
        != collect_samples(docs, seed=1)
    )
    assert len({ids for _, sample, ids in baseline if sample == 1}) == 7


def test_edge_case_rows(spark, model):
    docs = documents(spark, (1, None), (2, ""), (None, "the"), (3, "the"), (3, "the"))
    result = sample_segmentations(docs, model, samples=1).selectExpr(
        "doc_id", "size(ids)", "round_trip"
    )
    assert collect_multiset(result) == {
        (1, None, True): 1,
        (2, 0, True): 1,
        (None, 1, True): 1,
        (3, 1, True): 2,
    }
    assert sample_segmentations(documents(spark), model).isEmpty()


def test_decodes_edge_case_ids(spark, model):
    utf8_lead_byte_id = int(model.byte_ids[0xC3])
    df = create_df(
        spark,
        "ids array<int>",
        *zip([None, [], [1, 2], [None], [-1], [10**6], [utf8_lead_byte_id]]),
    )
    decoded = decode_pieces(with_clashing_columns(df), model)
    assert [row.text for row in decoded.collect()] == [
        None,
        "",
        "",
        None,
        None,
        None,
        "�",
    ]
