import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantsync.llm import minhash, tiles
from tenantsync.llm.arrays import rebatch_by_key
from tenantsync.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tenantsync.llm.minhash import Similarity, jaccard_matrix
from tests.helpers import collect_multiset
from tests.llm.corpus import documents, prose, substitute_words


def brute_force_jaccard_join(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingles)
            if 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingles
    ]
    class_ids = list(range(len(texts)))
    while class_ids != (
        propagated_ids := [
            min(class_ids[j] for j in neighbors) for neighbors in adjacency
        ]
    ):
        class_ids = propagated_ids
    return {
        (doc_id, class_ids[doc_id], len(adjacency[doc_id]) - 1, texts.index(text)): 1
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("block_texts", [1024, 16, 4])
def test_matches_brute_force_jaccard_join(spark, monkeypatch, block_texts):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", block_texts)
    rng = Random(4)
    source_words = prose(0, 400).split()
    hot_group = [
        substitute_words(prose(1, 120), *rng.sample(range(120), rng.randint(0, 3)))
        for _ in range(70)
    ]
    chain = [" ".join(source_words[start : start + 100]) for start in range(0, 200, 8)]
    shared_passage = [
        f"{prose(2, 60)} {prose(10 + i, rng.randint(3, 40))}" for i in range(40)
    ]
    texts = rng.sample(
        hot_group + chain + shared_passage + [prose(100 + i, 30) for i in range(40)],
        175,
    )
    assert collect_multiset(
        similarity_classes(documents(spark, *enumerate(texts)))
    ) == brute_force_jaccard_join(texts)


def test_classes_without_link_counts_match_brute_force_with_few_intra_block_links(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 1)
    monkeypatch.setattr(
        tiles, "_block_among", lambda num_blocks: F.pmod("text_id", num_blocks)
    )
    texts = [
        substitute_words(prose(i % 3, 80), *Random(i).sample(range(80), i % 4))
        for i in range(45)
    ]
    result = similarity_classes(documents(spark, *enumerate(texts)), count_links=False)
    assert set(collect_multiset(result)) == {
        (doc_id, class_id, copy_of)
        for doc_id, class_id, _, copy_of in brute_force_jaccard_join(texts)
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_large_near_duplicate_cluster_uses_one_tile_per_text_and_band(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 10)
    row_counts, links_within = [], tiles.links_within
    monkeypatch.setattr(
        tiles,
        "links_within",
        lambda *args: row_counts.append(args[0].count()) or links_within(*args),
    )
    docs = documents(
        spark,
        *((doc_id, f"{prose(1, 100)} page{doc_id % 300}") for doc_id in range(310)),
    )
    result = similarity_classes(docs, count_links=count_links).drop("doc_id", "copy_of")
    assert collect_multiset(result) == {(0, 309) if count_links else (0,): 310}
    assert row_counts[0] <= 300 * 32 and row_counts[1] == 0


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        prose(seed, num_words)
        for seed in range(100)
        for num_words in (84, 104 + seed % 2)
    ]
    result = collect_multiset(similarity_classes(documents(spark, *enumerate(texts))))
    assert (
        result == brute_force_jaccard_join(texts)
        and sum(n_links for _, _, n_links, _ in result) == 100
    )


def test_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "one two"),
        (4, "One\ttwo"),
        (5, "one two"),
        (5, "one two"),
    ]
    result = similarity_classes(
        documents(
            spark, *rows, (6, long_text), (7, substitute_words(long_text, 199_000))
        )
    )
    singletons = {(doc_id, doc_id, 0, doc_id): 1 for doc_id in (1, 2, 3, None)}
    assert collect_multiset(result) == singletons | {
        (4, 4, 2, 4): 1,
        (5, 4, 2, 5): 2,
        (6, 6, 1, 6): 1,
        (7, 6, 1, 7): 1,
    }


def test_deduplication_keeps_one_row_per_class(spark):
    text = prose(1, 100)
    expected_rows = [
        (1, substitute_words(text, 50)),
        (4, "repeated row"),
        (5, None),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        *expected_rows,
        (2, text),
        (3, text),
        (3, text),
        (4, "repeated row"),
        (5, None),
    )
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        documents(spark, *expected_rows)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark)).isEmpty()


def test_pairs_are_pruned_when_posterior_is_below_tolerance():
    def compute_posterior(matches, trials):
        grid = np.linspace(0.8, 1, 20_001)[:-1] + 5e-6
        return (
            (trials + 1)
            * math.comb(trials, matches)
            * (grid**matches * (1 - grid) ** (trials - matches)).mean()
            / 5
        )

    for band, min_matches in enumerate(
        Similarity(tolerance=1e-3).least_agreements(), 1
    ):
        assert (
            compute_posterior(min_matches - 1, 5 * band)
            < 1e-3
            <= compute_posterior(min_matches, 5 * band)
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_ones():
    similarity, text = Similarity(), prose(1, 200)
    texts = pa.array(
        [text, substitute_words(text, 100), f"{prose(1, 100)} {prose(2, 100)}"]
    )
    signatures = similarity.signatures(*similarity.shingles(texts))
    left, right = similarity.surviving_pairs(
        signatures, np.zeros(3), np.array([0, 0]), np.array([1, 2])
    )
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="would miss"):
        Similarity(threshold=0.5)


def test_jaccard_matrix_is_exact_when_computed_in_chunks(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 9)
    matrix = jaccard_matrix([np.arange(10), np.arange(2, 10), np.arange(9, 20)])
    assert matrix[np.triu_indices(3, 1)].tolist() == [8 / 10, 1 / 20, 1 / 18]


def test_rebatching_never_splits_a_tile_across_batches():
    batches = [
        pa.record_batch({"tile": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [5])
    ]
    assert [batch["tile"].to_pylist() for batch in rebatch_by_key(batches, "tile")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
        [5],
    ]
