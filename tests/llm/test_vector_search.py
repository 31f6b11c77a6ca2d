import math
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tenantsync.llm import kd_tree
from tenantsync.llm.vector_search import quantize, top_inner_products
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import with_clashing_columns


def search(spark, vectors, queries, **options):
    vectors_df = with_clashing_columns(
        create_df(spark, "vec_id long, vector array<long>", *vectors)
    )
    queries_df = with_clashing_columns(
        create_df(spark, "query_id long, vector array<long>", *queries)
    )
    return collect_multiset(top_inner_products(vectors_df, queries_df, **options))


def brute_force_search(vectors, queries, k):
    expected = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return expected


def test_matches_brute_force_across_shards_and_blocks_with_ties(spark):
    rng = Random(2)
    vectors = [
        (
            vec_id,
            [3, 3, 3] if vec_id % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)],
        )
        for vec_id in range(600)
    ]
    actual = search(
        spark, vectors, vectors[::10], k=5, shard_rows=100, block_rows=25, leaf_size=4
    )
    assert actual == brute_force_search(vectors, vectors[::10], 5)


def test_handles_nulls_duplicates_large_values_and_mixed_dimensions(spark):
    int32_max = 2**31 - 1
    valid_rows = [
        (1, [int32_max, int32_max - 2]),
        (2, [int32_max, int32_max]),
        (2, [int32_max, int32_max]),
        (3, [-1]),
        (4, []),
        (5, [0, 0, 7]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    queries = [valid_rows[0], valid_rows[1], (1, [-1, 0])]
    assert search(
        spark, valid_rows + invalid_rows, queries + queries + invalid_rows, k=9
    ) == brute_force_search(valid_rows, queries, 9)


def test_scores_saturate_on_long_overflow(spark):
    assert search(spark, [(1, [2**62])], [(2, [2**62])]) == {(2, 1, 1, 2**63 - 1): 1}


def test_empty_tables(spark):
    assert not search(spark, [], [(1, [1])])
    assert not search(spark, [(1, [1])], [])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    df = create_df(
        spark,
        "v array<float>",
        ([0.5, -0.001],),
        ([math.nan],),
        ([-math.inf],),
        ([1.0, None],),
        (None,),
    )
    assert [row[0] for row in df.select(quantize(F.col("v"))).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_bounds_and_score_thresholds_prune_most_kd_tree_nodes(monkeypatch):
    points = np.random.default_rng(0).integers(-999, 999, (4096, 2)).astype(float)
    query = np.array([[3.0, 1.0]])
    tree = kd_tree.build_kd_tree(np.arange(4096), points, 8)
    visited = []
    original_bounds = kd_tree.Node.bounds
    monkeypatch.setattr(
        kd_tree.Node,
        "bounds",
        lambda node, queries: visited.append(node) or original_bounds(node, queries),
    )
    scores, _ = kd_tree.search(tree, query, 3, np.array([-np.inf]))
    assert (
        scores[0].tolist() == sorted(points @ query[0], reverse=True)[:3]
        and len(visited) < 100
    )
    visited.clear()
    scores, _ = kd_tree.search(tree, query, 3, np.array([5000.0]))
    assert np.isinf(scores).all() and len(visited) == 1
