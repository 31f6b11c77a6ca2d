import random

from tenantsync.operators.graph import connected_components, resolve_roots
from tests.helpers import collect_multiset, create_df


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    chain = [("a", node_id, node_id - 1 if node_id else None) for node_id in range(70)]
    cycles = [
        ("a", 100, 100),
        ("a", 101, 102),
        ("a", 102, 103),
        ("a", 103, 101),
        ("a", 104, 103),
    ]
    other_tenant = [("b", 5, 4), ("b", 6, 5)]
    nodes_df = create_df(
        spark, "tenant string, id int, parent int", *chain, *cycles, *other_tenant
    )
    assert set(
        collect_multiset(
            resolve_roots(nodes_df, "id", "parent"), "tenant", "id", "root.id", "depth"
        )
    ) == {
        *(("a", node_id, 0, node_id) for node_id in range(70)),
        *(("a", node_id, None, None) for node_id in range(100, 105)),
        *(("b", 5, 5, 0), ("b", 6, 5, 1)),
    }


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    path = random.Random(1).sample(range(100), 100)
    star = [(250, node) for node in range(200, 300)]
    edges_df = create_df(
        spark,
        "a int, b int",
        *zip(path, path[1:]),
        *star,
        (402, 401),
        (401, 400),
        (400, 402),
        (7, None)
    )
    expected = {
        node: node - node % 100 for node in (*range(1, 100), *range(201, 300), 401, 402)
    }
    assert collect_multiset(connected_components(edges_df)) == dict.fromkeys(
        expected.items(), 1
    )


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert connected_components(create_df(spark, "a int, b int", (1, 1))).isEmpty()
