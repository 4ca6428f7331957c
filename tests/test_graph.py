"""Test the graph algorithms against pure-Python references on worst-case topologies."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightshelf.operators import graph
from nightshelf.operators.links import LIST_COLUMNS, compute_publish_closure
from nightshelf.storage.scratch import WorkingTable
from tests.support import collect_multiset, collect_dict, create_df, physical_plan

EDGE_SCHEMA = "src int, dst int"


def random_edges(num_nodes, max_edges):
    rng = random.Random(7)
    return sorted(
        {(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)}
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    chain = [(n, n + 1) for n in range(1000, 1600)]
    hub = [(n, 2400) for n in range(2000, 2400)]
    edges = chain + hub + random_edges(300, 160) + [(3000, 3000)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (n, min(nodes), len(nodes)) for n, nodes in components.items() if len(nodes) > 1
    )
    assert (
        collect_multiset(
            graph.connected_components(create_df(spark, EDGE_SCHEMA, edges))
        )
        == expected
    )


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = {n: n + 1 for n in range(300)}
    cycles = {500: 500, 501: 502, 502: 503, 503: 501, 504: 501}
    result_df = graph.resolve_chains(
        create_df(spark, EDGE_SCHEMA, list((chain | cycles).items()))
    )
    expected = [(n, 300, 300 - n) for n in chain] + [(n, None, None) for n in cycles]
    assert collect_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize("both_ways", [0, 0.8])
def test_bfs_breaks_shortest_path_ties_by_smallest_origin_and_parent(spark, both_ways):
    chain = [(node, node + 1) for node in range(99, 119)]
    edges, roots = random_edges(60, 70 if both_ways else 150) + chain, [3, 40, 99]
    edges += [(119, 100), (200, 201), (201, 202), (202, 200)]
    bidirectional_edges = random.Random(1).sample(edges, int(both_ways * len(edges)))
    edges = sorted({*edges, *((dst, src) for src, dst in bidirectional_edges)})
    expected = {node: (node, None, 0) for node in roots}
    for depth in range(1, 60):
        frontier = {node for node, entry in expected.items() if entry[2] == depth - 1}
        for node in {dst for src, dst in edges if src in frontier} - expected.keys():
            parents = [src for src, dst in edges if dst == node and src in frontier]
            expected[node] = (
                min(expected[parent][0] for parent in parents),
                min(parents),
                depth,
            )

    roots_df = create_df(spark, "node int", [(node,) for node in roots])
    result_df = graph.breadth_first_search(
        roots_df, create_df(spark, EDGE_SCHEMA, edges)
    )
    assert collect_multiset(result_df, "node", "origin", "parent", "depth") == Counter(
        (node, *rest) for node, rest in expected.items()
    )


@pytest.mark.parametrize("both_ways", [False, True])
def test_bfs_traverses_long_chain_in_few_iterations(spark, monkeypatch, both_ways):
    written_labels = []

    def working_table_spy(df, label, **kwargs):
        written_labels.append(label)
        return WorkingTable(df, label, **kwargs)

    monkeypatch.setattr(graph, "WorkingTable", working_table_spy)
    # Both roots reach node 500 at the same depth; the second wins the origin and parent tie-breaks.
    edges = [(n, n + 1) for n in (*range(1000), *range(-500, -1))] + [(-1, 500)]
    edges += [(dst, src) for src, dst in edges if both_ways]
    roots_df = create_df(spark, "node int", [(0,), (-500,)])
    result_df = graph.breadth_first_search(
        roots_df, create_df(spark, EDGE_SCHEMA, edges)
    )
    assert set(collect_multiset(result_df.filter("node IN (499, 500, 1000)"))) == {
        (499, 0, 498, 499),
        (500, -500, -1, 500),
        (1000, -500, 999, 1000),
    }
    assert result_df.count() == 1501
    assert len(written_labels) < 20


def test_skewed_hub_edges_are_distributed_across_tasks(spark, settings, only_shuffles):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    nodes_df = spark.range(1, 60_001, numPartitions=12)
    edges_df = nodes_df.selectExpr("id AS src", "IF(id % 3 = 0, 0, -id) AS dst")
    rows_per_task_df = (
        graph.resolve_chains(edges_df).groupBy(F.input_file_name()).count()
    )
    assert max(row["count"] for row in rows_per_task_df.collect()) < 10_000


def test_page_rank_with_dangling_nodes_and_node_split_across_blocks(spark):
    edges = sorted({*random_edges(30, 40), *((0, node) for node in range(1, 25))})
    nodes = range(35)
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / 35)
    for _ in range(4):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in nodes if not out_degree[node])
        ) / 35
        scores = {
            node: base_score
            + 0.85
            * sum(scores[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in nodes
        }

    nodes_df = create_df(spark, "node int", [(node,) for node in nodes])
    result_df = graph.page_rank(
        nodes_df, create_df(spark, EDGE_SCHEMA, edges), iterations=4, edges_per_block=5
    )
    assert collect_dict(result_df, "node", "score") == pytest.approx(scores, rel=1e-12)


def test_graph_without_edges(spark):
    edges_df = create_df(spark, EDGE_SCHEMA, [])
    nodes_df = create_df(spark, "node int", [(1,), (2,)])
    assert graph.connected_components(edges_df).isEmpty()
    assert graph.resolve_chains(edges_df).isEmpty()
    assert collect_dict(
        graph.breadth_first_search(nodes_df, edges_df), "node", "depth"
    ) == {1: 0, 2: 0}
    assert collect_dict(
        graph.page_rank(nodes_df, edges_df, iterations=2), "node", "score"
    ) == {1: 0.5, 2: 0.5}


def test_publish_closure_does_not_broadcast_products_or_links(spark, written_plans):
    schema = ", ".join(f"{column} string" for column in ("item_code", *LIST_COLUMNS))
    current_df = create_df(
        spark, schema, [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("E", "A")]
    )
    catalog_df = create_df(spark, "identifier string", [("A",), ("E",)])
    closure_df = compute_publish_closure(
        current_df.filter("item_code = 'A'"), current_df, catalog_df
    )
    assert collect_dict(closure_df, "identifier", "depth") == {
        "A": 0,
        "B": 1,
        "C": 2,
        "D": 3,
    }
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, physical_plan(closure_df)]
    )
