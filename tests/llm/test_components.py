"""Test connected components on graph topologies that are hard for label propagation."""

from collections import defaultdict

from tendermill.llm.components import connected_components
from tests.llm.corpus import table


def collect_components(spark, edges, node_type="long"):
    members = defaultdict(set)
    for node, component_id in connected_components(
        table(spark, edges, f"x {node_type}, y {node_type}")
    ).collect():
        members[component_id].add(node)
    assert all(component_id in nodes for component_id, nodes in members.items())
    return sorted(map(sorted, members.values()))


def test_finds_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1500, node) for node in range(1000, 2000)]
    cycle = [(-1, -2), (-2, -3), (-3, -1)]
    assert collect_components(spark, chain + star + cycle) == [
        [-3, -2, -1],
        list(range(201)),
        list(range(1000, 2000)),
    ]


def test_ignores_self_loops_nulls_and_duplicate_edges(spark):
    edges = [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, None)]
    assert collect_components(spark, edges, "string") == [["a", "b"]]


def test_handles_empty_input(spark):
    assert collect_components(spark, []) == []
