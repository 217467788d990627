"""Graph operators on a 25-node, 16-edge fixture, and components against union-find."""

import random

import pytest

from ledgerflow.operators import components, graph

PAIRS = "1-2 3-4 5-6 5-7 8-9 10-11 10-12 13-14 15-16 17-4 18-4 19-4 20-21 22-4 23-24 23-25"


@pytest.fixture(scope="module")
def fixture_graph(spark):
    pairs = [tuple(p.split("-")) for p in PAIRS.split()]
    edges = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in pairs], "name_a string, name_b string")
    nodes = spark.createDataFrame([(str(i),) for i in range(1, 26)], "name string")
    return nodes, edges


def _items(df):
    return {(r.item, r.name_a, r.name_b) for r in df.collect()}


def test_two_hop_neighbourhood(spark, fixture_graph):
    _, edges = fixture_graph
    roots = spark.createDataFrame([("3",)], "root string")
    got = {(r.node, r.hop) for r in graph.neighbourhood(edges, roots).collect()}
    assert got == {("3", 0), ("4", 1), ("17", 2), ("18", 2), ("19", 2), ("22", 2)}


def test_induced_subgraph(spark, fixture_graph):
    _, edges = fixture_graph
    chosen = spark.createDataFrame([("3",), ("4",), ("5",), ("17",)], "name string")
    got = _items(graph.induced_subgraph(chosen, edges))
    assert {i for i in got if i[0] == "edge"} == {("edge", "3", "4"), ("edge", "17", "4")}
    assert ("node", "5", None) in got


def test_node_property_filter(fixture_graph):
    nodes, edges = fixture_graph
    got = _items(graph.filter_by_node_property(nodes, edges, "label", ["5", "6"]))
    assert got == {("node", "5", None), ("node", "6", None), ("edge", "5", "6")}
    assert graph.filter_by_node_property(nodes, edges, "label", ["nobody"]).count() == 0


def test_edge_property_filter(fixture_graph):
    nodes, edges = fixture_graph
    got = _items(graph.filter_by_edge_property(nodes, edges, "from", ["5"]))
    assert got == {("node", "5", None), ("node", "6", None), ("node", "7", None), ("edge", "5", "6"), ("edge", "5", "7")}


def _union_find(names, pairs):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in names}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_fixture(fixture_graph):
    nodes, edges = fixture_graph
    got = {r.name: (r.component, r.size) for r in components.components(nodes, edges).collect()}
    pairs = [(r.name_a, r.name_b) for r in edges.collect()]
    assert got == _union_find([str(i) for i in range(1, 26)], pairs)


def test_components_random_graph_with_loops_and_isolated_nodes(spark):
    rng = random.Random(7)
    names = [f"p{i:03d}" for i in range(300)]
    pairs = set()
    for _ in range(260):
        a, b = rng.choice(names), rng.choice(names)
        pairs.add((min(a, b), max(a, b)))
    # a long chain stresses the number of rounds
    for i in range(60):
        pairs.add((f"c{i:03d}", f"c{i + 1:03d}"))
    names += [f"c{i:03d}" for i in range(61)]
    edges = spark.createDataFrame(sorted(pairs), "name_a string, name_b string")
    nodes = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.component, r.size) for r in components.components(nodes, edges).collect()}
    assert got == _union_find(names, pairs)


def test_ledger_components_match_union_find(spark):
    from table_sets import tables
    from ledgerflow.plans import graphs

    got = {r.name: (r.component, r.size) for r in graphs.name_graph_components(spark, tables("sf0.001")).collect()}
    nodes, edges = graphs.ledger_graph(spark, tables("sf0.001"))
    names = [r.name for r in nodes.collect()]
    expected = _union_find(names, [(r.name_a, r.name_b) for r in edges.collect()])
    assert got == expected
