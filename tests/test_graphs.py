"""Tests for graph algorithms against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from tenderlens.operators.graphs import connected_components, trace_roots
from tenderlens.operators.partners import partner_counts
from tests.support.compare import collect_as_map


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = random.Random(11)
    edges = [(node, node + 1) for node in range(300)] + [
        (999, leaf) for leaf in range(400, 700)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    edges += [(5000, 5000), (6001, 6000), (6000, 6001)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert sorted(actual) == sorted(expected)


def test_trace_roots_handles_deep_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {
        100: 100,
        101: 100,
        200: 201,
        201: 202,
        202: 200,
        203: 202,
        301: 300,
        302: 300,
    }
    expected = {node: (None, None) for node in parents}
    expected |= {node: (0, node) for node in range(1, 70)} | {
        301: (300, 1),
        302: (300, 1),
    }
    edges = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert {
        row.node: (row.root, row.depth) for row in trace_roots(edges).collect()
    } == expected


@pytest.mark.parametrize("limits", [(1, 256), (6, 256), (6, 2), (1000, 256)])
def test_partner_counts_are_exact_regardless_of_split_thresholds(spark, limits):
    rng = random.Random(13)
    sizes = [1, 1, 60, 60, 25, 9, 9, 7] + [2, 3, 6] * 9
    groups = [rng.sample(range(120), size) for size in sizes]
    groups.append(groups[2])
    partners = defaultdict(set)
    for group in groups:
        for member in group:
            partners[member].update(set(group) - {member})
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    counts = partner_counts(
        spark.createDataFrame(rows, "group int, member int"), *limits
    )
    assert collect_as_map(counts, "member", "partners") == {
        m: len(p) for m, p in partners.items() if p
    }
