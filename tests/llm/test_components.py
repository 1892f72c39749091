"""Tests that connected components are identical whether merges use a broadcast join or a salted join."""

from collections import defaultdict

import pytest

from pulsemart.llm import components

STAR, CHAIN = range(400), range(1_000, 1_006)


@pytest.mark.parametrize(
    ("limit", "is_salted"), [(0, True), (100, True), (1_000, False)]
)
def test_merges_are_broadcast_only_within_row_limit(
    spark, monkeypatch, staged_plans, limit, is_salted
):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", limit)
    edges = [(STAR[0], node) for node in STAR] + list(zip(CHAIN, CHAIN[1:]))
    nodes_by_component = defaultdict(list)
    for row in components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [list(STAR), list(CHAIN)]
    assert any("_salt" in plan for plan in staged_plans) == is_salted
