"""Test the cost of node-move rounds in a component too large for one task. Data is synthetic."""

from __future__ import annotations

from itertools import combinations

from storyweave.operators import skew
from storyweave.operators.communities import GraphLevel, _move_nodes
from tests.support import force_large_input_paths, frame, rows, spy


def test_rounds_skip_skew_detection_when_graph_has_no_hubs(spark, monkeypatch):
    edges = [(a, b) for a, b in combinations(range(20), 2) if a // 10 == b // 10]
    arcs = [(*endpoints, 1000) for edge in edges for endpoints in (edge, edge[::-1])]
    level_args = (
        frame(spark, "id long, other long, weight long", arcs),
        len(arcs),
        180_000,
    )
    nodes = spark.range(20).selectExpr("id", "id AS community", "9000L AS strength")
    expected = rows(_move_nodes(GraphLevel(*level_args), nodes, "0", 2))
    measure_spy = spy(monkeypatch, skew, "measure")
    with force_large_input_paths(spark, 50):
        assert (
            rows(_move_nodes(GraphLevel(*level_args), nodes, "0", 2))
            == expected
            != rows(nodes)
        )
    assert not measure_spy.called
