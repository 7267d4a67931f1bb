"""Tests for PageRank on graphs small enough to solve by hand or by linear algebra."""

import numpy as np
import pytest

from tests.brute_force import read_json
from zonelab.operators.pagerank import ConvergenceError, converged_pagerank, pagerank
from zonelab.plans import network

EDGES_SCHEMA = "src string, dst string, weight bigint"
EDGES_WITH_DANGLING_NODE = [
    ("A", "B", 150),
    ("A", "C", 50),
    ("B", "C", 100),
    ("C", "A", 50),
    ("C", "D", 50),
]


def test_pagerank_stops_at_first_iteration_within_tolerance(frame):
    ranks = pagerank(frame(EDGES_SCHEMA, EDGES_WITH_DANGLING_NODE), tolerance=0.1)
    first_iteration_ranks = {"A": 0.196875, "B": 0.25, "C": 0.35625, "D": 0.196875}
    assert {row.node: row.pagerank for row in ranks.collect()} == pytest.approx(
        first_iteration_ranks
    )


def test_non_convergence_raises_and_leaves_spark_conf_unchanged(spark, frame):
    original_conf = spark.conf.getAll
    with pytest.raises(ConvergenceError):
        pagerank(frame(EDGES_SCHEMA, EDGES_WITH_DANGLING_NODE), max_iterations=3)
    assert spark.conf.getAll == original_conf


def test_pagerank_matches_linear_solve_for_multiple_graphs_and_partitions(
    frame, monkeypatch
):
    monkeypatch.setattr("zonelab.operators.pagerank.MAX_EDGES_PER_PARTITION", 50)
    rng = np.random.default_rng(4)
    hub = rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.1)
    hub[:, 0], hub[25:], hub[0] = 1000, 0, 1
    periodic = np.array([[0, 1, 0], [1, 0, 0], [1, 0, 0]])
    graphs = {"hub": hub, "loop": np.array([[3]]), "swing": periodic}
    rows = [
        (name, *edge, w[edge])
        for name, w in graphs.items()
        for edge in zip(*w.nonzero())
    ]

    edges = frame("name string, src bigint, dst bigint, weight bigint", rows)
    ranks = converged_pagerank(edges, ["name"]).toPandas().sort_values("node")
    for name, weights in graphs.items():
        n = len(weights)
        out_weights = weights.sum(axis=1, keepdims=True)
        transitions = np.where(
            out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n
        )
        expected = np.linalg.solve(
            np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n)
        )
        assert list(ranks[ranks.name == name].pagerank) == pytest.approx(
            expected, rel=1e-10
        )


def test_hubs_are_published_in_descending_rank_order(spark, town_dir, out):
    hubs = network.pagerank_hubs(spark, town_dir, out).toArrow().to_pylist()
    assert read_json(out, "graph_size.json") == {"graph_nodes": 3, "graph_edges": 3}
    assert len(hubs) == 2
    assert read_json(out, "pagerank_hubs.json") == sorted(
        hubs, key=lambda hub: -hub["pagerank"]
    )
