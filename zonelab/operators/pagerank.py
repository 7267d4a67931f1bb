"""Weighted PageRank (Page et al., 1999) as iterative joins, for any number of graphs at once.

A step sets ``r(v) = (1 - d) / N + d * (D / N + sum of r(u) * weight(u, v) / outweight(u))``, where
``D`` is the total rank of dangling nodes (no outgoing edges). Ranks and edges stay distributed.

Computing ``D`` would normally need an aggregation, and so a job, before every step. Instead, each
graph has a virtual *pool* node that receives a copy of all contributions to dangling nodes and
redistributes it uniformly. A step is then one join and one sum, and several steps run as a single
job between checkpoints.

Skew is limited because edges are distinct pairs: even a hub with a third of all trips has no more
edges than there are nodes, and its incoming contributions are summed map-side before the shuffle.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.graph import node_degrees
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import (
    cached,
    transfer_to_session,
    materialize,
    materialize_with_metrics,
    create_isolated_session,
)

DAMPING = 0.85
STEPS_PER_JOB = 8

# A graph is partitioned across all cores, as long as edges per partition stay within these bounds.
MIN_EDGES_PER_PARTITION = 20_000
MAX_EDGES_PER_PARTITION = 2_000_000


class ConvergenceError(RuntimeError):
    """Raised when the ranks do not converge within the iteration limit."""


def pagerank(
    edges: DataFrame,
    keys: Sequence[str] = (),
    damping: float = DAMPING,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
    extrapolate: bool = False,
) -> DataFrame:
    """Return ``node_degrees`` with a ``pagerank`` column for each graph identified by ``keys``.

    Ranks are initialized uniformly. The result is the first step whose mean absolute change per
    node, summed over the graphs, is below ``tolerance``. With ``extrapolate``, each job starts from
    the extrapolated limit of the previous steps, reaching a tight tolerance in far fewer steps.
    """
    graph_key = f"struct({', '.join(['0', *keys])}) AS graph"
    keyed_edges, metrics = materialize_with_metrics(
        edges.selectExpr("*", graph_key), edges="count(*)"
    )

    # With a fixed partition count sized to the graph, the links are partitioned once and each step
    # shuffles only partial sums. Adaptive query execution would undo that.
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": _partition_count(
            edges.sparkSession, metrics["edges"]
        ),
    }
    keyed_edges = transfer_to_session(
        keyed_edges, create_isolated_session(edges.sparkSession, settings)
    )
    degrees = node_degrees(keyed_edges, "graph", *keys)
    with_ids = degrees.withColumn("id", F.monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(with_ids, nodes="count(*)")
    max_graphs = metrics["nodes"] if keys else 1
    with cached(
        _build_transitions(keyed_edges, nodes, max_graphs, damping).repartition("src")
    ) as links:
        ranks = _iterate(links, tolerance, max_iterations, extrapolate)
    return transfer_to_session(
        nodes.join(ranks, "id").drop("id", "graph"), edges.sparkSession
    )


def converged_pagerank(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Run PageRank to a tight tolerance, so even the smallest ranks are accurate to many digits."""
    return pagerank(edges, keys, tolerance=1e-14, max_iterations=400, extrapolate=True)


def _partition_count(spark: SparkSession, edge_count: int) -> int:
    cores = min(
        edge_count // MIN_EDGES_PER_PARTITION + 1, spark.sparkContext.defaultParallelism
    )
    return max(cores, edge_count // MAX_EDGES_PER_PARTITION + 1)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, max_graphs: int, damping: float
) -> DataFrame:
    """Build the transition table. A new rank sums ``base + share * rank of src`` over its in-links.

    Every node, including pools, also has one self-link with ``own`` set to 1. It holds the node's
    ``base``, its ``start`` rank and its weight in the convergence check, ``stake``.
    """
    pools = nodes.groupBy("graph").agg(
        F.expr("-1 - min(id) AS pool"),
        F.expr("1 / count(*) AS even"),
        F.expr("count_if(out_edges = 0) / count(*) AS stranded"),
    )
    pool_bytes = max_graphs * NARROW_ROW_BYTES
    targets = join_lookup(nodes, pools, ["graph"], lookup_bytes=pool_bytes).selectExpr(
        "*", "if(out_edges = 0, array(id, pool), array(id)) AS receivers"
    )
    sources = nodes.selectExpr("graph", "node AS src", "id AS sender", "out_volume")
    transitions = (
        edges.join(sources, ["graph", "src"])
        .join(targets.selectExpr("graph", "node AS dst", "receivers"), ["graph", "dst"])
        .selectExpr("sender", "receivers", "weight / out_volume AS part")
        .union(targets.selectExpr("pool", "receivers", "even"))
        .selectExpr(
            "sender AS src", "explode(receivers) AS dst", f"{damping}D * part AS share"
        )
    )
    self_links = (
        targets.selectExpr("id AS src", "even AS start", "even AS stake")
        .union(pools.selectExpr("pool", "stranded", "0D"))
        .selectExpr("*", "src AS dst", "1D AS own", f"{1 - damping}D * start AS base")
    )
    return materialize(
        transitions.unionByName(self_links, allowMissingColumns=True).fillna(0.0)
    )


def _iterate(
    links: DataFrame, tolerance: float, max_iterations: int, extrapolate: bool
) -> DataFrame:
    ranks = links.where("own = 1").selectExpr("src AS id", "start AS r0")
    for completed in range(0, max_iterations, STEPS_PER_JOB):
        steps = range(1, min(STEPS_PER_JOB, max_iterations - completed) + 1)
        history = materialize(_take_steps(ranks, links, steps))

        deltas = [f"(r{step} - r{step - 1})" for step in steps]
        residuals = [f"sum(stake * abs({delta}))" for delta in deltas]
        pairs = combinations_with_replacement(deltas, 2) if extrapolate else ()
        products = [f"sum({a} * {b})" for a, b in pairs]
        metrics = [
            value or 0.0 for value in history.selectExpr(*residuals, *products).first()
        ]
        for step, residual in zip(steps, metrics):
            if residual < tolerance:
                return history.selectExpr("id", f"r{step} AS pagerank")

        start_sql = (
            _extrapolation_sql(steps, metrics[len(steps) :])
            if extrapolate
            else f"r{steps[-1]}"
        )
        ranks = history.selectExpr("id", f"{start_sql} AS r0")
    raise ConvergenceError(
        f"PageRank has not settled after {max_iterations} iterations"
    )


def _take_steps(ranks: DataFrame, links: DataFrame, steps: range) -> DataFrame:
    """Add a column ``r<step>`` for each step. Earlier ranks are propagated through self-links."""
    links.createOrReplaceTempView("links")
    ranks.createOrReplaceTempView("step_0")
    ctes = (f"""step_{step} AS (
            SELECT /*+ SHUFFLE_HASH(earlier) */ dst AS id, sum(links.stake) AS stake,
                   {", ".join(f"sum(own * r{n}) AS r{n}" for n in range(step))},
                   sum(base + share * r{step - 1}) AS r{step}
            FROM links JOIN step_{step - 1} AS earlier ON src = earlier.id
            GROUP BY dst)""" for step in steps)
    return links.sparkSession.sql(
        f"WITH {', '.join(ctes)} SELECT * FROM step_{steps[-1]}"
    )


def _extrapolation_sql(steps: range, products: Sequence[float]) -> str:
    """Return SQL for the weighted combination of the steps' ranks that minimizes the residual.

    This is reduced rank extrapolation (Sidi, 2008). ``products`` is the upper triangle of the
    Gram matrix of the steps' rank deltas.
    """
    gram = np.zeros((len(steps), len(steps)))
    upper = np.triu_indices(len(steps))
    gram[upper] = gram.T[upper] = products
    norms = np.sqrt(np.diag(gram))
    scaled_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(gram))
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    coefficients = (weights / weights.sum()).tolist()
    return " + ".join(
        f"{weight!r}D * r{step}" for step, weight in zip(steps, coefficients)
    )
