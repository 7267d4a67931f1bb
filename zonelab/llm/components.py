"""Distributed connected components.

Large-star and small-star steps alternate until every component is a star centred on its smallest
node (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import align_batches_to_groups
from zonelab.runtime import materialize, materialize_with_metrics

EDGE_SCHEMA = "node long, parent long"

# Joins on a hub's incoming edges are salted into this many buckets, one per bit of a bitmask.
SALT_BUCKETS = 64


class UnionFind:
    """Union-find over the nodes of one batch, reducing its edges to at most one per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._places[left]
        right = self._places[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` in ``edges`` with the smallest node of its component as ``root``.

    ``edges`` has the columns ``node`` and ``parent``, where ``parent < node``. An iteration never
    adds edges, the number of iterations is logarithmic in the component size, and each one is
    checkpointed. A hub's incoming edges only go through partial aggregations or salted joins, so no
    task has to hold a whole component.
    """
    while True:
        edges = materialize(edges)
        symmetric_edges = edges.selectExpr(
            "stack(2, node, parent, parent, node) AS (node, other)"
        )
        min_max_aggs = F.min("other").alias("least"), F.max("other").alias("most")
        child_salts = salt_bitmask(
            F.when(F.col("other") > F.col("node"), spoke("other"))
        )
        neighbours, metrics = materialize_with_metrics(
            symmetric_edges.groupBy("node").agg(*min_max_aggs, child_salts),
            unsettled="count_if(least < node AND least < most)",
        )
        if not metrics["unsettled"]:
            return neighbours.selectExpr("node", "least(node, least) AS root")

        salted_parents = replicate_per_salt(
            neighbours.where("least < node").withColumnRenamed("node", "parent")
        )
        edges = (
            edges.withColumn("spoke", spoke("node"))
            .join(salted_parents, ["parent", "spoke"], "left")
            .selectExpr("node", "coalesce(least, parent) AS parent")
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_parents, EDGE_SCHEMA)
        )


def spoke(node: str) -> Column:
    """Return the salt bucket used to join a node to its hub."""
    return F.pmod(F.hash(node), SALT_BUCKETS)


def salt_bitmask(salt: Column) -> Column:
    """Aggregate the salts of a hub's nodes into the bitmask column ``spokes``."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt)).alias(
        "spokes"
    )


def replicate_per_salt(hubs: DataFrame) -> DataFrame:
    """Replicate each hub once per salt (``spoke``) in its bitmask, so small hubs get few copies."""
    used_salts = (
        f"filter(sequence(0, {SALT_BUCKETS - 1}), bit -> getbit(spokes, bit) = 1)"
    )
    return hubs.where("spokes != 0").selectExpr(
        "* EXCEPT (spokes)", f"explode({used_salts}) AS spoke"
    )


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node and all its parents to the smallest node connected to them in the batch."""
    for batch in align_batches_to_groups(batches, ["node"]):
        union_find = UnionFind(
            np.concatenate((batch["node"].to_numpy(), batch["parent"].to_numpy()))
        )
        union_find.connect(*np.arange(2 * len(batch)).reshape(2, -1))
        yield union_find.links()
