"""Tiled vector search, where each tile pairs a block of queries with a shard of the corpus.

Neither side is broadcast, so both can scale with the data. Each tile produces a top-k list per
query, and a query's lists are combined by a tree merge with bounded fan-in.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.llm.batches import bounds_from_lengths
from zonelab.runtime import to_arrow_table, materialize_with_metrics

# Queries and corpus vectors per patch. Tasks process a tile in patches that fit in the CPU cache.
PATCH_QUERIES, PATCH_VECTORS = 128, 2048

# Maximum tasks per core. With more tiles than tasks, a task processes several tiles sequentially.
TASKS_PER_CORE = 16

# SQL expression estimating the memory that a row uses in a task, in bytes.
VECTOR_BYTES = "8L * (size(vector) + 4)"

_TILE = ["block", "shard", "length"]


class Tiling(NamedTuple):
    """Partitioning settings for a tiled search.

    Each block and each shard uses about ``side_bytes`` of task memory. There are at least
    ``min_shards`` shards, and each merge step combines up to ``fan_in`` lists per query.
    """

    side_bytes: int = 32 << 20
    min_shards: int = 8
    fan_in: int = 16

    def check(self, k: int) -> None:
        """Raise ``ValueError`` if the settings allow no results or the merge cannot terminate."""
        if k < 1 or self.fan_in < 2:
            raise ValueError(
                "A search needs k of at least 1 and a fan-in of at least 2"
            )

    def parts(self, total_bytes: float | None) -> int:
        """Return the number of blocks or shards needed to hold ``total_bytes``."""
        return max(math.ceil((total_bytes or 0) / self.side_bytes), 1)


class JoinSide(NamedTuple):
    """Rows with their vector ``length`` and block or shard id, plus the block or shard count."""

    rows: DataFrame
    parts: int


class TopKLists:
    """Running top-k matches for each query in a block, excluding itself. Ties are broken by id."""

    def __init__(self, block: pa.Table, k: int, min_score: np.generic):
        self._block = block
        self._query_ids = block["id"].to_numpy()
        self._scores = np.full((len(block), k), min_score)
        self._ids = np.full((len(block), k), np.iinfo(np.int64).max)
        self._offered = np.zeros(len(block), np.int64)

    def bars(self, queries: slice) -> np.ndarray:
        """Return each query's k-th best score, the threshold for entering its top-k list."""
        return self._scores[queries, -1]

    def contenders(
        self, queries: slice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the row and column indices of a patch's top-k candidates by partial selection."""
        thresholds = np.maximum(
            kth_best(scores, self._scores.shape[1] + 1), self.bars(queries)
        )
        return np.nonzero(scores >= thresholds[:, None])

    def offer(
        self, queries: slice, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top-k lists. ``rows`` is relative to the ``queries`` slice."""
        num_queries, k = self._scores[queries].shape
        not_self = self._query_ids[queries][rows] != ids
        self._offered[queries] += np.bincount(rows[not_self], minlength=num_queries)
        rows = np.append(np.repeat(np.arange(num_queries), k), rows[not_self])
        ids = np.append(self._ids[queries], ids[not_self])
        scores = np.append(self._scores[queries], scores[not_self])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
        ]
        self._scores[queries], self._ids[queries] = scores[top_k], ids[top_k]

    def table(self) -> pa.Table:
        """Return one row per query. Scores are negated so an ascending sort puts the best first."""
        is_filled = np.arange(self._scores.shape[1]) < self._offered[:, None]
        columns = [-self._scores[is_filled], self._ids[is_filled]]
        entries = pa.StructArray.from_arrays(columns, ["loss", "id"])
        top_k = pa.ListArray.from_arrays(
            bounds_from_lengths(is_filled.sum(axis=1)), entries
        )
        keys = self._block.select(["id", "shard"]).rename_columns(["query_id", "shard"])
        return keys.append_column("best", top_k)


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` where both are non-null and all vector elements are finite."""
    return df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    ).where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('Infinity'))"
    )


def stage(vectors: DataFrame, part: str, tiling: Tiling) -> JoinSide:
    """Materialize ``filter_valid_vectors`` output and assign each row's ``part`` by hashing its id.

    ``part`` is 'block' or 'shard'. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    staged, metrics = materialize_with_metrics(
        deduplicated, bytes=f"sum({VECTOR_BYTES})"
    )
    num_parts = max(
        tiling.parts(metrics["bytes"]), tiling.min_shards if part == "shard" else 1
    )
    part_expr = f"pmod(xxhash64(id), {num_parts}) AS {part}"
    return JoinSide(
        staged.selectExpr("*", "size(vector) AS length", part_expr), num_parts
    )


def top_k_schema(score_type: str) -> str:
    """Return the DDL schema of the output of ``TopKLists.table``."""
    return (
        f"query_id long, shard long, best array<struct<loss: {score_type}, id: long>>"
    )


def map_tiles(
    queries: JoinSide,
    corpus: JoinSide,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to each block and shard pair, once per vector length present in both.

    Corpus rows are replicated to every block unless they already have a ``block`` column.
    """
    empty_result = to_arrow_table([], StructType.fromDDL(schema))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search(block, shard) if len(block) and len(shard) else empty_result

    # Tiles are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    num_cores = corpus.rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(queries.parts * corpus.parts, TASKS_PER_CORE * num_cores)
    blocks, shards = (
        _copied(side.rows, part, other.parts)
        .repartition(num_tasks, *_TILE)
        .groupBy(*_TILE)
        for side, part, other in (
            (queries, "shard", corpus),
            (corpus, "block", queries),
        )
    )
    return blocks.cogroup(shards).applyInArrow(search_tile, schema)


def merge_top_k(top_k: DataFrame, num_shards: int, k: int, tiling: Tiling) -> DataFrame:
    """Merge the per-shard lists into a single top-k list for each query."""
    while num_shards > 1:
        num_shards = math.ceil(num_shards / tiling.fan_in)
        top_k = top_k.groupBy(
            "query_id", F.expr(f"shard div {tiling.fan_in}").alias("shard")
        ).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
    return top_k.drop("shard")


def explode_top_k(top_k: DataFrame) -> DataFrame:
    """Explode merged top-k lists into rows of ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    return top_k.selectExpr("query_id", "posexplode(best)").selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS vec_id", "-col.loss AS score"
    )


def iter_slices(size: int, chunk_size: int) -> Iterator[slice]:
    """Split ``size`` items into consecutive slices of at most ``chunk_size``."""
    return (slice(start, start + chunk_size) for start in range(0, size, chunk_size))


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th highest score (its lowest if it has fewer) without a full sort."""
    index = max(scores.shape[1] - k, 0)
    return np.partition(scores, index, axis=1)[:, index]


def to_matrix(side: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix. All vectors must have the same length."""
    values = side["vector"].combine_chunks().flatten().cast(pa.float64(), safe=False)
    return values.to_numpy().reshape(len(side), len(values) // len(side))


def _copied(rows: DataFrame, part: str, parts: int) -> DataFrame:
    if part in rows.columns:
        return rows
    return rows.selectExpr("*", f"explode(sequence(0L, {parts - 1}L)) AS {part}")
