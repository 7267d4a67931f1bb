"""Exact top-k inner product search over integer-quantized vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonelab.llm.vector_tiles import (
    PATCH_QUERIES,
    PATCH_VECTORS,
    Tiling,
    TopKLists,
    map_tiles,
    top_k_schema,
    to_matrix,
    merge_top_k,
    iter_slices,
    explode_top_k,
    stage,
    filter_valid_vectors,
)

MAX_SCORE = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: float = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are exact integers and
    independent of the tiling. Each tile runs a matrix multiplication and a partial selection, and
    the results are tree-merged. Ties are broken by the smaller id, and self-matches are excluded.

    Rows are dropped if the id or vector is null, or a component is null or non-finite. Rows are
    deduplicated by id, keeping the smallest vector. Only vectors of the same dimension are
    compared. A query with fewer than ``k`` candidates returns fewer rows, possibly none. Other
    columns are ignored. The search fails if any query-candidate score overflows 64 bits.
    """
    tiling.check(k)
    blocks = stage(
        filter_valid_vectors(queries, id_column, vector_column), "block", tiling
    )
    shards = stage(
        filter_valid_vectors(corpus, id_column, vector_column), "shard", tiling
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        left, right = (np.floor(scale * to_matrix(table)) for table in (block, shard))
        query_ids = block["id"].to_numpy()
        ids = shard["id"].to_numpy()
        top_k = TopKLists(block, min(k, len(shard)), np.int64(-MAX_SCORE))
        for query_slice in iter_slices(len(block), PATCH_QUERIES):
            for vector_slice in iter_slices(len(shard), PATCH_VECTORS):
                scores = _exact_matmul(
                    left[query_slice],
                    right[vector_slice].T,
                    query_ids[query_slice],
                    ids[vector_slice],
                )
                rows, columns = top_k.contenders(query_slice, scores)
                top_k.offer(
                    query_slice, rows, ids[vector_slice][columns], scores[rows, columns]
                )
        return top_k.table()

    partial_top_k = map_tiles(blocks, shards, search_tile, top_k_schema("long"))
    return explode_top_k(merge_top_k(partial_top_k, shards.parts, k, tiling))


def _exact_matmul(
    left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Multiply matrices in float64 when that is exact, otherwise in arbitrary-precision ints."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * len(right) < 2**53:
        return (left @ right).astype(np.int64)
    if not (np.isfinite(left).all() and np.isfinite(right).all()):
        raise OverflowError(
            "A scaled component is beyond 64 bits; choose a smaller scale"
        )
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = to_python_int(left) @ to_python_int(right)
    scores[left_ids[:, None] == right_ids] = 0
    for row, column in np.argwhere(abs(scores) > MAX_SCORE)[:1]:
        pair = f"vectors {left_ids[row]} and {right_ids[column]}"
        raise OverflowError(
            f"The score of {pair} is beyond 64 bits; choose a smaller scale"
        )
    return scores.astype(np.int64)
