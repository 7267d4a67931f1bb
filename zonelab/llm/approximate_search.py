"""Approximate nearest-neighbour search by cosine similarity, using randomly rotated one-bit codes.

Only the codes are joined with every query block. A first scan shortlists each query's highest
estimates, whose exact cosines set a threshold. A second scan finds every vector that could reach
that threshold within its error bound. Only these candidates are fetched in full and reranked.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import bounds_from_lengths
from zonelab.llm.one_bit_codes import (
    EXTRA_BYTES,
    CodePack,
    encode_vectors,
    random_rotation,
    rescale_vectors,
    normalize_rows,
)
from zonelab.llm.vector_tiles import (
    PATCH_QUERIES,
    PATCH_VECTORS,
    JoinSide,
    Tiling,
    TopKLists,
    map_tiles,
    kth_best,
    top_k_schema,
    to_matrix,
    merge_top_k,
    iter_slices,
    explode_top_k,
    stage,
    filter_valid_vectors,
)
from zonelab.runtime import materialize, materialize_with_metrics
from zonelab.settings import BROADCAST_BYTES

# Size of the shortlist that sets each query's threshold, as a multiple of k.
SHORTLIST_FACTOR = 4

# A vector requested by more queries than this is reranked against the whole block. This costs no
# recall and avoids shuffling a query-vector pair for each of many near-duplicates.
MAX_QUERIES_PER_REQUEST = 64

# Allows for rounding in the stored scalars when the error bound is zero.
SCORE_TOLERANCE = 1e-6

RERANK_BATCH_COMPONENTS = 1 << 19

_TOP_K_SCHEMA = top_k_schema("double")
_REQUESTS_SCHEMA = "id long, block long, askers array<long>"


def nearest_by_cosine(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    code_bits: int = 256,
    confidence: float = 2.5,
    seed: int = 42,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the approximate top ``k``.

    Each vector is quantized to ``code_bits`` bits (at least one per component) plus correction
    scalars. These estimate its cosine similarity to a query to within ``confidence`` standard
    errors. A vector is reranked if its upper bound reaches the ``k``-th best exact cosine in the
    query's shortlist. With the defaults, even a borderline neighbour is missed less than 1% of the
    time. Scores are exact double-precision cosines of the input vectors. Ties are broken by the
    smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, the vector is null, empty or zero, or a component is null or
    non-finite. Rows are deduplicated by id, keeping the smallest vector. Only vectors of the same
    dimension are compared. A query with fewer than ``k`` candidates returns fewer rows, possibly
    none. Other columns are ignored.
    """
    tiling.check(k)
    queries, corpus = (
        filter_valid_vectors(df, id_column, vector_column).where(
            "exists(vector, x -> x != 0)"
        )
        for df in (queries, corpus)
    )
    blocks = stage(queries, "block", tiling)
    vectors = stage(corpus, "shard", tiling).rows
    codes, metrics = materialize_with_metrics(
        encode_vectors(vectors.select("id", "vector"), code_bits, seed),
        bytes=f"sum(octet_length(bits) + octet_length(ids) / 8 * {EXTRA_BYTES})",
        longest="nvl(max(length), 0)",
    )
    num_shards = max(tiling.parts(metrics["bytes"]), tiling.min_shards)
    index = JoinSide(
        codes.selectExpr("*", f"pmod(xxhash64(ids), {num_shards}) AS shard"), num_shards
    )
    scanner = ShardScanner(code_bits, seed, SHORTLIST_FACTOR * k, confidence)
    rerank = partial(_rerank, blocks, vectors, metrics["longest"], k, tiling)

    estimates = map_tiles(blocks, index, scanner.best_estimates, _TOP_K_SCHEMA)
    shortlists = (
        merge_top_k(estimates, num_shards, scanner.shortlist, tiling)
        .selectExpr("query_id", "explode(best.id) AS id")
        .groupBy("id", F.pmod(F.xxhash64("query_id"), blocks.parts).alias("block"))
        .agg(F.collect_list("query_id").alias("askers"))
    )
    initial_top_k = materialize(rerank(shortlists))

    thresholds = initial_top_k.selectExpr(
        "query_id AS id", f"nvl(-get(best, {k - 1}).loss, '-inf') AS bar"
    )
    blocks_with_thresholds = blocks._replace(
        rows=blocks.rows.join(thresholds.hint("merge"), "id")
    )
    requests = map_tiles(
        blocks_with_thresholds, index, scanner.within_bounds, _REQUESTS_SCHEMA
    )
    combined = initial_top_k.unionByName(rerank(requests))
    top_k = F.expr(
        f"slice(sort_array(array_distinct(flatten(collect_list(best)))), 1, {k}) AS best"
    )
    return explode_top_k(combined.groupBy("query_id").agg(top_k))


class ShardScanner(NamedTuple):
    """The shortlist and threshold scans of a shard of codes for a block of queries."""

    code_bits: int
    seed: int
    shortlist: int
    confidence: float

    def best_estimates(self, block: pa.Table, codes: pa.Table) -> pa.Table:
        """Return each query's shortlist of the highest estimated cosines."""
        unit_queries, rotation = self._prepare(block)
        top_k = TopKLists(block, self.shortlist, np.float64(-np.inf))
        for pack in map(CodePack.read, codes.to_pylist()):
            for query_slice in iter_slices(len(block), PATCH_QUERIES):
                estimates, _ = pack.estimate(unit_queries[query_slice], rotation)
                rows, columns = top_k.contenders(query_slice, estimates)
                top_k.offer(
                    query_slice, rows, pack.ids[columns], estimates[rows, columns]
                )
        return top_k.table()

    def within_bounds(self, block: pa.Table, codes: pa.Table) -> pa.Table:
        """Return rerank requests for vectors that may reach any query's threshold (``bar``)."""
        (unit_queries, rotation), thresholds = (
            self._prepare(block),
            block["bar"].to_numpy() - SCORE_TOLERANCE,
        )
        requests = []
        for pack in map(CodePack.read, codes.to_pylist()):
            pairs = []
            query_counts = np.zeros(len(pack.ids), np.int64)
            for query_slice in iter_slices(len(block), PATCH_QUERIES):
                estimates, errors = pack.estimate(unit_queries[query_slice], rotation)
                is_candidate = (
                    estimates + self.confidence * errors
                    >= thresholds[query_slice, None]
                )
                query_counts += is_candidate.sum(axis=0)
                rows, columns = np.nonzero(
                    is_candidate & (query_counts <= MAX_QUERIES_PER_REQUEST)
                )
                pairs.append((query_slice.start + rows, columns))
            requests.append(
                _request_table(block, pack.ids, query_counts, *np.hstack(pairs))
            )
        return pa.concat_tables(requests)

    def _prepare(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        unit_queries = normalize_rows(to_matrix(block))
        return unit_queries, random_rotation(
            unit_queries.shape[1], self.code_bits, self.seed
        )


def _request_table(
    block: pa.Table,
    ids: np.ndarray,
    query_counts: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> pa.Table:
    is_requested = query_counts > 0
    is_hot = query_counts > MAX_QUERIES_PER_REQUEST
    order = np.argsort(columns)
    query_ids = block["id"].to_numpy()[rows[order][~is_hot[columns[order]]]]
    bounds = bounds_from_lengths(np.where(is_hot, 0, query_counts)[is_requested])
    query_id_lists = pa.ListArray.from_arrays(
        bounds, query_ids, mask=pa.array(is_hot[is_requested])
    )
    block_ids = pa.repeat(block["block"][0], len(query_id_lists))
    return pa.table(
        {"id": ids[is_requested], "block": block_ids, "askers": query_id_lists}
    )


def _rerank(
    blocks: JoinSide,
    vectors: DataFrame,
    longest: int,
    k: int,
    tiling: Tiling,
    requests: DataFrame,
) -> DataFrame:
    """Join the requested vectors to their query blocks and return the top ``k`` by exact cosine.

    Requests within the broadcast limit are broadcast, so only the requested vectors are shuffled.
    """
    size_expr = f"sum(8L * ({longest + 4} + nvl(array_size(askers), 0)))"
    requests, metrics = materialize_with_metrics(requests, bytes=size_expr)
    can_broadcast = (metrics["bytes"] or 0) <= BROADCAST_BYTES.value(
        vectors.sparkSession
    )
    fetched = vectors.drop("shard").join(
        requests.hint("broadcast" if can_broadcast else "merge"), "id"
    )
    num_shards = max(math.ceil(tiling.parts(metrics["bytes"]) / blocks.parts), 1)
    candidates = JoinSide(
        fetched.selectExpr("*", f"pmod(xxhash64(id), {num_shards}) AS shard"),
        num_shards,
    )

    def rerank_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _exact_top_k(block.sort_by("id"), shard, k)

    return merge_top_k(
        map_tiles(blocks, candidates, rerank_tile, _TOP_K_SCHEMA), num_shards, k, tiling
    )


def _exact_top_k(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    (queries, query_norms), (vectors, norms) = rescale_vectors(
        to_matrix(block)
    ), rescale_vectors(to_matrix(shard))
    top_k = TopKLists(block, k, np.float64(-np.inf))
    ids = shard["id"].to_numpy()

    def score_pairs(query_slice: slice, rows: np.ndarray, columns: np.ndarray) -> None:
        """Update the top k, summing each pair separately so equal vectors tie across tiles."""
        cosines = np.empty(len(rows))
        for chunk in iter_slices(
            len(rows), RERANK_BATCH_COMPONENTS // vectors.shape[1] + 1
        ):
            cosines[chunk] = (
                queries[query_slice][rows[chunk]] * vectors[columns[chunk]]
            ).sum(axis=1)
        cosines /= query_norms[query_slice][rows] * norms[columns]
        top_k.offer(query_slice, rows, ids[columns], cosines)

    query_id_lists = shard["askers"].combine_chunks()
    query_indices = (
        block["id"].to_numpy().searchsorted(query_id_lists.flatten().to_numpy())
    )
    score_pairs(
        slice(0, len(block)),
        query_indices,
        query_id_lists.value_parent_indices().to_numpy(),
    )

    hot_indices = np.flatnonzero(
        query_id_lists.is_null().to_numpy(zero_copy_only=False)
    )
    for hot_batch in (
        hot_indices[chunk] for chunk in iter_slices(len(hot_indices), PATCH_VECTORS)
    ):
        unit_vectors = vectors[hot_batch] / norms[hot_batch, None]
        for query_slice in iter_slices(len(block), PATCH_QUERIES):
            approx_scores = (
                queries[query_slice] @ unit_vectors.T / query_norms[query_slice, None]
            )
            thresholds = (
                np.maximum(kth_best(approx_scores, k + 1), top_k.bars(query_slice))
                - 1e-12
            )
            rows, columns = np.nonzero(approx_scores >= thresholds[:, None])
            score_pairs(query_slice, rows, hot_batch[columns])
    return top_k.table()
