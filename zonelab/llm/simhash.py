"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

The pivot distance table holds each fingerprint's Hamming distances to a set of reference
fingerprints (pivots). By the triangle inequality, the difference between two rows in any column is
a lower bound on the distance between their fingerprints. A pair is pruned if its largest difference
exceeds the threshold, and the exact distance is computed only for the remaining candidates.

To distribute the search without a cross join, fingerprints are partitioned into cells. Two that
differ in at most ``d`` bits match on at least one of any ``d + 1`` disjoint sets of bits, so they
share a cell. Oversized cells are split recursively in the same way, without losing any edges.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import (
    TextBatch,
    group_numbers,
    batched_text_udf,
    align_batches_to_groups,
)
from zonelab.llm.columns import filter_by_row_keys, row_key, sanitize_text
from zonelab.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    replicate_per_salt,
    spoke,
    salt_bitmask,
)
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup, partition_salt_sql
from zonelab.runtime import materialize, materialize_with_metrics

SEED = 42
NUM_PIVOTS = 32

# Maximum number of fingerprints searched as one cell. Does not affect the results.
CELL_ROWS = 512

# Long texts are chunked at word boundaries, and shingles are batched so bit counts fit in uint16.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,250000}\S*", re.DOTALL)
SHINGLE_BATCH_SIZE = 50_000


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Fingerprints are deduplicated by partial
    aggregation before the search, and components are mapped back to all rows with a salted join.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are matched
    like any other. Duplicate rows and ids each produce an output row; sharing an id does not
    connect documents. A component's id is null only if it has no non-null id. Other columns have
    no effect, and empty input returns an empty result.
    """
    fingerprints = _fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _find_representatives(
        fingerprints, max_distance, cell_rows
    ).withColumn("salt", F.explode("salts"))
    return fingerprints.join(representatives, ["fingerprint", "salt"]).selectExpr(
        "row_key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by row hash. Texts are not shuffled as
    long as the set of dropped ids is small enough to broadcast.
    """
    fingerprints = _fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _find_representatives(
        fingerprints, max_distance, cell_rows
    ).where("leads")
    return filter_by_row_keys(
        docs, fingerprints, representatives.selectExpr("leader AS row_key"), id_column
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_text(content: bytes) -> bytes:
        hashes = map(
            xxhash.xxh64_intdigest, _shingles(content, shingle_words), repeat(SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(
            hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(hash_batch)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def fingerprint_batch(texts: TextBatch) -> pa.Array:
        contents = texts.strings.cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(b"".join(map(fingerprint_text, contents)), np.int64)
        )

    return batched_text_udf(lambda: fingerprint_batch, "long")(text)


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    Each cell emits at most one edge per fingerprint, regardless of how many pairs match.
    """
    keys = ["mask", "cell"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, keys):
            fingerprints = batch["fingerprint"].to_numpy()
            cell_ids = group_numbers(batch, keys)
            unsigned = fingerprints.view(np.uint64)
            union_find = UnionFind(fingerprints)
            for left, right in find_candidate_pairs(
                compute_pivot_distances(unsigned), cell_ids, max_distance
            ):
                is_match = (
                    np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
                )
                union_find.connect(left[is_match], right[is_match])
            yield union_find.links()

    assignments = _partition_into_cells(distinct_fingerprints, max_distance, cell_rows)
    return (
        assignments.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances to the pivots, with one row per unsigned fingerprint."""
    pivots = np.random.default_rng(SEED).integers(
        1 << 64, size=NUM_PIVOTS, dtype=np.uint64
    )
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_candidate_pairs(
    distances: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same cell that differ by at most ``max_distance`` on every pivot.

    Rows are scanned in order of distance to the first pivot, so pairs it rules out are never
    generated. Each yielded batch has at most one pair per left-hand row.
    """
    # Distances are at most 64, so a stride of 256 keeps a search window from spanning two cells.
    sort_keys = cell_ids * 256 + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    window_sizes = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )

    rows = np.arange(len(sort_keys))
    for offset in range(1, window_sizes.max(initial=0) + 1):
        rows = rows[window_sizes[rows] >= offset]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield order[candidates], order[candidates + offset]


def _shingles(content: bytes, shingle_words: int) -> Iterator[bytes]:
    """Lazily generate a text's word shingles."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in TEXT_CHUNK_PATTERN.finditer(content)
    )
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )


def _fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    keyed_docs = docs.select(
        row_key(id_column).alias("row_key"), sanitize_text(text_column).alias("text")
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(
        keyed_docs.select(
            "row_key", fingerprint, F.expr(partition_salt_sql()).alias("salt")
        )
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each fingerprint's salts and its component's smallest row key (``leader``).

    ``leads`` is true if that representative row has this fingerprint.
    """
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(
            F.min("row_key").alias("first"), F.collect_set("salt").alias("salts")
        )
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = components.withColumn("spoke", spoke("fingerprint"))
    min_keys = components.join(distinct_fingerprints, "fingerprint").groupBy("root")
    min_keys = materialize(
        min_keys.agg(F.min("first").alias("least"), salt_bitmask(F.col("spoke")))
    )
    representatives = components.join(replicate_per_salt(min_keys), ["root", "spoke"])
    return distinct_fingerprints.join(
        representatives, "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "salts",
        "nvl(least, first) AS leader",
        "nvl(least = first, true) AS leads",
    )


def _partition_into_cells(
    distinct_fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return cell assignments as ``fingerprint``, ``mask`` and ``cell`` (fingerprint & mask)."""
    # A cell with too few unmasked bits to be split never exceeds this size.
    max_cell_size = max(cell_rows, 2.0**max_distance)
    keys, completed = ["mask", "cell"], []
    pending, masks = distinct_fingerprints.selectExpr("fingerprint", "0L AS mask"), [0]
    while True:
        map_entries = ", ".join(
            f"{mask}L, {_refined_masks_sql(mask, max_distance + 1)}" for mask in masks
        )
        assignments = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        assignments = assignments.selectExpr(
            "mask", "fingerprint & mask AS cell", "fingerprint"
        )
        oversized_cells, metrics = materialize_with_metrics(
            assignments.groupBy(*keys).count().where(F.col("count") > max_cell_size),
            masks="collect_set(mask)",
            bytes=f"count(*) * {NARROW_ROW_BYTES}",
        )
        if not (masks := metrics["masks"]):
            return reduce(DataFrame.unionByName, completed, assignments)
        completed.append(
            join_lookup(
                assignments, oversized_cells, keys, "left_anti", metrics["bytes"]
            )
        )
        pending = materialize(
            join_lookup(
                assignments, oversized_cells, keys, "left_semi", metrics["bytes"]
            )
        )


def _refined_masks_sql(mask: int, num_bands: int) -> str:
    """Build a SQL array extending ``mask`` by each of ``num_bands`` disjoint sets of unset bits."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return f"array({', '.join(f'{mask | sum(unset_bits[band::num_bands])}L' for band in range(num_bands))})"
