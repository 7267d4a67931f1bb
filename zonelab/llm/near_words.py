"""Find all word pairs at edit distance one, using Gram matrices of their letter counts.

An insertion or deletion changes a word's letter-count vector by a squared distance of one, and a
substitution by two. Each block of same-length words is therefore multiplied with the words of that
length and the next. The products give all squared distances; pairs above two are pruned, and the
remaining candidates are verified.

Words that are compared with each other form a cell, which covers the edits in a span of positions
(initially the whole word). An oversized cell is split into cells for each half of its span, which
group only words that match outside that half. No pair is missed or duplicated, and the work scales
linearly with the vocabulary even if most words share a stem.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import (
    bounds_from_lengths,
    group_numbers,
    align_batches_to_groups,
)
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import materialize, materialize_with_metrics

# Maximum number of words in a cell before it is split. Does not affect results.
MAX_CELL_WORDS = 4096

# Number of words on the left side of each matrix product.
BLOCK_WORDS = 128

# Larger alphabets share count columns. Collisions can only reduce the distance of a one-edit pair.
LETTER_COLUMNS = 96

VERIFY_BATCH_LETTERS = 1 << 21

PAIR_SCHEMA = "word string, n long, other string, other_n long"

# Cell key: the shorter words' length, the span [low, high), and a hash of the letters outside it.
_SPAN_KEYS = ["length", "low", "high"]
_CELL_KEYS = [*_SPAN_KEYS, "outside"]
_AFFIX_HASH_EXPR = "xxhash64(left(word, low), right(word, length - high)) AS outside"


def find_one_edit_pairs(
    vocabulary: DataFrame, max_cell_words: int = MAX_CELL_WORDS
) -> DataFrame:
    """Return each (``word``, ``other``) pair at edit distance one exactly once, with both counts.

    ``vocabulary`` must have one row per distinct, non-null, non-empty ``word``, with its count
    ``n``. An edit inserts, deletes or substitutes one code point. A word cannot have more matches
    than possible edits, so the output grows only linearly with the vocabulary.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _CELL_KEYS):
            for start, end in pairwise(
                bounds_from_lengths(np.bincount(group_numbers(batch, _SPAN_KEYS)))
            ):
                yield _search_cells(batch[start:end])

    cells = _assign_to_cells(vocabulary, max_cell_words)
    return (
        cells.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
        .mapInArrow(search_partition, PAIR_SCHEMA)
    )


def letter_counts(code_points: np.ndarray) -> np.ndarray:
    """Count the occurrences of each letter per row of code points. Negative values are padding."""
    rows, positions = np.nonzero(code_points >= 0)
    alphabet, columns = np.unique(code_points[rows, positions], return_inverse=True)
    width = min(len(alphabet), LETTER_COLUMNS)
    counts = np.bincount(
        rows * width + columns % width, minlength=len(code_points) * width
    )
    # float32 is exact as long as the sums of squared counts fit in its 24-bit significand.
    return counts.reshape(-1, width).astype(
        np.float32 if code_points.shape[1] < 2048 else np.float64
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between two letter-count blocks via their Gram matrix."""
    distances = -2 * left @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def _assign_to_cells(vocabulary: DataFrame, max_cell_words: int) -> DataFrame:
    """Assign each word to cells for its own length and for words one letter shorter."""
    pending = (
        vocabulary.selectExpr(
            "word", "n", "explode(array(len(word), len(word) - 1)) AS length"
        )
        .where("length > 0")
        .selectExpr("*", "0 AS low", "length AS high")
    )
    finalized = []
    midpoint = "shiftright(low + high, 1)"
    while True:
        assigned = pending.selectExpr("*", _AFFIX_HASH_EXPR)
        # A cell that spans a single position is already bounded by the alphabet size.
        cell_sizes = assigned.where("high - low > 1").groupBy(*_CELL_KEYS).count()
        oversized, metrics = materialize_with_metrics(
            cell_sizes.where(F.col("count") > max_cell_words),
            bytes=f"count(*) * {NARROW_ROW_BYTES}",
        )
        if not metrics["bytes"]:
            return reduce(DataFrame.unionByName, finalized, assigned)
        finalized.append(
            join_lookup(assigned, oversized, _CELL_KEYS, "left_anti", metrics["bytes"])
        )
        to_split = materialize(
            join_lookup(assigned, oversized, _CELL_KEYS, "left_semi", metrics["bytes"])
        )
        split_expr = f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)"
        pending = to_split.selectExpr("word", "n", "length", split_expr)


def _search_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Find one-edit pairs in a batch of complete, sorted cells with the same length and span."""
    length, low, high = (batch[key][0].as_py() for key in _SPAN_KEYS)
    code_points = _code_point_matrix(batch["word"].to_pylist(), length + 1)
    counts = letter_counts(code_points)
    is_longer = code_points[:, -1] >= 0
    cell_ids = group_numbers(batch, ["outside"])
    cell_bounds = bounds_from_lengths(np.bincount(cell_ids))
    shorter_rows = np.flatnonzero(~is_longer)

    matches = [np.empty((2, 0), np.int64)]
    for block_start in range(0, len(shorter_rows), BLOCK_WORDS):
        block = shorter_rows[block_start : block_start + BLOCK_WORDS]
        start = cell_bounds[cell_ids[block[0]]]
        end = cell_bounds[cell_ids[block[-1]] + 1]
        candidates = np.flatnonzero(
            squared_distances(counts[block], counts[start:end]) <= 2
        )
        left = block[candidates // (end - start)]
        right = start + candidates % (end - start)
        pairs = np.array([left, right])[:, is_longer[right] | (left < right)]
        num_chunks = pairs.shape[1] * length // VERIFY_BATCH_LETTERS + 1
        for chunk in np.array_split(pairs, num_chunks, axis=1):
            positions = _find_edit_positions(
                code_points[chunk[0]], code_points[chunk[1]]
            )
            matches.append(chunk[:, (low <= positions) & (positions < high)])

    columns = [
        batch[name].take(indices)
        for indices in np.hstack(matches)
        for name in ("word", "n")
    ]
    return pa.record_batch(columns, names=["word", "n", "other", "other_n"])


def _code_point_matrix(words: list[str], width: int) -> np.ndarray:
    """Return a matrix of code points with one row per word, padded with -1."""
    code_points = np.full((len(words), width), -1, np.int32)
    mask = np.arange(width) < np.fromiter(map(len, words), np.int64)[:, None]
    code_points[mask] = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
    return code_points


def _find_edit_positions(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return each pair's first mismatch position, or -1 if the pair is not one edit apart.

    The last column of ``words`` must be padding. An appended letter counts as an edit at the word's
    last position.
    """
    mismatches = words[:, :-1] != others[:, :-1]
    is_substitution = mismatches.sum(axis=1) == 1
    suffix_mask = np.logical_or.accumulate(mismatches, axis=1)
    is_insertion = ~(suffix_mask & (words[:, :-1] != others[:, 1:])).any(axis=1)
    positions = (~suffix_mask[:, :-1]).sum(axis=1)
    return np.where(
        np.where(others[:, -1] >= 0, is_insertion, is_substitution), positions, -1
    )
