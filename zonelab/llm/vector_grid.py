"""Quantize vectors to an integer grid for duplicate detection and exact distance computation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import VectorBatch, bounds_from_lengths


def quantize_vector(vector: Column, scale: int) -> Column:
    """Each entry times ``steps``, rounded down. One that is then beyond 64 bits is an error.

    A vector that is null, or has a null or non-finite entry, becomes an empty one.
    """

    def quantize_batch(arrays: pa.Array) -> pa.Array:
        vectors = VectorBatch(arrays)
        if np.abs(vectors.entries).max(initial=0) >= 2.0**63 / scale:
            raise OverflowError(
                "An embedding has an entry that is beyond 64 bits on the grid"
            )
        quantized = np.floor(scale * vectors.entries).astype(np.int64)
        return pa.ListArray.from_arrays(bounds_from_lengths(vectors.lengths), quantized)

    return F.arrow_udf(quantize_batch, "array<long>")(vector)


def exact_sums(df: DataFrame, vector_column: str, length: int) -> list[int]:
    """Return per-dimension sums of the quantized vectors of the given length, without overflow."""

    def sum_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matrix = VectorBatch(batch[0], pa.int64()).of_length(length)
            high = (matrix >> 32).sum(axis=0)
            low = (matrix & 0xFFFFFFFF).sum(axis=0)
            yield pa.record_batch(
                {"dimension": np.arange(length), "high": high, "low": low}
            )

    partials = df.select(vector_column).mapInArrow(
        sum_halves, "dimension long, high long, low long"
    )
    sum_exprs = (F.sum(F.col(half).cast("decimal(28)")) for half in ("high", "low"))
    sums = sorted(partials.groupBy("dimension").agg(*sum_exprs).collect())
    return [(int(high) << 32) + int(low) for _, high, low in sums]


def scaled_deviation(vector: Column, n: int, sums: Sequence[int]) -> Column:
    """Sum ``(n * x - s) ** 2`` over a quantized vector, given the sums ``s`` of ``n`` vectors.

    The result is exact, or null if it overflows int64 or the vector's length is not ``len(sums)``.
    """
    # A sum may overflow int64, but its quotient and remainder after division by n do not.
    quotients, remainders = (
        np.array([divmod(s, n) for s in sums], np.int64).reshape(-1, 2).T
    )

    def compute_deviations(arrays: pa.Array) -> pa.Array:
        is_valid, matrix = VectorBatch(arrays, pa.int64()).of_length(len(sums))
        offsets = matrix - quotients
        # Integer overflow wraps silently. Use a floating-point estimate to find the rows that
        # either do not overflow or overflow by so little that a negative sum reveals it.
        in_range = (np.abs(matrix - quotients.astype(float)) < 2.0**62).all(axis=1)
        in_range &= (
            np.square(offsets * float(n) - remainders).sum(axis=1) < 1.5 * 2.0**63
        )
        deviations = np.full(len(arrays), -1)
        deviations[is_valid] = np.where(
            in_range, np.square(offsets * n - remainders).sum(axis=1), -1
        )
        return pa.array(deviations, mask=deviations < 0)

    return F.arrow_udf(compute_deviations, "long")(vector)
