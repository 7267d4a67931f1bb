"""PCA whitening: project embeddings onto their top principal components and scale to unit variance.

The components are computed by Lanczos bidiagonalization of the centered rows. The rows are never
shuffled, their covariance matrix is never built, and each pass returns a vector-sized result.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import VectorBatch, bounds_from_lengths
from zonelab.llm.lanczos import top_singular_vectors
from zonelab.llm.passes import MultiPassTable, small_batches
from zonelab.runtime import cached, materialize

# Rows are packed into matrices of about this many elements, to fit in the CPU cache once centered.
BLOCK_ENTRIES = 1 << 15

# Each block uses the first of these dtypes that stores it losslessly, to minimize I/O per pass.
ENTRY_TYPES = (np.int8, np.int16, np.float32, np.float64)

# Smaller partitions are coalesced, since task startup would otherwise dominate every pass.
TASK_BYTES = 32 << 20

# A variance below this fraction of the total is numerically indistinguishable from zero.
NEGLIGIBLE_RATIO = 1e-13

_BLOCK_SCHEMA = "length int, rows int, dtype string, entries binary"


class Whitening(NamedTuple):
    """A whitening model fitted to ``rows`` vectors, using population variances (``ddof=0``).

    ``components`` has one unit-length row per standard deviation in ``deviations``, which are in
    descending order. ``identity_error`` is the maximum absolute difference between the measured
    covariance of the whitened rows and the identity matrix.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of a matrix."""
        return (vectors - self.mean) @ self.components.T / self.deviations


def fit_whitening(
    vectors: DataFrame,
    components: int,
    vector_column: str = "embedding",
    seed: int = 42,
) -> Whitening:
    """Fit up to ``components`` principal components to all rows, to double precision.

    Vectors are excluded if they are null or empty, have a null or non-finite element, or are not of
    the most common length (the longest on ties). Rows are not deduplicated, and other columns are
    ignored. Zero-variance directions cannot be scaled and are dropped, so fewer than two distinct
    vectors yield no components. Each component's largest-magnitude element is positive. The seed
    breaks ties between directions of equal variance. Raises ``ValueError`` if the values are so
    large that their squares overflow.
    """
    if components < 1:
        raise ValueError("Whitening needs at least one component")
    packed = materialize(vectors.select(vector_column).mapInArrow(_pack, _BLOCK_SCHEMA))
    size_exprs = F.sum("rows").alias("rows"), F.sum(F.octet_length("entries")).alias(
        "bytes"
    )
    most_common = (
        packed.groupBy("length")
        .agg(*size_exprs)
        .selectExpr("max((rows, length, bytes))")
    )
    num_rows, length, packed_bytes = most_common.first()[0] or (0, 0, 0)
    if not num_rows:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0))
    num_tasks = math.ceil(packed_bytes / TASK_BYTES)
    valid_blocks = packed.where(F.col("length") == length).coalesce(num_tasks)
    with cached(valid_blocks) as blocks, small_batches(vectors.sparkSession):
        return _fit(MultiPassTable(blocks), num_rows, length, components, seed)


def whiten(
    vectors: DataFrame,
    model: Whitening,
    vector_column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add a column with each vector's whitened coordinates, without a shuffle.

    The result is null for vectors that the fit would have excluded. Rows are transformed
    independently, including duplicates and rows with nulls in other columns, and empty input gives
    empty output. An existing column named ``output_column`` is overwritten.
    """

    def project(arrays: pa.Array) -> pa.Array:
        is_valid, matrix = VectorBatch(arrays).of_length(len(model.mean))
        offsets = bounds_from_lengths(is_valid * len(model.deviations))
        return pa.ListArray.from_arrays(
            offsets, model.apply(matrix).ravel(), mask=pa.array(~is_valid)
        )

    return vectors.withColumn(
        output_column, F.arrow_udf(project, "array<double>")(vector_column)
    )


def _fit(
    blocks: MultiPassTable, num_rows: int, length: int, max_components: int, seed: int
) -> Whitening:
    def sum_blocks(
        block_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        return blocks.total(
            lambda batch: sum(map(block_fn, _unpack(batch)), np.zeros(size)), size
        )

    # A second pass corrects rounding error in the mean, so identical rows have zero variance.
    approx_mean = (
        sum_blocks(lambda block: block.sum(axis=0, dtype=float), length) / num_rows
    )
    mean = (
        approx_mean
        + sum_blocks(lambda block: (block - approx_mean).sum(axis=0), length) / num_rows
    )
    (squared_norm,) = sum_blocks(lambda block: np.square(block - mean).sum(), 1)
    if not np.isfinite(squared_norm):
        raise ValueError("The variance of these vectors is beyond double precision")
    if not squared_norm:
        return Whitening(num_rows, mean, np.empty((0, length)), np.empty(0))

    def multiply_gram(weights: np.ndarray) -> tuple[np.ndarray, float]:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            centered = block - mean
            projected = centered @ weights
            return np.append(centered.T @ projected, projected @ projected)

        sums = sum_blocks(multiply_block, length + 1)
        return sums[:-1], sums[-1]

    eigvals, eigvecs = top_singular_vectors(
        multiply_gram, length, squared_norm, max_components, seed
    )
    rank = int((eigvals > NEGLIGIBLE_RATIO * squared_norm).sum())
    signs = np.sign(eigvecs[np.arange(rank), np.abs(eigvecs[:rank]).argmax(axis=1)])
    components = signs[:, None] * eigvecs[:rank]
    deviations = np.sqrt(eigvals[:rank] / num_rows)
    model = Whitening(
        num_rows, mean, components, deviations, float(squared_norm / num_rows)
    )

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        whitened = model.apply(block)
        return (whitened.T @ whitened).ravel()

    covariance = sum_blocks(compute_scatter, rank * rank).reshape(rank, rank) / num_rows
    return model._replace(identity_error=float(np.abs(covariance - np.eye(rank)).max()))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack valid vectors into binary blocks, grouped by vector length."""
    fields = dict(
        length=pa.int32(), rows=pa.int32(), dtype=pa.string(), entries=pa.binary()
    )
    for batch in batches:
        vectors = VectorBatch(batch[0])
        for length in np.setdiff1d(vectors.lengths, 0).tolist():
            (_, matrix), max_rows = vectors.of_length(length), max(
                BLOCK_ENTRIES // length, 1
            )
            blocks = map(
                _downcast_lossless,
                np.split(matrix, range(max_rows, len(matrix), max_rows)),
            )
            columns = zip(*((length, len(b), b.dtype.str, b.tobytes()) for b in blocks))
            yield pa.record_batch(list(columns), schema=pa.schema(fields))


def _downcast_lossless(block: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return next(
            cast
            for cast in map(block.astype, ENTRY_TYPES)
            if np.array_equal(cast, block)
        )


def _unpack(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for length, _, dtype, entries in zip(*batch.columns):
        yield np.frombuffer(entries.as_buffer(), dtype.as_py()).reshape(
            -1, length.as_py()
        )
