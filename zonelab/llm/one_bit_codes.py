"""One-bit quantization with random rotation, for estimating inner products with bounded error.

The codes and their error bound follow Gao and Long, "RaBitQ: quantizing high-dimensional
vectors with a theoretical error bound for approximate nearest neighbor search" (2024).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonelab.llm.vector_tiles import to_matrix

# Rotated queries are quantized to this many bit planes, each ANDed once with the codes.
QUERY_BITS = 4

# Maximum number of vectors that share a centroid and a row of the codes table.
VECTORS_PER_PACK = 2048

# Per-vector overhead in the codes table, on top of the code bits: an id and three float32 scalars.
EXTRA_BYTES = 20

_BINARY_COLUMNS = ("ids", "center", "bits", "scalars")
CODES_SCHEMA = f"length int, {', '.join(f'{name} binary' for name in _BINARY_COLUMNS)}"


class CodePack(NamedTuple):
    """Codes for a group of unit vectors: the sign bits of their rotated residuals from ``center``.

    ``scalars`` has three rows: the scale and bias that correct an estimate, and its error factor.
    """

    ids: np.ndarray
    center: np.ndarray
    bits: np.ndarray
    scalars: np.ndarray

    @classmethod
    def encode(
        cls, ids: np.ndarray, unit_vectors: np.ndarray, rotation: np.ndarray
    ) -> Self:
        """Encode a matrix of unit vectors, one per row, into a pack."""
        center = unit_vectors.mean(axis=0)
        width = rotation.shape[1]
        residuals = unit_vectors - center
        rotated = residuals @ rotation
        norms = np.linalg.norm(residuals, axis=1)

        # Cosine similarity between each residual and its code, treated as a vector of +1 and -1.
        projections = np.abs(rotated).sum(axis=1) / math.sqrt(width)
        cosines = np.divide(
            projections, norms, out=np.ones_like(norms), where=norms > 0
        )
        errors = norms / cosines * np.sqrt(np.maximum(1 - cosines**2, 0) / (width - 1))
        scalars = np.array(
            [norms / cosines / math.sqrt(width), residuals @ center, errors], np.float32
        )
        return cls(ids, center, _pack_bits(rotated > 0), scalars)

    @classmethod
    def read(cls, row: dict) -> Self:
        """Deserialize a pack from a row of the codes table."""
        dtypes = (np.int64, np.float64, np.uint64, np.float32)
        ids, center, bits, scalars = map(
            np.frombuffer, map(row.get, _BINARY_COLUMNS), dtypes
        )
        return cls(ids, center, bits.reshape(-1, len(ids)), scalars.reshape(3, -1))

    def estimate(
        self, queries: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated query-vector inner products and their standard errors."""
        residuals = queries - self.center
        rotated = residuals @ rotation
        low = rotated.min(axis=1, keepdims=True)
        step = np.ptp(rotated, axis=1, keepdims=True) / (2**QUERY_BITS - 1)
        quantized = np.rint((rotated - low) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )

        masked_sums = np.zeros((len(queries), len(self.ids)), np.int32)
        for plane in reversed(range(QUERY_BITS)):
            masked_sums *= 2
            for query_word, code_word in zip(
                _pack_bits(quantized >> plane & 1), self.bits
            ):
                masked_sums += np.bitwise_count(query_word[:, None] & code_word)

        scales, biases, errors = self.scalars
        sign_sums = 2.0 * np.bitwise_count(self.bits).sum(axis=0) - rotation.shape[1]
        products = (
            step * (2.0 * masked_sums - quantized.sum(axis=1, keepdims=True))
            + low * sign_sums
        )
        center_terms = biases + (queries @ self.center)[:, None]
        return center_terms + products * scales, np.outer(
            np.linalg.norm(residuals, axis=1), errors
        )


def random_rotation(input_dim: int, code_bits: int, seed: int) -> np.ndarray:
    """Return random orthonormal rows of width at least ``code_bits``, in whole 64-bit words."""
    width = 64 * math.ceil(max(code_bits, input_dim) / 64)
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((width, input_dim))
    ).Q.T


def encode_vectors(vectors: DataFrame, code_bits: int, seed: int) -> DataFrame:
    """Build the codes table from rows with an ``id`` and a finite, non-zero ``vector``.

    Each vector is encoded once, without a shuffle. Each output row holds a pack of vectors with
    the same ``length``.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                table = pa.table(batch.filter(lengths == length))
                rotation = random_rotation(length, code_bits, seed)
                for start in range(0, len(table), VECTORS_PER_PACK):
                    chunk = table[start : start + VECTORS_PER_PACK]
                    pack = CodePack.encode(
                        chunk["id"].to_numpy(),
                        normalize_rows(to_matrix(chunk)),
                        rotation,
                    )
                    columns = [
                        pa.array([length], pa.int32()),
                        *([a.tobytes()] for a in pack),
                    ]
                    yield pa.record_batch(columns, names=["length", *_BINARY_COLUMNS])

    return vectors.mapInArrow(encode_partition, CODES_SCHEMA)


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale vectors by powers of two so squares cannot overflow; return them and their new norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors of any magnitude to unit length."""
    scaled, norms = rescale_vectors(vectors)
    return scaled / norms[:, None]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit words, with one output column per input row."""
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)
