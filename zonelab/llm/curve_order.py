"""A locality-preserving sort key that tends to place documents with similar words together.

Each document is represented as a vector of hashed word counts. A random projection reduces it to a
few dimensions, and the key is the index of that point on a Hilbert curve.
"""

import numpy as np

from zonelab.llm.batches import WORD_BYTES, TextBatch, segment_ids

KEY_BITS = 62
BUCKET_BITS = 14
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Fibonacci hashing: 2**64 divided by the golden ratio mixes any input change into the high bits.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HilbertProjection:
    """A seeded random projection to a low-dimensional space indexed by a Hilbert curve."""

    def __init__(self, dimensions: int, seed: int):
        self._bits = KEY_BITS // dimensions
        self._directions = np.random.default_rng(seed).standard_normal(
            (dimensions, 2**BUCKET_BITS)
        )

    def keys(self, texts: TextBatch) -> np.ndarray:
        """Return each text's Hilbert key. Texts without words map to the centre of the space."""
        # Coordinates are roughly standard normal, so this makes them roughly uniform on [0, 1].
        uniform_coords = (1 + np.tanh(0.85 * _project(texts, self._directions))) / 2
        cells = np.minimum(
            np.ldexp(uniform_coords, self._bits).astype(np.int64), (1 << self._bits) - 1
        )
        return hilbert_index(cells, self._bits)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell; ``cells`` has one row per dimension.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(in_upper_half, lower_bits, swap_bits)
            axis ^= swap_bits

    # The interleaved bits of the axes now form the Gray code of the index.
    index = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _project(texts: TextBatch, directions: np.ndarray) -> np.ndarray:
    """Project each text's L2-normalized vector of log-scaled word counts onto ``directions``."""
    starts, ends = texts.runs(WORD_BYTES[texts.bytes])
    packed_keys = segment_ids(texts.span_bounds(starts)) << BUCKET_BITS | _word_buckets(
        texts, starts, ends
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows, buckets = np.divmod(packed_keys, 1 << BUCKET_BITS)
    weights = np.log1p(counts)
    norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
    projections = [
        np.bincount(rows, weights * direction[buckets], len(texts))
        for direction in directions
    ]
    return np.array(projections) / np.where(norms > 0, norms, 1)


def _word_buckets(texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word to a bucket using its first and last eight bytes."""
    padded = np.append(LOWER_CASE[texts.bytes], np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    num_bytes = np.minimum(ends - starts, 8)
    unused_bits = (64 - 8 * num_bytes).astype(np.uint64)
    prefix = uint64_windows[starts] << unused_bits >> unused_bits
    suffix = uint64_windows[ends - num_bytes] << unused_bits
    hashes = (prefix * GOLDEN_MULTIPLIER ^ suffix) * GOLDEN_MULTIPLIER
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
