"""Helpers for Arrow batches within a task: text and vector access, rebatching by size or group."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table of all 256 byte values that is true for those in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")

# ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = byte_lookup_table(
    bytes(b for b in range(256) if b > 127 or chr(b).isalnum())
)


class TextBatch:
    """A batch of non-null texts stored in one contiguous UTF-8 buffer.

    Text ``i`` is ``bytes[bounds[i]:bounds[i + 1]]``. Spans are arrays of start and end offsets into
    ``bytes``; they are sorted, do not overlap and never cross a text boundary.
    """

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string())
        _, offsets, data = self.strings.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(strings) + 1, 8 * self.strings.offset
        )
        self.bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.strings)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximal spans of bytes for which ``mask`` is true."""
        padded = np.concatenate(([False], mask, [False]))
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)

    def span_bounds(self, starts: np.ndarray) -> np.ndarray:
        """Return ``bounds`` as span indices instead of byte offsets."""
        return np.searchsorted(starts, self.bounds)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given spans as strings."""
        offsets = np.append(np.column_stack((starts, ends)), len(self.bytes))
        spans_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.bytes)
        )
        return spans_and_gaps.take(2 * np.arange(len(starts)))

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct strings and each span's index."""
        encoded = self.spans(starts, ends).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class VectorBatch:
    """A batch of vectors stored as their ``lengths`` and a flat array of ``entries``.

    A vector that is null, or has a null or non-finite entry, is treated as empty.
    """

    def __init__(self, vectors: pa.Array, entry_type: pa.DataType = pa.float64()):
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        entries = (
            vectors.flatten()
            .cast(entry_type, safe=False)
            .to_numpy(zero_copy_only=False)
        )
        is_valid = np.ones(len(vectors), bool)
        invalid_indices = np.flatnonzero(~np.isfinite(entries))
        is_valid[
            bounds_from_lengths(lengths).searchsorted(invalid_indices, "right") - 1
        ] = False
        self.lengths = lengths * is_valid
        self.entries = (
            entries[np.repeat(is_valid, lengths)] if len(invalid_indices) else entries
        )

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the non-empty vectors of this length, and a matrix with them as rows."""
        mask = (self.lengths == length) & (length > 0)
        entries = (
            self.entries if mask.all() else self.entries[np.repeat(mask, self.lengths)]
        )
        return mask, entries.reshape(mask.sum(), length)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment boundaries."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def slice_by_bytes(strings: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Split strings into slices of at most ``batch_bytes``. A longer string gets its own slice."""
    bounds = bounds_from_lengths(pc.binary_length(strings).to_numpy())
    start = 0
    while start < len(strings):
        end_within_limit = (
            int(np.searchsorted(bounds, bounds[start] + batch_bytes, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def batched_text_udf(
    make_batch_fn: Callable[[], Callable[[TextBatch], pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes a text column in batches of bounded byte size.

    ``make_batch_fn`` is called once per task and returns the function applied to each batch.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for strings in batches:
            for rows in slice_by_bytes(strings, batch_bytes):
                yield batch_fn(TextBatch(strings[rows]))

    return F.arrow_udf(apply, return_type)


def group_numbers(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a group id to each run of consecutive rows with equal keys."""
    columns = [batch[key].to_numpy() for key in keys]
    return bounds_from_lengths(
        np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_ids = group_numbers(rows, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending
