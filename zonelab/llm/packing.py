"""Pack documents into token sequences, keeping neighbours on a space-filling curve together."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.batches import BATCH_BYTES, TextBatch, slice_by_bytes, batched_text_udf
from zonelab.llm.columns import sanitize_text
from zonelab.llm.curve_order import HilbertProjection
from zonelab.llm.tokenizing import ID_BYTES, IdEncoder, Vocabulary
from zonelab.operators.joins import partition_salt_sql
from zonelab.operators.sampling import seeded_sample

# Sequences and documents are numbered per partition in this many low bits, below the partition id.
RANGE_SHIFT = 36

# Minimum target rows per range partition, and rows sampled per partition to estimate boundaries.
MIN_RANGE_ROWS, SAMPLED_PER_RANGE = 500, 100

CHUNK_SCHEMA = (
    "doc_place long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    sequence_length: int = 1024,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    dimensions: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Split documents into chunks that fill sequences of at most ``sequence_length`` tokens.

    Documents are range-partitioned and sorted by Hilbert key, which is the only shuffle. Each
    partition is then tokenized in one streaming pass, appending each document's token ids and
    ``eos_id`` directly after the previous document. Only the last sequence in a partition can be
    short. Partition boundaries come from a seeded sample, so the same files and settings produce
    the same chunks across runs and task retries.

    Returns one row per chunk:

    - ``doc_id``, ``curve_key``, ``doc_tokens``: the document's id, Hilbert key and token count;
    - ``doc_place``: an index for the input row, increasing along the curve;
    - ``start``, ``length``: the chunk's token offset within the document, and its token count;
    - ``sequence_id``, ``offset``: the chunk's sequence, and its token offset within that sequence;
    - ``ids``: token ids as little-endian unsigned 32-bit integers.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences. Any
    number of rows with the same key can be spread across partitions, where they are ordered by id,
    then text. Every row is packed, including duplicates and rows with a null id; ``doc_place``
    distinguishes them. Other columns are ignored, and empty input produces no chunks.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    vocabulary = Vocabulary.read(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(vocabulary)
        splitter = _SequenceSplitter(
            sequence_length, TaskContext.get().partitionId() << RANGE_SHIFT
        )
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids, bounds = _token_stream(
                    encoder, TextBatch(batch["text"][row_slice]), eos_id
                )
                yield splitter.cut(batch[row_slice], ids, bounds)

    df = docs.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    id_type = df.schema["doc_id"].dataType.simpleString()
    return (
        _partition_by_curve_key(df, HilbertProjection(dimensions, seed), seed)
        .sortWithinPartitions("curve_key", "doc_id", "text")
        .mapInArrow(pack_partition, f"doc_id {id_type}, curve_key long, {CHUNK_SCHEMA}")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence, with its ``ids`` and the chunks' ``doc_ids``
    and ``lengths``, which a trainer can use to mask attention between documents."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _partition_by_curve_key(
    df: DataFrame, curve: HilbertProjection, seed: int
) -> DataFrame:
    """Add ``curve_key`` and range-partition by it, balancing partitions by size in bytes.

    Spark's built-in range partitioning would compute every row's key a second time for sampling.
    """
    row_count = df.count()
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(min(max_partitions, math.ceil(row_count / MIN_RANGE_ROWS)), 1)

    def locate_ranges(boundaries: np.ndarray) -> Column:
        def locate_batch(texts: TextBatch) -> pa.Array:
            keys = curve.keys(texts)
            range_ids = (
                boundaries.searchsorted(keys, side) for side in ("left", "right")
            )
            return pa.StructArray.from_arrays(
                [keys, *range_ids], ["key", "first", "last"]
            )

        return batched_text_udf(
            lambda: locate_batch, "key long, first long, last long"
        )(F.col("text"))

    boundaries = np.empty(0, np.int64)
    if num_ranges > 1:
        sampled_docs = seeded_sample(
            df, num_ranges * SAMPLED_PER_RANGE / row_count, seed
        )
        sample = sampled_docs.select(
            locate_ranges(boundaries)["key"].alias("key"), F.octet_length("text") + 1
        )
        keys, sizes = (
            column.to_numpy() for column in sample.toArrow().sort_by("key").columns
        )
        boundaries = keys[
            sizes.cumsum().searchsorted(
                sizes.sum() * np.arange(1, num_ranges) / num_ranges
            )
        ]

    # Salt keys that equal a boundary so they can go to any partition that shares that boundary.
    salt = f"xxhash64(doc_id, {partition_salt_sql()})"
    range_expr = (
        f"int(place.first + pmod({salt}, place.last - place.first + 1)) AS range"
    )
    with_ranges = df.withColumn("place", locate_ranges(boundaries))
    keyed = with_ranges.selectExpr(
        "doc_id", "text", "place.key AS curve_key", range_expr
    )
    return keyed.repartitionById(num_ranges, "range").drop("range")


def _token_stream(
    encoder: IdEncoder, texts: TextBatch, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``eos_id`` after each text, and the text bounds."""
    ids, bounds = encoder.encode(texts)
    return np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))


class _SequenceSplitter:
    """Splits one partition's token stream at document and sequence boundaries."""

    def __init__(self, sequence_length: int, base_id: int):
        self.sequence_length = sequence_length
        self.first_sequence = self.next_place = base_id
        self.tokens_seen = 0

    def cut(
        self, docs: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        remaining_capacity = -self.tokens_seen % self.sequence_length
        splits = np.union1d(
            bounds, np.arange(remaining_capacity, len(ids), self.sequence_length)
        )
        doc_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
        sequence_idx, offset = np.divmod(
            self.tokens_seen + splits[:-1], self.sequence_length
        )
        buffers = [
            None,
            pa.py_buffer(ID_BYTES * splits),
            pa.py_buffer(ids.astype("<u4", copy=False)),
        ]
        chunks = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "curve_key": docs["curve_key"].take(doc_idx),
            "doc_place": self.next_place + doc_idx,
            "start": splits[:-1] - bounds[doc_idx],
            "length": np.diff(splits),
            "doc_tokens": np.diff(bounds)[doc_idx],
            "sequence_id": self.first_sequence + sequence_idx,
            "offset": offset,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
        self.tokens_seen += len(ids)
        self.next_place += len(docs)
        return pa.record_batch(chunks)
