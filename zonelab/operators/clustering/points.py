"""Map-reduce passes over grouped points, either task-local or distributed.

A pass applies a NumPy ``map_fn`` to a model and each block of its group's points, then reduces
the results. Only models, such as a few centers, and their results ever leave the executors.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import cached, collect_at_most, create_literal_df

Group = tuple

# Limit on the total number of centers, since models are sent to every task in each pass.
MAX_MODEL_ROWS = 1_000_000

# Maximum number of partial results merged per model in one step of the tree reduction.
FAN_IN = 32

PACKED_SCHEMA = "group_no int, size int, numbers binary"

_RESULT_SCHEMA = "model_no bigint, part bigint, answer array<double>"


class Block(NamedTuple):
    """A batch of one group's points: a (2, n) array of latitudes and longitudes, and weights."""

    positions: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Build a block from rows of latitudes, longitudes and optional weights (default 1)."""
        return cls(
            values[:2], values[2] if len(values) > 2 else np.ones(values.shape[1])
        )


class Model(Protocol):
    """Any object that is evaluated against the points of one group."""

    group: Group


Measure = Callable[[Model, Block], np.ndarray]


class Points(Protocol):
    """Points that support map-reduce passes. Results are flat arrays, in model order."""

    def total(self, map_fn: Measure, models: Sequence[Model]) -> list[np.ndarray]:
        """Sum each model's per-block results; the array is empty if its group has no points."""

    def least(self, map_fn: Measure, models: Sequence[Model]) -> list[np.ndarray]:
        """Return each model's lexicographically smallest per-block result."""

    def combined(
        self, map_fn: Measure, models: Sequence[Model], reduce_fn: Callable
    ) -> list[np.ndarray]:
        """Reduce each model's per-block results pairwise with ``reduce_fn``."""


def collect_model(df: DataFrame) -> list[Row]:
    """Collect model parameters, such as centers, raising if they exceed ``MAX_MODEL_ROWS`` rows."""
    rows = collect_at_most(df, MAX_MODEL_ROWS)
    if rows is None:
        raise ValueError(
            f"Over {MAX_MODEL_ROWS:,} centers or groups; cluster them in portions"
        )
    return rows


def join_groups(
    points: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Iterable[tuple[Group, int]],
) -> DataFrame:
    """Join each point to every value listed for its group, adding it as the integer ``column``."""
    records = [{**dict(zip(keys, group)), column: value} for group, value in values]
    schema = points.selectExpr(*keys, f"0 AS {column}").schema
    lookup_df = create_literal_df(points.sparkSession, records, schema)
    return join_lookup(
        points, lookup_df, keys, lookup_bytes=len(records) * NARROW_ROW_BYTES
    )


class TaskPoints:
    """The points of one small group, held in memory by the task that fits it."""

    def __init__(self, block: Block):
        self._block = block

    def total(self, map_fn: Measure, models: Sequence[Model]) -> list[np.ndarray]:
        return [map_fn(model, self._block).ravel() for model in models]

    least = total

    def combined(
        self, map_fn: Measure, models: Sequence[Model], reduce_fn: Callable
    ) -> list[np.ndarray]:
        return self.total(map_fn, models)


@dataclass(frozen=True)
class DistributedPoints:
    """Any number of points, processed in their existing partitions. A pass is one Spark action.

    Only partial results are shuffled, so groups can be arbitrarily large.
    """

    rows: DataFrame
    group_numbers: Mapping[Group, int]
    read_blocks: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]
    whole: Self | None = None

    @classmethod
    def of(
        cls, points: DataFrame, keys: Sequence[str], groups: Iterable[Group]
    ) -> Self:
        """Build an instance from the points that belong to the given groups."""
        group_numbers = {
            group: group_no for group_no, group in enumerate(dict.fromkeys(groups))
        }
        value_cols = [
            name for name in ("lat", "lon", "trips") if name in points.columns
        ]
        indexed_df = join_groups(points, keys, "group_no", group_numbers.items())
        return cls(
            indexed_df.selectExpr("group_no", *value_cols),
            group_numbers,
            _split_by_group,
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield the points cached as binary blocks, which are cheap to read in repeated passes."""
        with cached(
            self.rows.mapInArrow(
                lambda batches: pack_blocks(_split_by_group(batches)), PACKED_SCHEMA
            )
        ) as packed_df:
            yield replace(self, rows=packed_df, read_blocks=unpack)

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition before they are sent to Python workers."""
        return replace(self, rows=self.rows.where(condition), whole=self)

    def total(self, map_fn: Measure, models: Sequence[Model]) -> list[np.ndarray]:
        return self.combined(map_fn, models, np.add)

    def least(self, map_fn: Measure, models: Sequence[Model]) -> list[np.ndarray]:
        return self.combined(map_fn, models, partial(min, key=tuple))

    @cached_property
    def _partitions(self) -> int:
        return (
            self.whole._partitions if self.whole else self.rows.rdd.getNumPartitions()
        )

    def combined(
        self, map_fn: Measure, models: Sequence[Model], reduce_fn: Callable
    ) -> list[np.ndarray]:
        """Tree-reduce per-partition results in an order that is deterministic across retries."""

        def merge_partials(key: tuple, table: pa.Table) -> pa.Table:
            result = reduce(reduce_fn, table.sort_by("part")["answer"].to_numpy())
            return pa.table(
                {"model_no": [key[0]], "part": [key[1]], "answer": [result]}
            )

        partials = self._per_partition(map_fn, models, reduce_fn)
        num_parts = self._partitions
        while num_parts > FAN_IN:
            num_parts = math.ceil(num_parts / FAN_IN)
            parents = partials.withColumn("part", F.expr(f"part div {FAN_IN}"))
            partials = parents.groupBy("model_no", "part").applyInArrow(
                merge_partials, _RESULT_SCHEMA
            )

        collected = partials.toArrow().sort_by("part")
        by_model = [[] for _ in models]
        for model_no, result in zip(
            collected["model_no"].to_pylist(), collected["answer"].to_numpy()
        ):
            by_model[model_no].append(result)
        return [
            reduce(reduce_fn, results) if results else np.empty(0)
            for results in by_model
        ]

    def _per_partition(
        self, map_fn: Measure, models: Sequence[Model], reduce_fn: Callable
    ) -> DataFrame:
        read_blocks = self.read_blocks
        models_by_group = defaultdict(list)
        for model_no, model in enumerate(models):
            models_by_group[self.group_numbers[model.group]].append((model_no, model))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = {}
            for group_no, values in read_blocks(batches):
                block = Block.of(values)
                for model_no, model in models_by_group[group_no]:
                    result = map_fn(model, block).ravel()
                    acc = results.get(model_no)
                    results[model_no] = (
                        result if acc is None else reduce_fn(acc, result)
                    )
            if results:
                part_ids = [TaskContext.get().partitionId()] * len(results)
                columns = {
                    "model_no": [*results],
                    "part": part_ids,
                    "answer": [*results.values()],
                }
                yield pa.record_batch(columns)

        return self.rows.mapInArrow(aggregate_partition, _RESULT_SCHEMA)


def _split_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        group_numbers, *columns = (column.to_numpy() for column in batch.columns)
        values = np.array(columns, dtype=np.float64)
        for group_no in np.flatnonzero(np.bincount(group_numbers)).tolist():
            yield group_no, values.compress(group_numbers == group_no, axis=1)


def pack_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Serialize ``(group_no, values)`` blocks to rows matching ``PACKED_SCHEMA``."""
    schema = pa.schema(
        {"group_no": pa.int32(), "size": pa.int32(), "numbers": pa.binary()}
    )
    for group_no, values in blocks:
        yield pa.record_batch(
            [[group_no], [values.shape[1]], [values.tobytes()]], schema=schema
        )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Deserialize the blocks written by ``pack_blocks``."""
    for batch in batches:
        for group_no, size, payload in zip(
            batch["group_no"], batch["size"], batch["numbers"]
        ):
            yield group_no.as_py(), np.frombuffer(payload.as_buffer()).reshape(
                -1, size.as_py()
            )
