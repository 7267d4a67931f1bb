"""Tree aggregation of small arrays over all batches of a table, for iterative model fitting."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of partial sums merged at once by a task or by the driver.
FAN_IN = 64

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 19

_PARTIAL_SUMS_SCHEMA = "part long, sums array<double>"


class MultiPassTable:
    """A stored or cached table for repeated scans. Tasks are stateless and safe to retry."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._partitions = rows.rdd.getNumPartitions()

    def total(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum the ``size``-element results of ``batch_fn`` over all batches by tree aggregation."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum((batch_fn(batch).ravel() for batch in batches), np.zeros(size))
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "sums": [sums]}
            )

        def merge_sums(key: tuple, children: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": [key[0].as_py()],
                    "sums": [_sum_in_partition_order(children, size)],
                }
            )

        partials_df = self._rows.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
        num_partials = self._partitions
        while num_partials > FAN_IN:
            num_partials = math.ceil(num_partials / FAN_IN)
            children_df = partials_df.withColumn("parent", F.expr(f"part div {FAN_IN}"))
            partials_df = children_df.groupBy("parent").applyInArrow(
                merge_sums, _PARTIAL_SUMS_SCHEMA
            )
        return _sum_in_partition_order(partials_df.toArrow(), size)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of the Arrow batches that Spark sends to Python workers.

    A partition of wide rows would otherwise arrive as a single batch. Small batches avoid new
    memory allocations and let data transfer overlap with processing.
    """
    original_limit = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, original_limit)


def _sum_in_partition_order(partials: pa.Table, size: int) -> np.ndarray:
    return reduce(np.add, partials.sort_by("part")["sums"].to_numpy(), np.zeros(size))
