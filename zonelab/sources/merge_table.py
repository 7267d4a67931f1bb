"""A Parquet table into which named deliveries are merged exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.runtime import materialize_with_metrics
from zonelab.sources.files import Folder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class MergeTable:
    """A stored table that tracks applied deliveries in a commit log.

    Each partition has two slots. A merge writes only the affected partitions, each to its inactive
    slot, and then a small commit file listing the active slots and the applied deliveries. The
    commit is atomic, so the data and the log stay consistent if a run fails at any point. At most
    two copies of a partition are stored. Concurrent writers are not supported.

    ``partition`` is a SQL expression for each row's partition value. It must have low cardinality
    and produce short, non-null names or numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition = partition
        self._commit = {"version": 0, "deliveries": {}, "slots": {}}
        if commits := self._folder.entries("commits"):
            self._commit = json.loads(self._folder.read_text(f"commits/{commits[-1]}"))

    @property
    def deliveries(self) -> list[str]:
        """The deliveries applied so far, oldest first."""
        return list(self._commit["deliveries"])

    def last_number(self, delivery: str) -> int | None:
        """Return a delivery's last committed batch ID, or None if it was never applied."""
        return self._commit["deliveries"].get(delivery)

    def read(self) -> DataFrame:
        """Read the current snapshot, which remains readable through one more merge."""
        return self._read(list(self._commit["slots"]))

    def merge(
        self,
        delivery: str,
        changes: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int = 0,
    ) -> bool:
        """Write ``merge_fn(existing, changes)``, unless the delivery has already been applied.

        ``existing`` holds the current rows of the partitions affected by ``changes``. Returns
        whether the delivery was new; if it was not, ``changes`` is never evaluated.

        An unbounded series, such as a stream's micro-batches, is one delivery with an increasing
        ``batch_id``. Only the latest ID is recorded, and only that batch may be replayed.
        """
        last_batch_id = self.last_number(delivery)
        if batch_id == last_batch_id:
            return False
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self._folder.path} is at {delivery} {last_batch_id}, which is past {batch_id}"
            )
        commit_file = f"commits/{self._commit['version'] + 1:010d}.json"
        if self._folder.exists(commit_file):
            raise FileExistsError(f"Another writer has changed {self._folder.path}")

        if self._partition is None:
            partition_expr, affected_partitions = "'all'", ["all"]
        else:
            partition_expr = f"string({self._partition})"
            changes, metrics = materialize_with_metrics(
                changes, partitions=f"collect_set({partition_expr})"
            )
            affected_partitions = list(metrics["partitions"])
        written_slots = self._write(
            merge_fn(self._read(affected_partitions), changes), partition_expr
        )

        unchanged_slots = {
            name: s
            for name, s in self._commit["slots"].items()
            if name not in affected_partitions
        }
        commit = {
            "version": self._commit["version"] + 1,
            "deliveries": self._commit["deliveries"] | {delivery: batch_id},
            "slots": unchanged_slots | written_slots,
        }
        self._folder.create_text(commit_file, json.dumps(commit))
        self._commit = commit
        return True

    def _read(self, partitions: list[str]) -> DataFrame:
        slots = self._commit["slots"]
        data_dir = f"{self._folder.path}/data"
        paths = [
            f"{data_dir}/part={name}/slot={slots[name]}"
            for name in partitions
            if name in slots
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, partition_expr: str) -> dict[str, int]:
        """Write rows to their partitions' inactive slots and return the slot used for each."""
        slot_zero_partitions = [
            name for name, slot in self._commit["slots"].items() if slot == 0
        ]
        output_df = df.withColumn("part", F.expr(partition_expr))
        output_df = output_df.withColumn(
            "slot", F.col("part").isin(slot_zero_partitions).cast("int")
        )
        observation = Observation()
        writer = output_df.observe(
            observation, F.collect_set("part").alias("names")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self._folder.path}/data", mode="overwrite", partitionBy=["part", "slot"]
        )
        return {
            name: int(name in slot_zero_partitions) for name in observation.get["names"]
        }


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``, using null-safe equality."""

    def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [existing[key].eqNullSafe(changes[key]) for key in keys]
        return existing.join(changes, join_condition, "left_anti").unionByName(changes)

    return upsert
