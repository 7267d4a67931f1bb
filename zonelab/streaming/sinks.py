"""Helpers for running available-now streaming queries and upserting their aggregates."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from zonelab.runtime import cached
from zonelab.sources.files import Folder
from zonelab.sources.merge_table import MergeTable, upsert_by_key


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str, name: str
) -> None:
    """Run the stream ``name`` from its checkpoint and block until all new input is processed."""
    _validate_checkpoint_pairing(
        Folder(spark, folder), output=name, checkpoint=f"checkpoints/{name}"
    )
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{folder}/checkpoints/{name}"
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _validate_checkpoint_pairing(root: Folder, output: str, checkpoint: str) -> None:
    """Check that the output and checkpoint share a stream ID, assigning one to a new stream.

    Batches are deduplicated by batch ID. A new checkpoint restarts the IDs at zero, so new batches
    would be skipped as already committed. A checkpoint without its output would skip previously
    processed files whose results have been lost.
    """
    marker_paths = [f"{checkpoint}/_stream_id", f"{output}/_stream_id"]
    if not root.exists(marker_paths[1]) and not root.exists(f"{checkpoint}/offsets"):
        if not root.exists(marker_paths[0]):
            root.create_text(marker_paths[0], uuid.uuid4().hex)
        root.create_text(marker_paths[1], root.read_text(marker_paths[0]))
    if (
        not all(map(root.exists, marker_paths))
        or len(set(map(root.read_text, marker_paths))) > 1
    ):
        raise ValueError(
            f"{output} and {checkpoint} in {root.path} are not of the same stream. "
            "Restore the missing one, or rebuild in a new output folder."
        )


def upsert_stream_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    folder: str,
    name: str,
    *,
    partition: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_batch: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name``, and return the table.

    Each micro-batch emits updated totals for the keys that changed. These are transformed by
    ``finish`` and upserted on ``keys``, then ``after_batch`` is called with the full table. Writes
    are idempotent: a batch replayed after a restart is detected by its ID and not written again.
    """
    spark = aggregates.sparkSession
    table = MergeTable(spark, f"{folder}/{name}", finish(aggregates).schema, partition)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark commits state as a batch is consumed, so force evaluation even on a replay.
            batch_df.count()
            table.merge("batch", finish(batch_df), upsert_by_key(*keys), batch_id)
        if after_batch is not None:
            after_batch(table.read())

    run_available_now(
        spark,
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        name,
    )
    return table.read()
