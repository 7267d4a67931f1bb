"""Skip job stages whose inputs and outputs are unchanged since their last run."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from zonelab.sources.files import Folder
from zonelab.sources.versions import Version, VersionedOutput, resolve_current_path

log = logging.getLogger(__name__)


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    Sums a hash of each non-empty file's path, size and modification time, without reading contents.
    Only the current version of a table is included, and missing paths are treated as empty.
    """
    existing_paths = [
        resolve_current_path(spark, path)
        for path in paths
        if Folder(spark, path).exists("")
    ]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    file_hash = "xxhash64(path, length, modificationTime)::DECIMAL(28)"
    return files.selectExpr(
        f"concat_ws(':', count(*), sum(length), sum({file_hash}))"
    ).first()[0]


def run_if_outdated(
    spark: SparkSession,
    state_dir: str,
    input_paths: Sequence[str],
    output_paths: Sequence[str],
    stage: Callable[[str], None],
    *,
    force: bool = False,
) -> Version:
    """Run a stage unless its inputs and outputs are unchanged since its last successful run.

    Each run creates a version in ``state_dir`` whose metadata records both fingerprints. The stage
    receives that version's path for its own artifacts. Inputs are fingerprinted before the run and
    the metadata is committed last, so a stage reruns if it was interrupted or its inputs changed
    mid-run. Returns the version corresponding to the current outputs.
    """
    runs = VersionedOutput(spark, state_dir)
    input_fingerprint = fingerprint_paths(spark, input_paths)
    last_run = None if force else runs.current()
    if (
        last_run
        and last_run.note["inputs"] == input_fingerprint
        and last_run.note["outputs"] == fingerprint_paths(spark, output_paths)
    ):
        log.info("Nothing has changed since the last run in %s", state_dir)
        return last_run

    def run_stage(path: str) -> dict:
        stage(path)
        return {
            "inputs": input_fingerprint,
            "outputs": fingerprint_paths(spark, output_paths),
        }

    return runs.publish(run_stage)
