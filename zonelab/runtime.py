"""Session helpers: shared storage, reliable checkpoints, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonelab.settings import SIZE_THRESHOLDS, SHARED_FOLDER_SETTING


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="zonelab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new unique path in shared storage."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/zonelab-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, and compute the named SQL aggregates in the same job."""
    observation = Observation()
    observed = frame.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return materialize(observed), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data that Spark would otherwise coalesce into one task."""
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def collect_at_most(frame: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``, otherwise return ``None``."""
    rows = frame.take(limit + 1)
    return rows if len(rows) <= limit else None


def to_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert records to an Arrow table with the given Spark schema, ignoring extra fields."""
    return pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same cluster, with its own configuration and temporary views."""
    session = spark.newSession()
    thresholds = {
        threshold.setting: threshold.value(spark) for threshold in SIZE_THRESHOLDS
    }
    for name, value in (thresholds | dict(settings)).items():
        session.conf.set(name, value)
    return session


def transfer_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session through a global temporary view."""
    view_name = f"zonelab_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
