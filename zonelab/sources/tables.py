"""Parquet outputs: catalog tables, plain folders, and per-partition overwrites."""

import re
from collections.abc import Iterable
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.functions.labels import quoted
from zonelab.runtime import create_literal_df
from zonelab.sources.files import Folder
from zonelab.sources.versions import (
    VersionedOutput,
    resolve_current_path,
    replace_folder,
)

# Identifies the catalog tables created by this library.
TABLE_COMMENT = "Published by zonelab"

# Per-table locks that serialize catalog updates across jobs sharing a session.
_TABLE_LOCKS = {}

_HISTORY_SCHEMA = (
    "version bigint, published_at timestamp, rows bigint, path string, in_use boolean"
)


def save_table(
    frame: DataFrame, folder: str, name: str, expected_rows: int | None = None
) -> DataFrame:
    """Create or replace the catalog table ``name``, stored under ``folder``, and return its rows.

    Writes a new version of ``<folder>/<name>``, then points the catalog entry at it. The previous
    version stays current until then, so ``frame`` may read from the table it replaces. The table is
    unchanged if the write fails or the row count differs from ``expected_rows``. Appended columns
    are added in place. Any other schema change drops and recreates the table, leaving it briefly
    unavailable, because Spark's catalog cannot alter existing columns.
    """
    spark = frame.sparkSession
    with _TABLE_LOCKS.setdefault(name, Lock()):
        _check_table_replaceable(spark, name)

    def write_version(path: str) -> dict:
        observation = Observation()
        frame.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        if expected_rows not in (None, observation.get["rows"]):
            raise OSError(
                f"{name} was to get {expected_rows} rows, not {observation.get['rows']}"
            )
        return {
            "rows": observation.get["rows"],
            "schema": frame.schema.toNullable().jsonValue(),
        }

    version = VersionedOutput(spark, f"{folder}/{name}").publish(write_version)
    attach_table(spark, folder, name)
    return spark.read.schema(frame.schema).parquet(version.path)


def attach_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Register the current version of a stored table in the catalog as ``name``, and return it.

    This lets a session without a persistent metastore access tables from earlier runs. Returns
    ``None`` and leaves the catalog unchanged if the table has never been published.
    """
    with _TABLE_LOCKS.setdefault(name, Lock()):
        if (version := VersionedOutput(spark, f"{folder}/{name}").current()) is None:
            return None
        schema = StructType.fromJson(version.note["schema"])
        # The catalog would resolve a relative path against the warehouse directory.
        location = Folder(spark, version.path).absolute
        if (added_columns := _get_added_columns(spark, name, schema)) is not None:
            if added_columns:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added_columns.toDDL()})")
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
        else:
            _check_table_replaceable(spark, name)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, location, "parquet", schema, TABLE_COMMENT)
        return spark.table(name)


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the current or a given version of a stored table by path, bypassing the catalog.

    If ``version`` is omitted, ``path`` may also be a plain Parquet folder.
    """
    if version is not None:
        return spark.read.parquet(VersionedOutput(spark, path).numbered(version).path)
    return spark.read.parquet(resolve_current_path(spark, path))


def table_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a stored table's version history. Paths that are not ``in_use`` may be deleted."""
    history = VersionedOutput(spark, f"{folder}/{name}").history()
    records = (
        {
            "version": v.number,
            "in_use": v.path == history[-1].path,
            **v._asdict(),
            **v.note,
        }
        for v in history
    )
    return create_literal_df(spark, records, _HISTORY_SCHEMA)


def restore_table(
    spark: SparkSession, folder: str, name: str, version: int
) -> DataFrame:
    """Roll a table back to an earlier version in a single commit, and return it."""
    VersionedOutput(spark, f"{folder}/{name}").restore(version)
    return attach_table(spark, folder, name)


def save_folder(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Create or replace a plain Parquet folder through a staged write, and return its rows."""
    spark = frame.sparkSession
    replace_folder(
        spark,
        path,
        lambda staging_path: frame.write.parquet(
            staging_path, partitionBy=partition_by
        ),
    )
    return spark.read.schema(frame.schema).parquet(path).select(frame.columns)


def read_if_present(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read the Parquet folder ``name`` with ``schema``, or return an empty DataFrame if missing."""
    paths = [f"{folder}/{name}"] if Folder(spark, folder).exists(name) else []
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(StructType.fromDDL(schema).names)
    )


def replace_partitions(
    frame: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the partitions ``values`` of a Parquet folder, leaving the others unchanged.

    A listed partition with no rows in ``frame`` is emptied, so no stale data remains. All
    partitions are staged before any is replaced, and a failure rolls all of them back.
    """
    spark, values = frame.sparkSession, set(values)
    if not all(re.fullmatch(r"[\w-]+", value) for value in values):
        raise ValueError(
            f"Partitions must have plain names, unlike some of {sorted(values)}"
        )

    def write_partitions(staging_path: str) -> None:
        frame.write.parquet(staging_path, partitionBy=column)
        expected_partitions = {f"{column}={value}" for value in values}
        for partition in expected_partitions.difference(
            Folder(spark, staging_path).entries("")
        ):
            frame.drop(column).limit(0).write.parquet(f"{staging_path}/{partition}")

    replace_folder(spark, path, write_partitions, keep_others=True)


def _get_added_columns(
    spark: SparkSession, name: str, schema: StructType
) -> StructType | None:
    """Return the columns that ``schema`` appends to a catalog table, even if its files are missing.

    Returns ``None`` if the table does not exist, was not created by this library, or its columns
    are not a prefix of ``schema``.
    """
    catalog = spark.catalog
    if (
        not catalog.tableExists(name)
        or catalog.getTable(name).description != TABLE_COMMENT
    ):
        return None
    existing_cols = [row[:2] for row in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    new_cols = [(field.name, field.dataType.simpleString()) for field in schema]
    return (
        schema[len(existing_cols) :]
        if new_cols[: len(existing_cols)] == existing_cols
        else None
    )


def _check_table_replaceable(spark: SparkSession, name: str) -> None:
    """Raise if ``name`` exists and is not an external table, the only kind that is safe to drop."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table, which replacing it would destroy"
        )
