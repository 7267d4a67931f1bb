"""Load a folder of delivered Parquet files with varying column types into one table.

File metadata is held in a DataFrame with one row per file. Scans read the folder and are joined to
that metadata on each row's file path, so no list of paths is ever collected or passed around.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.operators.joins import join_lookup
from zonelab.runtime import collect_at_most, create_literal_df, materialize_with_metrics
from zonelab.sources.conversions import (
    build_conversions,
    find_rejected_values,
    micros_to_timestamp_ntz,
)
from zonelab.sources.files import Folder
from zonelab.sources.footers import NANOSECONDS, NESTED, read_footers
from zonelab.sources.tables import read_if_present, save_folder, save_table

log = logging.getLogger(__name__)

# Each set of column types needs its own scan. A folder that exceeds this is not a single feed.
MAX_TYPE_SETS = 1000

# Maximum number of files from other type sets that a scan prunes by hash. Does not affect results.
MAX_SKIPPED_FILES = 10_000

# Estimated size of a file's join key. Keys are small enough to broadcast for millions of files.
_FILE_KEY_BYTES = 64

_REJECTED_VALUES_SCHEMA = (
    "file string, row_index bigint, column_name string, value string, outcome string"
)


def load_deliveries(
    spark: SparkSession,
    source: str,
    schema: str,
    folder: str,
    table: str,
    required: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``table`` with the rows of every valid Parquet file under ``source``.

    Each set of column types is scanned separately and cast to ``schema``. A value that cannot be
    cast losslessly, such as 41.7 to an integer, is loaded as null and counted. Timestamps stored as
    instants are interpreted in UTC, and nanoseconds are truncated to microseconds.

    A first pass decodes every file, so each file is loaded completely or not at all. A file is
    rejected, without affecting the others, if it is corrupt, lacks a ``required`` column, has none
    of the schema's columns, or has one with an unsupported type. Files that arrive during the load
    are left for the next one. If the second pass does not write the validated row count, the load
    fails and the existing table is unchanged.

    Returns the table and one status row per file, also saved to ``<folder>/<table>_load_status``.
    A status row has the file's ``rows`` or ``error``, its ``null_values``, and how many of those
    are ``unconverted_values`` caused by failed casts. The original values are saved for
    ``read_rejected_values``.
    """
    # Normalize URIs without a host: scans report them with one slash, listings with three.
    footers = (
        read_footers(spark, source)
        .selectExpr("*", "replace(uri, ':///', ':/') AS file_path")
        .selectExpr("*", "url_decode(replace(uri, '+', '%2B')) AS file")
        .selectExpr("*", "xxhash64(column_types) AS type_set")
        .select("*", _file_key(F.col("type_set")))
    )
    readable_files = footers.where("error IS NULL")
    scans, rows, type_errors = _scan_type_sets(readable_files, source, schema, required)
    columns = [f"`{name}`" for name in StructType.fromDDL(schema).names]
    file_stats = rows.groupBy("file_key").agg(
        F.count("*").alias("decoded"),
        sum(F.count_if(F.col(name).isNull()) for name in columns).alias("null_values"),
        F.sum("unconverted").alias("unconverted_values"),
    )
    row_count_error = "if(decoded != rows, 'Only ' || decoded || ' of ' || rows || ' rows can be read', NULL)"
    files, metrics = materialize_with_metrics(
        footers.join(type_errors, "type_set", "left")
        .join(file_stats, "file_key", "left")
        .fillna(0, ["decoded", "null_values", "unconverted_values"])
        .withColumn("error", F.expr(f"coalesce(error, type_error, {row_count_error})")),
        failed="count(error)",
        rows="nvl(sum(if(error IS NULL, rows, 0)), 0)",
        unconverted="sum(if(error IS NULL, unconverted_values, 0))",
        bytes=f"count(*) * {_FILE_KEY_BYTES}",
    )
    valid_keys = files.where("error IS NULL").select("file_key")
    valid_rows = join_lookup(
        rows, valid_keys, ["file_key"], "left_semi", metrics["bytes"]
    )
    loaded = save_table(valid_rows.select(columns), folder, table, metrics["rows"])

    count_columns = ("rows", "null_values", "unconverted_values")
    status_path = f"{folder}/{table}_load_status"
    status = files.selectExpr(
        "file",
        "if(error IS NULL, 'loaded', 'failed') AS status",
        *(f"if(error IS NULL, {column}, NULL) AS {column}" for column in count_columns),
        "error",
    )
    if metrics["failed"]:
        log.warning("Skipped %d files; see %s", metrics["failed"], status_path)
    rejected_path = f"{folder}/{_rejected_table_name(table)}"
    if metrics["unconverted"]:
        log.warning(
            "Loaded %d values as null; see %s", metrics["unconverted"], rejected_path
        )
        save_folder(_scan_rejected_values(scans, files, schema), rejected_path)
    elif Folder(spark, rejected_path).exists(""):
        save_folder(
            create_literal_df(spark, [], _REJECTED_VALUES_SCHEMA), rejected_path
        )
    return loaded, save_folder(status, status_path)


def read_rejected_values(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the values that a table's last load set to null, so they can be corrected upstream.

    Each row has the ``file``, the zero-based ``row_index``, the ``column_name``, the original
    ``value`` as a string, and an ``outcome`` of 'lossy' or 'unreadable'.
    """
    return read_if_present(
        spark, folder, _rejected_table_name(table), _REJECTED_VALUES_SCHEMA
    )


def _rejected_table_name(table: str) -> str:
    return f"{table}_rejected_values"


def _scan_rejected_values(
    scans: Mapping[int, DataFrame], files: DataFrame, schema: str
) -> DataFrame:
    """Return the loaded files' unconverted values, rescanning only the affected path ranges."""
    affected_files = files.where("error IS NULL AND unconverted_values > 0")
    size_bytes = F.sum(F.octet_length("file") + _FILE_KEY_BYTES)
    ranges = (
        affected_files.groupBy("type_set")
        .agg(F.min("file_path"), F.max("file_path"), size_bytes)
        .collect()
    )
    rejected_dfs = (
        find_rejected_values(
            scans[type_set].where(F.col("file_path").between(min_path, max_path)),
            schema,
            _file_key(F.lit(type_set).cast("long")),
            "row_index",
        )
        for type_set, min_path, max_path, _ in ranges
    )
    rejected = reduce(DataFrame.union, rejected_dfs)
    file_names = affected_files.select("file_key", "file")
    joined = join_lookup(
        rejected, file_names, ["file_key"], lookup_bytes=sum(row[-1] for row in ranges)
    )
    return joined.select(StructType.fromDDL(_REJECTED_VALUES_SCHEMA).names)


def _file_key(type_set: Column) -> Column:
    """Hash path and type set into a join key, so rows read with the wrong types match no file."""
    return F.xxhash64("file_path", type_set).alias("file_key")


def _scan_type_sets(
    files: DataFrame, source: str, schema: str, required: Sequence[str]
) -> tuple[dict[int, DataFrame], DataFrame, DataFrame]:
    """Return a scan per valid ``type_set``, the converted rows, and errors for the invalid sets."""
    spark = files.sparkSession
    path_bounds = F.min("file_path").alias("first"), F.max("file_path").alias("last")
    type_sets = collect_at_most(
        files.groupBy("type_set", "column_types").agg(*path_bounds), MAX_TYPE_SETS
    )
    if type_sets is None:
        raise ValueError(
            f"The files under {source} have over {MAX_TYPE_SETS} sets of column types"
        )

    scans, converted_dfs, type_errors = {}, [], []
    for type_set in type_sets:
        try:
            selected_types = _select_schema_types(
                json.loads(type_set.column_types), schema, required
            )
            rows = _scan(spark, source, selected_types)
            rows = (
                rows.where(_build_file_pruning_filter(files, type_set))
                if len(type_sets) > 1
                else rows
            )
            converted_dfs.append(_convert_rows(rows, schema, type_set.type_set))
            scans[type_set.type_set] = rows
        except ValueError as error:
            type_errors.append(
                {"type_set": type_set.type_set, "type_error": str(error)}
            )
    empty_df = create_literal_df(spark, [], f"{schema}, file_key long, unconverted int")
    errors_df = create_literal_df(
        spark, type_errors, "type_set long, type_error string"
    )
    return scans, reduce(DataFrame.unionByName, converted_dfs, empty_df), errors_df


def _select_schema_types(
    types: dict[str, str], schema: str, required: Sequence[str]
) -> dict[str, str]:
    """Validate and return the types of a file's columns that are in the schema, ignoring case."""
    schema_columns = {name.lower() for name in StructType.fromDDL(schema).names}
    selected_types = {
        name: dtype for name, dtype in types.items() if name.lower() in schema_columns
    }
    if not selected_types:
        raise ValueError("It has none of the table's columns")
    if missing := [
        name for name in required if name.lower() not in map(str.lower, selected_types)
    ]:
        raise ValueError(f"It lacks {', '.join(missing)}")
    if nested := [name for name, dtype in selected_types.items() if dtype == NESTED]:
        raise ValueError(f"It has nested values in {', '.join(nested)}")
    if len({name.lower() for name in selected_types}) < len(selected_types):
        raise ValueError("It has columns whose names differ only in case")
    return selected_types


def _build_file_pruning_filter(files: DataFrame, type_set: Row) -> Column:
    """Build a ``file_path`` predicate that prunes files of other type sets from a scan.

    Schemas drift over time and files are usually named by date, so the range from the set's
    ``first`` path to its ``last`` is usually enough. Within that range, the largest files of other
    type sets are excluded by path hash.
    """
    in_range = F.col("file_path").between(type_set.first, type_set.last)
    other_files = files.where(in_range & (F.col("type_set") != type_set.type_set))
    largest = other_files.orderBy(F.desc("rows")).limit(MAX_SKIPPED_FILES)
    hashes = ", ".join(
        str(row[0]) for row in largest.select(F.xxhash64("file_path")).collect()
    )
    return in_range & F.expr(
        f"xxhash64(file_path) NOT IN ({hashes})" if hashes else "true"
    )


def _scan(spark: SparkSession, source: str, types: dict[str, str]) -> DataFrame:
    """Read a folder as ``types``, adding ``file_path`` and ``row_index``; ignore corrupt files."""
    ddl_fields = (
        f"`{name}` {dtype.replace(NANOSECONDS, 'bigint')}"
        for name, dtype in types.items()
    )
    reader = spark.read.schema(", ".join(ddl_fields))
    rows = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True).parquet(
        source
    )
    timestamp_columns = {
        name: micros_to_timestamp_ntz(
            F.expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000")
        )
        for name, dtype in types.items()
        if dtype == NANOSECONDS
    }
    metadata_columns = {
        name: F.col(f"_metadata.{name}") for name in ("file_path", "row_index")
    }
    return rows.withColumns(timestamp_columns | metadata_columns)


def _convert_rows(rows: DataFrame, schema: str, type_set: int) -> DataFrame:
    """Cast rows to the schema, adding ``file_key`` and a count of ``unconverted`` values."""
    conversions = build_conversions(rows, schema)
    try:
        return rows.select(
            *(conversion.value.alias(name) for name, conversion in conversions.items()),
            _file_key(F.lit(type_set).cast("long")),
            sum(c.fails.cast("int") for c in conversions.values()).alias("unconverted"),
        )
    except AnalysisException as cast_error:
        raise ValueError(str(cast_error).splitlines()[0]) from None
