"""Read the footer metadata of delivered Parquet files in parallel on the executors."""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonelab.runtime import to_arrow_table, materialize, materialize_with_metrics

FOOTER_SCHEMA = "uri string, column_types string, rows bigint, error string"

# Markers for column types that have no Spark type name.
NANOSECONDS, NESTED = "nanoseconds", "nested"

# The Spark type for each Parquet physical type, unless a logical type overrides it.
PLAIN_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp_ltz",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
    "FIXED_LEN_BYTE_ARRAY": "binary",
}
UNSIGNED_TYPES = {8: "int", 16: "int", 32: "bigint", 64: "decimal(20,0)"}


def read_footers(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``rows`` and ``column_types``, or an ``error``, for each file under a folder.

    The types are a JSON object keyed by column name. Arrow fetches only the footers. If only Hadoop
    can access the storage, one Spark scan reads the full files (up to 2 GB each) to extract them.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    uris = _list_files(files)
    schema = StructType.fromDDL(FOOTER_SCHEMA)

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (_parse_footer(**file) for file in batch.to_pylist())
            yield from to_arrow_table(records, schema).to_batches()

    footers, metrics = materialize_with_metrics(
        uris.mapInArrow(parse_footers, schema),
        unreached="count_if(rows IS NULL AND error IS NULL)",
    )
    if not metrics["unreached"]:
        return footers

    # A file ends with the footer, its length as a 4-byte little-endian integer, and magic bytes.
    length_hex = " || ".join(
        f"hex(substring(content, {offset}, 1))" for offset in (-5, -6, -7, -8)
    )
    tail_bytes = (
        f"int(least(try_cast(conv({length_hex}, 16, 10) AS bigint) + 8, length))"
    )
    tails = files.selectExpr(
        "input_file_name() AS uri", f"substring(content, -{tail_bytes}) tail"
    )
    with_tails = uris.join(tails, "uri", "left").selectExpr(
        "uri", "nvl(tail, X'') AS tail"
    )
    return materialize(with_tails.mapInArrow(parse_footers, schema))


def _list_files(files: DataFrame) -> DataFrame:
    """Return a scan's file index as a DataFrame of ``uri``, keeping the listing in the JVM.

    Running the scan itself would silently skip empty files.
    """
    spark = files.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def _parse_footer(uri: str, tail: bytes | None = None) -> dict:
    if tail is not None:
        file = pa.BufferReader(tail)
    else:
        try:
            filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            file = filesystem.open_input_file(path)
        except (OSError, pa.ArrowException):
            # Unreachable storage does not mean the file is invalid, so report no error here.
            return {"uri": uri}
    with file:
        try:
            footer = pq.read_metadata(file)
        except (OSError, pa.ArrowException) as error:
            return {"uri": uri, "error": str(error)}
    types = {_name_of(column): _get_spark_type(column) for column in footer.schema}
    return {
        "uri": uri,
        "column_types": json.dumps(types, sort_keys=True),
        "rows": footer.num_rows,
    }


def _name_of(column: pq.ColumnSchema) -> str:
    """Return the top-level column name. Dots are separators only in nested column paths."""
    return column.name if column.path == column.name else column.path.partition(".")[0]


def _get_spark_type(column: pq.ColumnSchema) -> str:
    if column.path != column.name or column.max_repetition_level:
        return NESTED
    match json.loads(column.logical_type.to_json()):
        case {"Type": "Timestamp", "timeUnit": "nanoseconds"}:
            return NANOSECONDS
        case {"Type": "Timestamp", "isAdjustedToUTC": is_utc_adjusted}:
            return "timestamp_ltz" if is_utc_adjusted else "timestamp_ntz"
        case {"Type": "Date"}:
            return "date"
        case {"Type": "Decimal", "precision": precision, "scale": scale}:
            return f"decimal({precision},{scale})"
        case {"Type": "Int", "isSigned": False, "bitWidth": bit_width}:
            return UNSIGNED_TYPES[bit_width]
    return PLAIN_TYPES[column.physical_type]
