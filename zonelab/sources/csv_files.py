"""Read and write sorted CSV exports that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelab.sources.files import Folder

# RFC 4180 quoting, with whitespace preserved. Null is an empty field and an empty string is "".
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads a quoted empty string as null unless nullValue is set to something else.
# This sentinel is a Unicode noncharacter, so it should not occur in real data.
_NULL_MARKER = "\uffff"


def write_ordered_csv(
    summary: DataFrame, path: str, name: str, sort_keys: Sequence[str]
) -> None:
    """Write a DataFrame as the single sorted CSV file ``name``, overwriting any existing file.

    A single task writes the file, so this is meant for summary tables, not trip-level data.
    """
    folder = Folder(summary.sparkSession, path)
    with folder.scratch() as staging_dir:
        sorted_df = summary.repartition(1).sortWithinPartitions(*sort_keys)
        sorted_df.write.options(**_DIALECT).csv(
            f"{path}/{staging_dir}", compression="none"
        )
        (part_file,) = folder.entries(staging_dir)
        folder.move(f"{staging_dir}/{part_file}", name, replace=True)


def read_ordered_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a single CSV file, adding each record's 1-based position as ``record_no``."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    records = reader.csv(path, multiLine=True, nullValue=_NULL_MARKER, mode="FAILFAST")
    # A multiLine file is read as a single partition, so its rows get consecutive IDs.
    return records.select((F.monotonically_increasing_id() + 1).alias("record_no"), "*")
