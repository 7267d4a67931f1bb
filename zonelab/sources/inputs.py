"""Batch and streaming readers for the input tables in a data folder.

Each table is stored at ``<data folder>/<name>.parquet``, as a Parquet file or a folder of them.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.sources.conversions import conform_to_schema
from zonelab.sources.schemas import INPUT_SCHEMAS, RIDE_HAIL_SCHEMA
from zonelab.sources.tables import read_table
from zonelab.vocabulary import CITY_SCOPE, POINT_ERA

TableReader = Callable[[SparkSession, str, str], DataFrame]


class DataDirWithOutputs(str):
    """A data folder path that makes jobs reuse upstream outputs published under ``output_dir``.

    When given this instead of a plain path, a job reads the labeled trips, the demand table, the
    trips between cells, the era table or a saved model from there rather than recomputing it from
    the feeds. A missing output is an error. With a plain path, published outputs are never reused.
    """

    output_dir: str

    def __new__(cls, data_dir: str, output_dir: str) -> Self:
        instance = super().__new__(cls, data_dir)
        instance.output_dir = output_dir.rstrip("/")
        return instance

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a published table from ``output_dir``."""
        return read_table(spark, f"{self.output_dir}/{name}")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default, a stream silently skips files over a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream rejects the literal path of a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_eras(
    spark: SparkSession, data_dir: str, reader: TableReader = read_input
) -> dict[str, DataFrame]:
    """Return the trips keyed by era, each with its source feed's columns."""
    early_trips = conform_to_schema(
        reader(spark, data_dir, "fhvhv_2019_early"), RIDE_HAIL_SCHEMA
    )
    return {
        POINT_ERA: reader(spark, data_dir, "raw_trips"),
        "green_2015": reader(spark, data_dir, "green_2015"),
        "yellow_2024": reader(spark, data_dir, "yellow_2024"),
        "fhvhv_2019": early_trips.unionByName(
            reader(spark, data_dir, "fhvhv_2019_later")
        ),
        "fhvhv_2024": reader(spark, data_dir, "fhvhv_2024"),
    }


def read_era_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the proposed dispatch centers for every ``study_scope``, ``era`` and ``period``."""
    centers = read_input(spark, data_dir, "dispatch_centers")
    return centers.withColumnRenamed("time_period", "period")


def read_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city-wide dispatch centers proposed for the point-level feed, by ``time_period``."""
    return (
        read_input(spark, data_dir, "dispatch_centers")
        .where((F.col("study_scope") == CITY_SCOPE) & (F.col("era") == POINT_ERA))
        .drop("study_scope", "era")
    )
