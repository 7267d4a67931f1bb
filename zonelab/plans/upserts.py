"""Incremental jobs that upsert each delivery into its target table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.demand import DEMAND_KEYS, cell_demand
from zonelab.operators.feeds import ERA_TABLE_KEYS, ERA_TABLE_SCHEMA, count_by_zone
from zonelab.operators.trips import clean_trips
from zonelab.runtime import materialize, resolve_output_folder
from zonelab.sources.inputs import read_eras, read_input
from zonelab.sources.merge_table import MergeTable

BACKFILLED_ERA = "fhvhv_2019"

_DEMAND_SCHEMA = """
    lat_bucket double, lon_bucket double, pickup_hour bigint, pickup_dow bigint,
    pickup_month bigint, trip_count bigint, last_file_month string"""


def open_demand_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the incremental demand table. A merge rewrites only the affected month partitions."""
    return MergeTable(
        spark, f"{folder}/zone_demand_merged", _DEMAND_SCHEMA, "pickup_month"
    )


def open_era_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the incremental era table. A backfill rewrites only the affected era partitions."""
    schema = f"{ERA_TABLE_SCHEMA}, trips_before bigint"
    return MergeTable(spark, f"{folder}/era_zone_period_merged", schema, "era")


def merge_trip_deliveries(table: MergeTable, raw: DataFrame) -> list[str]:
    """Merge each unprocessed ``file_month`` into the table, oldest first, and return those months.

    New deliveries are aggregated in one scan, and Parquet predicate pushdown skips earlier ones.
    """
    pending = raw.where(~F.col("file_month").isin(table.deliveries))
    months = sorted(
        row.file_month for row in pending.select("file_month").distinct().collect()
    )
    if not months:
        return []

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(
                incoming.withColumnRenamed("file_month", "last_file_month")
            )
            .groupBy(*DEMAND_KEYS)
            .agg(
                F.sum("trip_count").alias("trip_count"),
                F.max("last_file_month").alias("last_file_month"),
            )
        )

    counts = materialize(cell_demand(clean_trips(pending, "file_month"), "file_month"))
    for month in months:
        table.merge(month, counts.where(F.col("file_month") == month), merge_counts)
    return months


def zone_demand_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new monthly deliveries, including late-arriving trips, into the demand table."""
    table = open_demand_table(spark, resolve_output_folder(spark, output_dir))
    merge_trip_deliveries(table, read_input(spark, data_dir, "raw_trips"))
    return table.read()


def era_backfill_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the era table with the later months of 2019, which were omitted due to schema drift.

    If the table does not exist yet, it is first built from the other feeds. ``trips_before`` is
    each row's count before the backfill.
    """
    table = open_era_table(spark, resolve_output_folder(spark, output_dir))
    zones = read_input(spark, data_dir, "taxi_zones")

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("trips", "trips_before"))
        return existing.unionByName(incoming).groupBy(*ERA_TABLE_KEYS).agg(*sums)

    if not table.deliveries:
        early_feed = {BACKFILLED_ERA: read_input(spark, data_dir, "fhvhv_2019_early")}
        initial = count_by_zone(read_eras(spark, data_dir) | early_feed, zones)
        table.merge(
            "first_build",
            initial.withColumn("trips_before", F.col("trips")),
            merge_counts,
        )

    backfill = count_by_zone(
        {BACKFILLED_ERA: read_input(spark, data_dir, "fhvhv_2019_later")}, zones
    )
    table.merge(
        "fhvhv_2019_later", backfill.withColumn("trips_before", F.lit(0)), merge_counts
    )
    return table.read()
