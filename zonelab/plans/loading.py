"""Jobs that audit the monthly deliveries of the zone-level feeds, and load them into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.feeds import ZONE_FEEDS, delivery_counts
from zonelab.operators.type_audit import (
    audit_report,
    count_outcomes,
    unconvertible_rows,
)
from zonelab.runtime import resolve_output_folder, run_concurrently
from zonelab.sources.deliveries import load_deliveries, read_rejected_values
from zonelab.sources.inputs import read_input
from zonelab.sources.schemas import FEED_SCHEMAS, INPUT_SCHEMAS
from zonelab.sources.tables import save_folder

QUARANTINE_FOLDER = "type_quarantine"

# The feed with string zone ids, and the target table that stores them as integers.
TEXT_ID_FEED = "green_2015"
TYPED_TABLE = "green_2015_typed"

# Maps each input table with unreliable types to its feed and its expected integer columns.
_DRIFTED_COLUMNS_SCHEMA = "airport_fee bigint, wav_match_flag bigint"
AUDITED_TABLES = {
    "fhvhv_2019_early": ("fhvhv_2019", _DRIFTED_COLUMNS_SCHEMA),
    "fhvhv_2019_later": ("fhvhv_2019", _DRIFTED_COLUMNS_SCHEMA),
    "green_2015": (
        "green_2015",
        "pickup_location_id bigint, dropoff_location_id bigint",
    ),
}


def load_feed(
    spark: SparkSession, deliveries_dir: str, folder: str, feed: str
) -> DataFrame:
    """Overwrite a feed's table with all readable files under ``<deliveries_dir>/<feed>``.

    Each file must contain the pickup time and location columns; other columns are optional.
    """
    source = f"{deliveries_dir}/{feed}"
    schema = FEED_SCHEMAS[feed]
    required_columns = (ZONE_FEEDS[feed].time, "pulocationid")
    table, _ = load_deliveries(spark, source, schema, folder, feed, required_columns)
    return table


def load_feed_tables(
    spark: SparkSession, deliveries_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Load all delivered feeds concurrently and return their tables keyed by feed name."""
    tasks = (
        partial(load_feed, spark, deliveries_dir, folder, feed) for feed in FEED_SCHEMAS
    )
    return dict(zip(FEED_SCHEMAS, run_concurrently(spark, *tasks)))


def load_feeds(
    spark: SparkSession, deliveries_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered feeds into named tables and return row counts per monthly delivery."""
    tables = load_feed_tables(
        spark, deliveries_dir, resolve_output_folder(spark, output_dir)
    )
    return delivery_counts(tables)


def rejected_zone_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed with string zone ids, cast them to integers, and count each rejected value.

    Rejected values become null in ``green_2015_typed``. The source file and row of each one are
    recorded in ``green_2015_typed_rejected_values``.
    """
    folder = resolve_output_folder(spark, output_dir)
    source = f"{data_dir}/{TEXT_ID_FEED}.parquet"
    schema = INPUT_SCHEMAS[TEXT_ID_FEED].replace(
        "location_id string", "location_id bigint"
    )
    load_deliveries(spark, source, schema, folder, TYPED_TABLE)
    rejected = read_rejected_values(spark, folder, TYPED_TABLE)
    return rejected.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def delivery_type_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values in each monthly delivery that cannot be cast losslessly to integers.

    Each table is read with its source types. Rows containing such values are quarantined,
    unmodified, in ``type_quarantine/<table>``.
    """
    quarantine_dir = f"{resolve_output_folder(spark, output_dir)}/{QUARANTINE_FOLDER}"

    def audit_table(table: str) -> DataFrame:
        df, (feed, schema) = read_input(spark, data_dir, table), AUDITED_TABLES[table]
        save_folder(unconvertible_rows(df, schema), f"{quarantine_dir}/{table}")
        return count_outcomes(df, schema, ["file_month"]).withColumn(
            "feed", F.lit(feed)
        )

    counts = run_concurrently(
        spark, *(partial(audit_table, table) for table in AUDITED_TABLES)
    )
    return audit_report(reduce(DataFrame.unionByName, counts), ["feed", "file_month"])
