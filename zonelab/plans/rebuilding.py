"""Rebuild the published tables after new trips arrive, without disrupting concurrent readers."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from zonelab.operators.changes import trip_changes
from zonelab.operators.demand import cell_demand, route_volumes
from zonelab.operators.feeds import count_by_zone
from zonelab.operators.trips import clean_trips
from zonelab.plans.grid import MIN_ROUTE_TRIPS
from zonelab.runtime import create_literal_df, resolve_output_folder, run_concurrently
from zonelab.sources.documents import write_report
from zonelab.sources.inputs import TableReader, read_eras, read_input
from zonelab.sources.tables import attach_table, read_table, save_table
from zonelab.sources.versions import VersionedOutput

log = logging.getLogger(__name__)

REPORT_FILE = "rebuild_report.json"

# Trip count column of each table, or None if the table has one row per trip.
COUNT_COLUMNS = {
    "cleaned_trips": None,
    "zone_demand": "trip_count",
    "od_matrix": "trip_volume",
    "era_zone_period": "trips",
}

_REPORT_SCHEMA = (
    "tbl string, status string, table_rows bigint, trips bigint, error string"
)

TableBuilders = Mapping[str, Callable[[], DataFrame]]


def get_table_builders(
    spark: SparkSession, data_dir: str, reader: TableReader = read_input
) -> TableBuilders:
    """Return a builder per table. Each reads only the source feeds, so failures are isolated."""

    def build_cleaned_trips() -> DataFrame:
        return clean_trips(reader(spark, data_dir, "raw_trips"))

    def build_zone_counts() -> DataFrame:
        return count_by_zone(
            read_eras(spark, data_dir, reader), reader(spark, data_dir, "taxi_zones")
        )

    return {
        "cleaned_trips": build_cleaned_trips,
        "zone_demand": lambda: cell_demand(build_cleaned_trips()),
        "od_matrix": lambda: route_volumes(
            build_cleaned_trips(), min_trips=MIN_ROUTE_TRIPS
        ),
        "era_zone_period": build_zone_counts,
    }


def rebuild_tables(
    spark: SparkSession, builders: TableBuilders, folder: str
) -> DataFrame:
    """Rebuild tables concurrently, replacing each atomically, then write and return a report.

    A table's ``status`` is 'published', or 'failed' with the ``error``; a failure does not affect
    other tables. ``table_rows`` and ``trips`` are read back from the published table, so they
    describe the previous version after a failure, and are null if it has never been published.
    """

    def rebuild_table(name: str) -> dict:
        report = {"tbl": name, "status": "published"}
        try:
            save_table(builders[name](), folder, name)
        except (PySparkException, Py4JJavaError, OSError) as exc:
            report |= {"status": "failed", "error": _first_line(exc)}
            log.error("%s stays as it was: %s", name, report["error"])
        if (table := attach_table(spark, folder, name)) is not None:
            trips_expr = f"nvl(sum({COUNT_COLUMNS[name] or 1}), 0) AS trips"
            report |= (
                table.selectExpr("count(*) AS table_rows", trips_expr).first().asDict()
            )
        return report

    reports = run_concurrently(
        spark, *(partial(rebuild_table, name) for name in builders)
    )
    report_df = create_literal_df(spark, reports, _REPORT_SCHEMA)
    write_report(report_df, folder, REPORT_FILE)
    return report_df


def republish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four published tables from the feeds; each stays readable until it is replaced.

    If a table fails, the others are still replaced, and the job then raises an error naming the
    failed table. The job can be rerun without cleanup.
    """
    report_df = rebuild_tables(
        spark,
        get_table_builders(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
    if failures := [
        f"{row.tbl}: {row.error}" for row in report_df.collect() if row.error
    ]:
        raise RuntimeError("\n".join(["These tables keep their old rows.", *failures]))
    return report_df


def table_changes(
    spark: SparkSession,
    published_dir: str,
    table: str = "zone_demand",
    since: int | None = None,
) -> DataFrame:
    """Report what was added, removed or restated between two versions of a published table.

    This identifies previously reported months whose counts were changed by late-arriving trips.
    The current version is compared with version ``since``, which defaults to the previous version.
    Version 0 is the empty table.
    """
    if table not in COUNT_COLUMNS:
        raise ValueError(
            f"The tables are {', '.join(COUNT_COLUMNS)}; there is no {table!r}"
        )
    path = f"{published_dir}/{table}"
    if (current_version := VersionedOutput(spark, path).current()) is None:
        raise FileNotFoundError(f"{path} has never been published")
    after = read_table(spark, path, current_version.number)
    since = current_version.number - 1 if since is None else since
    before = read_table(spark, path, since) if since else after.limit(0)
    return trip_changes(before, after, COUNT_COLUMNS[table])


def _first_line(exc: Exception) -> str:
    is_java_error = isinstance(exc, Py4JJavaError)
    message = (
        exc.java_exception.toString()
        if is_java_error
        else f"{type(exc).__name__}: {exc}"
    )
    return message.splitlines()[0]
