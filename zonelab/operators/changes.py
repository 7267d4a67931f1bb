"""Change detection between two versions of a table of trips or trip counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trip_changes(
    before: DataFrame, after: DataFrame, count_column: str | None
) -> DataFrame:
    """Return keys whose trip counts differ, with ``trips_before``, ``trips_after`` and ``change``.

    Each row counts as ``count_column`` trips, or as one trip if no column is given. The key is all
    other columns common to both versions. Key matching is null-safe, NaN equals NaN, and counts for
    duplicate keys are summed. Each key is labeled 'added', 'removed' or 'restated', and its count
    is null in a version where it is missing.

    Uses a union and aggregation instead of a join, so each task shuffles a key only once.
    """
    keys = [
        name
        for name in after.columns
        if name in before.columns and name != count_column
    ]
    trip_count = (F.zeroifnull(count_column) if count_column else F.lit(1)).cast(
        "bigint"
    )
    unioned = before.select(*keys, trip_count.alias("trips_before")).unionByName(
        after.select(*keys, trip_count.alias("trips_after")), allowMissingColumns=True
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("trips_before", "trips_after"))
    change_type = (
        F.when(F.isnull("trips_before"), "added")
        .when(F.isnull("trips_after"), "removed")
        .otherwise("restated")
    )
    diff = (
        unioned.groupBy(*keys)
        .agg(*sum_exprs)
        .where("trips_before IS DISTINCT FROM trips_after")
    )
    return diff.withColumn("change", change_type)
