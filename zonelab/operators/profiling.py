"""Descriptive statistics of trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.functions.calendar import time_period_of, weekday_name
from zonelab.operators.joins import partition_salt_sql
from zonelab.operators.quantiles import Extent, exact_quantiles
from zonelab.runtime import create_literal_df, materialize_with_metrics

QUARTILES = (25, 50, 75)
ALL_PERIODS = "ALL"

# A sketch of this size has a rank error of about 0.0002, a fifth of the quartiles' error bound.
SKETCH_SIZE = 16_384

_SUMS = (
    "count(*) AS n",
    "sum(trip_distance) AS miles",
    "sum(fare_amount) AS fares",
    "sum(fare_amount * fare_amount) AS squared_fares",
)
_SUM_NAMES = ("n", "miles", "fares", "squared_fares")

_HISTOGRAM_SCHEMA = "bin_no bigint, bin_low double, bin_high double, trips bigint"
_PROFILE_SCHEMA = """
    column_name string, n bigint, mean_value double, std_value double,
    min_value double, p25 double, p50 double, p75 double, max_value double"""


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, range and exact quartiles per column, ignoring nulls."""
    values = df.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in columns)
    )
    summary = values.selectExpr(
        *(
            f"""struct(count(`{name}`) AS n, avg(`{name}`) AS mean_value,
                       stddev_samp(`{name}`) AS std_value,
                       min(`{name}`) AS min_value, max(`{name}`) AS max_value) AS `{name}`"""
            for name in columns
        )
    ).first()
    profile = {
        name: {"column_name": name, **summary[name].asDict()} for name in columns
    }

    extents = {
        name: Extent(stats["n"], stats["min_value"], stats["max_value"])
        for name, stats in profile.items()
        if stats["n"]
    }
    for name, quartiles in exact_quantiles(
        values, extents, [pct / 100 for pct in QUARTILES]
    ).items():
        profile[name] |= {f"p{pct}": value for pct, value in zip(QUARTILES, quartiles)}
    return create_literal_df(df.sparkSession, profile.values(), _PROFILE_SCHEMA)


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram, keeping empty bins. The last bin includes the maximum."""
    spark, value = df.sparkSession, F.col(column)
    values = df.where(value.isNotNull() & ~F.isnan(value))
    low, high = values.agg(F.min(value), F.max(value)).first()
    if low is None:
        return create_literal_df(spark, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(bin_no: Column) -> Column:
        return low + bin_no * (high - low) / bins

    bin_index = F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1))
    binned = values.select(bin_index.alias("bin_no"), F.lit(1).alias("trips"))
    empty_bins = spark.range(bins).select(
        F.col("id").alias("bin_no"), F.lit(0).alias("trips")
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy("bin_no")
        .agg(F.sum("trips").alias("trips"))
    )
    return counts.select(
        "bin_no",
        bin_edge(F.col("bin_no")).alias("bin_low"),
        bin_edge(F.col("bin_no") + 1).alias("bin_high"),
        "trips",
    )


def volume_overview(trips: DataFrame) -> DataFrame:
    """Count trips by period, hour, weekday and month, with distance and fare stats per period.

    Trips are pre-aggregated once by hour, weekday and month (about 2,000 rows), and all four
    breakdowns are rolled up from that result.
    """
    sums = trips.groupBy("pickup_hour", "pickup_dow", "pickup_month").agg(
        *map(F.expr, _SUMS)
    )
    buckets = {
        "period": time_period_of("pickup_hour"),
        "hour": "string(pickup_hour)",
        "weekday": weekday_name("pickup_dow"),
        "month": "string(pickup_month)",
    }
    totals = (
        sums.withColumns(
            {name: F.expr(f"nvl({sql}, 'unknown')") for name, sql in buckets.items()}
        )
        .unpivot(_SUM_NAMES, list(buckets), "breakdown", "bucket")
        .groupBy("breakdown", "bucket")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _SUM_NAMES))
    )
    metrics = {
        "avg_dist": "miles / n",
        "avg_fare": "fares / n",
        "fare_std": "sqrt(try_divide(greatest(squared_fares - fares * fares / n, 0D), n - 1))",
    }
    return totals.selectExpr(
        "breakdown",
        "bucket",
        "n AS trips",
        *(
            f"if(breakdown = 'period', round({sql}, 2), NULL) AS {c}"
            for c, sql in metrics.items()
        ),
    )


def period_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count, share, mean distance and mean fare per period and for ``'ALL'``."""
    sums, overall = materialize_with_metrics(
        trips.groupBy("time_period").agg(*map(F.expr, _SUMS)), trips="nvl(sum(n), 0)"
    )
    totals = sums.rollup("time_period").agg(
        F.expr("sum(n) AS trips"),
        F.expr(f"try_divide(sum(n), {overall['trips']}) AS share"),
        F.expr("sum(miles) / sum(n) AS avg_distance"),
        F.expr("sum(fares) / sum(n) AS avg_fare"),
    )
    return totals.fillna({"time_period": ALL_PERIODS})


def approx_quartiles(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's quartiles per period and for ``'ALL'`` with KLL sketches in one scan.

    Partial sketches are merged in two stages, so no reducer receives all the sketches of a period.
    """
    sketches = (
        f"kll_sketch_agg_double({name}, {SKETCH_SIZE}) AS {name}" for name in columns
    )
    merged = (
        f"kll_merge_agg_double({name}, {SKETCH_SIZE}) AS {name}" for name in columns
    )
    quartiles = ", ".join(
        f"struct({pct}L AS pct, n, kll_sketch_get_quantile_double(sketch, {pct / 100}D) estimate)"
        for pct in QUARTILES
    )
    return (
        trips.selectExpr("*", f"{partition_salt_sql()} AS bucket")
        .groupBy("time_period", "bucket")
        .agg(F.expr("count(*) AS n"), *map(F.expr, sketches))
        .withColumn(
            "time_period", F.expr(f"explode(array(time_period, '{ALL_PERIODS}'))")
        )
        .groupBy("time_period")
        .agg(F.expr("sum(n) AS n"), *map(F.expr, merged))
        .unpivot(["time_period", "n"], list(columns), "column_name", "sketch")
        .selectExpr("time_period", "column_name", f"inline(array({quartiles}))")
    )
