"""Clean and label the point-level trip feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.calendar import day_type, time_period_of


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds for a valid trip: city bounding box, fare and distance in miles."""

    latitude: tuple[float, float] = (40.5, 40.9)
    longitude: tuple[float, float] = (-74.3, -73.7)
    fare: tuple[float, float] = (2.5, 100.0)
    distance: tuple[float, float] = (0.1, 50.0)

    def tests(self) -> dict[str, str]:
        """Return the SQL predicates that validate a raw trip, in order, keyed by failure reason."""

        def build_range_check(**bounds: tuple[float, float]) -> str:
            conditions = (
                f"{c} >= {low}D AND {c} <= {high}D" for c, (low, high) in bounds.items()
            )
            return " AND ".join(conditions)

        lat, lon = self.latitude, self.longitude
        return {
            "pickup_outside": build_range_check(
                pickup_latitude=lat, pickup_longitude=lon
            ),
            "dropoff_outside": build_range_check(
                dropoff_latitude=lat, dropoff_longitude=lon
            ),
            "bad_fare": build_range_check(fare_amount=self.fare),
            "bad_distance": build_range_check(trip_distance=self.distance),
        }

    def passes(self) -> str:
        """Return a SQL predicate combining all checks. The ranges are pushed down to Parquet."""
        return f"({' AND '.join(self.tests().values())})"

    def outcome(self) -> str:
        """Return SQL for a raw trip's first failed check, or ``'kept'``. Null and NaN fail."""
        cases = (
            f"WHEN ({cond}) IS NOT TRUE THEN '{name}'"
            for name, cond in self.tests().items()
        )
        return f"CASE {' '.join(cases)} ELSE 'kept' END"


CITY_RULES = CleaningRules()


def filter_valid_trips(
    raw_df: DataFrame, rules: CleaningRules = CITY_RULES
) -> DataFrame:
    """Return the valid raw rows unchanged. Duplicates are kept, as they may be separate trips."""
    return raw_df.where(rules.passes())


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the pickup's wall-clock hour (0-23), weekday (1 is Sunday) and month (1-12)."""
    return trips.selectExpr(
        "*",
        "bigint(hour(pickup_datetime)) AS pickup_hour",
        "bigint(dayofweek(pickup_datetime)) AS pickup_dow",
        "bigint(month(pickup_datetime)) AS pickup_month",
    )


def clean_trips(
    raw_df: DataFrame, *extra_cols: str, rules: CleaningRules = CITY_RULES
) -> DataFrame:
    """Return valid trips with short coordinate names, calendar columns and any ``extra_cols``."""
    renamed_df = filter_valid_trips(raw_df, rules).selectExpr(
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_latitude AS pickup_lat",
        "pickup_longitude AS pickup_lon",
        "dropoff_latitude AS dropoff_lat",
        "dropoff_longitude AS dropoff_lon",
        "trip_distance",
        "fare_amount",
        "passenger_count",
        *extra_cols,
    )
    return with_calendar(renamed_df)


def with_period(cleaned_df: DataFrame) -> DataFrame:
    """Add ``time_period`` and ``day_type`` to cleaned trips."""
    return cleaned_df.selectExpr(
        "*",
        f"{time_period_of('pickup_hour')} AS time_period",
        f"{day_type('pickup_dow')} AS day_type",
    )


def label_trips(
    raw_df: DataFrame, *extra_cols: str, rules: CleaningRules = CITY_RULES
) -> DataFrame:
    """Clean and label raw trips in one step. Supports batch and streaming DataFrames."""
    return with_period(clean_trips(raw_df, *extra_cols, rules=rules))


def filter_has_pickup_time(trips: DataFrame) -> DataFrame:
    """Return the trips with a non-null pickup time."""
    return trips.where("pickup_datetime IS NOT NULL")


def pickup_points(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Project labeled trips to points for clustering: ``time_period``, ``lat`` and ``lon``."""
    return trips.selectExpr(
        "time_period", "pickup_lat AS lat", "pickup_lon AS lon", *extra_cols
    )


def rejected_trips(raw_df: DataFrame, rules: CleaningRules = CITY_RULES) -> DataFrame:
    """Return the invalid raw rows unchanged, with the rejection reason as ``outcome``."""
    return raw_df.where(f"{rules.passes()} IS NOT TRUE").withColumn(
        "outcome", F.expr(rules.outcome())
    )


def cleaning_outcomes(raw_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Compute the row count and share of each cleaning outcome per ``file_month``.

    The kept count is the total minus the rejected count, so only ``file_month`` is read from
    ``raw_df``.
    """
    base_counts = raw_df.selectExpr("file_month", "'kept' AS outcome", "1 AS trips")
    adjustments = rejected_df.selectExpr(
        "file_month", "stack(2, outcome, 1, 'kept', -1)"
    )
    return (
        base_counts.union(adjustments)
        .groupBy("file_month", "outcome")
        .agg(F.expr("sum(trips) AS trips"))
        .where("trips > 0")
        .selectExpr("*", "trips / sum(trips) OVER (PARTITION BY file_month) AS share")
    )
