"""Per-group standardization of positions, so that both axes have equal weight in clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonelab.functions.geo import Plane
from zonelab.operators.clustering.points import Group, collect_model
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import create_literal_df


@dataclass(frozen=True)
class Scaling:
    """Per-group planes that scale points to zero mean and unit standard deviation.

    ``table`` has one row per group: its keys, its size ``n``, its plane's fields, and the extent of
    its points as ``lat_span`` and ``lon_span``. An axis with zero variance has scale 0.
    """

    keys: Sequence[str]
    table: DataFrame
    planes: dict[Group, Plane]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join ``table`` onto ``rows``, dropping rows whose group has no points."""
        lookup_bytes = len(self.planes) * NARROW_ROW_BYTES
        return join_lookup(rows, self.table, self.keys, lookup_bytes=lookup_bytes)

    def standardize(self, points: DataFrame) -> DataFrame:
        """Add ``z_lat`` and ``z_lon`` to the points."""
        y, x = Plane(*map(F.col, Plane._fields)).project(F.col("lat"), F.col("lon"))
        return self.attach(points).select(
            *points.columns, y.alias("z_lat"), x.alias("z_lon")
        )


def measure_scaling(points: DataFrame, keys: Sequence[str]) -> Scaling:
    """Compute each group's mean and sample standard deviation in one pass."""
    # Detect constant axes by range: merging partial aggregates can leave stddev just above zero.
    agg_exprs = (
        F.expr(sql)
        for axis in ("lat", "lon")
        for sql in (
            f"avg({axis}) AS origin_{axis}",
            f"if(max({axis}) > min({axis}), 1 / stddev_samp({axis}), 0D) AS {axis}_scale",
            f"max({axis}) - min({axis}) AS {axis}_span",
        )
    )
    stats_df = points.groupBy(*keys).agg(F.count("*").alias("n"), *agg_exprs)
    rows = collect_model(stats_df)
    table = create_literal_df(
        points.sparkSession, map(Row.asDict, rows), stats_df.schema
    )
    planes = {
        row[: len(keys)]: Plane(*(row[field] for field in Plane._fields))
        for row in rows
    }
    return Scaling(tuple(keys), table, planes)
