"""Nearest-center search without Python UDFs, using a lookup table of candidates per grid cell.

On the unit sphere, the bisector of two centers is a plane. A center is pruned from a cell if the
whole cell lies beyond its bisector with the center nearest to the cell's midpoint. Most cells
therefore have one or two candidates regardless of the layout's size, and the search reduces to an
equi-join followed by a few distance calculations.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import EARTH_RADIUS_KM
from zonelab.operators.joins import join_lookup
from zonelab.operators.nearest import layout_key_sql
from zonelab.operators.trips import CITY_RULES, CleaningRules
from zonelab.runtime import materialize_with_metrics, repartition_across_cores

# Number of splits per axis at each level, starting from the bounding box. Each cell only needs to
# check the candidates of its parent cell.
GRID_SUBDIVISIONS = (8, 8)

# Number of candidates compared in generated code. The rest go through a higher-order function.
UNROLLED = 3

# Allows for floating-point error in the dot products of unit vectors.
TOLERANCE = 1e-14

# Conservative size estimates for a lookup table row and for each of its candidates.
ROW_BYTES, SITE_BYTES = 256, 96

# Sentinel cell id for points outside the bounding box, where every center is a candidate.
OUTSIDE = -1


class GridIndex:
    """Finds each point's nearest center by great-circle distance, matching ``CenterIndex``.

    Building the lookup table takes a few thousand distance calculations per center, so it pays off
    when there are far more points than that. Ties are broken by the lowest ``cluster_id``. ``box``
    affects only performance.
    """

    def __init__(
        self, centers: DataFrame, keys: Sequence[str], box: CleaningRules = CITY_RULES
    ):
        self._keys = keys
        self._box = (box.latitude, box.longitude)
        self._side = 1
        site = f"""struct(cluster_id AS id, centroid_lat AS lat, centroid_lon AS lon,
                          {_unit_vector_sql("centroid_lat", "centroid_lon")})"""
        keyed = centers.selectExpr(
            f"{layout_key_sql(keys, {})} AS _layout", f"{site} AS site"
        )
        layouts = (
            repartition_across_cores(keyed.where("_layout IS NOT NULL"), "_layout")
            .groupBy("_layout")
            .agg(F.collect_list("site").alias("_sites"))
        )
        cells = layouts.selectExpr("*", "0 AS north", "0 AS east")
        for splits in GRID_SUBDIVISIONS:
            self._side *= splits
            cells = self._candidates(cells, splits)
        indexed = cells.selectExpr(
            "_layout", "_sites", f"north * {self._side} + east AS _cell"
        )
        self._table, self._size = materialize_with_metrics(
            indexed.union(layouts.selectExpr("*", f"{OUTSIDE} AS _cell")),
            bytes=f"nvl(sum({ROW_BYTES} + length(_layout) + {SITE_BYTES}L * size(_sites)), 0)",
        )

    def attach(
        self,
        points: DataFrame,
        lat: str = "lat",
        lon: str = "lon",
        *,
        cluster_id: str | None = None,
        distance: str | None = None,
        **layout: str,
    ) -> DataFrame:
        """Add the nearest center's id, its distance in km, or both. See ``CenterIndex.attach``."""
        axes = list(zip((lat, lon), self._box))
        side = self._side
        in_bounds = " AND ".join(
            f"{v} >= {low}D AND {v} <= {high}D" for v, (low, high) in axes
        )
        y, x = (
            f"least(int(({v} - {low}D) * {side / (high - low)}D), {side - 1})"
            for v, (low, high) in axes
        )
        cell = f"""CASE WHEN {in_bounds} THEN {y} * {side} + {x}
                        WHEN abs({lat} + {lon}) < double('inf') THEN {OUTSIDE} END AS _cell"""
        keyed = points.selectExpr(
            "*", f"{layout_key_sql(self._keys, layout)} AS _layout", cell
        )
        joined = join_lookup(
            keyed, self._table, ["_layout", "_cell"], "left", self._size["bytes"]
        )

        def haversine(site: str) -> str:
            """Build haversine SQL from coordinate deltas, so midpoints of centers tie exactly."""
            dlat = f"{lat} - {site}.lat"
            dlon = f"{lon} - {site}.lon"
            return f"""pow(sin(radians({dlat}) / 2), 2) + pow(sin(radians({dlon}) / 2), 2)
                       * cos(radians({lat})) * cos(radians({site}.lat))"""

        half_angle = f"asin(sqrt(least({_min_over_sites_sql(haversine)}, 1D)))"
        sql_by_column = {
            cluster_id: _min_over_sites_sql(
                lambda site: f"({haversine(site)} AS gap, {site}.id AS id)"
            )
            + ".id",
            distance: f"if(_sites IS NULL, NULL, 2 * {EARTH_RADIUS_KM}D * {half_angle})",
        }
        output_exprs = (
            f"{sql} AS {name}" for name, sql in sql_by_column.items() if name
        )
        return joined.selectExpr("* EXCEPT (_layout, _cell, _sites)", *output_exprs)

    def _candidates(self, cells: DataFrame, splits: int) -> DataFrame:
        """Subdivide each cell and keep only the centers that can be nearest in each subcell."""
        (south, height), (west, width) = (
            (a, (b - a) / self._side) for a, b in self._box
        )
        midpoint = (
            f"{south}D + (north + 0.5D) * {height}D",
            f"{west}D + (east + 0.5D) * {width}D",
        )
        # The cell's half-diagonal at the equator bounds any point's distance from the midpoint.
        radius = math.radians(math.hypot(height, width) / 2)
        dot_product = "site.x * x + site.y * y + site.z * z"
        chord_sq = " + ".join(
            f"pow(site.{axis} - best.site.{axis}, 2)" for axis in "xyz"
        )
        is_candidate = f"best.closeness - ({dot_product}) <= {radius}D * sqrt({chord_sq}) + {TOLERANCE}D"
        nearest = (
            f"array_max(transform(_sites, site -> ({dot_product} AS closeness, site)))"
        )
        for axis in ("north", "east"):
            subcells = (
                f"explode(sequence({axis} * {splits}, ({axis} + 1) * {splits} - 1))"
            )
            cells = cells.withColumn(axis, F.expr(subcells))
        return (
            cells.selectExpr(
                "*", f"inline(array(struct({_unit_vector_sql(*midpoint)})))"
            )
            .selectExpr("*", f"{nearest} AS best")
            .withColumn("_sites", F.expr(f"filter(_sites, site -> {is_candidate})"))
            .select("_layout", "_sites", "north", "east")
        )


def _unit_vector_sql(lat: str, lon: str) -> str:
    """Return SQL for the ``x``, ``y`` and ``z`` fields of a position's unit vector."""
    lat, lon = f"radians({lat})", f"radians({lon})"
    return (
        f"cos({lat}) * cos({lon}) AS x, cos({lat}) * sin({lon}) AS y, sin({lat}) AS z"
    )


def _min_over_sites_sql(metric: Callable[[str], str]) -> str:
    """Return SQL for the minimum of ``metric`` over a row's ``_sites``."""
    head = (
        f"if(size(_sites) > {n}, {metric(f'_sites[{n}]')}, NULL)"
        for n in range(UNROLLED)
    )
    tail = f"transform(slice(_sites, {UNROLLED + 1}, size(_sites)), site -> {metric('site')})"
    return f"least({', '.join(head)}, if(size(_sites) > {UNROLLED}, array_min({tail}), NULL))"
