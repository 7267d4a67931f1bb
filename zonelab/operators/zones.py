"""The zone dimension and the point-in-polygon spatial join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.polygons import area_centroid, contains_point, polygon_edges
from zonelab.operators.joins import join_lookup
from zonelab.runtime import materialize_with_metrics, repartition_across_cores

ZONE_COLUMNS = ("zone_id", "zone_name", "borough", "lat", "lon")

# Estimated index size per edge, and fixed overhead per strip excluding its carried columns.
_EDGE_BYTES = 56
_STRIP_BYTES = 192


def zone_shapes(zones: DataFrame) -> DataFrame:
    """Return the zones with a non-empty geometry, casting ``zone_id`` to bigint."""
    non_empty_df = zones.where("size(flatten(zone_geom)) > 0")
    return non_empty_df.withColumn("zone_id", F.expr("try_cast(zone_id AS bigint)"))


def with_centers(zones: DataFrame) -> DataFrame:
    """Return the zones with a geometry, adding its ``area`` and centroid ``lat`` and ``lon``."""
    return zone_shapes(zones).selectExpr(
        "*", f"inline(array({area_centroid('zone_geom')}))"
    )


def shape_centroids(zones: DataFrame) -> DataFrame:
    """Return the zone ID, name, borough and centroid of each geometry. IDs may repeat."""
    return with_centers(zones).selectExpr(*ZONE_COLUMNS)


def shapes_per_id(zones: DataFrame) -> DataFrame:
    """Count the geometries per zone ID as ``shapes``, omitting IDs that have none."""
    return zone_shapes(zones).groupBy("zone_id").agg(F.expr("count(*) AS shapes"))


def merged_centroids(zones: DataFrame) -> DataFrame:
    """Return the geometry count (``shapes``) and area-weighted centroid for each zone ID."""
    by_id = with_centers(zones).groupBy("zone_id")
    return by_id.agg(
        F.expr("count(*) AS shapes"),
        F.expr("try_divide(sum(area * lat), sum(area)) AS lat"),
        F.expr("try_divide(sum(area * lon), sum(area)) AS lon"),
    )


class ZoneIndex:
    """Spatial index that joins points to the geometries that strictly contain them.

    Candidates are found by an equi-join on grid cells. The map is split into horizontal bands about
    as tall as an average edge. The part of a polygon within one band is a *strip*. It has only a
    few edges regardless of the polygon's vertex count, and they are sufficient for the
    point-in-polygon test in that band. Most points skip the test because they fall in the strip's
    *core*, an interior longitude range that no edge overlaps. Bands are split into columns about as
    wide as an average polygon, so each point has only a few candidate strips.

    Points are not shuffled as long as the index is small enough to broadcast.
    """

    def __init__(
        self,
        zones: DataFrame,
        carry: Sequence[str] = ("zone_id",),
        *,
        distinct: bool = False,
    ):
        """Index a zone table's geometries. ``carry`` lists the columns to add to matched points.

        With ``distinct``, geometries with the same values in those columns match a point only once.
        """
        polygons, metrics = _measured_pieces(zone_shapes(zones), carry)
        self._band_height = metrics["band_height"] or 1.0
        self._column_width = metrics["column_width"] or 1.0
        self._bytes = metrics["index_bytes"] or 0
        strips = self._with_cores(self._cut_into_strips(polygons))
        grid_columns = f"sequence({self._column('_west')}, {self._column('_east')})"
        cells = strips.selectExpr("*", f"explode({grid_columns}) AS _column")
        self._cells = self._one_row_per_zone(cells) if distinct else cells

    def join(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Return one row per point and containing geometry, with its ``carry`` columns."""
        # The edge test does not support codegen. The generator keeps it out of the join condition,
        # so the join can still use codegen.
        return (
            self._join_strips(points, lat, lon, "inner")
            .selectExpr(
                "*", f"stack(1, if({_in_core(lon)}, NULL, _borders)) AS _undecided"
            )
            .where(f"_undecided IS NULL OR {_inside_any_sql('_undecided', lat, lon)}")
            .selectExpr(*points.columns, "_zone.*")
        )

    def left_join(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Like ``join``, but keep unmatched points with null zone columns."""
        is_inside = f"{_in_core(lon)} OR {_inside_any_sql('_borders', lat, lon)}"
        joined_df = self._join_strips(points, lat, lon, "left", is_inside)
        return joined_df.selectExpr(*points.columns, "_zone.*")

    def _join_strips(
        self, points: DataFrame, lat: str, lon: str, how: str, predicate: str = "true"
    ) -> DataFrame:
        cell_exprs = (f"{self._band(lat)} AS _band", f"{self._column(lon)} AS _column")
        condition = f"{lon} > _west AND {lon} < _east AND ({predicate})"
        keyed_df = points.selectExpr("*", *cell_exprs)
        return join_lookup(
            keyed_df, self._cells, ["_band", "_column"], how, self._bytes, condition
        )

    def _band(self, lat: str) -> str:
        return f"try_cast(floor({lat} / {self._band_height!r}D) AS int)"

    def _column(self, lon: str) -> str:
        return f"try_cast(floor({lon} / {self._column_width!r}D) AS int)"

    def _cut_into_strips(self, polygons: DataFrame) -> DataFrame:
        bands = f"sequence({self._band('edge.y1')}, {self._band('edge.y2')})"
        edges = polygons.selectExpr("zone", "piece_no", "explode(edges) AS edge")
        band_edges = repartition_across_cores(
            edges.selectExpr("*", f"explode({bands}) AS _band"), "_band"
        )
        return band_edges.groupBy("_band", "piece_no", "zone").agg(
            F.expr("min(least(edge.x1, edge.x2)) AS west"),
            F.expr("max(greatest(edge.x1, edge.x2)) AS east"),
            F.expr("collect_list(edge) AS edges"),
        )

    def _with_cores(self, strips: DataFrame) -> DataFrame:
        """Add each strip's core: the range from its midpoint to the nearest edge on either side.

        If the midpoint is inside the polygon, so is that whole range. Otherwise the core is null.
        """
        lat = f"((_band + 0.5D) * {self._band_height!r}D)"
        lon = "((west + east) / 2)"
        core = f"""struct(
            array_max(transform(edges,
                e -> if(least(e.x1, e.x2) <= {lon}, greatest(e.x1, e.x2), west))) AS west,
            array_min(transform(edges,
                e -> if(greatest(e.x1, e.x2) >= {lon}, least(e.x1, e.x2), east))) AS east)"""
        return strips.selectExpr(
            "_band",
            "zone AS _zone",
            "west AS _west",
            "east AS _east",
            f"if({contains_point('edges', lat, lon)}, {core}, NULL) AS _core",
            "array(edges) AS _borders",
        )

    @staticmethod
    def _one_row_per_zone(cells: DataFrame) -> DataFrame:
        return cells.groupBy("_band", "_column", "_zone").agg(
            F.expr("min(_west) AS _west"),
            F.expr("max(_east) AS _east"),
            F.expr("max_by(_core, _core.east - _core.west) AS _core"),
            F.expr("flatten(collect_list(_borders)) AS _borders"),
        )


def _in_core(lon: str) -> str:
    return f"({lon} > _core.west AND {lon} < _core.east)"


def _inside_any_sql(borders: str, lat: str, lon: str) -> str:
    return f"exists({borders}, edges -> {contains_point('edges', lat, lon)})"


def _measured_pieces(
    geometries: DataFrame, carry: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return one row per polygon with a unique ID, plus the cell size and an index size bound."""
    polygons = (
        geometries.selectExpr(
            f"struct({', '.join(carry)}) AS zone", "explode(zone_geom) AS piece"
        )
        .selectExpr("zone", f"{polygon_edges('piece')} AS edges")
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS piece_no",
            "aggregate(edges, 0D, (total, e) -> total + abs(e.y2 - e.y1)) AS rise",
            "array_max(edges.x1) - array_min(edges.x1) AS width",
            f"{_STRIP_BYTES}D + octet_length(to_json(zone)) AS strip_bytes",
        )
    )
    band_height = "try_divide(sum(rise), sum(size(edges)))"
    col_width = "avg(width)"

    # An edge spans at most its rise / band_height + 2 strips. A polygon's boundary traverses its
    # height twice, so it has at most rise / 2 / band_height + 2 strips, each of which spans at most
    # width / col_width + 2 cells.
    def weighted_bytes_sql(weight: str) -> str:
        rise_term = f"sum(rise * ({_EDGE_BYTES} + strip_bytes / 2) * {weight})"
        count_term = f"sum((size(edges) * {_EDGE_BYTES}D + strip_bytes) * {weight})"
        return f"(try_divide({rise_term}, {band_height}) + 2 * {count_term})"

    size = f"try_divide({weighted_bytes_sql('width')}, {col_width}) + {weighted_bytes_sql('2')}"
    return materialize_with_metrics(
        polygons, band_height=band_height, column_width=col_width, index_bytes=size
    )
