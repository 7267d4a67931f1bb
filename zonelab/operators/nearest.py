"""Nearest-neighbor join between points and the centers of a layout."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelab.functions.geo import Plane
from zonelab.functions.labels import quoted
from zonelab.functions.vectors import (
    haversine_to_km,
    scaled_squared_distance,
    haversine_gap,
    find_nearest_centers,
)
from zonelab.operators.joins import NARROW_ROW_BYTES, broadcast_row_limit, join_lookup
from zonelab.runtime import collect_at_most, materialize_with_metrics

CENTER_COLUMNS = ("cluster_id", "centroid_lat", "centroid_lon")

_SCALES = ("lat_scale", "lon_scale")
_NEAREST_SCHEMA = "struct<cluster_id: bigint, km: double>"


def with_plane_scales(centers: DataFrame, plane: Plane) -> DataFrame:
    """Add the plane's scale factors to every center, for a ``CenterIndex`` with ``flat=True``."""
    return centers.selectExpr(
        "*", *(f"{getattr(plane, name)!r}D AS {name}" for name in _SCALES)
    )


class CenterIndex:
    """Finds each point's nearest center in the layout identified by its ``keys`` columns.

    Uses great-circle distance by default. With ``flat``, uses Euclidean distance after scaling
    degrees by the centers' ``lat_scale`` and ``lon_scale`` columns. Ties are broken by the lowest
    ``cluster_id``.

    Centers within the broadcast limit are shipped in the UDF closure, so points are not shuffled.
    Larger sets are joined to the points as arrays. Both paths run the same search.
    """

    def __init__(self, centers: DataFrame, keys: Sequence[str], *, flat: bool = False):
        self._keys = list(keys)
        fields = ", ".join([*CENTER_COLUMNS, *(_SCALES if flat else ())])
        sites = centers.selectExpr(
            f"{layout_key_sql(keys, {})} AS _layout", f"struct({fields}) AS site"
        ).where("_layout IS NOT NULL")

        self._layouts = _collect_layouts_if_small(sites)
        if self._layouts is None:
            self._packed, self._size = materialize_with_metrics(
                sites.groupBy("_layout").agg(F.expr("collect_list(site) AS _sites")),
                bytes=f"nvl(sum(size(_sites)), 0) * {NARROW_ROW_BYTES}",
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
        """Add the nearest center's id, its distance in km, or both, under the given column names.

        Both are null for points with no layout or no coordinates. Extra keyword arguments set keys
        to constant values, e.g. to look up every point in the morning layout.
        """
        layouts = self._layouts

        def search_collected(
            layout_keys: pa.Array, lats: pa.Array, lons: pa.Array
        ) -> pa.Array:
            return _search(
                layout_keys, lats, lons, lambda i: layouts.get(layout_keys[i].as_py())
            )

        def search_joined(
            layout_keys: pa.Array, lats: pa.Array, lons: pa.Array, sites: pa.Array
        ) -> pa.Array:
            return _search(
                layout_keys, lats, lons, lambda i: _Layout.of(sites[i].as_py())
            )

        has_finite_coords = f"abs({lat} + {lon}) < double('inf')"
        key = F.expr(
            f"if({has_finite_coords}, {layout_key_sql(self._keys, layout)}, NULL)"
        )
        if layouts is None:
            keyed_points = points.withColumn("_layout", key)
            df = join_lookup(
                keyed_points, self._packed, ["_layout"], "left", self._size["bytes"]
            )
            nearest = F.arrow_udf(search_joined, _NEAREST_SCHEMA)(
                "_layout", lat, lon, "_sites"
            )
        else:
            df, nearest = points, F.arrow_udf(search_collected, _NEAREST_SCHEMA)(
                key, lat, lon
            )
        aliases = {"cluster_id": cluster_id, "km": distance}
        return df.select(
            *points.columns, *(nearest[f].alias(n) for f, n in aliases.items() if n)
        )


def layout_key_sql(keys: Sequence[str], overrides: Mapping[str, str]) -> str:
    """Return SQL concatenating the keys or their literal ``overrides``; null if any key is null."""
    parts = (
        quoted(overrides[key]) if key in overrides else f"string({key})" for key in keys
    )
    return " || char(31) || ".join(parts)


class _Layout(NamedTuple):
    """Centers sorted by id, with scale factors if the layout is planar."""

    ids: np.ndarray
    positions: np.ndarray
    scales: list[float]

    @classmethod
    def of(cls, sites: Sequence[Mapping] | None) -> Self | None:
        if not sites:
            return None
        ids, *coords = zip(
            *sorted([site[name] for name in CENTER_COLUMNS] for site in sites)
        )
        scales = [sites[0][name] for name in _SCALES if name in sites[0]]
        return cls(np.array(ids), np.array(coords, np.float64), scales)


def _collect_layouts_if_small(sites: DataFrame) -> dict[str, _Layout] | None:
    """Collect all layouts by key, or return ``None`` if they exceed the broadcast limit."""
    rows = collect_at_most(sites, broadcast_row_limit(sites))
    if rows is None:
        return None
    sites_by_key = defaultdict(list)
    for key, site in rows:
        sites_by_key[key].append(site.asDict())
    return {key: _Layout.of(layout_sites) for key, layout_sites in sites_by_key.items()}


def _search(
    keys: pa.Array,
    lats: pa.Array,
    lons: pa.Array,
    get_layout: Callable[[int], _Layout | None],
) -> pa.Array:
    """Search a batch one layout at a time. ``get_layout`` maps a row index to its layout."""
    positions = np.array([np.asarray(lats), np.asarray(lons)], np.float64)
    ids = np.zeros(len(keys), np.int64)
    km = np.full(len(keys), np.nan)
    encoded = keys.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    for code in range(len(encoded.dictionary)):
        rows = np.flatnonzero(codes == code)
        if (layout := get_layout(rows[0])) is not None:
            points = positions.take(rows, axis=1)
            metric = (
                scaled_squared_distance(*layout.scales)
                if layout.scales
                else haversine_gap
            )
            nearest, _ = find_nearest_centers(points, layout.positions, metric)
            ids[rows] = layout.ids[nearest]
            km[rows] = haversine_to_km(
                haversine_gap(points, layout.positions.take(nearest, axis=1))
            )
    return pa.StructArray.from_arrays(
        [ids, km], ["cluster_id", "km"], mask=pa.array(np.isnan(km))
    )
