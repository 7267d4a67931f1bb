"""Great-circle distance, grid snapping and local planar projections for coordinates in degrees."""

import math
from typing import NamedTuple

EARTH_RADIUS_KM = 6371.0


class Plane(NamedTuple):
    """A local planar projection: offsets in degrees from an origin, scaled per axis.

    The methods use only arithmetic operators, so they accept columns, arrays and scalars.
    """

    origin_lat: float
    origin_lon: float
    lat_scale: float
    lon_scale: float

    def project(self, lat, lon):
        """Project ``(lat, lon)`` to planar ``(y, x)``."""
        return (lat - self.origin_lat) * self.lat_scale, (
            lon - self.origin_lon
        ) * self.lon_scale

    def unproject(self, y, x):
        """Convert planar ``(y, x)`` back to ``(lat, lon)``."""
        return (
            y / self.lat_scale + self.origin_lat,
            x / self.lon_scale + self.origin_lon,
        )


def kilometer_plane(origin_lat: float, origin_lon: float) -> Plane:
    """Return a projection in which one unit is a kilometer near the given origin."""
    # Kilometers per degree of latitude, and per degree of longitude at the equator.
    lat_km, lon_km = 110.57, 111.32
    return Plane(
        origin_lat, origin_lon, lat_km, lon_km * math.cos(math.radians(origin_lat))
    )


# Projection around the city center, used to cluster zone-level demand.
CITY_PLANE = kilometer_plane(40.75, -73.95)


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance in kilometers, or null if any coordinate is null."""
    half_chord = f"""sqrt(
        pow(sin(radians(({lat_b}) - ({lat_a})) / 2), 2)
        + pow(sin(radians(({lon_b}) - ({lon_a})) / 2), 2)
          * cos(radians({lat_a})) * cos(radians({lat_b})))"""
    # least() skips nulls, so without this check a null coordinate gives the antipodal distance.
    all_not_null = f"({lat_a}) + ({lon_a}) + ({lat_b}) + ({lon_b}) IS NOT NULL"
    return f"if({all_not_null}, 2 * {EARTH_RADIUS_KM}D * asin(least({half_chord}, 1D)), NULL)"


def snap_to_grid(degrees: str, decimals: int = 2) -> str:
    """Round a finite coordinate to ``decimals`` places, with ties such as 40.755 away from zero.

    Matches Spark's ``round`` but avoids its per-row decimal conversion by comparing the value
    with the double representation of the decimal boundary between the two adjacent cells.
    """
    cells_per_degree = f"{10**decimals}D"
    lower_index = f"floor(abs({degrees}) * {cells_per_degree})"
    cell_index = f"({lower_index} + int(abs({degrees}) >= ({lower_index} + 0.5D) / {cells_per_degree}))"
    return f"(if(({degrees}) < 0, -1, 1) * {cell_index} / {cells_per_degree})"


def cell_label(lat: str, lon: str) -> str:
    """Format a grid cell as ``'lat,lon'`` without trailing zeros, such as ``'40.7,-74'``."""
    return f"regexp_replace(concat_ws(',', {lat}, {lon}), '[.]0(?=,|$)', '')"
