"""NumPy helpers for computing distances within one Arrow batch.

Point arrays have shape ``(n_dimensions, n_points)``. A ``DistanceFn`` takes two such arrays and
returns values that increase monotonically with the distance between their points.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from zonelab.functions.geo import EARTH_RADIUS_KM

DistanceFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Distances are computed in tiles of this many entries so that each tile fits in the CPU cache.
TILE_ENTRIES = 1 << 15


def scaled_squared_distance(*scales: float) -> DistanceFn:
    """Return a squared Euclidean distance function with per-axis scaling.

    Coordinates are subtracted before scaling, so a point midway between two others is exactly
    equidistant from both and rounding error never breaks a tie.
    """

    def squared_distance(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
        total = 0.0
        for point_axis, center_axis, scale in zip(points, centers, scales):
            delta = point_axis - center_axis
            delta *= scale
            total += np.square(delta, out=delta)
        return total

    return squared_distance


def haversine_gap(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the central angle's haversine, subtracting degree inputs first to preserve ties."""
    lat_term, lon_term = (
        np.sin(np.radians(a - b) / 2) ** 2 for a, b in zip(points, centers)
    )
    return lat_term + lon_term * np.cos(np.radians(points[0])) * np.cos(
        np.radians(centers[0])
    )


def haversine_to_km(haversine: np.ndarray) -> np.ndarray:
    """Convert haversine values to great-circle distances in kilometers."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(haversine), 1.0))


def distance_tiles(
    points: np.ndarray, centers: np.ndarray, distance_fn: DistanceFn
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and distance matrix (one row per center) for each chunk of points."""
    chunk_size = max(TILE_ENTRIES // centers.shape[1], 1)
    for start in range(0, points.shape[1], chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, distance_fn(points[:, None, chunk], centers[:, :, None])


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray, distance_fn: DistanceFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest center, taking the first on ties.

    All Python-side cluster assignment goes through this function.
    """
    indices = np.empty(points.shape[1], np.intp)
    distances = np.empty(points.shape[1])
    for chunk, tile in distance_tiles(points, centers, distance_fn):
        distances[chunk] = tile.min(axis=0)
        indices[chunk] = (tile == distances[chunk]).argmax(axis=0)
    return indices, distances


def to_unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates to unit vectors, whose Euclidean distances keep great-circle ordering."""
    lat, lon = np.radians(lat), np.radians(lon)
    cos_lat = np.cos(lat)
    return np.array([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def nearest_km(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the great-circle distance in km from each unit vector to its nearest center."""
    haversines = np.empty(points.shape[1])
    for chunk, tile in distance_tiles(
        points, centers, scaled_squared_distance(0.5, 0.5, 0.5)
    ):
        haversines[chunk] = tile.min(axis=0)
    return haversine_to_km(haversines)


def sites_on_sphere(layouts: pa.ListArray) -> list[np.ndarray]:
    """Convert each ``array<struct<lat, lon>>`` row to unit vectors; null rows give empty arrays."""
    centers = layouts.flatten()
    vectors = to_unit_vectors(
        centers.field("lat").to_numpy(), centers.field("lon").to_numpy()
    )
    end_offsets = np.cumsum(layouts.value_lengths().fill_null(0).to_numpy())
    return np.split(vectors, end_offsets, axis=1)[:-1]
