"""Planar geometry on multipolygons stored as nested arrays of polygons, rings and vertices.

A vertex is a ``struct<lon, lat>`` and every ring repeats its first vertex at the end. A polygon's
first ring is its exterior and the others are holes. Rings may use either winding order.
"""


def _edges(ring: str) -> str:
    return f"""
        zip_with(slice({ring}, 1, greatest(size({ring}) - 1, 0)), slice({ring}, 2, size({ring})),
                 (a, b) -> struct(a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2))"""


def _cross_product(edge: str, lat: str, lon: str) -> str:
    """Return twice the signed area of the triangle formed by a point and edge; 0 if collinear."""
    return f"""
        (({edge}.x1 - {lon}) * ({edge}.y2 - {lat}) - ({edge}.x2 - {lon}) * ({edge}.y1 - {lat}))"""


def polygon_edges(polygon: str) -> str:
    """Return the edges of all rings in a polygon as an array of ``struct<x1, y1, x2, y2>``."""
    return f"flatten(transform({polygon}, ring -> {_edges('ring')}))"


def contains_point(edges: str, lat: str, lon: str) -> str:
    """Test whether a point lies strictly inside the polygon defined by ``edges``, by ray casting.

    An eastward ray crosses the boundary an odd number of times if and only if it starts inside, so
    ``edges`` only needs the edges that span the point's latitude. A point on an edge or vertex
    sets the accumulator to null, which propagates through later crossings and yields false.
    """
    orientation = _cross_product("e", lat, lon)
    return f"""
        aggregate({edges}, false, (inside, e) -> CASE
            WHEN (e.y1 > {lat}) != (e.y2 > {lat})
                THEN inside != (CASE sign({orientation} * (e.y2 - e.y1))
                                    WHEN 1 THEN true WHEN -1 THEN false END)
            WHEN e.y1 != {lat} AND e.y2 != {lat} THEN inside
            WHEN {orientation} = 0 AND (e.x1 - {lon}) * (e.x2 - {lon}) <= 0 THEN NULL
            ELSE inside
        END) <=> true"""


def area_centroid(geometry: str) -> str:
    """Compute the planar area and centroid, excluding holes, as ``struct<area, lat, lon>``.

    Each edge forms a triangle with the geometry's first vertex. Measuring from that vertex rather
    than the distant coordinate origin avoids catastrophic cancellation in the sums.
    """
    lat = f"{geometry}[0][0][0].lat"
    lon = f"{geometry}[0][0][0].lon"
    zero = "struct(0D AS area, 0D AS y, 0D AS x)"
    triangles = f"""
        transform({_edges("ring")}, e -> struct({_cross_product("e", lat, lon)} / 2 AS area,
                                                ((e.y1 - {lat}) + (e.y2 - {lat})) / 3 AS y,
                                                ((e.x1 - {lon}) + (e.x2 - {lon})) / 3 AS x))"""
    rings = f"""
        flatten(transform({geometry}, piece -> transform(piece, (ring, ring_no) -> aggregate(
            {triangles}, {zero},
            (s, t) -> struct(s.area + t.area AS area,
                             s.y + t.area * t.y AS y,
                             s.x + t.area * t.x AS x),
            s -> struct(sign(s.area) * if(ring_no = 0, 1, -1) AS side, s.area, s.y, s.x)))))"""
    return f"""
        aggregate({rings}, {zero},
            (s, r) -> struct(s.area + r.side * r.area AS area,
                             s.y + r.side * r.y AS y,
                             s.x + r.side * r.x AS x),
            s -> struct(s.area,
                        {lat} + try_divide(s.y, s.area) AS lat,
                        {lon} + try_divide(s.x, s.area) AS lon))"""
