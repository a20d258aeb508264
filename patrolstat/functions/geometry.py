"""Geometry as column expressions over nested coordinate arrays.

A point is ``struct<x, y>`` (longitude, latitude); a multipolygon is
``array<array<array<point>>>``: parts, then rings (shell first, holes
after), then closed vertex lists.  Every function here builds a Spark
expression with higher-order functions (``transform``, ``zip_with``,
``aggregate``, ``exists``), so geometry is evaluated in the JVM next to the
data, one row at a time, without Python.

Multi-step formulas (the map projection) are applied as a chain of
``transform`` passes, each producing a struct of intermediate values, so
that no intermediate is recomputed inside a deeper expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PointFn = Callable[[Column], Column]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_vertices(polygon: Column | str, fn: PointFn) -> Column:
    """Apply ``fn`` to every vertex, keeping parts, rings and vertex order."""
    return F.transform(
        _col(polygon), lambda part: F.transform(part, lambda ring: F.transform(ring, fn))
    )


def part_edges(polygon: Column | str) -> Column:
    """Edges of each part, all rings together: ``array<array<struct<ax, ay, bx, by>>>``.

    Parity of ray crossings is taken over every ring of a part, so a part's
    shell and holes can share one edge list.
    """

    def ring_edges(ring: Column) -> Column:
        n = F.greatest(F.size(ring) - 1, F.lit(0))
        return F.zip_with(
            F.slice(ring, 1, n),
            F.slice(ring, 2, n),
            lambda a, b: F.struct(
                a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
            ),
        )

    return F.transform(_col(polygon), lambda part: F.flatten(F.transform(part, ring_edges)))


def edges_in_band(edges: Column, lo: Column, hi: Column) -> Column:
    """Keep, per part, the edges whose y-range meets the band ``[lo, hi]``."""
    return F.transform(
        edges, lambda part: F.filter(part, lambda e: (F.greatest(e["ay"], e["by"]) >= lo) & (F.least(e["ay"], e["by"]) <= hi))
    )


def covers_point_by_edges(edges: Column | str, point: Column | str) -> Column:
    """True when the point is inside the multipolygon of these edges (see :func:`part_edges`) or on its boundary.

    Inside means inside some part's shell and not strictly inside one of its
    holes; points on shell or hole edges count.  Coordinates are compared
    exactly as stored.  A null point or polygon gives null.

    The edge lists may be cut to any horizontal band containing the point:
    only edges spanning the point's y can be crossed by its ray or hold it.
    """
    pt = _col(point)
    px, py = pt["x"], pt["y"]

    def step(acc: Column, e: Column) -> Column:
        ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        on_edge = (
            (cross == 0)
            & (px >= F.least(ax, bx))
            & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by))
            & (py <= F.greatest(ay, by))
        )
        crosses = ((ay <= py) & (py < by) & (cross > 0)) | ((by <= py) & (py < ay) & (cross < 0))
        return F.when(on_edge, acc.bitwiseOR(F.lit(2))).when(crosses, acc.bitwiseXOR(F.lit(1))).otherwise(acc)

    inside = F.exists(_col(edges), lambda part: F.aggregate(part, F.lit(0), step) != 0)
    return F.when(pt.isNotNull() & px.isNotNull() & py.isNotNull(), inside)


def bounding_box(polygon: Column | str) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` over every vertex."""
    verts = F.flatten(F.flatten(_col(polygon)))
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


# ----------------------------------------------------------------- GeoJSON


def geojson_geometry(polygon: Column | str, digits: int | None = None) -> Column:
    """The multipolygon as a GeoJSON ``MultiPolygon`` struct (null stays null).

    ``digits`` rounds every coordinate, halves away from zero.
    """
    poly = _col(polygon)

    def pair(p: Column) -> Column:
        x, y = p["x"], p["y"]
        if digits is not None:
            x, y = F.round(x, digits), F.round(y, digits)
        return F.array(x, y)

    coords = map_vertices(poly, pair)
    return F.when(poly.isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))


def geojson_text(polygon: Column | str, digits: int | None = None) -> Column:
    """GeoJSON text of a multipolygon; null for a null polygon."""
    return F.to_json(geojson_geometry(polygon, digits))


def multipolygon_from_geojson(text: Column | str) -> Column:
    """Parse GeoJSON ``MultiPolygon`` or ``Polygon`` text into the nested point layout.

    A ``Polygon`` becomes a one-part multipolygon; any other geometry type,
    and null text, give null.
    """
    t = _col(text)
    nested4 = "array<array<array<array<double>>>>"
    nested3 = "array<array<array<double>>>"
    kind = F.get_json_object(t, "$.type")
    coords = F.get_json_object(t, "$.coordinates")

    def to_points(parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part: F.transform(
                part, lambda ring: F.transform(ring, lambda xy: F.struct(xy[0].alias("x"), xy[1].alias("y")))
            ),
        )

    multi = to_points(F.from_json(coords, nested4))
    single = to_points(F.array(F.from_json(coords, nested3)))
    return F.when(kind == "MultiPolygon", multi).when(kind == "Polygon", single)


# -------------------------------------------------------------------- area


def _ring_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a closed ring, about its first vertex."""
    n = F.size(ring)
    x0, y0 = ring[0]["x"], ring[0]["y"]
    first = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    second = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    terms = F.zip_with(
        first,
        second,
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def signed_edges(polygon: Column | str) -> Column:
    """Edges from left to right, each with the sign that the surface below it counts with: ``struct<ax, ay, bx, by, sign>``.

    The signed surfaces below all edges add up to the polygon, holes left out,
    whatever the winding of its rings.  Vertical edges have no part in it.
    """

    def ring_edges(ring: Column, sign: int) -> Column:
        n = F.greatest(F.size(ring) - 1, F.lit(0))
        turn = F.signum(_ring_area2(ring)) * sign
        edges = F.zip_with(
            F.slice(ring, 1, n),
            F.slice(ring, 2, n),
            lambda a, b: F.when(a["x"] < b["x"], _edge(a, b, -turn)).otherwise(_edge(b, a, turn)),
        )
        return F.filter(edges, lambda e: e["ax"] < e["bx"])

    def part_edges_(part: Column) -> Column:
        holes = F.transform(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), lambda ring: ring_edges(ring, -1))
        return F.concat(ring_edges(part[0], 1), F.flatten(holes))

    return F.flatten(F.transform(_col(polygon), part_edges_))


def _edge(a: Column, b: Column, sign: Column) -> Column:
    ends = [p[c].alias(name) for p, c, name in ((a, "x", "ax"), (a, "y", "ay"), (b, "x", "bx"), (b, "y", "by"))]
    return F.struct(*ends, sign.alias("sign"))


def planar_area(polygon: Column | str) -> Column:
    """Planar area: per part, |shell| minus the |holes|, summed over parts.

    Ring winding does not matter.  Works on any planar coordinates, e.g.
    the output of :func:`project_gauss_kruger` or :func:`project_equal_area`.
    """
    part_areas = F.transform(
        _col(polygon),
        lambda part: F.abs(_ring_area2(part[0]))
        - F.aggregate(
            F.transform(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), lambda r: F.abs(_ring_area2(r))),
            F.lit(0.0),
            lambda acc, v: acc + v,
        ),
    )
    return F.aggregate(part_areas, F.lit(0.0), lambda acc, v: acc + v) / F.lit(2.0)


# --------------------------------------------------------------- projections

# WGS 84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
# Bessel 1841 ellipsoid, used by the German DHDN datum.
BESSEL_A = 6377397.155
BESSEL_INV_F = 299.1528128
# DHDN to WGS 84 seven-parameter shift (position-vector convention):
# translations in metres, rotations in arc-seconds, scale in parts per million.
DHDN_TO_WGS84 = (598.1, 73.7, 418.2, 0.202, 0.045, -2.455, 6.7)
# Gauss-Krueger zone 3 (EPSG:31467): central meridian 9 E, scale 1, false easting 3,500,000 m.
GK3_LON0 = 9.0
GK3_FALSE_EASTING = 3_500_000.0

_ARCSEC = math.pi / (180.0 * 3600.0)


def _ellipsoid(a: float, inv_f: float) -> tuple[float, float, float]:
    f = 1.0 / inv_f
    e2 = f * (2.0 - f)
    return a, f, e2


def _kruger_alpha(n: float) -> list[float]:
    """Krueger series coefficients alpha_1..alpha_6 for the forward projection."""
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    return [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]


def _stage(polygon: Column, fn: PointFn) -> Column:
    return map_vertices(polygon, fn)


def project_gauss_kruger(polygon: Column | str) -> Column:
    """Project WGS 84 longitude/latitude to EPSG:31467 easting/northing in metres.

    Steps: geodetic to earth-centred coordinates on WGS 84; the inverse of
    the DHDN seven-parameter shift; back to geodetic on the Bessel
    ellipsoid; then the transverse Mercator of Krueger's series to sixth
    order in the third flattening, with conformal latitude computed exactly.
    """
    a_w, _, e2_w = _ellipsoid(WGS84_A, WGS84_INV_F)
    a_b, f_b, e2_b = _ellipsoid(BESSEL_A, BESSEL_INV_F)
    b_b = a_b * (1.0 - f_b)
    ep2_b = e2_b / (1.0 - e2_b)
    e_b = math.sqrt(e2_b)
    dx, dy, dz, rx, ry, rz, s_ppm = DHDN_TO_WGS84
    rx, ry, rz = rx * _ARCSEC, ry * _ARCSEC, rz * _ARCSEC
    m = 1.0 + s_ppm * 1e-6
    n = f_b / (2.0 - f_b)
    big_a = a_b / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)
    alpha = _kruger_alpha(n)
    lon0 = math.radians(GK3_LON0)
    deg = math.pi / 180.0

    def to_ecef(p: Column) -> Column:
        lam = p["x"] * deg
        phi = p["y"] * deg
        nu = F.lit(a_w) / F.sqrt(1.0 - e2_w * F.sin(phi) ** 2)
        return F.struct(
            (nu * F.cos(phi) * F.cos(lam)).alias("X"),
            (nu * F.cos(phi) * F.sin(lam)).alias("Y"),
            (nu * (1.0 - e2_w) * F.sin(phi)).alias("Z"),
        )

    def shift_to_dhdn(p: Column) -> Column:
        x = (p["X"] - dx) / m
        y = (p["Y"] - dy) / m
        z = (p["Z"] - dz) / m
        return F.struct(
            (x + rz * y - ry * z).alias("X"),
            (-rz * x + y + rx * z).alias("Y"),
            (ry * x - rx * y + z).alias("Z"),
        )

    def to_bessel_geodetic(p: Column) -> Column:
        pp = F.sqrt(p["X"] ** 2 + p["Y"] ** 2)
        theta = F.atan2(p["Z"] * a_b, pp * b_b)
        phi = F.atan2(
            p["Z"] + ep2_b * b_b * F.sin(theta) ** 3,
            pp - e2_b * a_b * F.cos(theta) ** 3,
        )
        return F.struct(phi.alias("phi"), (F.atan2(p["Y"], p["X"]) - lon0).alias("lam"))

    def to_sphere(p: Column) -> Column:
        tau = F.tan(p["phi"])
        sig = F.sinh(e_b * F.atanh(e_b * tau / F.sqrt(1.0 + tau**2)))
        tau_c = tau * F.sqrt(1.0 + sig**2) - sig * F.sqrt(1.0 + tau**2)
        lam = p["lam"]
        xi = F.atan2(tau_c, F.cos(lam))
        eta = F.asinh(F.sin(lam) / F.sqrt(tau_c**2 + F.cos(lam) ** 2))
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    def to_grid(p: Column) -> Column:
        xi, eta = p["xi"], p["eta"]
        xs = xi
        es = eta
        for j, aj in enumerate(alpha, start=1):
            xs = xs + aj * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            es = es + aj * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return F.struct((F.lit(GK3_FALSE_EASTING) + big_a * es).alias("x"), (big_a * xs).alias("y"))

    out = _col(polygon)
    for step in (to_ecef, shift_to_dhdn, to_bessel_geodetic, to_sphere, to_grid):
        out = _stage(out, step)
    return out


def densify_geodesic(polygon: Column | str, pieces: int = 4) -> Column:
    """Insert ``pieces - 1`` points inside every edge, along the edge's geodesic.

    Points are placed on the great circle through the edge's end points on
    the auxiliary sphere of reduced latitude, the sphere on which ellipsoid
    geodesics are great circles (up to an O(f) shift in longitude that is
    far below a millimetre for short edges).  Planar measures of the
    densified ring then follow geodesic edges closely after projection.
    """
    _, f, _ = _ellipsoid(WGS84_A, WGS84_INV_F)
    deg = math.pi / 180.0

    def with_unit(p: Column) -> Column:
        # The vertex with its unit vector on the reduced-latitude sphere.
        beta = F.atan((1.0 - f) * F.tan(p["y"] * deg))
        lam = p["x"] * deg
        return F.struct(
            p["x"].alias("x"),
            p["y"].alias("y"),
            (F.cos(beta) * F.cos(lam)).alias("u"),
            (F.cos(beta) * F.sin(lam)).alias("v"),
            F.sin(beta).alias("w"),
        )

    def between(a: Column, b: Column, t: Column) -> Column:
        u = a["u"] + (b["u"] - a["u"]) * t
        v = a["v"] + (b["v"] - a["v"]) * t
        w = a["w"] + (b["w"] - a["w"]) * t
        beta = F.atan2(w, F.sqrt(u * u + v * v))
        # Keep the longitude on the same branch as the edge's start.
        lon = F.atan2(v, u) / deg
        lon = lon + F.lit(360.0) * F.round((a["x"] - lon) / 360.0)
        return F.struct(lon.alias("x"), (F.atan(F.tan(beta) / (1.0 - f)) / deg).alias("y"))

    steps = F.sequence(F.lit(0), F.lit(max(pieces, 1) - 1))

    def ring_dense(ring: Column) -> Column:
        r = F.transform(ring, with_unit)
        n = F.greatest(F.size(ring) - 1, F.lit(0))
        per_edge = F.zip_with(
            F.slice(r, 1, n),
            F.slice(r, 2, n),
            lambda a, b: F.transform(
                steps,
                lambda k: F.when(k == 0, F.struct(a["x"].alias("x"), a["y"].alias("y"))).otherwise(
                    between(a, b, k / F.lit(float(pieces)))
                ),
            ),
        )
        last = F.slice(ring, -1, 1)
        return F.when(F.size(ring) > 1, F.concat(F.flatten(per_edge), last)).otherwise(ring)

    return F.transform(_col(polygon), lambda part: F.transform(part, ring_dense))


def project_equal_area(polygon: Column | str) -> Column:
    """Lambert cylindrical equal-area projection on the WGS 84 ellipsoid (metres).

    Uses the authalic function q(phi), so planar areas of projected
    polygons equal ellipsoidal areas of the regions bounded by the
    projected straight edges.  Straight projected edges are not geodesics
    (about 2e-5 of the area apart for edges of 0.2 degrees); densify with
    :func:`densify_geodesic` first for geodesic edges.
    """
    a, _, e2 = _ellipsoid(WGS84_A, WGS84_INV_F)
    e = math.sqrt(e2)
    deg = math.pi / 180.0

    def fn(p: Column) -> Column:
        s = F.sin(p["y"] * deg)
        q = (1.0 - e2) * (s / (1.0 - e2 * s * s) - (1.0 / (2.0 * e)) * F.log((1.0 - e * s) / (1.0 + e * s)))
        return F.struct((F.lit(a) * p["x"] * deg).alias("x"), (F.lit(a / 2.0) * q).alias("y"))

    return map_vertices(polygon, fn)


SQ_METRES_PER_SQ_MILE = 1609.34**2
