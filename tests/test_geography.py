import cmath
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.functions.geometry import (
    densify_geodesic,
    geojson_text,
    multipolygon_from_geojson,
    planar_area,
    project_equal_area,
    project_gauss_kruger,
)
from patrolstat.operators.spatial import points_in_polygons
from patrolstat.plans import geography as g
from patrolstat.sources.tables import MULTIPOLYGON, POINT
from tests.oracle import check_against_sql

CASES = [
    (g.complaints_in_areas, g.COMPLAINTS_IN_AREAS_SQL),
    (g.district_complaint_rate, g.DISTRICT_COMPLAINT_RATE_SQL),
    (g.top_complaint_districts, g.TOP_COMPLAINT_DISTRICTS_SQL),
    (g.district_complaint_rate_by_year, g.DISTRICT_COMPLAINT_RATE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force_sql(spark, mid_dir, query, sql):
    rows = check_against_sql(query(spark, mid_dir), mid_dir, sql)
    assert rows


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(query(spark, odd_dir), odd_dir, sql)


def _square(x0, y0, side):
    return [(x0, y0), (x0 + side, y0), (x0 + side, y0 + side), (x0, y0 + side), (x0, y0)]


def _poly(*parts):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]


@pytest.fixture(scope="module")
def shapes(spark):
    # Two unit squares sharing the edge x = 1; a 4x4 square with a 1x1 hole.
    rows = [
        (1, _poly([_square(0, 0, 1)])),
        (2, _poly([_square(1, 0, 1)])),
        (3, _poly([_square(10, 10, 4), list(reversed(_square(11, 11, 1)))])),
        (4, None),
    ]
    return spark.createDataFrame(rows, f"key int, polygon {MULTIPOLYGON.simpleString()}")


def test_boundary_hole_and_shared_edge(spark, shapes):
    pts = [
        ("shared_edge", 1.0, 0.5),
        ("shared_corner", 1.0, 1.0),
        ("inside_one", 0.5, 0.5),
        ("in_hole", 11.5, 11.5),
        ("on_hole_edge", 11.0, 11.5),
        ("in_shell", 10.5, 10.5),
        ("outside", 5.0, 5.0),
        ("null_point", None, None),
    ]
    df = spark.createDataFrame(
        [(n, None if x is None else {"x": x, "y": y}) for n, x, y in pts], f"name string, point {POINT.simpleString()}"
    )
    got = points_in_polygons(df, shapes, "point", "polygon", "key").groupBy("name").agg(F.count("*").alias("n"))
    counts = {r.name: r.n for r in got.collect()}
    assert counts == {"shared_edge": 2, "shared_corner": 2, "inside_one": 1, "on_hole_edge": 1, "in_shell": 1}


def test_join_equals_brute_force_at_any_cell_size(spark, shapes):
    import random

    rnd = random.Random(7)
    pts = [(i, {"x": rnd.choice([rnd.uniform(-1, 15), float(rnd.randint(0, 15))]),
                "y": rnd.choice([rnd.uniform(-1, 15), float(rnd.randint(0, 15))])}) for i in range(400)]
    df = spark.createDataFrame(pts, f"pid int, point {POINT.simpleString()}")
    # Brute force in plain Python over the same edge rules.
    want = set()
    for pid, p in pts:
        for key, poly in [(1, _poly([_square(0, 0, 1)])), (2, _poly([_square(1, 0, 1)])),
                          (3, _poly([_square(10, 10, 4), list(reversed(_square(11, 11, 1)))]))]:
            if _py_covers(poly, p["x"], p["y"]):
                want.add((pid, key))
    for size in (0.3, 1.0, 7.0, None):
        got = points_in_polygons(df, shapes, "point", "polygon", "key", cell_size=size, max_cells=16)
        assert {(r.pid, r.key) for r in got.collect()} == want


def _py_covers(poly, px, py):
    for part in poly:
        state = 0
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                cr = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
                if cr == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= py <= max(
                    a["y"], b["y"]
                ):
                    state |= 2
                elif (a["y"] <= py < b["y"] and cr > 0) or (b["y"] <= py < a["y"] and cr < 0):
                    state ^= 1
        if state:
            return True
    return False


def test_area_with_hole_either_winding(spark):
    rows = [
        (_poly([_square(0, 0, 4), _square(1, 1, 1)]),),
        (_poly([list(reversed(_square(0, 0, 4))), _square(1, 1, 1)]),),
    ]
    df = spark.createDataFrame(rows, f"polygon {MULTIPOLYGON.simpleString()}")
    assert [r.a for r in df.select(planar_area("polygon").alias("a")).collect()] == [15.0, 15.0]


def test_geojson_rounds_and_keeps_nulls(spark, shapes):
    rows = shapes.select("key", geojson_text("polygon", 4).alias("g")).orderBy("key").collect()
    assert rows[3].g is None
    doc = json.loads(rows[0].g)
    assert doc["type"] == "MultiPolygon" and doc["coordinates"][0][0][1] == [1.0, 0.0]


def _meridian_arc(phi, a, inv_f):
    f = 1 / inv_f
    e2 = f * (2 - f)
    n = 200000
    h = phi / n
    total = 0.0
    for i in range(n):
        t = (i + 0.5) * h
        total += a * (1 - e2) / (1 - e2 * math.sin(t) ** 2) ** 1.5
    return total * h


def test_gauss_kruger_central_meridian_is_meridian_arc(spark):
    # On the central meridian the northing is the Bessel meridian arc.  The
    # datum shift moves the point slightly, so compare the projected point of
    # a WGS 84 coordinate against the arc at its Bessel latitude, computed
    # independently here.
    df = spark.createDataFrame([(_poly([[(9.0, 48.0)] * 4]),)], f"polygon {MULTIPOLYGON.simpleString()}")
    p = df.select(project_gauss_kruger("polygon").alias("p")).first().p[0][0][0]
    assert abs(p.x - 3_500_000) < 200  # the datum shift moves the point by tens of metres
    arc = _meridian_arc(math.radians(48.0), 6377397.155, 299.1528128)
    assert abs(p.y - arc) < 500
    assert p.y == pytest.approx(5_318_000, rel=2e-3)


def exact_gauss_kruger(lon, lat):
    """Easting and northing by the definition of the projection, without a series.

    The transverse Mercator map is the one conformal map that turns the central
    meridian into its arc length: northing + i * easting is that arc, integrated
    up to the complex latitude whose isometric latitude is q + i * longitude.
    """
    lon, lat = math.radians(lon), math.radians(lat)
    a, e2 = 6378137.0, (2 - 1 / 298.257223563) / 298.257223563
    nu = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    wgs = np.array([nu * math.cos(lat) * math.cos(lon), nu * math.cos(lat) * math.sin(lon), nu * (1 - e2) * math.sin(lat)])
    rx, ry, rz = (math.radians(s / 3600) for s in (0.202, 0.045, -2.455))
    turn = np.array([[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]])
    x, y, z = np.linalg.solve((1 + 6.7e-6) * turn, wgs - [598.1, 73.7, 418.2])

    a, f = 6377397.155, 1 / 299.1528128
    e2 = f * (2 - f)
    phi, p = math.atan2(z, math.hypot(x, y)), math.hypot(x, y)
    for _ in range(20):
        phi = math.atan2(z + e2 * a / math.sqrt(1 - e2 * math.sin(phi) ** 2) * math.sin(phi), p)
    e = math.sqrt(e2)
    target = math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)) + 1j * (math.atan2(y, x) - math.radians(9))
    w = cmath.asin(cmath.tanh(target)) if abs(target.imag) < math.pi / 2 else math.pi - cmath.asin(cmath.tanh(target))
    for _ in range(30):
        error = target - (2 * cmath.atanh(cmath.tan(w / 2)) - e * cmath.atanh(e * cmath.sin(w)))
        error = complex(error.real, (error.imag + math.pi / 2) % math.pi - math.pi / 2)
        w += error * cmath.cos(w) * (1 - e2 * cmath.sin(w) ** 2) / (1 - e2)
    node, weight = np.polynomial.legendre.leggauss(60)
    arc = w / 2 * np.sum(weight * (1 - e2 * np.sin(w * (node + 1) / 2) ** 2) ** -1.5)
    north = a * (1 - e2) * arc
    return 3_500_000 + north.imag, north.real


@pytest.mark.parametrize("lon,lat", [(9.7, 52.4), (-87.65, 41.85), (-87.9, 42.02)])
def test_gauss_kruger_matches_the_exact_map(spark, lon, lat):
    df = spark.createDataFrame([(_poly([[(lon, lat)] * 4]),)], f"polygon {MULTIPOLYGON.simpleString()}")
    p = df.select(project_gauss_kruger("polygon").alias("p")).first().p[0][0][0]
    assert (p.x, p.y) == pytest.approx(exact_gauss_kruger(lon, lat), abs=0.01)


def test_gauss_kruger_matches_scale_factor_near_meridian(spark):
    # Close to the central meridian, dE/dlambda equals k * nu * cos(phi) with k = 1.
    d = 1e-4
    df = spark.createDataFrame([(_poly([[(9.5, 50.0), (9.5 + d, 50.0), (9.5, 50.0)]]),)],
                               f"polygon {MULTIPOLYGON.simpleString()}")
    ring = df.select(project_gauss_kruger("polygon").alias("p")).first().p[0][0]
    de = math.hypot(ring[1].x - ring[0].x, ring[1].y - ring[0].y)
    nu = 6378137.0 / math.sqrt(1 - 0.00669437999014 * math.sin(math.radians(50.0)) ** 2)
    expected = nu * math.cos(math.radians(50.0)) * math.radians(d)
    assert de == pytest.approx(expected, rel=2e-4)


def test_equal_area_matches_spherical_zone_formula(spark):
    # A 1 x 1 degree cell at 41-42 N: exact ellipsoidal area by the zone formula.
    df = spark.createDataFrame([(_poly([[(-88, 41), (-87, 41), (-87, 42), (-88, 42), (-88, 41)]]),)],
                               f"polygon {MULTIPOLYGON.simpleString()}")
    got = df.select(planar_area(project_equal_area("polygon")).alias("a")).first().a
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    want = a * a / 2 * (q(math.radians(42)) - q(math.radians(41))) * math.radians(1)
    assert got == pytest.approx(want, rel=1e-9)


def test_district_areas_are_plausible(spark, mid_dir):
    inflated = {r.name: r.area for r in g.district_area_sqmi(spark, mid_dir).collect()}
    true = {r.name: r.area_sqmi for r in g.district_area_equal_area(spark, mid_dir).collect()}
    assert inflated.keys() == true.keys() and inflated
    for name in true:
        assert 1.0 < inflated[name] / true[name] < 1.25


def test_presence_export_round_trip(spark, mid_dir):
    exported = g.district_presence_export(spark, mid_dir)
    direct = g.district_presence_of(g.Tables(spark, mid_dir))
    assert exported.columns == [f.name for f in g.PRESENCE_SCHEMA.fields]
    a = sorted(tuple(r) for r in exported.collect())
    b = sorted(tuple(r) for r in direct.collect())
    assert a == b and a


def test_presence_summary_single_row_has_null_deviation(spark):
    df = spark.createDataFrame([(2.0, 10.0, 0.2)], "avg_o_per_sqmi_ea_day double, pop_per_sqmi double, chance_in_same_spot double")
    r = g.presence_summary_of(df).first()
    assert r.sd_o_density is None and r.sd_chance is None and r.residents_per_officer_density == 5.0


def test_geojson_round_trip_is_exact(spark, mid_dir):
    areas = g.area_geojson(spark, mid_dir).select("id", multipolygon_from_geojson("geojson").alias("back"))
    stored = g.Tables(spark, mid_dir).areas.select("id", "polygon")
    rows = areas.join(stored, "id").collect()
    assert rows and all(r.back == r.polygon for r in rows)
    assert any(r.polygon is None for r in rows)


def test_polygon_geojson_parses_as_one_part(spark):
    text = '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}'
    df = spark.createDataFrame([(text,), ('{"type": "Point", "coordinates": [1, 2]}',)], "t string")
    got = [r.p for r in df.select(multipolygon_from_geojson("t").alias("p")).collect()]
    assert len(got[0]) == 1 and got[0][0][0][1].x == 1.0 and got[1] is None


def test_geodesic_densification_converges(spark):
    # A made-up 0.2 x 0.2 degree quadrilateral with slanted edges near the city.
    ring = [(-87.8, 41.8), (-87.6, 41.82), (-87.61, 42.0), (-87.79, 41.99), (-87.8, 41.8)]
    df = spark.createDataFrame([(_poly([ring]),)], f"polygon {MULTIPOLYGON.simpleString()}")
    areas = df.select(
        *[planar_area(project_equal_area(densify_geodesic("polygon", k))).alias(f"a{k}") for k in (1, 8, 32, 128)]
    ).first()
    # The remaining error shrinks with the square of the number of pieces:
    # four times the pieces leave about a sixteenth of the error.
    ratio = abs(areas.a8 - areas.a128) / abs(areas.a32 - areas.a128)
    assert 10 < ratio < 25
    # At 32 pieces per 0.2-degree edge the area is within 1e-7 of converged.
    assert abs(areas.a32 - areas.a128) / areas.a128 < 1e-7
    # Straight projected edges alone are off by far more (about 2e-5 here).
    assert abs(areas.a1 - areas.a128) / areas.a128 > 1e-6
    # Densifying keeps the vertices: one piece changes nothing.
    assert areas.a1 == df.select(planar_area(project_equal_area("polygon"))).first()[0]
