"""Complaint facts, hot spots, forecast and area overlaps, compared with plain versions."""

import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from patrolstat.operators import graph
from patrolstat.operators.spatial import polygon_overlaps
from patrolstat.plans import complaints, duty
from patrolstat.plans.workload import unit_yearly_hours
from patrolstat.sources.tables import MULTIPOLYGON, Tables, read_table
from tests.oracle import check_against_sql

POLYGONS = f"key long, polygon {MULTIPOLYGON.simpleString()}"


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_facts_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = check_against_sql(complaints.complaint_fact_build(spark, folder), folder, complaints.COMPLAINT_FACT_BUILD_SQL)
    assert len(rows) == read_table(spark, folder, "allegations").select("crid").distinct().count()
    assert all(on_duty <= named for *_, named, on_duty in rows) and any(r[-1] for r in rows)


def inside(x, y, polygon):
    """Inside some part's shell and not strictly inside a hole, edges included."""
    for part in polygon or ():
        edges = [(a, b) for ring in part for a, b in zip(ring, ring[1:])]
        if any((b.x - a.x) * (y - a.y) == (b.y - a.y) * (x - a.x) and min(a.x, b.x) <= x <= max(a.x, b.x) and min(a.y, b.y) <= y <= max(a.y, b.y) for a, b in edges):
            return True
        if sum((a.y <= y) != (b.y <= y) and x < a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y) for a, b in edges) % 2:
            return True
    return False


def test_hotspots_match_a_plain_version(spark, odd_dir):
    t, step = Tables(spark, odd_dir), Decimal("0.005")
    districts = [r.polygon for r in t.areas.where("area_type = 'police-districts' and polygon is not null").collect()]
    points = [p for polygon in districts for part in polygon for ring in part for p in ring]
    spans = [range(math.floor(min(v) / 0.005) - 1, math.floor(max(v) / 0.005) + 2) for v in ([p.x for p in points], [p.y for p in points])]
    study = {(i, j) for i in spans[0] for j in spans[1] if any(inside((2 * i + 1) / 400, (2 * j + 1) / 400, d) for d in districts)}

    def cell(v):
        return math.floor(Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) / step)

    found = {(r.crid, cell(r.x), cell(r.y)) for r in t.allegations.where("point is not null").select("crid", "point.x", "point.y").collect()}
    n = Counter((i, j) for _, i, j in found if (i, j) in study)
    mean = sum(n.values()) / len(study)
    deviation = math.sqrt(sum((n[c] - mean) ** 2 for c in study) / len(study))
    got = {(r.cell_x, r.cell_y): (r.n_complaints, r.n_nearby, r.z_score) for r in complaints.complaint_hotspot_job(spark, odd_dir).collect()}
    assert got.keys() == study and sum(n.values()) > 0
    for (i, j), row in got.items():
        near = [c for a in (-1, 0, 1) for b in (-1, 0, 1) if (c := (i + a, j + b)) in study]
        k, total = len(near), sum(n[c] for c in near)
        score = (total - k * mean) / (deviation * math.sqrt(k * (len(study) - k) / (len(study) - 1)))
        assert row == (n[i, j], total, pytest.approx(score))


def test_forecast_beats_last_years_count(spark, mid_dir):
    rows = complaints.complaint_forecast_job(spark, mid_dir).collect()
    by_key = {(r.officer_id, r.year): r for r in rows}
    assert len(by_key) == len(rows)
    last = max(r.year for r in rows)
    for r in rows:
        assert r.split == {last: "future", last - 1: "test"}.get(r.year, "train")
        assert (r.next_complaints is None) == (r.year == last) and r.forecast >= 0 and r.n_complaints <= r.past_complaints
        after = by_key.get((r.officer_id, r.year + 1))
        assert after is None or r.next_complaints == after.n_complaints
    test = [r for r in rows if r.split == "test"]
    assert len(test) >= 50
    assert sum((r.forecast - r.next_complaints) ** 2 for r in test) < sum((r.n_complaints - r.next_complaints) ** 2 for r in test)
    named = duty.named_complaints_of(Tables(spark, mid_dir)).where("incident_date is not null").groupBy("officer_id").count().collect()
    totals = {r.officer_id: r["count"] for r in named}
    assert all(r.past_complaints <= totals.get(r.officer_id, 0) for r in rows)


def plain_overlap(one, other):
    """Area of two polygons' overlap: the common length above each x, which is straight between corners and crossings."""

    def edges(polygon):
        return [(a, b) for part in polygon for ring in part for a, b in zip(ring, ring[1:]) if a[0] != b[0]]

    def at(x, polygon):
        return sorted(a[1] + (x - a[0]) * (b[1] - a[1]) / (b[0] - a[0]) for a, b in edges(polygon) if min(a[0], b[0]) <= x < max(a[0], b[0]))

    cuts = {p[0] for polygon in (one, other) for part in polygon for ring in part for p in ring}
    for (ax, ay), (bx, by) in edges(one):
        for (cx, cy), (dx, dy) in edges(other):
            p, q = (by - ay) / (bx - ax), (dy - cy) / (dx - cx)
            if p != q:
                cuts.add((cy - q * cx - ay + p * ax) / (p - q))
    total, cuts = 0.0, sorted(cuts)
    for a, b in zip(cuts, cuts[1:]):
        u, v = at((a + b) / 2, one), at((a + b) / 2, other)
        total += (b - a) * sum(max(0.0, min(u[i + 1], v[j + 1]) - max(u[i], v[j])) for i in range(0, len(u), 2) for j in range(0, len(v), 2))
    return total


def star(draw, x, y, size):
    """A ring around a point, with corners at uneven distances, in either direction."""
    n = draw.randint(3, 12)
    ring = [(x + size * r * math.cos(2 * math.pi * k / n), y + size * r * math.sin(2 * math.pi * k / n)) for k in range(n) for r in [draw.uniform(0.4, 1)]]
    return [*ring, ring[0]][:: draw.choice([1, -1])]


def test_overlaps_match_a_plain_integral(spark):
    draw = random.Random(2)
    shapes = [[[star(draw, x := draw.uniform(-90, -86), y := draw.uniform(40, 43), 1.5), star(draw, x, y, 0.3)]] for _ in range(40)]
    square = [(-88.0, 41.0), (-87.0, 41.0), (-87.0, 42.0), (-88.0, 42.0), (-88.0, 41.0)]
    shapes += [[[square]], [[[(x + 1, y) for x, y in square]]], [[square], [[(x - 3, y) for x, y in square]]]]
    table = spark.createDataFrame([*enumerate(shapes), (99, None)], POLYGONS)
    got = {(r.left_key, r.right_key): r.area for r in polygon_overlaps(table, table).collect()}
    for i, one in enumerate(shapes):
        for j, other in enumerate(shapes):
            assert got.pop((i, j), 0.0) == pytest.approx(plain_overlap(one, other), abs=1e-9)
    assert not got
    assert polygon_overlaps(table.limit(0), table).count() == polygon_overlaps(table.limit(0), table.limit(0)).count() == 0


def test_area_hours_share_out_those_of_the_districts(spark, mid_dir, tmp_path):
    """Quarters made of a district's bounding box share out its hours."""
    t = Tables(spark, mid_dir)
    for name in ("police_units", "race_population", "attendance"):
        read_table(spark, mid_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    district = t.areas.where("area_type = 'police-districts' and name = '8th'").first()
    xs, ys = ([p[c] for part in district.polygon for ring in part for p in ring] for c in "xy")
    cuts = [(min(v), (min(v) * 2 + max(v)) / 3, max(v)) for v in (xs, ys)]
    quarters = []
    for k, (i, j) in enumerate([(0, 0), (0, 1), (1, 0), (1, 1)]):
        (a, b), (c, d) = cuts[0][i : i + 2], cuts[1][j : j + 2]
        quarters.append((9000 + k, f"q{k}", "quarter", [[[(a, c), (b, c), (b, d), (a, d), (a, c)]]]))
    areas = t.areas.where("name = '8th'").union(spark.createDataFrame([*quarters, (9009, "far", "quarter", [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]])], t.areas.schema))
    areas.write.parquet(f"{tmp_path}/areas.parquet")
    rows = {r.name: r for r in duty.area_duty_hours_job(spark, str(tmp_path)).collect()}
    hours = {r.unit: r.avg_hr_yr for r in unit_yearly_hours(spark, str(tmp_path)).collect()}
    assert rows.keys() == {"q0", "q1", "q2", "q3", "far"} and rows["far"].avg_hr_yr == 0
    assert sum(r.avg_hr_yr for r in rows.values()) == pytest.approx(hours[8], rel=1e-9)
    assert all(r.population is None and r.avg_hr_per_person_yr is None for r in rows.values())


def test_wards_get_hours_and_residents(spark, mid_dir):
    rows = duty.area_duty_hours_job(spark, mid_dir).collect()
    areas = read_table(spark, mid_dir, "areas").where("area_type <> 'police-districts' and polygon is not null")
    people = {r.area_id: r.n for r in read_table(spark, mid_dir, "race_population").groupBy("area_id").agg(F.sum("count").alias("n")).collect()}
    assert {r.area_id for r in rows} == {r.id for r in areas.collect()}
    for r in rows:
        assert r.population == people.get(r.area_id) and r.avg_hr_yr >= 0
        assert r.avg_hr_per_person_yr == (pytest.approx(r.avg_hr_yr / r.population) if r.population else None)


def plain_network(pairs):
    """(group, size of group, core) of each node, by following links and by removing nodes."""
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    group, core = {}, {}
    for node in sorted(near):
        if node not in group:
            found, queue = {node}, [node]
            while queue:
                new = near[queue.pop()] - found
                found |= new
                queue += new
            group |= dict.fromkeys(found, (node, len(found)))
    left, k = {n: set(o) for n, o in near.items()}, 0
    while left:
        gone = [n for n, others in left.items() if len(others) <= k]
        k += not gone
        for n in gone:
            core[n] = k
            for other in left.pop(n):
                left[other].discard(n)
    return {n: (*group[n], core[n]) for n in near}


@pytest.mark.parametrize("task_links", [graph.TASK_LINKS, 0])
def test_components_and_cores_match_plain_ones(spark, task_links):
    draw = random.Random(5)
    pairs = {(a, b) for _ in range(150) for a, b in [sorted(draw.sample(range(100), 2))]}
    pairs |= {(200 + a, 200 + b) for a in range(8) for b in range(a)} | {(300, 301), (301, 302), (302, 303), (300, 303)}
    pairs |= {(k, k + 1) for k in range(1000, 1012 if task_links == 0 else 3000)}
    links = spark.createDataFrame(sorted(pairs), "a long, b long")
    groups = graph.components(links)
    cores = {r.id: r.core for r in graph.core_numbers(links, groups, task_links).collect()}
    want = plain_network(pairs)
    assert {r.id: r.component_id for r in groups.collect()} == {n: w[0] for n, w in want.items()}
    assert cores == {n: w[2] for n, w in want.items()}


def test_network_matches_a_plain_version(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        officers, shared = defaultdict(set), defaultdict(set)
        for r in duty.named_complaints_of(Tables(spark, folder)).collect():
            officers[r.crid].add(r.officer_id)
        for crid, named in officers.items():
            for pair in combinations(sorted(named), 2):
                shared[pair].add(crid)
        shared = {pair: crids for pair, crids in shared.items() if len(crids) > 1}
        want = {}
        for n, (group, size, core) in plain_network(shared).items():
            own = [crids for pair, crids in shared.items() if n in pair]
            want[n] = (len(own), len(set().union(*own)), group, size, core)
        rows = complaints.complaint_network_job(spark, folder).collect()
        assert {r.officer_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
