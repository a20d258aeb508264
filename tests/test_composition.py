import json

import pytest

from patrolstat.operators.relational import category_domain, densify_categories
from patrolstat.plans import composition as c
from patrolstat.plans import staffing
from patrolstat.sources.tables import Tables
from tests.oracle import check_against_sql

CASES = [
    (c.officer_race_pct, c.OFFICER_RACE_PCT_SQL),
    (c.active_officer_race_pct, c.ACTIVE_OFFICER_RACE_PCT_SQL),
    (c.officer_race_pivot, c.OFFICER_RACE_PIVOT_SQL),
    (c.officer_race_harmonized, c.OFFICER_RACE_HARMONIZED_SQL),
    (c.resident_race_pct, c.RESIDENT_RACE_PCT_SQL),
    (c.race_comparison_export, c.RACE_COMPARISON_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, mid_dir, query, sql):
    assert check_against_sql(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(query(spark, odd_dir), odd_dir, sql)


def test_race_comparison_is_sorted(spark, mid_dir):
    rows = [(r.name, r.race) for r in c.race_comparison_export(spark, mid_dir).collect()]
    assert rows == sorted(rows)


def test_zero_fill_blocked_by_null_race(spark):


    counts = spark.createDataFrame(
        [(1, "A", 2), (1, None, 1), (2, "A", 3)], "g int, cat string, n long"
    )
    got = densify_categories(counts, ["g"], "cat", "n", ["A", "B", "C"])
    rows = sorted((r.g, r.cat, r.n) for r in got.collect() if r.cat is not None)
    assert rows == [(1, "A", 2), (2, "A", 3), (2, "B", 0), (2, "C", 0)]


def test_officer_race_geometry(spark, mid_dir):
    geo = c.officer_race_geometry(spark, mid_dir).collect()
    pct = {(r.unit_id, r.race): r.pct_officers for r in c.officer_race_pct(spark, mid_dir).collect()}
    assert geo
    for r in geo:
        assert pct[(r.unit_id, r.race)] == r.pct_officers
        doc = json.loads(r.polygon)
        assert doc["type"] == "MultiPolygon"
        for x, y in doc["coordinates"][0][0]:
            assert round(x, 4) == x and round(y, 4) == y


def test_district_map_document(spark, mid_dir):
    rows = c.district_map_export(spark, mid_dir).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0].data_geometry)
    assert doc["type"] == "FeatureCollection"
    t = Tables(spark, mid_dir)
    staffed = {r.unit_id for r in staffing.officers_per_capita_of(t, with_polygon=False).collect()}
    geo = [r for r in c.officer_race_geometry_of(t).collect() if r.unit_id in staffed]
    assert len(doc["features"]) == len(geo) > 0
    keys = ["description", "name", "pct_white", "pct_asian", "pct_black", "pct_hispanic", "pct_native",
            "pct_other", "population", "officers_per_capita", "officers_per_10k_civ"]
    for f in doc["features"]:
        assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
        assert list(f["properties"]) == keys
        for k in keys[2:]:
            v = f["properties"][k]
            assert v is None or round(v, 2) == v


def test_map_document_one_feature_per_district(spark, mid_dir):
    t = Tables(spark, mid_dir)
    doc = json.loads(c.district_feature_collection_of(t, one_per_district=True).first().data_geometry)
    staffed = {r.unit_id for r in staffing.officers_per_capita_of(t, with_polygon=False).collect()}
    units = {r.unit_id for r in c.officer_race_geometry_of(t).collect()} & staffed
    assert len(doc["features"]) == len(units)
    assert len({f["properties"]["name"] for f in doc["features"]}) == len(units)


def test_unit_cutoff_is_a_parameter(spark, mid_dir):
    t = Tables(spark, mid_dir)
    few = {r.unit_id for r in c._officer_race_pct(t, resigned=True, max_unit_id=10).collect()}
    assert few and max(few) < 10


def test_zero_fill_over_a_large_vocabulary(spark):
    rows = spark.range(12_000).selectExpr("id % 2 as g", "cast(id as string) as cat", "1L as n")
    got = densify_categories(rows, ["g"], "cat", "n", category_domain(rows, "cat"))
    assert got.count() == 24_000 and got.where("n = 0").count() == 12_000


def test_map_without_officers_has_null_features(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    folder = str(tmp_path)
    for name in ("areas", "police_units", "race_population"):
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    tables.officers.limit(0).write.parquet(f"{folder}/officers.parquet")
    (row,) = c.district_feature_collection_of(Tables(spark, folder)).collect()
    assert row[0] == '{"type":"FeatureCollection","features":null}'
