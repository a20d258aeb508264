import pytest
from pyspark.sql import functions as F

from patrolstat.plans import quality as q
from patrolstat.plans import workload as w
from patrolstat.sources.tables import SCHEMAS
from tests.oracle import check_against_sql, duck, duck_rows, spark_rows

CASES = [
    (q.attendance_ingest, q.ATTENDANCE_INGEST_SQL),
    (q.allegation_ingest, q.ALLEGATION_INGEST_SQL),
    (q.raw_table_profile, q.RAW_TABLE_PROFILE_SQL),
    (w.officer_feature_export, w.OFFICER_FEATURE_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, query, sql):
    assert check_against_sql(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(query(spark, odd_dir), odd_dir, sql)


def test_attendance_ingest_is_idempotent_and_covers_input(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = q.attendance_ingest(spark, odd_dir, out_dir=out)
    second = q.attendance_ingest(spark, odd_dir, out_dir=out)
    assert first.inputFiles() == second.inputFiles()
    folders = {p.rsplit("/clean/", 1)[0] for p in first.inputFiles()}
    assert len(folders) == 1
    quarantine = spark.read.parquet(f"{folders.pop()}/quarantine")
    raw = spark.read.schema(SCHEMAS["attendance"]).parquet(f"{odd_dir}/attendance.parquet")
    cols = SCHEMAS["attendance"].fieldNames()
    assert first.count() + quarantine.count() == raw.distinct().count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert first.select(*cols).distinct().count() == first.count()


def test_allegation_quarantine_reasons(spark, odd_dir, tmp_path):
    out = str(tmp_path / "links")
    folder = q.allegation_ingest(spark, odd_dir, out_dir=out).inputFiles()[0].rsplit("/clean/", 1)[0]
    bad = spark.read.parquet(f"{folder}/quarantine")
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null officer_id", "unknown complaint"} and reasons


def test_approx_distinct_within_five_percent(spark, mid_dir):
    sql = q.APPROX_DISTINCT_OFFICERS_UNIT_YEAR_SQL
    exact = {(r[0], r[1]): r[2] for r in duck_rows(duck(mid_dir), sql)}
    got = {(r[0], r[1]): r[2] for r in spark_rows(q.approx_distinct_officers_unit_year(spark, mid_dir))}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_error(spark, mid_dir):
    sql = """SELECT unit, CAST(epoch_us(end_timestamp) - epoch_us(start_timestamp) AS DOUBLE) / 3600000000.0 AS h
             FROM attendance WHERE present_for_duty AND end_timestamp IS NOT NULL AND start_timestamp IS NOT NULL"""
    by_unit = {}
    for unit, h in duck_rows(duck(mid_dir), sql):
        by_unit.setdefault(unit, []).append(h)
    got = q.approx_shift_hours_quantiles(spark, mid_dir).collect()
    assert {r.unit for r in got} == set(by_unit)
    for r in got:
        vals = sorted(by_unit[r.unit])
        n = len(vals)
        assert r.n == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= qq * n <= hi + 0.01 * n


def test_input_fingerprint_tracks_file_changes(spark, tmp_path):
    folder = tmp_path / "table.parquet"
    spark.range(10).write.parquet(str(folder))
    paths = [str(folder)]
    first = q.input_fingerprint(spark, paths)
    assert q.input_fingerprint(spark, paths) == first
    # One more part file changes the fingerprint.
    spark.range(3).write.mode("append").parquet(str(folder))
    assert q.input_fingerprint(spark, paths) != first
    # A folder without parquet files still has a fingerprint.
    empty = tmp_path / "empty"
    empty.mkdir()
    assert len(q.input_fingerprint(spark, [str(empty)])) == 24


def test_ingest_tells_inputs_apart_and_keeps_bad_rows(spark, odd_dir, tmp_path, monkeypatch):
    raw = spark.read.schema(SCHEMAS["attendance"]).parquet(f"{odd_dir}/attendance.parquet")
    out = str(tmp_path / "out")
    inputs = {"all": raw, "few": raw.limit(50), "bad": raw.withColumn("unit", F.lit("none"))}
    counts = {}
    for name, rows in inputs.items():
        folder = tmp_path / name / "attendance.parquet"
        rows.coalesce(1).write.parquet(str(folder))
        for part in folder.glob("part-*"):
            part.rename(folder / "part-00000")
        counts[name] = q.attendance_ingest(spark, str(tmp_path / name), out_dir=out).count()
    assert counts["all"] > counts["few"] > 0 == counts["bad"]
    monkeypatch.setattr(q, "UNIT_PATTERN", "^none$")
    assert q.attendance_ingest(spark, str(tmp_path / "bad"), out_dir=out).count() > 0
