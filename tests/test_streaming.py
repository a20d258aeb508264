"""Streaming jobs: results after stops and restarts equal the batch answers.

Each test copies a raw table into a fresh folder in three chunks, runs the
job after the first chunk, stops, adds the rest (including rows that arrive
late and repeated rows), and restarts on the same checkpoint.
"""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.plans import geography, workload
from patrolstat.sources.tables import Tables, read_table
from patrolstat.streaming import jobs
from patrolstat.streaming.sinks import UpdatedRowsSink
from tests.oracle import assert_same_rows, spark_rows


def _chunked_copy(spark, src_dir, dst_dir, name, key):
    """Write the table as three chunks (by ``key % 3``), returning a writer per chunk."""
    df = read_table(spark, src_dir, name)
    path = os.path.join(dst_dir, f"{name}.parquet")

    def write(i):
        df.where(F.abs(F.hash(key)) % 3 == i).coalesce(1).write.mode("append").parquet(path)

    return write


def test_officer_hours_stream_survives_restart(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    write = _chunked_copy(spark, odd_dir, src, "attendance", "start_timestamp")
    write(0)
    first = jobs.run_officer_hours(spark, src, out)
    assert first.count() > 0
    write(1)
    write(2)
    final = jobs.run_officer_hours(spark, src, out)
    jobs.run_officer_hours(spark, src, out)  # a restart with nothing new changes nothing
    want = workload.officer_yearly_hours_of(Tables(spark, odd_dir))
    assert_same_rows(spark_rows(final), spark_rows(want))
    assert_same_rows(spark_rows(jobs.run_officer_hours(spark, src, out)), spark_rows(want))


def test_officer_hours_with_snapshots_every_batch(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    write = _chunked_copy(spark, odd_dir, src, "attendance", "unit")
    write(0)
    write(1)
    jobs.run_officer_hours(spark, src, out, compact_every=1)
    write(2)
    final = jobs.run_officer_hours(spark, src, out, compact_every=1)
    assert os.path.isdir(os.path.join(out, "result", "snapshots"))
    want = workload.officer_yearly_hours_of(Tables(spark, odd_dir))
    assert_same_rows(spark_rows(final), spark_rows(want))


def test_interrupted_commit_loses_nothing(spark, odd_dir, tmp_path):
    """A job that dies while it writes a commit record leaves a folder without the record."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    read_table(spark, odd_dir, "attendance").write.parquet(f"{src}/attendance.parquet")
    os.makedirs(f"{out}/result/commits/0-dead/_temporary/0/task")
    os.makedirs(f"{out}/result/snapshot_commits/0-dead/_temporary/0")
    want = spark_rows(workload.officer_yearly_hours_of(Tables(spark, odd_dir)))
    assert want
    assert_same_rows(spark_rows(jobs.run_officer_hours(spark, src, out)), want)


def test_replayed_batch_counts_once(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    sink = UpdatedRowsSink(str(tmp_path), ["name"], schema)
    os.makedirs(tmp_path / "commits" / "3-dead" / "_temporary")
    for n in (5, 6):
        sink(spark.createDataFrame([("a", n)], schema), 3)
    assert [tuple(r) for r in sink.result(spark).collect()] == [("a", 5)]


def test_district_counts_stream_survives_restart(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    read_table(spark, odd_dir, "areas").write.parquet(os.path.join(src, "areas.parquet"))
    write = _chunked_copy(spark, odd_dir, src, "allegations", "crid")
    write(0)
    jobs.run_district_complaint_counts(spark, src, out)
    write(1)
    write(2)
    final = jobs.run_district_complaint_counts(spark, src, out)
    hits = geography.complaints_in_areas_of(Tables(spark, odd_dir), ["police-districts"])
    names = read_table(spark, odd_dir, "areas").select(F.col("id").alias("area_id"), "name")
    want = hits.join(names, "area_id").groupBy("name").agg(F.count("*").alias("allegation_cnt"))
    assert_same_rows(spark_rows(final), spark_rows(want))


def test_complaint_dedupe_delivers_each_crid_once(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    write = _chunked_copy(spark, odd_dir, src, "allegations", "incident_date")
    write(0)
    jobs.run_complaint_dedupe(spark, src, out)
    write(1)
    write(2)
    # Repeats arrive again after the restart.
    write(0)
    got = jobs.run_complaint_dedupe(spark, src, out)
    raw = read_table(spark, odd_dir, "allegations")
    assert got.count() == got.select("crid").distinct().count() == raw.select("crid").distinct().count()


def test_daily_on_duty_closes_days(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    for name in ("areas", "police_units"):
        read_table(spark, odd_dir, name).write.parquet(os.path.join(src, f"{name}.parquet"))
    write = _chunked_copy(spark, odd_dir, src, "attendance", "officer_id")
    for i in range(3):
        write(i)
    days = jobs.run_daily_on_duty(spark, src, out, lateness="3 days")
    rows = days.collect()
    assert rows
    assert len({(r.local_date, r.name) for r in rows}) == len(rows)
    # Every emitted day matches a batch computation over the same local day.
    a = read_table(spark, odd_dir, "attendance").where("present_for_duty AND start_timestamp IS NOT NULL")
    from patrolstat.functions.columns import elapsed_hours, local_date

    batch = (
        a.select(local_date("start_timestamp").alias("local_date"), F.col("unit").try_cast("int").alias("unit_num"),
                 elapsed_hours("start_timestamp", "end_timestamp").alias("h"))
        .groupBy("local_date", "unit_num").agg(F.count("*").alias("n"))
    )
    want = {(r.local_date, r.unit_num): r.n for r in batch.collect()}
    for r in rows:
        assert r.n_shifts == want[(r.local_date, r.unit_num)]


def test_daily_on_duty_does_not_depend_on_files(spark, odd_dir, tmp_path):
    rows = read_table(spark, odd_dir, "attendance")
    results = []
    for files in (1, 6):
        src = str(tmp_path / f"src{files}")
        for name in ("areas", "police_units"):
            read_table(spark, odd_dir, name).write.parquet(f"{src}/{name}.parquet")
        rows.repartition(files).write.parquet(f"{src}/attendance.parquet")
        days = jobs.run_daily_on_duty(spark, src, str(tmp_path / f"out{files}"))
        results.append({(r.local_date, r.unit_num): (round(r.on_duty_hours or 0, 6), r.n_shifts) for r in days.collect()})
    assert results[0] == results[1] and results[0]
    # A row for a day that is closed already, made up for the test, comes too late.
    late = rows.where("present_for_duty").orderBy("start_timestamp").where("start_timestamp is not null").limit(1)
    late.write.mode("append").parquet(f"{tmp_path}/src1/attendance.parquet")
    again = jobs.run_daily_on_duty(spark, f"{tmp_path}/src1", f"{tmp_path}/out1")
    assert {(r.local_date, r.unit_num): (round(r.on_duty_hours or 0, 6), r.n_shifts) for r in again.collect()} == results[0]


def test_local_day_start_is_midnight(spark):
    df = spark.createDataFrame([("2021-03-14 07:30:00",), ("2021-07-01 04:59:59",)], "s string").select(
        F.to_timestamp("s").alias("ts")
    )
    got = [r.m for r in df.select(F.unix_seconds(jobs.local_day_start("ts")).alias("m")).collect()]
    # 07:30 UTC on 14 March 2021 is 01:30 CST, so the local day began at 06:00 UTC;
    # 04:59:59 UTC on 1 July is 23:59:59 CDT on 30 June, whose day began at 05:00 UTC.
    assert got == [1615701600, 1625029200]


def test_stream_results_match_sql(spark, mid_dir):
    from tests.oracle import check_against_sql

    check_against_sql(jobs.attendance_stream_officer_hours(spark, mid_dir), mid_dir,
                      jobs.ATTENDANCE_STREAM_OFFICER_HOURS_SQL)
    check_against_sql(jobs.complaint_stream_district_counts(spark, mid_dir), mid_dir,
                      jobs.COMPLAINT_STREAM_DISTRICT_COUNTS_SQL)
    check_against_sql(jobs.allegation_stream_dedupe(spark, mid_dir), mid_dir, jobs.ALLEGATION_STREAM_DEDUPE_SQL)
