"""Duty periods, strength and rates, compared with plain versions and SQL."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from patrolstat.functions.poisson import poisson_tail
from patrolstat.operators.intervals import events_in_intervals
from patrolstat.plans import duty, quality
from patrolstat.plans.geography import district_area_sqmi
from patrolstat.sources.tables import SCHEMAS, Tables, read_table
from tests.oracle import check_against_sql

CITY = ZoneInfo("America/Chicago")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(column):
    return F.unix_micros(column).alias(column)


def at(us):
    return EPOCH + timedelta(microseconds=us)


def write_tables(spark, folder, shifts, complaints=(), links=()):
    """Tables of shifts (officer, unit, start, end), made up for the test, with times given in UTC as text."""
    rows = [(officer, unit, 1, start, end, True) for officer, unit, start, end in shifts]
    text = "officer_id long, unit string, unit_id int, start_timestamp string, end_timestamp string, present_for_duty boolean"
    for name, data, schema in (
        ("attendance", rows, text),
        ("allegations", [(c, time, None) for c, time in complaints], "crid string, incident_date string, point struct<x: double, y: double>"),
        ("officer_allegations", list(links), "allegation_id string, officer_id long"),
    ):
        table = spark.createDataFrame(data, schema)
        table.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_shifts(spark, odd_dir):
    """(officer, unit, start, end) in microseconds of the shifts that count."""
    rows = quality.clean_attendance(read_table(spark, odd_dir, "attendance"))[0].where("present_for_duty and hours > 0")
    return [tuple(r) for r in rows.select("officer_id", "unit", micros("start_timestamp"), micros("end_timestamp")).collect()]


def test_periods_match_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        check_against_sql(duty.duty_period_build(spark, folder), folder, duty.DUTY_PERIOD_BUILD_SQL)


def test_periods_never_touch_and_keep_all_shifts(spark, odd_dir, odd_shifts):
    rows = duty.duty_period_build(spark, odd_dir).select("*", micros("period_start").alias("a"), micros("period_end").alias("b")).collect()
    by_officer = defaultdict(list)
    for r in rows:
        by_officer[r.officer_id].append((r.a, r.b))
        assert r.hours <= r.shift_hours + 1e-9
    assert all(x[1] < y[0] for periods in by_officer.values() for x, y in zip(sorted(periods), sorted(periods)[1:]))
    assert sum(r.n_shifts for r in rows) == len(odd_shifts)


def test_touching_shifts_are_one_period(spark, tmp_path):
    shifts = [(1, "001", f"2015-05-05 {a}:00:00", f"2015-05-05 {b}:00:00") for a, b in (("06", "14"), ("13", "15"), ("15", "16"))]
    shifts += [(1, "002", "2015-05-05 16:00:01", "2015-05-09 01:00:00"), (1, "001", "2015-05-07 01:00:00", "2015-05-07 02:00:00")]
    got = duty.duty_period_build(spark, write_tables(spark, tmp_path, [*shifts, shifts[0]])).orderBy("period_start").collect()
    assert [(r.hours, r.n_shifts, r.shift_hours) for r in got][0] == (10.0, 3, 11.0)
    assert [r.n_shifts for r in got] == [3, 2]


def test_hours_of_the_week_match_a_plain_division(spark, odd_dir, odd_shifts):
    worked, step = Counter(), 3_600_000_000
    for _, unit, a, b in odd_shifts:
        while a < b:
            until = min(b, (a // step + 1) * step)
            local = at(a).astimezone(CITY)
            worked[unit, local.isoweekday(), local.hour] += until - a
            a = until
    t = Tables(spark, odd_dir)
    times = {r.crid: r.t for r in t.allegations.where("incident_date is not null").select("crid", micros("incident_date").alias("t")).collect()}
    shifts, cases = defaultdict(list), Counter()
    for officer, unit, a, b in odd_shifts:
        shifts[officer].append((unit, a, b))
    for crid, officer in {tuple(r) for r in t.officer_allegations.select("allegation_id", "officer_id").collect()}:
        for unit, a, b in shifts[officer]:
            if crid in times and a <= times[crid] <= b:
                local = at(times[crid]).astimezone(CITY)
                cases[unit, local.isoweekday(), local.hour] += 1
    got = {(r.unit, r.weekday, r.hour): r for r in duty.duty_hour_complaint_rate(spark, odd_dir).collect()}
    assert got.keys() == worked.keys() | cases.keys() and sum(cases.values()) > 0
    for key, row in got.items():
        assert row.duty_hours == pytest.approx(worked[key] / step) and row.n_complaints == cases[key]
        assert row.per_1000_hours == (pytest.approx(1000 * cases[key] * step / worked[key]) if worked[key] else None)


def test_clock_changes(spark, tmp_path):
    """In 2015, clocks went forward on 8 March at 08:00 UTC and back on 1 November at 07:00 UTC."""
    shifts = [(1, "007", "2015-03-08 07:30:00", "2015-03-08 09:30:00"), (2, "008", "2015-11-01 05:30:00", "2015-11-01 08:30:00")]
    folder = write_tables(spark, tmp_path, shifts, [("c", "2015-11-01 08:30:00"), ("c", "2015-11-01 08:30:00")], [("c", 2), ("c", 2), ("c", None)])
    got = {(r.unit, r.hour): (r.duty_hours, r.n_complaints) for r in duty.duty_hour_complaint_rate(spark, folder).collect()}
    assert got == {("007", 1): (0.5, 0), ("007", 3): (1.0, 0), ("007", 4): (0.5, 0), ("008", 0): (0.5, 0), ("008", 1): (2.0, 0), ("008", 2): (0.5, 1)}
    days = {r.unit: r.mean_officers for r in duty.unit_daily_strength_job(spark, folder).collect()}
    assert days == {"007": pytest.approx(2 / 23), "008": pytest.approx(3 / 25)}


def test_daily_strength_matches_a_plain_count(spark, odd_dir, odd_shifts):
    units = defaultdict(lambda: defaultdict(list))
    for officer, unit, a, b in odd_shifts:
        units[unit][officer].append((a, b))
    want = {}
    for unit, officers in units.items():
        changes = Counter()
        for own in officers.values():
            depth = Counter()
            for a, b in own:
                depth[a] += 1
                depth[b] -= 1
            n = 0
            for time in sorted(depth):
                changes[time] += (n + depth[time] > 0) - (n > 0)
                n += depth[time]
        day, last, times, n = at(min(changes)).astimezone(CITY).date(), max(changes), sorted(changes), 0
        k = 0
        while times[k] < last or n:
            start, stop = (int((datetime(d.year, d.month, d.day, tzinfo=CITY) - EPOCH) / timedelta(microseconds=1)) for d in (day, day + timedelta(1)))
            steps = [(start, n)]
            while k < len(times) and times[k] < stop:
                n += changes[times[k]]
                steps = [s for s in steps if s[0] != times[k]] + [(times[k], n)]
                k += 1
            most = max(s[1] for s in steps)
            if most:
                area = sum(c * (until - time) for (time, c), (until, _) in zip(steps, [*steps[1:], (stop, 0)]))
                want[unit, day] = (min(s[1] for s in steps), most, next(s[0] for s in steps if s[1] == most), pytest.approx(area / (stop - start)))
            day += timedelta(1)
            if k == len(times):
                break
    rows = duty.unit_daily_strength_job(spark, odd_dir).select("*", micros("peak_start").alias("peak")).collect()
    assert {(r.unit, r.local_date): (r.min_officers, r.max_officers, r.peak, r.mean_officers) for r in rows} == want


def test_two_officers_in_turn(spark, tmp_path):
    shifts = [(1, "001", "2015-05-05 11:00:00", "2015-05-05 19:00:00"), (2, "001", "2015-05-05 19:00:00", "2015-05-06 03:00:00")]
    (row,) = duty.unit_daily_strength_job(spark, write_tables(spark, tmp_path, shifts)).select("*", F.unix_seconds("peak_start").alias("s")).collect()
    assert (row.min_officers, row.max_officers, at(row.s * 10**6).hour, row.mean_officers) == (0, 1, 11, pytest.approx(2 / 3))


def test_daily_strength_over_a_change_of_week(spark, tmp_path):
    """10 May 2015 was a Sunday.  A row without an officer and a repeated row, both made up, change nothing."""
    shifts = [(1, "001", "2015-05-09 12:00:00", "2015-05-12 12:00:00"), *[(1, "001", "2015-05-10 20:00:00", "2015-05-11 20:00:00")] * 2]
    shifts.append((None, "001", "2015-05-10 12:00:00", "2015-05-20 20:00:00"))
    days = duty.unit_daily_strength_job(spark, write_tables(spark, tmp_path, shifts))
    # One exchange finds repeated rows, the other brings together what a unit has in a week.
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    got = {r.local_date.day: (r.min_officers, r.max_officers, r.mean_officers) for r in days.collect()}
    assert got == {9: (0, 1, pytest.approx(17 / 24)), 10: (1, 1, 1.0), 11: (1, 1, 1.0), 12: (0, 1, pytest.approx(7 / 24))}


def test_presence_range_matches_a_plain_version(spark, mid_dir):
    shifts = quality.clean_attendance(read_table(spark, mid_dir, "attendance"))[0].where("present_for_duty and hours is not null")
    daily, days = Counter(), set()
    for r in shifts.select("unit", "hours", micros("start_timestamp").alias("a")).collect():
        day = at(r.a).astimezone(CITY).date()
        days.add(day)
        daily[int(r.unit), day] += r.hours
    units = {unit for unit, _ in daily}
    got = {r.name: r for r in duty.district_presence_range_job(spark, mid_dir).collect()}
    districts = {r.name: r.area for r in district_area_sqmi(spark, mid_dir).collect() if r.name[:-2].isdigit() and int(r.name[:-2]) in units}
    assert got.keys() == districts.keys() and got
    for name, area in districts.items():
        density = sorted(daily[int(name[:-2]), day] / 8 / area for day in days)
        picked = [density[-(-len(days) * p // 100) - 1] for p in (10, 50, 90)]
        assert [got[name].n_days, got[name].mean_density, got[name].p10, got[name].p50, got[name].p90] == [
            len(days), *[pytest.approx(x) for x in (sum(density) / len(days), *picked)]
        ]


def test_expected_and_observed_complaints_have_equal_totals(spark, mid_dir):
    rows = duty.duty_adjusted_complaints_job(spark, mid_dir).collect()
    assert sum(r.observed for r in rows) == pytest.approx(sum(r.expected for r in rows)) and sum(r.observed for r in rows) > 0
    assert all(0 <= r.p_value <= 1 and (r.p_value == 1) >= (r.observed == 0) for r in rows)


def test_expected_complaints_follow_hours(spark, tmp_path):
    shifts = [(1, "001", "2015-05-05 06:00:00", "2015-05-05 09:00:00"), (2, "001", "2015-05-05 06:00:00", "2015-05-05 07:00:00"), (3, "002", "2015-05-05 06:00:00", "2015-05-05 07:00:00")]
    shifts.append((1, "001", "2015-05-05 06:30:00", "2015-05-05 06:30:00"))
    complaints = [("a", "2015-05-05 06:10:00"), ("b", "2015-05-05 07:00:00"), ("late", "2015-05-06 07:00:00")]
    folder = write_tables(spark, tmp_path, shifts, complaints, [("a", 1), ("a", 2), ("b", 2), ("b", 2), ("late", 1), ("b", 3)])
    got = {r.officer_id: (r.duty_hours, r.observed, r.expected, r.ratio) for r in duty.duty_adjusted_complaints_job(spark, folder).collect()}
    assert got == {1: (3.0, 1, 2.25, pytest.approx(4 / 9)), 2: (1.0, 2, 0.75, pytest.approx(8 / 3)), 3: (1.0, 1, 1.0, 1.0)}


def test_hours_and_complaints_are_counted_from_one_clean_table(spark, tmp_path, monkeypatch):
    """Made-up rows: a repeated shift, one without an officer, and one of long ago."""
    tables = []

    def join(events, intervals, *columns):
        tables.append(intervals)
        return events_in_intervals(events, intervals, *columns)

    monkeypatch.setattr(duty, "events_in_intervals", join)
    shifts = [*[(1, "001", "2015-05-05 06:00:00", "2015-05-05 09:00:00")] * 2, (None, "001", "2015-05-05 06:00:00", "2015-05-05 07:00:00")]
    shifts.append((2, "002", "1850-05-05 06:00:00", "1850-05-05 08:00:00"))
    folder = write_tables(spark, tmp_path, shifts, [("a", "2015-05-05 06:10:00")], [("a", 1), ("a", None)])
    got = {r.officer_id: (r.duty_hours, r.observed, r.expected) for r in duty.duty_adjusted_complaints_job(spark, folder).collect()}
    assert got == {1: (3.0, 1, 0.75), None: (1.0, 0, 0.25), 2: (2.0, 0, 0.0)}
    rates = {(r.weekday, r.hour): (r.duty_hours, r.n_complaints) for r in duty.duty_hour_complaint_rate(spark, folder).where("unit = '001'").collect()}
    assert rates == {(2, 1): (2.0, 1), (2, 2): (1.0, 0), (2, 3): (1.0, 0)}
    assert ["Exchange" in table._jdf.queryExecution().executedPlan().toString() for table in tables] == [False, False]


def test_poisson_tail(spark):
    cases = [(k, m) for k in (0, 1, 2, 3, 10, 40, 200, 1000) for m in (0.0, 1e-9, 0.3, 2.0, 3.0, 39.5, 180.0, 1000.0)]
    got = spark.createDataFrame(cases, "k long, m double").select("k", "m", poisson_tail("k", "m").alias("p")).collect()
    for k, m, p in got:
        terms = [math.exp(i * math.log(m) - m - math.lgamma(i + 1)) if m else float(i == 0) for i in range(4000)]
        want = math.fsum(terms[k:]) if k > m else 1 - math.fsum(terms[:k])
        assert p == pytest.approx(want, rel=1e-9, abs=1e-300), (k, m)


def test_merging_is_shared_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    from patrolstat import session
    from patrolstat.operators.intervals import merged_intervals

    # Made-up shifts that touch: one period an officer.
    at = "timestamp'2015-01-01 00:00:00' + make_interval(0, 0, 0, 0, int(id % 10) * 8"
    shifts = spark.range(400).selectExpr("id DIV 10 AS officer", f"{at}) AS start", f"{at} + 8) AS end")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    assert session.task_count(shifts) == 9
    merged = merged_intervals(shifts, ["officer"], "start", "end", tasks=session.task_count(shifts))
    rows = merged.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 40 and len({r.task for r in rows}) > 4
