import pytest

from patrolstat.plans import workload as w
from tests.oracle import check_against_sql

CASES = [
    (w.shift_lengths, w.SHIFT_LENGTHS_SQL),
    (w.officer_yearly_hours, w.OFFICER_YEARLY_HOURS_SQL),
    (w.officer_yearly_hours_present_only, w.OFFICER_YEARLY_HOURS_PRESENT_ONLY_SQL),
    (w.officer_years_multi_unit, w.OFFICER_YEARS_MULTI_UNIT_SQL),
    (w.unit_yearly_hours, w.UNIT_YEARLY_HOURS_SQL),
    (w.hours_per_resident, w.HOURS_PER_RESIDENT_SQL),
    (w.hours_vs_staffing, w.HOURS_VS_STAFFING_SQL),
    (w.hours_vs_staffing_by_unit, w.HOURS_VS_STAFFING_BY_UNIT_SQL),
    (w.district_daily_hours, w.DISTRICT_DAILY_HOURS_SQL),
    (w.complaints_in_shifts, w.COMPLAINTS_IN_SHIFTS_SQL),
    (w.officer_shift_overlaps, w.OFFICER_SHIFT_OVERLAPS_SQL),
    (w.on_duty_allegations, w.ON_DUTY_ALLEGATIONS_SQL),
    (w.hours_and_allegations, w.HOURS_AND_ALLEGATIONS_SQL),
    (w.hours_and_allegations_by_unit, w.HOURS_AND_ALLEGATIONS_BY_UNIT_SQL),
    (w.officer_nonnull_counts, w.OFFICER_NONNULL_COUNTS_SQL),
    (w.officer_model_table, w.OFFICER_MODEL_TABLE_SQL),
    (w.officer_model_preview, w.OFFICER_MODEL_PREVIEW_SQL),
    (w.officer_hours_histogram, w.OFFICER_HOURS_HISTOGRAM_SQL),
    (w.allegation_count_histogram, w.ALLEGATION_COUNT_HISTOGRAM_SQL),
    (w.allegation_count_nonnull_counts, w.ALLEGATION_COUNT_NONNULL_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, query, sql):
    check_against_sql(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(query(spark, odd_dir), odd_dir, sql)


def test_overlap_counts_match_brute_force(spark):
    from datetime import datetime, timedelta

    from patrolstat.operators.intervals import overlap_counts

    t0 = datetime(2015, 3, 1, 6, 0)

    def h(x):
        return t0 + timedelta(hours=x)

    # Made-up shifts: copies, touching ends, long shifts, bad rows, other officers.
    rows = [
        (1, "a", h(0), h(8)),
        (1, "a", h(0), h(8)),
        (1, "b", h(8), h(16)),
        (1, "a", h(30), h(38)),
        (1, "a", h(37), h(40)),
        (1, "c", h(-200), h(300)),
        (1, "a", h(500), h(510)),
        (1, "a", h(520), None),
        (1, "a", h(600), h(590)),
        (2, "a", h(0), h(8)),
        (2, "a", h(100), h(400)),
        (2, "a", h(390), h(392)),
        (3, "a", h(0), h(2)),
    ]
    df = spark.createDataFrame(rows, "officer_id long, unit string, start_timestamp timestamp, end_timestamp timestamp")
    got = {
        (r.officer_id, r.unit, r.start_timestamp, r.end_timestamp): (r.n_rows, r.n_overlapping)
        for r in overlap_counts(df, "officer_id", "start_timestamp", "end_timestamp", others=("unit",)).collect()
    }
    valid = [r for r in rows if r[3] is not None and r[2] <= r[3]]
    want = {}
    for r in set(valid):
        copies = valid.count(r)
        others = sum(
            1 for s in valid if s != r and s[0] == r[0] and r[2] <= s[3] and s[2] <= r[3]
        )
        want[r] = (copies, copies - 1 + others)
    assert got == want
    # The long shift overlaps every other valid shift of officer 1 but the last.
    assert got[(1, "c", h(-200), h(300))] == (1, 5)


def test_events_match_intervals_of_any_length(spark):
    from datetime import datetime, timedelta

    from patrolstat.operators.intervals import events_in_intervals

    t0 = datetime(1969, 12, 20, 6, 0)

    def h(x):
        return t0 + timedelta(hours=x)

    # Made-up shifts of hours, weeks, months, years and centuries, and events at and next to their ends.
    lengths = [0, 8, 30, 24 * 21, 24 * 63, 24 * 64, 24 * 65, 24 * 400, 24 * 365 * 12, 24 * 365 * 300]
    shifts = [(k % 2, k, h(7 * k), h(7 * k + n)) for k, n in enumerate(lengths)]
    shifts += [(0, 90, h(5), h(4)), (0, 91, None, h(4)), (0, 92, h(4), None), (None, 93, h(0), h(9))]
    times = {t + timedelta(microseconds=d) for s in shifts for t in s[2:] if t for d in (-1, 0, 1)}
    events = [(k, t) for k in (0, 1, None) for t in [*times, None]]
    got = events_in_intervals(
        spark.createDataFrame(events, "officer long, at timestamp"),
        spark.createDataFrame(shifts, "officer long, shift long, start timestamp, end timestamp"),
        "officer", "at", "start", "end",
    )
    want = [
        (k, t, s) for k, t in events for officer, s, a, b in shifts
        if None not in (k, t, a, b) and k == officer and a <= t <= b
    ]
    assert sorted(tuple(r) for r in got.select("officer", "at", "shift").collect()) == sorted(want)
    assert len(want) > 100


def test_night_shifts_are_seldom_filed_twice(spark):
    from patrolstat.operators.intervals import _filed

    # A year of made-up shifts from 20:00 to 04:00.
    night = "timestamp'2015-01-01 20:00:00' + make_interval(0, 0, 0, int(id)"
    shifts = spark.range(365).selectExpr(f"{night}) AS start", f"{night}, 8) AS end")
    assert 365 <= _filed(shifts, "start", "end", 4).count() < 400


def test_overlaps_are_counted_where_the_shifts_were_dealt(spark):
    from patrolstat.operators.intervals import overlap_counts

    # Made-up shifts of ten hours, one every six, over two years: each overlaps the one before and after.
    at = "timestamp'2015-01-01 00:00:00' + make_interval(0, 0, 0, 0, int(id) * 6"
    shifts = spark.range(3000).selectExpr("id DIV 3000 AS officer", f"{at}) AS start", f"{at} + 10) AS end")
    counts = overlap_counts(shifts, "officer", "start", "end", tasks=5)
    assert {(r.n_overlapping, r["count"]) for r in counts.groupBy("n_overlapping").count().collect()} == {(1, 2), (2, 2998)}
    # The rows are dealt out once (the plan names that twice and reuses it), then only totals and results.
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 and plan.count("Exchange hashpartitioning") <= 5


def test_feature_export_keeps_text_as_stored(spark, small_dir):
    exported = w.officer_feature_export(spark, small_dir)
    features = w.officer_features_of(w.Tables(spark, small_dir))
    assert exported.exceptAll(features).isEmpty() and features.exceptAll(exported).isEmpty()
