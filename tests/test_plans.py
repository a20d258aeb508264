"""Physical-plan checks: no Python evaluation and no nested-loop or cartesian joins.

Every analysis below is planned (not run) on the smallest data folder and
its formatted plan is inspected.
"""

import contextlib
import io

import pytest

from patrolstat.plans import composition, geography, presence, quality, staffing, workload

LAZY = [
    staffing.district_population,
    staffing.officers_per_capita,
    staffing.district_staffing_rank,
    staffing.district_race_population,
    staffing.max_district_race_mix,
    staffing.min_district_race_mix,
    staffing.typical_district_race_mix,
    workload.shift_lengths,
    workload.officer_yearly_hours,
    workload.officer_yearly_hours_present_only,
    workload.officer_years_multi_unit,
    workload.officer_hours_histogram,
    workload.unit_yearly_hours,
    workload.hours_per_resident,
    workload.hours_vs_staffing,
    workload.hours_vs_staffing_by_unit,
    workload.district_daily_hours,
    workload.complaints_in_shifts,
    workload.officer_shift_overlaps,
    workload.on_duty_allegations,
    workload.hours_and_allegations,
    workload.hours_and_allegations_by_unit,
    workload.officer_nonnull_counts,
    workload.officer_model_table,
    geography.complaints_in_areas,
    geography.district_complaint_rate,
    geography.district_complaint_rate_by_year,
    geography.district_polygons,
    geography.area_geojson,
    geography.area_reprojected,
    geography.district_area_sqmi,
    geography.district_area_equal_area,
    geography.district_density,
    geography.presence_summary,
    composition.officer_race_pct,
    composition.officer_race_pivot,
    composition.officer_race_geometry,
    composition.resident_race_pct,
    presence.lognormal_density,
    presence.quantile_dots,
    presence.dotplot_stacks,
    quality.raw_table_profile,
    quality.approx_distinct_officers_unit_year,
    quality.approx_shift_hours_quantiles,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "NestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ for q in LAZY])
def test_plan_has_no_python_or_nested_loop(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__} plans a {word}"


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(workload.unit_yearly_hours(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(present_for_duty,true)" in line for line in pushed)
    assert any("EqualTo(area_type,police-districts)" in line for line in pushed)
    attendance_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "present_for_duty" in line]
    assert attendance_schema and "officer_id" not in attendance_schema[0]
