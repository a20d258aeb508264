"""Workload: duty hours from attendance and complaints that fall on duty.

``attendance`` is the largest table (one row per recorded shift).  Every
analysis here reduces it by a grouped aggregation first -- Spark combines
partial sums map-side, so the hot unit and busy officers shrink to one
partial row per task before any shuffle -- and only then meets the small
district tables.

Time rules used throughout:

* a shift belongs wholly to the calendar year of its start in the city's
  local time zone;
* hours are ``end - start`` in hours, null when either end is missing and
  negative when the end precedes the start;
* a yearly mean is taken over the years present (absent years are not
  zeros).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.columns import elapsed_hours, local_year, ordinal_number, ratio, text_to_int
from patrolstat.operators.intervals import events_in_intervals, overlap_counts
from patrolstat.operators.relational import histogram, nonnull_counts
from patrolstat.plans.staffing import (
    DISTRICT_POPULATION_SQL,
    OFFICERS_PER_CAPITA_SQL,
    district_population_of,
    officers_per_capita_of,
)
from patrolstat.session import fresh_path, stored, task_count
from patrolstat.sources.files import read_headerless_csv, write_headerless_csv
from patrolstat.sources.tables import Tables

# ---------------------------------------------------------------- shift rows


def shift_lengths_of(t: Tables) -> DataFrame:
    a = t.attendance
    return a.select(
        "officer_id",
        "unit",
        local_year("start_timestamp").alias("start_year"),
        elapsed_hours("start_timestamp", "end_timestamp").alias("length"),
        "start_timestamp",
        "end_timestamp",
    )


def shift_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local start year and length in hours of every attendance row."""
    return shift_lengths_of(Tables(spark, data_dir))


SHIFT_LENGTHS_SQL = """
SELECT officer_id, unit,
       CAST(year(timezone('America/Chicago', start_timestamp)) AS INTEGER) AS start_year,
       CAST(epoch_us(end_timestamp) - epoch_us(start_timestamp) AS DOUBLE) / 3600000000.0 AS length,
       start_timestamp, end_timestamp
FROM attendance
"""


def _yearly_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("officer_id", "unit", "start_year").agg(
        F.sum("length").alias("hours_worked_by_oid_in_yr"),
        F.count(F.lit(1)).alias("total_num_shifts"),
    )


def officer_yearly_hours_of(t: Tables) -> DataFrame:
    return _yearly_hours(shift_lengths_of(t))


def officer_yearly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and shift rows per officer, unit and local year (all rows count)."""
    return officer_yearly_hours_of(Tables(spark, data_dir))


OFFICER_YEARLY_HOURS_SQL = f"""
SELECT officer_id, unit, start_year, sum(length) AS hours_worked_by_oid_in_yr,
       count(*) AS total_num_shifts
FROM ({SHIFT_LENGTHS_SQL}) GROUP BY officer_id, unit, start_year
"""


def officer_yearly_hours_present_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """As officer_yearly_hours, counting only shifts present for duty."""
    t = Tables(spark, data_dir)
    a = t.attendance.where(F.col("present_for_duty"))
    rows = a.select(
        "officer_id",
        "unit",
        local_year("start_timestamp").alias("start_year"),
        elapsed_hours("start_timestamp", "end_timestamp").alias("length"),
    )
    return _yearly_hours(rows)


OFFICER_YEARLY_HOURS_PRESENT_ONLY_SQL = f"""
SELECT officer_id, unit, start_year, sum(length) AS hours_worked_by_oid_in_yr,
       count(*) AS total_num_shifts
FROM ({SHIFT_LENGTHS_SQL.replace('FROM attendance', 'FROM attendance WHERE present_for_duty')})
GROUP BY officer_id, unit, start_year
"""


def officer_years_multi_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officer-years whose hours are spread over more than one unit.

    The yearly table already has one row per unit, so counting its rows per
    officer-year counts distinct units without a distinct aggregate.
    """
    yearly = officer_yearly_hours_of(Tables(spark, data_dir)).where(F.col("start_year").isNotNull())
    return (
        yearly.groupBy("officer_id", "start_year")
        .agg(F.count(F.lit(1)).alias("n_units"), F.sum("hours_worked_by_oid_in_yr").alias("total_hours"))
        .where(F.col("n_units") > 1)
    )


OFFICER_YEARS_MULTI_UNIT_SQL = f"""
SELECT officer_id, start_year, count(DISTINCT unit) AS n_units, sum(hours_worked_by_oid_in_yr) AS total_hours
FROM ({OFFICER_YEARLY_HOURS_SQL}) WHERE start_year IS NOT NULL
GROUP BY officer_id, start_year HAVING count(DISTINCT unit) > 1
"""


def officer_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of yearly hours per officer, unit and year in 30 equal bins."""
    yearly = officer_yearly_hours_of(Tables(spark, data_dir)).select("hours_worked_by_oid_in_yr")
    return histogram(stored(yearly, "histogram"), "hours_worked_by_oid_in_yr", bins=30)


def _histogram_sql(column: str, rows: str) -> str:
    return f"""
WITH v AS (SELECT {column} AS v FROM ({rows})
           WHERE {column} IS NOT NULL),
r0 AS (SELECT min(v) AS a, max(v) AS b FROM v),
r AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo0, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi0 FROM r0),
c AS (SELECT least(CAST(floor((v.v - r.lo0) * 30.0 / (r.hi0 - r.lo0)) AS INTEGER) + 1, 30) AS bin, count(*) AS n
      FROM v, r GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT g.bin, r.lo0 + (g.bin - 1) * ((r.hi0 - r.lo0) / 30.0) AS lo, r.lo0 + g.bin * ((r.hi0 - r.lo0) / 30.0) AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


OFFICER_HOURS_HISTOGRAM_SQL = _histogram_sql("hours_worked_by_oid_in_yr", OFFICER_YEARLY_HOURS_SQL)


# ------------------------------------------------------- district-level hours


def _present_hours(t: Tables) -> DataFrame:
    a = t.attendance.where(F.col("present_for_duty"))
    return a.select(
        text_to_int("unit").alias("unit"),
        "unit_id",
        local_year("start_timestamp").alias("year"),
        elapsed_hours("start_timestamp", "end_timestamp").alias("hours"),
    )


def _mean_yearly(rows: DataFrame, key: str) -> DataFrame:
    yearly = rows.groupBy(key, "year").agg(F.sum("hours").alias("total"))
    return yearly.groupBy(key).agg(F.avg("total").alias("avg_hr_yr"))


def unit_yearly_hours_of(t: Tables) -> DataFrame:
    means = _mean_yearly(_present_hours(t).where(F.col("unit").isNotNull()), "unit")
    pop = district_population_of(t).select(F.col("unit_num").alias("unit"), "population")
    return means.join(pop, "unit").select("unit", "avg_hr_yr", "population")


def unit_yearly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly on-duty hours per district, keyed on the unit number worked."""
    return unit_yearly_hours_of(Tables(spark, data_dir))


_PRESENT_HOURS_SQL = """
SELECT TRY_CAST(unit AS INTEGER) AS unit, unit_id,
       CAST(year(timezone('America/Chicago', start_timestamp)) AS INTEGER) AS year,
       CAST(epoch_us(end_timestamp) - epoch_us(start_timestamp) AS DOUBLE) / 3600000000.0 AS hours
FROM attendance WHERE present_for_duty
"""

def _with_dp(sql: str) -> str:
    return sql.replace("{dp}", DISTRICT_POPULATION_SQL)


UNIT_YEARLY_HOURS_SQL = _with_dp(f"""
WITH y AS (SELECT unit, year, sum(hours) AS total FROM ({_PRESENT_HOURS_SQL}) WHERE unit IS NOT NULL GROUP BY unit, year),
m AS (SELECT unit, avg(total) AS avg_hr_yr FROM y GROUP BY unit),
dp AS (SELECT * FROM ({{dp}}))
SELECT m.unit, m.avg_hr_yr, dp.population FROM m JOIN dp ON dp.unit_num = m.unit
""")


def hours_per_resident_of(t: Tables) -> DataFrame:
    return unit_yearly_hours_of(t).withColumn("avg_hr_per_person_yr", ratio("avg_hr_yr", "population"))


def hours_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly on-duty hours per resident of each district, highest first."""
    return hours_per_resident_of(Tables(spark, data_dir)).orderBy(F.col("avg_hr_per_person_yr").desc_nulls_last())


HOURS_PER_RESIDENT_SQL = f"""
SELECT unit, avg_hr_yr, population, avg_hr_yr / population AS avg_hr_per_person_yr
FROM ({UNIT_YEARLY_HOURS_SQL}) ORDER BY avg_hr_per_person_yr DESC
"""


def _hours_vs_rates(hours: DataFrame, rates: DataFrame, on) -> DataFrame:
    return hours.join(rates, on).select(
        "unit",
        "avg_hr_yr",
        hours["population"],
        "officers_per_capita",
        "avg_hr_per_person_yr",
        ratio("avg_hr_yr", "officers_per_capita").alias("hr_per_o_capita"),
        ratio("avg_hr_yr", "officers_per_10k_civ").alias("hr_per_off_10k"),
    )


def hours_vs_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hours against the staffing rates of the district of equal population.

    Districts are matched on population, so districts of equal size
    cross-match; ``hours_vs_staffing_by_unit`` matches on district number.
    """
    t = Tables(spark, data_dir)
    hours = hours_per_resident_of(t)
    rates = officers_per_capita_of(t, with_polygon=False).select(
        F.col("population").alias("r_population"), "officers_per_capita", "officers_per_10k_civ"
    )
    return _hours_vs_rates(hours, rates, hours["population"] == rates["r_population"])


def hours_vs_staffing_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hours against the staffing rates of the same district number."""
    t = Tables(spark, data_dir)
    hours = hours_per_resident_of(t)
    rates = officers_per_capita_of(t, with_polygon=False).select(
        ordinal_number("name").alias("r_unit"), "officers_per_capita", "officers_per_10k_civ"
    )
    return _hours_vs_rates(hours, rates, hours["unit"] == rates["r_unit"])


def _hours_vs_sql(cond: str) -> str:
    return f"""
WITH h AS ({HOURS_PER_RESIDENT_SQL}), r AS ({OFFICERS_PER_CAPITA_SQL})
SELECT h.unit, h.avg_hr_yr, h.population, r.officers_per_capita, h.avg_hr_per_person_yr,
       h.avg_hr_yr / r.officers_per_capita AS hr_per_o_capita,
       h.avg_hr_yr / r.officers_per_10k_civ AS hr_per_off_10k
FROM h JOIN r ON {cond}
"""


HOURS_VS_STAFFING_SQL = _hours_vs_sql("h.population = r.population")
HOURS_VS_STAFFING_BY_UNIT_SQL = _hours_vs_sql(
    "h.unit = TRY_CAST(substr(r.name, 1, greatest(length(r.name) - 2, 0)) AS INTEGER)"
)


def district_daily_hours_of(t: Tables) -> DataFrame:
    means = _mean_yearly(_present_hours(t), "unit_id")
    units = t.police_units.select(
        F.col("id").alias("unit_id"), F.col("unit_name"), F.col("description").alias("unit_description")
    )
    return (
        means.join(district_population_of(t), "unit_id")
        .join(units, "unit_id")
        .select(
            "unit_id",
            "unit_num",
            "unit_name",
            "unit_description",
            "avg_hr_yr",
            "population",
            (F.col("avg_hr_yr") / F.lit(365.0)).alias("officer_hours_per_day"),
        )
    )


def district_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly on-duty hours per district keyed on unit id, and per day."""
    return district_daily_hours_of(Tables(spark, data_dir))


DISTRICT_DAILY_HOURS_SQL = _with_dp(f"""
WITH y AS (SELECT unit_id, year, sum(hours) AS total FROM ({_PRESENT_HOURS_SQL}) GROUP BY unit_id, year),
m AS (SELECT unit_id, avg(total) AS avg_hr_yr FROM y GROUP BY unit_id),
dp AS (SELECT * FROM ({{dp}}))
SELECT m.unit_id, dp.unit_num, u.unit_name, u.description AS unit_description, m.avg_hr_yr, dp.population,
       m.avg_hr_yr / 365.0 AS officer_hours_per_day
FROM m JOIN dp ON dp.unit_id = m.unit_id JOIN police_units u ON u.id = m.unit_id
""")

# --------------------------------------------------- complaints during shifts


def complaints_in_shifts_of(t: Tables) -> DataFrame:
    links = t.allegations.select("crid", "incident_date").join(
        t.officer_allegations.select(F.col("allegation_id").alias("crid"), "officer_id"), "crid"
    )
    shifts = t.attendance.where(F.col("present_for_duty")).select(
        "officer_id", "unit", "start_timestamp", "end_timestamp"
    )
    matched = events_in_intervals(links, shifts, "officer_id", "incident_date", "start_timestamp", "end_timestamp")
    return matched.select("crid", "officer_id", "unit", "start_timestamp", "end_timestamp", "incident_date")


def complaints_in_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complaint's named officer matched to every attended shift containing it."""
    return complaints_in_shifts_of(Tables(spark, data_dir))


COMPLAINTS_IN_SHIFTS_SQL = """
SELECT a.crid, l.officer_id, s.unit, s.start_timestamp, s.end_timestamp, a.incident_date
FROM allegations a JOIN officer_allegations l ON a.crid = l.allegation_id
JOIN attendance s ON s.officer_id = l.officer_id
WHERE s.present_for_duty AND s.start_timestamp <= a.incident_date AND a.incident_date <= s.end_timestamp
"""


def officer_shift_overlaps_of(t: Tables) -> DataFrame:
    shifts = t.attendance.where(F.col("present_for_duty")).select(
        "officer_id", "unit", "start_timestamp", "end_timestamp"
    )
    counted = overlap_counts(
        shifts, "officer_id", "start_timestamp", "end_timestamp", others=("unit",), tasks=task_count(t.attendance)
    )
    return counted.where(F.col("n_overlapping") > 0).select(
        "officer_id", "unit", "start_timestamp", "end_timestamp", "n_rows", "n_overlapping"
    )


def officer_shift_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended shifts that overlap another attended shift of the same officer.

    One row per distinct shift (officer, unit, start, end) with ``n_rows``,
    its number of copies, and ``n_overlapping``, how many other shift rows
    of the officer overlap it (ends inclusive).  A complaint inside such a
    shift is matched once per overlapping row, so these are the rows that
    make one complaint count more than once in the on-duty counts.
    """
    return officer_shift_overlaps_of(Tables(spark, data_dir))


# Brute force: every pair of the officer's distinct shifts.
OFFICER_SHIFT_OVERLAPS_SQL = """
WITH s AS (
  SELECT officer_id, unit, start_timestamp, end_timestamp, count(*) AS n_rows
  FROM attendance
  WHERE present_for_duty AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
    AND start_timestamp <= end_timestamp
  GROUP BY officer_id, unit, start_timestamp, end_timestamp),
o AS (
  SELECT a.officer_id, a.unit, a.start_timestamp, a.end_timestamp, sum(b.n_rows) AS w
  FROM s a JOIN s b ON a.officer_id = b.officer_id
   AND a.start_timestamp <= b.end_timestamp AND b.start_timestamp <= a.end_timestamp
   AND NOT (a.unit IS NOT DISTINCT FROM b.unit AND a.start_timestamp = b.start_timestamp
            AND a.end_timestamp = b.end_timestamp)
  GROUP BY a.officer_id, a.unit, a.start_timestamp, a.end_timestamp)
SELECT s.officer_id, s.unit, s.start_timestamp, s.end_timestamp, s.n_rows,
       CAST(s.n_rows - 1 + coalesce(o.w, 0) AS BIGINT) AS n_overlapping
FROM s LEFT JOIN o ON s.officer_id = o.officer_id AND s.unit IS NOT DISTINCT FROM o.unit
  AND s.start_timestamp = o.start_timestamp AND s.end_timestamp = o.end_timestamp
WHERE s.n_rows - 1 + coalesce(o.w, 0) > 0
"""


def on_duty_allegations_of(t: Tables) -> DataFrame:
    return (
        complaints_in_shifts_of(t)
        .groupBy("officer_id", "unit", local_year("incident_date").alias("incident_yr"))
        .agg(F.count(F.lit(1)).alias("case_counts"))
    )


def on_duty_allegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints inside an attended shift of the named officer, per officer, unit, year."""
    return on_duty_allegations_of(Tables(spark, data_dir))


ON_DUTY_ALLEGATIONS_SQL = f"""
SELECT officer_id, unit, CAST(year(timezone('America/Chicago', incident_date)) AS INTEGER) AS incident_yr,
       count(*) AS case_counts
FROM ({COMPLAINTS_IN_SHIFTS_SQL}) GROUP BY ALL
"""

# ------------------------------------------------------ officer feature table


def hours_and_allegations_of(t: Tables) -> DataFrame:
    h = officer_yearly_hours_of(t).alias("h")
    a = on_duty_allegations_of(t).alias("a")
    cond = (F.col("h.officer_id") == F.col("a.officer_id")) & (F.col("h.start_year") == F.col("a.incident_yr"))
    return h.join(a, cond, "full").select(
        F.col("h.officer_id").alias("officer_id"),
        F.col("a.unit").alias("unit"),
        F.col("h.start_year").alias("year"),
        F.col("h.hours_worked_by_oid_in_yr").alias("hours_worked_by_oid_in_yr"),
        F.col("h.total_num_shifts").alias("total_num_shifts"),
        F.coalesce(F.col("a.case_counts"), F.lit(0)).cast("long").alias("case_counts_clean"),
    )


def hours_and_allegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hours per officer aligned with on-duty complaint counts per officer-year.

    ``unit`` is not a join key, so an officer-year worked in several units
    pairs every hours row with every complaint row of that year; the unit
    shown is the complaint side's.  ``hours_and_allegations_by_unit`` keys
    on the unit as well.
    """
    return hours_and_allegations_of(Tables(spark, data_dir))


HOURS_AND_ALLEGATIONS_SQL = f"""
WITH h AS ({OFFICER_YEARLY_HOURS_SQL}), a AS ({ON_DUTY_ALLEGATIONS_SQL})
SELECT h.officer_id, a.unit, h.start_year AS year, h.hours_worked_by_oid_in_yr, h.total_num_shifts,
       CAST(coalesce(a.case_counts, 0) AS BIGINT) AS case_counts_clean
FROM h FULL OUTER JOIN a ON h.officer_id = a.officer_id AND h.start_year = a.incident_yr
"""


def hours_and_allegations_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hours and on-duty complaint counts per officer, year and unit."""
    t = Tables(spark, data_dir)
    h = officer_yearly_hours_of(t).alias("h")
    a = on_duty_allegations_of(t).alias("a")
    cond = (
        (F.col("h.officer_id") == F.col("a.officer_id"))
        & (F.col("h.start_year") == F.col("a.incident_yr"))
        & (F.col("h.unit") == F.col("a.unit"))
    )
    return h.join(a, cond, "full").select(
        F.coalesce("h.officer_id", "a.officer_id").alias("officer_id"),
        F.coalesce("h.unit", "a.unit").alias("unit"),
        F.coalesce("h.start_year", "a.incident_yr").alias("year"),
        F.col("h.hours_worked_by_oid_in_yr").alias("hours_worked_by_oid_in_yr"),
        F.col("h.total_num_shifts").alias("total_num_shifts"),
        F.coalesce(F.col("a.case_counts"), F.lit(0)).cast("long").alias("case_counts_clean"),
    )


HOURS_AND_ALLEGATIONS_BY_UNIT_SQL = f"""
WITH h AS ({OFFICER_YEARLY_HOURS_SQL}), a AS ({ON_DUTY_ALLEGATIONS_SQL})
SELECT coalesce(h.officer_id, a.officer_id) AS officer_id, coalesce(h.unit, a.unit) AS unit,
       coalesce(h.start_year, a.incident_yr) AS year, h.hours_worked_by_oid_in_yr, h.total_num_shifts,
       CAST(coalesce(a.case_counts, 0) AS BIGINT) AS case_counts_clean
FROM h FULL OUTER JOIN a ON h.officer_id = a.officer_id AND h.start_year = a.incident_yr AND h.unit = a.unit
"""

FEATURE_COLUMNS = [
    "officer_id",
    "unit",
    "year",
    "hours_worked_by_oid_in_yr",
    "total_num_shifts",
    "case_counts_clean",
    "race",
    "gender",
    "birth_year",
    "allegation_count",
    "trr_count",
]


def officer_features_of(t: Tables) -> DataFrame:
    """Officer-year rows of hours, shifts and on-duty complaints with officer attributes."""
    people = t.officers.select(
        F.col("id").alias("officer_id"), "race", "gender", "birth_year", "allegation_count", "trr_count"
    )
    return hours_and_allegations_of(t).join(people, "officer_id").select(*FEATURE_COLUMNS)


OFFICER_FEATURES_SQL = f"""
SELECT f.officer_id, f.unit, f.year, f.hours_worked_by_oid_in_yr, f.total_num_shifts, f.case_counts_clean,
       o.race, o.gender, o.birth_year, o.allegation_count, o.trr_count
FROM ({HOURS_AND_ALLEGATIONS_SQL}) f JOIN officers o ON f.officer_id = o.id
"""


# Columns of the feature rows and the names of their non-null counts.
FEATURE_COUNTS = {
    "officer_id": "n_officer_id",
    "unit": "n_unit",
    "year": "n_year",
    "hours_worked_by_oid_in_yr": "n_hours",
    "total_num_shifts": "n_shifts",
    "case_counts_clean": "n_cases",
    "race": "n_race",
    "gender": "n_gender",
    "birth_year": "n_birth_year",
    "allegation_count": "n_allegation_count",
    "trr_count": "n_trr_count",
}


def _feature_counts(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    names = {column: name for column, name in FEATURE_COUNTS.items() if column != key}
    return nonnull_counts(officer_features_of(Tables(spark, data_dir)), key, names)


def officer_nonnull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per officer: feature rows and how many carry a value in each column."""
    return _feature_counts(spark, data_dir, "officer_id")


def allegation_count_nonnull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per career complaint count: how many feature rows carry a value in each other column."""
    return _feature_counts(spark, data_dir, "allegation_count").drop("n_rows")


def allegation_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of career complaint counts over the feature rows in 30 equal bins."""
    counts = officer_features_of(Tables(spark, data_dir)).select("allegation_count")
    return histogram(stored(counts, "histogram"), "allegation_count", bins=30)


OFFICER_NONNULL_COUNTS_SQL = f"""
SELECT officer_id, count(*) AS n_rows, count(unit) AS n_unit, count(year) AS n_year,
       count(hours_worked_by_oid_in_yr) AS n_hours, count(total_num_shifts) AS n_shifts,
       count(case_counts_clean) AS n_cases, count(race) AS n_race, count(gender) AS n_gender,
       count(birth_year) AS n_birth_year, count(allegation_count) AS n_allegation_count,
       count(trr_count) AS n_trr_count
FROM ({OFFICER_FEATURES_SQL}) WHERE officer_id IS NOT NULL GROUP BY officer_id
"""

ALLEGATION_COUNT_NONNULL_COUNTS_SQL = f"""
SELECT allegation_count, count(officer_id) AS n_officer_id, count(unit) AS n_unit, count(year) AS n_year,
       count(hours_worked_by_oid_in_yr) AS n_hours, count(total_num_shifts) AS n_shifts,
       count(case_counts_clean) AS n_cases, count(race) AS n_race, count(gender) AS n_gender,
       count(birth_year) AS n_birth_year, count(trr_count) AS n_trr_count
FROM ({OFFICER_FEATURES_SQL}) WHERE allegation_count IS NOT NULL GROUP BY allegation_count
"""

ALLEGATION_COUNT_HISTOGRAM_SQL = _histogram_sql("allegation_count", OFFICER_FEATURES_SQL)

MODEL_COLUMNS = [
    "hours_worked_by_oid_in_yr",
    "total_num_shifts",
    "birth_year",
    "allegation_count",
    "trr_count",
    "label",
]


def model_table_from_features(features: DataFrame, threshold: int = 1) -> DataFrame:
    """One complete numeric row per officer: means over its feature rows.

    ``label`` is 1 when ``allegation_count > threshold`` (null counts as 0),
    so the default marks officers with two or more complaints.  Officers
    with any missing mean are dropped.
    """
    labelled = features.withColumn(
        "label", F.coalesce(F.col("allegation_count") > threshold, F.lit(False)).cast("double")
    )
    means = labelled.groupBy("officer_id").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in MODEL_COLUMNS])
    return means.dropna(subset=MODEL_COLUMNS)


def officer_model_table_of(t: Tables) -> DataFrame:
    return model_table_from_features(officer_features_of(t))


def officer_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete numeric row per officer for modelling the two-or-more label."""
    return officer_model_table_of(Tables(spark, data_dir))


OFFICER_MODEL_TABLE_SQL = f"""
SELECT officer_id, avg(hours_worked_by_oid_in_yr::DOUBLE) AS hours_worked_by_oid_in_yr,
       avg(total_num_shifts::DOUBLE) AS total_num_shifts, avg(birth_year::DOUBLE) AS birth_year,
       avg(allegation_count::DOUBLE) AS allegation_count, avg(trr_count::DOUBLE) AS trr_count,
       avg(CASE WHEN allegation_count > 1 THEN 1.0 ELSE 0.0 END) AS label
FROM ({OFFICER_FEATURES_SQL}) GROUP BY officer_id
HAVING avg(hours_worked_by_oid_in_yr) IS NOT NULL AND avg(total_num_shifts) IS NOT NULL
   AND avg(birth_year) IS NOT NULL AND avg(allegation_count) IS NOT NULL AND avg(trr_count) IS NOT NULL
"""


def officer_model_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model-table rows with the smallest officer ids, in id order."""
    return officer_model_table(spark, data_dir).orderBy("officer_id").limit(5)


OFFICER_MODEL_PREVIEW_SQL = f"SELECT * FROM ({OFFICER_MODEL_TABLE_SQL}) ORDER BY officer_id LIMIT 5"


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("officer_id", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("hours_worked_by_oid_in_yr", T.DoubleType()),
        T.StructField("total_num_shifts", T.LongType()),
        T.StructField("case_counts_clean", T.LongType()),
        T.StructField("race", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("allegation_count", T.LongType()),
        T.StructField("trr_count", T.LongType()),
    ]
)


def officer_feature_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the officer-year feature table as headerless CSV; return it read back by position."""
    path = out_path or fresh_path(spark, "officer_features")
    write_headerless_csv(officer_features_of(Tables(spark, data_dir)), path)
    return read_headerless_csv(spark, path, FEATURE_SCHEMA)


OFFICER_FEATURE_EXPORT_SQL = OFFICER_FEATURES_SQL
