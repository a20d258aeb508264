"""Staffing: residents and active officers per police district.

A district is an ``areas`` row of type ``police-districts`` whose ordinal
name (``'8th'``) gives the district number; its unit is the police unit
whose zero-padded ``unit_name`` reads as the same number.  Residents come
from ``race_population``; active officers are those without a resignation
date, counted against their last unit.

Facts are aggregated before they meet the small district dimension, and
geometry is attached last so that polygons never travel through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.columns import ordinal_number, ratio, text_to_int
from patrolstat.operators.relational import nearest_to_mean, rows_at_extreme, share_of_total
from patrolstat.sources.tables import Tables

DISTRICT_TYPE = "police-districts"


def district_units(t: Tables) -> DataFrame:
    """District areas matched to their police units by district number.

    Returns ``unit_id, area_id, name, unit_num, description``.
    """
    districts = t.areas.where(F.col("area_type") == DISTRICT_TYPE).select(
        F.col("id").alias("area_id"), "name", ordinal_number("name").alias("unit_num")
    )
    units = t.police_units.select(
        F.col("id").alias("unit_id"), text_to_int("unit_name").alias("unit_num"), "description"
    )
    return districts.where(F.col("unit_num").isNotNull()).join(units, "unit_num")


def district_population_of(t: Tables) -> DataFrame:
    residents = t.race_population.groupBy("area_id").agg(F.sum("count").cast("long").alias("population"))
    return district_units(t).join(residents, "area_id").select(
        "unit_id", "area_id", "name", "unit_num", "population"
    )


def district_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per police district, matched to the district's police unit."""
    return district_population_of(Tables(spark, data_dir))


DISTRICT_POPULATION_SQL = """
WITH d AS (
  SELECT id AS area_id, name,
         TRY_CAST(substr(name, 1, greatest(length(name) - 2, 0)) AS INTEGER) AS n
  FROM areas WHERE area_type = 'police-districts'),
u AS (SELECT id AS unit_id, TRY_CAST(unit_name AS INTEGER) AS n FROM police_units),
p AS (SELECT area_id, CAST(sum(count) AS BIGINT) AS population FROM race_population GROUP BY area_id)
SELECT u.unit_id, d.area_id, d.name, d.n AS unit_num, p.population
FROM d JOIN u ON d.n = u.n JOIN p ON p.area_id = d.area_id
"""


def active_officer_counts(t: Tables) -> DataFrame:
    """Officers with no resignation date, counted per last unit."""
    return (
        t.officers.where(F.col("resignation_date").isNull())
        .groupBy(F.col("last_unit_id").alias("unit_id"))
        .agg(F.count(F.lit(1)).alias("num_officers"))
    )


def officers_per_capita_of(t: Tables, with_polygon: bool = True) -> DataFrame:
    rates = (
        district_population_of(t)
        .join(active_officer_counts(t), "unit_id")
        .withColumn("officers_per_capita", ratio("population", "num_officers"))
        .withColumn("officers_per_10k_civ", ratio(F.lit(10000.0), "officers_per_capita"))
    )
    cols = ["unit_id", "name", "population", "num_officers", "officers_per_capita", "officers_per_10k_civ"]
    if not with_polygon:
        return rates.select(*cols)
    shapes = t.areas.select(F.col("id").alias("area_id"), "polygon")
    return rates.join(shapes, "area_id").select(*cols, "polygon")


def officers_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active officers per district, residents per officer and officers per 10,000.

    ``officers_per_capita`` is residents per officer, as the name has always
    meant in this analysis; ``officers_per_10k_civ`` is its inverse scaled.
    """
    return officers_per_capita_of(Tables(spark, data_dir))


OFFICERS_PER_CAPITA_SQL = f"""
WITH dp AS ({DISTRICT_POPULATION_SQL}),
o AS (SELECT last_unit_id AS unit_id, count(*) AS num_officers
      FROM officers WHERE resignation_date IS NULL GROUP BY last_unit_id)
SELECT dp.unit_id, dp.name, dp.population, o.num_officers,
       dp.population::DOUBLE / o.num_officers AS officers_per_capita,
       10000.0 / (dp.population::DOUBLE / o.num_officers) AS officers_per_10k_civ,
       a.polygon
FROM dp JOIN o ON dp.unit_id = o.unit_id JOIN areas a ON a.id = dp.area_id
"""


def district_staffing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts numbered from most staffed (fewest residents per officer) down.

    The window is global but runs over one row per district, a table bounded
    by the number of districts, never over facts.
    """
    rates = officers_per_capita_of(Tables(spark, data_dir), with_polygon=False)
    order = Window.orderBy(F.col("officers_per_capita").asc_nulls_last(), F.col("name").asc_nulls_last())
    return rates.select(
        "unit_id", "name", "officers_per_capita", "officers_per_10k_civ",
        F.row_number().over(order).alias("row_number"),
    )


DISTRICT_STAFFING_RANK_SQL = f"""
SELECT unit_id, name, officers_per_capita, officers_per_10k_civ,
       CAST(row_number() OVER (ORDER BY officers_per_capita, name COLLATE "C") AS INTEGER) AS row_number
FROM ({OFFICERS_PER_CAPITA_SQL})
"""


def district_race_population_of(t: Tables) -> DataFrame:
    by_race = t.race_population.groupBy("area_id", "race").agg(F.sum("count").cast("long").alias("population"))
    return district_units(t).join(by_race, "area_id").select("description", "name", "race", "population")


def district_race_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per police district and race (race text exactly as stored)."""
    return district_race_population_of(Tables(spark, data_dir))


DISTRICT_RACE_POPULATION_SQL = """
WITH d AS (
  SELECT id AS area_id, name,
         TRY_CAST(substr(name, 1, greatest(length(name) - 2, 0)) AS INTEGER) AS n
  FROM areas WHERE area_type = 'police-districts'),
u AS (SELECT id AS unit_id, TRY_CAST(unit_name AS INTEGER) AS n, description FROM police_units),
p AS (SELECT area_id, race, CAST(sum(count) AS BIGINT) AS population FROM race_population GROUP BY area_id, race)
SELECT u.description, d.name, p.race, p.population
FROM d JOIN u ON d.n = u.n JOIN p ON p.area_id = d.area_id
"""


def _race_mix(t: Tables, chosen_names: DataFrame) -> DataFrame:
    rows = district_race_population_of(t).join(chosen_names.select("name").distinct(), "name", "left_semi")
    return share_of_total(rows, "population", by=["name"], out="proportion").select(
        "name", "race", "population", "proportion"
    )


def max_district_race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resident race shares (0 to 1) of the most staffed district(s); ties all kept."""
    t = Tables(spark, data_dir)
    rates = officers_per_capita_of(t, with_polygon=False)
    return _race_mix(t, rows_at_extreme(rates, "officers_per_10k_civ", "max"))


def min_district_race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resident race shares (0 to 1) of the least staffed district(s); ties all kept."""
    t = Tables(spark, data_dir)
    rates = officers_per_capita_of(t, with_polygon=False)
    return _race_mix(t, rows_at_extreme(rates, "officers_per_10k_civ", "min"))


def typical_district_race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resident race shares of the district nearest the mean officers per 10,000."""
    t = Tables(spark, data_dir)
    rates = officers_per_capita_of(t, with_polygon=False)
    return _race_mix(t, nearest_to_mean(rates, "officers_per_10k_civ", "name"))


def _race_mix_sql(pick: str) -> str:
    return f"""
WITH r AS ({OFFICERS_PER_CAPITA_SQL}),
chosen AS ({pick}),
drp AS ({DISTRICT_RACE_POPULATION_SQL})
SELECT drp.name, drp.race, drp.population,
       drp.population::DOUBLE / sum(drp.population) OVER (PARTITION BY drp.name) AS proportion
FROM drp WHERE drp.name IN (SELECT name FROM chosen)
"""


MAX_DISTRICT_RACE_MIX_SQL = _race_mix_sql(
    "SELECT name FROM r WHERE officers_per_10k_civ = (SELECT max(officers_per_10k_civ) FROM r)"
)
MIN_DISTRICT_RACE_MIX_SQL = _race_mix_sql(
    "SELECT name FROM r WHERE officers_per_10k_civ = (SELECT min(officers_per_10k_civ) FROM r)"
)
TYPICAL_DISTRICT_RACE_MIX_SQL = _race_mix_sql(
    "SELECT name FROM r ORDER BY abs(officers_per_10k_civ - (SELECT avg(officers_per_10k_civ) FROM r)),"
    ' name COLLATE "C" LIMIT 1'
)
