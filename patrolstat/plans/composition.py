"""Composition: officer and resident race shares per district, and their maps.

Officer shares are computed per district unit (units with id below 27, the
district number being ``unit_id - 1``) and zero-filled over the race
vocabulary found among all officers.  Resident shares are zero-filled over
the vocabulary of the population table.  Zero-fill follows ``NOT IN``
semantics: a group containing a null category gets no zero rows, although
its null rows still count in the group total.

The race vocabularies are one-row aggregates within the plan, exploded per
group, so the zero-fill needs no join against a second relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.columns import ordinal_number, ratio, round_half_up
from patrolstat.functions.geometry import geojson_geometry
from patrolstat.operators.relational import category_domain, densify_categories, pivot_values
from patrolstat.plans.geography import district_polygons_of
from patrolstat.plans.staffing import (
    DISTRICT_RACE_POPULATION_SQL,
    DISTRICT_TYPE,
    OFFICERS_PER_CAPITA_SQL,
    district_race_population_of,
    officers_per_capita_of,
)
from patrolstat.session import fresh_path
from patrolstat.sources.files import read_csv_with_header, read_text_lines, write_csv_with_header, write_single_document
from patrolstat.sources.tables import Tables

# Districts are the units numbered below this id (unit id = district number + 1).
DISTRICT_UNIT_ID_LIMIT = 27

# Officer race labels and their pivot column names.
OFFICER_RACE_COLUMNS = {
    "White": "pct_white",
    "Black": "pct_black",
    "Hispanic": "pct_hispanic",
    "Asian/Pacific": "pct_asian",
    "Native American/Alaskan Native": "pct_native",
    "Unknown": "pct_other",
}

# Officer race labels relabelled into the resident vocabulary.
OFFICER_TO_RESIDENT_RACE = {
    "White": "White",
    "Black": "Black",
    "Hispanic": "Hispanic",
    "Asian/Pacific": "Asian/Pacific Islander",
    "Native American/Alaskan Native": "Native American/Alaskan Native",
    "Unknown": "Other/Unknown",
}


def _officer_race_pct(t: Tables, resigned: bool, max_unit_id: int = DISTRICT_UNIT_ID_LIMIT) -> DataFrame:
    """Race percentages of counted officers per unit with id below ``max_unit_id``."""
    status = F.col("resignation_date").isNotNull() if resigned else F.col("resignation_date").isNull()
    units = t.police_units.select(F.col("id").alias("unit_id"), "description")
    counted = (
        t.officers.where(status & (F.col("last_unit_id") < max_unit_id))
        .select(F.col("last_unit_id").alias("unit_id"), "race")
        .join(units.select("unit_id"), "unit_id")
    )
    counts = counted.groupBy("unit_id", "race").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("unit_id").agg(F.sum("n").alias("total"))
    domain = category_domain(t.officers, "race")
    filled = densify_categories(counts, ["unit_id"], "race", "n", domain, null_blocks_fill=True)
    return (
        filled.where(F.col("race").isNotNull())
        .join(totals, "unit_id")
        .join(units, "unit_id")
        .select(
            "unit_id",
            (F.col("unit_id") - 1).alias("unit_number"),
            "description",
            "race",
            (F.lit(100.0) * ratio("n", "total")).alias("pct_officers"),
        )
    )


def officer_race_pct_of(t: Tables) -> DataFrame:
    return _officer_race_pct(t, resigned=True)


def officer_race_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled race percentages of resigned officers per district unit."""
    return officer_race_pct_of(Tables(spark, data_dir))


def active_officer_race_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled race percentages of active officers per district unit."""
    return _officer_race_pct(Tables(spark, data_dir), resigned=False)


def _officer_race_pct_sql(status: str) -> str:
    return f"""
WITH c AS (
  SELECT o.last_unit_id AS unit_id, o.race FROM officers o JOIN police_units u ON u.id = o.last_unit_id
  WHERE o.resignation_date {status} AND o.last_unit_id < 27),
dom AS (SELECT DISTINCT race FROM officers WHERE race IS NOT NULL),
tot AS (SELECT unit_id, count(*) AS n, bool_or(race IS NULL) AS has_null FROM c GROUP BY unit_id),
obs AS (SELECT unit_id, race, count(*) AS k FROM c WHERE race IS NOT NULL GROUP BY unit_id, race),
fill AS (
  SELECT t.unit_id, d.race, 0 AS k FROM tot t, dom d
  WHERE NOT t.has_null AND NOT EXISTS (SELECT 1 FROM obs WHERE obs.unit_id = t.unit_id AND obs.race = d.race)),
allr AS (SELECT * FROM obs UNION ALL SELECT * FROM fill)
SELECT a.unit_id, a.unit_id - 1 AS unit_number, u.description, a.race, 100.0 * a.k / t.n AS pct_officers
FROM allr a JOIN tot t ON t.unit_id = a.unit_id JOIN police_units u ON u.id = a.unit_id
"""


OFFICER_RACE_PCT_SQL = _officer_race_pct_sql("IS NOT NULL")
ACTIVE_OFFICER_RACE_PCT_SQL = _officer_race_pct_sql("IS NULL")


def officer_race_pivot_of(t: Tables) -> DataFrame:
    return pivot_values(officer_race_pct_of(t), ["unit_id"], "race", "pct_officers", OFFICER_RACE_COLUMNS)


def officer_race_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district unit with resigned-officer race percentages as columns."""
    return officer_race_pivot_of(Tables(spark, data_dir))


OFFICER_RACE_PIVOT_SQL = f"""
SELECT unit_id,
""" + ",\n".join(
    f"  max(CASE WHEN race = '{race}' THEN pct_officers END) AS {col}" for race, col in OFFICER_RACE_COLUMNS.items()
) + f"""
FROM ({OFFICER_RACE_PCT_SQL}) WHERE race IN ({", ".join(f"'{r}'" for r in OFFICER_RACE_COLUMNS)})
GROUP BY unit_id
"""


def officer_race_geometry_of(t: Tables) -> DataFrame:
    return officer_race_pct_of(t).join(district_polygons_of(t), "unit_id").select(
        "unit_id", "description", "race", "pct_officers", "polygon"
    )


def officer_race_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's four-decimal GeoJSON boundary attached to its officer race rows."""
    return officer_race_geometry_of(Tables(spark, data_dir))


def _relabel(col: str, mapping: dict) -> F.Column:
    expr = None
    for src, dst in mapping.items():
        expr = F.when(F.col(col) == src, F.lit(dst)) if expr is None else expr.when(F.col(col) == src, F.lit(dst))
    return expr


def officer_race_harmonized_of(t: Tables) -> DataFrame:
    rows = officer_race_pct_of(t).select("unit_number", "race", "pct_officers").distinct()
    return rows.withColumn("race_2", _relabel("race", OFFICER_TO_RESIDENT_RACE))


def officer_race_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officer race rows relabelled into the resident race vocabulary (others null)."""
    return officer_race_harmonized_of(Tables(spark, data_dir))


OFFICER_RACE_HARMONIZED_SQL = f"""
SELECT DISTINCT unit_number, race, pct_officers,
  CASE race {" ".join(f"WHEN '{a}' THEN '{b}'" for a, b in OFFICER_TO_RESIDENT_RACE.items())} END AS race_2
FROM ({OFFICER_RACE_PCT_SQL})
"""


def resident_race_pct_of(t: Tables) -> DataFrame:
    rows = district_race_population_of(t).select("name", "race", "population")
    domain = category_domain(t.race_population, "race")
    filled = densify_categories(rows, ["name"], "race", "population", domain, null_blocks_fill=True)
    totals = officers_per_capita_of(t, with_polygon=False).select("name", F.col("population").alias("total"))
    return (
        filled.where(F.col("race").isNotNull())
        .join(totals, "name")
        .select("name", "race", (F.lit(100.0) * ratio("population", "total")).alias("pct_pop"))
    )


def resident_race_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled resident race percentages of each staffed district."""
    return resident_race_pct_of(Tables(spark, data_dir))


RESIDENT_RACE_PCT_SQL = f"""
WITH drp AS (SELECT name, race, population FROM ({DISTRICT_RACE_POPULATION_SQL})),
dom AS (SELECT DISTINCT race FROM race_population WHERE race IS NOT NULL),
g AS (SELECT name, bool_or(race IS NULL) AS has_null FROM drp GROUP BY name),
fill AS (
  SELECT g.name, d.race, 0 AS population FROM g, dom d
  WHERE NOT g.has_null AND NOT EXISTS (SELECT 1 FROM drp WHERE drp.name = g.name AND drp.race = d.race)),
allr AS (SELECT * FROM drp UNION ALL SELECT * FROM fill),
tot AS (SELECT name, population AS total FROM ({OFFICERS_PER_CAPITA_SQL}))
SELECT a.name, a.race, 100.0 * a.population / tot.total AS pct_pop
FROM allr a JOIN tot ON tot.name = a.name WHERE a.race IS NOT NULL
"""


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("pct_officers", T.DoubleType()),
        T.StructField("pct_pop", T.DoubleType()),
    ]
)


def race_comparison_of(t: Tables) -> DataFrame:
    officers = officer_race_harmonized_of(t).where(F.col("race_2").isNotNull())
    names = t.areas.where(F.col("area_type") == DISTRICT_TYPE).select(
        "name", ordinal_number("name").alias("unit_number")
    )
    residents = resident_race_pct_of(t).select(
        F.col("name").alias("r_name"), F.col("race").alias("r_race"), "pct_pop"
    )
    return (
        officers.join(names, "unit_number")
        .join(residents, (F.col("name") == F.col("r_name")) & (F.col("race_2") == F.col("r_race")))
        .select("name", F.col("r_race").alias("race"), "pct_officers", "pct_pop")
    )


def race_comparison_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Officer and resident race percentages side by side, written as CSV with a header."""
    path = out_path or fresh_path(spark, "race_comparison")
    ordered = race_comparison_of(Tables(spark, data_dir)).orderBy("name", "race")
    write_csv_with_header(ordered, path)
    return read_csv_with_header(spark, path, COMPARISON_SCHEMA).orderBy("name", "race")


RACE_COMPARISON_EXPORT_SQL = f"""
WITH h AS ({OFFICER_RACE_HARMONIZED_SQL}),
d AS (SELECT name, TRY_CAST(substr(name, 1, greatest(length(name) - 2, 0)) AS INTEGER) AS n
      FROM areas WHERE area_type = 'police-districts'),
r AS ({RESIDENT_RACE_PCT_SQL})
SELECT d.name, r.race, h.pct_officers, r.pct_pop
FROM h JOIN d ON d.n = h.unit_number JOIN r ON r.name = d.name AND r.race = h.race_2
ORDER BY d.name COLLATE "C", r.race COLLATE "C"
"""


def district_feature_collection_of(t: Tables, one_per_district: bool = False) -> DataFrame:
    """One row: a GeoJSON FeatureCollection of district race and staffing features.

    By default there is one feature per officer race row of a staffed
    district, so a district repeats once per race row (every copy carries
    the same properties); ``one_per_district`` keeps one feature per
    district.  The document's size is bounded by the number of districts
    times the race vocabulary, independent of the fact tables, which is what
    makes gathering it into one value safe.
    """
    race_rows = officer_race_pct_of(t).select("unit_id", "race")
    if one_per_district:
        race_rows = race_rows.groupBy("unit_id").agg(F.min("race").alias("race"))
    shapes = (
        t.areas.where(F.col("area_type") == DISTRICT_TYPE)
        .select(ordinal_number("name").alias("n"), "polygon")
        .where(F.col("n").isNotNull())
        .join(t.police_units.select(F.col("id").alias("unit_id"), F.col("unit_name").try_cast("int").alias("n")), "n")
        .select("unit_id", geojson_geometry("polygon", digits=4).alias("geometry"))
    )
    pivot = officer_race_pivot_of(t)
    rates = officers_per_capita_of(t, with_polygon=False).select(
        "unit_id", "population", "officers_per_capita", "officers_per_10k_civ"
    )
    units = t.police_units.select(F.col("id").alias("unit_id"), "description")
    rows = race_rows.join(shapes, "unit_id").join(rates, "unit_id").join(units, "unit_id").join(pivot, "unit_id", "left")
    props = F.struct(
        F.col("description"),
        (F.col("unit_id") - 1).cast("string").alias("name"),
        *[round_half_up(c, 2).alias(c) for c in
          ["pct_white", "pct_asian", "pct_black", "pct_hispanic", "pct_native", "pct_other"]],
        F.col("population"),
        round_half_up("officers_per_capita", 2).alias("officers_per_capita"),
        round_half_up("officers_per_10k_civ", 2).alias("officers_per_10k_civ"),
    )
    feature = F.struct(F.lit("Feature").alias("type"), F.col("geometry"), props.alias("properties"))
    features = rows.select(F.col("unit_id"), F.col("race"), feature.alias("f")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("unit_id", "race", "f"))), lambda s: s["f"]
        ).alias("features")
    )
    # Without any feature the list is null, not empty.
    some = F.when(F.size("features") > 0, F.col("features")).alias("features")
    doc = F.struct(F.lit("FeatureCollection").alias("type"), some)
    return features.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("data_geometry"))


def district_map_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the district FeatureCollection as one JSON file; return it read back."""
    path = out_path or fresh_path(spark, "district_map")
    write_single_document(district_feature_collection_of(Tables(spark, data_dir)), "data_geometry", path)
    return read_text_lines(spark, path, "data_geometry")
