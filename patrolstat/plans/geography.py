"""Geography: complaint locations, district boundaries, areas and densities.

Complaint points are matched to area polygons with the grid-cell join of
:mod:`patrolstat.operators.spatial`; polygons are exported as GeoJSON,
projected for areas, and combined with staffing and duty hours into the
district presence table.

Two area figures exist.  ``district_area_sqmi`` reproduces the published
method: project to the German grid EPSG:31467 (a transverse Mercator
centred on 9 degrees east, far from the city), take the planar area,
convert to square miles and halve it; the result runs about 10% above the
true area.  ``district_area_equal_area`` gives the true ellipsoidal area
for comparison.  The presence table keeps the published figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.columns import elapsed_hours, local_year, ordinal_number, ratio, text_to_int
from patrolstat.functions.geometry import (
    SQ_METRES_PER_SQ_MILE,
    densify_geodesic,
    geojson_geometry,
    geojson_text,
    planar_area,
    project_equal_area,
    project_gauss_kruger,
)
from patrolstat.operators.relational import top_k
from patrolstat.operators.spatial import points_in_polygons
from patrolstat.plans.staffing import (
    DISTRICT_POPULATION_SQL,
    DISTRICT_TYPE,
    district_population_of,
    officers_per_capita_of,
)
from patrolstat.plans.workload import UNIT_YEARLY_HOURS_SQL, district_daily_hours_of, unit_yearly_hours_of
from patrolstat.session import fresh_path
from patrolstat.sources.files import read_headerless_csv, read_text_lines, write_headerless_csv, write_text_lines
from patrolstat.sources.tables import Tables

# ------------------------------------------------------- complaints in areas


def complaints_in_areas_of(
    t: Tables, area_types: list[str] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    areas = t.areas.select(F.col("id").alias("area_id"), "area_type", "polygon")
    if area_types is not None:
        areas = areas.where(F.col("area_type").isin(area_types))
    points = t.allegations.select("crid", "point", *extra)
    pairs = points_in_polygons(points, areas, "point", "polygon", "area_id")
    return pairs.select("crid", "area_id", "area_type", *extra)


def complaints_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint point matched to every area polygon covering it."""
    return complaints_in_areas_of(Tables(spark, data_dir))


def point_in_polygon_sql(points: str, areas: str) -> str:
    """Brute-force point-in-polygon over unnested edges (DuckDB)."""
    return f"""
WITH pts AS (
  SELECT *, row_number() OVER () AS rid FROM ({points}) WHERE px IS NOT NULL AND py IS NOT NULL),
parts AS (
  SELECT id AS area_id, area_type, unnest(polygon) AS part, generate_subscripts(polygon, 1) AS pi
  FROM ({areas}) WHERE polygon IS NOT NULL),
rings AS (SELECT area_id, area_type, pi, unnest(part) AS ring FROM parts),
edges AS (
  SELECT area_id, area_type, pi, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS ex, ring[i + 1].y AS ey
  FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)),
boxes AS (
  SELECT area_id, min(least(ax, ex)) AS x0, max(greatest(ax, ex)) AS x1,
         min(least(ay, ey)) AS y0, max(greatest(ay, ey)) AS y1
  FROM edges GROUP BY area_id),
cand AS (
  SELECT p.rid, b.area_id FROM pts p JOIN boxes b
  ON p.px BETWEEN b.x0 AND b.x1 AND p.py BETWEEN b.y0 AND b.y1),
codes AS (
  SELECT c.rid, e.area_id, e.area_type, e.pi, p.px, p.py, e.ax, e.ay, e.ex, e.ey,
         (e.ex - e.ax) * (p.py - e.ay) - (e.ey - e.ay) * (p.px - e.ax) AS cr
  FROM cand c JOIN pts p ON p.rid = c.rid JOIN edges e ON e.area_id = c.area_id),
st AS (
  SELECT rid, area_id, area_type, pi,
         bool_or(cr = 0 AND px BETWEEN least(ax, ex) AND greatest(ax, ex)
                 AND py BETWEEN least(ay, ey) AND greatest(ay, ey)) AS on_edge,
         sum(CASE WHEN (ay <= py AND py < ey AND cr > 0) OR (ey <= py AND py < ay AND cr < 0)
             THEN 1 ELSE 0 END) AS crossings
  FROM codes GROUP BY rid, area_id, area_type, pi),
hit AS (SELECT DISTINCT rid, area_id, area_type FROM st WHERE on_edge OR crossings % 2 = 1)
SELECT p.*, h.area_id, h.area_type FROM hit h JOIN pts p ON p.rid = h.rid
"""


COMPLAINTS_IN_AREAS_SQL = f"""
SELECT crid, area_id, area_type FROM ({point_in_polygon_sql(
    "SELECT crid, point.x AS px, point.y AS py FROM allegations", "SELECT * FROM areas")})
"""


def district_complaint_rate_of(t: Tables) -> DataFrame:
    counts = complaints_in_areas_of(t, [DISTRICT_TYPE]).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("allegation_cnt")
    )
    districts = district_population_of(t).select("area_id", F.col("unit_num").alias("unit")).distinct()
    per_unit = counts.join(districts, "area_id").groupBy("unit").agg(F.sum("allegation_cnt").alias("allegation_cnt"))
    hours = unit_yearly_hours_of(t)
    return per_unit.join(hours, "unit").select(
        "unit",
        F.col("allegation_cnt").cast("long").alias("allegation_cnt"),
        "population",
        ratio("population", "allegation_cnt").alias("person_per_alleg"),
        ratio("avg_hr_yr", "population").alias("avg_hr_per_person_yr"),
    )


def district_complaint_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints located in each district, residents per complaint, hours per resident.

    Every complaint row counts, of all years; a point on a shared border
    counts for each district.  Districts without complaints are absent.
    """
    return district_complaint_rate_of(Tables(spark, data_dir))


DISTRICT_COMPLAINT_RATE_SQL = f"""
WITH hits AS ({point_in_polygon_sql(
    "SELECT crid, point.x AS px, point.y AS py FROM allegations",
    "SELECT * FROM areas WHERE area_type = 'police-districts'")}),
dp AS (SELECT DISTINCT area_id, unit_num FROM ({DISTRICT_POPULATION_SQL})),
c AS (SELECT dp.unit_num AS unit, count(*) AS allegation_cnt FROM hits JOIN dp ON dp.area_id = hits.area_id
      GROUP BY dp.unit_num),
h AS ({UNIT_YEARLY_HOURS_SQL})
SELECT c.unit, c.allegation_cnt, h.population, h.population::DOUBLE / c.allegation_cnt AS person_per_alleg,
       h.avg_hr_yr / h.population AS avg_hr_per_person_yr
FROM c JOIN h ON h.unit = c.unit
"""


def top_complaint_districts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k districts with the most yearly on-duty hours per resident, ranked."""
    rate = district_complaint_rate_of(Tables(spark, data_dir))
    order = [F.col("avg_hr_per_person_yr").desc_nulls_last(), F.col("unit").asc()]
    return top_k(rate, order, k, rank_col="rank")


TOP_COMPLAINT_DISTRICTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY avg_hr_per_person_yr DESC NULLS LAST, unit) AS INTEGER) AS rank
FROM ({DISTRICT_COMPLAINT_RATE_SQL}) ORDER BY rank LIMIT 5
"""

def district_complaint_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per district and local year beside that year's on-duty hours.

    The all-years rate compares complaints of every year with mean yearly
    hours; this view aligns them year by year.  A complaint counts in the
    local (city time) year of its incident; complaints without a time are
    left out.  Hours are on-duty shift hours of the district's unit number
    in that year.  Rows need both complaints and hours in the year.
    """
    t = Tables(spark, data_dir)
    hits = complaints_in_areas_of(t, [DISTRICT_TYPE], extra=("incident_date",)).where(
        F.col("incident_date").isNotNull()
    )
    districts = district_population_of(t).select("area_id", F.col("unit_num").alias("unit"), "population")
    counts = (
        hits.join(districts.select("area_id", "unit").distinct(), "area_id")
        .groupBy("unit", local_year("incident_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("allegation_cnt"))
    )
    hours = (
        t.attendance.where(F.col("present_for_duty"))
        .select(
            text_to_int("unit").alias("unit"),
            local_year("start_timestamp").alias("year"),
            elapsed_hours("start_timestamp", "end_timestamp").alias("h"),
        )
        .groupBy("unit", "year")
        .agg(F.sum("h").alias("on_duty_hours"))
    )
    pop = districts.groupBy("unit").agg(F.max("population").alias("population"))
    return (
        counts.join(hours, ["unit", "year"])
        .join(pop, "unit")
        .select(
            "unit",
            "year",
            F.col("allegation_cnt").cast("long").alias("allegation_cnt"),
            "population",
            "on_duty_hours",
            ratio("population", "allegation_cnt").alias("person_per_alleg"),
            ratio("on_duty_hours", "population").alias("hours_per_person"),
            ratio("allegation_cnt", "on_duty_hours").alias("alleg_per_duty_hour"),
        )
    )


DISTRICT_COMPLAINT_RATE_BY_YEAR_SQL = f"""
WITH hits AS ({point_in_polygon_sql(
    "SELECT crid, incident_date, point.x AS px, point.y AS py FROM allegations WHERE incident_date IS NOT NULL",
    "SELECT * FROM areas WHERE area_type = 'police-districts'")}),
dp AS (SELECT DISTINCT area_id, unit_num, population FROM ({DISTRICT_POPULATION_SQL})),
c AS (SELECT d.unit_num AS unit, CAST(year(timezone('America/Chicago', hits.incident_date)) AS INTEGER) AS year,
             count(*) AS allegation_cnt
      FROM hits JOIN (SELECT DISTINCT area_id, unit_num FROM dp) d ON d.area_id = hits.area_id GROUP BY ALL),
h AS (SELECT TRY_CAST(unit AS INTEGER) AS unit,
             CAST(year(timezone('America/Chicago', start_timestamp)) AS INTEGER) AS year,
             sum(CAST(epoch_us(end_timestamp) - epoch_us(start_timestamp) AS DOUBLE) / 3600000000.0) AS on_duty_hours
      FROM attendance WHERE present_for_duty GROUP BY ALL),
p AS (SELECT unit_num AS unit, max(population) AS population FROM dp GROUP BY unit_num)
SELECT c.unit, c.year, c.allegation_cnt, p.population, h.on_duty_hours,
       p.population::DOUBLE / c.allegation_cnt AS person_per_alleg,
       h.on_duty_hours / p.population AS hours_per_person,
       c.allegation_cnt / h.on_duty_hours AS alleg_per_duty_hour
FROM c JOIN h ON h.unit = c.unit AND h.year = c.year JOIN p ON p.unit = c.unit
"""

# ------------------------------------------------------------------ GeoJSON


def district_polygons_of(t: Tables) -> DataFrame:
    districts = t.areas.where(F.col("area_type") == DISTRICT_TYPE).select(
        ordinal_number("name").alias("n"), "polygon"
    )
    units = t.police_units.select(F.col("id").alias("unit_id"), text_to_int("unit_name").alias("n"))
    return units.join(districts.where(F.col("n").isNotNull()), "n").select(
        "unit_id", geojson_text("polygon", digits=4).alias("polygon")
    )


def district_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """District boundary of each police unit as GeoJSON with four decimals."""
    return district_polygons_of(Tables(spark, data_dir))


def area_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area's geometry as GeoJSON text at full stored precision."""
    areas = Tables(spark, data_dir).areas
    return areas.select("id", "name", "area_type", geojson_text("polygon").alias("geojson"))


def area_features_of(t: Tables) -> DataFrame:
    """One GeoJSON Feature (text) per area; null polygons give a null geometry."""
    a = t.areas
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geojson_geometry("polygon").alias("geometry"),
        F.struct("id", "name", "area_type").alias("properties"),
    )
    return a.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def area_geojson_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every area as newline-delimited GeoJSON features; return the lines read back."""
    path = out_path or fresh_path(spark, "area_geojson_lines")
    write_text_lines(area_features_of(Tables(spark, data_dir)), "feature", path)
    return read_text_lines(spark, path, "feature")


# -------------------------------------------------------------- projections


def area_reprojected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null area polygon projected to EPSG:31467 easting/northing (metres)."""
    areas = Tables(spark, data_dir).areas.where(F.col("polygon").isNotNull())
    return areas.select("id", project_gauss_kruger("polygon").alias("polygon"))


def district_area_sqmi_of(t: Tables) -> DataFrame:
    d = t.areas.where((F.col("area_type") == DISTRICT_TYPE) & F.col("polygon").isNotNull())
    area = planar_area(project_gauss_kruger("polygon")) / F.lit(SQ_METRES_PER_SQ_MILE) / F.lit(2.0)
    return d.select("name", area.alias("area"))


def district_area_sqmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """District area in square miles by the published method (EPSG:31467, halved)."""
    return district_area_sqmi_of(Tables(spark, data_dir))


GEODESIC_PIECES = 32


def district_area_equal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """True district area in square miles on the WGS 84 ellipsoid, edges as geodesics.

    Each edge is densified along its geodesic, projected with an
    equal-area projection, and measured with the shoelace sum; the error
    left by the straight projected pieces falls with the square of their
    number and of the edge length (about 2e-8 of the area at 32 pieces for
    0.2-degree edges, far less for the short edges of district outlines).
    """
    d = Tables(spark, data_dir).areas.where(
        (F.col("area_type") == DISTRICT_TYPE) & F.col("polygon").isNotNull()
    )
    dense = densify_geodesic("polygon", GEODESIC_PIECES)
    area = planar_area(project_equal_area(dense)) / F.lit(SQ_METRES_PER_SQ_MILE)
    return d.select("name", area.alias("area_sqmi"))


# ------------------------------------------------------------ densities


def district_density_of(t: Tables) -> DataFrame:
    rates = officers_per_capita_of(t, with_polygon=False)
    return rates.join(district_area_sqmi_of(t), "name").select(
        "unit_id",
        "name",
        "population",
        "num_officers",
        "officers_per_capita",
        "officers_per_10k_civ",
        "area",
        ratio("population", "area").alias("pop_per_sqmi"),
        ratio("num_officers", "area").alias("officers_per_sqmi"),
    )


def district_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents and active officers per square mile of each district."""
    return district_density_of(Tables(spark, data_dir))


PRESENCE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("num_officers", T.LongType()),
        T.StructField("area_sqmi", T.DoubleType()),
        T.StructField("pop_per_sqmi", T.DoubleType()),
        T.StructField("officers_per_sqmi", T.DoubleType()),
        T.StructField("officers_per_capita", T.DoubleType()),
        T.StructField("officers_per_10k_civ", T.DoubleType()),
        T.StructField("avg_hr_yr", T.DoubleType()),
        T.StructField("officer_hours_per_day", T.DoubleType()),
        T.StructField("officer_per_day", T.DoubleType()),
        T.StructField("avg_o_per_sqmi_ea_day", T.DoubleType()),
        T.StructField("chance_in_same_spot", T.DoubleType()),
    ]
)


def district_presence_of(t: Tables) -> DataFrame:
    """The 13-column district presence table (officers, residents, area, hours)."""
    density = district_density_of(t)
    hours = district_daily_hours_of(t).select("unit_id", "avg_hr_yr")
    per_day = ratio("avg_hr_yr", F.lit(365.0))
    officers_per_day = ratio(per_day, F.lit(8.0))
    o_density = ratio(officers_per_day, "area")
    return density.join(hours, "unit_id").select(
        "name",
        "population",
        "num_officers",
        F.col("area").alias("area_sqmi"),
        "pop_per_sqmi",
        "officers_per_sqmi",
        "officers_per_capita",
        "officers_per_10k_civ",
        "avg_hr_yr",
        per_day.alias("officer_hours_per_day"),
        officers_per_day.alias("officer_per_day"),
        o_density.alias("avg_o_per_sqmi_ea_day"),
        ratio(o_density, "pop_per_sqmi").alias("chance_in_same_spot"),
    )


def district_presence_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the presence table as headerless CSV and return it read back by position."""
    path = out_path or fresh_path(spark, "district_presence")
    write_headerless_csv(district_presence_of(Tables(spark, data_dir)), path)
    return read_headerless_csv(spark, path, PRESENCE_SCHEMA)


def presence_summary_of(presence: DataFrame) -> DataFrame:
    stats = presence.agg(
        F.avg("avg_o_per_sqmi_ea_day").alias("mean_o_density"),
        F.stddev_samp("avg_o_per_sqmi_ea_day").alias("sd_o_density"),
        F.avg("pop_per_sqmi").alias("mean_pop_density"),
        F.avg("chance_in_same_spot").alias("mean_chance"),
        F.stddev_samp("chance_in_same_spot").alias("sd_chance"),
    )
    return stats.withColumn("residents_per_officer_density", ratio("mean_pop_density", "mean_o_density"))


def presence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide means and deviations of daily officer density and shared-spot chance."""
    return presence_summary_of(district_presence_of(Tables(spark, data_dir)))
