"""Complaints as facts, as clusters on the map, and as a forecast.

A complaint may be recorded several times; rows with one ``crid`` are copies, and
each complaint counts once here.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.columns import local_year, ratio
from patrolstat.functions.geometry import bounding_box
from patrolstat.operators.graph import components, core_numbers
from patrolstat.operators.intervals import events_in_intervals
from patrolstat.operators.spatial import points_in_polygons
from patrolstat.plans.duty import named_complaints_of
from patrolstat.plans.geography import point_in_polygon_sql
from patrolstat.plans.quality import clean_attendance
from patrolstat.plans.staffing import DISTRICT_TYPE
from patrolstat.session import fresh_path, stored
from patrolstat.sources.tables import Tables

# ------------------------------------------------------------------ complaint facts


def _districts(t: Tables) -> DataFrame:
    return t.areas.where(F.col("area_type") == DISTRICT_TYPE).select(F.col("id").alias("area_id"), "name", "polygon")


def complaint_facts_of(t: Tables) -> DataFrame:
    complaints = t.allegations.dropDuplicates(["crid"])
    placed = points_in_polygons(complaints.select("crid", "point"), _districts(t), "point", "polygon", "area_id")
    district = placed.groupBy("crid").agg(F.min_by("name", "area_id").alias("district"))

    named = t.officer_allegations.where("officer_id IS NOT NULL").select(F.col("allegation_id").alias("crid"), "officer_id").distinct()
    shifts = t.attendance.where("present_for_duty").select("officer_id", "start_timestamp", "end_timestamp")
    times = named.join(complaints.select("crid", "incident_date"), "crid")
    on_duty = events_in_intervals(times, shifts, "officer_id", "incident_date", "start_timestamp", "end_timestamp")
    # Once for being named, and again for each shift that was under way.
    officers = named.withColumn("on_duty", F.lit(0)).union(on_duty.select("crid", "officer_id", F.lit(1)))
    officers = officers.groupBy("crid", "officer_id").agg(F.max("on_duty").alias("on_duty"))
    counts = officers.groupBy("crid").agg(F.count("*").alias("n_officers"), F.sum("on_duty").alias("n_on_duty"))
    facts = complaints.select("crid", "incident_date").join(district, "crid", "left").join(counts, "crid", "left")
    return facts.select("crid", "incident_date", local_year("incident_date").alias("incident_year"), "district", "n_officers", "n_on_duty").fillna(
        0, ["n_officers", "n_on_duty"]
    )


def complaint_fact_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one row per complaint by year, with its district and the officers it names, and return them.

    ``n_on_duty`` counts the named officers who were attending a shift at the
    time.  Of several districts that share a point, the one with the lowest id counts.
    """
    path = out_path or fresh_path(spark, "complaint_facts")
    facts = complaint_facts_of(Tables(spark, data_dir))
    facts.hint("rebalance", "incident_year").write.mode("errorifexists").partitionBy("incident_year").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)


COMPLAINT_FACT_BUILD_SQL = f"""
WITH c AS (SELECT crid, any_value(incident_date) AS incident_date FROM allegations GROUP BY crid),
d AS (SELECT h.crid, arg_min(a.name, a.id) AS district FROM ({point_in_polygon_sql(
    "SELECT DISTINCT crid, point.x AS px, point.y AS py FROM allegations",
    "SELECT * FROM areas WHERE area_type = 'police-districts'")}) h JOIN areas a ON a.id = h.area_id GROUP BY h.crid),
n AS (SELECT allegation_id AS crid, count(DISTINCT officer_id) AS n FROM officer_allegations GROUP BY 1),
w AS (SELECT c.crid, count(DISTINCT s.officer_id) AS n
      FROM c JOIN officer_allegations l ON l.allegation_id = c.crid JOIN attendance s ON s.officer_id = l.officer_id
      WHERE s.present_for_duty AND c.incident_date BETWEEN s.start_timestamp AND s.end_timestamp GROUP BY c.crid)
SELECT c.crid, c.incident_date, CAST(year(timezone('America/Chicago', c.incident_date)) AS INTEGER) AS incident_year,
       d.district, coalesce(n.n, 0) AS n_officers, coalesce(w.n, 0) AS n_on_duty
FROM c LEFT JOIN d USING (crid) LEFT JOIN n USING (crid) LEFT JOIN w USING (crid)
"""

# ---------------------------------------------------------------------- hot spots

#: Side of a map cell, in millionths of a degree.
CELL = 5000


def _cell(coordinate: Column) -> Column:
    """Number of the cell that holds a coordinate, in whole millionths so that edges are exact; null far off the map."""
    return F.floor((coordinate.try_cast("decimal(12,6)") * 1_000_000).cast("long") / CELL).cast("int")


def complaint_hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the complaints in and around each map cell exceed an even spread (Getis and Ord's local statistic).

    Cells with their centre in a police district are compared, empty ones
    included.  ``z_score`` tells by how many standard deviations the cell and
    its neighbours hold more complaints than so many average cells would.
    """
    t = Tables(spark, data_dir)
    districts = _districts(t)
    box = districts.where("polygon IS NOT NULL").select(bounding_box("polygon").alias("b"))
    columns = box.select("b", F.explode(F.sequence(_cell(F.col("b.min_x")), _cell(F.col("b.max_x")))).alias("cell_x"))
    cells = columns.select("cell_x", F.explode(F.sequence(_cell(F.col("b.min_y")), _cell(F.col("b.max_y")))).alias("cell_y")).distinct()
    centre = F.struct(*[((F.col(f"cell_{c}") * CELL + CELL // 2) / 1_000_000).alias(c) for c in "xy"])
    cells = points_in_polygons(cells.withColumn("centre", centre), districts, "centre", "polygon", "area_id").select("cell_x", "cell_y").distinct()

    at = t.allegations.select("crid", _cell(F.col("point.x")).alias("cell_x"), _cell(F.col("point.y")).alias("cell_y")).distinct()
    counts = at.groupBy("cell_x", "cell_y").agg(F.count("*").alias("n_complaints"))
    study = stored(cells.join(counts, ["cell_x", "cell_y"], "left").fillna(0, ["n_complaints"]), "complaint_cells")

    # Each cell adds its count to itself and the eight around it.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    given = study.select("cell_x", "cell_y", "n_complaints", F.inline(steps))
    nearby = given.groupBy((F.col("cell_x") + F.col("i")).alias("cell_x"), (F.col("cell_y") + F.col("j")).alias("cell_y")).agg(
        F.sum("n_complaints").alias("n_nearby"), F.count("*").alias("k")
    )
    n, mean, deviation = study.agg(F.count("*"), F.avg("n_complaints"), F.stddev_pop("n_complaints")).first()
    k = F.col("k")
    spread = F.lit(deviation).cast("double") * F.sqrt(ratio(k * (n - k), F.lit(n - 1)))
    score = ratio(F.col("n_nearby") - k * F.lit(mean).cast("double"), spread)
    return study.join(nearby, ["cell_x", "cell_y"]).select("cell_x", "cell_y", "n_complaints", "n_nearby", score.alias("z_score"))


# ----------------------------------------------------------------------- forecast

FORECAST_INPUTS = ["n_complaints", "past_complaints", "past_rate", "hours", "years_seen"]


def officer_years_of(t: Tables) -> DataFrame:
    """Per officer and year with a shift: hours, and complaints of that year, so far, and of the next."""
    shifts = clean_attendance(t.attendance)[0].where("present_for_duty")
    worked = shifts.groupBy("officer_id", F.col("start_year").alias("year")).agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))
    cases = named_complaints_of(t).where("incident_date IS NOT NULL").groupBy("officer_id", local_year("incident_date").alias("year")).agg(F.count("*").alias("n"))
    years = worked.withColumn("n", F.lit(0).cast("long")).union(cases.select("officer_id", "year", F.lit(None).cast("double"), "n"))
    years = years.groupBy("officer_id", "year").agg(F.max("hours").alias("hours"), F.sum("n").alias("n_complaints"))
    # An officer has one row a year at most, so these windows stay short.
    order = Window.partitionBy("officer_id").orderBy("year")
    return years.select(
        "*",
        F.sum("n_complaints").over(order).alias("past_complaints"),
        F.coalesce(F.sum("n_complaints").over(order.rangeBetween(1, 1)), F.lit(0)).alias("next_complaints"),
        (F.col("year") - F.min("year").over(order) + 1).alias("years_seen"),
    ).where("hours IS NOT NULL")


def complaint_forecast_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Expected complaints of each officer in the year after each year they worked in.

    A linear model learns from all years but the last two.  The year before the
    last tests it, and the last is a true forecast.  The fitted model is saved.
    """
    years = officer_years_of(Tables(spark, data_dir)).withColumn("past_rate", F.col("past_complaints") / F.col("years_seen"))
    years = stored(years, "officer_years")
    last = years.agg(F.max("year")).first()[0]
    split = F.when(F.col("year") == last, "future").when(F.col("year") == last - 1 if last else F.lit(False), "test").otherwise("train")
    years = years.withColumn("split", split)
    train = years.where("split = 'train'")
    forecast = F.lit(None).cast("double")
    if not train.isEmpty():
        assembler = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="inputs")
        model = LinearRegression(featuresCol="inputs", labelCol="next_complaints", regParam=1e-3, solver="normal").fit(assembler.transform(train))
        model.write().save(model_path or fresh_path(spark, "complaint_forecast"))
        years = model.transform(assembler.transform(years))
        forecast = F.greatest("prediction", F.lit(0.0))
    known = F.when(F.col("split") != "future", F.col("next_complaints"))
    return years.select("officer_id", "year", "split", "hours", "n_complaints", "past_complaints", known.alias("next_complaints"), forecast.alias("forecast"))


# ------------------------------------------------------------------------ network


def complaint_network_job(spark: SparkSession, data_dir: str, pairs_path: str | None = None) -> DataFrame:
    """Officers who are repeatedly named together, with their group and how tightly they are tied in.

    Two officers are partners if at least two complaints name both; the pairs and
    their shared complaints are written first.  ``group_id`` is the smallest
    officer that chains of partners lead to.  ``core`` is the largest k for which
    the officer belongs to a set in which everyone has k partners.
    """
    named = named_complaints_of(Tables(spark, data_dir)).select("crid", "officer_id").distinct()
    together = named.withColumnRenamed("officer_id", "a").join(named.withColumnRenamed("officer_id", "b"), "crid").where("a < b")
    together = stored(together, "named_together")
    path = pairs_path or fresh_path(spark, "complaint_partners")
    together.groupBy("a", "b").agg(F.count("*").alias("n_complaints")).where("n_complaints > 1").write.mode("errorifexists").parquet(path)
    pairs = spark.read.parquet(path)

    ends = F.explode(F.array("a", "b")).alias("officer_id")
    partners = pairs.select(ends).groupBy("officer_id").agg(F.count("*").alias("n_partners"))
    shared = together.join(pairs, ["a", "b"], "left_semi").select("crid", ends).distinct().groupBy("officer_id").agg(F.count("*").alias("n_shared"))
    groups = stored(components(pairs.select("a", "b")), "officer_groups")
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("group_size"))
    cores = core_numbers(pairs, groups).withColumnRenamed("id", "officer_id")
    grouped = groups.join(sizes, "component_id").select(F.col("id").alias("officer_id"), F.col("component_id").alias("group_id"), "group_size")
    rows = partners.join(shared, "officer_id").join(grouped, "officer_id").join(cores, "officer_id")
    return rows.select("officer_id", "n_partners", "n_shared", "group_id", "group_size", "core")
