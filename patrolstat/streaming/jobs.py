"""Structured Streaming jobs over arriving attendance and complaint rows.

Every job takes a checkpoint folder; stopping and restarting with the same
checkpoint resumes where it stopped, with no row counted twice or lost.
The ``run_*`` functions process everything available now
(``Trigger.AvailableNow``) and return the job's result table; a long-running
deployment starts the same query with a processing-time trigger.

* officer hours: running sums per officer, unit and local year, kept in
  the state store and emitted in update mode; late rows are never dropped.
* district complaint counts: each complaint is located with the grid-cell
  spatial join against the static district polygons, then counted per
  district in update mode.
* complaint de-duplication: each complaint id is delivered once, using the
  de-duplication state, to an append-only file sink.
* daily on-duty hours: per local day and district, with an event-time
  watermark that closes days and drops rows arriving after their day
  closed; closed days are appended to a file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.columns import (
    CITY_ZONE,
    elapsed_hours,
    local_date,
    local_midnight,
    local_year,
)
from patrolstat.operators.spatial import points_in_polygons
from patrolstat.plans.geography import point_in_polygon_sql
from patrolstat.plans.staffing import DISTRICT_TYPE, district_units
from patrolstat.plans.workload import OFFICER_YEARLY_HOURS_SQL
from patrolstat.session import fresh_path
from patrolstat.sources.tables import Tables
from patrolstat.streaming.sinks import UpdatedRowsSink, stream_table

OFFICER_HOURS_KEYS = ["officer_id", "unit", "start_year"]
OFFICER_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("officer_id", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("hours_worked_by_oid_in_yr", T.DoubleType()),
        T.StructField("total_num_shifts", T.LongType()),
    ]
)
DISTRICT_COUNT_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("allegation_cnt", T.LongType())]
)


def _run(query) -> None:
    query.awaitTermination()


#: Size of a batch where the order of rows doesn't matter.
BATCH_BYTES = 100 * 1024**3

# ------------------------------------------------------------- officer hours


def officer_hours_stream(rows: DataFrame) -> DataFrame:
    """Running hours and shift rows per officer, unit and local year (streaming)."""
    return (
        rows.select(
            "officer_id",
            "unit",
            local_year("start_timestamp").alias("start_year"),
            elapsed_hours("start_timestamp", "end_timestamp").alias("length"),
        )
        .groupBy(*OFFICER_HOURS_KEYS)
        .agg(F.sum("length").alias("hours_worked_by_oid_in_yr"), F.count(F.lit(1)).alias("total_num_shifts"))
    )


def run_officer_hours(
    spark: SparkSession, data_dir: str, out_dir: str, batch_bytes: int | None = BATCH_BYTES, compact_every: int = 50
) -> DataFrame:
    """Consume the attendance available now into ``out_dir``; return the result table."""
    sink = UpdatedRowsSink(f"{out_dir}/result", OFFICER_HOURS_KEYS, OFFICER_HOURS_SCHEMA, compact_every)
    stream = officer_hours_stream(stream_table(spark, data_dir, "attendance", batch_bytes))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return sink.result(spark)


def attendance_stream_officer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and shifts per officer, unit and local year, maintained from a stream."""
    return run_officer_hours(spark, data_dir, fresh_path(spark, "stream_officer_hours"))


# --------------------------------------------------- district complaint counts


def district_complaint_stream(complaints: DataFrame, areas: DataFrame) -> DataFrame:
    """Running complaint counts per police district (stream joined to static polygons)."""
    districts = areas.where(F.col("area_type") == DISTRICT_TYPE).select(
        F.col("id").alias("area_id"), "name", "polygon"
    )
    located = points_in_polygons(complaints.select("point"), districts, "point", "polygon", "area_id")
    return located.groupBy("name").agg(F.count(F.lit(1)).alias("allegation_cnt"))


def run_district_complaint_counts(
    spark: SparkSession, data_dir: str, out_dir: str, batch_bytes: int | None = BATCH_BYTES, compact_every: int = 50
) -> DataFrame:
    sink = UpdatedRowsSink(f"{out_dir}/result", ["name"], DISTRICT_COUNT_SCHEMA, compact_every)
    areas = Tables(spark, data_dir).areas
    stream = district_complaint_stream(stream_table(spark, data_dir, "allegations", batch_bytes), areas)
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return sink.result(spark)


def complaint_stream_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per police district, counted as complaints arrive."""
    return run_district_complaint_counts(spark, data_dir, fresh_path(spark, "stream_district_counts"))


# ------------------------------------------------------- complaint de-dupe


def run_complaint_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Deliver each complaint id once to an append-only Parquet sink."""
    stream = stream_table(spark, data_dir, "allegations", batch_bytes).dropDuplicates(["crid"])
    query = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/complaints")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{out_dir}/complaints").select("crid", "incident_date", "point")


def allegation_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complaint delivered once from a complaint stream that repeats rows."""
    return run_complaint_dedupe(spark, data_dir, fresh_path(spark, "stream_complaints"))


# ------------------------------------------------------- daily on-duty hours


def local_day_start(ts: str, zone: str = CITY_ZONE) -> F.Column:
    """The instant of local midnight that starts the local day of ``ts``."""
    return local_midnight(local_date(ts, zone), zone)


def daily_on_duty_stream(rows: DataFrame, districts: DataFrame, lateness: str) -> DataFrame:
    """On-duty hours per local day and district, closed by an event-time watermark."""
    present = rows.where(F.col("present_for_duty") & F.col("start_timestamp").isNotNull()).select(
        local_day_start("start_timestamp").alias("day_start"),
        F.col("unit").try_cast("int").alias("unit_num"),
        elapsed_hours("start_timestamp", "end_timestamp").alias("hours"),
    )
    return (
        present.withWatermark("day_start", lateness)
        .join(districts, "unit_num")
        .groupBy("day_start", "unit_num", "name")
        .agg(F.sum("hours").alias("on_duty_hours"), F.count(F.lit(1)).alias("n_shifts"))
        .select(
            local_date("day_start").alias("local_date"),
            "name",
            "unit_num",
            "day_start",
            "on_duty_hours",
            "n_shifts",
        )
    )


def run_daily_on_duty(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    lateness: str = "3 days",
) -> DataFrame:
    """Append the days that the attendance available now closes to ``out_dir``; return all closed days.

    The whole backlog is one batch, whatever its files and their order, so
    only rows that arrive in a later run can be too late.
    """
    districts = district_units(Tables(spark, data_dir)).select("unit_num", "name").distinct()
    stream = daily_on_duty_stream(stream_table(spark, data_dir, "attendance"), districts, lateness)
    query = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/days")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{out_dir}/days")


def attendance_stream_daily_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day and district, on-duty hours of days closed by the watermark."""
    return run_daily_on_duty(spark, data_dir, fresh_path(spark, "stream_daily_on_duty"))


# Final results over the whole input, stated as batch SQL (DuckDB).
ATTENDANCE_STREAM_OFFICER_HOURS_SQL = OFFICER_YEARLY_HOURS_SQL

COMPLAINT_STREAM_DISTRICT_COUNTS_SQL = f"""
SELECT a.name, count(*) AS allegation_cnt
FROM ({point_in_polygon_sql(
    "SELECT crid, point.x AS px, point.y AS py FROM allegations",
    "SELECT * FROM areas WHERE area_type = 'police-districts'")}) h
JOIN areas a ON a.id = h.area_id GROUP BY a.name
"""

# Rows equal in crid are copies, so the distinct rows are one per complaint.
ALLEGATION_STREAM_DEDUPE_SQL = "SELECT DISTINCT crid, incident_date, point FROM allegations"
