"""Time on duty: periods, strength and complaints by the hours actually worked.

The yearly totals of :mod:`patrolstat.plans.workload` add up shift rows.  Here
shifts count as stretches of time: overlapping ones are merged or counted at
once, and divided among days and clock hours of the city's time zone.

All start from the clean shifts of the attendance ingest, without repeats and
invalid rows, of which only those present for duty count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.columns import (
    MICROS_PER_HOUR,
    elapsed_hours,
    local_date,
    local_epoch_micros,
    local_midnight,
    local_year,
    ordinal_number,
    ratio,
    text_to_int,
)
from patrolstat.functions.geometry import planar_area
from patrolstat.functions.poisson import poisson_tail
from patrolstat.operators.intervals import events_in_intervals, merged_intervals
from patrolstat.operators.relational import category_domain
from patrolstat.operators.spatial import polygon_overlaps
from patrolstat.plans.geography import district_area_sqmi_of
from patrolstat.plans.quality import ATTENDANCE_INGEST_SQL, clean_allegation_links, clean_attendance
from patrolstat.plans.staffing import DISTRICT_TYPE
from patrolstat.plans.workload import unit_yearly_hours_of
from patrolstat.session import fresh_path, stored, task_count
from patrolstat.sources.tables import Tables

HOUR = int(MICROS_PER_HOUR)


def attended_shifts_of(t: Tables) -> DataFrame:
    """Clean shifts present for duty that last some time."""
    rows = t.attendance.repartition(task_count(t.attendance), "officer_id", "start_timestamp")
    return clean_attendance(rows)[0].where("present_for_duty AND hours > 0")


_SHIFTS_SQL = f"SELECT * FROM ({ATTENDANCE_INGEST_SQL}) WHERE present_for_duty AND hours > 0"

# ------------------------------------------------------------------ duty periods


def duty_periods_of(t: Tables) -> DataFrame:
    merged = merged_intervals(
        attended_shifts_of(t),
        ["officer_id"],
        "start_timestamp",
        "end_timestamp",
        tasks=task_count(t.attendance),
        n_shifts=F.lit(1),
        shift_hours=F.col("hours"),
    )
    return merged.select(
        "officer_id",
        F.col("start_timestamp").alias("period_start"),
        F.col("end_timestamp").alias("period_end"),
        local_year("start_timestamp").alias("start_year"),
        elapsed_hours("start_timestamp", "end_timestamp").alias("hours"),
        "n_shifts",
        "shift_hours",
    )


def duty_period_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the disjoint duty periods of every officer by year, and return them.

    Shifts that overlap or touch are one period, so each hour on duty counts
    once; ``shift_hours`` is what the shifts add up to by themselves.
    """
    path = out_path or fresh_path(spark, "duty_periods")
    periods = duty_periods_of(Tables(spark, data_dir))
    periods.hint("rebalance", "start_year").write.mode("errorifexists").partitionBy("start_year").parquet(path)
    return spark.read.schema(periods.schema).parquet(path).select(periods.columns)


DUTY_PERIOD_BUILD_SQL = f"""
WITH s AS ({_SHIFTS_SQL}),
r AS (SELECT *, max(end_timestamp) OVER (PARTITION BY officer_id ORDER BY start_timestamp, end_timestamp, unit, unit_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM s),
p AS (SELECT *, sum(CASE WHEN start_timestamp <= reached THEN 0 ELSE 1 END)
             OVER (PARTITION BY officer_id ORDER BY start_timestamp, end_timestamp, unit, unit_id) AS part FROM r)
SELECT officer_id, min(start_timestamp) AS period_start, max(end_timestamp) AS period_end,
       CAST(year(timezone('America/Chicago', min(start_timestamp))) AS INTEGER) AS start_year,
       CAST(epoch_us(max(end_timestamp)) - epoch_us(min(start_timestamp)) AS DOUBLE) / 3600000000.0 AS hours,
       count(*) AS n_shifts, sum(hours) AS shift_hours
FROM p GROUP BY officer_id, part
"""

# ----------------------------------------------------- complaints by hour of the week


def named_complaints_of(t: Tables) -> DataFrame:
    """Each complaint with each officer it names, once."""
    return clean_allegation_links(t.allegations, t.officer_allegations)[0].select("crid", "officer_id", "incident_date").distinct()


def _local_hour(ts: Column | str) -> Column:
    return F.floor(local_epoch_micros(ts) / HOUR)


def _slot(local_hour: str) -> list[Column]:
    """Weekday (1 is Monday) and clock hour of a count of local hours since 1970, which began on a Thursday."""
    at = F.col(local_hour)
    return [(F.pmod(F.floor(at / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"), F.pmod(at, F.lit(24)).cast("int").alias("hour")]


def duty_hour_complaint_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per 1,000 hours on duty, by unit, weekday and clock hour of the city.

    A shift is divided among the hours it covers.  City time differs from UTC by
    whole hours, so hours begin at the same instants in both.  The hour that
    repeats in autumn counts both times.  A complaint counts once for each shift
    of a named officer that was under way.
    """
    t = Tables(spark, data_dir)
    # Both the hours and the complaints are counted from these; repeated rows are looked for once.
    shifts = stored(attended_shifts_of(t).select("officer_id", "unit", "start_timestamp", "end_timestamp"), "attended_shifts")
    a, b = F.unix_micros("start_timestamp"), F.unix_micros("end_timestamp")
    parts = shifts.select("unit", a.alias("a"), b.alias("b"), F.explode(F.sequence(F.floor(a / HOUR), F.floor((b - 1) / HOUR))).alias("h"))
    worked = F.least(F.col("b"), (F.col("h") + 1) * HOUR) - F.greatest(F.col("a"), F.col("h") * HOUR)
    time = parts.select("unit", _local_hour(F.timestamp_micros(F.col("h") * HOUR)).alias("at"), worked.alias("micros"), F.lit(0).alias("n"))
    met = events_in_intervals(named_complaints_of(t), shifts, "officer_id", "incident_date", "start_timestamp", "end_timestamp")
    cases = met.select("unit", _local_hour("incident_date").alias("at"), F.lit(0).cast("long").alias("micros"), F.lit(1).alias("n"))
    slots = time.union(cases).groupBy("unit", *_slot("at")).agg(F.sum("micros").alias("micros"), F.sum("n").alias("n_complaints"))
    hours = F.col("micros") / MICROS_PER_HOUR
    return slots.select("unit", "weekday", "hour", hours.alias("duty_hours"), "n_complaints", ratio(1000 * F.col("n_complaints"), hours).alias("per_1000_hours"))


# ------------------------------------------------------------- strength through the day


def unit_daily_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest, most and mean officers on duty at once, for each unit and day of the city.

    Shifts are dealt out by unit and week, which spreads a busy unit over its
    weeks; all else is done there.  A shift that reaches into another week goes
    to both, and each takes its own days from it.  Arrivals and departures are
    added up per instant: an officer leaves at the end of a shift, so one who takes
    over then adds nothing to the peak.
    """
    t = Tables(spark, data_dir)
    # A task both merges shifts and counts officers, so it gets a third of the usual rows.
    tasks = 3 * task_count(t.attendance)
    place = ["unit", "week"]
    last = local_date(F.timestamp_micros(F.unix_micros("end_timestamp") - 1))
    weeks = F.sequence(F.trunc(local_date("start_timestamp"), "week"), last, F.expr("INTERVAL 7 DAYS"))
    shifts = attended_shifts_of(t).select("unit", "officer_id", "start_timestamp", "end_timestamp", F.explode(weeks).alias("week"))
    present = merged_intervals(shifts, [*place, "officer_id"], "start_timestamp", "end_timestamp", tasks=tasks, dealt_by=place)
    dates = F.sequence(F.greatest("week", local_date("start_timestamp")), F.least(F.date_add("week", 6), last))
    days = present.select(*place, "start_timestamp", "end_timestamp", F.explode(dates).alias("local_date"))
    days = days.withColumns({"midnight": local_midnight("local_date"), "next": local_midnight(F.date_add("local_date", 1))})
    steps = F.array(
        F.struct(F.col("midnight").alias("at"), F.lit(0).alias("change")),
        F.struct(F.greatest("midnight", "start_timestamp").alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("next", "end_timestamp").alias("at"), F.lit(-1).alias("change")),
    )
    changes = days.select(*place, "local_date", "next", F.inline(steps)).where("at < next")
    changes = changes.groupBy(*place, "local_date", "next", "at").agg(F.sum("change").alias("change"))
    day = Window.partitionBy(*place, "local_date").orderBy("at")
    steps = changes.withColumns({"n": F.sum("change").over(day), "until": F.coalesce(F.lead("at").over(day), "next")})
    lasts = F.unix_micros("until") - F.unix_micros("at")
    return steps.groupBy(*place, "local_date").agg(
        F.min("n").alias("min_officers"),
        F.max("n").alias("max_officers"),
        F.max_by("at", F.struct("n", -F.unix_micros("at"))).alias("peak_start"),
        (F.sum(F.col("n") * lasts) / F.sum(lasts)).alias("mean_officers"),
    ).drop("week")


# ------------------------------------------------------------ density as observed by day


def district_presence_range_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Range of the daily officer density of each district over all days with shifts.

    Officers are hours of that day's shifts over eight; days without shifts
    count as zero.  The daily table (district, date, hours, density) is written
    first and summarised from there.
    """
    t = Tables(spark, data_dir)
    shifts = clean_attendance(t.attendance)[0].where("present_for_duty AND hours IS NOT NULL")
    daily = shifts.groupBy(text_to_int("unit").alias("n"), local_date("start_timestamp").alias("date")).agg(F.sum("hours").alias("hours"))
    worked_path = fresh_path(spark, "daily_hours")
    daily.write.mode("errorifexists").parquet(worked_path)
    daily = spark.read.parquet(worked_path)

    districts = district_area_sqmi_of(t).withColumn("n", ordinal_number("name")).join(daily.select("n").distinct(), "n", "left_semi")
    grid = districts.withColumn("dates", category_domain(daily, "date")).select("name", "n", "area", F.explode("dates").alias("date"))
    hours = F.coalesce("hours", F.lit(0.0))
    table = grid.join(daily, ["n", "date"], "left").select(
        F.col("name").alias("district"), "date", hours.alias("hours"), ratio(hours / 8, "area").alias("density")
    )
    path = out_path or fresh_path(spark, "district_daily_density")
    table.write.mode("errorifexists").parquet(path)

    order = Window.partitionBy("district").orderBy("density")
    days = F.count("*").over(Window.partitionBy("district"))
    ranked = spark.read.parquet(path).withColumns({"k": F.row_number().over(order), "n_days": days})

    def reached(percent: int):
        return F.min(F.when(100 * F.col("k") >= percent * F.col("n_days"), F.col("density"))).alias(f"p{percent}")

    return ranked.groupBy(F.col("district").alias("name")).agg(
        F.max("n_days").alias("n_days"), F.avg("density").alias("mean_density"), reached(10), reached(50), reached(90)
    )


# ------------------------------------------------------- complaints for the hours worked


def duty_adjusted_complaints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each officer's on-duty complaints beside the number their hours would explain.

    Every unit and year has a rate, its complaints over its shift hours.  An
    officer is expected to have as many as their hours there at that rate.
    ``p_value`` is how likely so many or more would be by chance (Poisson).
    """
    t = Tables(spark, data_dir)
    shifts = attended_shifts_of(t).select("officer_id", "unit", "start_year", "start_timestamp", "end_timestamp", "hours")
    # Both the hours and the complaints are counted from these; repeated rows are looked for once.
    shifts = stored(shifts, "attended_shifts")
    cell = ["unit", "start_year"]
    met = events_in_intervals(named_complaints_of(t), shifts, "officer_id", "incident_date", "start_timestamp", "end_timestamp")
    cases = met.select("officer_id", *cell, "crid").distinct().groupBy("officer_id", *cell).agg(F.count("*").alias("n"))
    worked = shifts.groupBy("officer_id", *cell).agg(F.sum("hours").alias("hours"))
    own = worked.join(cases, ["officer_id", *cell], "left").fillna(0, ["n"])
    path = fresh_path(spark, "officer_cells")
    own.write.mode("errorifexists").parquet(path)
    own = spark.read.parquet(path)

    rates = own.groupBy(*cell).agg((F.sum("n") / F.sum("hours")).alias("rate"))
    totals = own.join(rates, cell).groupBy("officer_id").agg(
        F.sum("hours").alias("duty_hours"), F.sum("n").alias("observed"), F.sum(F.col("hours") * F.col("rate")).alias("expected")
    )
    return totals.select("*", ratio("observed", "expected").alias("ratio"), poisson_tail("observed", "expected").alias("p_value"))


# --------------------------------------------------------------- hours by other areas


def area_duty_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly police hours, in all and per resident, of areas that attendance doesn't record.

    A district's hours are taken as spread evenly over its surface, so each
    ward or community area gets the share that lies in it.
    """
    t = Tables(spark, data_dir)
    is_district = F.col("area_type") == DISTRICT_TYPE
    districts = t.areas.where(is_district & F.col("polygon").isNotNull()).select(F.col("id").alias("key"), "polygon", ordinal_number("name").alias("unit"))
    areas = t.areas.where(~is_district & F.col("polygon").isNotNull())
    hours = districts.join(unit_yearly_hours_of(t), "unit").select(F.col("key").alias("left_key"), ratio("avg_hr_yr", planar_area("polygon")).alias("density"))
    parts = polygon_overlaps(districts, areas.select(F.col("id").alias("key"), "polygon"))
    own = parts.join(hours, "left_key").groupBy(F.col("right_key").alias("area_id")).agg(F.sum(F.col("area") * F.col("density")).alias("avg_hr_yr"))
    residents = t.race_population.groupBy("area_id").agg(F.sum("count").alias("population"))
    rows = areas.select(F.col("id").alias("area_id"), "area_type", "name").join(own, "area_id", "left").join(residents, "area_id", "left").fillna(0.0, ["avg_hr_yr"])
    return rows.select("area_id", "area_type", "name", "avg_hr_yr", "population", ratio("avg_hr_yr", "population").alias("avg_hr_per_person_yr"))
