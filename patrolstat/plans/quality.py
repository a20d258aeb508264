"""Data quality: validated ingest, raw-table profiles and approximate summaries.

Ingest jobs read a raw table with its declared schema, route invalid rows
to a quarantine table with a reason, drop exact repeats and write a clean
table.  Their output folder is named by a fingerprint of the input files
(paths, sizes, modification times), and a finished output is marked by
a ``done`` marker table: rerunning on the same input finds the finished
table and returns it unchanged instead of writing a second copy, and no
existing folder is ever overwritten or removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.columns import elapsed_hours, local_year
from patrolstat.session import work_dir
from patrolstat.sources.tables import SCHEMAS, TABLE_NAMES, Tables, table_path

# ------------------------------------------------------------ idempotent output


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times.

    Only file metadata is listed (the binary-file source skips the content
    column when it is not selected), and the listing is reduced on the
    executors to a file count, a byte total and two order-independent hash
    sums, so a table of millions of files never comes to the driver whole.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select(
            F.concat_ws(
                "|", "path", F.col("length").cast("string"), F.unix_micros("modificationTime").cast("string")
            ).alias("entry"),
            "length",
        )
    )
    summary = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.coalesce(F.sum(F.xxhash64("entry").cast("decimal(38,0)")), F.lit(0)).alias("h64"),
        F.coalesce(F.sum(F.hash("entry").cast("long")), F.lit(0)).alias("h32"),
    ).first()
    text = f"{summary['files']}|{summary['bytes']}|{summary['h64']}|{summary['h32']}"
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def finished_attempt(spark: SparkSession, root: str, key: str) -> str | None:
    """A completed output folder ``{root}/{key}-*``, if an earlier run left one.

    A run writes a one-line ``done`` table naming its folder only after the
    clean and quarantine tables are complete, so its presence marks a
    finished output.  (Spark's own ``_SUCCESS`` files are hidden from file
    listings, hence the explicit marker.)
    """
    try:
        rows = spark.read.text(f"{root}/{key}-*/done").collect()
    except AnalysisException:
        return None
    return sorted(r.value for r in rows)[0] if rows else None


def _ingest(spark: SparkSession, kind: str, inputs: list[str], rules: str, out_dir: str | None, build) -> str:
    """Run ``build`` into a new attempt folder unless the same inputs were finished under the same ``rules``."""
    root = out_dir or f"{work_dir(spark)}/{kind}"
    key = hashlib.sha256("|".join([input_fingerprint(spark, inputs), *inputs, rules]).encode()).hexdigest()[:24]
    done = finished_attempt(spark, root, key)
    if done:
        return done
    target = f"{root}/{key}-{uuid.uuid4().hex[:12]}"
    build(target)
    marker = spark.createDataFrame([(target,)], "value string")
    marker.coalesce(1).write.mode("errorifexists").text(f"{target}/done")
    return target


# ------------------------------------------------------------ attendance ingest

UNIT_PATTERN = r"^[0-9]{1,3}$"
CLEAN_ATTENDANCE_COLUMNS = [*SCHEMAS["attendance"].fieldNames(), "start_year", "hours"]


CLEAN_ATTENDANCE_SCHEMA = T.StructType(
    [*SCHEMAS["attendance"], T.StructField("start_year", T.IntegerType()), T.StructField("hours", T.DoubleType())]
)


def attendance_reason() -> Column:
    """Why an attendance row is invalid, or null for a valid row."""
    unit_ok = F.coalesce(F.trim(F.col("unit")).rlike(UNIT_PATTERN), F.lit(False))
    return (
        F.when(F.col("start_timestamp").isNull(), F.lit("null start_timestamp"))
        .when(
            F.col("end_timestamp").isNotNull() & (F.col("end_timestamp") < F.col("start_timestamp")),
            F.lit("end_timestamp before start_timestamp"),
        )
        .when(~unit_ok, F.lit("unit is not one to three digits"))
    )


def clean_attendance(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw attendance into (clean distinct rows with year and hours, quarantine)."""
    checked = raw.withColumn("reason", attendance_reason())
    good = (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .distinct()
        .withColumns(
            {
                "start_year": local_year("start_timestamp"),
                "hours": elapsed_hours("start_timestamp", "end_timestamp"),
            }
        )
    )
    bad = checked.where(F.col("reason").isNotNull()).distinct()
    return good, bad


def attendance_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate attendance, quarantine bad rows, drop repeats, write by local year.

    Returns the clean table read back from storage.
    """

    def build(target: str) -> None:
        good, bad = clean_attendance(Tables(spark, data_dir).attendance)
        # Large years are split over several files, small ones share a task.
        good.hint("rebalance", "start_year").sortWithinPartitions("start_year").write.mode("errorifexists").partitionBy("start_year").parquet(
            f"{target}/clean"
        )
        bad.write.mode("errorifexists").parquet(f"{target}/quarantine")

    rules = str(attendance_reason())
    folder = _ingest(spark, "attendance_clean", [table_path(data_dir, "attendance")], rules, out_dir, build)
    return spark.read.schema(CLEAN_ATTENDANCE_SCHEMA).parquet(f"{folder}/clean").select(*CLEAN_ATTENDANCE_COLUMNS)


ATTENDANCE_INGEST_SQL = """
SELECT DISTINCT officer_id, unit, unit_id, start_timestamp, end_timestamp, present_for_duty,
       CAST(year(timezone('America/Chicago', start_timestamp)) AS INTEGER) AS start_year,
       CAST(epoch_us(end_timestamp) - epoch_us(start_timestamp) AS DOUBLE) / 3600000000.0 AS hours
FROM attendance
WHERE start_timestamp IS NOT NULL
  AND NOT (end_timestamp IS NOT NULL AND end_timestamp < start_timestamp)
  AND coalesce(regexp_full_match(trim(unit), '[0-9]{1,3}'), false)
"""

# ------------------------------------------------------------ allegation ingest


def _valid_point(point: str) -> F.Column:
    x, y = F.col(point)["x"], F.col(point)["y"]
    ok = (x >= -180) & (x <= 180) & (y >= -90) & (y <= 90) & ~((x == 0) & (y == 0))
    return F.coalesce(ok, F.lit(False))


CLEAN_LINK_SCHEMA = "crid string, officer_id long, incident_date timestamp, x double, y double"


def clean_allegation_links(allegations: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean complaint-officer links with complaint details, quarantined links)."""
    complaints = allegations.distinct()
    crids = complaints.select("crid").distinct()
    distinct_links = links.distinct()
    orphan = distinct_links.join(crids, distinct_links["allegation_id"] == crids["crid"], "left_anti")
    bad = (
        distinct_links.where(F.col("officer_id").isNull())
        .withColumn("reason", F.lit("null officer_id"))
        .unionByName(orphan.where(F.col("officer_id").isNotNull()).withColumn("reason", F.lit("unknown complaint")))
    )
    good_links = distinct_links.where(F.col("officer_id").isNotNull()).withColumnRenamed("allegation_id", "crid")
    valid = _valid_point("point")
    good = good_links.join(complaints, "crid").select(
        "crid",
        "officer_id",
        "incident_date",
        F.when(valid, F.col("point.x")).alias("x"),
        F.when(valid, F.col("point.y")).alias("y"),
    )
    return good, bad


def allegation_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate complaints and their named officers; write one clean link table."""

    def build(target: str) -> None:
        t = Tables(spark, data_dir)
        good, bad = clean_allegation_links(t.allegations, t.officer_allegations)
        good.write.mode("errorifexists").parquet(f"{target}/clean")
        bad.write.mode("errorifexists").parquet(f"{target}/quarantine")

    srcs = [table_path(data_dir, "allegations"), table_path(data_dir, "officer_allegations")]
    folder = _ingest(spark, "allegation_links", srcs, str(_valid_point("point")), out_dir, build)
    return spark.read.schema(CLEAN_LINK_SCHEMA).parquet(f"{folder}/clean")


ALLEGATION_INGEST_SQL = """
WITH a AS (SELECT DISTINCT * FROM allegations),
l AS (SELECT DISTINCT * FROM officer_allegations WHERE officer_id IS NOT NULL)
SELECT a.crid, l.officer_id, a.incident_date,
       CASE WHEN a.point.x BETWEEN -180 AND 180 AND a.point.y BETWEEN -90 AND 90
             AND NOT (a.point.x = 0 AND a.point.y = 0) THEN a.point.x END AS x,
       CASE WHEN a.point.x BETWEEN -180 AND 180 AND a.point.y BETWEEN -90 AND 90
             AND NOT (a.point.x = 0 AND a.point.y = 0) THEN a.point.y END AS y
FROM l JOIN a ON a.crid = l.allegation_id
"""

# ------------------------------------------------------------ table profiles


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table-level counts and the column's null count.

    A single grouping by every column (map-side combined, like ``distinct``)
    yields all figures at once: the number of groups is the number of
    distinct rows, the sum of group sizes is the row count, and each
    column's null count is the size of the groups where it is null.
    """
    cols = df.columns
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
    counts = groups.agg(
        F.sum("__n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        *[
            F.coalesce(F.sum(F.when(F.col(f"`{c}`").isNull(), F.col("__n"))), F.lit(0)).alias(f"null_{i}")
            for i, c in enumerate(cols)
        ],
    )
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").alias("n_null")) for i, c in enumerate(cols)]
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_distinct_rows").cast("long"),
        F.lit(len(cols)).alias("n_columns"),
        F.inline(per_column),
    ).select("table_name", "column_name", "n_rows", "n_distinct_rows", "n_columns", "n_null")


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct rows and per-column null counts of every raw table."""
    t = Tables(spark, data_dir)
    out = None
    for name in TABLE_NAMES:
        p = profile_table(getattr(t, name), name)
        out = p if out is None else out.unionByName(p)
    return out


RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{col}' AS column_name,
       (SELECT count(*) FROM {name}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_distinct_rows,
       {len(SCHEMAS[name].fieldNames())} AS n_columns,
       (SELECT count(*) FROM {name} WHERE "{col}" IS NULL) AS n_null"""
    for name in TABLE_NAMES
    for col in SCHEMAS[name].fieldNames()
)

# ------------------------------------------------------------ approximations


def approx_distinct_officers_unit_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct officers per unit and local year (HyperLogLog++).

    The sketch keeps a fixed-size register array per group, so memory does
    not grow with the number of officers and partial sketches merge
    map-side.
    """
    a = Tables(spark, data_dir).attendance.where(F.col("present_for_duty") & F.col("start_timestamp").isNotNull())
    return a.groupBy("unit", local_year("start_timestamp").alias("year")).agg(
        F.approx_count_distinct("officer_id", rsd).alias("n_officers")
    )


APPROX_DISTINCT_OFFICERS_UNIT_YEAR_SQL = """
SELECT unit, CAST(year(timezone('America/Chicago', start_timestamp)) AS INTEGER) AS year,
       count(DISTINCT officer_id) AS n_officers
FROM attendance WHERE present_for_duty AND start_timestamp IS NOT NULL GROUP BY ALL
"""


def approx_shift_hours_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile shift hours per unit.

    ``percentile_approx`` keeps a bounded quantile summary per group; each
    result is a real value of the group whose rank is within ``n /
    accuracy`` of the target.
    """
    a = Tables(spark, data_dir).attendance.where(F.col("present_for_duty"))
    hours = a.select("unit", elapsed_hours("start_timestamp", "end_timestamp").alias("h")).where(
        F.col("h").isNotNull()
    )
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return hours.groupBy("unit").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "unit", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
