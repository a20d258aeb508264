"""Declared schemas of the raw tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so the column types
are fixed by the code rather than inferred from whatever files are found.
Parquet column pruning and filter pushdown still apply: callers select
only what they need and Catalyst narrows the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Parts, then rings (shell first, holes after), then closed vertex lists.
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

SCHEMAS: dict[str, T.StructType] = {
    "areas": T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("area_type", T.StringType()),
            T.StructField("polygon", MULTIPOLYGON),
        ]
    ),
    "police_units": T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("unit_name", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "race_population": T.StructType(
        [
            T.StructField("area_id", T.IntegerType()),
            T.StructField("race", T.StringType()),
            T.StructField("count", T.IntegerType()),
        ]
    ),
    "officers": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("last_unit_id", T.IntegerType()),
            T.StructField("resignation_date", T.DateType()),
            T.StructField("race", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("birth_year", T.IntegerType()),
            T.StructField("allegation_count", T.LongType()),
            T.StructField("trr_count", T.LongType()),
        ]
    ),
    "attendance": T.StructType(
        [
            T.StructField("officer_id", T.LongType()),
            T.StructField("unit", T.StringType()),
            T.StructField("unit_id", T.IntegerType()),
            T.StructField("start_timestamp", T.TimestampType()),
            T.StructField("end_timestamp", T.TimestampType()),
            T.StructField("present_for_duty", T.BooleanType()),
        ]
    ),
    "allegations": T.StructType(
        [
            T.StructField("crid", T.StringType()),
            T.StructField("incident_date", T.TimestampType()),
            T.StructField("point", POINT),
        ]
    ),
    "officer_allegations": T.StructType(
        [
            T.StructField("allegation_id", T.StringType()),
            T.StructField("officer_id", T.LongType()),
        ]
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {TABLE_NAMES}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``Tables(spark, path).attendance`` reads the table on first use and
    returns the same DataFrame afterwards, so one job plans each scan once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
