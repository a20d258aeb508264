"""File sinks and readers for hand-off formats: headerless CSV, JSON lines.

Writers never overwrite: each run writes into a new folder (see
:func:`patrolstat.session.fresh_path`) and fails if the folder exists, so
no earlier output is ever removed.  Executors write their own partitions;
only a single-document output is gathered into one task, and that document
is by definition one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Values keep their blanks, quotes and line breaks.
_FORMAT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# Empty fields are null and quoted empty ones are empty text, so no text may stand for null.
_READ = {**_FORMAT, "multiLine": True, "nullValue": "\u0001", "mode": "FAILFAST"}
# A file whose values may hold line breaks is read by one task.
_WRITE = {**_FORMAT, "maxRecordsPerFile": 1_000_000}


def write_headerless_csv(df: DataFrame, path: str) -> str:
    """Write rows as CSV without a header; nulls become empty fields."""
    df.write.mode("errorifexists").options(**_WRITE).csv(path, header=False)
    return path


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV naming columns by position from ``schema``.

    Empty unquoted fields read as null, as they were written.
    """
    return spark.read.schema(schema).options(**_READ).csv(path, header=False)


def write_csv_with_header(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").options(**_WRITE).csv(path, header=True)
    return path


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_READ).csv(path, header=True)


def write_text_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one string column as text files, one value per line."""
    df.select(column).write.mode("errorifexists").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)


def write_single_document(df: DataFrame, column: str, path: str) -> str:
    """Write a one-row frame's text column as a single file."""
    df.select(column).coalesce(1).write.mode("errorifexists").text(path)
    return path
