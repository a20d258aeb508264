"""CSV hand-offs return every value as it was written."""

from pyspark.sql import types as T

from patrolstat.sources import files


def test_csv_round_trip_keeps_values(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    values = [" Black ", "", None, "two\nlines", 'a "quote"', "back\\slash", "a,b", "\\", "tab\t"]
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, schema)
    files.write_headerless_csv(df, str(tmp_path / "a"))
    files.write_csv_with_header(df, str(tmp_path / "b"))
    assert sorted(map(tuple, files.read_headerless_csv(spark, str(tmp_path / "a"), schema).collect())) == rows
    assert sorted(map(tuple, files.read_csv_with_header(spark, str(tmp_path / "b"), schema).collect())) == rows
