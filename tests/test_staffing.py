import pytest

from patrolstat.plans import staffing as s
from tests.oracle import check_against_sql

CASES = [
    (s.district_population, s.DISTRICT_POPULATION_SQL),
    (s.officers_per_capita, s.OFFICERS_PER_CAPITA_SQL),
    (s.district_staffing_rank, s.DISTRICT_STAFFING_RANK_SQL),
    (s.district_race_population, s.DISTRICT_RACE_POPULATION_SQL),
    (s.max_district_race_mix, s.MAX_DISTRICT_RACE_MIX_SQL),
    (s.min_district_race_mix, s.MIN_DISTRICT_RACE_MIX_SQL),
    (s.typical_district_race_mix, s.TYPICAL_DISTRICT_RACE_MIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, query, sql):
    check_against_sql(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(query(spark, odd_dir), odd_dir, sql)


def test_published_rates(spark):
    # 144096 residents and 271 officers give the published rates.
    df = spark.createDataFrame([(144096, 271)], "population long, num_officers long")
    from patrolstat.functions.columns import ratio
    from pyspark.sql import functions as F
    r = df.select(ratio("population", "num_officers").alias("pc")).withColumn("k", ratio(F.lit(10000.0), "pc")).first()
    assert r.pc == pytest.approx(531.719557195572, rel=1e-15)
    assert r.k == pytest.approx(18.806906506773263, rel=1e-15)
