import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from patrolstat.functions.normal import normal_cdf, normal_quantile
from patrolstat.operators import distribution as dist
from patrolstat.plans import presence


def _params(spark, rows):
    return spark.createDataFrame(rows, "grp string, mu double, sigma double")


def test_normal_functions_match_stdlib(spark):
    xs = [-40.0, -8.0, -7.0711, -3.0, -0.5, 0.0, 0.3, 2.5, 7.2, 40.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", normal_cdf(F.col("x")).alias("c")).collect()
    for r in got:
        assert abs(r.c - NormalDist().cdf(r.x)) < 1e-15
    ps = [1e-300, 1e-10, 0.001, 0.0749, 0.075, 0.1, 0.5, 0.925, 1 - 1e-12]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select("p", normal_quantile(F.col("p")).alias("z")).collect()
    for r in got:
        assert r.z == pytest.approx(NormalDist().inv_cdf(r.p), rel=1e-15, abs=1e-15)


def test_published_quantile_dots(spark):
    # Median 11.4, sigma 0.2, 20 dots: first, tenth and last dots as published.
    dots = dist.quantile_dots(_params(spark, [("g", math.log(11.4), 0.2)]), n=20).orderBy("i").collect()
    assert [round(dots[k].x, 6) for k in (0, 9, 19)] == [7.703082, 11.257921, 16.871168]


def test_published_lower_bound(spark):
    params = _params(spark, [("g", math.log(21.616805912410005), 0.2)])
    r = dist.lower_tail_interval(params, dist.quantile_dots(params)).first()
    assert r.bound == pytest.approx(16.72928456617918, rel=1e-12)
    assert r.n_below == 20


def test_stacks_small_example(spark):
    dots = spark.createDataFrame([("g", v) for v in [3.0, 0.0, 1.25, 1.0]], "grp string, x double")
    rows = sorted((r.stack, r.center, r.n) for r in dist.dotplot_stacks(dots).collect())
    assert rows == [(1, 0.5, 2), (2, 1.25, 1), (3, 3.0, 1)]


def test_stacks_cover_all_dots(spark):
    params = _params(spark, [("a", math.log(21.6), 0.2), ("b", math.log(3.0), 0.5)])
    dots = dist.quantile_dots(params)
    stacks = dist.dotplot_stacks(dots)
    sizes = {r.grp: r.s for r in stacks.groupBy("grp").agg(F.sum("n").alias("s")).collect()}
    assert sizes == {"a": 200, "b": 200}


def test_density_and_cdf_grids(spark):
    params = _params(spark, [("a", 1.0, 0.2)])
    d = dist.lognormal_density(params).orderBy("i").collect()
    c = dist.lognormal_cdf(params).orderBy("i").collect()
    assert len(d) == 10001 and len(c) == 1001
    assert d[0].x == 0.01 and d[-1].x == pytest.approx(50.0)
    ps = [r.p_less_than_x for r in c]
    assert all(a <= b for a, b in zip(ps, ps[1:]))
    x = c[500].x
    want = NormalDist().cdf((math.log(x) - 1.0) / 0.2)
    assert c[500].p_less_than_x == pytest.approx(want, abs=1e-14)


def test_presence_job(spark, mid_dir):
    r = presence.presence_distribution_job(spark, mid_dir).first()
    assert r.mu == pytest.approx(math.log(r.mean_density)) and r.sigma == 0.2 and r.n_below == 20
    params = {p.grp: p for p in presence.lognormal_params(spark, mid_dir).collect()}
    assert params["all"].mu == pytest.approx(r.mu)
    assert len(params) > 2
