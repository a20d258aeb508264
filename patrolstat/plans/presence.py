"""Presence distribution: a log-normal model of daily officer density.

Each district's daily officer density (officers on duty per square mile,
from the presence table) and the city-wide mean density define log-normal
laws whose median is the observed value and whose log-scale deviation is
fixed at 0.2.  From them come density and CDF curves, a quantile dotplot
of 200 dots, its stacks, and a one-sided lower 10% bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.normal import normal_quantile
from patrolstat.operators import distribution as dist
from patrolstat.plans.geography import district_presence_of
from patrolstat.session import fresh_path, stored
from patrolstat.sources.tables import Tables

SIGMA = 0.2
CITY_GROUP = "all"


def presence_groups(t: Tables) -> DataFrame:
    """``grp, m``: each district's daily officer density and the city-wide mean.

    The presence table (one row per district) is stored once, so the
    district rows and the city mean do not each rerun its attendance scan.
    """
    presence = stored(district_presence_of(t), "district_presence").select(
        F.col("name").alias("grp"), F.col("avg_o_per_sqmi_ea_day").alias("m")
    )
    city = presence.agg(F.avg("m").alias("m")).select(F.lit(CITY_GROUP).alias("grp"), "m")
    return presence.unionByName(city)


def lognormal_params_of(t: Tables) -> DataFrame:
    return dist.lognormal_params(presence_groups(t), "grp", "m", sigma=SIGMA)


def lognormal_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-normal parameters per district and city-wide; the median is the observed density."""
    return lognormal_params_of(Tables(spark, data_dir))


def lognormal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curve on 10,001 points from 0.01 to 50 for each parameter group."""
    return dist.lognormal_density(lognormal_params_of(Tables(spark, data_dir)))


def lognormal_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative probability on 1,001 points from 0.01 to 20 for each group."""
    return dist.lognormal_cdf(lognormal_params_of(Tables(spark, data_dir)))


def quantile_dots(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The n evenly spaced quantiles of each group's law (quantile dotplot dots)."""
    return dist.quantile_dots(lognormal_params_of(Tables(spark, data_dir)), n)


def dotplot_stacks(spark: SparkSession, data_dir: str, width: float = 1.25) -> DataFrame:
    """Each group's quantile dots stacked into dotplot columns of fixed width."""
    dots = dist.quantile_dots(lognormal_params_of(Tables(spark, data_dir)))
    return dist.dotplot_stacks(dots, width=width)


def lower_tail_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: the 10% quantile and the number of dots below it."""
    params = lognormal_params_of(Tables(spark, data_dir))
    return dist.lower_tail_interval(params, dist.quantile_dots(params))


def presence_distribution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the city-wide law and write its curves, dots and stacks.

    The one-row parameter table is written first and read back, so the
    four outputs derive from a stored table instead of recomputing the
    presence table (and its attendance scan) four times.  Returns one row:
    ``mean_density, mu, sigma, bound, n_below``.
    """
    out = out_dir or fresh_path(spark, "presence_distribution")
    t = Tables(spark, data_dir)
    city = presence_groups(t).where(F.col("grp") == CITY_GROUP)
    params = city.where(F.col("m") > 0).select(
        "grp", "m", F.log("m").alias("mu"), F.lit(SIGMA).alias("sigma")
    )
    params.write.mode("errorifexists").parquet(f"{out}/params")
    stored = spark.read.parquet(f"{out}/params")

    dist.lognormal_density(stored).write.mode("errorifexists").parquet(f"{out}/density")
    dist.lognormal_cdf(stored).write.mode("errorifexists").parquet(f"{out}/cdf")
    dist.quantile_dots(stored).write.mode("errorifexists").parquet(f"{out}/dots")
    dots = spark.read.parquet(f"{out}/dots")
    dist.dotplot_stacks(dots).write.mode("errorifexists").parquet(f"{out}/stacks")

    below = dots.agg(F.count_if(F.col("p_less_than_x") < 0.1).alias("n_below"))
    bound = F.exp(F.col("mu") + F.col("sigma") * normal_quantile(F.lit(0.1)))
    summary = stored.select(
        F.col("m").alias("mean_density"), "mu", "sigma", bound.alias("bound")
    )
    return summary.withColumn("n_below", below.scalar().cast("long"))
