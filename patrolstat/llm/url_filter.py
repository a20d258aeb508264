"""URL filter: fixed rules first, then each host's reputation.

Labelled pages give every host a count of bad outcomes.  A host's rate is
shrunk towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards the overall rate, each by a beta prior whose
strength is estimated from how much the rates of one level differ.  A page is
blocked if its host's rate exceeds ``BAD_RATE`` even at the lower bound of the
posterior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm.corpus import read_corpus
from patrolstat.session import stored

#: (verdict, host and path); the longest rule that fits decides.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
BAD_RATE = 0.5
#: Standard deviations from the posterior's mean to its lower bound.
BOUND = 1.645
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label before it."""
    return F.regexp_extract(host, r"([^.@:]+\.)?((co|com|org|net|gov|edu|ac)\.[a-z]{2}|[^.@:]+)(:[0-9]*)?$", 0)


def suffix_of(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]+\.", "")


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule whose host is ``host`` or a parent, and whose path starts ``path``; else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """Prior strength, in pages, from how much bad rates differ between groups of (n, bad) beyond chance."""
    mean = groups.where("n > 0").agg(F.sum("n").alias("n"), (F.sum("bad") / F.sum("n")).alias("m"), F.count("*").alias("k"), (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("w")).first()
    if not mean.n or mean.m in (0, 1) or mean.n - mean.w < 1:
        return 10.0
    spread = groups.where("n > 0").agg(F.sum(F.col("n") * (F.col("bad") / F.col("n") - mean.m) ** 2)).first()[0]
    free = mean.n - mean.w
    share = (spread / (mean.m * (1 - mean.m)) - (mean.k - 1)) / max(free - (mean.k - 1), 1)
    return 1 / min(max(share, 1e-3), 0.999) - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad_rate, lower_bound) from (host, bad) rows, one a page; a null ``bad`` is a page without a label."""
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
    hosts = stored(hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("domain"))), "url-filter")
    levels = {"suffix": ["suffix"], "domain": ["suffix", "domain"]}
    groups = {level: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")) for level, keys in levels.items()}
    total = hosts.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0))).first()[0]

    def shrunk(table: DataFrame, prior: Column, name: str) -> DataFrame:
        weight = _strength(table.select("n", "bad"))
        return table.withColumn(name, (F.col("bad") + weight * prior) / (F.col("n") + weight)).withColumn("weight", F.col("n") + weight)

    suffixes = shrunk(groups["suffix"], F.lit(total), "suffix_rate").select("suffix", "suffix_rate")
    domains = shrunk(groups["domain"].join(suffixes, "suffix"), F.col("suffix_rate"), "domain_rate").select("domain", "domain_rate")
    rated = shrunk(hosts.join(domains, "domain"), F.col("domain_rate"), "bad_rate")
    error = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("weight") + 1))
    return rated.select("host", "n", "bad_rate", F.greatest(F.col("bad_rate") - BOUND * error, F.lit(0.0)).alias("lower_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate, lower_bound) of each row of ``pages``.

    ``outcomes`` holds (page_id, bad) of labelled pages; a page with several
    counts as bad if one of them is.  A null url, or one without ``://``, has
    an empty host and path, and such pages share one reputation.  Repeated
    rows count as pages of their own.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = parts.join(outcomes.groupBy("page_id").agg(F.max("bad").alias("bad")), "page_id", "left")
    judged = parts.join(stored(host_reputation(labelled.select("host", "bad")), "url-filter"), "host", "left")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("lower_bound") > BAD_RATE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.rule.alias("rule"), F.coalesce(rule.verdict, own).alias("verdict"), "bad_rate", "lower_bound")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on every page; its outcome is the label of the document whose number ends its path."""
    pages, labels = read_corpus(spark, data_dir, "pages"), read_corpus(spark, data_dir, "labels")
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})[^/0-9]*$", 1).try_cast("long")
    outcomes = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", (F.col("quality") == 0).alias("bad"))
    return judge_pages(pages, outcomes)
