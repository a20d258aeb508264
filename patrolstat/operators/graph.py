"""Networks given as tables of links: connected components and core numbers.

Components come from alternating star operations.  Each pass links every node to
the smallest node it knows, first its larger neighbours, then its smaller ones.
Passes are joins and grouped minima, so no component is ever gathered in one
place, and each pass is written to the shared folder, so a lost executor costs
one pass at most.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.session import stored


def _tighten(links: DataFrame) -> DataFrame:
    """One large-star and one small-star pass over links (a, b) with a > b."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("m"))
    joined = large.join(smallest, "a")
    return joined.select("a", F.col("m").alias("b")).union(joined.where("b > m").select("b", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked node; the component's id is its smallest node.

    ``links`` holds two columns of ids, in any order, repeats allowed.  Nodes
    without links are not returned.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = stored(links, "components")
    state = None
    while True:
        links = stored(_tighten(links), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)


#: Components with at most so many links are solved in one task each.
TASK_LINKS = 1_000_000


def _peeled(links: pa.Table) -> pa.Table:
    """Core number of each node: nodes are removed by the links they have left, fewest first."""
    near = defaultdict(set)
    for a, b in zip(links.column("a").to_pylist(), links.column("b").to_pylist(), strict=True):
        near[a].add(b)
    left = {node: len(others) for node, others in near.items()}
    waiting: list[list[int]] = [[] for _ in range(max(left.values()) + 1)]
    for node, n in left.items():
        waiting[n].append(node)
    core, k = {}, 0
    while k < len(waiting):
        if not waiting[k]:
            k += 1
            continue
        node = waiting[k].pop()
        if node in core:
            continue
        core[node] = k
        for other in near[node]:
            if other not in core and left[other] > k:
                left[other] -= 1
                waiting[left[other]].append(other)
    return pa.table({"id": pa.array(core, pa.int64()), "core": pa.array(core.values(), pa.int64())})


def _settled(links: DataFrame) -> DataFrame:
    """Core numbers of components of any size.

    A node's number is the largest k for which k neighbours have a number of k or
    more.  Starting from the number of neighbours, repeating this rule lowers all
    numbers to that point.
    """
    core = stored(links.groupBy("a").agg(F.count("*").alias("core")), "cores")
    while True:
        known = links.join(core, "a").join(core.select(F.col("a").alias("b"), F.col("core").alias("other")), "b")
        levels = known.groupBy("a", "core", F.least("core", "other").alias("level")).count()
        at_least = F.sum("count").over(Window.partitionBy("a").orderBy(F.desc("level")))
        new = levels.withColumn("core_now", F.least("level", at_least)).groupBy("a", "core").agg(F.max("core_now").alias("core_now"))
        new = stored(new, "cores")
        if new.where("core_now < core").isEmpty():
            return core.withColumnRenamed("a", "id")
        core = new.select("a", F.col("core_now").alias("core"))


def core_numbers(links: DataFrame, groups: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(id, core) of each linked node: the largest k for which it belongs to nodes with k links each among themselves.

    ``links`` holds each link (a, b) once, without links of a node to itself, and
    ``groups`` the component of each node, as :func:`components` returns them.
    Small components are solved in one task each, however long their chains.
    Others take joins over all their links, in as many rounds as it takes for
    removals to spread.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = both.join(groups.select(F.col("id").alias("a"), "component_id"), "a")
    sizes = both.groupBy("component_id").count().select("component_id", (F.col("count") > 2 * task_links).alias("large"))
    both = stored(both.join(sizes, "component_id"), "network")

    small = both.where("not large").groupBy("component_id").applyInArrow(_peeled, "id long, core long")
    large = both.where("large").select("a", "b")
    return small if large.isEmpty() else small.union(_settled(large))
