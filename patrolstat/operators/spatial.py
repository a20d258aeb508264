"""Point-in-polygon join on a grid of cells.

A bare ``covers(polygon, point)`` join condition has no equality key, so
Spark would compare every point with every polygon.  Instead:

1. each polygon's bounding box is cut into square grid cells;
2. each point computes the one cell it falls in (``floor(x / size)``);
3. points and polygon cells are equi-joined on the cell, giving candidate
   pairs, and the exact boundary-inclusive test runs only on those;
4. the exact test reads only the polygon's edges that meet the point's grid
   row (a horizontal band), since only edges spanning the point's y can be
   crossed by its ray or hold the point.

A point inside a polygon's box always falls in one of the box's cells, so
no match is lost, and a point lies in exactly one cell, so no pair repeats.

Cells are sized from the polygons (a quarter of the median box side).  A
polygon whose box would need more than ``max_cells`` cells uses a coarser
level whose cells are ``2**k`` times larger; points carry one cell per
level in use, so large polygons stay exact without exploding.  The cell and
polygon tables are broadcast only when a measured count is under a limit;
otherwise Spark's shuffle join (with AQE skew splitting) takes over.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.geometry import bounding_box, covers_point_by_edges, edges_in_band, part_edges, signed_edges

BROADCAST_CELL_LIMIT = 2_000_000
BROADCAST_VERTEX_LIMIT = 4_000_000


def _levels_needed(width: float, height: float, size: float, max_cells: int) -> int:
    level = 0
    while True:
        s = size * (2**level)
        cells = (math.floor(width / s) + 2) * (math.floor(height / s) + 2)
        if cells <= max_cells:
            return level
        level += 1


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    point_col: str,
    polygon_col: str,
    polygon_key: str,
    cell_size: float | None = None,
    max_cells: int = 4096,
) -> DataFrame:
    """Every (point row, polygon row) pair where the polygon covers the point.

    Boundaries count: a point on an edge shared by two polygons matches
    both; a point strictly inside a hole does not match, one on the hole's
    edge does.  Null points and null polygons match nothing.  Repeated point
    rows give repeated matches.  ``polygon_key`` must identify polygon rows.
    The output holds the columns of both inputs (names must not clash).
    """
    shapes = polygons.where(F.col(polygon_col).isNotNull()).withColumn("__box", bounding_box(polygon_col))
    w = F.col("__box.max_x") - F.col("__box.min_x")
    h = F.col("__box.max_y") - F.col("__box.min_y")
    stats = shapes.agg(
        F.percentile_approx(F.greatest(w, h), 0.5).alias("side"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size(F.flatten(F.flatten(F.col(polygon_col))))).alias("vertices"),
        F.max(w).alias("max_w"),
        F.max(h).alias("max_h"),
    ).first()
    if not stats or not stats["n"]:
        return _empty_pairs(points, polygons)
    size = cell_size or (stats["side"] / 4.0 if stats["side"] else 1.0)
    top_level = _levels_needed(stats["max_w"] or 0.0, stats["max_h"] or 0.0, size, max_cells)

    # Per polygon: the finest level whose cell count stays within max_cells.
    level = _level_expr(w, h, size, max_cells, top_level)
    cell = F.lit(size) * F.pow(F.lit(2.0), level.cast("double"))
    cells = shapes.select(
        F.col(polygon_key).alias("__key"),
        level.alias("__level"),
        F.floor(F.col("__box.min_x") / cell).alias("__x0"),
        F.floor(F.col("__box.max_x") / cell).alias("__x1"),
        F.floor(F.col("__box.min_y") / cell).alias("__y0"),
        F.floor(F.col("__box.max_y") / cell).alias("__y1"),
    ).select(
        "__key",
        "__level",
        F.explode(F.sequence("__x0", "__x1")).alias("__cx"),
        "__y0",
        "__y1",
    ).select("__key", "__level", "__cx", F.explode(F.sequence("__y0", "__y1")).alias("__cy"))

    n_cells = cells.count()
    if n_cells <= BROADCAST_CELL_LIMIT:
        cells = F.broadcast(cells)

    # Per polygon and grid row: only the edges that meet that row's band.  A
    # point's ray and the edges it may lie on all span the point's y, so the
    # band's edges decide the exact test.  The band is widened by a hair so
    # that rounding in floor(y / size) cannot leave out an edge.
    rows = shapes.select(
        F.col(polygon_key).alias("__key"),
        level.alias("__level"),
        cell.alias("__size"),
        F.floor(F.col("__box.min_y") / cell).alias("__y0"),
        F.floor(F.col("__box.max_y") / cell).alias("__y1"),
        part_edges(polygon_col).alias("__edges"),
    ).select("__key", "__level", "__size", "__edges", F.explode(F.sequence("__y0", "__y1")).alias("__cy"))
    pad = F.col("__size") * 1e-9
    bands = rows.select(
        "__key",
        "__level",
        "__cy",
        edges_in_band(
            F.col("__edges"), F.col("__cy") * F.col("__size") - pad, (F.col("__cy") + 1) * F.col("__size") + pad
        ).alias("__edges"),
    )
    if (stats["vertices"] or 0) * 2 <= BROADCAST_VERTEX_LIMIT:
        bands = F.broadcast(bands)

    pt = F.col(point_col)
    located = points.where(pt.isNotNull() & pt["x"].isNotNull() & pt["y"].isNotNull())
    levels = F.sequence(F.lit(0), F.lit(top_level))
    located = located.withColumn("__level", F.explode(levels)).withColumns(
        {
            "__cx": F.floor(pt["x"] / (F.lit(size) * F.pow(F.lit(2.0), F.col("__level").cast("double")))),
            "__cy": F.floor(pt["y"] / (F.lit(size) * F.pow(F.lit(2.0), F.col("__level").cast("double")))),
        }
    )
    candidates = located.join(cells, ["__level", "__cx", "__cy"])
    hits = (
        candidates.join(bands, ["__key", "__level", "__cy"])
        .where(covers_point_by_edges("__edges", point_col))
        .drop("__level", "__cx", "__cy", "__edges")
    )

    attributes = polygons.where(F.col(polygon_col).isNotNull()).withColumn("__key", F.col(polygon_key))
    if (stats["vertices"] or 0) <= BROADCAST_VERTEX_LIMIT:
        attributes = F.broadcast(attributes)
    return hits.join(attributes, "__key").drop("__key")


def polygon_overlaps(left: DataFrame, right: DataFrame, bands: int = 64) -> DataFrame:
    """(left_key, right_key, area) of each two polygons that overlap.

    Both inputs hold (key, polygon); keys identify rows, and null polygons meet
    nothing.  Areas are planar in the stored coordinates.  A polygon is the sum
    of the signed surfaces below its edges, so an overlap is a sum over pairs of
    edges: the surface below both.  Edges meet in vertical bands, ``bands`` of
    them over the whole extent, so that only pairs above one another are formed.
    """
    shapes = left.select(F.lit(True).alias("left"), "key", "polygon").union(right.select(F.lit(False), "key", "polygon")).where("polygon is not null")
    shapes = shapes.withColumn("box", bounding_box("polygon"))
    extent = shapes.agg(F.min("box.min_x").alias("x"), F.max("box.max_x").alias("to"), F.min("box.min_y").alias("y"), F.max("box.max_y").alias("top")).first()
    origin, floor = extent.x or 0.0, extent.y or 0.0
    width = ((extent.to or 1.0) - origin) / bands or 1.0
    edges = shapes.select("left", "key", "box", F.inline(signed_edges("polygon")))
    touched = F.sequence(F.floor((F.col("ax") - origin) / width), F.floor((F.col("bx") - origin) / width))
    edges = edges.withColumn("band", F.explode(touched))
    names = [c for c in edges.columns if c not in ("left", "band")]
    one, other = (edges.where(side).select("band", *[F.col(c).alias(f"{p}_{c}") for c in names]) for side, p in (("left", "l"), ("not left", "r")))
    boxes = " and ".join(f"l_box.min_{c} <= r_box.max_{c} and r_box.min_{c} <= l_box.max_{c}" for c in "xy")
    pairs = one.join(other, "band").where(boxes)

    start = F.greatest("l_ax", "r_ax", F.col("band") * width + origin)
    stop = F.least("l_bx", "r_bx", (F.col("band") + 1) * width + origin)
    pairs = pairs.withColumns({"start": start, "stop": stop}).where("start < stop")

    def height(side: str, x: str) -> F.Column:
        ax, ay, bx, by = (F.col(f"{side}_{c}") for c in ("ax", "ay", "bx", "by"))
        return ay - floor + (by - ay) * (F.col(x) - ax) / (bx - ax)

    pairs = pairs.withColumns({f"{side}{x}": height(side, x) for side in "lr" for x in ("start", "stop")})
    first, last = F.col("lstart") - F.col("rstart"), F.col("lstop") - F.col("rstop")
    # Mean distance of both edges, which may cross; the lower one is half of sum less distance.
    apart = F.when(first * last >= 0, F.abs(first + last) / 2).otherwise((first * first + last * last) / (2 * F.abs(first - last)))
    below = (F.col("stop") - F.col("start")) * ((F.col("lstart") + F.col("lstop") + F.col("rstart") + F.col("rstop")) / 2 - apart) / 2
    area = F.sum(F.col("l_sign") * F.col("r_sign") * below)
    found = pairs.groupBy(F.col("l_key").alias("left_key"), F.col("r_key").alias("right_key")).agg(area.alias("area"))
    # Less than this is what rounding leaves of polygons that only touch.
    return found.where(F.col("area") > 1e-12 * width * bands * ((extent.top or 0.0) - floor))


def _level_expr(w, h, size: float, max_cells: int, top_level: int):
    level = F.lit(top_level)
    for k in range(top_level - 1, -1, -1):
        s = size * (2**k)
        fits = (F.floor(w / s) + 2) * (F.floor(h / s) + 2) <= max_cells
        level = F.when(fits, F.lit(k)).otherwise(level)
    return level


def _empty_pairs(points: DataFrame, polygons: DataFrame) -> DataFrame:
    schema = T.StructType(points.schema.fields + polygons.schema.fields)
    return points.sparkSession.createDataFrame([], schema)
