"""Nearest point within a distance, over a grid that is finer where points are crowded.

A cell that holds many points is split into 4 x 4 smaller ones, again and again. A
search starts in the cells around a place and goes down the splits. Every cell knows
the box of its points, which bounds how near and how far they can be, so a search
only opens cells that may hold the nearest point. All steps are equi-joins on cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.session import cut_lineage

#: Points that a cell holds before it is split, and how often it can be split.
CELL_POINTS = 64
DEPTH = 14
_SPLIT = 4
#: Keeps rounding from ruling out a cell whose nearest point lies right at a bound.
_SLACK = 1 + 1e-9


def located_points(features: DataFrame) -> DataFrame:
    """``id``, ``x`` and ``y`` of features whose ``geometry`` is a Point with finite coordinates."""
    at = features.select("id", G.point_xy("geometry").alias("at")).select("id", "at.x", "at.y")
    return at.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")) & ~F.isnan("x") & ~F.isnan("y"))


def _cell(axis: str, level: int) -> Column:
    """Cell number on a level; scaling by powers of two is exact, so cells nest exactly."""
    return F.floor(F.col(axis) * float(_SPLIT**level)).cast("long")


def _distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _grid(points: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Cells of every level with the box of their points, and all points with the smallest cell of each."""
    levels, settled, rest = [], [], points
    while True:
        level = len(levels)
        rest = rest.withColumn("cx", _cell("qx", level)).withColumn("cy", _cell("qy", level))
        box = [f(c).alias(f"{name}{c}") for c in ("x", "y") for name, f in (("min", F.min), ("max", F.max))]
        cells = cut_lineage(rest.groupBy("cx", "cy").agg(F.count("*").alias("n"), *box).withColumn("split", (F.col("n") > CELL_POINTS) & F.lit(level < DEPTH)))
        levels.append(cells.drop("n"))
        rest = rest.join(cells.select("cx", "cy", "split"), ["cx", "cy"])
        settled.append(rest.where("NOT split").drop("split").withColumn("level", F.lit(level)))
        if cells.where("split").isEmpty():
            return levels, reduce(DataFrame.unionByName, settled)
        rest = rest.where("split").drop("split", "cx", "cy")


def nearest_within(places: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """The nearest point to each place, at most ``reach`` away: ``place``, ``point`` and ``distance``.

    Both tables have ``id``, ``x`` and ``y``, all finite. At equal distance the least id
    wins. Places without a point in reach are left out.
    """
    scale = reach * (1 + 1e-6)
    spots = points.groupBy("x", "y").agg(F.min("id").alias("id")).withColumn("qx", F.col("x") / scale).withColumn("qy", F.col("y") / scale)
    levels, settled = _grid(spots)
    around = F.sequence(F.lit(-1), F.lit(1))
    asked = places.select(F.col("id").alias("place"), F.col("x").alias("px"), F.col("y").alias("py"), F.lit(reach).alias("bound"))
    asked = asked.withColumn("cx", F.explode(F.transform(around, lambda d: F.floor(F.col("px") / scale) + d)))
    asked = asked.withColumn("cy", F.explode(F.transform(around, lambda d: F.floor(F.col("py") / scale) + d)))
    own, found = Window.partitionBy("place"), []
    for level, cells in enumerate(levels):
        if level:
            cells = cells.withColumn("ux", F.floor(F.col("cx") / _SPLIT)).withColumn("uy", F.floor(F.col("cy") / _SPLIT))
            asked = asked.withColumnsRenamed({"cx": "ux", "cy": "uy"}).join(cells, ["ux", "uy"]).drop("ux", "uy")
        else:
            asked = asked.join(cells, ["cx", "cy"])
        sides = [(F.col(f"min{c}") - F.col(f"p{c}"), F.col(f"p{c}") - F.col(f"max{c}")) for c in ("x", "y")]
        near = _distance(*[F.greatest(a, b, F.lit(0.0)) for a, b in sides])
        far = _distance(*[F.greatest(F.abs(a), F.abs(b)) for a, b in sides])
        asked = asked.withColumn("near", near).withColumn("bound", F.least("bound", F.min(far).over(own)))
        asked = asked.where(F.col("near") <= F.col("bound") * _SLACK).select("place", "px", "py", "bound", "near", "cx", "cy", "split")
        if len(levels) > 1:
            asked = cut_lineage(asked)
        found.append(asked.where("NOT split").withColumn("level", F.lit(level)))
        asked = asked.where("split").drop("near", "split")
    cells = reduce(DataFrame.unionByName, found)
    cells = cells.withColumn("bound", F.min("bound").over(own)).where(F.col("near") <= F.col("bound") * _SLACK)
    pairs = cells.join(settled, ["level", "cx", "cy"]).withColumn("distance", _distance(F.col("px") - F.col("x"), F.col("py") - F.col("y")))
    best = pairs.where(F.col("distance") <= reach).groupBy("place").agg(F.min(F.struct("distance", "id")).alias("best"))
    return best.select("place", F.col("best.id").alias("point"), F.col("best.distance").alias("distance"))
