"""Point-in-box joins through a multi-level grid.

Each box is keyed at the one grid level whose cell is at least as wide as
the box, so it covers at most 2 x 2 cells; each point is keyed once per level
in use. An equi-join on (level, cell) followed by the exact comparison then
finds every pair exactly once, with no cross join. Adaptive execution broadcasts
the boxes where their bytes are few and splits hot cells otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_CELL = 2.0 ** -12  # degrees
MAX_LEVEL = 24
# Coordinates beyond this share the outermost cells.
LIMIT = BASE_CELL * 2.0**MAX_LEVEL


def _known(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def _clipped(c):
    return F.least(F.greatest(F.col(c), F.lit(-LIMIT)), F.lit(LIMIT))


def _level(span):
    lvl = F.ceil(F.log2(F.greatest(span, F.lit(BASE_CELL)) / BASE_CELL))
    return F.least(F.greatest(lvl, F.lit(0)), F.lit(MAX_LEVEL)).cast("int")


def points_in_boxes(points: DataFrame, boxes: DataFrame, x: str = "x", y: str = "y",
                    minx: str = "minx", maxx: str = "maxx", miny: str = "miny", maxy: str = "maxy") -> DataFrame:
    """All (point, box) pairs with minx <= x <= maxx and miny <= y <= maxy (edges count).

    Points and boxes with NULL or NaN coordinates never match; a box may be open on a
    side, with an infinite edge there.
    """
    bx = boxes.where(_known(minx, maxx, miny, maxy) & (F.col(minx) <= F.col(maxx)) & (F.col(miny) <= F.col(maxy)))
    span = F.greatest(_clipped(maxx) - _clipped(minx), _clipped(maxy) - _clipped(miny))
    keyed = bx.withColumn("_lvl", _level(span)).withColumn("_cs", F.lit(BASE_CELL) * F.pow(F.lit(2.0), "_lvl"))
    for cell, low, high in (("_cx", minx, maxx), ("_cy", miny, maxy)):
        keyed = keyed.withColumn(cell, F.explode(F.sequence(F.floor(_clipped(low) / F.col("_cs")), F.floor(_clipped(high) / F.col("_cs")))))
    keyed = keyed.drop("_cs")
    # The levels in use: at most MAX_LEVEL + 1 values, collected to key the points.
    levels = sorted(r[0] for r in bx.select(_level(span)).distinct().collect())
    if not levels:
        return _empty_pairs(points, boxes)
    pts = points.where(_known(x, y)).withColumn("_lvl", F.explode(F.array(*[F.lit(v) for v in levels])))
    cs = F.lit(BASE_CELL) * F.pow(F.lit(2.0), F.col("_lvl"))
    pts = pts.withColumn("_cx", F.floor(_clipped(x) / cs)).withColumn("_cy", F.floor(_clipped(y) / cs))
    joined = pts.join(keyed, ["_lvl", "_cx", "_cy"])
    exact = ((F.col(minx) <= F.col(x)) & (F.col(x) <= F.col(maxx)) & (F.col(miny) <= F.col(y)) & (F.col(y) <= F.col(maxy)))
    return joined.where(exact).drop("_lvl", "_cx", "_cy")


def _empty_pairs(points: DataFrame, boxes: DataFrame) -> DataFrame:
    schema = points.schema
    for f in boxes.schema.fields:
        schema = schema.add(f)
    return points.sparkSession.createDataFrame([], schema)
