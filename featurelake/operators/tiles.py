"""Map tiles: which points a web map shows at each zoom, so that no tile is crowded.

A point shown in a tile is also among the first of the smaller tile that holds it one
zoom deeper. So the deepest zoom is ranked first, and each zoom above ranks only what
the one below it shows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Latitude at which the usual square web map ends.
MAX_LATITUDE = 85.05


def _tile(share, zoom: int):
    """Tile number for a share (0 to 1) of the map's width or height."""
    return F.least(F.floor(share * float(2**zoom)), F.lit(2**zoom - 1)).cast("int")


def write_tiles(points: DataFrame, path: str, zooms: range = range(15), per_tile: int = 10) -> DataFrame:
    """Write the first ``per_tile`` points of every tile and zoom to ``path`` and return them.

    ``points`` has ``id``, ``x`` and ``y`` in degrees, ``score`` and any other columns,
    which are kept. The highest score comes first, NULL and NaN last, ties by the least
    id. The result adds ``zoom`` and ``rank``, and has the tile's numbers (from the
    west and from the north) as ``x`` and ``y``. Points outside the map are left out.

    Every zoom has its own folder, sorted by tile, so that a filter on ``zoom``, ``x``
    and ``y`` skips the other folders, and the files and row groups of other tiles.
    """
    on_map = (F.col("x") >= -180) & (F.col("x") < 180) & (F.abs("y") <= MAX_LATITUDE)
    north = (1 - F.asinh(F.tan(F.radians("y"))) / math.pi) / 2
    deepest = max(zooms)
    shown = points.where(on_map).withColumns({"x": _tile((F.col("x") + 180) / 360, deepest), "y": _tile(north, deepest)})
    best = Window.partitionBy("x", "y").orderBy(F.nanvl("score", F.lit(None).cast("double")).desc_nulls_last(), "id")
    above = deepest
    for zoom in sorted(zooms, reverse=True):
        shown = shown.withColumns({c: F.shiftright(c, above - zoom) for c in ("x", "y")})
        shown = shown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tile)
        folder, above = f"{path.rstrip('/')}/zoom={zoom}", zoom
        (shown.repartitionByRange("x", "y").sortWithinPartitions("x", "y", "rank")
         .write.mode("overwrite").option("parquet.block.row.count.limit", "20000").parquet(folder))
        shown = points.sparkSession.read.schema(shown.schema).parquet(folder)
    return points.sparkSession.read.schema(T.StructType([*shown.schema.fields, T.StructField("zoom", T.IntegerType())])).parquet(path)
