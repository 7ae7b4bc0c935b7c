"""Arrow-batched geometry functions for shapes that need a WKB reader.

WKT, point coordinates, window tests, envelopes and lengths are Arrow UDFs:
each task receives an Arrow batch of WKB bytes and decodes all of its Points
and LineStrings at once with numpy from the batch buffers, reading only other
shapes row by row. Validity is read row by row. NULL geometry gives NULL; malformed bytes give NULL
(or ``False`` / invalid) and never fail the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from featurelake.functions import _shapes

ENVELOPE_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("minx", "maxx", "miny", "maxy")])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


@arrow_udf(T.StringType())
def _wkt_udf(geoms: pa.Array) -> pa.Array:
    return pa.array(_shapes.batch_wkt(geoms), type=pa.string())


@arrow_udf(POINT_TYPE)
def _point_udf(geoms: pa.Array) -> pa.Array:
    x, y, is_point = _shapes.batch_point_xy(geoms)
    fields = [pa.array(x, type=pa.float64()), pa.array(y, type=pa.float64())]
    return pa.StructArray.from_arrays(fields, names=["x", "y"], mask=pa.array(~is_point))


@arrow_udf(ENVELOPE_TYPE)
def _envelope_udf(geoms: pa.Array) -> pa.Array:
    env = _shapes.batch_envelope(geoms)
    missing = np.isnan(env[:, 0])
    fields = [pa.array(env[:, i], type=pa.float64()) for i in range(4)]
    return pa.StructArray.from_arrays(fields, names=["minx", "maxx", "miny", "maxy"], mask=pa.array(missing))


def _valid_series(geoms: pd.Series) -> pd.Series:
    def one(b):
        if b is None:
            return None
        g = _shapes.try_parse(b)
        return bool(g) and _shapes.is_valid(g)

    return geoms.map(one).astype("object")


_valid_udf = pandas_udf(_valid_series, T.BooleanType())


@arrow_udf(T.DoubleType())
def _length_udf(geoms: pa.Array) -> pa.Array:
    lengths = _shapes.batch_line_length(geoms)
    return pa.array(lengths, type=pa.float64(), mask=np.isnan(lengths))


@arrow_udf(T.BooleanType())
def _intersects_udf(geoms: pa.Array, xmin: pa.Array, ymin: pa.Array, xmax: pa.Array, ymax: pa.Array) -> pa.Array:
    if len(geoms) == 0:
        return pa.array([], type=pa.bool_())
    rect = (xmin[0].as_py(), ymin[0].as_py(), xmax[0].as_py(), ymax[0].as_py())
    return pa.array(_shapes.batch_intersects(geoms, rect), type=pa.bool_())


def to_wkt(geom) -> Column:
    """OGC WKT of the stored geometry, either byte order; NULL for NULL or malformed.

    Points and LineStrings of each Arrow batch are decoded together with numpy;
    other shapes are read row by row.
    """
    return _wkt_udf(_col(geom))


def point_xy(geom) -> Column:
    """Struct ``x, y`` of a 2-D Point (NaN for the empty point); NULL for NULL, other shapes or junk.

    Decoded for a whole Arrow batch at once; take both fields from one call.
    """
    return _point_udf(_col(geom))


@arrow_udf(T.DoubleType())
def _point_line_distance_udf(geoms: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
    px = np.asarray(xs.to_numpy(zero_copy_only=False), dtype=float)
    py = np.asarray(ys.to_numpy(zero_copy_only=False), dtype=float)
    d = _shapes.batch_point_line_distance(geoms, px, py)
    return pa.array(d, type=pa.float64(), mask=np.isnan(d))


def point_line_distance(geom, x, y) -> Column:
    """Planar distance from the point (x, y) to a LineString; NULL for other shapes or a missing point."""
    return _point_line_distance_udf(_col(geom), _col(x), _col(y))


def envelope(geom) -> Column:
    """Struct of least and greatest x and y over the coordinates; NULL when empty or malformed.

    Points and LineStrings of each Arrow batch are decoded together with numpy;
    other shapes are read row by row.
    """
    return _envelope_udf(_col(geom))


# The same check, flagged so the optimizer keeps it where it is written: a filter
# on it stays above a preceding repartition instead of moving into the scan tasks.
# It is a separate UDF object: marking one nondeterministic changes that object in place.
_valid_pinned_udf = pandas_udf(_valid_series, T.BooleanType()).asNondeterministic()


def is_valid(geom, pinned: bool = False) -> Column:
    """OGC planar validity; malformed bytes are invalid, NULL stays NULL.

    With ``pinned``, a filter on the result is not moved below an earlier
    repartition (see :func:`featurelake.operators.spatial.spread`).
    """
    return (_valid_pinned_udf if pinned else _valid_udf)(_col(geom))


def line_length(geom) -> Column:
    """Planar length of a readable LineString in coordinate units; NULL for other shapes."""
    return _length_udf(_col(geom))


def intersects_window(geom, xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Whether the geometry shares a point with the closed rectangle; NULL or malformed is False.

    Points and LineStrings of each Arrow batch are decoded and tested together
    with numpy; other shapes are read row by row.
    """
    return _intersects_udf(_col(geom), F.lit(float(xmin)), F.lit(float(ymin)), F.lit(float(xmax)),
                           F.lit(float(ymax)))


@arrow_udf(T.BooleanType())
def _covers_udf(geoms: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
    return pa.array(_shapes.batch_covers(geoms, np.asarray(xs, float), np.asarray(ys, float)))


def covers_point(geom, x, y) -> Column:
    """Whether (x, y) lies in a Polygon or MultiPolygon, edges included; False for other shapes, NULL or junk."""
    return _covers_udf(_col(geom), _col(x), _col(y))
