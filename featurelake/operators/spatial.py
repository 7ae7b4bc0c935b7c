"""Geometry operators over whole tables: declaring the geometry column,
promotion to multi-part types, type and validity audits, window filters and
bounding boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.functions import wkb
from featurelake.plans.themes import normalize_srid

DEFAULT_WINDOW = (114.30252, 30.46633, 114.48085, 30.60909)


def geometry_metadata(geometry_type: str, srid: int = 4326) -> dict:
    return {"geometry_type": geometry_type, "srid": normalize_srid(srid), "encoding": "WKB"}


def register_geometry(df: DataFrame, geometry_type: str = "Point", srid: int = 4326,
                      source: str = "geometry", target: str = "geom") -> DataFrame:
    """Replace the raw WKB column by ``geom`` whose metadata declares type and SRID.

    The bytes are not transformed; type and SRID travel with the column.
    """
    meta = geometry_metadata(geometry_type, srid)
    cols = [F.col(f"`{c}`") for c in df.columns if c not in (source, target)]
    return df.select(*cols, F.col(source).alias(target, metadata=meta))


def promote_to_multi(df: DataFrame, column: str = "geometry", target: str | None = None) -> DataFrame:
    """Polygons become one-part MultiPolygons; the row count never changes."""
    return df.withColumn(target or column, wkb.promote_to_multi(column))


def geometry_type_counts(df: DataFrame, column: str = "geometry", promoted: bool = False) -> DataFrame:
    """Rows per WKB type name (UNKNOWN when unreadable, NULL group for NULL)."""
    g = wkb.promote_to_multi(column) if promoted else F.col(column)
    return df.groupBy(wkb.type_name(g).alias("geometry_type")).agg(F.count(F.lit(1)).alias("n"))


def geometry_type_violations(df: DataFrame, expected: str = "Point", column: str = "geometry") -> DataFrame:
    """Rows whose header type differs from the expected one; NULL geometry is no violation."""
    name = wkb.type_name(column)
    return df.withColumn("geometry_type", name).where(
        F.col(column).isNotNull() & (F.col("geometry_type") != F.lit(expected.upper()))
    )


def spread(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_tasks`` tasks when the input has fewer.

    Per-row geometry work in Python is bound by the number of tasks, and a
    table stored as a few large row groups scans in a few tasks. Inputs that
    already split into enough tasks are returned unchanged, with no shuffle.
    The default is the session's default parallelism (the cluster's cores).
    """
    want = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def with_validity(df: DataFrame, column: str = "geometry", name: str = "valid") -> DataFrame:
    """Adds OGC planar validity (NULL for NULL geometry, False for malformed)."""
    return df.withColumn(name, G.is_valid(column))


def geometry_validity_counts(df: DataFrame, column: str = "geometry") -> DataFrame:
    return spread(df.select(column)).select(G.is_valid(column).alias("valid")).groupBy("valid").agg(
        F.count(F.lit(1)).alias("n"))


def invalid_geometries(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Rows with non-NULL geometry that is not OGC-valid (malformed included)."""
    return spread(df.where(F.col(column).isNotNull())).where(~G.is_valid(column, pinned=True))


def check_window(xmin: float, ymin: float, xmax: float, ymax: float) -> tuple[float, float, float, float]:
    if xmin > xmax or ymin > ymax:
        raise ValueError(f"window has min greater than max: {xmin} {ymin} {xmax} {ymax}")
    return float(xmin), float(ymin), float(xmax), float(ymax)


def bbox_meets_window(bbox: str | Column, window) -> Column:
    """Plain inclusive comparisons on bbox fields, which Parquet scans push down."""
    xmin, ymin, xmax, ymax = window
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    return (b["minx"] <= xmax) & (b["maxx"] >= xmin) & (b["miny"] <= ymax) & (b["maxy"] >= ymin)


def filter_window_envelope(df: DataFrame, window=DEFAULT_WINDOW, bbox: str = "bbox") -> DataFrame:
    """Rows whose stored bbox meets the closed rectangle; NULL bbox is out."""
    window = check_window(*window)
    return df.where(F.col(bbox).isNotNull() & bbox_meets_window(bbox, window))


def filter_window(df: DataFrame, window=DEFAULT_WINDOW, exact: bool = True,
                  column: str = "geometry", bbox: str | None = "bbox") -> DataFrame:
    """Rows whose geometry shares a point with the closed rectangle, unclipped.

    The stored bbox gives a prefilter that Parquet scans use to skip row groups;
    a row is dropped by it only where a bbox field is there and rules the row
    out. ``exact=False`` keeps the envelope-only result.
    """
    window = check_window(*window)
    if not exact:
        return filter_window_envelope(df, window, bbox or "bbox")
    out = df
    if bbox is not None and bbox in df.columns:
        xmin, ymin, xmax, ymax = window
        b = F.col(bbox)
        for field, fits in (("minx", b["minx"] <= xmax), ("maxx", b["maxx"] >= xmin), ("miny", b["miny"] <= ymax), ("maxy", b["maxy"] >= ymin)):
            out = out.where(b[field].isNull() | fits)
    return out.where(G.intersects_window(column, *window))


def derive_bbox(df: DataFrame, column: str = "geometry", prefix: str = "") -> DataFrame:
    """Adds minx, maxx, miny, maxy computed from the WKB coordinates."""
    env = G.envelope(column)
    return df.withColumn("_env", env).select(
        "*", *[F.col("_env")[f].alias(prefix + f) for f in ("minx", "maxx", "miny", "maxy")]
    ).drop("_env")


def bbox_geometry_mismatch(df: DataFrame, column: str = "geometry", bbox: str = "bbox",
                           tolerance: float = 1e-7) -> DataFrame:
    """Rows with readable geometry whose bbox is missing or off by more than ``tolerance``."""
    env = derive_bbox(df, column, prefix="_e_").where(F.col("_e_minx").isNotNull())
    b = F.col(bbox)
    differs = None
    for f in ("minx", "maxx", "miny", "maxy"):
        d = F.abs(b[f] - F.col("_e_" + f)) > tolerance
        # A NaN or NULL field cannot agree with the envelope.
        d = F.coalesce(d & ~F.isnan(b[f]), F.lit(True)) | F.isnan(b[f])
        differs = d if differs is None else (differs | d)
    reason = F.when(b.isNull(), F.lit("missing")).when(differs, F.lit("differs"))
    return env.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop(
        "_e_minx", "_e_maxx", "_e_miny", "_e_maxy"
    )
