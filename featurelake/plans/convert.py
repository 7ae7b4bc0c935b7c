"""Theme conversion: raw nested feature tables to documented flat tables.

One plan per theme: scan, flatten structs, encode nested values as JSON text,
promote and declare the geometry column, conform to the documented schema,
number rows by source file and position, and write the flat table. The scan,
projection and write form a single stage; only the row numbering shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators import encode as E
from featurelake.operators import spatial as S
from featurelake.operators import tabular as TB
from featurelake.plans.themes import PLACES_JSON_STRUCTS_DDL, THEMES, ThemeSpec
from featurelake.session import read_table, scratch_path
from featurelake.sinks.files import materialize_table

CARRY = ("member", "member_row")


def flat_features(df: DataFrame, spec: ThemeSpec, structs: str = "columns", carry=CARRY) -> DataFrame:
    """Flat columns of one theme in documented order, followed by ``carry`` columns.

    ``structs="columns"`` splits structs into ``parent_child`` columns;
    ``structs="json"`` keeps each struct as one JSON cell.
    """
    carry = [c for c in carry if c in df.columns]
    if structs == "columns":
        base = TB.flatten_structs(df)
        schema = spec.flat_schema()
    elif structs == "json":
        base = df
        schema = T._parse_datatype_string(PLACES_JSON_STRUCTS_DDL) if spec.table == "places" else spec.flat_schema()
    else:
        raise ValueError("structs must be 'columns' or 'json'")
    encoded = E.encode_nested(base)
    if spec.geometry_type and spec.geometry_type.upper().startswith("MULTI"):
        encoded = S.promote_to_multi(encoded, "geometry")
    if spec.geometry_type:
        encoded = S.register_geometry(encoded, spec.geometry_type, spec.srid)
    exprs = []
    for f in schema.fields:
        if f.name == "geom":
            if "geom" in encoded.columns:
                exprs.append(encoded["geom"])
            continue
        exprs.append(_conform_expr(encoded, f))
    return encoded.select(*exprs, *[F.col(c) for c in carry])


def _conform_expr(df: DataFrame, f: T.StructField):
    """Cast to the documented type; NaN becomes NULL; absent columns are typed NULLs."""
    if f.name not in df.columns:
        return F.lit(None).cast(f.dataType).alias(f.name)
    c = F.col(f"`{f.name}`").cast(f.dataType)
    if isinstance(f.dataType, T.DoubleType):
        c = TB.nan_to_null(c)
    return c.alias(f.name)


def with_index(flat: DataFrame, within_member: bool = False) -> DataFrame:
    """Prepend the zero-based ``index`` by (member, member_row)."""
    numbered = TB.feature_ids(flat, within="member" if within_member else None)
    return numbered.select("index", *[c for c in flat.columns])


def convert_frame(df: DataFrame, theme: str, structs: str = "columns") -> DataFrame:
    """The flat table of one theme, with ``index`` first and no carried columns."""
    spec = THEMES[theme]
    flat = with_index(flat_features(df, spec, structs))
    return flat.drop(*CARRY)


def convert_theme(spark: SparkSession, root: str, theme: str, structs: str = "columns",
                  out: str | None = None, table: str | None = None, audit: bool = False) -> DataFrame:
    """Convert one theme of a folder of feature tables and store it as a named table.

    Returns the stored table. With ``audit``, the NULL audit of names,
    addresses and sources is stored beside it as ``<table>_null_audit``.
    """
    spec = THEMES[theme]
    raw = read_table(spark, root, spec.table)
    name = table or spec.table
    path = out or scratch_path(spark, name)
    if audit:
        materialize_table(E.null_audit(raw), f"{name}_null_audit", path=path + "_null_audit")
    return materialize_table(convert_frame(raw, theme, structs), name, path=path)


def convert_places(spark: SparkSession, root: str) -> DataFrame:
    """Places to the flat places table (Point geometry)."""
    return convert_theme(spark, root, "place")


def convert_places_json_structs(spark: SparkSession, root: str) -> DataFrame:
    """Places with categories, brand and bbox kept as one JSON cell each."""
    return convert_theme(spark, root, "place", structs="json", table="places_json")


def convert_segments(spark: SparkSession, root: str) -> DataFrame:
    """Road segments to the flat segments table (LineString geometry)."""
    return convert_theme(spark, root, "segment")


def convert_connectors(spark: SparkSession, root: str) -> DataFrame:
    """Connectors to the flat connectors table (Point geometry, no raw geometry column)."""
    return convert_theme(spark, root, "connector")


def convert_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Buildings to the flat buildings table, uniformly MultiPolygon."""
    return convert_theme(spark, root, "building")


def convert_admins(spark: SparkSession, root: str) -> DataFrame:
    """Admin boundaries to the flat admins table (LineString geometry)."""
    return convert_theme(spark, root, "admin")
