"""Export jobs and the column-level encodings, over a folder of feature tables.

Writers return what reading their output back gives, so every export is
checked by a round trip rather than trusted.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions import nested as N
from featurelake.operators import spatial as S
from featurelake.operators import tabular as TB
from featurelake.plans.convert import convert_frame, flat_features
from featurelake.plans.themes import SKIP_COLUMNS, THEMES
from featurelake.session import read_table, scratch_path
from featurelake.sinks import files as K
from featurelake.sources import shards


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- sinks

def write_parquet_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All addresses as ZSTD Parquet in row groups of 68,000 rows, overwriting ``out``."""
    path = out or scratch_path(spark, "addresses_parquet")
    K.write_parquet(_t(spark, root, "addresses"), path)
    return spark.read.parquet(path).select("id", "member", "member_row")


def write_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Segments as CSV with a header: JSON text for nested values, WKT for geometry."""
    seg = _t(spark, root, "segments").select("id", "updatetime", "version", "level", "subtype", "connectors",
                                             "road", "sources", "geometry")
    path = out or scratch_path(spark, "segments_csv")
    K.write_csv(K.text_columns(seg), path)
    return K.read_csv_text(spark, path)


def write_sqlite_shards(spark: SparkSession, root: str, out: str | None = None, table: str = "places",
                        mode: str = "overwrite") -> DataFrame:
    """The flat places table as numbered SQLite shards; returns the read-back rows."""
    flat = convert_frame(_t(spark, root, "places"), "place")
    path = out or scratch_path(spark, "places_sqlite")
    shards.write_sqlite_shards(flat, path, table=table, prefix=table, mode=mode)
    return shards.read_sqlite_shards(spark, path, table=table, schema=flat.schema).select("index", "id", "geom")


def write_gpkg_shards(spark: SparkSession, root: str, out: str | None = None, table: str = "buildings") -> DataFrame:
    """The flat MultiPolygon buildings table as GeoPackage files, one per task."""
    flat = convert_frame(_t(spark, root, "buildings"), "building")
    path = out or scratch_path(spark, "buildings_gpkg")
    shards.write_gpkg_shards(flat, path, table=table, geometry_column="geom", geometry_type="MultiPolygon",
                             prefix=table)
    return shards.read_gpkg_shards(spark, path, table=table, geometry_column="geom",
                                   schema=flat.schema).select("index", "id", "geom")


def export_window_gpkg(spark: SparkSession, root: str, out: str | None = None, window=S.DEFAULT_WINDOW) -> DataFrame:
    """Segments meeting the rectangle as GeoPackage files (LineString, SRID 4326)."""
    hits = S.filter_window(_t(spark, root, "segments"), window).select(
        "id", "version", "subtype", "road", F.col("geometry").alias("geom"))
    path = out or scratch_path(spark, "window_gpkg")
    shards.write_gpkg_shards(hits, path, table="segments", geometry_column="geom", geometry_type="LineString",
                             prefix="segments")
    return shards.read_gpkg_shards(spark, path, table="segments", geometry_column="geom", schema=hits.schema)


def write_spatially_clustered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Buildings laid out by Z-order of bbox centre; returns the read-back keys."""
    path = out or scratch_path(spark, "buildings_clustered")
    K.write_spatially_clustered(_t(spark, root, "buildings"), path)
    return spark.read.parquet(path).select("id", "member", "member_row")


def materialize_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Located US addresses stored as the named table ``us_addresses``."""
    located = _t(spark, root, "addresses").where((F.col("country") == "US") & F.col("geometry").isNotNull())
    df = located.select("id", "number", "unit", "street", "postcode", "postal_city", "geometry")
    return K.materialize_table(df, "us_addresses", path=out or scratch_path(spark, "us_addresses_table"))


# ---------------------------------------------------------------- encodings

def encode_names(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "places").select("member", "member_row", N.encode_names("names").alias("names_json"))


def encode_first_record(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "places").select("member", "member_row",
                                            N.encode_first_record("addresses").alias("address_json"),
                                            N.encode_first_record("sources").alias("source_json"))


def encode_brand(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "places").select("member", "member_row", N.encode_brand("brand").alias("brand_json"))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "places").select("member", "member_row",
                                            N.encode_categories("categories").alias("categories_json"))


def encode_struct(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "places").select("member", "member_row",
                                            N.encode_struct("bbox", ["minx", "maxx", "miny", "maxy"]).alias("bbox_json"))


def encode_list(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "places").select("member", "member_row",
                                            *[N.encode_list(c).alias(c) for c in ("websites", "socials", "emails",
                                                                                  "phones")])


def stringify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Buildings with every non-skipped column as display text."""
    return TB.stringify_columns(_t(spark, root, "buildings"), skip=SKIP_COLUMNS)


def flatten_structs(spark: SparkSession, root: str) -> DataFrame:
    places = _t(spark, root, "places").select("member", "member_row", "categories", "brand", "bbox")
    return TB.flatten_structs(places)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Buildings conformed to the documented flat columns and types (no promotion, no index)."""
    raw = _t(spark, root, "buildings")
    spec = THEMES["building"]
    encoded = flat_features(raw, dataclasses.replace(spec, geometry_type="Polygon"), carry=())
    return TB.conform_schema(encoded, T.StructType(spec.flat_schema().fields))


def feature_ids(spark: SparkSession, root: str) -> DataFrame:
    seg = _t(spark, root, "segments").select("id", "member", "member_row")
    return TB.feature_ids(seg).select("index", "id", "member", "member_row")


# ---------------------------------------------------------------- equivalent SQL
# Plain SQL over tables registered under their own names, stating what the
# jobs above return; the test suite runs it in an independent engine.

MATERIALIZE_TABLE_SQL = """
SELECT id, number, unit, street, postcode, postal_city, geometry FROM addresses
WHERE country = 'US' AND geometry IS NOT NULL
"""

FEATURE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY member, member_row) - 1 AS index, id, member, member_row FROM segments
"""

WRITE_PARQUET_EXPORT_SQL = "SELECT id, member, member_row FROM addresses"
