"""Quality audits, profiles and analytic summaries over a folder of feature tables.

Each job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.functions import wkb
from featurelake.operators import dedup as D
from featurelake.operators import encode as E
from featurelake.operators import graph as GR
from featurelake.operators import parquet_meta as PM
from featurelake.operators import profile as P
from featurelake.operators import rangejoin as RJ
from featurelake.operators import spatial as S
from featurelake.operators import validate as V
from featurelake.operators.tabular import preview as _preview
from featurelake.plans import addresses as A
from featurelake.plans.themes import FEATURE_TABLES
from featurelake.session import read_table, scratch_path, table_path
from featurelake.sinks.files import materialize_table


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- duplicates and versions

def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, distinct ids and restated ids of every feature table."""
    return P.union_all([P.duplicate_row_audit(_t(spark, root, t), t) for t in FEATURE_TABLES])


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct ids per feature table."""
    return P.union_all([P.approx_distinct_ids(_t(spark, root, t), t) for t in FEATURE_TABLES])


def restated_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place ids stated more than once, with version spread, ties and late restatements."""
    return D.restated_ids(_t(spark, root, "places"))


def latest_feature_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current row per place id: highest version, ties to the greatest (member, member_row)."""
    places = _t(spark, root, "places").select("id", "updatetime", "version", "confidence", "member", "member_row")
    return D.latest_versions(places)


def validate_places(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Good place rows to the table ``places``, failed rows with their reason to ``places_quarantine``."""
    checked = V.validate_places(_t(spark, root, "places"))
    base = out or scratch_path(spark, "places_validation")
    good = materialize_table(checked.where(F.col("ok")).drop("ok", "reason"), "places", path=base + "/valid")
    bad = materialize_table(checked.where(~F.col("ok")).drop("ok"), "places_quarantine", path=base + "/quarantine")
    return good.select("member", "member_row", "id", F.lit(True).alias("ok"),
                       F.lit(None).cast("string").alias("reason")).unionByName(
        bad.select("member", "member_row", "id", F.lit(False).alias("ok"), "reason"))


def approx_height_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of building height."""
    return P.approx_quantiles(_t(spark, root, "buildings"), "height")


def predict_numfloors(spark: SparkSession, root: str) -> DataFrame:
    """Predicted floor counts for buildings with a height but no numfloors."""
    return V.predict_numfloors(_t(spark, root, "buildings"))


# ---------------------------------------------------------------- network

def road_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected road networks through shared connector ids."""
    return GR.road_graph_components(_t(spark, root, "segments"))


def connector_degree(spark: SparkSession, root: str) -> DataFrame:
    """Distinct segments per referenced connector and whether it exists."""
    return GR.connector_degree(_t(spark, root, "segments"), _t(spark, root, "connectors"))


def connector_line_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every connector a segment names to the segment's line."""
    return GR.connector_line_offsets(_t(spark, root, "segments"), _t(spark, root, "connectors"))


def dangling_connector_refs(spark: SparkSession, root: str) -> DataFrame:
    """Segment references to connector ids without a connector row."""
    return GR.dangling_connector_refs(_t(spark, root, "segments"), _t(spark, root, "connectors"))


# ---------------------------------------------------------------- summaries

def address_counts_by_state(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    return A.address_counts_by_state(_t(spark, root, "addresses"), country)


def address_depth_counts(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    return A.address_depth_counts(_t(spark, root, "addresses"), country)


def duplicate_address_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_address_candidates(_t(spark, root, "addresses"))


def top_postcodes(spark: SparkSession, root: str, country: str = "US", k: int = 20) -> DataFrame:
    return A.top_postcodes(_t(spark, root, "addresses"), country, k)


def postcode_city_conflicts(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """Postcodes of one country whose addresses name more than one postal city."""
    return A.postcode_city_conflicts(_t(spark, root, "addresses"), country)


def address_levels(spark: SparkSession, root: str) -> DataFrame:
    return A.address_levels(_t(spark, root, "addresses"))


def place_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.place_category_counts(_t(spark, root, "places"))


def place_contacts_long(spark: SparkSession, root: str) -> DataFrame:
    return P.place_contacts_long(_t(spark, root, "places"))


def place_names_long(spark: SparkSession, root: str) -> DataFrame:
    return P.place_names_long(_t(spark, root, "places"))


def places_in_admin_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Places whose point (bbox min corner) lies in an admin bbox, one row per pair."""
    places = _t(spark, root, "places").where(F.col("bbox").isNotNull()).select(
        F.col("id").alias("place_id"), "member", "member_row",
        F.col("bbox")["minx"].alias("x"), F.col("bbox")["miny"].alias("y"))
    admins = _t(spark, root, "admins").where(F.col("bbox").isNotNull()).select(
        F.col("id").alias("admin_id"), "adminlevel", "subtype",
        *[F.col("bbox")[f].alias(f) for f in ("minx", "maxx", "miny", "maxy")])
    pairs = RJ.points_in_boxes(places, admins)
    return pairs.select("place_id", "member", "member_row", "admin_id", "adminlevel", "subtype")


def building_grid_density(spark: SparkSession, root: str) -> DataFrame:
    return P.building_grid_density(_t(spark, root, "buildings"))


def segment_length_by_class(spark: SparkSession, root: str) -> DataFrame:
    return P.segment_length_by_class(_t(spark, root, "segments"))


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and bbox extent of every feature table."""
    return P.union_all([P.layer_summary(_t(spark, root, t), t) for t in FEATURE_TABLES])


def layer_summary_window(spark: SparkSession, root: str, window=S.DEFAULT_WINDOW) -> DataFrame:
    """Count and bbox extent of the segments meeting a rectangle."""
    hits = S.filter_window(_t(spark, root, "segments"), window)
    return P.layer_summary(hits, "segments").drop("table_name")


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    return E.null_audit(_t(spark, root, "places"))


def name_kind_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.union_all([E.name_kind_audit(_t(spark, root, t), t) for t in ("places", "admins", "buildings")])


def preview(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return _preview(_t(spark, root, "places").select("id", "version", "member", "member_row"), n)


def feature_view(spark: SparkSession, root: str, name: str = "ttxs") -> DataFrame:
    """Register addresses as a view and count rows per country with SQL over it."""
    P.feature_view(_t(spark, root, "addresses"), name)
    return spark.sql(f"SELECT country, count(*) AS n FROM `{name}` GROUP BY country")


# ---------------------------------------------------------------- file profiles

def row_group_profile(spark: SparkSession, root: str, table: str = "segments") -> DataFrame:
    return PM.row_group_profile(PM.list_parquet_files(spark, table_path(root, table)))


def file_profile(spark: SparkSession, root: str, table: str = "segments") -> DataFrame:
    return PM.file_profile(PM.list_parquet_files(spark, table_path(root, table)))


def column_profile(spark: SparkSession, root: str, table: str = "places") -> DataFrame:
    return PM.column_profile(PM.list_parquet_files(spark, table_path(root, table)))


# ---------------------------------------------------------------- geometry audits

def geometry_type_counts(spark: SparkSession, root: str, promoted: bool = False) -> DataFrame:
    return S.geometry_type_counts(_t(spark, root, "buildings"), promoted=promoted)


def geometry_type_violations(spark: SparkSession, root: str, expected: str = "Point") -> DataFrame:
    return S.geometry_type_violations(_t(spark, root, "connectors"), expected).select(
        "id", "member", "member_row", "geometry_type")


def geometry_validity_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.geometry_validity_counts(_t(spark, root, "buildings"))


def invalid_buildings(spark: SparkSession, root: str) -> DataFrame:
    return S.invalid_geometries(_t(spark, root, "buildings")).select("id", "member", "member_row", "geometry")


def derive_bbox(spark: SparkSession, root: str) -> DataFrame:
    return S.derive_bbox(_t(spark, root, "segments").select("member", "member_row", "geometry")).drop("geometry")


def bbox_geometry_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return S.bbox_geometry_mismatch(_t(spark, root, "segments")).select("id", "member", "member_row", "reason")


def promote_to_multi(spark: SparkSession, root: str) -> DataFrame:
    b = _t(spark, root, "buildings")
    return b.select("id", "member", "member_row", wkb.promote_to_multi("geometry").alias("geom"))


def export_hex_wkb(spark: SparkSession, root: str) -> DataFrame:
    p = _t(spark, root, "places")
    return p.select("id", "member", "member_row", wkb.hex_wkb("geometry").alias("xgeom"))


def export_wkt(spark: SparkSession, root: str) -> DataFrame:
    b = _t(spark, root, "buildings").select("id", "member", "member_row", "geometry")
    return A.geometry_as_wkt(b)


def register_geometry(spark: SparkSession, root: str, geometry_type: str = "Point", srid: int = 4326,
                      out: str | None = None) -> DataFrame:
    """Places with ``geom`` declared (type and SRID in column metadata), stored without raw geometry."""
    declared = S.register_geometry(_t(spark, root, "places"), geometry_type, srid)
    stored = materialize_table(declared, "places_geom", path=out or scratch_path(spark, "places_geom"))
    return stored.select("id", "updatetime", "version", "member", "member_row", "geom")


def extract_window_segments(spark: SparkSession, root: str, window=S.DEFAULT_WINDOW) -> DataFrame:
    """Segments whose geometry meets the rectangle, whole and unchanged."""
    return S.filter_window(_t(spark, root, "segments"), window)


def extract_window_envelope(spark: SparkSession, root: str, window=S.DEFAULT_WINDOW) -> DataFrame:
    """Segments whose bbox meets the rectangle (envelope test only)."""
    return S.filter_window_envelope(_t(spark, root, "segments"), window).select(
        "id", "version", "bbox", "geometry", "member", "member_row")


# ---------------------------------------------------------------- equivalent SQL
# Plain SQL over tables registered under their own names, stating what the
# jobs above return; the test suite runs it in an independent engine.

DUPLICATE_ROW_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT member, member_row FROM {t})) AS distinct_rows,
           count(DISTINCT id) AS distinct_ids,
           (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT id, member, member_row FROM {t})
                                  GROUP BY id HAVING count(*) >= 2)) AS restated_ids
        FROM {t}"""
    for t in FEATURE_TABLES
)

LATEST_FEATURE_VERSIONS_SQL = """
SELECT id, updatetime, version, confidence, member, member_row FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC, member DESC, member_row DESC) AS rn
  FROM places) WHERE rn = 1
"""

CONNECTOR_DEGREE_SQL = """
WITH pairs AS (SELECT DISTINCT id AS segment_id, unnest(connectors) AS connector_id FROM segments)
SELECT connector_id, count(*) AS degree,
       connector_id IN (SELECT id FROM connectors WHERE id IS NOT NULL) AS known
FROM pairs WHERE connector_id IS NOT NULL GROUP BY connector_id
"""

DANGLING_CONNECTOR_REFS_SQL = """
SELECT DISTINCT segment_id, connector_id FROM
  (SELECT id AS segment_id, unnest(connectors) AS connector_id FROM segments)
WHERE connector_id IS NOT NULL AND connector_id NOT IN (SELECT id FROM connectors WHERE id IS NOT NULL)
"""

PLACE_CATEGORY_COUNTS_SQL = """
SELECT categories.main AS category, count(*) AS n,
       avg(CASE WHEN isnan(confidence) THEN NULL ELSE confidence END) AS mean_confidence
FROM places GROUP BY 1
"""

PLACES_IN_ADMIN_BOXES_SQL = """
SELECT p.id AS place_id, p.member, p.member_row, a.id AS admin_id, a.adminlevel, a.subtype
FROM places p JOIN admins a
  ON a.bbox.minx <= p.bbox.minx AND p.bbox.minx <= a.bbox.maxx
 AND a.bbox.miny <= p.bbox.miny AND p.bbox.miny <= a.bbox.maxy
WHERE p.bbox IS NOT NULL AND a.bbox IS NOT NULL
"""

BUILDING_GRID_DENSITY_SQL = """
SELECT CAST(floor((bbox.minx + bbox.maxx) / 2 / 0.01) AS BIGINT) AS cell_x,
       CAST(floor((bbox.miny + bbox.maxy) / 2 / 0.01) AS BIGINT) AS cell_y,
       count(*) AS n, sum(height) AS total_height
FROM buildings WHERE bbox IS NOT NULL GROUP BY 1, 2
"""

LAYER_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS n,
           min(CASE WHEN isnan(bbox.minx) THEN NULL ELSE bbox.minx END) AS minx,
           max(CASE WHEN isnan(bbox.maxx) THEN NULL ELSE bbox.maxx END) AS maxx,
           min(CASE WHEN isnan(bbox.miny) THEN NULL ELSE bbox.miny END) AS miny,
           max(CASE WHEN isnan(bbox.maxy) THEN NULL ELSE bbox.maxy END) AS maxy
        FROM {t}"""
    for t in FEATURE_TABLES
)

EXTRACT_WINDOW_ENVELOPE_SQL = """
SELECT id, version, bbox, geometry, member, member_row FROM segments
WHERE bbox IS NOT NULL AND bbox.minx <= 114.48085 AND bbox.maxx >= 114.30252
  AND bbox.miny <= 30.60909 AND bbox.maxy >= 30.46633
"""

EXPORT_HEX_WKB_SQL = "SELECT id, member, member_row, hex(geometry) AS xgeom FROM places"

PREVIEW_SQL = "SELECT id, version, member, member_row FROM places ORDER BY id, member, member_row LIMIT 50"

FEATURE_VIEW_SQL = "SELECT country, count(*) AS n FROM addresses GROUP BY country"

_TYPE_CODE = """CASE WHEN geometry IS NULL THEN NULL
  WHEN octet_length(geometry) < 5 OR substr(hex(geometry), 1, 2) NOT IN ('00', '01') THEN -1
  WHEN substr(hex(geometry), 1, 2) = '01' THEN CAST('0x' || substr(hex(geometry), 9, 2) || substr(hex(geometry), 7, 2)
       || substr(hex(geometry), 5, 2) || substr(hex(geometry), 3, 2) AS BIGINT)
  ELSE CAST('0x' || substr(hex(geometry), 3, 8) AS BIGINT) END"""

_TYPE_NAME = f"""CASE ({_TYPE_CODE}) WHEN 1 THEN 'POINT' WHEN 2 THEN 'LINESTRING' WHEN 3 THEN 'POLYGON'
  WHEN 4 THEN 'MULTIPOINT' WHEN 5 THEN 'MULTILINESTRING' WHEN 6 THEN 'MULTIPOLYGON'
  WHEN 7 THEN 'GEOMETRYCOLLECTION' ELSE (CASE WHEN geometry IS NULL THEN NULL ELSE 'UNKNOWN' END) END"""

GEOMETRY_TYPE_COUNTS_SQL = f"SELECT {_TYPE_NAME} AS geometry_type, count(*) AS n FROM buildings GROUP BY 1"

GEOMETRY_TYPE_VIOLATIONS_SQL = f"""
SELECT id, member, member_row, geometry_type FROM
  (SELECT id, member, member_row, geometry, {_TYPE_NAME} AS geometry_type FROM connectors)
WHERE geometry IS NOT NULL AND geometry_type <> 'POINT'
"""

PROMOTE_TO_MULTI_SQL = f"""
SELECT id, member, member_row,
  CASE WHEN ({_TYPE_CODE}) = 3 THEN
    (CASE WHEN substr(hex(geometry), 1, 2) = '01' THEN '\\x01\\x06\\x00\\x00\\x00\\x01\\x00\\x00\\x00'::BLOB
          ELSE '\\x00\\x00\\x00\\x00\\x06\\x00\\x00\\x00\\x01'::BLOB END) || geometry
  ELSE geometry END AS geom
FROM buildings
"""


# ---------------------------------------------------------------- further analyses


def extract_window_buildings(spark: SparkSession, root: str, window=S.DEFAULT_WINDOW) -> DataFrame:
    """Buildings whose polygon shares a point with the rectangle (a window inside a
    building counts; a window inside a courtyard hole does not)."""
    return S.filter_window(_t(spark, root, "buildings"), window).select("id", "member", "member_row", "geometry")


def segment_network_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per connected road network: segments, summed planar length and extent of their bboxes."""
    segments = _t(spark, root, "segments")
    components = GR.road_graph_components(segments).select("segment_id", "component")
    per_segment = segments.groupBy(F.col("id").alias("segment_id")).agg(
        F.max(G.line_length("geometry")).alias("_len"),
        F.min(F.col("bbox")["minx"]).alias("_minx"), F.max(F.col("bbox")["maxx"]).alias("_maxx"),
        F.min(F.col("bbox")["miny"]).alias("_miny"), F.max(F.col("bbox")["maxy"]).alias("_maxy"))
    return components.join(per_segment, "segment_id").groupBy("component").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("_len").alias("total_length"),
        F.min("_minx").alias("minx"), F.max("_maxx").alias("maxx"),
        F.min("_miny").alias("miny"), F.max("_maxy").alias("maxy"))


def places_per_admin(spark: SparkSession, root: str) -> DataFrame:
    """Place rows inside each admin area's bbox, per admin id, level and subtype."""
    pairs = places_in_admin_boxes(spark, root)
    return pairs.groupBy("admin_id", "adminlevel", "subtype").agg(F.count(F.lit(1)).alias("places"))

PLACES_PER_ADMIN_SQL = f"""
SELECT admin_id, adminlevel, subtype, count(*) AS places FROM ({PLACES_IN_ADMIN_BOXES_SQL})
GROUP BY 1, 2, 3
"""


def admin_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each admin area with the admin areas whose bbox wholly contains its own.

    Only the current row of each id counts (restated areas are merged first).
    An enclosing area must have a smaller admin level (a larger unit: country 1,
    region 2, ...). The parent is the enclosing area of the greatest such level,
    then the smallest bbox area, then the smallest id; areas with none are roots
    (NULL parent, ``n_enclosing`` 0). Areas without a level or a finite bbox are
    left out.

    Box-in-box containment is a point-in-box join of the child's lower-left
    corner through the multi-level grid, followed by the check of the upper-right
    corner, so no pair of areas is formed unless the corner already falls inside.
    """
    admins = D.latest_versions(_t(spark, root, "admins").select(
        "id", "version", "member", "member_row", "adminlevel", "subtype", "bbox"))
    areas = admins.where(F.col("adminlevel").isNotNull() & F.col("bbox").isNotNull()).select(
        F.col("id").alias("admin_id"), "adminlevel", "subtype",
        *[F.col("bbox")[f].alias(f) for f in ("minx", "maxx", "miny", "maxy")])
    # comparisons with infinity also leave out NULL and NaN
    areas = areas.where((F.col("minx") > float("-inf")) & (F.col("minx") <= F.col("maxx")) & (F.col("maxx") < float("inf"))
                        & (F.col("miny") > float("-inf")) & (F.col("miny") <= F.col("maxy")) & (F.col("maxy") < float("inf")))
    children = areas.select("admin_id", "adminlevel", F.col("minx").alias("x"), F.col("miny").alias("y"),
                            F.col("maxx").alias("cmaxx"), F.col("maxy").alias("cmaxy"))
    parents = areas.select(F.col("admin_id").alias("parent_id"), F.col("adminlevel").alias("parent_level"),
                           F.col("subtype").alias("parent_subtype"), "minx", "maxx", "miny", "maxy")
    pairs = RJ.points_in_boxes(children, parents).where(
        (F.col("cmaxx") <= F.col("maxx")) & (F.col("cmaxy") <= F.col("maxy"))
        & (F.col("parent_level") < F.col("adminlevel")) & (F.col("parent_id") != F.col("admin_id")))
    area = (F.col("maxx") - F.col("minx")) * (F.col("maxy") - F.col("miny"))
    nearest = pairs.groupBy("admin_id").agg(
        F.min_by(F.struct("parent_id", "parent_level", "parent_subtype"),
                 F.struct(-F.col("parent_level"), area, F.col("parent_id"))).alias("_p"),
        F.count(F.lit(1)).alias("n_enclosing"))
    return areas.join(nearest, "admin_id", "left").select(
        "admin_id", "adminlevel", "subtype", F.col("_p.parent_id").alias("parent_id"),
        F.col("_p.parent_level").alias("parent_level"), F.col("_p.parent_subtype").alias("parent_subtype"),
        F.coalesce("n_enclosing", F.lit(0)).cast("bigint").alias("n_enclosing"))


ADMIN_HIERARCHY_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC, member DESC, member_row DESC) AS rn
    FROM admins) WHERE rn = 1),
areas AS (
  SELECT id AS admin_id, adminlevel, subtype, bbox.minx AS minx, bbox.maxx AS maxx,
         bbox.miny AS miny, bbox.maxy AS maxy
  FROM cur
  WHERE adminlevel IS NOT NULL AND bbox IS NOT NULL
    AND isfinite(bbox.minx) AND isfinite(bbox.maxx) AND isfinite(bbox.miny) AND isfinite(bbox.maxy)
    AND bbox.minx <= bbox.maxx AND bbox.miny <= bbox.maxy),
pairs AS (
  SELECT c.admin_id, p.admin_id AS parent_id, p.adminlevel AS parent_level, p.subtype AS parent_subtype,
         row_number() OVER (PARTITION BY c.admin_id
                            ORDER BY p.adminlevel DESC, (p.maxx - p.minx) * (p.maxy - p.miny), p.admin_id) AS rn,
         count(*) OVER (PARTITION BY c.admin_id) AS n_enclosing
  FROM areas c JOIN areas p
    ON p.minx <= c.minx AND c.maxx <= p.maxx AND p.miny <= c.miny AND c.maxy <= p.maxy
   AND p.adminlevel < c.adminlevel AND p.admin_id <> c.admin_id)
SELECT a.admin_id, a.adminlevel, a.subtype, q.parent_id, q.parent_level, q.parent_subtype,
       CAST(coalesce(q.n_enclosing, 0) AS BIGINT) AS n_enclosing
FROM areas a LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) q ON a.admin_id = q.admin_id
"""


# Restatements, unrolled contacts and names, and first name kinds, as plain SQL.

RESTATED_IDS_SQL = """
WITH s AS (
  SELECT id, member, member_row, max(version) AS version,
         max(CASE WHEN regexp_matches(trim(updatetime), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                  THEN try_cast(trim(updatetime) AS TIMESTAMPTZ)
                  ELSE try_cast(trim(updatetime) || 'Z' AS TIMESTAMPTZ) END) AS ts
  FROM places GROUP BY id, member, member_row),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY member DESC, member_row DESC) AS rn,
             max(version) OVER (PARTITION BY id) AS top FROM s)
SELECT id, count(*) AS statements, min(version) AS min_version, max(version) AS max_version,
       count(*) FILTER (WHERE version = top) >= 2 AS top_tie,
       coalesce(max(ts) FILTER (WHERE rn = 1) < max(ts), false) AS late
FROM r GROUP BY id HAVING count(*) >= 2
"""

PLACE_CONTACTS_LONG_SQL = " UNION ALL ".join(
    f"""SELECT id, member, member_row, '{kind}' AS kind, CAST(i - 1 AS INTEGER) AS position, {col}[i] AS value
        FROM (SELECT id, member, member_row, {col}, generate_subscripts({col}, 1) AS i FROM places)"""
    for col, kind in (("websites", "website"), ("socials", "social"), ("emails", "email"), ("phones", "phone")))

PLACE_NAMES_LONG_SQL = """
WITH k AS (
  SELECT id, member, member_row, map_keys(names)[i] AS kind, map_values(names)[i] AS variants,
         CAST(i - 1 AS INTEGER) AS kind_position
  FROM (SELECT id, member, member_row, names, generate_subscripts(map_keys(names), 1) AS i FROM places))
SELECT id, member, member_row, kind, kind_position, CAST(j - 1 AS INTEGER) AS variant_position,
       variants[j]['value'] AS value, variants[j]['language'] AS language
FROM (SELECT *, generate_subscripts(variants, 1) AS j FROM k)
"""

NAME_KIND_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, map_keys(names)[1] AS first_kind, count(*) AS n FROM {t}
        WHERE map_keys(names)[1] IS NOT NULL AND map_keys(names)[1] <> 'common' GROUP BY 2"""
    for t in ("places", "admins", "buildings"))


# NULL audit of the encoded columns, and line lengths read from an independent WKT rendering.

NULL_AUDIT_SQL = """
SELECT column_name, null_rows, total_rows FROM (
  SELECT 'names' AS column_name,
         count(*) FILTER (WHERE names IS NULL
                          OR len(list_filter(map_values(names), lambda v: len(v) > 0 AND v[1] IS NOT NULL)) = 0) AS null_rows,
         count(*) AS total_rows FROM places
  UNION ALL
  SELECT 'addresses', count(*) FILTER (WHERE addresses IS NULL OR len(addresses) = 0 OR addresses[1] IS NULL
                                       OR cardinality(addresses[1]) = 0), count(*) FROM places
  UNION ALL
  SELECT 'sources', count(*) FILTER (WHERE sources IS NULL OR len(sources) = 0 OR sources[1] IS NULL
                                     OR cardinality(sources[1]) = 0), count(*) FROM places)
"""

SEGMENT_LENGTH_BY_CLASS_SQL = """
WITH lines AS (
  SELECT subtype, json_extract_string(road, '$.class') AS road_class, rid,
         try(st_astext(st_geomfromwkb(geometry))) AS wkt
  FROM (SELECT *, row_number() OVER () AS rid FROM segments)),
pts AS (
  SELECT subtype, road_class, rid, CAST(split_part(p, ' ', 1) AS DOUBLE) AS x, CAST(split_part(p, ' ', 2) AS DOUBLE) AS y, k
  FROM (SELECT subtype, road_class, rid,
               unnest(string_split(trim(substr(wkt, 12), '()'), ', ')) AS p,
               unnest(range(len(string_split(trim(substr(wkt, 12), '()'), ', ')))) AS k
        FROM lines WHERE wkt LIKE 'LINESTRING (%')),
seg AS (
  SELECT subtype, road_class, rid,
         coalesce(sqrt(power(x - lag(x) OVER w, 2) + power(y - lag(y) OVER w, 2)), 0) AS d
  FROM pts WINDOW w AS (PARTITION BY rid ORDER BY k)),
per_line AS (
  SELECT subtype, road_class, rid, sum(d) AS len FROM seg GROUP BY subtype, road_class, rid
  UNION ALL
  SELECT subtype, road_class, rid, 0.0 FROM lines WHERE wkt = 'LINESTRING EMPTY')
SELECT subtype, road_class, count(*) AS n, sum(len) AS total_length FROM per_line GROUP BY subtype, road_class
"""


# Segment envelopes from every coordinate pair of an independent WKT rendering.

SEGMENT_ENVELOPE_SQL = """
WITH g AS (SELECT id, member, member_row, bbox, try(st_astext(st_geomfromwkb(geometry))) AS wkt FROM segments),
c AS (SELECT *, list_transform(regexp_extract_all(wkt, '(-?[0-9][0-9.eE+-]*) (-?[0-9][0-9.eE+-]*)', 1),
                               lambda v: CAST(v AS DOUBLE)) AS xs,
                list_transform(regexp_extract_all(wkt, '(-?[0-9][0-9.eE+-]*) (-?[0-9][0-9.eE+-]*)', 2),
                               lambda v: CAST(v AS DOUBLE)) AS ys FROM g)
SELECT id, member, member_row, bbox, list_min(xs) AS minx, list_max(xs) AS maxx, list_min(ys) AS miny,
       list_max(ys) AS maxy FROM c
"""

DERIVE_BBOX_SQL = f"SELECT member, member_row, minx, maxx, miny, maxy FROM ({SEGMENT_ENVELOPE_SQL})"

BBOX_GEOMETRY_MISMATCH_SQL = f"""
SELECT id, member, member_row, CASE WHEN bbox IS NULL THEN 'missing' ELSE 'differs' END AS reason
FROM ({SEGMENT_ENVELOPE_SQL})
WHERE minx IS NOT NULL AND (bbox IS NULL OR NOT coalesce(
      abs(bbox.minx - minx) <= 1e-7 AND abs(bbox.maxx - maxx) <= 1e-7
  AND abs(bbox.miny - miny) <= 1e-7 AND abs(bbox.maxy - maxy) <= 1e-7, false))
"""


# Segments meeting a rectangle, counted with the extent of their bboxes.

def layer_summary_window_sql(xmin: float, ymin: float, xmax: float, ymax: float) -> str:
    """The window summary as SQL: rectangle test by slab clipping of every segment
    between consecutive vertices of an independent WKT rendering (edges count)."""
    return f"""
WITH g AS (SELECT row_number() OVER () AS rid, bbox, try(st_astext(st_geomfromwkb(geometry))) AS wkt FROM segments),
p AS (SELECT rid, CAST(split_part(c, ' ', 1) AS DOUBLE) AS x, CAST(split_part(c, ' ', 2) AS DOUBLE) AS y, k
      FROM (SELECT rid, unnest(string_split(trim(substr(wkt, 12), '()'), ', ')) AS c,
                   unnest(range(len(string_split(trim(substr(wkt, 12), '()'), ', ')))) AS k
            FROM g WHERE wkt LIKE 'LINESTRING (%')),
s AS (SELECT rid, x AS ax, y AS ay, coalesce(lead(x) OVER w, x) AS ex, coalesce(lead(y) OVER w, y) AS ey
      FROM p WINDOW w AS (PARTITION BY rid ORDER BY k)),
t AS (SELECT rid, ax, ay, ex - ax AS dx, ey - ay AS dy,
             CASE WHEN ex = ax THEN 0.0 ELSE least(({xmin} - ax) / (ex - ax), ({xmax} - ax) / (ex - ax)) END AS lox,
             CASE WHEN ex = ax THEN 1.0 ELSE greatest(({xmin} - ax) / (ex - ax), ({xmax} - ax) / (ex - ax)) END AS hix,
             CASE WHEN ey = ay THEN 0.0 ELSE least(({ymin} - ay) / (ey - ay), ({ymax} - ay) / (ey - ay)) END AS loy,
             CASE WHEN ey = ay THEN 1.0 ELSE greatest(({ymin} - ay) / (ey - ay), ({ymax} - ay) / (ey - ay)) END AS hiy
      FROM s),
hit AS (SELECT DISTINCT rid FROM t
        WHERE (dx <> 0 OR ax BETWEEN {xmin} AND {xmax}) AND (dy <> 0 OR ay BETWEEN {ymin} AND {ymax})
          AND greatest(0.0, lox, loy) <= least(1.0, hix, hiy))
SELECT count(*) AS n,
       min(CASE WHEN isnan(bbox.minx) THEN NULL ELSE bbox.minx END) AS minx,
       max(CASE WHEN isnan(bbox.maxx) THEN NULL ELSE bbox.maxx END) AS maxx,
       min(CASE WHEN isnan(bbox.miny) THEN NULL ELSE bbox.miny END) AS miny,
       max(CASE WHEN isnan(bbox.maxy) THEN NULL ELSE bbox.maxy END) AS maxy
FROM g WHERE rid IN (SELECT rid FROM hit)
"""

LAYER_SUMMARY_WINDOW_SQL = layer_summary_window_sql(*S.DEFAULT_WINDOW)
