"""Theme specifications: input type, flat table, geometry type and flat schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_BBOX_FLAT = "bbox_minx double, bbox_maxx double, bbox_miny double, bbox_maxy double, geom binary"

# Documented flat (one value per cell) column layouts per table, without the
# leading ``index`` column that conversion adds.
FLAT_DDL = {
    "places": (
        "id string, updatetime string, version int, names string, confidence double, websites string, "
        "socials string, emails string, phones string, addresses string, sources string, "
        "categories_main string, categories_alternate string, brand_names string, brand_wikidata string, "
        + _BBOX_FLAT
    ),
    "segments": (
        "id string, updatetime timestamp_ntz, version int, level int, subtype string, connectors string, "
        "road string, sources string, " + _BBOX_FLAT
    ),
    "connectors": (
        "id string, updatetime timestamp_ntz, version int, level int, subtype string, connectors string, "
        "road string, sources string, " + _BBOX_FLAT
    ),
    "buildings": (
        "id string, updatetime string, version int, names string, level int, height double, numfloors int, "
        "sources string, " + _BBOX_FLAT
    ),
    "admins": (
        "id string, updatetime string, version int, names string, adminlevel int, maritime string, "
        "subtype string, localitytype string, context string, isocountrycodealpha2 string, "
        "isosubcountrycode string, defaultlanugage string, drivingside string, sources string, " + _BBOX_FLAT
    ),
}

# Places with each struct kept as one JSON cell.
PLACES_JSON_STRUCTS_DDL = (
    "id string, updatetime string, version int, names string, categories string, confidence double, "
    "websites string, socials string, emails string, phones string, brand string, addresses string, "
    "sources string, bbox string, geom binary"
)

# Columns copied as they are, never encoded.
SKIP_COLUMNS = ("id", "updatetime", "version", "confidence", "level", "height", "numfloors", "geometry")


@dataclass(frozen=True)
class ThemeSpec:
    """How one feature type converts: source table, flat table and geometry."""

    key: str
    input_type: str
    table: str
    geometry_type: str | None
    srid: int = 4326

    def flat_schema(self) -> T.StructType:
        return T._parse_datatype_string(FLAT_DDL[self.table])


THEMES = {
    "place": ThemeSpec("place", "place", "places", "Point"),
    "segment": ThemeSpec("segment", "segment", "segments", "LineString"),
    "connector": ThemeSpec("connector", "connector", "connectors", "Point"),
    "building": ThemeSpec("building", "building", "buildings", "MultiPolygon"),
    "admin": ThemeSpec("admin", "administrativeBoundary", "admins", "LineString"),
}

# Release folder layout: type -> theme.
TYPE_THEMES = {
    "address": "addresses",
    "place": "places",
    "segment": "transportation",
    "connector": "transportation",
    "building": "buildings",
    "part": "buildings",
    "administrativeBoundary": "admins",
    "locality": "admins",
    "localityArea": "admins",
    "land": "base",
    "landUse": "base",
    "water": "base",
}

# Feature tables stored here and the release type each one holds.
TABLE_TYPES = {
    "addresses": "address",
    "places": "place",
    "segments": "segment",
    "connectors": "connector",
    "buildings": "building",
    "admins": "administrativeBoundary",
}

FEATURE_TABLES = ("places", "segments", "connectors", "buildings", "addresses", "admins")


def normalize_srid(srid: int) -> int:
    """4386 appears in older scripts as a typo of WGS 84's 4326."""
    return 4326 if srid == 4386 else srid
