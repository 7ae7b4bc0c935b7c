"""Native Spark expressions over WKB geometry bytes.

These read the WKB header (byte order and type code), promote Polygons to
one-part MultiPolygons and render hex, all with built-in functions so the
work stays in the JVM. Coordinates go to :mod:`featurelake.functions.geometry`:
Spark has no bytes-to-double function, and rebuilding doubles from hex text
with bit arithmetic measured far slower than the Arrow-batched numpy reader,
even for the fixed 21-byte Point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# OGC simple-features type codes of the WKB header, as named in WKT.
GEOMETRY_TYPE_NAMES = {
    1: "POINT",
    2: "LINESTRING",
    3: "POLYGON",
    4: "MULTIPOINT",
    5: "MULTILINESTRING",
    6: "MULTIPOLYGON",
    7: "GEOMETRYCOLLECTION",
}
GEOMETRY_TYPE_CODES = {name: code for code, name in GEOMETRY_TYPE_NAMES.items()}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _byte_hex(g: Column, pos: int) -> Column:
    return F.hex(F.substring(g, pos, 1))


def byte_order(geom) -> Column:
    """First WKB byte: 0 big-endian, 1 little-endian; NULL for NULL or empty bytes."""
    g = _col(geom)
    return F.when(F.length(g) >= 1, F.conv(_byte_hex(g, 1), 16, 10).cast("int"))


def _ordered_hex(g: Column, pos: int, width: int) -> Column:
    """Hex of ``width`` bytes at 1-based ``pos``, most significant byte first."""
    big = F.hex(F.substring(g, pos, width))
    little = F.concat(*[_byte_hex(g, pos + width - 1 - i) for i in range(width)])
    return F.when(byte_order(g) == 1, little).otherwise(big)


def _uint32_at(g: Column, pos: int) -> Column:
    return F.conv(_ordered_hex(g, pos, 4), 16, 10).cast("bigint")


def type_code(geom) -> Column:
    """WKB type code read in the geometry's own byte order; -1 when unreadable, NULL for NULL."""
    g = _col(geom)
    readable = (F.length(g) >= 5) & byte_order(g).isin(0, 1)
    return F.when(g.isNull(), F.lit(None).cast("bigint")).when(readable, _uint32_at(g, 2)).otherwise(F.lit(-1))


def type_name(geom) -> Column:
    """OGC type name from the header: POINT ... GEOMETRYCOLLECTION, UNKNOWN, or NULL."""
    code = type_code(geom)
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for c, name in GEOMETRY_TYPE_NAMES.items():
        expr = expr.when(code == c, F.lit(name))
    return expr.otherwise(F.lit("UNKNOWN"))


def promote_to_multi(geom) -> Column:
    """A Polygon becomes a one-part MultiPolygon in its own byte order; others unchanged.

    The MultiPolygon header is the byte-order byte, type 6 and part count 1,
    followed by the original Polygon bytes. Applying it twice equals once.
    """
    g = _col(geom)
    header = F.when(byte_order(g) == 1, F.unhex(F.lit("010600000001000000"))).otherwise(
        F.unhex(F.lit("000000000600000001"))
    )
    return F.when(type_code(g) == 3, F.concat(header, g)).otherwise(g)


def hex_wkb(geom) -> Column:
    """Upper-case hex text of the stored bytes."""
    return F.hex(_col(geom))


def is_point_wkb(geom) -> Column:
    """True for a readable 2-D WKB Point: exactly 21 bytes with type 1."""
    g = _col(geom)
    return (F.length(g) == 21) & (type_code(g) == 1)
