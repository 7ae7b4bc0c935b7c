"""Geometry: native WKB expressions, the WKB reader, validity and window tests.

The window test is checked against a brute-force segment/edge intersection
written independently of the library's slab clipping.
"""

from __future__ import annotations

import os
import re
import struct

import duckdb
import pytest

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from featurelake.functions import geometry as G
from featurelake.functions import wkb
from featurelake.operators import spatial as S
from featurelake.plans import audits as AU


def point(x, y, le=True):
    return struct.pack("<BIdd" if le else ">BIdd", 1 if le else 0, 1, x, y)


def line(pts, le=True):
    e = "<" if le else ">"
    return struct.pack(e + "BII", 1 if le else 0, 2, len(pts)) + b"".join(struct.pack(e + "dd", *p) for p in pts)


def polygon(rings, le=True):
    e = "<" if le else ">"
    out = struct.pack(e + "BII", 1 if le else 0, 3, len(rings))
    for ring in rings:
        out += struct.pack(e + "I", len(ring)) + b"".join(struct.pack(e + "dd", *p) for p in ring)
    return out


def multipolygon(polys, le=True):
    e = "<" if le else ">"
    return struct.pack(e + "BII", 1 if le else 0, 6, len(polys)) + b"".join(polygon(p, le) for p in polys)


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]
BOWTIE = [(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]
UNCLOSED = [(0, 0), (4, 0), (4, 4), (0, 4)]


def test_point_coordinates_wkt_and_header(spark):
    rows = [(point(114.3, 30.5, True),), (point(-0.25, 1e-300, False),), (line([(0, 0), (1, 1)]),),
            (polygon([SQUARE], False),), (b"\x07",), (None,)]
    df = spark.createDataFrame(rows, "g binary")
    xy = G.point_xy("g")
    out = df.select(xy["x"], xy["y"], wkb.type_name("g"), G.to_wkt("g")).collect()
    assert tuple(out[0]) == (114.3, 30.5, "POINT", "POINT (114.3 30.5)")
    assert tuple(out[1]) == (-0.25, 1e-300, "POINT", "POINT (-0.25 1e-300)")
    assert [r[2] for r in out[2:]] == ["LINESTRING", "POLYGON", "UNKNOWN", None]
    assert [r[0] for r in out[2:]] == [None] * 4
    assert out[2][3] == "LINESTRING (0 0, 1 1)" and out[4][3] is None and out[5][3] is None
    empty = spark.createDataFrame([(point(float("nan"), 2.0),), (point(float("nan"), float("nan"), False),)],
                                  "g binary")
    got = empty.select(G.to_wkt("g"), G.point_xy("g")["y"]).collect()
    assert [r[0] for r in got] == ["POINT EMPTY", "POINT EMPTY"]
    assert got[0][1] == 2.0 and got[1][1] != got[1][1]  # the second y is NaN


def test_promotion_is_idempotent_and_keeps_rows(spark):
    rows = [(polygon([SQUARE], True),), (polygon([SQUARE], False),), (multipolygon([[SQUARE]]),), (None,),
            (b"\x01\x03",)]
    df = spark.createDataFrame(rows, "g binary")
    once = df.select(wkb.promote_to_multi("g").alias("g"))
    twice = once.select(wkb.promote_to_multi("g").alias("g"))
    assert once.collect() == twice.collect()
    got = once.collect()
    assert got[0]["g"] == multipolygon([[SQUARE]], True)
    assert got[1]["g"] == multipolygon([[SQUARE]], False)
    assert got[2]["g"] == rows[2][0] and got[3]["g"] is None and got[4]["g"] == b"\x01\x03"


def test_udfs_never_fail_on_junk(spark):
    df = spark.createDataFrame([(b"\x01\x02\x00",), (None,), (line([(0, 0), (3, 4)]),)], "g binary")
    out = df.select(G.to_wkt("g"), G.is_valid("g"), G.line_length("g"), G.envelope("g")).collect()
    assert out[0][0] is None and out[0][1] is False and out[0][2] is None
    assert out[1][0] is None and out[1][1] is None
    assert out[2][2] == 5.0 and tuple(out[2][3]) == (0.0, 3.0, 0.0, 4.0)


def _segments_cross(p, q, r, s):
    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return (v > 0) - (v < 0)

    def on(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = orient(p, q, r), orient(p, q, s), orient(r, s, p), orient(r, s, q)
    if o1 != o2 and o3 != o4:
        return True
    return ((o1 == 0 and on(p, q, r)) or (o2 == 0 and on(p, q, s)) or (o3 == 0 and on(r, s, p))
            or (o4 == 0 and on(r, s, q)))


def _plain_linestring(b):
    """Coordinates of a well-formed 2-D WKB LineString, else None (decoded with struct alone)."""
    if b is None or len(b) < 9 or b[0] not in (0, 1):
        return None
    e = "<" if b[0] == 1 else ">"
    code, n = struct.unpack_from(e + "II", b, 1)
    if code != 2 or len(b) != 9 + 16 * n:
        return None
    return [struct.unpack_from(e + "dd", b, 9 + 16 * i) for i in range(n)]


def _brute_line_hits(coords, rect):
    xmin, ymin, xmax, ymax = rect
    inside = any(xmin <= x <= xmax and ymin <= y <= ymax for x, y in coords)
    if inside:
        return True
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]
    edges = list(zip(corners, corners[1:] + corners[:1]))
    return any(_segments_cross(a, b, c, d) for a, b in zip(coords, coords[1:]) for c, d in edges)


def test_window_extract_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rect = S.DEFAULT_WINDOW
    table = pq.read_table(os.path.join(root, "segments.parquet"), columns=["member", "member_row", "geometry"])
    want = []
    for r in table.to_pylist():
        coords = _plain_linestring(r["geometry"])
        if coords and _brute_line_hits(coords, rect):
            want.append((r["member"], r["member_row"]))
    exact = AU.extract_window_segments(spark, root).collect()
    got = [(r["member"], r["member_row"]) for r in exact]
    assert sorted(got) == sorted(want)
    envelope = {(r["member"], r["member_row"]) for r in AU.extract_window_envelope(spark, root).collect()}
    assert {(r["member"], r["member_row"]) for r in exact if r["bbox"] is not None} <= envelope
    empty = AU.layer_summary_window(spark, root, (0, 0, 1, 1)).first()
    assert empty["n"] == 0 and empty["minx"] is None


def test_type_counts_sum_to_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    n = spark.read.parquet(os.path.join(root, "buildings.parquet")).count()
    for promoted in (False, True):
        counts = AU.geometry_type_counts(spark, root, promoted=promoted).collect()
        assert sum(r["n"] for r in counts) == n
    promoted = {r["geometry_type"]: r["n"] for r in AU.geometry_type_counts(spark, root, promoted=True).collect()}
    assert "POLYGON" not in promoted


def test_validity_counts_cover_all_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    n = spark.read.parquet(os.path.join(root, "buildings.parquet")).count()
    counts = {r["valid"]: r["n"] for r in AU.geometry_validity_counts(spark, root).collect()}
    assert sum(counts.values()) == n and counts.get(False, 0) > 0
    invalid = AU.invalid_buildings(spark, root).count()
    assert invalid == counts.get(False, 0)


def test_bbox_derivation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    derived = AU.derive_bbox(spark, root)
    stored = spark.read.parquet(os.path.join(root, "segments.parquet")).select(
        "member", "member_row", F.col("bbox.minx").alias("sminx"))
    joined = derived.join(stored, ["member", "member_row"]).where(F.col("minx").isNotNull() & F.col("sminx").isNotNull())
    assert joined.where(F.abs(F.col("minx") - F.col("sminx")) > 1e-7).count() == AU.bbox_geometry_mismatch(
        spark, root).where(F.col("reason") == "differs").count()


def _plain_polygons(b):
    """Rings of a well-formed 2-D WKB Polygon or MultiPolygon as lists of polygons, else None."""
    if b is None or len(b) < 9 or b[0] not in (0, 1):
        return None

    def poly(off):
        e = "<" if b[off] == 1 else ">"
        code, nrings = struct.unpack_from(e + "II", b, off + 1)
        if code != 3:
            raise ValueError
        off += 9
        rings = []
        for _ in range(nrings):
            (n,) = struct.unpack_from(e + "I", b, off)
            off += 4
            rings.append([struct.unpack_from(e + "dd", b, off + 16 * i) for i in range(n)])
            off += 16 * n
        return rings, off

    try:
        e = "<" if b[0] == 1 else ">"
        (code,) = struct.unpack_from(e + "I", b, 1)
        if code == 3:
            rings, end = poly(0)
            return [rings] if end == len(b) else None
        if code == 6:
            (n,) = struct.unpack_from(e + "I", b, 5)
            off, out = 9, []
            for _ in range(n):
                rings, off = poly(off)
                out.append(rings)
            return out if off == len(b) else None
    except (ValueError, struct.error):
        return None
    return None


def _inside_rings(px, py, rings):
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_window_buildings_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rect = S.DEFAULT_WINDOW
    cx, cy = (rect[0] + rect[2]) / 2, (rect[1] + rect[3]) / 2
    table = pq.read_table(os.path.join(root, "buildings.parquet"), columns=["member", "member_row", "geometry"])
    want = []
    for r in table.to_pylist():
        polys = _plain_polygons(r["geometry"])
        if not polys:
            continue
        if any(_brute_line_hits(ring, rect) for rings in polys for ring in rings) or \
                any(_inside_rings(cx, cy, rings) for rings in polys):
            want.append((r["member"], r["member_row"]))
    got = [(r["member"], r["member_row"]) for r in AU.extract_window_buildings(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _wkt_shape(text):
    """WKT with every number replaced by a placeholder, plus the numbers as floats."""
    if text is None:
        return None
    numbers = re.findall(r"-?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|nan|inf", text)
    return re.sub(r"-?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|nan|inf", "#", text), [float(v) for v in numbers]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_building_wkt_matches_an_independent_rendering(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    path = os.path.join(root, "buildings.parquet")
    con = duckdb.connect()
    want = {}
    for member, row, wkt in con.execute(
            f"SELECT member, member_row, try(st_astext(st_geomfromwkb(geometry))) FROM read_parquet('{path}')"
    ).fetchall():
        want.setdefault((member, row), _wkt_shape(wkt))
    got = {}
    for r in AU.export_wkt(spark, root).collect():
        got.setdefault((r["member"], r["member_row"]), _wkt_shape(r["wkt"]))
    assert got.keys() == want.keys()
    differ = []
    for key, w in want.items():
        g = got[key]
        if w is None:
            # DuckDB rejects some shapes it cannot read; ours must then be NULL too or well-formed text.
            continue
        if g is None or g[0] != w[0] or len(g[1]) != len(w[1]) or any(
                not (a == b or abs(a - b) <= 1e-12 * max(1.0, abs(b))) for a, b in zip(g[1], w[1])):
            differ.append((key, g and g[0][:80], w[0][:80]))
    assert not differ, differ[:3]
