"""Admin nesting by bbox containment, checked against a brute-force search on
hand-built areas with odd rows: identical boxes at several levels, a shared
edge, a restated area that moved, a tie at the same level, NaN and NULL boxes,
and an area without a level."""

from __future__ import annotations

import math
import os

from pyspark.sql import types as T

from featurelake.plans import audits as AU

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("adminlevel", T.IntegerType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("bbox", T.StructType([T.StructField(f, T.DoubleType()) for f in ("minx", "maxx", "miny", "maxy")])),
    T.StructField("member", T.StringType()),
    T.StructField("member_row", T.LongType()),
])


def _row(i, version, level, subtype, box, member="m0", row=None):
    return (i, version, level, subtype, box, member, row if row is not None else hash(i) % 1000)


ROWS = [
    _row("country", 1, 1, "country", (0.0, 10.0, 0.0, 10.0)),
    _row("region_a", 1, 2, "region", (0.0, 5.0, 0.0, 5.0)),
    _row("region_b", 1, 2, "region", (5.0, 10.0, 0.0, 5.0)),          # shares an edge with region_a
    _row("county_a", 1, 3, "county", (1.0, 2.0, 1.0, 2.0)),
    _row("town_edge", 1, 4, "locality", (5.0, 5.0, 1.0, 1.5)),        # on the shared edge: inside both regions
    _row("twin", 1, 3, "county", (0.0, 5.0, 0.0, 5.0)),               # same box as region_a, one level down
    _row("same_level", 1, 2, "region", (1.0, 2.0, 1.0, 2.0)),         # same level as region_a: not nested
    _row("moved", 1, 4, "locality", (1.2, 1.3, 1.2, 1.3)),
    _row("moved", 2, 4, "locality", (20.0, 21.0, 20.0, 21.0), member="m1"),  # restated outside everything
    _row("nan_box", 1, 4, "locality", (math.nan, 1.0, 1.0, 1.0)),
    _row("no_box", 1, 4, "locality", None),
    _row("no_level", 1, None, "locality", (1.5, 1.6, 1.5, 1.6)),
    _row("country", 1, 1, "country", (0.0, 10.0, 0.0, 10.0)),         # exact copy
]


def brute_force(rows):
    best = {}
    for r in rows:
        key = (r[1], r[5], r[6])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    areas = []
    for _, r in best.values():
        box = r[4]
        if r[2] is None or box is None or any(not math.isfinite(v) for v in box):
            continue
        if box[0] > box[1] or box[2] > box[3]:
            continue
        areas.append(r)
    out = set()
    for c in areas:
        cx0, cx1, cy0, cy1 = c[4]
        enclosing = [p for p in areas if p[0] != c[0] and p[2] < c[2]
                     and p[4][0] <= cx0 and cx1 <= p[4][1] and p[4][2] <= cy0 and cy1 <= p[4][3]]
        enclosing.sort(key=lambda p: (-p[2], (p[4][1] - p[4][0]) * (p[4][3] - p[4][2]), p[0]))
        parent = enclosing[0] if enclosing else None
        out.add((c[0], c[2], c[3], parent and parent[0], parent and parent[2], parent and parent[3], len(enclosing)))
    return out


def test_admin_hierarchy_matches_brute_force(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(os.path.join(scratch, "admins.parquet"))
    got = {tuple(r) for r in AU.admin_hierarchy(spark, scratch).collect()}
    want = brute_force(ROWS)
    assert got == want
    by_id = {r[0]: r for r in got}
    # the level-3 twin of region_a is the nearest; both regions and the country also enclose it
    assert by_id["town_edge"][3] == "twin" and by_id["town_edge"][6] == 4
    # two level-2 boxes enclose county_a; the smaller one is its parent
    assert by_id["county_a"][3] == "same_level"
    assert by_id["moved"][3] is None and by_id["moved"][6] == 0
    assert by_id["same_level"][3] == "country"
    assert {"nan_box", "no_box", "no_level"}.isdisjoint(by_id)
