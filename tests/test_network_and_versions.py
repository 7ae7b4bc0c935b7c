"""Graph, restatement and validation jobs against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from featurelake.operators import graph as GR
from featurelake.plans import audits as AU


def _rows(root, table, columns=None):
    return pq.read_table(os.path.join(root, f"{table}.parquet"), columns=columns).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    segs = _rows(root, "segments", ["id", "connectors"])
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in segs:
        parent.setdefault(("s", r["id"]), ("s", r["id"]))
        for c in r["connectors"] or []:
            if c is not None:
                parent.setdefault(("c", c), ("c", c))
                union(("s", r["id"]), ("c", c))
    members = defaultdict(list)
    for node in parent:
        if node[0] == "s":
            members[find(node)].append(node[1])
    want = {}
    for ids in members.values():
        for i in ids:
            want[i] = (min(ids), len(ids))
    got = {r["segment_id"]: (r["component"], r["size"]) for r in AU.road_graph_components(spark, root).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    # A long path needs many rounds of label propagation but few star rounds.
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)], "a string, b string")
    labels = {r["node"]: r["component"] for r in GR.connected_components(edges).collect()}
    assert set(labels.values()) == {"n0000"} and len(labels) == 301


def _utc(text):
    if text is None:
        return None
    t = text.strip().replace("Z", "+00:00")
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_ids_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    stmts = {}
    for r in _rows(root, "places", ["id", "version", "updatetime", "member", "member_row"]):
        stmts[(r["id"], r["member"], r["member_row"])] = r
    by_id = defaultdict(list)
    for (i, _, _), r in stmts.items():
        by_id[i].append(r)
    want = {}
    for i, rs in by_id.items():
        if len(rs) < 2:
            continue
        vs = [r["version"] for r in rs]
        top = max(vs)
        last = max(rs, key=lambda r: (r["member"], r["member_row"]))
        lt = _utc(last["updatetime"])
        late = lt is not None and any((_utc(r["updatetime"]) or lt) > lt for r in rs)
        want[i] = (len(rs), min(vs), top, vs.count(top) >= 2, late)
    got = {r["id"]: (r["statements"], r["min_version"], r["max_version"], r["top_tie"], r["late"])
           for r in AU.restated_ids(spark, root).collect()}
    assert got == want


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$")


def _reason(r):
    if r["id"] is None or not re.fullmatch(r"[0-9a-f]{32}", r["id"]):
        return "bad_id"
    g = r["geometry"]
    if g is None:
        return "no_geometry"
    if len(g) != 21 or g[0] not in (0, 1) or struct.unpack_from("<I" if g[0] else ">I", g, 1)[0] != 1:
        return "bad_geometry"
    x, y = struct.unpack_from("<dd" if g[0] else ">dd", g, 5)
    if math.isnan(x) or math.isnan(y) or not (-180 <= x <= 180 and -90 <= y <= 90):
        return "bad_coordinates"
    c = r["confidence"]
    if c is not None and (math.isnan(c) or not 0 <= c <= 1):
        return "bad_confidence"
    u = r["updatetime"]
    if u is None or not ISO.match(u) or _utc(u) is None:
        return "bad_updatetime"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_places_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = sorted(((r["member"], r["member_row"], r["id"], _reason(r) is None, _reason(r))
                   for r in _rows(root, "places")), key=repr)
    got = sorted((tuple(r) for r in AU.validate_places(spark, root).collect()), key=repr)
    assert got == want
    assert spark.table("places_quarantine").count() == sum(1 for w in want if not w[3])


def test_approximations_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for r in AU.approx_distinct_ids(spark, root).collect():
        ids = {x["id"] for x in _rows(root, r["table_name"], ["id"])}
        assert abs(r["approx_ids"] - len(ids)) <= 0.05 * len(ids)
    heights = sorted(h for h in (x["height"] for x in _rows(root, "buildings", ["height"]))
                     if h is not None and not math.isnan(h))
    n = len(heights)
    for r in AU.approx_height_quantiles(spark, root).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, h in enumerate(heights) if h == r["height"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _wkb_coords(b):
    """(type code, list of (x, y)) for a 2-D Point or LineString, else None; a plain struct reading."""
    if b is None or len(b) < 5 or b[0] not in (0, 1):
        return None
    e = "<" if b[0] == 1 else ">"
    code = struct.unpack_from(e + "I", b, 1)[0]
    if code == 1 and len(b) == 21:
        return 1, [struct.unpack_from(e + "dd", b, 5)]
    if code == 2 and len(b) >= 9:
        n = struct.unpack_from(e + "I", b, 5)[0]
        if len(b) == 9 + 16 * n:
            return 2, [struct.unpack_from(e + "dd", b, 9 + 16 * i) for i in range(n)]
    return None


def _distance_to_line(p, pts):
    best = math.inf
    for i in range(len(pts)):
        a = pts[i]
        b = pts[i + 1] if i + 1 < len(pts) else pts[i]
        dx, dy = b[0] - a[0], b[1] - a[1]
        den = dx * dx + dy * dy
        t = 0.0 if den == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / den))
        best = min(best, math.hypot(a[0] + t * dx - p[0], a[1] + t * dy - p[1]))
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_connector_line_offsets_match_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    current = {}
    for r in _rows(root, "connectors", ["id", "version", "member", "member_row", "geometry"]):
        key = (r["version"], r["member"], r["member_row"])
        if r["id"] not in current or key > current[r["id"]][0]:
            current[r["id"]] = (key, r["geometry"])
    want = defaultdict(int)
    for s in _rows(root, "segments", ["id", "member", "member_row", "connectors", "geometry"]):
        line = _wkb_coords(s["geometry"])
        for pos, cid in enumerate(s["connectors"] or []):
            if cid is None or cid not in current:
                continue
            pt = _wkb_coords(current[cid][1])
            dist = None
            if line and line[0] == 2 and line[1] and pt and pt[0] == 1 and not any(map(math.isnan, pt[1][0])):
                dist = round(_distance_to_line(pt[1][0], line[1]), 9)
            want[(s["id"], s["member"], s["member_row"], pos, cid, dist)] += 1
    got = defaultdict(int)
    for r in AU.connector_line_offsets(spark, root).collect():
        d = None if r["distance"] is None else round(r["distance"], 9)
        got[(r["segment_id"], r["member"], r["member_row"], r["position"], r["connector_id"], d)] += 1
    assert got == want


def test_connector_line_offsets_on_hand_built_rows(spark):
    def pt(x, y):
        return struct.pack("<BIdd", 1, 1, x, y)

    def ln(pts, le=True):
        e = "<" if le else ">"
        return struct.pack(e + "BII", 1 if le else 0, 2, len(pts)) + b"".join(struct.pack(e + "dd", *p) for p in pts)

    segments = spark.createDataFrame([
        ("s1", "m0", 0, ["c1", "c2", None, "gone"], ln([(0.0, 0.0), (4.0, 0.0)])),
        ("s2", "m0", 1, ["c2"], ln([(0.0, 0.0), (0.0, 2.0)], le=False)),
    ], "id string, member string, member_row bigint, connectors array<string>, geometry binary")
    connectors = spark.createDataFrame([
        ("c1", 1, "m0", 0, pt(1.0, 0.0)),
        ("c2", 1, "m0", 1, pt(9.0, 9.0)),
        ("c2", 2, "m1", 0, pt(5.0, 3.0)),  # restated: the later version moved
    ], "id string, version int, member string, member_row bigint, geometry binary")
    got = {(r["segment_id"], r["position"], r["connector_id"]): r["distance"]
           for r in GR.connector_line_offsets(segments, connectors).collect()}
    assert got.keys() == {("s1", 0, "c1"), ("s1", 1, "c2"), ("s2", 0, "c2")}
    assert got[("s1", 0, "c1")] == 0.0
    assert math.isclose(got[("s1", 1, "c2")], math.hypot(1.0, 3.0))
    assert math.isclose(got[("s2", 0, "c2")], math.hypot(5.0, 1.0))
