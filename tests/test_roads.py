"""Road edges and distances along roads against plain Python."""

from __future__ import annotations

import heapq
import math
import os
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from featurelake.operators import roads as R
from featurelake.plans import roads as RD


def _current(root, table):
    best = {}
    for r in pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist():
        if r["id"] not in best or (r["version"], r["member"], r["member_row"]) > tuple(best[r["id"]][c] for c in ("version", "member", "member_row")):
            best[r["id"]] = r
    return best


def _coords(b, kind):
    """Points of a Point (kind 1) or LineString (kind 2); None if it is neither, broken or not finite."""
    try:
        order = "<>"[b[0] == 0]
        n = 1 if kind == 1 else struct.unpack_from(order + "I", b, 5)[0]
        if struct.unpack_from(order + "I", b, 1)[0] != kind or len(b) != (5, 9)[kind - 1] + 16 * n:
            return None
        flat = struct.unpack_from(f"{order}{2 * n}d", b, (5, 9)[kind - 1])
    except (TypeError, IndexError, struct.error):
        return None
    return list(zip(flat[::2], flat[1::2], strict=True)) if n and all(map(math.isfinite, flat)) else None


def _place(line, p):
    """Length of line before its first place that is nearest to a point."""
    best, before = (math.dist(line[0], p), 0.0), 0.0
    for a, b in zip(line, line[1:]):
        size = math.dist(a, b)
        if size:
            t = min(1, max(0, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / size**2))
            off = math.dist((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])), p)
            if off < best[0] - 1e-12:
                best = (off, before + t * size)
        before += size
    return best[1]


def _network(root):
    points = {k: p[0] for k, r in _current(root, "connectors").items() if (p := _coords(r["geometry"], 1))}
    roads = {k: r for k, r in _current(root, "segments").items() if r["subtype"] == "road"}
    return points, roads


def _distances(links, starts):
    found, queue = {}, [(0.0, s) for s in starts]
    heapq.heapify(queue)
    while queue:
        d, a = heapq.heappop(queue)
        if a not in found:
            found[a] = d
            for b, length in links[a]:
                heapq.heappush(queue, (d + length, b))
    return found


@pytest.mark.parametrize(("folder", "block"), [("sf0.01", 50_000), ("sf0.01", 60), ("odd", 50_000)])
def test_distances_agree_with_dijkstra(spark, data_dir, monkeypatch, folder, block):
    monkeypatch.setattr(R, "BLOCK_JUNCTIONS", block)
    root = os.path.join(data_dir, folder)
    points, roads = _network(root)
    links = defaultdict(list)
    for r in roads.values():
        line, names = _coords(r["geometry"], 2), r["connectors"] or []
        for a, b in zip(names, names[1:]):
            if line and a in points and b in points:
                length = abs(_place(line, points[a]) - _place(line, points[b]))
                links[a].append((b, length))
                links[b].append((a, length))
    starts = set()
    for r in _current(root, "places").values():
        at = _coords(r["geometry"], 1)
        if at and (r["categories"] or {}).get("main") == "restaurant":
            d, start = min((math.dist(at[0], points[k]), k) for k in links)
            starts |= {start} if d <= 0.05 else set()
    expected = _distances(links, starts)
    found = {r.connector_id: r.distance for r in RD.road_distance_to_places(spark, root).collect()}
    assert found.keys() == links.keys() and {k for k, d in found.items() if d is not None} == expected.keys()
    assert all(math.isclose(found[k], d, rel_tol=1e-9, abs_tol=1e-12) for k, d in expected.items())
    assert len(expected) > len(starts) > 0


def test_long_way_through_many_blocks(spark, monkeypatch):
    """A chain of 100 junctions in blocks of 10, with a costly short cut and an island."""
    monkeypatch.setattr(R, "BLOCK_JUNCTIONS", 10)
    junctions = [(f"j{i}", i * 0.9 - 60, (i % 7) * 0.2) for i in range(100)] + [("x", 0.0, 0.0), ("y", 0.0, 0.0)]
    links = [(f"j{i}", f"j{i + 1}", 1.0) for i in range(99)] + [("j0", "j99", 60.0), ("x", "y", 1.0), ("x", "x", 0.0)]
    frames = [spark.createDataFrame(junctions, "id string, x double, y double"), spark.createDataFrame(links, "a string, b string, length double")]
    found = dict(R.network_distances(*frames, spark.createDataFrame([("j0",), ("j0",)], "id string")).collect())
    assert found == {f"j{i}": min(i, 60.0 + 99 - i) for i in range(100)} | {"x": None, "y": None}
    empty = R.network_distances(*[f.limit(0) for f in frames], spark.createDataFrame([], "id string"))
    assert empty.collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edges_cover_every_road(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    points, roads = _network(root)
    expected, lengths = {}, {}
    for k, r in roads.items():
        line = _coords(r["geometry"], 2)
        if line and len(line) > 1:
            lengths[k] = sum(map(math.dist, line, line[1:]))
            cuts = sorted((round(_place(line, points[c]), 9), c) for c in {*(r["connectors"] or [])} if c in points)
            cuts += [(round(lengths[k], 9), c) for at, c in cuts if at == 0 and line[0] == line[-1]]
            names = [c for _, c in cuts]
            if not cuts or cuts[0][0] > 0:
                names = [None, *names]
            if not cuts or cuts[-1][0] < round(lengths[k], 9):
                names = [*names, None]
            expected[k] = list(zip(names, names[1:]))
    found = defaultdict(dict)
    for e in RD.road_network_edges(spark, root).collect():
        assert e.edge not in found[e.segment_id] and e.road == roads[e.segment_id]["road"]
        found[e.segment_id][e.edge] = e
    assert {k: [(own[i].from_connector, own[i].to_connector) for i in range(len(own))] for k, own in found.items()} == expected
    for k, own in found.items():
        assert math.isclose(sum(e.length for e in own.values()), lengths[k], rel_tol=1e-9)
        for e in own.values():
            line = _coords(bytes(e.geometry), 2)
            assert math.isclose(sum(map(math.dist, line, line[1:])), e.length, rel_tol=1e-9, abs_tol=1e-12)
    named = {c for own in expected.values() for pair in own for c in pair if c}
    assert {r.connector_id: (r.x, r.y) for r in spark.table("road_junctions").collect()} == {c: points[c] for c in named}


def test_edges_of_odd_roads(spark):
    def shape(*coords, order="<"):
        head = struct.pack(order + "BI", order == "<", 1 if len(coords) == 1 else 2) + (b"" if len(coords) == 1 else struct.pack(order + "I", len(coords)))
        return head + struct.pack(f"{order}{2 * len(coords)}d", *[c for p in coords for c in p])

    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    roads = {
        "ring": (["a"], shape(*ring)), "bare": (None, shape((0.0, 0.0), (2.0, 0.0), order=">")), "middle": (["b", None, "b", "gone"], shape((0.0, 0.0), (2.0, 0.0))),
        "twins": (["c", "b"], shape((0.0, 0.0), (1.0, 0.0))), "point": (["a"], shape((0.0, 0.0))), "cut": (["a"], shape(*ring)[:30]), "dot": (["a"], shape((0.0, 0.0), (0.0, 0.0))),
    }
    segments = spark.createDataFrame([(k, 1, "m", i, "road", names, None, g) for i, (k, (names, g)) in enumerate(roads.items())],
                                     "id string, version int, member string, member_row long, subtype string, connectors array<string>, road string, geometry binary")
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 1.0, 0.5), ("c", 1.0, -0.5)], "connector_id string, x double, y double")
    found = defaultdict(list)
    for e in R.road_edges(segments, points).orderBy("segment_id", "edge").collect():
        found[e.segment_id].append((e.from_connector, e.to_connector, round(e.length, 6)))
    assert found == {"ring": [("a", "a", round(2 + math.sqrt(2), 6))], "bare": [(None, None, 2.0)], "middle": [(None, "b", 1.0), ("b", None, 1.0)],
                     "twins": [(None, "b", 1.0), ("b", "c", 0.0)], "dot": [("a", "a", 0.0)]}
