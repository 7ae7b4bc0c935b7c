"""Nearest addresses, addresses in buildings and release areas against plain searches."""

from __future__ import annotations

import math
import os
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
from featurelake.operators import nearest as NR
from featurelake.plans import matching as MT


def _current(root, *tables):
    rows = [r for t in tables for r in pq.read_table(os.path.join(root, f"{t}.parquet")).to_pylist()]
    best = {}
    for r in rows:
        if r["id"] not in best or (r["version"], r["member"], r["member_row"]) > (best[r["id"]]["version"], best[r["id"]]["member"], best[r["id"]]["member_row"]):
            best[r["id"]] = r
    return {k: r["geometry"] for k, r in best.items()}


def _point(b):
    if not b or len(b) != 21 or struct.unpack_from("<>"[b[0] == 0] + "I", b, 1)[0] != 1:
        return None
    xy = struct.unpack_from("<>"[b[0] == 0] + "2d", b, 5)
    return xy if all(map(math.isfinite, xy)) else None


@pytest.mark.parametrize(("folder", "reach"), [("sf0.01", 0.001), ("odd", 0.001), ("sf0.01", 0.05)])
def test_places_match_the_nearest_address(spark, data_dir, folder, reach):
    root = os.path.join(data_dir, folder)
    located = {k: p for k, b in _current(root, "addresses", "city_addresses").items() if (p := _point(b))}
    ids = np.array(sorted(located))
    at = np.array([located[k] for k in ids])
    expected = {}
    for place, b in _current(root, "places").items():
        p, expected[place] = _point(b), (None, None)
        if p:
            d = np.sqrt((p[0] - at[:, 0]) ** 2 + (p[1] - at[:, 1]) ** 2)
            if d.min() <= reach:
                expected[place] = (ids[d.argmin()], d.min())
    found = {r.place_id: (r.address_id, r.distance) for r in MT.place_address_match(spark, root, reach).collect()}
    assert found == expected and sum(a is not None for a, _ in found.values()) > 50


@pytest.mark.parametrize("depth", [14, 1])
def test_nearest_in_crowded_cells(spark, monkeypatch, depth):
    monkeypatch.setattr(NR, "CELL_POINTS", 5)
    monkeypatch.setattr(NR, "DEPTH", depth)
    rng = np.random.default_rng(2)
    points = np.concatenate((rng.normal(0, 0.02, (500, 2)), rng.normal(0.9, 1e-4, (500, 2)), [[0.0, 0.0]] * 5, rng.uniform(-3, 3, (50, 2)), [[5.0, 5.0]]))
    places = np.concatenate((rng.normal(0, 0.5, (100, 2)), rng.normal(0.9, 1e-4, (50, 2)), [[0.0, 0.0], [6.0, 5.0], [9.0, 9.0]]))
    frames = [spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(some)], "id long, x double, y double") for some in (places, points)]
    found = {r.place: (r.point, r.distance) for r in NR.nearest_within(*frames, 1.0).collect()}
    expected = {}
    for i, (x, y) in enumerate(places):
        d = np.sqrt((x - points[:, 0]) ** 2 + (y - points[:, 1]) ** 2)
        if d.min() <= 1:
            expected[i] = (int(d.argmin()), float(d.min()))
    assert found == expected and 151 in found and 152 not in found


def _rings(b):
    """Rings of each part of a Polygon or MultiPolygon; None for other or broken bytes."""
    def polygon(at):
        order = "<>"[b[at] == 0]
        kind, n = struct.unpack_from(order + "2I", b, at + 1)
        at, rings = at + 9, []
        for _ in range(n if kind == 3 else 0):
            (k,) = struct.unpack_from(order + "I", b, at)
            flat = struct.unpack_from(f"{order}{2 * k}d", b, at + 4)
            rings.append(list(zip(flat[::2], flat[1::2], strict=True)))
            at += 4 + 16 * k
        return rings, at
    try:
        kind, n = struct.unpack_from("<>"[b[0] == 0] + "2I", b, 1)
        if kind == 3:
            return [polygon(0)[0]]
        at, parts = 9, []
        for _ in range(n if kind == 6 else 0):
            rings, at = polygon(at)
            parts.append(rings)
        return parts
    except (TypeError, struct.error, IndexError):
        return None


def _stands_in(parts, x, y):
    for rings in parts:
        odd = False
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1], strict=True):
                side = (x1 - x) * (y2 - y1) + (y - y1) * (x2 - x1)
                if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return True
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    odd = not odd
        if odd:
            return True
    return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_addresses_stand_in_buildings(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    shapes = {k: parts for k, b in _current(root, "buildings").items() if (parts := _rings(b))}
    boxes = {k: np.array([p for part in parts for ring in part for p in ring]) for k, parts in shapes.items()}
    low, high = (np.array([f(box, axis=0) for box in boxes.values()]) for f in (np.min, np.max))
    keys, expected = list(boxes), set()
    for address, b in _current(root, "addresses", "city_addresses").items():
        if p := _point(b):
            near = np.flatnonzero((low <= p).all(1) & (high >= p).all(1))
            own = {(address, keys[k]) for k in near if _stands_in(shapes[keys[k]], *p)}
            expected |= own or {(address, None)}
    found = [tuple(r) for r in MT.addresses_in_buildings(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected and sum(b is not None for _, b in found) > 20


def _polygon(*rings, order="<"):
    body = b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *[c for p in r for c in p]) for r in rings)
    return bytes([order == "<"]) + struct.pack(order + "2I", 3, len(rings)) + body
