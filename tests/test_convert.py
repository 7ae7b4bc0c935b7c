"""The flat conversion against an independent row-by-row Python reading of
the same Parquet file, on the table set with odd rows (repeated keys, empty
lists, NaN confidence, NULL bboxes, restated rows)."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from featurelake.plans import convert as CV
from featurelake.plans import exports as EX


def _dedup(pairs):
    if pairs is None:
        return None
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def _names(m):
    if not m:
        return None
    out = {}
    for kind, variants in m:
        if variants:
            first = _dedup(variants[0])
            if first is not None:
                out[kind] = first
    return out or None


def _first_record(recs):
    if not recs:
        return None
    first = _dedup(recs[0])
    return first or None


def _jl(v):
    return None if v is None else list(v)


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _parsed(v):
    return None if v is None else json.loads(v)


def _expected_places(path):
    rows = pq.read_table(path).to_pylist()
    out = []
    for r in rows:
        bbox = r["bbox"] or {}
        cat = r["categories"] or {}
        brand = r["brand"] or {}
        out.append((
            r["id"], r["updatetime"], r["version"], _names(r["names"]), _num(r["confidence"]),
            _jl(r["websites"]), _jl(r["socials"]), _jl(r["emails"]), _jl(r["phones"]),
            _first_record(r["addresses"]), _first_record(r["sources"]), cat.get("main"),
            _jl(cat.get("alternate")), _names(brand.get("names")), brand.get("wikidata"),
            bbox.get("minx"), bbox.get("maxx"), bbox.get("miny"), bbox.get("maxy"), r["geometry"],
        ))
    return rows, out


def _key(t):
    return json.dumps(t, sort_keys=True, default=lambda b: b.hex() if isinstance(b, bytes) else str(b))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_convert_places_matches_python_reading(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw, expected = _expected_places(os.path.join(root, "places.parquet"))
    got_df = CV.convert_frame(spark.read.parquet(os.path.join(root, "places.parquet")), "place")
    assert got_df.columns[0] == "index"
    got = []
    for r in got_df.collect():
        got.append((
            r["id"], r["updatetime"], r["version"], _parsed(r["names"]), r["confidence"],
            _parsed(r["websites"]), _parsed(r["socials"]), _parsed(r["emails"]), _parsed(r["phones"]),
            _parsed(r["addresses"]), _parsed(r["sources"]), r["categories_main"],
            _parsed(r["categories_alternate"]), _parsed(r["brand_names"]), r["brand_wikidata"],
            r["bbox_minx"], r["bbox_maxx"], r["bbox_miny"], r["bbox_maxy"], r["geom"],
        ))
    assert Counter(map(_key, got)) == Counter(map(_key, expected))
    indexes = sorted(r["index"] for r in got_df.select("index").collect())
    assert indexes == list(range(len(raw)))


def test_index_follows_member_then_row(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    df = EX.feature_ids(spark, root).collect()
    ordered = sorted(df, key=lambda r: r["index"])
    keys = [(r["member"], r["member_row"]) for r in ordered]
    assert keys == sorted(keys)


def test_buildings_promoted_and_declared(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    flat = CV.convert_frame(spark.read.parquet(os.path.join(root, "buildings.parquet")), "building")
    meta = flat.schema["geom"].metadata
    assert meta["geometry_type"] == "MultiPolygon" and meta["srid"] == 4326
    raw = pq.read_table(os.path.join(root, "buildings.parquet"), columns=["geometry"]).column(0).to_pylist()
    assert flat.count() == len(raw)
    types = Counter()
    for r in flat.select("geom").collect():
        g = r["geom"]
        if g is None or len(g) < 5 or g[0] not in (0, 1):
            types["other"] += 1
            continue
        code = int.from_bytes(g[1:5], "little" if g[0] == 1 else "big")
        types[code] += 1
    assert types.get(3, 0) == 0


def test_connectors_have_no_raw_geometry(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    flat = CV.convert_frame(spark.read.parquet(os.path.join(root, "connectors.parquet")), "connector")
    assert "geometry" not in flat.columns and "geom" in flat.columns
    assert dict(flat.dtypes)["updatetime"] == "timestamp_ntz"
