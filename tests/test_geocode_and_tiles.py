"""Written addresses and map tiles against plain searches over all rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from featurelake.operators import fuzzy
from featurelake.operators.fuzzy import match_written_addresses
from featurelake.operators.tiles import write_tiles
from featurelake.plans import matching as MT
from tests.test_matching import _current, _point


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _best(line, area, register, max_edits):
    fits = [(e, i) for i, number, street, *its in register if its == area and line.startswith(number + " ")
            and (rest := line[len(number) + 1:]) and (e := _edits(rest, street)) <= max_edits]
    return min(fits, default=(None, None))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_written_addresses_agree_with_comparing_all(spark, max_edits):
    rng = random.Random(max_edits)

    def street():
        # Few letters and short texts, so that many streets are a few edits apart.
        return "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))

    register = [(f"r{i:03d}", rng.choice(["1", "1 a", "2"]), street(), rng.choice(["p", "q"]), "us") for i in range(250)]
    entries = [(i, f"{rng.choice(['1', '1 a', '2'])} {street()}", rng.choice(["p", "q"]), "us") for i in range(250)]
    known = spark.createDataFrame([(*r, float(i), 0.5) for i, r in enumerate(register)],
                                  "id string, number string, street string, postcode string, country string, x double, y double")
    asked = spark.createDataFrame(entries, "entry_id int, line string, postcode string, country string")
    found = {r.entry_id: (r.edits, r.address_id) for r in match_written_addresses(asked, known, max_edits).collect()}
    expected = {i: _best(line, area, [(i, n, s, *a) for i, n, s, *a in register], max_edits) for i, line, *area in entries}
    assert found == expected and sum(a is not None for _, a in found.values()) > 5


def test_written_addresses_odd_values(spark):
    known = spark.createDataFrame([
        ("b", " 7", "Rue  de la\tPaix ", "75002", "fr", 1.0, 2.0), ("a", "7", "RUE DE LA PAIX", "75002", "FR", 3.0, 4.0),
        ("c", None, "Rue", "75002", "FR", 5.0, 6.0), ("d", "7", " ", "75002", "FR", 7.0, 8.0), ("e", "7", "東京都千代田区", "1", "JP", 9.0, 1.0),
    ], "id string, number string, street string, postcode string, country string, x double, y double")
    asked = spark.createDataFrame([
        (1, "7 rue de la  pax", "75002 ", "FR"), (1, "7 rue de la  pax", "75002 ", "FR"), (2, "7", "75002", "FR"), (3, None, "75002", "FR"),
        (4, "", "75002", "FR"), (5, "7 東京都代田区", "1", "jp"), (6, "8 rue de la paix", "75002", "FR"), (None, "7 rue de la paix", "75002", "FR"),
        (7, "7 " + "very long street " * 200, "75002", "FR"),
    ], "entry_id int, line string, postcode string, country string")
    found = sorted(((r.entry_id or 0, r.address_id, r.edits, r.x) for r in match_written_addresses(asked, known).collect()), key=str)
    none = (None, None, None)
    assert found == [(0, "a", 0, 3.0), (1, "a", 1, 3.0), (1, "a", 1, 3.0), (2, *none), (3, *none), (4, *none), (5, "e", 1, 9.0), (6, *none), (7, *none)]
    assert match_written_addresses(asked.limit(0), known).count() == 0
    assert match_written_addresses(asked, known.limit(0)).where("address_id IS NULL").count() == 9


def _tile(x, y, zoom):
    n = 2**zoom
    # Just below 180 degrees the division rounds up to the map's edge, which has no tile.
    return min(int((x + 180) / 360 * n), n - 1), int((1 - math.asinh(math.tan(math.radians(y))) / math.pi) / 2 * n)


def _shown(points, zooms, per_tile):
    """``points`` as (id, x, y, score): rank of each shown one by zoom and tile."""
    out = {}
    for zoom in zooms:
        tiles = defaultdict(list)
        for i, x, y, score in points:
            missing = score is None or math.isnan(score)
            if -180 <= x < 180 and abs(y) <= 85.05:
                tiles[_tile(x, y, zoom)].append((missing, 0 if missing else -score, i))
        out |= {(zoom, i): (*tile, rank) for tile, all_in in tiles.items() for rank, (_, _, i) in enumerate(sorted(all_in)[:per_tile], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_tiles_agree_with_ranking_all(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = defaultdict(list)
    for r in pq.read_table(os.path.join(root, "places.parquet")).to_pylist():
        rows[r["id"]].append(r)
    current = {k: max(v, key=lambda r: (r["version"], r["member"], r["member_row"])) for k, v in rows.items()}
    located = {k: p for k, b in _current(root, "places").items() if (p := _point(b))}
    expected = _shown([(k, *p, current[k]["confidence"]) for k, p in located.items()], range(15), 10)
    found = MT.place_map_tiles(spark, root).collect()
    assert {(r.zoom, r.place_id): (r.x, r.y, r.rank) for r in found} == expected and len(found) == len(expected)
    for r in found:
        variants = dict(current[r.place_id]["names"] or []).get("common") or [None]
        assert r.name == dict(variants[0] or []).get("value")


def test_one_tile_is_read_alone(spark, scratch):
    points = [(i, (i * 37 % 3600) / 10 - 180, (i * 91 % 1700) / 10 - 85, [None, float("nan"), 0.5, i / 3000][i % 4]) for i in range(3000)]
    edge = [(-1, 180.0, 0.0, 1.0), (-2, -180.0, 85.05, 1.0), (-3, 0.0, -85.06, 1.0), (-4, math.nextafter(180, 0), -85.05, 1.0)]
    df = spark.createDataFrame(points + edge, "id long, x double, y double, score double")
    written = write_tiles(df, scratch + "/tiles", zooms=[3, 6], per_tile=4)
    assert {(r.zoom, r.id): (r.x, r.y, r["rank"]) for r in written.collect()} == _shown(points + edge, [3, 6], 4)
    one = written.where("zoom = 3 AND x = 7 AND y = 7")
    assert {r.zoom for r in one.collect()} == {3} and -4 in {r.id for r in one.collect()}
    assert one.select("_metadata.file_path").distinct().count() == 1
    plan = one._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan and "EqualTo(x,7)" in plan
    assert write_tiles(df.limit(0), scratch + "/none").count() == 0


@pytest.mark.parametrize("max_edits", [1, 2])
def test_parts_of_many_streets_lose_no_match(spark, monkeypatch, max_edits):
    monkeypatch.setattr(fuzzy, "FEW_STREETS", 20)
    test_written_addresses_agree_with_comparing_all(spark, max_edits)


def test_register_reads_each_table_once(spark, sf001, capsys):
    MT.address_register(spark, sf001).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 2
