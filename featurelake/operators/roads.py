"""The road network by length: connectors placed along their roads, edges between them, distances.

A road is a line that names the connectors on it. Placing each connector at the
line's nearest place gives the length of road between any two of them.
"""

from __future__ import annotations

import heapq
import math
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from featurelake.functions._shapes import decode_simple
from featurelake.operators.dedup import latest_versions
from featurelake.operators.nearest import located_points
from featurelake.session import write_and_reread
from featurelake.sinks.files import zorder_key

#: Junctions of one block; a block is searched by one task, in memory.
BLOCK_JUNCTIONS = 50_000
#: Places of a line that are equally near to a point up to this many degrees: the first counts.
_EVEN = 1e-12
#: Cuts under this many degrees apart along a line are at one place.
SAME_PLACE = 1e-9

VERSION = ("id", "version", "member", "member_row")


def _places(line: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of line before each of its vertices, and before its place nearest to each point."""
    step = np.diff(line, axis=0)
    size = np.hypot(step[:, 0], step[:, 1])
    before = np.concatenate(([0.0], np.cumsum(size)))
    at = np.zeros(len(points))
    for k, point in enumerate(points if len(step) else ()):
        along = ((point - line[:-1]) * step).sum(axis=1)
        share = np.clip(np.divide(along, size * size, out=np.zeros(len(size)), where=size > 0), 0, 1)
        off = np.hypot(*(line[:-1] + share[:, None] * step - point).T)
        nearest = int(np.argmax(off <= off.min() + _EVEN))
        at[k] = before[nearest] + share[nearest] * size[nearest]
    return before, at


def _lines_with_stops(geoms: pa.Array, stops: pa.Array):
    """For each row its line (None unless a finite LineString), the points of its stops and where they start."""
    kind, x, y, _, first, count = decode_simple(geoms)
    flat = stops.flatten()
    points = np.stack([np.asarray(flat.field(c), float) for c in ("x", "y")], axis=1)
    ends = np.cumsum(np.asarray(stops.value_lengths().fill_null(0), np.int64))
    for i, end in enumerate(ends):
        own = slice(first[i], first[i] + count[i])
        line = np.stack((x[own], y[own]), axis=1)
        begin = int(ends[i - 1]) if i else 0
        yield line if kind[i] == 2 and len(line) and np.isfinite(line).all() else None, points[begin:end], begin


@arrow_udf(T.ArrayType(T.DoubleType()))
def _place_udf(geoms: pa.Array, stops: pa.Array) -> pa.Array:
    rows = [None if line is None else _places(line, points)[1] for line, points, _ in _lines_with_stops(geoms, stops)]
    return pa.array(rows, pa.list_(pa.float64()))


def _cut(line: np.ndarray, names: list[str], points: np.ndarray) -> list[dict]:
    """The edges of one line of at least two points, in order."""
    before, at = _places(line, points)
    whole = float(before[-1])
    cuts = sorted(zip(at.tolist(), names, strict=True))
    if (line[0] == line[-1]).all():
        cuts += [(whole, name) for place, name in cuts if place < SAME_PLACE]
        cuts.sort()
    placed: list[tuple[float, str | None]] = []
    last = 0.0
    for place, name in cuts:  # places that are one get the first one's length, so that names order them
        at_end = whole - place < SAME_PLACE and whole >= SAME_PLACE
        last = whole if at_end else last if place - last < SAME_PLACE else place
        placed.append((last, name))
    placed.sort()
    if not placed or placed[0][0] > 0:
        placed.insert(0, (0.0, None))
    if whole - placed[-1][0] >= SAME_PLACE or len(placed) == 1:
        placed.append((whole, None))

    def spot(place: float) -> list[float]:
        return [float(np.interp(place, before, line[:, axis])) for axis in (0, 1)]

    edges = []
    for (start, left), (end, right) in zip(placed, placed[1:]):
        inner = line[(before > start) & (before < end)].ravel().tolist()
        flat = [*spot(start), *inner, *spot(end)]
        edges.append({"from_connector": left, "to_connector": right, "length": end - start,
                      "geometry": struct.pack(f"<BII{len(flat)}d", 1, 2, len(flat) // 2, *flat)})
    return edges


_EDGE = pa.struct([("from_connector", pa.string()), ("to_connector", pa.string()), ("length", pa.float64()), ("geometry", pa.binary())])


@arrow_udf(T.ArrayType(from_arrow_type(_EDGE)))
def _edges_udf(geoms: pa.Array, stops: pa.Array) -> pa.Array:
    names = stops.flatten().field("connector_id").to_pylist()
    rows = [_cut(line, names[begin : begin + len(points)], points) if line is not None and len(line) > 1 else []
            for line, points, begin in _lines_with_stops(geoms, stops)]
    return pa.array(rows, pa.list_(_EDGE))


def junction_points(connectors: DataFrame) -> DataFrame:
    """``connector_id``, ``x`` and ``y`` of every connector whose current row is a finite Point."""
    return located_points(latest_versions(connectors.select(*VERSION, "geometry"))).withColumnRenamed("id", "connector_id")


def _roads_with_stops(segments: DataFrame, points: DataFrame) -> DataFrame:
    """Current roads with ``stops``: the located connectors that they name, with their place in the list."""
    named = latest_versions(segments.select(*VERSION, "subtype", "connectors")).where("subtype = 'road'")
    named = named.select("id", F.posexplode("connectors").alias("position", "connector_id")).join(points, "connector_id")
    stops = named.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("position", "connector_id", "x", "y"))).alias("stops"))
    roads = latest_versions(segments.select(*VERSION, "subtype", "road", "geometry")).where("subtype = 'road'")
    none = F.array().cast(stops.schema["stops"].dataType)
    return roads.join(stops, "id", "left").select("id", "road", "geometry", F.coalesce("stops", none).alias("stops"))


def road_links(segments: DataFrame, points: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``length`` for each two connectors that follow each other in a road's list.

    ``points`` holds the located connectors. A connector without a point, or a road
    without a readable line, gives no link. Of several links between two connectors,
    the shortest one stays.
    """
    placed = _roads_with_stops(segments, points).withColumn("at", _place_udf("geometry", "stops")).where("at IS NOT NULL")
    stops = F.zip_with("stops", "at", lambda stop, at: F.struct(stop["position"].alias("position"), stop["connector_id"].alias("id"), at.alias("at")))
    rest = F.size("stops") - 1
    pairs = F.zip_with(F.slice("stops", 1, rest), F.slice("stops", 2, rest), lambda a, b: F.struct(
        F.least(a["id"], b["id"]).alias("a"), F.greatest(a["id"], b["id"]).alias("b"),
        F.abs(b["at"] - a["at"]).alias("length"), (b["position"] - a["position"]).alias("step")))
    links = placed.select(stops.alias("stops")).where("size(stops) > 1").select(F.inline(pairs)).where("step = 1")
    return links.groupBy("a", "b").agg(F.min("length").alias("length"))


def road_edges(segments: DataFrame, points: DataFrame) -> DataFrame:
    """Every current road cut at its connectors, one row per edge.

    Line before the first or after the last connector is an edge with NULL at its open
    end. A ring that is cut where it starts is cut where it ends too. Roads without a
    readable line of two or more points have no edge.
    """
    roads = _roads_with_stops(segments, points)
    once = F.array_distinct(F.transform("stops", lambda stop: F.struct(stop["connector_id"].alias("connector_id"), stop["x"].alias("x"), stop["y"].alias("y"))))
    edges = roads.select("id", "road", _edges_udf("geometry", once).alias("edges")).select("id", "road", F.posexplode("edges").alias("edge", "e"))
    return edges.select(F.col("id").alias("segment_id"), "edge", "e.from_connector", "e.to_connector", "e.length", "road", "e.geometry")


def _search(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Shortest paths inside one block, from the junctions that have a new distance."""
    ids = pd.Index(nodes["id"])
    links = links.assign(a=ids.get_indexer(links["a"]), b=ids.get_indexer(links["b"])).sort_values("a")
    first = np.searchsorted(links["a"], np.arange(len(ids) + 1)).tolist()
    ends, lengths = links["b"].tolist(), links["length"].tolist()
    distance = nodes["distance"].fillna(math.inf).tolist()
    new = nodes["new"].tolist()
    queue = [(distance[i], i) for i in np.flatnonzero(new).tolist()]
    heapq.heapify(queue)
    while queue:
        so_far, i = heapq.heappop(queue)
        if so_far > distance[i]:
            continue
        for k in range(first[i], first[i + 1]):
            if so_far + lengths[k] < distance[ends[k]]:
                distance[ends[k]], new[ends[k]] = so_far + lengths[k], True
                heapq.heappush(queue, (distance[ends[k]], ends[k]))
    return nodes.assign(distance=[None if math.isinf(d) else d for d in distance], new=new)


def network_distances(junctions: DataFrame, links: DataFrame, starts: DataFrame) -> DataFrame:
    """``id`` and least ``distance`` of every junction to a start, NULL where none can be reached.

    ``junctions`` has ``id``, ``x`` and ``y``, ``links`` has ``a``, ``b`` and ``length``
    and holds both ways, ``starts`` has ``id``. Neighbouring junctions form blocks of
    bounded size. Each round searches the blocks that got shorter ways from outside and
    hands improvements over the links between blocks, so the number of rounds follows
    from the blocks on a path and not from its links.
    """
    blocks = -(-junctions.count() // BLOCK_JUNCTIONS) or 1
    near = junctions.repartitionByRange(blocks, zorder_key(F.col("x"), F.col("y")), "id")
    near = near.select("id", F.spark_partition_id().alias("block"))
    begun = starts.select("id", F.lit(0.0).alias("distance")).distinct()
    state = write_and_reread(near.join(begun, "id", "left").withColumn("new", F.col("distance").isNotNull()), "junctions")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "length"))
    ends = [state.select(F.col("id").alias(c), F.col("block").alias(f"{c}_block")) for c in ("a", "b")]
    both = write_and_reread(both.join(ends[0], "a").join(ends[1], "b"), "links")
    inside = both.where("a_block = b_block").select("a", "b", "length", F.col("a_block").alias("block"))
    between = both.where("a_block <> b_block").select(F.col("a").alias("id"), F.col("b").alias("to"), "length")
    while True:
        busy = state.where("new").select("block").distinct()
        searched = state.join(busy, "block", "left_semi").groupBy("block").cogroup(inside.join(busy, "block", "left_semi").groupBy("block"))
        idle = state.join(busy, "block", "left_anti")
        state = write_and_reread(searched.applyInPandas(_search, state.schema).unionByName(idle.withColumn("new", F.lit(False))), "junctions")
        offers = state.where("new").join(between, "id").groupBy(F.col("to").alias("id")).agg(F.min(F.col("distance") + F.col("length")).alias("offer"))
        better = F.col("distance").isNull() | (F.col("offer") < F.col("distance"))
        offers = write_and_reread(offers.join(state, "id").where(better).select("id", "offer"), "offers")
        if offers.isEmpty():
            return state.select("id", "distance")
        state = state.join(offers, "id", "left").select("id", "block", F.coalesce("offer", "distance").alias("distance"), F.col("offer").isNotNull().alias("new"))
