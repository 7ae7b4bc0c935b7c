"""The road network as a graph: connector degrees, dangling references and
connected components of segments that share connectors."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.operators.dedup import latest_versions
from featurelake.session import cut_lineage


def segment_connector_pairs(segments: DataFrame) -> DataFrame:
    """Distinct (segment_id, connector_id) pairs named in connector lists (NULL elements ignored)."""
    return (segments.select(F.col("id").alias("segment_id"), F.explode("connectors").alias("connector_id"))
            .where(F.col("connector_id").isNotNull()).distinct())


def connector_degree(segments: DataFrame, connectors: DataFrame) -> DataFrame:
    """Distinct segments meeting at each referenced connector, and whether the connector exists."""
    degree = segment_connector_pairs(segments).groupBy("connector_id").agg(F.count(F.lit(1)).alias("degree"))
    known = connectors.select(F.col("id").alias("connector_id")).distinct().withColumn("known", F.lit(True))
    return (degree.join(known, "connector_id", "left")
            .select("connector_id", "degree", F.coalesce("known", F.lit(False)).alias("known")))


def dangling_connector_refs(segments: DataFrame, connectors: DataFrame) -> DataFrame:
    """Segment references to connector ids that no connector row has."""
    ids = connectors.select(F.col("id").alias("connector_id"))
    return segment_connector_pairs(segments).join(ids, "connector_id", "left_anti").select("segment_id",
                                                                                         "connector_id")


def connector_line_offsets(segments: DataFrame, connectors: DataFrame) -> DataFrame:
    """Distance from each connector a segment names to that segment's line.

    One row per non-NULL element of every segments row's connector list
    (repeated rows give repeated rows): segment_id, member, member_row,
    position (zero-based in the list), connector_id and distance, the planar
    distance in degrees from the connector's point to the nearest point of the
    segment's LineString. The connector's point comes from its current row
    (highest version, then latest member and row). References to connectors
    that have no row are left out (see :func:`dangling_connector_refs`);
    distance is NULL when either geometry is not a readable LineString or Point.

    The connector side is reduced to one narrow row per id before the single
    shuffle join on connector id; a connector that many segments share is a
    hot key on one side only, which adaptive execution splits.
    """
    refs = segments.select(F.col("id").alias("segment_id"), "member", "member_row", "geometry",
                           F.posexplode("connectors").alias("position", "connector_id")).where(
        F.col("connector_id").isNotNull())
    current = latest_versions(connectors.select("id", "version", "member", "member_row", "geometry"))
    points = current.select(F.col("id").alias("connector_id"), G.point_xy("geometry").alias("_p")).select(
        "connector_id", F.col("_p.x").alias("_x"), F.col("_p.y").alias("_y"))
    joined = refs.join(points, "connector_id")
    return joined.select("segment_id", "member", "member_row", F.col("position").cast("int"), "connector_id",
                         G.point_line_distance("geometry", "_x", "_y").alias("distance"))


def _normalize(edges: DataFrame) -> DataFrame:
    return (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a centre to a leaf and each leaf has one centre.

    Then every component is a star around its least node (edges are stored
    with ``a < b``). One aggregation over the edges, no full comparison.
    """
    roles = e.select(F.col("a").alias("node"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("b").alias("node"), F.lit(1).alias("leaf")))
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("leaf_edges"), F.min("leaf").alias("min_role"))
    bad = per_node.where((F.col("leaf_edges") > 1) | ((F.col("leaf_edges") >= 1) & (F.col("min_role") == 0)))
    return bad.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the least node of its component.

    ``edges`` has columns ``a`` and ``b`` of one type. Alternating large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", SoCC 2014) shrink every component to a star around its least
    node in O(log^2 n) rounds. Each round is a few aggregations and joins;
    the edge set is checkpointed every round so lineage stays short, and one
    aggregation checks whether every component is already a star. Returns
    ``node, component`` for nodes that appear in an edge.
    """
    e = cut_lineage(_normalize(edges))
    for i in itertools.count():
        # A round leaves a star forest unchanged, so the first check is skipped:
        # the input is rarely one, and the loop still ends only after a check.
        if i > 0 and _is_star_forest(e):
            break
        both = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
            e.select(F.col("b").alias("x"), F.col("a").alias("y")))
        # Large star: every larger neighbour of x links to the least node around x.
        mins = both.groupBy("x").agg(F.min("y").alias("_m")).select("x", F.least("x", "_m").alias("m"))
        large = _normalize(both.where(F.col("y") > F.col("x")).join(mins, "x").select(
            F.col("y").alias("a"), F.col("m").alias("b")))
        # Small star: x and its smaller neighbours link to the least of them.
        mins2 = large.groupBy(F.col("b").alias("x")).agg(F.min("a").alias("m"))
        small = large.select(F.col("b").alias("x"), F.col("a").alias("y")).join(mins2, "x").select(
            F.col("y").alias("a"), F.col("m").alias("b")).unionByName(
            mins2.select(F.col("x").alias("a"), F.col("m").alias("b")))
        e = cut_lineage(_normalize(small))
    return e.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()


def road_graph_components(segments: DataFrame) -> DataFrame:
    """Each segment id with the least segment id of its network and the network's size.

    Connectors are contracted first: every segment is linked to the least
    segment that shares each of its connectors (one aggregation and one join,
    never all pairs of a connector's segments). Components of that
    segment-only graph are the road networks.
    """
    seg_ids = segments.select(F.col("id").alias("segment_id")).distinct()
    pairs = segment_connector_pairs(segments)
    hub = pairs.groupBy("connector_id").agg(F.min("segment_id").alias("hub"))
    edges = pairs.join(hub, "connector_id").select(F.col("segment_id").alias("a"), F.col("hub").alias("b"))
    labels = connected_components(edges).select(F.col("node").alias("segment_id"), "component")
    labelled = seg_ids.join(labels, "segment_id", "left").select(
        "segment_id", F.coalesce("component", "segment_id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("segment_id", "component", "size")
