"""Jobs over the road network: edges for routing and distances to places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.operators import roads as R
from featurelake.operators.dedup import latest_versions
from featurelake.operators.nearest import located_points, nearest_within
from featurelake.session import read_table, scratch_path, write_and_reread
from featurelake.sinks.files import materialize_table


def road_distance_to_places(spark: SparkSession, root: str, category: str = "restaurant", reach: float = 0.05) -> DataFrame:
    """Distance in degrees along the roads from every linked connector to the nearest place of a category.

    A place belongs to its nearest linked connector, if that is at most ``reach``
    degrees away; that stretch isn't counted. NULL where no place can be reached.
    """
    points = write_and_reread(R.junction_points(read_table(spark, root, "connectors")), "points")
    links = write_and_reread(R.road_links(read_table(spark, root, "segments"), points), "links")
    linked = links.select(F.explode(F.array("a", "b")).alias("connector_id")).distinct()
    junctions = write_and_reread(points.join(linked, "connector_id").withColumnRenamed("connector_id", "id"), "junctions")
    places = latest_versions(read_table(spark, root, "places").select(*R.VERSION, F.col("categories.main").alias("category"), "geometry"))
    starts = nearest_within(located_points(places.where(F.col("category") == category)), junctions, reach)
    found = R.network_distances(junctions, links, starts.select(F.col("point").alias("id")))
    return found.withColumnRenamed("id", "connector_id")


def road_network_edges(spark: SparkSession, root: str) -> DataFrame:
    """Road segments cut at their connectors into edges, as a routing engine loads them.

    Stores the edges as table ``road_edges`` and the junctions they name, with their
    points, as table ``road_junctions``.
    """
    points = write_and_reread(R.junction_points(read_table(spark, root, "connectors")), "points")
    edges = materialize_table(R.road_edges(read_table(spark, root, "segments"), points), "road_edges", scratch_path(spark, "road_edges"))
    named = edges.select(F.explode(F.array("from_connector", "to_connector")).alias("connector_id")).distinct()
    materialize_table(points.join(named, "connector_id"), "road_junctions", scratch_path(spark, "road_junctions"))
    return edges
