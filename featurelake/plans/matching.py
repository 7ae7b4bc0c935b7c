"""Jobs that match features: places to addresses, addresses to buildings, written addresses to a register;
and the places that a map shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.operators.dedup import latest_versions
from featurelake.operators.fuzzy import match_written_addresses
from featurelake.operators.nearest import located_points, nearest_within
from featurelake.operators.rangejoin import points_in_boxes
from featurelake.operators.tiles import write_tiles
from featurelake.session import read_table, scratch_path


def _current(spark: SparkSession, root: str, *tables: str, more: tuple[str, ...] = ()) -> DataFrame:
    """The current geometry, and ``more`` columns, of every id over one or more tables."""
    rows = [read_table(spark, root, table).select("id", "version", "member", "member_row", "geometry", *more) for table in tables]
    every = rows[0]
    for other in rows[1:]:
        every = every.unionByName(other)
    return latest_versions(every).select("id", "geometry", *more)


def place_address_match(spark: SparkSession, root: str, reach: float = 0.001) -> DataFrame:
    """The located address nearest to each place, at most ``reach`` degrees away.

    Every place has one row, with NULL where it isn't located or no address is in
    reach. Only current rows count, and flats at one point go by their least id.
    """
    places = _current(spark, root, "places")
    near = nearest_within(located_points(places), located_points(_current(spark, root, "addresses", "city_addresses")), reach)
    return places.select(F.col("id").alias("place_id")).join(
        near.select(F.col("place").alias("place_id"), F.col("point").alias("address_id"), "distance"), "place_id", "left")


def addresses_in_buildings(spark: SparkSession, root: str) -> DataFrame:
    """The buildings in whose outline each located address stands; NULL for an address in none.

    A grid finds the buildings whose envelope holds the point, then the outline
    decides. Courtyards are outside and walls are inside. Addresses that share a point
    are tested once.
    """
    addresses = located_points(_current(spark, root, "addresses", "city_addresses"))
    shapes = _current(spark, root, "buildings").withColumnRenamed("id", "building_id")
    boxes = shapes.select("*", G.envelope("geometry").alias("box")).select("building_id", "geometry", "box.*")
    spots = addresses.select("x", "y").distinct()
    inside = points_in_boxes(spots, boxes).where(G.covers_point("geometry", "x", "y")).select("x", "y", "building_id")
    return addresses.join(inside, ["x", "y"], "left").select(F.col("id").alias("address_id"), "building_id")


def address_register(spark: SparkSession, root: str) -> DataFrame:
    """Current addresses as text; ``x`` and ``y`` are NULL where an address isn't located."""
    rows = _current(spark, root, "addresses", "city_addresses", more=("number", "street", "postcode", "country"))
    rows = rows.withColumn("at", G.point_xy("geometry")).drop("geometry")
    located = (F.abs("at.x") < float("inf")) & (F.abs("at.y") < float("inf"))
    return rows.select("*", *[F.when(located, F.col(f"at.{c}")).alias(c) for c in ("x", "y")]).drop("at")


def geocode_addresses(spark: SparkSession, root: str, entries: DataFrame, max_edits: int = 2) -> DataFrame:
    """Coordinates for a list of written addresses, spelling mistakes in the street allowed.

    ``entries`` has ``entry_id``, ``line`` (number and street), ``postcode`` and
    ``country``. Only located addresses count.
    """
    return match_written_addresses(entries, address_register(spark, root).where("x IS NOT NULL"), max_edits)


def place_map_tiles(spark: SparkSession, root: str, out: str | None = None, zooms: range = range(15), per_tile: int = 10) -> DataFrame:
    """The places that a web map shows in each tile at each zoom, those of the highest confidence first.

    Written to ``out`` (a new folder in the shared scratch storage by default) so that
    one tile is read without the others.
    """
    rows = _current(spark, root, "places", more=("names", "confidence"))
    name = F.try_element_at(F.get(F.try_element_at("names", F.lit("common")), 0), F.lit("value"))
    points = located_points(rows).join(rows.select("id", F.col("confidence").alias("score"), name.alias("name")), "id")
    tiles = write_tiles(points, out or scratch_path(spark, "map_tiles"), zooms, per_tile)
    return tiles.select("zoom", F.col("id").alias("place_id"), "x", "y", "rank", "name")
