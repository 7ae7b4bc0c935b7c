"""One country's address extracts, in the variants the exports need.

Every variant is a scan with the country filter pushed to Parquet, optional
NOT NULL filters, a projection that pulls state and city out of the address
level list, and a sink. No shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.functions import nested as N
from featurelake.operators import tabular as TB
from featurelake.session import read_table, scratch_path
from featurelake.sinks import files as K
from featurelake.sources import shards

LOCATED_COLUMNS = ("id", "number", "unit", "street", "postcode", "state", "city", "postal_city", "geometry")
WITH_STREET_COLUMNS = ("id", "number", "unit", "street", "city", "state", "postal_city", "postcode", "country",
                       "geometry")
RAW_LEVEL_COLUMNS = ("id", "number", "unit", "street", "postal_city", "postcode", "address_levels", "geometry")


def country_addresses(addresses: DataFrame, country: str = "US", required=()) -> DataFrame:
    """Rows whose country equals ``country`` exactly (case and spaces matter)."""
    return TB.filter_required(TB.filter_attribute(addresses, "country", country), required)


def with_levels(df: DataFrame) -> DataFrame:
    """Adds ``state`` (level 0) and ``city`` (level 1) from the address level list."""
    return df.withColumns({"state": N.address_state("address_levels"), "city": N.address_city("address_levels")})


def extract_addresses(addresses: DataFrame, variant: str = "located", country: str = "US") -> DataFrame:
    """The ``located``, ``all``, ``with_street``, ``raw_levels`` or ``full`` extract."""
    if variant == "located":
        return with_levels(country_addresses(addresses, country, ["geometry"])).select(*LOCATED_COLUMNS)
    if variant == "all":
        return with_levels(country_addresses(addresses, country)).select(*LOCATED_COLUMNS)
    if variant == "with_street":
        return with_levels(country_addresses(addresses, country, ["geometry", "street"])).select(*WITH_STREET_COLUMNS)
    if variant == "raw_levels":
        return country_addresses(addresses, country).select(*RAW_LEVEL_COLUMNS)
    if variant == "full":
        return country_addresses(addresses, country)
    raise ValueError(f"unknown address extract variant {variant!r}")


def address_levels(addresses: DataFrame) -> DataFrame:
    """Per row: state, city and number of levels."""
    lv = F.col("address_levels")
    return addresses.select("member", "member_row", N.address_state(lv).alias("state"),
                            N.address_city(lv).alias("city"), N.address_depth(lv).alias("depth"))


def address_depth_counts(addresses: DataFrame, country: str = "US") -> DataFrame:
    """Located addresses of one country per number of address levels."""
    located = country_addresses(addresses, country, ["geometry"])
    return located.groupBy(N.address_depth("address_levels").alias("depth")).agg(F.count(F.lit(1)).alias("n"))


def address_counts_by_state(addresses: DataFrame, country: str = "US") -> DataFrame:
    """Located addresses of one country per (state, city)."""
    located = with_levels(country_addresses(addresses, country, ["geometry"]))
    return located.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"))


def top_postcodes(addresses: DataFrame, country: str = "US", k: int = 20) -> DataFrame:
    """The k postcodes with the most located addresses; ties by postcode.

    The per-postcode counts are partially aggregated before the shuffle; the
    ranking takes only the top k of the (much smaller) counted table.
    """
    counts = (country_addresses(addresses, country, ["geometry", "postcode"])
              .groupBy("postcode").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("postcode").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("postcode").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "postcode", "n")


def postcode_city_conflicts(addresses: DataFrame, country: str = "US") -> DataFrame:
    """Postcodes of one country whose addresses name more than one postal city.

    Cities compare trimmed and lower-cased; rows missing either value are
    skipped, repeats count. One row per such postcode: the number of distinct
    cities, the rows, and the most frequent city (ties to the smallest) with
    its rows. Counts per (postcode, city) and then per postcode are both
    partial aggregations, so a postcode holding most rows is reduced before
    each shuffle and no list of cities is ever built.
    """
    rows = country_addresses(addresses, country, ["postcode", "postal_city"])
    per_city = rows.groupBy("postcode", F.lower(F.trim("postal_city")).alias("city")).agg(
        F.count(F.lit(1)).alias("n"))
    per_code = per_city.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_cities"), F.sum("n").alias("n"),
        F.min_by(F.struct(F.col("city").alias("top_city"), F.col("n").alias("top_n")),
                 F.struct(-F.col("n"), F.col("city"))).alias("_top"))
    return per_code.where(F.col("n_cities") >= 2).select(
        "postcode", F.col("n_cities").cast("bigint"), F.col("n").cast("bigint"), "_top.top_city",
        F.col("_top.top_n").cast("bigint").alias("top_n"))


def duplicate_address_candidates(addresses: DataFrame) -> DataFrame:
    """Groups of distinct address ids sharing normalised number, street, postcode and country.

    Distinct (key, id) pairs are formed first (partial aggregation removes
    repeats before the shuffle); only groups with two or more ids are kept.
    """
    norm = {f"{c}_n": F.lower(F.trim(F.col(c))) for c in ("number", "street", "postcode", "country")}
    keys = list(norm)
    pairs = addresses.select(*[v.alias(k) for k, v in norm.items()], "id").dropna(subset=keys).distinct()
    return (
        pairs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
        .select(*keys, "ids", "n_ids")
    )


def geometry_as_wkt(df: DataFrame, column: str = "geometry", name: str = "wkt") -> DataFrame:
    """Replace WKB by WKT in one pass: points and lines are written in the JVM,
    only other shapes reach the Arrow-batched reader."""
    cols = [c for c in df.columns if c != column]
    return df.select(*cols, G.to_wkt(column).alias(name))


def export_addresses_csv_frame(addresses: DataFrame, country: str = "US") -> DataFrame:
    """Located extract with geometry as WKT text."""
    return geometry_as_wkt(extract_addresses(addresses, "located", country))


# ---------------------------------------------------------------- jobs over a folder of tables


def extract_addresses_located(spark: SparkSession, root: str, country: str = "US", out: str | None = None) -> DataFrame:
    """Located addresses of one country, stored as the named table ``us_addresses``."""
    df = extract_addresses(read_table(spark, root, "addresses"), "located", country)
    return K.materialize_table(df, "us_addresses", path=out or scratch_path(spark, "us_addresses"))


def extract_addresses_all(spark: SparkSession, root: str, country: str = "US", out: str | None = None) -> DataFrame:
    """All addresses of one country, exported as numbered SQLite shards (table ``us_addresses``)."""
    df = extract_addresses(read_table(spark, root, "addresses"), "all", country)
    path = out or scratch_path(spark, "us_addresses_sqlite")
    shards.write_sqlite_shards(df, path, table="us_addresses", prefix="us_addresses")
    return shards.read_sqlite_shards(spark, path, table="us_addresses", schema=df.schema)


def extract_addresses_with_street(spark: SparkSession, root: str, country: str = "US",
                                  out: str | None = None) -> DataFrame:
    """Located addresses with a street: ZSTD Parquet plus SQLite shards keeping a feature id."""
    df = extract_addresses(read_table(spark, root, "addresses"), "with_street", country)
    path = out or scratch_path(spark, "us_addresses_street")
    K.write_parquet(df, path + "/parquet")
    shards.write_sqlite_shards(df, path + "/sqlite", table="us_addresses", prefix="us_addresses", fid="fid")
    return spark.read.parquet(path + "/parquet")


def extract_addresses_raw_levels(spark: SparkSession, root: str, country: str = "US",
                                 out: str | None = None) -> DataFrame:
    """Addresses of one country with the raw level list, exported to SQLite shards."""
    df = extract_addresses(read_table(spark, root, "addresses"), "raw_levels", country)
    path = out or scratch_path(spark, "us_addresses_levels")
    shards.write_sqlite_shards(df, path, table="us_addresses", prefix="us_addresses")
    return shards.read_sqlite_shards(spark, path, table="us_addresses", schema=df.schema)


def extract_addresses_full(spark: SparkSession, root: str, country: str = "US", out: str | None = None) -> DataFrame:
    """Every column of one country's addresses, exported as GeoPackage files."""
    df = extract_addresses(read_table(spark, root, "addresses"), "full", country)
    path = out or scratch_path(spark, "us_addresses_gpkg")
    shards.write_gpkg_shards(df, path, table="us_addresses", geometry_type="Point", prefix="us_addresses")
    return df


def export_addresses_csv(spark: SparkSession, root: str, country: str = "US", out: str | None = None) -> DataFrame:
    """Located addresses as CSV with a header and WKT geometry; returns the read-back CSV."""
    df = export_addresses_csv_frame(read_table(spark, root, "addresses"), country)
    path = out or scratch_path(spark, "us_addresses_csv")
    K.write_csv(df, path)
    return K.read_csv_text(spark, path)


def address_depth_counts_job(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    return address_depth_counts(read_table(spark, root, "addresses"), country)


# ---------------------------------------------------------------- equivalent SQL
# Plain SQL over tables registered under their own names, stating what the
# jobs above return; the test suite runs it in an independent engine.

LOCATED_ADDRESSES_SQL = """
SELECT id, number, unit, street, postcode, address_levels[1].value AS state,
       address_levels[2].value AS city, postal_city, geometry
FROM addresses WHERE country = 'US' AND geometry IS NOT NULL
"""

ALL_ADDRESSES_SQL = """
SELECT id, number, unit, street, postcode, address_levels[1].value AS state,
       address_levels[2].value AS city, postal_city, geometry
FROM addresses WHERE country = 'US'
"""

ADDRESSES_WITH_STREET_SQL = """
SELECT id, number, unit, street, address_levels[2].value AS city, address_levels[1].value AS state,
       postal_city, postcode, country, geometry
FROM addresses WHERE country = 'US' AND geometry IS NOT NULL AND street IS NOT NULL
"""

ADDRESSES_RAW_LEVELS_SQL = """
SELECT id, number, unit, street, postal_city, postcode, address_levels, geometry
FROM addresses WHERE country = 'US'
"""

ADDRESSES_FULL_SQL = "SELECT * FROM addresses WHERE country = 'US'"

ADDRESS_LEVELS_SQL = """
SELECT member, member_row, address_levels[1].value AS state, address_levels[2].value AS city,
       CAST(len(address_levels) AS INTEGER) AS depth
FROM addresses
"""

ADDRESS_DEPTH_COUNTS_SQL = """
SELECT CAST(len(address_levels) AS INTEGER) AS depth, count(*) AS n
FROM addresses WHERE country = 'US' AND geometry IS NOT NULL GROUP BY 1
"""

ADDRESS_COUNTS_BY_STATE_SQL = """
SELECT address_levels[1].value AS state, address_levels[2].value AS city, count(*) AS n
FROM addresses WHERE country = 'US' AND geometry IS NOT NULL GROUP BY 1, 2
"""

TOP_POSTCODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, postcode) AS INTEGER) AS rank, postcode, n
FROM (SELECT postcode, count(*) AS n FROM addresses
      WHERE country = 'US' AND geometry IS NOT NULL AND postcode IS NOT NULL GROUP BY 1)
ORDER BY n DESC, postcode LIMIT 20
"""

POSTCODE_CITY_CONFLICTS_SQL = """
WITH per_city AS (
  SELECT postcode, lower(trim(postal_city)) AS city, count(*) AS n FROM addresses
  WHERE country = 'US' AND postcode IS NOT NULL AND postal_city IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY n DESC, city) AS rk,
                  count(*) OVER (PARTITION BY postcode) AS n_cities,
                  sum(n) OVER (PARTITION BY postcode) AS total FROM per_city)
SELECT postcode, CAST(n_cities AS BIGINT) AS n_cities, CAST(total AS BIGINT) AS n, city AS top_city,
       CAST(n AS BIGINT) AS top_n
FROM ranked WHERE rk = 1 AND n_cities >= 2
"""

DUPLICATE_ADDRESS_CANDIDATES_SQL = """
SELECT number_n, street_n, postcode_n, country_n, list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT id) AS n_ids
FROM (SELECT lower(trim(number)) AS number_n, lower(trim(street)) AS street_n,
             lower(trim(postcode)) AS postcode_n, lower(trim(country)) AS country_n, id
      FROM addresses
      WHERE number IS NOT NULL AND street IS NOT NULL AND postcode IS NOT NULL AND country IS NOT NULL)
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT id) >= 2
"""
