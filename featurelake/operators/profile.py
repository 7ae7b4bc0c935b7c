"""Counts, audits and summaries of feature tables.

Every aggregate here is a hash aggregation with map-side partial results, so
a hot key (one country, one category, one grid cell) is combined inside each
task before the shuffle and never lands whole on a single reducer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.operators.tabular import nan_to_null


def duplicate_row_audit(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct (member, member_row) rows, distinct ids and restated ids of one table.

    Three aggregation levels, each partially aggregated before its shuffle:
    per statement (id, member, member_row), per id, then one global row.
    """
    per_statement = df.groupBy("id", "member", "member_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_statement.groupBy("id").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_stmts"))
    return per_id.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_stmts"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("_stmts") >= 2).cast("bigint").alias("restated_ids"),
    )


def approx_distinct_ids(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids (relative standard deviation ``rsd``)."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"))


def approx_quantiles(df: DataFrame, column: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks); NULL and NaN ignored.

    Rank error is at most ``1/accuracy`` of the value count.
    """
    values = df.where(F.col(column).isNotNull() & ~F.isnan(column))
    qs = [float(q) for q in qs]
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias(column)))
    ).select(F.col("q").cast("double"), F.col(column).cast("double"))


def layer_summary(df: DataFrame, table_name: str, bbox: str = "bbox") -> DataFrame:
    """Row count and extent of the stored bboxes (NaN fields ignored)."""
    b = F.col(bbox)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("n"),
        F.min(nan_to_null(b["minx"])).alias("minx"),
        F.max(nan_to_null(b["maxx"])).alias("maxx"),
        F.min(nan_to_null(b["miny"])).alias("miny"),
        F.max(nan_to_null(b["maxy"])).alias("maxy"),
    )


def union_all(frames: Mapping[str, DataFrame] | list[DataFrame]) -> DataFrame:
    frames = list(frames.values()) if isinstance(frames, Mapping) else list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def place_category_counts(places: DataFrame) -> DataFrame:
    """Places per main category with their mean confidence (NULL and NaN ignored)."""
    return places.groupBy(F.col("categories")["main"].alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(nan_to_null("confidence")).alias("mean_confidence")
    )


CONTACT_KINDS = {"websites": "website", "socials": "social", "emails": "email", "phones": "phone"}


def place_contacts_long(places: DataFrame) -> DataFrame:
    """One row per contact value with its kind and position in its list (one explode)."""
    def tagged(col: str, kind: str):
        values = F.coalesce(F.col(col), F.array().cast("array<string>"))
        return F.transform(values, lambda v, i: F.struct(F.lit(kind).alias("kind"), i.cast("int").alias("position"),
                                                         v.alias("value")))

    parts = [tagged(col, kind) for col, kind in CONTACT_KINDS.items()]
    return places.select("id", "member", "member_row", F.inline(F.concat(*parts)))


def place_names_long(places: DataFrame, column: str = "names") -> DataFrame:
    """One row per name variant: kind, kind position, variant position, value, language."""
    kinds = places.select("id", "member", "member_row",
                          F.posexplode(F.map_entries(F.col(column))).alias("kind_position", "_entry"))
    return kinds.select(
        "id", "member", "member_row", F.col("_entry")["key"].alias("kind"),
        F.col("kind_position").cast("int"), F.posexplode(F.col("_entry")["value"]).alias("variant_position", "_v"),
    ).select(
        "id", "member", "member_row", "kind", "kind_position", F.col("variant_position").cast("int"),
        F.col("_v")["value"].alias("value"), F.col("_v")["language"].alias("language"),
    )


def building_grid_density(buildings: DataFrame, cell: float = 0.01) -> DataFrame:
    """Buildings and summed height per grid cell of the bbox centre."""
    b = F.col("bbox")
    cx = (b["minx"] + b["maxx"]) / 2.0
    cy = (b["miny"] + b["maxy"]) / 2.0
    return (
        buildings.where(b.isNotNull())
        .groupBy(F.floor(cx / cell).cast("bigint").alias("cell_x"), F.floor(cy / cell).cast("bigint").alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("height").alias("total_height"))
    )


def segment_length_by_class(segments: DataFrame) -> DataFrame:
    """Count and summed planar length of readable LineStrings per subtype and road class."""
    with_len = segments.select("subtype", F.get_json_object("road", "$.class").alias("road_class"),
                               G.line_length("geometry").alias("_len"))
    return (with_len.where(F.col("_len").isNotNull())
            .groupBy("subtype", "road_class")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("_len").alias("total_length")))


def feature_view(df: DataFrame, name: str) -> DataFrame:
    """Name a scan for SQL without copying it; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
