"""Table-level encoding of nested columns into JSON text, chosen by data type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions import nested as N
from featurelake.plans.themes import SKIP_COLUMNS

_STR = T.StringType()


def _is_names(dt: T.DataType) -> bool:
    return (
        isinstance(dt, T.MapType)
        and isinstance(dt.valueType, T.ArrayType)
        and isinstance(dt.valueType.elementType, T.MapType)
    )


def _is_records(dt: T.DataType) -> bool:
    return isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.MapType)


def encode_column(name: str, dt: T.DataType) -> Column:
    """The encoder for one column, dispatched on its Spark type."""
    c = F.col(f"`{name}`")
    if _is_names(dt):
        return N.encode_names(c)
    if _is_records(dt):
        return N.encode_first_record(c)
    if isinstance(dt, T.StructType):
        fields = {f.name for f in dt.fields}
        if fields == {"main", "alternate"}:
            return N.encode_categories(c)
        if fields == {"names", "wikidata"}:
            return N.encode_brand(c)
        return N.encode_struct(c, [f.name for f in dt.fields])
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return N.encode_list(c)
    return c


def encode_nested(df: DataFrame, skip: Iterable[str] = SKIP_COLUMNS) -> DataFrame:
    """Every nested column becomes JSON text in one projection; skipped and
    scalar columns pass through. No Python runs."""
    skip = set(skip)
    return df.select(
        *[F.col(f"`{f.name}`") if f.name in skip else encode_column(f.name, f.dataType).alias(f.name)
          for f in df.schema.fields]
    )


def null_audit(df: DataFrame, columns: Iterable[str] = ("names", "addresses", "sources")) -> DataFrame:
    """NULL counts of the JSON-encoded audit columns present in the table.

    One aggregation pass (partial counts per task), then an unpivot.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint, total_rows bigint")
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count_if(encode_column(c, types[c]).isNull()).alias(c) for c in present]
    counted = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    return counted.unpivot("total_rows", present, "column_name", "null_rows").select(
        "column_name", F.col("null_rows").cast("bigint"), F.col("total_rows").cast("bigint")
    )


def name_kind_audit(df: DataFrame, table_name: str, column: str = "names") -> DataFrame:
    """Rows whose first name kind (in stored order) is not exactly 'common', per kind."""
    first = F.get(F.map_keys(F.col(column)), 0)
    return (
        df.select(first.alias("first_kind"))
        .where(F.col("first_kind").isNotNull() & (F.col("first_kind") != "common"))
        .groupBy("first_kind")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table_name).alias("table_name"), "first_kind", "n")
    )
