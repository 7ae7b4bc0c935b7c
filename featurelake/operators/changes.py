"""What differs between two states of a feature table, column by column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators.dedup import latest_versions


def comparable(value: Column, kind: T.DataType) -> Column:
    """A value in a form that ``<=>`` compares: maps as entries by key, in which the last of a repeated key wins."""
    if isinstance(kind, T.MapType):
        entries = F.map_entries(value)
        last = F.filter(entries, lambda entry, at: ~F.exists(F.slice(entries, at + 2, F.size(entries)), lambda later: later["key"] == entry["key"]))
        # keys differ, so no two values are ever put in order
        return F.array_sort(F.transform(last, lambda e: F.struct(e["key"].alias("key"), comparable(e["value"], kind.valueType).alias("value"))))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: comparable(item, kind.elementType)) if _has_map(kind) else value
    if isinstance(kind, T.StructType) and _has_map(kind):
        return F.when(value.isNotNull(), F.struct(*[comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return value


def _has_map(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return any(_has_map(f.dataType) for f in kind.fields)
    return isinstance(kind, T.MapType) or (isinstance(kind, T.ArrayType) and _has_map(kind.elementType))


def feature_changes(old: DataFrame, new: DataFrame, ignored: Iterable[str] = ("member", "member_row")) -> DataFrame:
    """One row per id that was added, removed or changed between two states of a table.

    The current row of each id counts. NULL equals NULL and NaN equals NaN, also inside
    nested values; text, lists and bytes compare exactly, maps by their entries in any
    order. A column that only one state has counts as NULL in the other.
    ``changed_columns`` names what differs, sorted, and is NULL unless ``change`` is
    ``changed``.
    """
    kinds = {f.name: f.dataType for f in [*old.schema, *new.schema] if f.name not in ("id", *ignored)}

    def state(df: DataFrame, name: str) -> DataFrame:
        values = [(comparable(F.col(f"`{c}`"), kind) if c in df.columns else F.lit(None)).alias(c) for c, kind in kinds.items()]
        return latest_versions(df).select("id", F.struct(*values).alias(name))

    both = state(old, "old").join(state(new, "new"), "id", "full")
    differ = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(kinds)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    found = both.select("id", change.alias("change"), F.col("old.version").alias("old_version"), F.col("new.version").alias("new_version"), differ.alias("changed_columns"))
    return found.where("change IS NOT NULL").withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
