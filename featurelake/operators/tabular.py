"""Row and column operators on feature tables: projection, filters, flattening,
schema conformance, stable row indexes and previews."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Positions of a source file that are numbered together.
BLOCK_ROWS = 65_536


def project_columns(df: DataFrame, columns: Iterable[str | Column] | None = None,
                    rename: Mapping[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Select, rename and drop columns in one projection."""
    out = df.select(*columns) if columns is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    drop = list(drop)
    return out.drop(*drop) if drop else out


def filter_attribute(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (NULL never matches); pushed to the scan."""
    return df.where(F.col(column) == F.lit(value))


def filter_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where every listed column is not NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def flatten_structs(df: DataFrame, mapping: Mapping[str, str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Expose struct leaves as top-level ``parent_child`` columns, recursively.

    Non-struct columns pass through. ``mapping`` renames a produced name; a
    produced name equal to an existing column raises ``ValueError``.
    ``keep`` lists struct columns left whole.
    """
    mapping = dict(mapping or {})
    keep = set(keep)
    exprs: list[Column] = []
    names: list[str] = []

    def walk(path: list[str], dtype: T.DataType, expr: Column):
        if isinstance(dtype, T.StructType) and not (len(path) == 1 and path[0] in keep):
            for field in dtype.fields:
                walk(path + [field.name], field.dataType, expr[field.name])
            return
        name = "_".join(path).replace(".", "_")
        name = mapping.get(name, name)
        names.append(name)
        exprs.append(expr.alias(name))

    for field in df.schema.fields:
        walk([field.name], field.dataType, F.col(f"`{field.name}`"))
    seen: set[str] = set()
    for name in names:
        if name in seen:
            raise ValueError(f"flattened column name {name!r} collides with another column")
        seen.add(name)
    return df.select(*exprs)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the documented columns in order and type: casts, NaN as NULL,
    typed NULLs for absent columns, extra columns dropped."""
    present = set(df.columns)
    exprs = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`").cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = nan_to_null(c)
        else:
            c = F.lit(None).cast(field.dataType)
        exprs.append(c.alias(field.name, metadata=field.metadata))
    return df.select(*exprs)


def feature_ids(df: DataFrame, name: str = "index", within: str | None = None) -> DataFrame:
    """Unique zero-based index by source file (``member``) then row position (``member_row``).

    Counts per file and block of positions give each block its first index; rows are
    then numbered inside their block. Blocks depend on the data alone, so every
    evaluation gives the same index, however the input is split. Copies of a row take
    consecutive indexes. ``within="member"`` restarts at zero in every file.
    """
    file, block = F.coalesce("member", F.lit("")), F.floor(F.coalesce("member_row", F.lit(-1)) / BLOCK_ROWS)
    keyed = df.withColumn("_file", file).withColumn("_block", block)
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("_file", "_block").agg(F.count("*").alias("_n"))
    starts = counts.select("_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    if within is None:
        # one row for each source file
        before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        files = counts.groupBy("_file").agg(F.sum("_n").alias("_n")).select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
        starts = starts.join(files, "_file").withColumn("_start", F.col("_start") + F.col("_first")).drop("_first")
    elif within != "member":
        raise ValueError("rows are numbered over all files or within each member")
    place = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("member_row"))
    numbered = keyed.withColumn("_place", place).join(starts, ["_file", "_block"])
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns if c != name], (F.col("_start") + F.col("_place") - 1).alias(name))


def stringify_columns(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Every non-skipped column as display text; NULL stays NULL."""
    skip = set(skip)
    return df.select(*[F.col(f"`{c}`") if c in skip else F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def preview(df: DataFrame, n: int = 50, order_by: Iterable[str] = ("id", "member", "member_row")) -> DataFrame:
    """The first ``n`` rows by a stable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
