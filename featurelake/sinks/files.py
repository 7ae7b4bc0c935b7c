"""File and table sinks: Parquet, CSV, named tables, spatially clustered and
partitioned layouts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.functions import geometry as G
from featurelake.functions import nested as N

ROW_GROUP_ROWS = 68_000


def write_parquet(df: DataFrame, path: str, row_group_rows: int = ROW_GROUP_ROWS,
                  compression: str = "zstd", mode: str = "overwrite", partition_by: Iterable[str] = ()) -> None:
    """ZSTD Parquet in row groups of at most ``row_group_rows`` rows and Parquet's usual size."""
    writer = (
        df.write.mode(mode)
        .option("compression", compression)
        .option("parquet.block.row.count.limit", str(row_group_rows))
    )
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Store a result as a named table (Parquet at ``path`` when given) and return the stored table.

    An earlier table of that name goes only when the new one is complete, so a failed
    write leaves it as it was, unless ``path`` is the folder that it lies in.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    if mode != "overwrite":
        writer.saveAsTable(name)
        return spark.table(name)
    new = f"{name}_{uuid.uuid4().hex[:12]}"
    writer.saveAsTable(new)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"ALTER TABLE `{new}` RENAME TO `{name}`")
    return spark.table(name)


def text_columns(df: DataFrame, geometry: str | None = "geometry", wkt_name: str = "wkt") -> DataFrame:
    """Make a table CSV-safe: nested values as JSON text, binary geometry as WKT."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name == geometry:
            exprs.append(G.to_wkt(c).alias(wkt_name))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.MapType):
            exprs.append(N.encode_first_record(c).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            exprs.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            exprs.append(F.hex(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row. Nested or binary columns must be made text first."""
    bad = [f.name for f in df.schema.fields
           if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    if bad:
        raise ValueError(f"CSV needs text columns; convert {bad} first (see text_columns)")
    (df.write.mode(mode).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export back with every column as text; empty text stays apart from NULL."""
    empty = uuid.uuid4().hex  # read in place of quoted empty text, which would become NULL
    rows = (spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false")
            .option("multiLine", "true").option("emptyValue", empty).csv(path))
    return rows.replace(empty, "")


def zorder_key(x, y, bits: int = 16):
    """Morton key interleaving the bits of longitude and latitude cells."""
    scale = (1 << bits) - 1
    xi = F.least(F.greatest(F.floor((x + 180.0) / 360.0 * scale), F.lit(0)), F.lit(scale)).cast("long")
    yi = F.least(F.greatest(F.floor((y + 90.0) / 180.0 * scale), F.lit(0)), F.lit(scale)).cast("long")
    key = F.lit(0).cast("long")
    for b in range(bits):
        key = key.bitwiseOR(F.shiftleft(F.shiftright(xi, b).bitwiseAND(1), 2 * b))
        key = key.bitwiseOR(F.shiftleft(F.shiftright(yi, b).bitwiseAND(1), 2 * b + 1))
    return key


def write_spatially_clustered(df: DataFrame, path: str, partitions: int | None = None,
                              row_group_rows: int = 20_000, bbox: str = "bbox") -> None:
    """Lay rows out by the Z-order of their bbox centre so window queries skip row groups.

    Range partitioning on the key keeps nearby features in the same file and
    sorting inside each file keeps them in the same row groups, whose min/max
    statistics on the bbox fields then prune reads. Rows without a bbox sort last.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = F.col(bbox)
    cx = (b["minx"] + b["maxx"]) / 2.0
    cy = (b["miny"] + b["maxy"]) / 2.0
    key = F.when(b.isNull() | F.isnan(cx) | F.isnan(cy), F.lit(None).cast("long")).otherwise(zorder_key(cx, cy))
    # A random tiebreaker splits a hot cell across partitions.
    clustered = (
        df.withColumn("_zkey", key).withColumn("_tie", F.rand(7))
        .repartitionByRange(n, F.col("_zkey").asc_nulls_last(), "_tie")
        .sortWithinPartitions(F.col("_zkey").asc_nulls_last())
        .drop("_zkey", "_tie")
    )
    write_parquet(clustered, path, row_group_rows=row_group_rows)
