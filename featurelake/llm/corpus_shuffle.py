"""Random order and shards for a corpus of any size: a two-pass external shuffle.

The first pass scatters rows uniformly over buckets that fit in a task's memory.
The second shuffles each bucket by itself (Fisher-Yates) and writes it. Buckets
laid end to end are a uniform random order of all rows, which is cut into shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.session import read_table, scratch_path

BUCKET_BYTES = 1 << 20


def _row_bytes(df: DataFrame):
    """Approximate size of a row: its text and binary values plus 16 bytes a column."""
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.simpleString() in ("string", "binary")]
    return sum(sizes, F.lit(16 * len(df.columns))).cast("long")


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 17, bucket_bytes: int = BUCKET_BYTES,
                        path: str | None = None) -> DataFrame:
    """Put all rows in random order and write them as shards whose row counts differ by at most one.

    The shards are Parquet files under ``<path>/shard=<n>/``, each in slot order;
    large shards take several tasks. Without a ``path`` they go to the shared
    scratch folder. Returns what was written: ``row`` (a struct of all columns),
    ``shard`` and ``slot`` (the place in the shard, gapless from 0).

    The bucket of a row follows from a seeded hash of its values, so rows of a hot
    key spread unless they are equal in every column. Nothing is dropped: NULLs and
    repeated rows are rows like others, and an empty table gives no rows. With fewer
    rows than shards some shards stay empty. ``rows`` is read more than once and must
    give the same rows each time. A task writes whole buckets in one order, so a
    retried task cannot mix two.
    """
    total = rows.select(F.sum(_row_bytes(rows))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    bucket = F.pmod(F.xxhash64(F.lit(seed), row), F.lit(buckets)).alias("bucket")
    ends = rows.select(bucket).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                         F.sum("n").over(Window.partitionBy()).alias("total"))
    scattered = rows.select(row.alias("row"), bucket).repartitionByRange("bucket")
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.array_sort(F.collect_list("row")), seed).alias("rows"))
    placed = (shuffled.select("bucket", F.posexplode("rows").alias("place", "row")).join(F.broadcast(starts), "bucket")
              .withColumn("shard", F.expr(f"(({shards}L * (start + place + 1) - 1) div total)").cast("int"))
              .select("row.*", "shard", (F.col("start") + F.col("place") - F.expr(f"(shard * total) div {shards}")).alias("slot")))
    path = path or scratch_path(rows.sparkSession, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path).select(row.alias("row"), "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write ``documents`` as shuffled shards; shard, slot, size and checksum of every row as the shards hold it."""
    text = F.col("row.text")
    return shuffle_into_shards(read_table(spark, root, "documents")).select(
        "row.doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
