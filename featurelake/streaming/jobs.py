"""Structured Streaming jobs over member files as they land.

Every job reads Parquet files arriving in a landing folder (``path`` may be a
glob), keeps its progress in a checkpoint folder, and writes through an
exactly-once or idempotent sink, so stopping and restarting with the same
checkpoint neither loses nor repeats a row:

* file sinks (conversion, address extract) commit each micro-batch through
  the sink's own metadata log;
* keyed sinks upsert each micro-batch idempotently: latest places append to a
  merge-on-read change log partitioned by batch, window counts merge into a
  small table keyed by subtype.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.operators import dedup as D
from featurelake.operators import spatial as S
from featurelake.plans.addresses import LOCATED_COLUMNS, country_addresses, with_levels
from featurelake.plans.convert import flat_features
from featurelake.plans.themes import THEMES


def arriving_files(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 8) -> DataFrame:
    """A stream of rows from Parquet files as they appear under ``path``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(writer, until_idle: bool = True):
    query = writer.trigger(availableNow=True).start() if until_idle else writer.start()
    if until_idle:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_convert_members(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                           table: str | None = "places", until_idle: bool = True):
    """Flat places conversion of each arriving file, appended to ``out`` exactly once; ``table`` names it."""
    rows = arriving_files(spark, landing, schema)
    flat = flat_features(rows, THEMES["place"])
    ordered = flat.select("member", "member_row", *[c for c in flat.columns if c not in ("member", "member_row")])
    writer = ordered.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    query = _run(writer, until_idle)
    if table and until_idle:
        _register_table(spark, table, out)
    return query


def _register_table(spark: SparkSession, table: str, path: str):
    """Point a catalog table at the sink folder (replacing an external table's entry only)."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"table {table} exists and is managed; choose another name")
        spark.sql(f"DROP TABLE `{table}`")
    spark.catalog.createTable(table, path=path, source="parquet")


def stream_extract_addresses(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                             country: str = "US", table: str | None = "us_addresses", until_idle: bool = True):
    """Located addresses of one country from arriving files, appended exactly once."""
    rows = arriving_files(spark, landing, schema)
    located = with_levels(country_addresses(rows, country, ["geometry"]))
    out_df = located.select("member", "member_row", *LOCATED_COLUMNS)
    writer = out_df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    query = _run(writer, until_idle)
    if table and until_idle:
        _register_table(spark, table, out)
    return query


def stream_latest_places(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                         until_idle: bool = True):
    """Current row per place id as restated rows arrive, late ones included.

    Each micro-batch appends its winning rows to a merge-on-read change log
    keyed by id (a replayed batch replaces its own partition), so a batch
    costs O(batch); :func:`featurelake.operators.dedup.read_current` gives
    the current table and ``compact_changes`` folds the log when wanted.
    """
    rows = arriving_files(spark, landing, schema).select(
        "id", "version", "updatetime", "confidence", "member", "member_row")

    def upsert(batch: DataFrame, epoch: int):
        D.append_changes(batch, out, epoch)

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, until_idle)


#: Columns of the table that ``stream_window_counts`` keeps.
WINDOW_COUNTS = "subtype string, n bigint"


def stream_window_counts(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                         window=S.DEFAULT_WINDOW, until_idle: bool = True):
    """Running counts per subtype of arriving segments that meet the rectangle.

    The counts live in the streaming state store (in the checkpoint); each
    micro-batch upserts the changed counts, which only ever grow, into a
    table keyed by subtype.
    """
    rows = arriving_files(spark, landing, schema)
    hits = S.filter_window(rows, window)
    counts = hits.groupBy("subtype").agg(F.count(F.lit(1)).alias("n"))

    def upsert(batch: DataFrame, _epoch: int):
        D.upsert_keyed(batch, out, key="subtype", order=("n",), buckets=8)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, until_idle)
