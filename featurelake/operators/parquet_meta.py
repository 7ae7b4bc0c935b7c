"""Profiles of Parquet files read from their footers on the executors.

Files are listed with Spark's ``binaryFile`` source without reading content;
each task opens only the footers of its files (``mapInPandas``), so the data
pages are never read and the driver sees no file contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_GROUP_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("row_group", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("compressed_bytes", T.LongType()),
    T.StructField("uncompressed_bytes", T.LongType()),
])
FILE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("row_groups", T.IntegerType()), T.StructField("rg_rows", T.ArrayType(T.LongType())),
    T.StructField("compressed_bytes", T.LongType()), T.StructField("uncompressed_bytes", T.LongType()),
])
COLUMN_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
])


def list_parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``*.parquet`` file under ``path`` (recursively): path and length."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").load(path).select("path", "length"))


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _metadata(path: str):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    scheme, found, rest = path.partition("://")
    if found and scheme != "file":
        # Hadoop's names for S3 are unknown to Arrow, and its paths are not escaped.
        fs, inner = pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{quote(rest)}")
    else:
        fs, inner = pafs.LocalFileSystem(), _plain(path)
    with fs.open_input_file(inner) as fh:
        pf = pq.ParquetFile(fh)
        return pf.metadata, pf.schema_arrow


def _group_stats(md, i):
    rg = md.row_group(i)
    comp = sum(rg.column(j).total_compressed_size for j in range(rg.num_columns))
    uncomp = sum(rg.column(j).total_uncompressed_size for j in range(rg.num_columns))
    return rg.num_rows, comp, uncomp


def _row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path in batch["path"]:
            md, _ = _metadata(path)
            for i in range(md.num_row_groups):
                rows, comp, uncomp = _group_stats(md, i)
                out.append((_plain(path), i, rows, comp, uncomp))
        yield pd.DataFrame(out, columns=[f.name for f in ROW_GROUP_SCHEMA.fields])


def _files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path in batch["path"]:
            md, _ = _metadata(path)
            stats = [_group_stats(md, i) for i in range(md.num_row_groups)]
            out.append((_plain(path), md.num_rows, md.num_row_groups, [s[0] for s in stats],
                        sum(s[1] for s in stats), sum(s[2] for s in stats)))
        yield pd.DataFrame(out, columns=[f.name for f in FILE_SCHEMA.fields])


def _columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark.sql.pandas.types import from_arrow_type

    for batch in batches:
        out = []
        for path in batch["path"]:
            _, schema = _metadata(path)
            for field in schema:
                try:
                    dtype = from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
                except TypeError:
                    dtype = from_arrow_type(field.type).simpleString()
                out.append((_plain(path), field.name, dtype))
        yield pd.DataFrame(out, columns=[f.name for f in COLUMN_SCHEMA.fields])


def row_group_profile(files: DataFrame) -> DataFrame:
    """Rows and compressed / uncompressed bytes of every row group, with their ratio."""
    groups = files.select("path").mapInPandas(_row_groups, ROW_GROUP_SCHEMA)
    ratio = F.when(F.col("uncompressed_bytes") != 0, F.col("compressed_bytes") / F.col("uncompressed_bytes"))
    return groups.withColumn("ratio", ratio.cast("double"))


def file_profile(files: DataFrame) -> DataFrame:
    """Per file: rows, row groups, rows per group and byte totals (empty files included)."""
    return files.select("path").mapInPandas(_files, FILE_SCHEMA)


def column_profile(files: DataFrame) -> DataFrame:
    """Top-level columns and Spark types found across files, with how many files have each."""
    cols = files.select("path").mapInPandas(_columns, COLUMN_SCHEMA)
    return cols.groupBy("column_name", "column_type").agg(F.countDistinct("file").alias("files"))
