"""Round trips of every sink, file profiles against footers, and restartable jobs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sqlite3
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from featurelake.operators import parquet_meta as PM
from featurelake.plans import addresses as A
from featurelake.plans import exports as EX
from featurelake.sinks import files as K
from featurelake.sources import shards


def _multiset(rows):
    return Counter(json.dumps(list(r), default=lambda v: v.hex() if isinstance(v, (bytes, bytearray)) else str(v))
                   for r in rows)


def _file_rows(path):
    """Rows of a Parquet file or folder as canonical JSON text, read without Spark."""
    table = pq.read_table(path)
    return Counter(json.dumps(r, sort_keys=True, default=lambda v: v.hex() if isinstance(v, bytes) else str(v))
                   for r in table.to_pylist())


def test_parquet_row_groups_and_round_trip(spark, scratch):
    df = spark.range(200_000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("s")).coalesce(1)
    path = os.path.join(scratch, "rg")
    K.write_parquet(df, path)
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert len(files) == 1
    md = pq.ParquetFile(files[0]).metadata
    assert [md.row_group(i).num_rows for i in range(md.num_row_groups)] == [68_000, 68_000, 64_000]
    assert md.row_group(0).column(0).compression == "ZSTD"
    K.write_parquet(df.limit(10), path)
    assert spark.read.parquet(path).count() == 10


def test_parquet_export_keeps_every_value(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    src = spark.read.parquet(os.path.join(root, "addresses.parquet"))
    out = os.path.join(scratch, "addr")
    EX.write_parquet_export(spark, root, out=out)
    back = spark.read.parquet(out)
    assert back.schema == src.schema
    assert _file_rows(out) == _file_rows(os.path.join(root, "addresses.parquet"))


def test_csv_export_round_trip(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "csv")
    back = EX.write_csv_export(spark, root, out=out).collect()
    src = pq.read_table(os.path.join(root, "segments.parquet")).to_pylist()
    assert len(back) == len(src)
    with open(glob.glob(os.path.join(out, "*.csv"))[0]) as fh:
        assert fh.readline().strip().startswith("id,updatetime,version")
    by_key = Counter((r["id"], json.dumps(json.loads(r["connectors"]) if r["connectors"] else None)) for r in back)
    want = Counter((r["id"], json.dumps(r["connectors"])) for r in src)
    assert by_key == want


def test_sqlite_shards_overwrite_append_and_read(spark, scratch):
    df = spark.createDataFrame([(i, f"id{i}", bytes([i % 256, 1]), [f"x{i}"]) for i in range(50)],
                               "index bigint, id string, geom binary, tags array<string>").repartition(3)
    path = os.path.join(scratch, "shards")
    shards.write_sqlite_shards(df, path, table="places", prefix="places")
    files = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "*.db")))
    assert files == [f"places_{i:03d}.db" for i in range(len(files))] and len(files) == 3
    assert not os.path.exists(os.path.join(path, "_staging"))
    back = shards.read_sqlite_shards(spark, path, table="places", schema=df.schema)
    assert _multiset(back.collect()) == _multiset(df.collect())
    shards.write_sqlite_shards(df.limit(5).coalesce(1), path, table="places", prefix="places", mode="append")
    assert shards.read_sqlite_shards(spark, path, table="places").count() == 55
    shards.write_sqlite_shards(df.limit(7).coalesce(1), path, table="places", prefix="places", mode="overwrite")
    assert shards.read_sqlite_shards(spark, path, table="places").count() == 7
    con = sqlite3.connect(os.path.join(path, "places_000.db"))
    assert con.execute("SELECT count(*) FROM places").fetchone()[0] == 7


def test_failed_write_publishes_nothing(spark, scratch):
    from pyspark.sql.functions import udf

    @udf("string")
    def explode_on_seven(x):
        if x == 7:
            raise ValueError("made-up failure for the test")
        return str(x)

    df = spark.range(20).repartition(2).select(F.col("id"), explode_on_seven("id").alias("s"))
    path = os.path.join(scratch, "failing")
    with pytest.raises(Exception):
        shards.write_sqlite_shards(df, path, table="t", prefix="t")
    assert glob.glob(os.path.join(path, "t_*.db")) == []


def test_gpkg_shards_metadata_and_round_trip(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "gpkg")
    back = EX.write_gpkg_shards(spark, root, out=out)
    meta = shards.gpkg_metadata(out, "buildings")
    assert meta and all(m["application_id"] == 0x47504B47 for m in meta)
    assert all(("buildings", "geom", "MULTIPOLYGON", 4326, 0, 0) in m["geometry_columns"] for m in meta)
    assert all({-1, 0, 4326} <= set(m["srs"]) for m in meta)
    from featurelake.plans.convert import convert_frame
    flat = convert_frame(spark.read.parquet(os.path.join(root, "buildings.parquet")), "building")
    assert _multiset(back.collect()) == _multiset(flat.select("index", "id", "geom").collect())


def test_gpkg_feature_table_has_an_integer_key(spark, scratch):
    rows = spark.createDataFrame([(7, 1 << 40, None), (7, None, None)], "fid int, size long, geom binary").coalesce(1)
    shards.write_gpkg_shards(rows, scratch, table="t", geometry_column="geom")
    con = sqlite3.connect(glob.glob(os.path.join(scratch, "t_*.gpkg"))[0])
    columns = {c[1]: (c[2], c[5]) for c in con.execute("PRAGMA table_info(t)")}
    assert columns == {"_fid": ("INTEGER", 1), "fid": ("INT", 0), "size": ("INTEGER", 0), "geom": ("GEOMETRY", 0)}
    assert sorted(con.execute("SELECT _fid FROM t")) == [(1,), (2,)]
    con.close()
    back = shards.read_gpkg_shards(spark, scratch, table="t", geometry_column="geom")
    assert back.columns == rows.columns and _multiset(back.collect()) == _multiset(rows.collect())


def test_spatial_clustering_prunes_row_groups(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.1")
    out = os.path.join(scratch, "clustered")
    K.write_spatially_clustered(spark.read.parquet(os.path.join(root, "buildings.parquet")), out,
                                partitions=4, row_group_rows=500)
    window = (-100.0, 30.0, -99.0, 31.0)
    total = overlapping = 0
    for f in glob.glob(os.path.join(out, "*.parquet")):
        md = pq.ParquetFile(f).metadata
        names = [md.schema.column(i).path for i in range(md.num_columns)]
        ix = {n: names.index(f"bbox.{n}") for n in ("minx", "maxx", "miny", "maxy")}
        for g in range(md.num_row_groups):
            rg = md.row_group(g)
            st = {n: rg.column(i).statistics for n, i in ix.items()}
            if st["minx"] is None or not st["minx"].has_min_max:
                continue
            total += 1
            if st["minx"].min <= window[2] and st["maxx"].max >= window[0] and \
                    st["miny"].min <= window[3] and st["maxy"].max >= window[1]:
                overlapping += 1
    assert total > 10 and overlapping < total / 4
    assert _file_rows(out) == _file_rows(os.path.join(root, "buildings.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_file_profiles_match_footers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    path = os.path.join(root, "segments.parquet")
    files = PM.list_parquet_files(spark, path)
    groups = PM.row_group_profile(files).collect()
    meta = duckdb.sql(f"SELECT row_group_id, any_value(row_group_num_rows), sum(total_compressed_size), "
                      f"sum(total_uncompressed_size) FROM parquet_metadata('{path}') GROUP BY 1").fetchall()
    assert sorted((r["row_group"], r["rows"], r["compressed_bytes"], r["uncompressed_bytes"]) for r in groups) == \
        sorted(tuple(m) for m in meta)
    prof = PM.file_profile(files).first()
    assert prof["rows"] == pq.ParquetFile(path).metadata.num_rows
    cols = {(r["column_name"], r["column_type"]): r["files"]
            for r in PM.column_profile(PM.list_parquet_files(spark, os.path.join(root, "places.parquet"))).collect()}
    schema = spark.read.parquet(os.path.join(root, "places.parquet")).schema
    assert cols == {(f.name, f.dataType.simpleString()): 1 for f in schema.fields}


def _release_copy(spark, data_dir, scratch):
    """A private copy of the release listing and manifest, so a test can change them."""
    src = os.path.join(data_dir, "sf0.01")
    root = os.path.join(scratch, "release")
    for name in ("release_members", "convert_manifest", "places", "segments", "connectors", "addresses",
                 "buildings", "admins"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_addresses_csv_has_wkt(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    back = A.export_addresses_csv(spark, root, out=os.path.join(scratch, "acsv")).collect()
    located = A.extract_addresses(spark.read.parquet(os.path.join(root, "addresses.parquet")), "located").count()
    assert len(back) == located
    assert all(r["wkt"] is None or r["wkt"].startswith("POINT") for r in back)


def test_failed_write_keeps_the_earlier_table(spark, scratch):
    name = "kept_table"
    K.materialize_table(spark.range(3).toDF("id"), name, path=scratch + "/first")
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        K.materialize_table(broken, name, path=scratch + "/second")
    assert spark.table(name).count() == 3
    # A table can be replaced by what was read from it.
    assert K.materialize_table(spark.table(name).where("id > 0"), name, path=scratch + "/third").count() == 2
    spark.sql(f"DROP TABLE {name}")


def test_overwrite_leaves_no_row_behind_a_gap_in_the_numbering(spark, scratch):
    df = spark.range(4).toDF("id")
    shards.write_sqlite_shards(df.repartition(1), scratch, table="t")
    os.rename(f"{scratch}/t_000.db", f"{scratch}/t_001.db")
    shards.write_sqlite_shards(df.where("id = 0").coalesce(1), scratch, table="t")
    assert [r.id for r in shards.read_sqlite_shards(spark, scratch, table="t").collect()] == [0]


def test_shards_refuse_stores_that_are_not_mounted(spark):
    with pytest.raises(ValueError, match="mounted"):
        shards.write_sqlite_shards(spark.range(1), "hdfs://nowhere/shards")


def test_footers_of_files_with_odd_names(spark, scratch):
    folder = f"{scratch}/a b%2Fc"
    spark.range(5).coalesce(1).write.parquet(folder)
    rows = PM.file_profile(PM.list_parquet_files(spark, scratch)).collect()
    assert [r.rows for r in rows] == [5] and os.path.exists(rows[0].file)
