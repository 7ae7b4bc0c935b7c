"""Jobs that store their output in runs: changed, emptied and stopped files, and release folders."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurelake.operators import tabular as TB
from featurelake.plans.themes import THEMES


def _folder(data_dir, scratch, name="a release"):
    """A release folder with several files a type, one of them without rows."""
    root = os.path.join(scratch, name)
    for table, theme in (("places", "places"), ("buildings", "buildings"), ("segments", "transportation")):
        rows = pq.read_table(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).drop_columns(["member", "member_row"])
        kind = {spec.table: spec.input_type for spec in THEMES.values()}[table]
        place = os.path.join(root, f"theme={theme}", f"type={kind}")
        os.makedirs(place)
        for part, some in enumerate((rows.slice(0, 30), rows.slice(30), rows.slice(0, 0))):
            pq.write_table(some, os.path.join(place, f"part {part}+50%[x].parquet"))
    return root


def _counts(rows):
    return Counter((r.type, r["index"], r.id, r.version) for r in rows.collect())


def _tables(spark, scratch, places, modified):
    """Feature tables with two place files, as they are at one time."""
    root = os.path.join(scratch, f"tables-{modified}")
    listing = [(f"theme=places/type=place/{name}.parquet", "places", "place", 10, modified) for name in ("a", "b")]
    members = spark.createDataFrame(listing, "path string, theme string, type string, bytes bigint, modified string").withColumn("modified", F.col("modified").cast("timestamp_ntz"))
    members.write.parquet(os.path.join(root, "release_members.parquet"))
    spark.createDataFrame([], "path string, bytes bigint, modified timestamp_ntz, started_at timestamp_ntz, finished_at timestamp_ntz, theme string").write.parquet(
        os.path.join(root, "convert_manifest.parquet"))
    pq.write_table(places, os.path.join(root, "places.parquet"))
    return root


def _in_files(places, names):
    places = places.slice(0, len(names))
    at = places.schema.get_field_index("member")
    return places.set_column(at, "member", pa.array([f"theme=places/type=place/{n}.parquet" for n in names], pa.string()))


@pytest.fixture()
def places(data_dir):
    return pq.read_table(os.path.join(data_dir, "sf0.001", "places.parquet"))


def test_numbering_over_blocks_and_copies(spark, monkeypatch):
    monkeypatch.setattr(TB, "BLOCK_ROWS", 4)
    rows = [(m, r) for m, r in [("b", 0), ("a", 9), ("a", 0), ("a", 9), ("a", 3), ("a", 4), (None, 2), ("b", 100), ("a", None)]]
    df = spark.createDataFrame(rows, "member string, member_row long").repartition(5)
    order = sorted(rows, key=lambda r: (r[0] or "", -1 if r[1] is None else r[1]))
    assert [(r.member, r.member_row) for r in TB.feature_ids(df).orderBy("index").collect()] == order
    assert sorted(r["index"] for r in TB.feature_ids(df, within="member").collect() if r.member == "a") == list(range(6))
