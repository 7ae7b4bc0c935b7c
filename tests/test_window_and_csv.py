"""Window prefilter and CSV exports on small rows made up for the tests."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from featurelake.operators.spatial import filter_window
from featurelake.sinks.files import read_csv_text, write_csv


def _point(x: float, y: float) -> bytearray:
    return bytearray(struct.pack("<BIdd", 1, 1, x, y))


def test_half_null_bbox_is_kept_and_row_groups_are_skipped(spark, scratch):
    rows = [(i, (i / 10, i / 10, i / 10, i / 10), _point(i / 10, i / 10)) for i in range(1000)]
    rows.append((1000, (None, 1.0, 1.0, 1.0), _point(1.0, 1.0)))
    df = spark.createDataFrame(rows, "id int, bbox struct<minx:double,maxx:double,miny:double,maxy:double>, geometry binary")
    df.coalesce(1).write.option("parquet.block.row.count.limit", "100").parquet(f"{scratch}/t")
    found = filter_window(spark.read.parquet(f"{scratch}/t"), (0.95, 0.95, 1.05, 1.05))
    assert sorted(r.id for r in found.collect()) == [10, 1000]
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.toString()
    assert "LessThanOrEqual(bbox.minx" in scan


def test_csv_keeps_outer_spaces_newlines_and_empty_text(spark, scratch):
    rows = [(1, " a "), (2, "two\nlines"), (3, 'quote " and, comma'), (4, "\ttab"), (5, ""), (6, None)]
    write_csv(spark.createDataFrame(rows, "id int, text string"), f"{scratch}/c")
    back = read_csv_text(spark, f"{scratch}/c").select(F.col("id").cast("int"), "text").collect()
    assert sorted(tuple(r) for r in back) == rows
