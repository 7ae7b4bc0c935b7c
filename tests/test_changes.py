"""Changes between two states of a table, on made-up rows with nested values."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from featurelake.operators.changes import feature_changes

KIND = pa.schema([("id", pa.string()), ("version", pa.int32()), ("member", pa.string()), ("member_row", pa.int64()), ("height", pa.float64()),
                  ("names", pa.map_(pa.string(), pa.list_(pa.map_(pa.string(), pa.string())))), ("tags", pa.list_(pa.string())), ("box", pa.struct([("x", pa.float64())])),
                  ("geometry", pa.binary())])


def _row(key, version=1, member="m", row=0, height=1.0, names=(), tags=("a",), box=1.0, geometry=b"\x01"):
    return {"id": key, "version": version, "member": member, "member_row": row, "height": height, "names": names, "tags": tags, "box": box if box is None else {"x": box}, "geometry": geometry}


def test_changes_by_column(spark, scratch):
    nan, two = float("nan"), [("a", [[("k", "1")]]), ("b", [])]
    old = [_row("same", names=two), _row("null", height=None, names=None, tags=None, box=None), _row("nan", height=nan, box=nan), _row("gone", version=0),
           _row("map", names=[("a", [[("k", "1"), ("k", "2")]])]), _row("text"), _row("tie", row=1, tags=("old",)), _row("tie", row=0), _row("list", tags=("a", "b"))]
    new = [_row("same", names=two[::-1], member="n", row=9), _row("null", height=None, names=None, tags=None, box=None), _row("nan", height=nan, box=nan), _row("here", 4),
           _row("map", names=[("a", [[("k", "2")]])]), _row("text", 2, tags=("A",), geometry=b"\x00"), _row("tie", row=1, tags=("new",)), _row("tie", row=0), _row("list", tags=("b", "a"))]
    frames = []
    for name, rows in (("old", old), ("new", new)):
        pq.write_table(pa.Table.from_pylist(rows, KIND), os.path.join(scratch, name))
        frames.append(spark.read.parquet(os.path.join(scratch, name)))
    assert {tuple(r) if r.changed_columns is None else (*r[:4], tuple(r.changed_columns)) for r in feature_changes(*frames).collect()} == {
        ("gone", "removed", 0, None, None), ("here", "added", None, 4, None), ("text", "changed", 1, 2, ("geometry", "tags", "version")),
        ("tie", "changed", 1, 1, ("tags",)), ("list", "changed", 1, 1, ("tags",))}
    assert feature_changes(frames[0], frames[0]).collect() == []
    assert [r.changed_columns for r in feature_changes(frames[0], frames[0].drop("box")).where("id = 'same'").collect()] == [["box"]]
