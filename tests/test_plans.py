"""Plan shape and properties: filters reach the scan, nested encoding stays in
the JVM, and results do not depend on how the input is split."""

from __future__ import annotations

import contextlib
import io
import os
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurelake.functions import geometry as G
from featurelake.functions import wkb
from featurelake.operators import spatial as S
from featurelake.operators import tabular as TB
from featurelake.plans import addresses as A
from featurelake.plans import convert as CV
from featurelake.plans import exports as EX


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_country_filter_is_pushed_to_the_scan(spark, sf0001):
    df = A.extract_addresses(spark.read.parquet(os.path.join(sf0001, "addresses.parquet")), "located")
    plan = _plan(df)
    assert "EqualTo(country,US)" in plan and "IsNotNull(geometry)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "member" not in read_schema and "sources" not in read_schema


def test_window_prefilter_is_pushed_to_the_scan(spark, sf0001):
    df = S.filter_window(spark.read.parquet(os.path.join(sf0001, "segments.parquet")))
    plan = _plan(df)
    assert "LessThanOrEqual(bbox.minx,114.48085)" in plan


def test_nested_encoding_has_no_python_stage(spark, sf0001):
    flat = CV.flat_features(spark.read.parquet(os.path.join(sf0001, "places.parquet")), CV.THEMES["place"])
    plan = _plan(flat)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Exchange" not in plan


def test_window_rejects_inverted_rectangle(spark, sf0001):
    import pytest

    with pytest.raises(ValueError):
        S.filter_window(spark.read.parquet(os.path.join(sf0001, "segments.parquet")), (2, 0, 1, 1))


def test_numbering_does_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    base = EX.feature_ids(spark, root)
    seg = spark.read.parquet(os.path.join(root, "segments.parquet")).select("id", "member", "member_row")
    split = TB.feature_ids(seg.repartition(7), name="index").select("index", "id", "member", "member_row")
    def key(rows):
        return sorted((r["index"], r["member"], r["member_row"]) for r in rows)

    assert key(base.collect()) == key(split.collect())


ring = st.lists(st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=1, max_size=6)


@settings(max_examples=25, deadline=None)
@given(rings=st.lists(ring, min_size=1, max_size=3), little=st.booleans(), cut=st.integers(0, 40))
def test_promotion_properties(spark, rings, little, cut):
    e = "<" if little else ">"
    body = struct.pack(e + "BII", 1 if little else 0, 3, len(rings))
    for r in rings:
        body += struct.pack(e + "I", len(r)) + b"".join(struct.pack(e + "dd", *p) for p in r)
    rows = [(body,), (body[:cut],), (None,)]
    df = spark.createDataFrame(rows, "g binary")
    once = df.select(wkb.promote_to_multi("g").alias("g"))
    twice = once.select(wkb.promote_to_multi("g").alias("g"))
    got = once.collect()
    assert got == twice.collect() and len(got) == len(rows)
    assert got[0]["g"][9:] == body and wkb_type(got[0]["g"]) == 6
    assert once.select(F.count(F.lit(1))).first()[0] == 3


def wkb_type(b):
    return struct.unpack_from("<I" if b[0] == 1 else ">I", b, 1)[0]


def test_validity_work_is_spread_over_the_cores_only_when_needed(spark, sf0001):
    buildings = spark.read.parquet(os.path.join(sf0001, "buildings.parquet"))
    cores = spark.sparkContext.defaultParallelism
    assert buildings.rdd.getNumPartitions() < cores
    plan = spark_plan_lines(S.invalid_geometries(buildings))
    exchange = next(i for i, line in enumerate(plan) if "RoundRobinPartitioning" in line)
    python = next(i for i, line in enumerate(plan) if "ArrowEvalPython" in line)
    assert python < exchange  # the check sits above the exchange, so it runs in the spread tasks
    # The plain check stays deterministic, so the optimizer may still move its filters.
    plain = spark_plan_lines(S.spread(buildings.select("geometry")).where(~G.is_valid("geometry")))
    assert next(i for i, line in enumerate(plain) if "ArrowEvalPython" in line) > next(
        i for i, line in enumerate(plain) if "RoundRobinPartitioning" in line)
    split = buildings.repartition(cores)
    assert S.spread(split) is split
    counts = {r["valid"]: r["n"] for r in S.geometry_validity_counts(buildings).collect()}
    assert counts == {r["valid"]: r["n"] for r in S.geometry_validity_counts(split).collect()}
    assert S.invalid_geometries(buildings).count() == counts.get(False, 0)


def spark_plan_lines(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def test_row_numbering_is_the_same_on_every_evaluation(spark, sf001):
    # Re-evaluating a plan (as a retried stage does) must not move an index to another row.
    flat = CV.convert_frame(spark.read.parquet(os.path.join(sf001, "buildings.parquet")), "building")
    first = sorted((r["index"], r["id"]) for r in flat.select("index", "id").collect())
    second = sorted((r["index"], r["id"]) for r in flat.select("index", "id").collect())
    assert first == second
    assert [i for i, _ in first] == list(range(len(first)))
