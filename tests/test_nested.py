"""Literal cases for the nested-value encoders (compared as parsed JSON)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from featurelake.functions import nested as N

NAMES = "map<string,array<map<string,string>>>"
A = {"value": "Café", "language": "local"}
B = {"value": "Cafe", "language": None}


def _one(spark, value, ddl, expr):
    df = spark.createDataFrame([(value,)], f"c {ddl}")
    out = df.select(expr(F.col("c")).alias("j")).first()["j"]
    return None if out is None else json.loads(out)


def test_names_keep_first_variant_per_kind(spark):
    assert _one(spark, {"common": [A, B]}, NAMES, N.encode_names) == {"common": A}
    assert _one(spark, {"common": [A], "short": [B]}, NAMES, N.encode_names) == {"common": A, "short": B}
    assert _one(spark, {"common": [A], "short": []}, NAMES, N.encode_names) == {"common": A}
    assert _one(spark, {}, NAMES, N.encode_names) is None
    assert _one(spark, None, NAMES, N.encode_names) is None
    assert _one(spark, {"short": []}, NAMES, N.encode_names) is None


def test_first_record(spark):
    ddl = "array<map<string,string>>"
    rec = [{"dataset": "x", "property": ""}, {"dataset": "y"}]
    assert _one(spark, rec, ddl, N.encode_first_record) == {"dataset": "x", "property": ""}
    assert _one(spark, [{}], ddl, N.encode_first_record) is None
    assert _one(spark, [], ddl, N.encode_first_record) is None
    assert _one(spark, None, ddl, N.encode_first_record) is None


def test_repeated_key_keeps_last_value(spark):
    df = spark.sql("SELECT array(map_from_arrays(array('a', 'b'), array('1', '2'))) AS c")
    out = df.select(N.encode_first_record("c").alias("j")).first()["j"]
    assert json.loads(out) == {"a": "1", "b": "2"}


def test_brand(spark):
    ddl = f"struct<names:{NAMES},wikidata:string>"
    assert _one(spark, (None, None), ddl, N.encode_brand) is None
    assert _one(spark, ({"brand_names_common": [A]}, None), ddl, N.encode_brand) == {"names": A}
    assert _one(spark, (None, "W7"), ddl, N.encode_brand) == {"wikidata": "W7"}
    assert _one(spark, ({"common": [A]}, "W7"), ddl, N.encode_brand) == {"names": A, "wikidata": "W7"}
    assert _one(spark, None, ddl, N.encode_brand) is None


def test_categories(spark):
    ddl = "struct<main:string,alternate:array<string>>"
    assert _one(spark, ("cafe", None), ddl, N.encode_categories) == {"main": "cafe"}
    assert _one(spark, ("cafe", ["bar"]), ddl, N.encode_categories) == {"main": "cafe", "alternate": ["bar"]}
    assert _one(spark, (None, ["bar"]), ddl, N.encode_categories) == {"alternate": ["bar"]}
    assert _one(spark, ("cafe", []), ddl, N.encode_categories) == {"main": "cafe", "alternate": []}
    assert _one(spark, (None, None), ddl, N.encode_categories) is None


def test_struct_keeps_null_fields(spark):
    ddl = "struct<a:int,b:int>"
    def enc(c):
        return N.encode_struct(c, ["a", "b"])

    assert _one(spark, (1, None), ddl, enc) == {"a": 1, "b": None}
    assert _one(spark, (1, 2), ddl, enc) == {"a": 1, "b": 2}
    assert _one(spark, (None, None), ddl, enc) is None


def test_list(spark):
    assert _one(spark, ["u", "v"], "array<string>", N.encode_list) == ["u", "v"]
    assert _one(spark, [], "array<string>", N.encode_list) == []
    assert _one(spark, ["u", None], "array<string>", N.encode_list) == ["u", None]
    assert _one(spark, None, "array<string>", N.encode_list) is None


def test_address_levels(spark):
    df = spark.createDataFrame([([("S1",), ("C2",), ("D3",)],), ([("S1",)],), ([],), (None,)],
                               "l array<struct<value:string>>")
    rows = df.select(N.address_state("l"), N.address_city("l"), N.address_depth("l")).collect()
    assert [tuple(r) for r in rows] == [("S1", "C2", 3), ("S1", None, 1), (None, None, 0), (None, None, None)]
    j = spark.createDataFrame([('[{"value":"S"},{"value":"C"}]',)], "t string")
    assert j.select(N.json_levels_value("t", 1)).first()[0] == "C"
