"""Postcodes naming several postal cities, on hand-built addresses with case and
space variants, a tie, NULLs, a padded country code and another country;
checked against a brute-force count and against the SQL statement."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from featurelake.plans import addresses as A
from featurelake.plans import audits as AU
from tests.compare import assert_same_rows

ROWS = [
    ("a1", "US", "10001", "Springfield"),
    ("a2", "US", "10001", " springfield "),   # same city after trim and case folding
    ("a3", "US", "10001", "Shelbyville"),
    ("a1", "US", "10001", "Springfield"),     # a repeated row counts again
    ("b1", "US", "20002", "Ogden"),
    ("b2", "US", "20002", "Provo"),           # tie: the smaller name wins
    ("c1", "US", "30003", "Salem"),
    ("c2", "US", "30003", "SALEM"),           # one city only: no conflict
    ("d1", "US", None, "Dover"),
    ("d2", "US", "40004", None),
    ("e1", " US ", "20002", "Logan"),         # padded code is another country
    ("f1", "CA", "10001", "Toronto"),
]


def brute_force(rows, country="US"):
    per = defaultdict(Counter)
    for _, c, code, city in rows:
        if c == country and code is not None and city is not None:
            per[code][city.strip(" ").lower()] += 1
    out = set()
    for code, cities in per.items():
        if len(cities) >= 2:
            top = sorted(cities.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            out.add((code, len(cities), sum(cities.values()), top[0], top[1]))
    return out


def test_postcode_city_conflicts(spark, scratch):
    df = spark.createDataFrame(ROWS, "id string, country string, postcode string, postal_city string")
    df.write.parquet(os.path.join(scratch, "addresses.parquet"))
    got = AU.postcode_city_conflicts(spark, scratch)
    assert {tuple(r) for r in got.collect()} == brute_force(ROWS) == {
        ("10001", 2, 4, "springfield", 3), ("20002", 2, 2, "ogden", 1)}
    assert_same_rows(got, scratch, A.POSTCODE_CITY_CONFLICTS_SQL)
