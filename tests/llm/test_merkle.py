"""Merkle proofs against trees built in plain Python."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from featurelake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, row string"


def _h(*values):
    return sha256("".join(values).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(nodes):
    """Root of a list of digests and the (left, right) steps of each."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for path, place in zip(paths, places, strict=True):
            run = runs[place // 3]
            path.append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        places, nodes = [p // 3 for p in places], [_h(*run) for run in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in groups[s]]) for s in order}
    root, tops = _tree([trees[s][0] for s in order])
    out = []
    for s, top in zip(order, tops, strict=True):
        for row, path in zip(groups[s], trees[s][1], strict=True):
            steps, node = path + top, _leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4]:
                node = _leaf((*row[:4], row[4].replace("\n", "")))
            for left, right in steps:
                node = _h(left, node, right)
            out.append((row[0], _leaf(row), trees[s][0], root, _h(*[left + right for left, right in steps]), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_match_plain_trees(spark, scratch, monkeypatch, levels):
    rows = [(i, ["web", "Büro", "", None, "wiki", "a", "b", "c", "d", "e"][i % 10 if i % 3 else 0], "en", i, f"line {i}\né\n" * (i % 4), "x") for i in range(300)]
    rows += [(1000, "alone", None, None, None, None), (None, "web", None, 3, "no id\n", None), rows[5], rows[5], (1001, "long", "en", 1, "word\n" * 100_000, "")]
    monkeypatch.setattr(merkle, "PAGE_LEVELS", levels)
    monkeypatch.setattr(merkle, "PAGE", 3**levels)
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = sorted(map(tuple, merkle.document_proofs(spark, scratch).collect()), key=str)
    expected = _expected(rows)
    assert found == expected and {row[-1] for row in found} == {True, False}


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(7, "s", "ab" * 32)], "id long, source string, leaf string")
    found = merkle.merkle_proofs(one, "source", "id", "leaf").select("proof.*", merkle.folded(F.col("row.leaf"), F.col("proof.path")).alias("folded")).first()
    assert (found.root, found.subroot, found.path, found.folded) == ("ab" * 32, "ab" * 32, [], "ab" * 32)
    assert merkle.merkle_proofs(one.limit(0), "source", "id", "leaf").collect() == []
