"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from featurelake.llm import hard_negatives as HN

SCHEMA = "id long, label int, vector array<double>, shard string"


def _all_pairs(rows, every):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in rows), default=0)
    matrix = np.array([r[2] + [0] * (width - len(r[2])) for r in rows]).reshape(len(rows), width)
    out = []
    for at, (anchor, label, *_) in enumerate(rows):
        if anchor % every:
            continue
        order = sorted((-int(s), rows[k][0], rows[k][1]) for k, s in enumerate(matrix @ matrix[at]) if k != at)
        for ps, positive, _ in [o for o in order if o[2] == label][:5]:
            fitting = [(i, -s) for s, i, other in order if other != label and 50 * -ps <= 100 * -s <= 95 * -ps]
            out += [(anchor, positive, rank + 1, i, -ps, s) for rank, (i, s) in enumerate(fitting[:3])]
    return sorted(out)


@pytest.mark.parametrize("leaf", [4, 256])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, leaf):
    rng = np.random.default_rng(leaf)
    centres = rng.integers(-90, 90, (9, 6)).astype(float)
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(9)] + rng.integers(-30, 30, 6)).tolist(), "x") for i in range(500)]
    rows += [(i, i % 3, centres[0].tolist(), "copy") for i in range(500, 700)] + rows[:3]
    rows += [(None, 1, [1.0] * 6, None), (800, None, [1.0] * 6, None), (850, 1, None, None), (900, 1, [float("nan")] * 6, None), (950, 1, [1.0, None], None),
             (1000, 1, [float("inf")], None), (1050, 2, [90.0, 3.0], None), (1100, 2, [], None)]
    monkeypatch.setattr(HN, "LEAF_ROWS", leaf)
    found = HN.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 50 = 0").collect()
    expected = _all_pairs(rows, 50)
    assert len(expected) > 50 and sorted(map(tuple, found)) == expected


def test_search_in_one_tree():
    """Small leaves inside the test's own process, so that boxes are left out on many levels."""
    rng = np.random.default_rng(0)
    vectors = rng.integers(-5, 6, (3000, 3)).astype(float) + 40 * rng.integers(0, 3, (3000, 1))
    ids, labels = rng.permutation(3000), rng.integers(0, 5, 3000)
    tree = HN.Tree(np.arange(3000), ids, labels, vectors)
    of = np.repeat(np.arange(40), 2)
    low, high = np.tile([-np.inf, 500.0], 40), np.tile([np.inf, 4000.0], 40)
    query, score, found = tree.search(np.arange(40), labels[:40], vectors[:40], of, low, high, False, 3)
    for q in range(80):
        s = vectors @ vectors[of[q]]
        fits = np.flatnonzero((labels != labels[of[q]]) & (s >= low[q]) & (s <= high[q]))
        best = sorted((-s[k], ids[k]) for k in fits)[:3]
        assert [(-a, b) for a, b in zip(score[query == q], found[query == q], strict=True)] == best


def test_empty_table(spark):
    assert HN.mine_hard_negatives(spark.createDataFrame([], SCHEMA), "id % 50 = 0").collect() == []
