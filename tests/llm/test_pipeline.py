"""The corpus pipeline on made-up rows: repeated and missing ids, missing languages, and each stage's result."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline as CP

WORDS = "river stone window garden letter morning music paper table winter summer bridge island forest engine".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join(f"{w}{'abcdefghij'[k]}" for w, k in zip(rng.choice(WORDS, n), rng.integers(0, 10, n), strict=True))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t)) for i, t, lang in rows], SCHEMA)


def _texts(rows):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in rows.collect())


def test_one_copy_stays_whatever_the_ids(spark):
    copy = _prose(1, 200)
    rows = [(1, copy, "en"), (2, copy.replace("river", "lake", 1), "en"), (3, _prose(2), "en"), (2, _prose(3), "en"), (None, copy, "en"), (None, _prose(4), "en"), (3, _prose(2), "en")]
    left = _texts(CP.keep_one_copy(spark, _docs(spark, rows), ""))
    assert len(left) == 4 and {t for _, _, t in left} >= {_prose(2), _prose(3), _prose(4)}


def test_only_contaminated_texts_go(spark, scratch):
    item = _prose(9, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = [(1, f"{_prose(1)} {item}", "en"), (1, _prose(2), "en"), (None, f"{item} {_prose(3)}", "en"), (None, _prose(4), "en"), (5, None, None)]
    left = CP.drop_contaminated(spark, _docs(spark, rows), scratch)
    assert {r.text for r in left.collect()} == {_prose(2), _prose(4), None}


def test_documents_without_languages_stay(spark):
    rows = [(1, _prose(1), None), (2, "12 !", None), (3, None, None), (4, "", None), (5, "é", None)]
    assert {r.doc_id for r in CP.keep_identified(spark, _docs(spark, rows), "").collect()} == {1, 5}


def test_whole_pipeline(spark, scratch):
    spark.createDataFrame([(1, _prose(9, 20))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    # the password is made up for the test
    rows = [(i, _prose(i), "en") for i in range(20, 40)] + [(50, _prose(20), "en"), (51, f"{_prose(51)} password=abc123xyz", "en"), (52, _prose(9, 20), "en"), (53, _prose(53) * 300, "en")]
    _docs(spark, rows).write.parquet(os.path.join(scratch, "documents.parquet"))
    packed = CP.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert kept - {20, 50} == {*range(21, 40), 51, 53} and len(kept & {20, 50}) == 1
    assert sum(r.doc_id == 53 for r in packed) > 1


def test_only_texts_leave_the_jvm_to_tell_languages(spark, capsys):
    CP.keep_identified(spark, _docs(spark, [(i, _prose(i), "en") for i in range(3)]), "").explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan
