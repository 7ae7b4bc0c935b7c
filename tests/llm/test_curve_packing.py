"""Packing along a Hilbert curve: exact round trip, no padding, neighbours together."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featurelake.llm import curve_packing as CP
from featurelake.llm.textbytes import blocks
from featurelake.llm.token_ids import TokenIds

SCHEMA = "doc_id long, text string, ids string, point int"


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_hilbert_neighbours_touch(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = CP.hilbert_key(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("max_tokens", [64, 4096])
def test_pieces_rebuild_every_document(spark, max_tokens):
    rng = np.random.default_rng(3)
    tongues = [["river", "stone", "don't", "garden.", "letter,"], ["straße", "Äpfel", "über", "Haus!", "grün"]]
    texts = {k: " ".join(rng.choice(tongues[k % 2], rng.integers(1, 90))) for k in range(60)}
    texts |= {100: None, 101: "", 102: texts[1] * 60, 103: "a <|endoftext|> b", 104: "a <|ENDOFTEXT|>b İ x́ ␞", 105: texts[2], 106: texts[2]}
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA)
    packed = CP.pack_along_curve(rows, max_tokens=max_tokens).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], CP.TOKENIZER))
    found, sequences, holds = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        found[r.doc_id] += r.ids
    assert found == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, CP.END_ID] for k, t in texts.items()}
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in packed)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
        holds[r.sequence_id].add(r.doc_id % 2)
    sizes = list(sequences.values())
    assert sum(s != max_tokens for s in sizes) == bin(sum(sizes) % max_tokens).count("1")
    assert all(s <= max_tokens and (s == max_tokens or s & (s - 1) == 0) for s in sizes)
    if max_tokens == 64:
        assert np.mean([len(tongue) == 1 for tongue in holds.values()]) > 0.8


def test_empty_table(spark):
    assert CP.pack_along_curve(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("limit", [3, 1000])
def test_ids_equal_the_tokenizers_own(limit):
    path = os.path.join(os.environ["TOKENIZER_DIR"], CP.TOKENIZER)
    encoder, tokenizer = TokenIds(path, limit), Tokenizer.from_file(path)
    texts = ["one two three.", "", "don't it's ÉCOLE straße. Ärger!! x́ ␞ y␞z İ ΑΣ", "×. ÷! é. ...", ".", "“x”. ”. a", "A.B. 12:30 one (two) six's",
             "(end<|endoftext|>), <|startoftext|>x", "a <|ENDOFTEXT|>B.", "one\u00a0two\u3000 three\t\nfour"]
    for some in [texts, *[[text] for text in texts]]:
        ids, offsets = encoder.encode(next(blocks(pa.array(some, pa.large_string()))), 7)
        found = [ids[a:b].tolist() for a, b in pairwise(offsets)]
        assert found == [[*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in some]
