"""Recall of the secret network on credential formats left out of its training, and how it is learned."""

from __future__ import annotations

import numpy as np
import pytest

from featurelake.llm import secret_scan as S

# plain words, from which harmless names are made up
WORDS = np.array("river stone window garden letter morning music paper table winter summer bridge island forest engine".split())


def _found(network, token):
    text = f"some words before {token} and some after"
    return bool(S.learned_findings(text, [(18, 18 + len(token))], network))


@pytest.mark.parametrize("left_out", [["gitlab", "web token", "npm"], ["github", "cloud", "google"], ["slack", "stripe", "key body"]])
def test_unseen_formats_are_found(left_out):
    texts = [" ".join(np.random.default_rng(i).choice(WORDS, 20)) for i in range(200)]
    network = S.train_network(*S.labelled_windows([], [], texts, 2000, [name for name in S.FORMATS if name not in left_out]))
    rng = np.random.default_rng(1)
    # random credentials, made up for the test
    recall = np.mean([_found(network, S.made_up_tokens(rng, WORDS, True, left_out)) for _ in range(600)])
    alarms = np.mean([_found(network, S.made_up_tokens(rng, WORDS, False)) for _ in range(600)])
    assert recall >= 0.9 and alarms <= 0.02


def test_secrets_beyond_the_patterns(spark):
    rng = np.random.default_rng(4)
    # credentials and addresses made up for the test; the last text is long
    token = S.made_up_tokens(rng, WORDS, True, ["github"])
    plain = [" ".join(rng.choice(WORDS, 40)) for _ in range(60)]
    rows = [(i, text, None) for i, text in enumerate(plain)] + [(90, None, None), (91, "", None), (92, "password: abc123xyz see https://a.example/river-stone-2024-window", None)]
    rows += [(100, f"Use {token} here.", None), (101, plain[0] * 2000 + f" {token}", None), (None, f"key {token}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = S.learn_secrets(docs)
    found = {r.doc_id: r.secrets for r in S.scan_secrets(docs, network, mask="*").collect()}
    assert found[100].redacted == "Use * here." and found[None].redacted == "key *" and found[101].redacted == plain[0] * 2000 + " *"
    assert found[92].spans == "assign:0:19" and all(found[i].spans == "" for i in [*range(60), 90, 91])
    assert S.scan_secrets(docs.limit(0), S.learn_secrets(docs.limit(0))).collect() == []
