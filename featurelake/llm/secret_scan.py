"""Find credentials in text: fixed patterns plus a small character network.

Patterns give certain findings. Every other long token with letters and digits is
a candidate, which a convolutional network judges from its characters and their
surroundings. The network learns from the values that the patterns find, with the
keyword before them taken out, and from made-up credentials of well-known formats,
against web addresses, file names and the like. Its threshold keeps a set
share of known secrets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.session import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "learned")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ADDRESS = re.compile(r"[a-z]+://[^\s?]+|[\w.+-]+@[\w.-]+")

# Beginnings of widely used credentials, with the length and characters of what follows.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + LOWER.upper() + DIGITS
FORMATS = {
    "github": ("ghp_", 36, LETTERS),
    "google": ("AIza", 35, LETTERS + "_-"),
    "stripe": ("sk_live_", 24, LETTERS),
    "slack": ("xoxb-", 40, DIGITS + LETTERS),
    "cloud": ("", 40, LETTERS + "+/"),
    "gitlab": ("glpat-", 20, LETTERS + "_-"),
    "npm": ("npm_", 36, LETTERS),
    "web token": ("eyJ", 60, LETTERS + "_-"),
    "key body": ("MII", 61, LETTERS + "+/"),
}

WIDTH, CONTEXT = 64, 16
FILTERS, REACH, CHANNELS = 16, 5, 8


class Network(NamedTuple):
    """Weights of the network and the probability from which a candidate is a secret."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    threshold: float


def pattern_findings(text: str) -> list[tuple[int, int, int]]:
    """Certain findings as (start, kind number, end) in order."""
    low, found = text.lower(), []
    if any(word in low for word in KEYWORDS):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens with letters and digits that no certain finding touches."""
    spans = [m.span() for m in CANDIDATE.finditer(text) if re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0])]
    return [(a, b) for a, b in spans if not any(a < end and start < b for start, _, end in taken)]


def _places(start: int, end: int) -> list[int]:
    """Where windows begin that together see a whole candidate and what stands around it."""
    return list(range(start, max(start + 1, end - CONTEXT), (WIDTH - CONTEXT) // 2))


def _windows(cases: list[tuple[str, int, int]]) -> np.ndarray:
    """Character codes of each candidate with its context, in windows of fixed width; the candidate starts at ``CONTEXT``."""
    out = np.zeros((len(cases), WIDTH), np.int64)
    for i, (text, start, _) in enumerate(cases):
        before = text[max(0, start - CONTEXT) : start].rjust(CONTEXT, "\0")
        codes = np.frombuffer((before + text[start : start + WIDTH - CONTEXT]).encode("latin-1", "replace"), np.uint8)
        out[i, : len(codes)] = codes
    return out


def _forward(net: Network, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    patches = np.lib.stride_tricks.sliding_window_view(net.embedding[windows], REACH, 1).reshape(len(windows), WIDTH - REACH + 1, -1)
    hidden = patches @ net.kernel + net.kernel_bias
    best = hidden.argmax(1)
    pooled = np.maximum(np.take_along_axis(hidden, best[:, None], 1)[:, 0], 0)
    return patches, best, pooled, 1 / (1 + np.exp(-(pooled @ net.output[:-1] + net.output[-1])))


def train_network(windows: np.ndarray, labels: np.ndarray, recall: float = 0.98, alarms: float = 0.002, steps: int = 400, seed: int = 5) -> Network | None:
    """Fit the network to labelled windows; a quarter of them calibrates the threshold.

    The threshold finds at least ``recall`` of the held-back secrets. Where that leaves
    a choice, it is the lowest with false alarms on at most a share ``alarms`` of the
    rest, so that unknown formats are found too. None when either class has fewer than eight cases.
    """
    if min(labels.sum(), (~labels).sum()) < 8:
        return None
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (256, CHANNELS)), rng.normal(0, 0.2, (REACH * CHANNELS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    held = np.arange(len(labels)) % 4 == 0
    pools = [np.flatnonzero(~held & (labels == kind)) for kind in (True, False)]
    if not len(pools[0]) or not len(pools[1]) or not labels[held].any():
        return None
    for step in range(1, steps + 1):
        some = np.concatenate([rng.choice(pool, 32) for pool in pools])
        patches, best, pooled, chance = _forward(Network(*weights, 0.5), windows[some])
        error = (chance - labels[some]) / len(some)
        back = error[:, None] * weights[3][:-1] * (pooled > 0)
        chosen = patches[np.arange(len(some))[:, None], best]  # case, filter, patch
        kernel = np.einsum("cf,cfp->pf", back, chosen)
        embedding = np.zeros_like(weights[0])
        at = windows[some][np.arange(len(some))[:, None, None], best[:, :, None] + np.arange(REACH)]
        patch = np.einsum("cf,pf->cfp", back, weights[1]).reshape(*back.shape, CHANNELS, REACH)
        np.add.at(embedding, at, patch.transpose(0, 1, 3, 2))
        output = np.append(pooled.T @ error, error.sum())
        for w, g, m in zip(weights, (embedding, kernel, back.sum(0), output), moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            w -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    chances = _forward(Network(*weights, 0.5), windows[held])[-1]
    least = np.quantile(chances[labels[held]], 1 - recall, method="lower")
    quiet = np.quantile(chances[~labels[held]], 1 - alarms, method="higher") if not labels[held].all() else least
    return Network(*weights, float(min(least, max(quiet, 0.5))))


def made_up_tokens(rng: np.random.Generator, words: np.ndarray, secret: bool, formats: list[str] | None = None) -> str:
    """A random credential of one of the formats, or a harmless name of words and numbers."""
    if secret:
        start, size, characters = FORMATS[str(rng.choice(formats or list(FORMATS)))]
        return start + "".join(rng.choice(list(characters), size))
    some, number, join = list(rng.choice(words, rng.integers(2, 6))), str(rng.integers(1, 10 ** rng.integers(1, 9))), str(rng.choice(list("-_/")))
    if rng.random() < 0.2:  # such as a name with a date and time
        some = [some[0], *map(str, rng.integers(1, 10**6, 3))]
    if rng.random() < 0.3:
        some = [word.title() for word in some]
        join = "" if rng.random() < 0.5 else join
    some.insert(rng.integers(len(some) + 1), number)
    return join.join(some)


def labelled_windows(secrets: list[str], harmless: list[str], texts: list[str], cases: int, formats: list[str] | None = None, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows over known and made-up tokens, each set into a piece of plain text, and their labels.

    Half of each kind is made up, all of it where the corpus gives no examples.
    """
    rng = np.random.default_rng(seed)
    words = np.array(sorted({word for text in texts for word in re.findall("[a-z]{2,12}", text)}) or ["file", "page", "image", "report", "version", "item"])
    windows, labels = [], []
    for known, label in ((secrets, True), (harmless, False)):
        for case in range(cases):
            token = known[rng.integers(len(known))] if known and case % 2 else made_up_tokens(rng, words, label, formats)
            if label and case % 3 == 0:  # formats that are not listed may be shorter
                token = token[: rng.integers(18, 40)]
            text = texts[rng.integers(len(texts))] if texts else ""
            before = text[: len(text) // 2] + str(rng.choice([" ", "\n", "'", '"', "=", ": ", "("]))
            places = _places(len(before), len(before) + len(token))
            windows.append((before + token + " " + text[len(text) // 2 :], int(rng.choice(places)), 0))
            labels.append(label)
    return _windows(windows), np.array(labels, bool)


def learn_secrets(docs: DataFrame, rows: int = 20_000, cases: int = 2_000) -> Network | None:
    """Train on about ``rows`` documents, those with the least hash of ``doc_id`` and ``text``.

    At most ``cases`` secrets, harmless tokens (parts of web and mail addresses) and
    pieces of plain text are taken from them.
    """
    key = F.xxhash64(F.lit(3), "doc_id", "text")
    last = docs.select(key.alias("key")).orderBy("key").limit(rows).agg(F.max("key")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0):
                text = value.as_py()
                sure = pattern_findings(text)
                for start, kind, end in sure:
                    found.append(("secret", ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]))
                for address in ADDRESS.finditer(text):
                    found += [("harmless", address[0][a:b]) for a, b in _candidates(address[0], pattern_findings(address[0]))]
                if not sure and not _candidates(text, sure):
                    middle = len(text) // 2
                    found.append(("text", text[max(0, middle - WIDTH) : middle + WIDTH]))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([w for _, w in found], pa.string())], ["kind", "example"])

    # a share of the documents goes to the tasks that hold them, so no text is shuffled
    found = docs.where(key <= F.lit(last)).where("text IS NOT NULL").select("text").mapInArrow(run, "kind string, example string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("example"), "example")
    kept = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= cases).orderBy("kind", "place").collect()
    secrets, harmless, texts = ([row.example for row in kept if row.kind == kind] for kind in ("secret", "harmless", "text"))
    return train_network(*labelled_windows(secrets, harmless, texts, cases))


def learned_findings(text: str, candidates: list[tuple[int, int]], network: Network) -> list[tuple[int, int]]:
    """The candidates that the network takes for secrets, by the mean over each one's windows."""
    kept = []
    for first in range(0, len(candidates), 500):
        some = candidates[first : first + 500]
        places = [_places(a, b) for a, b in some]
        chance = np.concatenate([_forward(network, _windows(part))[-1] for part in _parts([(text, at, 0) for own in places for at in own])])
        mean = np.add.reduceat(chance, np.cumsum([0, *map(len, places[:-1])])) / [len(own) for own in places]
        kept += [span for span, p in zip(some, mean, strict=True) if p >= network.threshold]
    return kept


def _parts(cases: list, size: int = 1000) -> list[list]:
    return [cases[at : at + size] for at in range(0, len(cases), size)]


def scan_secrets(docs: DataFrame, network: Network | None, text: str = "text", mask: str | None = None) -> DataFrame:
    """Append a struct column ``secrets`` to every row.

    It holds counts by pattern, ``base_sha256`` over the pattern findings,
    ``spans`` (all findings as ``kind:start:end``, in code points) and, with a
    ``mask``, ``redacted``: the text with every finding replaced by it. NULL and
    empty texts have no findings; without a network only patterns count.
    """
    position = len(docs.columns)
    names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "redacted")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())

    def written(found: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position)
            base = [pattern_findings(value.as_py() or "") for value in texts]
            extra: list[list[tuple[int, int, int]]] = [[] for _ in base]
            if network is not None:
                for i, value in enumerate(texts):
                    text = value.as_py() or ""
                    extra[i] = [(a, 3, b) for a, b in learned_findings(text, _candidates(text, base[i]), network)]
            rows = []
            for value, sure, more in zip(texts, base, extra, strict=True):
                every, redacted = sorted(sure + more), value.as_py()
                if mask is not None and every:
                    parts, last = [], 0
                    for start, _, end in every:
                        if start >= last:
                            parts += [redacted[last:start], mask]
                        last = max(last, end)
                    redacted = "".join([*parts, redacted[last:]])
                count = [sum(kind == k for _, kind, _ in sure) for k in range(3)]
                rows.append((*count, hashlib.sha256(written(sure).encode()).hexdigest(), written(every), redacted if mask is not None else None))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            secrets = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(names))
            yield pa.RecordBatch.from_arrays([*batch.columns[:position], secrets], [*batch.schema.names[:position], "secrets"])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema]
    added = "secrets struct<n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,redacted:string>"
    return docs.select("*", docs[text].alias("secrets")).mapInArrow(run, ", ".join([*fields, added]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts and places."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return scan_secrets(docs, learn_secrets(docs)).select(
        "doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex", "secrets.base_sha256", "secrets.spans")
