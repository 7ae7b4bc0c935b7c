"""Line-first quality rules: drop bad lines, then documents that lose too much text.

Every line is judged by itself: sentence punctuation, navigation separators,
symbol noise, shouting, repetition and boilerplate phrases. Failing lines are
removed. A document is rejected when the removed lines held more than
``max_loss`` of its words, or when it fails the two document rules (too few
words, too many words in repeated 3-word windows).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featurelake.llm.textbytes import Block, blocks, byte_hashes, lowered, mix, text_column, word_spans
from featurelake.session import read_table

#: Phrases of site furniture and licence notices; a line of at most ``BOILERPLATE_WORDS`` words holding one fails.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "use cookies", "privacy policy", "terms of service", "terms of use",
    "click here", "read more", "sign up for", "subscribe to", "enable javascript", "lorem ipsum", "powered by",
)
BOILERPLATE_WORDS = 30
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_SENTENCE_MARK = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8)) | (np.arange(256) >= 0xE3)
_LINE_END = _SENTENCE_MARK | np.isin(np.arange(256), np.frombuffer(b":;\"')]", np.uint8))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_lines_removed long, n_words_removed long, clean_text string")


def _counts(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many true values lie between consecutive edges."""
    return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[edges])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _judge(block: Block, with_text: bool) -> dict[str, np.ndarray | list]:
    data, offsets = block.data, block.offsets
    rows = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    first_word = np.searchsorted(starts, offsets)
    word_row = np.repeat(np.arange(rows), np.diff(first_word))
    hashes = byte_hashes(data, starts, ends)

    # words inside 3-word windows that occur twice or more in their text
    in_repeat = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        own = word_row[2:] == word_row[:-2]
        window = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) + mix(word_row[2:].astype(np.uint64) + np.uint64(1))
        again = np.zeros(len(window), bool)
        again[own] = _repeated(window[own])
        for k in range(3):
            in_repeat[k : len(hashes) - 2 + k] |= again

    # lines: cut after each newline and at each row end; an empty row has no line
    cuts = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, offsets)))
    begin, end = cuts[:-1], cuts[1:]
    bare_end = end - ((data[end - 1] == 10) if len(end) else 0)
    line_row = np.searchsorted(offsets, begin, "right") - 1
    line_words = np.searchsorted(starts, cuts)
    n = np.diff(line_words)
    filled = n > 0
    line_key = byte_hashes(data, begin, bare_end) + mix(line_row.astype(np.uint64) + np.uint64(1))
    earlier = np.ones(len(begin), bool)
    earlier[np.unique(line_key, return_index=True)[1]] = False

    upper = _counts((data >= 65) & (data <= 90), cuts)
    lower = _counts((data >= 97) & (data <= 122), cuts)
    symbol = _IS_SYMBOL[data]
    symbols, bars = _counts(symbol, cuts), _counts(data == 124, cuts)
    repeats = _counts(in_repeat, line_words)
    last = np.full(len(begin), 46, np.uint8)
    last[filled] = data[ends[line_words[1:][filled] - 1] - 1]
    bad = (n >= 8) & ~_LINE_END[last] & (_counts(_SENTENCE_MARK[data], cuts) == 0)
    bad |= (bars >= 2) & (5 * bars > n)
    bad |= 10 * symbols > 3 * n
    bad |= (n >= 3) & (upper > 2 * lower)
    bad |= (n >= 10) & (2 * repeats > n)
    text = lowered(data).tobytes()
    for phrase in BOILERPLATE:
        at = text.find(phrase.encode())
        while at >= 0:
            line = int(np.searchsorted(cuts, at, "right")) - 1
            inside = at + len(phrase) <= cuts[line + 1]  # texts lie end to end: a phrase may not run into the next one
            bad[line] |= inside & (n[line] <= BOILERPLATE_WORDS)
            at = text.find(phrase.encode(), at + 1)
    bad &= filled

    character = (data & 0xC0) != 0x80
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    by_row = np.searchsorted(begin, offsets)
    clean: list[str | None] = [None] * rows
    if with_text:
        whole = data.tobytes()
        kept = [whole[b:e] for b, e in zip(begin[~bad], end[~bad], strict=True)]
        at = np.concatenate(([0], np.cumsum(~bad)))[by_row]
        clean = [b"".join(kept[a:b]).decode() for a, b in zip(at[:-1], at[1:], strict=True)]
    return {
        "n_words": np.diff(first_word), "word_chars": _counts(character & ~blank, offsets),
        "n_symbols": _counts(symbol, offsets), "n_dup_lines": _counts(earlier & filled, by_row),
        "n_repeat_words": _counts(in_repeat, first_word), "n_lines": _counts(filled, by_row),
        "n_lines_removed": _counts(bad, by_row),
        "n_words_removed": np.diff(np.concatenate(([0], np.cumsum(np.where(bad, n, 0))))[by_row]), "clean_text": clean,
    }


def measure_lines(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """Measure each row's text and remove its failing lines.

    Appends a struct column ``lines`` (see ``SCHEMA``) to every row, so columns
    of any name stay as they are. ``clean_text`` holds the text without failing
    lines, or NULL unless ``with_text``. NULL and empty texts have no words and
    no lines; repeated rows are measured one by one.
    """
    position = len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [_judge(b, with_text) for b in blocks(text_column(batch.select([position]), batch.schema.names[position]))]
            columns = {k: [v for p in parts for v in p[k]] if k == "clean_text" else np.concatenate([p[k] for p in parts])
                       for k in parts[0]}
            lines = pa.StructArray.from_arrays(
                [pa.array(v, pa.string() if k == "clean_text" else pa.int64()) for k, v in columns.items()], list(columns))
            yield pa.RecordBatch.from_arrays([*batch.columns[:position], lines], [*batch.schema.names[:position], "lines"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.select("*", docs[text].alias("lines")).mapInArrow(run, f"{fields}{', ' * bool(fields)}lines struct<{_nested(SCHEMA)}>")


def _nested(schema: str) -> str:
    return ", ".join(":".join(field.split()) for field in schema.split(", "))


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat: float = 0.5,
                    max_loss: float = 0.3, with_text: bool = True) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with
    more than ``max_repeat`` of their words in repeated 3-word windows. ``kept``
    is false for those and for texts whose failing lines hold more than
    ``max_loss`` of the words. ``clean_text`` is the text without failing lines,
    left out unless ``with_text``.
    """
    out = measure_lines(docs.select("doc_id", "text"), with_text=with_text).select("doc_id", "lines.*")
    base = (out.n_words < min_words) | (out.n_repeat_words > max_repeat * out.n_words)
    columns = ["doc_id", *MEASURES, base.alias("base_failed"),
               (~base & (out.n_words_removed <= max_loss * out.n_words)).alias("kept"),
               "n_lines", "n_lines_removed", "n_words_removed"]
    return out.select(*columns, *["clean_text"] * with_text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return judge_documents(read_table(spark, root, "documents")).drop("clean_text")
