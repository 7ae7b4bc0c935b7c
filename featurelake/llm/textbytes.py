"""Vectorised access to Arrow text columns: byte blocks and word hashes.

Python tasks here work on the UTF-8 bytes of many documents at once. Blocks are
bounded by bytes, so memory does not follow the number or length of rows; only a
single document longer than the bound makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurelake.session import scratch_path

BLOCK_BYTES = 1 << 20
#: Odd multiplier of the positional hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Block(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a column as one byte array."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column as 64-bit-offset text, with NULL as the empty text."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()), "")


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Consecutive rows of ``text_column`` in blocks of about ``limit`` bytes."""
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal content gives equal hashes anywhere."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values))[: len(values)], out=total[1:])
    back = powers(BASE_INVERSE, len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case."""
    return np.frombuffer(data.tobytes().translate(LOWER), np.uint8)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words (split at ASCII white space and at row ends)."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a word never runs on into the next row
    edges = offsets[1:-1]
    joined = inside[edges] & inside[edges + 1]
    begins[edges[joined]] = True
    ends[edges[joined]] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block and, for each row, the index of
    its first word (one more entry ends the last row)."""
    data = lowered(block.data)
    starts, ends = word_spans(data, block.offsets)
    return byte_hashes(data, starts, ends), np.searchsorted(starts, block.offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle, no words none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(mix(out))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs at most the step that was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
