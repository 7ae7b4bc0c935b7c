"""Remove every long string that also occurs elsewhere in a corpus.

A byte is removed when a string of ``length`` bytes that starts anywhere else, in
any document, covers it. Strings that can be equal meet first: each is filed
under the least hash of the short grams inside it, so equal strings share a
group and neighbouring ones stay together as one span of text. Groups then form
shards, each sorted into a suffix array whose common prefixes show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.suffix_array import common_prefixes, suffix_array
from featurelake.llm.textbytes import BASE, blocks, byte_hashes, byte_values, mix, stored, text_column
from featurelake.session import read_table

LENGTH = 200
#: Bytes of the grams whose least hash files a string.
GRAM = 32
#: Most strings in a span; only text with a short period reaches it.
SPAN = 4096
SHARD_BYTES = 1 << 20
#: Groups with more distinct text than this are counted string by string instead.
GROUP_BYTES = 8 << 20


def _least_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams and, for each string of ``length`` bytes, the least of its grams."""
    h, size = byte_values(data), 1
    while size < GRAM:
        h = h[:-size] * np.uint64(BASE + 2 * size) + h[size:]
        size *= 2
    grams = h = mix(h)
    size, wanted = 1, length - GRAM + 1
    while 2 * size <= wanted:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return grams, np.minimum(h[: len(h) - (wanted - size)], h[wanted - size :])


def _has_twice(grams: np.ndarray, least: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: int) -> np.ndarray:
    """Whether the least gram of a span stands at two places in it, as in text with a short period."""
    k = np.arange(wanted)
    value = least[start][:, None]
    first = start + (grams[start[:, None] + k] == value).argmax(1)
    last = end + wanted - 2 - (grams[end[:, None] + wanted - 2 - k] == value).argmax(1)
    return first < last


def _spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of strings filed alike: ``row``, first ``start``, ``size`` (strings), ``anchor`` and ``content``
    hashes, and whether a span may repeat strings by itself (``twice``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for block in blocks(text_column(batch, "text")):
                if len(block.data) < length:
                    continue
                grams, least = _least_hashes(block.data, length)
                row_of = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
                inside = row_of[: len(least)] == row_of[length - 1 :]
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (row_of[1 : len(least)] != row_of[: len(least) - 1]) | ~inside[:-1]
                at = np.arange(len(least))
                first = np.maximum.accumulate(np.where(new, at, 0))
                start = np.flatnonzero((new | ((at - first) % SPAN == 0)) & inside)
                size = np.minimum(np.diff(np.append(start, len(least))), SPAN)
                total = np.concatenate(([0], np.cumsum(inside)))
                size = total[start + size] - total[start]
                own = row_of[start]
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[block.first + own]), pa.array(start - block.offsets[own]), pa.array(size.astype(np.int32)),
                    pa.array(least[start].view(np.int64)),
                    pa.array(byte_hashes(block.data, start, start + size + length - 1).view(np.int64)),
                    pa.array(_has_twice(grams, least, start, start + size, length - GRAM + 1)),
                ], ["row", "start", "size", "anchor", "content", "twice"])

    return docs.select("row", "text").mapInArrow(run, "row long, start long, size int, anchor long, content long, twice boolean")


def _repeats_in_shard(texts: list[bytes], sizes: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Which strings of a shard occur twice or more; one flag per byte of the joined texts."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    weight = np.where(np.arange(len(joined)) - begin[owner] < sizes[owner], copies[owner], 0)
    text = joined + np.uint8(1)  # UTF-8 never holds 255
    array = suffix_array(text)
    group = np.cumsum(common_prefixes(text, array)[array] < length)
    found = np.bincount(group, weight[array]) >= 2
    out = np.zeros(len(joined), bool)
    out[array] = found[group]
    return out & (weight > 0)


def _sorted_shards(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of each distinct span text, as ranges ``[begin, end)`` of string numbers."""

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        anchor, content, size, copies, text = zip(*rows, strict=True)
        flags = _repeats_in_shard(list(text), np.array(size), np.array(copies), length).astype(np.int8)
        edges = np.diff(np.concatenate(([0], flags, [0])))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        starts = np.cumsum([0, *map(len, text)])
        own = np.searchsorted(starts, begin, "right") - 1
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(anchor)[own], pa.int64()), pa.array(np.array(content)[own], pa.int64()), pa.array(np.array(size)[own], pa.int32()),
            pa.array(begin - starts[own]), pa.array(end - starts[own])], ["anchor", "content", "size", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= SHARD_BYTES and row[0] != shard[-1][0]:
                    yield judge(shard)
                    shard, held = [], 0
                shard.append(row)
                held += len(row[4])
        if shard:
            yield judge(shard)

    dealt = texts.select("anchor", "content", "size", "copies", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, content long, size int, begin long, end long")


def _counted_strings(texts: DataFrame, length: int) -> DataFrame:
    """The same ranges for groups too large for a shard: every string is counted by itself."""
    each = texts.select("anchor", "content", "size", "copies", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("size")), lambda i: F.sha2(F.substring(F.col("bytes"), i, F.lit(length)), 256))).alias("begin", "string"))
    often = each.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1")
    return each.join(often, "string", "left_semi").select(
        "anchor", "content", "size", F.col("begin").cast("long").alias("begin"), (F.col("begin") + 1).cast("long").alias("end"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges covered by repeated strings: ``row`` and a list ``ranges`` of ``begin`` and ``end``.

    ``docs`` has a long ``row`` and ``text``. Rows that share a number must have
    equal texts; they still count as several documents.
    """
    filed = Window.partitionBy("anchor").orderBy("content")
    shared = _spans(docs, length).withColumn("_before", F.lag("start").over(filed)).withColumn("_after", F.lead("start").over(filed))
    shared = shared.where("twice OR _before IS NOT NULL OR _after IS NOT NULL").drop("twice", "_before", "_after")
    live = stored(shared, "spans")
    distinct = live.groupBy("anchor", "content", "size").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start")).alias("at"))
    group = Window.partitionBy("anchor")
    distinct = stored(distinct.withColumn("large", F.sum(F.col("size") + length - 1).over(group) > GROUP_BYTES)
                      .withColumn("equal", (F.count(F.lit(1)).over(group) == 1) & (F.col("copies") > 1)), "distinct")
    # copies of one text and nothing else: every string in it is repeated, and there is nothing to sort
    copied = distinct.where("equal").select("anchor", "content", "size", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end"))
    wanted = distinct.where("NOT equal").groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("anchor", "content", "size", "copies", "large", "at.start")).alias("spans"))
    one_each = docs.select("row", F.encode("text", "UTF-8").alias("_bytes")).join(wanted, "row").dropDuplicates(["row"])
    texts = stored(one_each.select(F.explode(F.transform("spans", lambda s: F.struct(
        s.anchor.alias("anchor"), s["content"].alias("content"), s["size"].alias("size"), s.copies.alias("copies"), s.large.alias("large"),
        F.substring(F.col("_bytes"), (s.start + 1).cast("int"), s["size"] + length - 1).alias("bytes")))).alias("s")).select("s.*"), "texts")
    found = _sorted_shards(texts.where("NOT large"), length).unionByName(_counted_strings(texts.where("large"), length)).unionByName(copied)
    return (live.join(found, ["anchor", "content", "size"])
            .select("row", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end") + length - 1).alias("end"))
            .groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_bytes: bool = True) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_bytes``.

    Strings are judged on the input, not on what is left. NULL and empty texts
    have no bytes; repeated rows repeat each other, so all their strings go.
    ``kept_bytes`` may end inside a character and is NULL unless ``with_bytes``.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    ranges = repeated_ranges(rows.where(F.octet_length("text") >= length), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, merged = (text.as_py() or "").encode(), []
                if found.is_valid:
                    spans = found.values.flatten()
                    order = np.argsort(spans[0].to_numpy())
                    begin, end = spans[0].to_numpy()[order], np.maximum.accumulate(spans[1].to_numpy()[order])
                    new = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
                    merged = list(zip(begin[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True))
                kept, last = [], 0
                for begin, end in merged:
                    kept.append(data[last:begin])
                    last = end
                left = b"".join([*kept, data[last:]])
                out.append((len(data), len(data) - len(left), len(merged), hashlib.sha256(left).hexdigest(), left if with_bytes else None))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` once strings of 200 bytes that occur twice are gone."""
    return remove_repeats(read_table(spark, root, "documents"), with_bytes=False).drop("kept_bytes")
