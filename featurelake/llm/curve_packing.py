"""Pack documents that resemble each other into the same fixed-length sequences.

Every document becomes a hashed vector of its tokens, projected to a few
dimensions. A Hilbert curve through that space gives an order in which neighbours
resemble each other. Documents are laid end to end in this order and cut into
sequences of ``max_tokens`` ids, so no sequence is padded; what is left over at the
end becomes sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.textbytes import blocks, stored, text_column
from featurelake.llm.token_ids import ranges, token_ids
from featurelake.session import read_table

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 4096
END_ID = 2
DIMENSIONS = 3
#: Bits of the Hilbert key for each dimension.
BITS = 10
#: Size of the hashed token vectors before their projection.
HASHED = 1 << 14
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def token_directions(dimensions: int = DIMENSIONS) -> np.ndarray:
    """The projection of each entry of a hashed token vector: fixed random directions."""
    return np.random.default_rng(11).standard_normal((HASHED, dimensions))


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of integer points (one a row, each value below ``2 ** bits``) along a Hilbert curve.

    Skilling, "Programming the Hilbert curve" (2004): undo the rotations of all
    finer cells from the top bit down, then read the Gray code across dimensions.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def tokenize_and_place(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, ``end_id`` last, and its ``point`` among all documents.

    The point is the mean direction of the document's tokens. NULL and empty texts
    hold only ``end_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, directions = token_ids(tokenizer_file), token_directions()
        for batch in batches:
            for block in blocks(text_column(batch, "text")):
                ids, starts = vocabulary.encode(block, end_id)
                sizes = np.diff(starts)
                hashed = (ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(18)
                points = np.add.reduceat(directions[hashed], starts[:-1]) / sizes[:, None]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, len(sizes)),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids)),
                    pa.array(sizes, pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), DIMENSIONS).cast(pa.list_(pa.float64())),
                ], ["doc_id", "ids", "doc_tokens", "point"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, doc_tokens long, point array<double>")


def lay_along_curve(placed: DataFrame) -> DataFrame:
    """Where each document begins when all are laid end to end along the curve: ``_row``, ``begin``.

    Each dimension is spread evenly by its mean and deviation over all documents.
    Equal points, such as copies, follow each other in a random order, so that a
    large group of them is split over several tasks.
    """
    axes = [F.col("point")[k] for k in range(DIMENSIONS)]
    spread = placed.agg(*[f(axis) for axis in axes for f in (F.avg, F.stddev_pop)]).first()
    mean, deviation = np.array([x or 0.0 for x in spread[::2]]), np.array([x or 1.0 for x in spread[1::2]])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column("point").flatten()).reshape(-1, DIMENSIONS)
            even = 1 / (1 + np.exp(-1.7 * (points - mean) / deviation))
            key = hilbert_key(np.minimum(even * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("doc_tokens"), pa.array(key)], ["_row", "doc_tokens", "key"])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = 0
        for batch in batches:
            ends = used + np.cumsum(np.asarray(batch.column("doc_tokens")))
            begins = ends - np.asarray(batch.column("doc_tokens"))
            used = int(ends[-1]) if len(ends) else used
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("part"), pa.array(begins), pa.array(ends)],
                                             ["_row", "part", "begin", "end"])

    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = placed.select("_row", "doc_tokens", "point").mapInArrow(keys, "_row long, doc_tokens long, key long").withColumn("tie", F.xxhash64("_row"))
    order = order.repartitionByRange(parts, "key", "tie").sortWithinPartitions("key", "tie").withColumn("part", F.spark_partition_id())
    order = stored(order.select("_row", "doc_tokens", "part").mapInArrow(running, "_row long, part int, begin long, end long"), "order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each shuffle partition
    parts = order.groupBy("part").agg(F.max("end").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    return order.join(F.broadcast(parts), "part").select("_row", (F.col("begin") + F.col("shift")).alias("begin"))


def sequence_ends(total: int, max_tokens: int) -> np.ndarray:
    """Ends of the sequences behind the last full one: the rest as falling powers of two."""
    rest = total % max_tokens
    return total - rest + np.cumsum([1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1] or [0])


def pack_along_curve(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenise documents and pack neighbours on the curve; one row per piece, with its ``ids`` and
    their checksum.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_file``
    defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Documents are cut where a sequence ends, so a long one runs over several. A NULL
    or empty text is one id, repeated rows are packed each, and an empty table gives
    no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    placed = stored(tokenize_and_place(docs, path).withColumn("_row", F.monotonically_increasing_id()), "tokens")
    total = placed.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    last = sequence_ends(total, max_tokens)
    full = total // max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, sizes = np.asarray(batch.column("begin")), np.asarray(batch.column("doc_tokens"))
            rows: list[tuple[int, int, int, int, int]] = []
            for at, (begin, size) in enumerate(zip(begins.tolist(), sizes.tolist(), strict=True)):
                here, end = begin, begin + size
                while here < end:
                    sequence, edge = here // max_tokens, (here // max_tokens + 1) * max_tokens
                    first = here - here % max_tokens
                    if sequence == full:
                        k = int(np.searchsorted(last, here, "right"))
                        sequence, edge, first = full + k, int(last[k]), int(last[k - 1]) if k else first
                    stop = min(end, edge)
                    rows.append((at, here - begin, stop - here, sequence, here - first))
                    here = stop
            at, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
            ids = batch.column("ids")
            place = np.asarray(ids.offsets)[at] + start
            flat = np.asarray(ids.values)
            flat = flat[ranges(place, length)]
            edges = np.concatenate(([0], np.cumsum(length)))
            sums = [zlib.crc32(flat[a:b]) for a, b in pairwise(edges.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(at)), *map(pa.array, (start, length)), pa.array(sums, pa.int64()), pa.array(sizes[at]),
                *map(pa.array, (sequence, offset)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat))],
                [field.split()[0] for field in PIECES.split(", ")])

    return placed.drop("point").join(lay_along_curve(placed), "_row").mapInArrow(
        cut, PIECES)


def documents_along_curve(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every piece of ``documents``, packed with similar documents."""
    return pack_along_curve(read_table(spark, root, "documents")).drop("ids")
