"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``max_tokens`` ids. Pieces are dealt evenly
over groups of bounded size, and each group is packed by bin completion: the
largest piece opens a sequence, undominated fillings of the rest of it are
enumerated, and branch and bound drops partial packings that waste more than the
best packing known allows (Korf, "A New Algorithm for Optimal Bin Packing", 2002).
"""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.textbytes import blocks, stored, text_column
from featurelake.llm.token_ids import ranges, token_ids
from featurelake.session import read_table

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 4096
END_ID = 1
#: Pieces packed together; every group may leave one sequence partly filled.
GROUP_PIECES = 20_000
#: Fillings that the search may try in a group beyond a few for each sequence.
EFFORT = 10_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def tokenize(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document: its ids, then ``end_id``, cut only where they exceed ``max_tokens``.

    A NULL or empty text is the single id ``end_id``.
    """
    names = [field.split()[0] for field in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = token_ids(tokenizer_file)
        for batch in batches:
            for block in blocks(text_column(batch, "text")):
                ids, offsets = vocabulary.encode(block, end_id)
                pieces = -(-np.diff(offsets) // max_tokens)
                piece = ranges(np.zeros_like(pieces), pieces)
                start = piece * max_tokens
                edges = np.append(np.repeat(offsets[:-1], pieces) + start, offsets[-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in pairwise(edges.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(block.first + np.repeat(np.arange(len(pieces)), pieces))), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(np.diff(edges)), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Best-fit decreasing: each length, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set when some open sequence has room for exactly r more
    for length in np.sort(lengths)[::-1].tolist():
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(length)
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins


def _sums(lengths: list[int], room: int) -> Iterator[int]:
    """Sums of up to three of a few lengths that fit in ``room``, largest first."""
    one = two = three = 0
    for length in lengths:
        one |= 1 << length
    for length in lengths:
        two |= one << length
    for length in lengths:
        three |= two << length
    reachable = (one | two | three) & ((1 << (room + 1)) - 1)
    while reachable:
        top = reachable.bit_length() - 1
        yield top
        reachable ^= 1 << top


def _pairs(there: np.ndarray, target: int) -> list[int]:
    """The larger halves of up to three pairs of lengths that sum to ``target``, largest first."""
    half = (target + 1) // 2
    return (np.flatnonzero(there[half:target] & there[target - half : 0 : -1])[:-4:-1] + half).tolist()


def _fillings(stock: np.ndarray, room: int, slack: int, budget: list[int]) -> Iterator[tuple[int, ...]]:
    """Fillings that leave at most ``slack`` of ``room``, least waste and largest pieces first.

    A single piece of exactly ``room`` dominates every other filling. While even
    three pieces cannot fill the room, the largest one goes in first. Every sum
    that is tried costs one of ``budget``.
    """
    left = stock[: room + 1].copy()
    base: tuple[int, ...] = ()
    while True:
        lengths = np.flatnonzero(left[: room + 1])
        if not len(lengths):
            yield base
            return
        top = int(lengths[-1])
        if 3 * top >= room:
            break
        base, room = (*base, top), room - top
        left[top] -= 1
    there = left > 0
    for target in _sums(lengths.tolist(), room) if len(lengths) <= 64 else range(room, 0, -1):
        budget[0] -= 1
        if room - target > slack or budget[0] <= 0:
            return
        if target < len(left) and there[target]:
            yield (*base, target)
            if target == room:
                return
        pairs = [a for a in _pairs(there, target) if 2 * a != target or left[a] > 1]
        yield from ((*base, a, target - a) for a in pairs)
        if pairs:
            continue
        for a in lengths[lengths < target][:-13:-1].tolist():
            for b in _pairs(there, target - a):
                three = (a, b, target - a - b)
                if all(left[x] >= three.count(x) for x in three):
                    yield (*base, *three)
                    break
    yield base


def complete_bins(lengths: np.ndarray, size: int, effort: int = EFFORT) -> list[list[int]]:
    """Partition lengths (1 to ``size``) into few bins of at most ``size``.

    Best-fit decreasing gives the first incumbent. The search stops when the
    number of bins equals the bound ``ceil(sum / size)`` or ``effort`` is spent.
    """
    total, best = int(lengths.sum()), _best_fit(lengths, size)
    bound = math.ceil(total / size)
    budget = [effort + 4 * len(best)]
    while len(best) > bound and budget[0] > 0:
        allowed = (len(best) - 1) * size - total
        stock = np.bincount(lengths, minlength=size + 1)
        stack: list[tuple[int, Iterator[tuple[int, ...]], tuple[int, ...], int]] = []
        left, waste, options = len(lengths), 0, None
        while budget[0] > 0:
            if options is None:  # open a bin with the largest piece left
                if not left:
                    break
                top = int(np.flatnonzero(stock)[-1])
                stock[top] -= 1
                options = _fillings(stock, size - top, allowed - waste, budget)
            filling = next(options, None)
            budget[0] -= 1
            lost = size - top - sum(filling) if filling is not None else 0
            if filling is not None and waste + lost <= allowed:
                for length in filling:
                    stock[length] -= 1
                stack.append((top, options, filling, lost))
                left, waste, options = left - 1 - len(filling), waste + lost, None
                continue
            # fillings come by growing waste, so this bin cannot be closed within the bound
            stock[top] += 1
            if not stack:
                return best
            top, options, filling, lost = stack.pop()
            for length in filling:
                stock[length] += 1
            left, waste = left + 1 + len(filling), waste - lost
        if left:
            return best
        best = [[top, *filling] for top, _, filling, _ in stack]
    return best


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to pieces that have a ``length``.

    Pieces are dealt by a hash of their values over groups of about
    ``group_pieces``, so a group never follows a hot key. No piece is dropped.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    columns = pieces.columns

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        waiting = defaultdict(list)
        for at, length in enumerate(lengths.tolist()):
            waiting[length].append(at)
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, lengths_in in enumerate(complete_bins(lengths, max_tokens)):
            used = 0
            for length in lengths_in:
                at = waiting[length].pop()
                sequence[at], offset[at] = number, used
                used += length
        return group[columns].assign(sequence_id=(group["_group"].to_numpy().astype(np.int64) << 32) + sequence, offset=offset)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int"))
    return dealt.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenise documents and pack their pieces; one row per piece, with its ``ids``.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names. The ids of a sequence are those of its pieces by
    ``offset``. Repeated rows are packed each. Only lengths take part in the
    search for a packing; the ids join their places afterwards.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = stored(tokenize(docs, path, max_tokens).withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.select("_piece", "length"), max_tokens).select("_piece", "sequence_id", "offset")
    return pieces.join(stored(places, "places"), "_piece").drop("_piece")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every piece of ``documents`` in packed sequences of at most 4096 tokens.

    Lengths and checksums are those of the packed ids.
    """
    packed = pack_documents(read_table(spark, root, "documents").select("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(piece.values, "<i4") for piece in batch.column("ids")]
            found = {"length": pa.array([len(x) for x in ids], pa.int64()), "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())}
            names = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([found.get(name, batch.column(name)) for name in names], names)

    return packed.mapInArrow(run, packed.drop("ids").schema)
