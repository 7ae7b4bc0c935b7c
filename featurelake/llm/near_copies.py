"""Group near-copies of documents with an LSH forest and exact confirmation.

Each document's word shingles give one MinHash signature per tree. Sorting a
tree's signatures puts similar documents side by side; neighbours with a long
common prefix are candidates, and where a region of the order is crowded the
prefix must be longer (Bawa, Condie and Ganesan, "LSH Forest", 2005). Candidates
form clusters, in which links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.textbytes import blocks, shingles, span_hashes, stored, text_column, words
from featurelake.operators.graph import connected_components
from featurelake.session import read_table

TREES = 20
#: Hash values in a signature, and how many neighbours must share: the least number, and one more for each crowded level.
DEPTH, LEAST_DEPTH = 6, 4
CROWDED = 1000
#: Shingles compared in one block. A larger cluster is first compared along every tree's order, which joins most of it;
#: then all documents outside its largest class are compared with the whole cluster, block by block.
BLOCK_SHINGLES = 2_000_000
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = np.random.default_rng(12).integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)


def _signature(own: np.ndarray) -> bytes:
    """The least of each hash function over a set, big-endian so that bytes sort as numbers do."""
    low = (own >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for part in range(0, len(low), 4096):
        np.minimum(out, ((low[part : part + 4096] ^ _MASKS[:, None]) * _FACTORS[:, None]).min(1), out=out)
    return out.astype(">u4").tobytes()


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: number of distinct shingles, a hash of the set, and the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch, "text")):
                hashes, first = words(block)
                sets = [shingles(hashes[a:b], size) for a, b in zip(first[:-1], first[1:], strict=True)]
                ends = np.cumsum([len(s) for s in sets])
                begins = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(sets)), pa.array(ends - begins),
                    pa.array(span_hashes(np.concatenate(sets), begins, ends).view(np.int64)),
                    pa.array([_signature(s) if len(s) else None for s in sets], pa.binary())], ["doc_id", "n_shingles", "content", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, content long, signature binary")


def _neighbours(ordered: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours in a tree's order that share enough of their signatures."""
    last_key, last_id = np.zeros((1, DEPTH + 1), np.uint32), np.zeros(1, np.int64)
    for batch in ordered:
        if not batch.num_rows:
            continue
        own = np.array([np.frombuffer(k, np.uint32) for k in batch.column(1).to_pylist()])
        keys = np.concatenate((last_key, np.column_stack((batch.column(0).to_numpy().astype(np.uint32) + 1, own))))
        ids = np.concatenate((last_id, batch.column(2).to_numpy()))
        shared = (keys[1:] == keys[:-1]).cumprod(1).sum(1) - 1
        wanted = np.full(len(shared), LEAST_DEPTH)
        for depth in range(LEAST_DEPTH, DEPTH):
            region = np.cumsum(shared < depth)
            wanted[np.bincount(region)[region] > CROWDED * (depth - LEAST_DEPTH + 1)] = depth + 1
        near = shared >= wanted
        yield pa.RecordBatch.from_arrays([pa.array(ids[:-1][near]), pa.array(ids[1:][near])], ["a", "b"])
        last_key, last_id = keys[-1:], ids[-1:]


def _linked(sets: list[np.ndarray], known: list[int], percent: int) -> np.ndarray:
    """For each set, the first set of its class; sets of at least ``percent`` similarity share a class.

    Sets with one ``known`` class are linked already. One set is compared with all others of fitting size at a time. Sets of the
    largest class are skipped, since its links to others show from their side.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    values, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    label, done = np.unique(known, return_inverse=True)[1][order], np.zeros(len(sets), bool)
    marked = np.zeros(len(values), np.int64)
    while True:
        largest = np.bincount(label).argmax()
        waiting = np.flatnonzero(~done & (label != largest))
        if not len(waiting):
            break
        for x in waiting[: max(1, len(waiting) // 4)]:
            done[x] = True
            low = np.searchsorted(sizes * 100, percent * sizes[x])
            high = np.searchsorted(sizes * percent, 100 * sizes[x], "right")
            own = tokens[begins[x] : ends[x]]
            marked[own] = 1
            common = np.add.reduceat(marked[tokens[begins[low] : ends[high - 1]]], begins[low:high] - begins[low])
            marked[own] = 0
            near = 100 * common >= percent * (sizes[low:high] + sizes[x] - common)
            joined = np.unique(label[low:high][near])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, label, order)
    out = np.empty(len(sets), np.int64)
    out[order] = first[label]
    return out


def _confirmed(clustered: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each group of rows (``part``, ``place``, ``doc_id``, ``known``, ``text``).

    Groups whose rows have a ``place`` may be of any size and are compared in
    overlapping blocks in that order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        known: list[int] = []
        sets: list[np.ndarray] = []
        held, part = 0, None

        def links() -> pa.RecordBatch:
            first = _linked(sets, known, percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            all_ids = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(all_ids), pa.array(all_ids[first])], ["a", "b"])

        for batch in batches:
            parts, places, keys, classes = (batch.column(c).to_pylist() for c in range(4))
            for block in blocks(text_column(batch, "text")):
                hashes, at = words(block)
                for i in range(block.first, block.last):
                    if parts[i] != part or (places[i] and held > BLOCK_SHINGLES):
                        if ids:
                            yield links()
                        keep = len(ids) // 2 if parts[i] == part else len(ids)
                        ids, known, sets = ids[keep:], known[keep:], sets[keep:]
                        held, part = sum(map(len, sets)), parts[i]
                    own = shingles(hashes[at[i - block.first] : at[i - block.first + 1]], size)
                    if ids and ids[-1] == keys[i] and np.array_equal(sets[-1], own):
                        continue
                    ids.append(keys[i])
                    known.append(classes[i])
                    sets.append(own)
                    held += len(sets[-1])
        if ids:
            yield links()

    return (clustered.select("part", "place", "doc_id", "known", "text").repartition("part").sortWithinPartitions("part", "place", "doc_id")
            .mapInArrow(run, "a long, b long"))


def _classes(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("least_id"), "component")


def _rest_of_large(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Blocks that compare each document outside a cluster's largest class with the whole cluster.

    The cluster is dealt into blocks of about half of ``BLOCK_SHINGLES``, and so
    are the documents outside; every block of one meets every block of the other.
    """
    known = members.join(classes.withColumnRenamed("least_id", "doc_id"), "doc_id", "left").select(
        "doc_id", "cluster", "n_shingles", F.coalesce("component", "doc_id").alias("known"))
    sizes = known.groupBy("cluster", "known").agg(F.sum("n_shingles").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("n"))

    def number(n: Column) -> Column:
        return F.ceil(2 * n / BLOCK_SHINGLES)

    dealt = known.join(sizes.where("n > main.n").select(
        "cluster", F.col("main.known").alias("main"), number(F.col("n")).alias("all"), number(F.col("n") - F.col("main.n")).alias("outside")), "cluster")

    def block(own: str, other: str) -> Column:
        chosen = F.pmod(F.xxhash64("doc_id"), own).alias(own)
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(other) - 1), lambda i: F.struct(chosen, i.alias(other)).alias("block"))

    def placed(rows: DataFrame, blocks_of: Column) -> DataFrame:
        return rows.select("doc_id", "known", "cluster", F.explode(blocks_of).alias("block")).select(
            "doc_id", "known", F.xxhash64("cluster", "block.all", "block.outside").alias("part"), F.lit(b"").alias("place"))

    return placed(dealt, block("all", "outside")).unionByName(placed(dealt.where("known != main"), block("outside", "all")))


def near_copy_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the similarity of their shingle sets is at least
    ``percent`` hundredths; ``component_id`` is the least ``doc_id`` reachable
    over links and ``kept`` marks that document. Words are lower-cased (A-Z) and
    split at ASCII white space; a text of fewer words than a shingle has is one
    shingle. NULL and empty texts are linked with nothing. Equal sets are
    compared once. Repeated rows get equal results.
    """
    signed = stored(_signatures(docs, words_per_shingle), "signatures")
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content", "n_shingles").agg(
        F.min(F.struct("doc_id", "signature")).alias("least")).select("content", "n_shingles", "least.*")
    sets = stored(sets, "sets")
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    keyed = sets.select("doc_id", "signature", tree).select(
        "tree", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("key"), "doc_id")
    ordered = (keyed.repartitionByRange("tree", F.substring("key", 1, 4 * LEAST_DEPTH)).sortWithinPartitions("tree", "key", "doc_id"))
    clusters = stored(connected_components(ordered.mapInArrow(_neighbours, "a long, b long")), "clusters")

    members = stored(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        sets.select("doc_id", "n_shingles", "signature"), "doc_id"), "members")
    large = members.groupBy("cluster").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > BLOCK_SHINGLES).select("cluster")
    whole = members.join(large, "cluster", "left_anti").select("doc_id", F.struct("cluster", F.lit(0).alias("tree")).alias("part"), F.lit(b"").alias("place"))
    in_large = members.join(large, "cluster", "left_semi")
    along = in_large.select("doc_id", "cluster", "signature", tree).select(
        "doc_id", F.struct("cluster", "tree").alias("part"), F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("place"))
    places = whole.unionByName(along).select("doc_id", F.col("doc_id").alias("known"), F.xxhash64("part.cluster", "part.tree").alias("part"), "place")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    links = stored(_confirmed(texts.join(places, "doc_id"), words_per_shingle, percent).where("a != b"), "links")
    classes = _classes(links)
    rest = stored(_rest_of_large(in_large, classes), "rest")
    if not rest.isEmpty():
        classes = _classes(links.unionByName(_confirmed(texts.join(rest, "doc_id"), words_per_shingle, percent)))

    one_each = sets.select("content", "n_shingles", F.col("doc_id").alias("least_id")).join(classes, "least_id", "left").select(
        F.col("content").alias("_content"), F.col("n_shingles").alias("_n"), F.coalesce("component", "least_id").alias("_component"))
    found = signed.join(one_each, (F.col("content") == F.col("_content")) & (F.col("n_shingles") == F.col("_n")), "left")
    component = F.coalesce("_component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all rows of ``documents``: 3-word shingles, similarity of at least 0.85."""
    return near_copy_groups(read_table(spark, root, "documents"), words_per_shingle=3, percent=85)
