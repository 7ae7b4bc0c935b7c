"""Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows are leaves. The leaves of each group form a tree in which up to three
neighbours share a parent, and the groups' roots form one more tree. The trees are
kept as records from a digest to its children, page by page: a page is a subtree of
``PAGE_LEVELS`` levels, which one task builds and later reads. To prove a row, a
request starts at the root, follows the digits of the row's rank down through the
records, and collects the children that it passes by.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.textbytes import stored
from featurelake.session import read_table

ARITY = 3
PAGE_LEVELS = 7
PAGE = ARITY**PAGE_LEVELS
RECORDS = "key string, page long, total long, digest string, children array<string>, top boolean"
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for NULL, else the UTF-8 length, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add the zero-based ``rank`` of each row within its ``key`` and the ``total`` of that key.

    Rows are sorted over all tasks and numbered inside each, so a key that holds most
    rows is spread like any other.
    """
    sorted_ = nodes.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
    sorted_ = stored(sorted_.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ranked")
    own = Window.partitionBy("key")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_.groupBy("key", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "key", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(own).alias("total"))
    return sorted_.join(parts, ["key", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _levels(tier: int) -> Column:
    """Levels of the tree of ``total`` leaves that lie in the pages of a tier (0 holds the leaves)."""
    depth = sum(((F.col("total") > ARITY**k).cast("int") for k in range(40)), F.lit(0))
    return F.least(F.greatest(depth - tier * PAGE_LEVELS, F.lit(0)), F.lit(PAGE_LEVELS))


def build_pages(nodes: DataFrame, tier: int) -> DataFrame:
    """Records of every page of a tier; ``top`` marks the page's root. A lone node is its own root, without children."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        records: list[tuple] = []
        for (key, page, total, levels), nodes in groupby(rows, itemgetter(0, 1, 2, 3)):
            level = [node[4] for node in nodes]
            children: list[list[str]] = [[]]
            for left in range(levels - 1, -1, -1):
                children = [level[at : at + ARITY] for at in range(0, len(level), ARITY)]
                level = [sha256("".join(some).encode()).hexdigest() for some in children]
                if left:
                    records += [(key, page, total, digest, some, False) for digest, some in zip(level, children, strict=True)]
            records.append((key, page, total, level[0], children[0], True))
            if len(records) >= 10_000:
                yield _batch(records)
                records = []
        if records:
            yield _batch(records)

    def _batch(records: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records, strict=True), kinds, strict=True)], names)

    paged = nodes.select("key", F.floor(F.col("rank") / PAGE).alias("page"), "total", _levels(tier).alias("levels"), "digest", "rank")
    return paged.repartition("key", "page").sortWithinPartitions("key", "page", "rank").mapInArrow(run, RECORDS)


def descend(records: DataFrame, above: DataFrame, requests: DataFrame, tier: int) -> DataFrame:
    """Give each request its ``path``: what stands left and right of it on each level, leaf first.

    ``above`` holds the root digest of each page with that root's own path and
    ``subroot``. A page's records are read first, then its requests stream past them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, top, upper, subroot, children = None, "", [], None, {}
        for batch in batches:
            names = ("key", "page", "kind", "digest", "children", "path", "subroot", "levels", "rank")
            found: list[tuple[int, list[tuple[str, str]], str | None]] = []
            for at, row in enumerate(zip(*[batch.column(name).to_pylist() for name in names], strict=True)):
                if row[:2] != page:
                    page, children = row[:2], {}
                kind, digest = row[2:4]
                if kind == 0:
                    top, upper, subroot = digest, [(step["left"], step["right"]) for step in row[5]], row[6]
                elif kind == 1:
                    children[digest] = row[4]
                else:
                    levels, rank = row[7:]
                    node, passed = top, []
                    for level in range(levels - 1, -1, -1):
                        some, digit = children[node], rank // ARITY**level % ARITY
                        passed.append(("".join(some[:digit]), "".join(some[digit + 1 :])))
                        node = some[digit]
                    found.append((at, passed[::-1] + upper, subroot))
            if found:
                steps = [step for _, path, _ in found for step in path]
                edges = np.concatenate(([0], np.cumsum([len(path) for _, path, _ in found])))
                sides = pa.StructArray.from_arrays([pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)], ["left", "right"])
                asked = batch.select(["key", "rank", "row"]).take(pa.array([at for at, _, _ in found]))
                yield pa.RecordBatch.from_arrays([*asked.columns, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), sides),
                                                  pa.array([own for _, _, own in found], pa.string())], ["key", "rank", "row", "path", "subroot"])

    asking = requests.select("key", F.floor(F.col("rank") / PAGE).alias("page"), F.lit(2).alias("kind"), _levels(tier).alias("levels"), "rank", "row")
    rows = above.select("key", "page", "digest", "path", "subroot", F.lit(0).alias("kind"))
    rows = rows.unionByName(records.select("key", "page", "digest", "children", F.lit(1).alias("kind")), True).unionByName(asking, True)
    kind = requests.schema["row"].dataType.simpleString()
    return (rows.repartition("key", "page").sortWithinPartitions("key", "page", "kind")
            .mapInArrow(run, f"key string, rank long, row {kind}, path {PATH}, subroot string"))


def build_trees(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Every tier's nodes and records, leaves first, and the root of each key's tree."""
    most, tiers = nodes.agg(F.max("total")).first()[0] or 1, []
    while True:
        records = stored(build_pages(nodes, len(tiers)), "records")
        tiers.append((nodes, records))
        nodes = records.where("top").select("key", F.col("page").alias("rank"), "total", "digest", F.struct("digest").alias("row"))
        if most <= PAGE ** len(tiers):
            return tiers, nodes


def prove_from(tiers: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """Lead the roots' paths down through all tiers to the leaves."""
    for tier in range(len(tiers) - 1, -1, -1):
        nodes, records = tiers[tier]
        found = descend(records, above, nodes, tier)
        if tier:
            above = found.select("key", F.col("rank").alias("page"), "row.digest", "path", "subroot")
    return found


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The dataset's root digest and the proof of every row.

    Leaves are the digests in column ``digest``. Those of one value of ``group`` form a
    tree, by ``order``; the groups' roots form the last tree, NULL first, then by the
    bytes of the group. Up to three neighbours share a parent, the SHA-256 of their hex
    digests; a lone root stays as it is.

    Returns the input as ``row`` and ``proof``: ``root``, ``subroot`` of the group and
    ``path`` for :func:`folded`. A NULL in ``order`` comes first, rows that tie go by
    digest, repeated rows are leaves each, and an empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("key"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    groups, subroots = build_trees(ranked(leaves, "order", "digest"))
    subroots = subroots.select(F.lit("").alias("key"), F.col("key").alias("group"), "digest").withColumn("row", F.struct("group", "digest"))
    whole, root = build_trees(ranked(subroots, "group"))
    top = root.select("key", F.lit(0).cast("long").alias("page"), "digest", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    above = prove_from(whole, top).select(F.col("row.group").alias("key"), F.lit(0).cast("long").alias("page"), "row.digest", "path", F.col("row.digest").alias("subroot"))
    first = root.first()
    return prove_from(groups, above).select("row", F.struct(F.lit(first and first.digest).cast("string").alias("root"), "subroot", "path").alias("proof"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; it equals the dataset's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Prove every row of ``documents`` and show that lost line breaks are noticed.

    For about half of the rows, the line breaks of the text are deleted before its leaf
    is folded to a root.
    """
    docs = read_table(spark, root, "documents")

    def leaf(text: Column) -> Column:
        return leaf_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text)

    harmed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, leaf(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(F.col("leaf"))
    rows = docs.withColumn("leaf", leaf(F.col("text"))).select("doc_id", "source", "leaf", harmed.alias("now"))
    siblings = F.array_join(F.transform("proof.path", lambda step: F.concat(step["left"], step["right"])), "")
    return merkle_proofs(rows, "source", "doc_id", "leaf").select(
        "row.doc_id", "row.leaf", "proof.subroot", "proof.root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("row.now"), F.col("proof.path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
