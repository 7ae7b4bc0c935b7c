"""Hard negatives of embedding vectors through R-trees.

A hard negative resembles an anchor nearly as much as a positive of the anchor's own
label does, but has another label. Rows are dealt over shards, each task packs its
shard into an R-tree by sort-tile-recursive order (Leutenegger et al., 1997), and
the anchors visit all shards. The box of a node bounds the inner product of every
row in it with an anchor, so a best-first search leaves out nodes that lie outside
the wanted scores or below the best rows found so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.textbytes import stored
from featurelake.session import read_table

#: Most rows in a shard, which one task holds in memory.
SHARD_ROWS = 131_072
LEAF_ROWS = 256
FANOUT = 8
#: Anchors searched at once.
BATCH = 256
#: One query of an anchor: rows of the same or another label with a score from ``low`` to ``high``.
WANTED = "array<struct<low: double, high: double>>"
FOUND = "anchor long, query int, score long, found long"


class Boxes(NamedTuple):
    """Nodes of one tree level: corners, least id, range of labels, and where their children begin."""

    low: np.ndarray
    high: np.ndarray
    least: np.ndarray
    labels: np.ndarray
    first: np.ndarray


def tile_order(vectors: np.ndarray, labels: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Sort-tile-recursive order by label, then by one coordinate after the other."""
    leaves = math.ceil(len(vectors) / leaf_rows)
    slabs = min(leaves, len(np.unique(labels)))
    todo = [(rows, 0) for rows in np.array_split(np.argsort(labels, kind="stable"), slabs)][::-1]
    out = []
    while todo:
        rows, axis = todo.pop()
        pages, axes = math.ceil(len(rows) / leaf_rows), vectors.shape[1] - axis
        if pages <= 1 or not axes:
            out.append(rows)
            continue
        rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
        todo += [(part, axis + 1) for part in np.array_split(rows, math.ceil(pages ** (1 / axes)))][::-1]
    return np.concatenate(out)


class Tree:
    """An R-tree over the rows of one shard, in order of their ids at the start."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        order = order[tile_order(vectors[order], labels[order])]
        self.rows, self.ids, self.labels, self.vectors = rows[order], ids[order], labels[order], vectors[order]
        first = np.arange(0, len(ids), LEAF_ROWS)
        low, high, least, label = self.vectors, self.vectors, self.ids, np.stack((self.labels, self.labels), 1)
        self.levels: list[Boxes] = []
        while True:
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            least = np.minimum.reduceat(least, first)
            label = np.stack((np.minimum.reduceat(label[:, 0], first), np.maximum.reduceat(label[:, 1], first)), 1)
            self.levels.append(Boxes(low, high, least, label, np.append(first, len(self.ids) if len(self.levels) == 0 else len(self.levels[-1].low))))
            if len(low) == 1:
                return
            first = np.arange(0, len(low), FANOUT)

    def search(self, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of every query: query, score and id.

        Query ``i`` belongs to anchor ``of[i]`` and wants scores from ``low[i]`` to
        ``high[i]``. Equal scores go by id.
        """
        score, found = np.full((len(of), k), -np.inf), np.full((len(of), k), np.iinfo(np.int64).max)
        up, down, label = np.maximum(vectors, 0), np.minimum(vectors, 0), labels[of]

        def open_nodes(level: int, nodes: slice, queries: np.ndarray) -> Iterator[tuple[float, int, int, np.ndarray, np.ndarray]]:
            box = self.levels[level]
            most = (up @ box.high[nodes].T + down @ box.low[nodes].T)[of[queries]]
            least = (up @ box.low[nodes].T + down @ box.high[nodes].T)[of[queries]]
            a, b = box.labels[nodes].T
            own = label[queries, None]
            fits = (most >= low[queries, None]) & (least <= high[queries, None]) & ((a <= own) & (own <= b) if same else (a != b) | (a != own))
            for at in np.flatnonzero(fits.any(0)):
                chosen = fits[:, at]
                yield -float(most[chosen, at].max()), level, nodes.start + int(at), queries[chosen], most[chosen, at]

        queue = list(open_nodes(len(self.levels) - 1, slice(0, 1), np.arange(len(of))))
        while queue:
            _, level, node, queries, most = heapq.heappop(queue)
            worst = score[queries, -1]
            better = (most > worst) | ((most == worst) & (self.levels[level].least[node] < found[queries, -1]))
            queries = queries[better]
            if not len(queries):
                continue
            inside = slice(*self.levels[level].first[node : node + 2].tolist())
            if level:
                for child in open_nodes(level - 1, inside, queries):
                    heapq.heappush(queue, child)
                continue
            anchors, which = np.unique(of[queries], return_inverse=True)
            scores = (vectors[anchors] @ self.vectors[inside].T)[which]
            worst, ids, own = score[queries, -1:], self.ids[inside], label[queries, None]
            fits = (scores >= np.maximum(low[queries, None], worst)) & (scores <= high[queries, None])
            fits &= (self.labels[inside] == own) == same
            at, row = np.nonzero(fits)
            kept = self.rows[inside][row] != rows[of[queries[at]]]
            at, row = at[kept], row[kept]
            if not len(at):
                continue
            changed = np.unique(at)
            query = np.concatenate((np.repeat(queries[changed], k), queries[at]))
            every = np.concatenate((score[queries[changed]].ravel(), scores[at, row]))
            every_id = np.concatenate((found[queries[changed]].ravel(), ids[row]))
            order = np.lexsort((every_id, -every, query))
            _, begins = np.unique(query[order], return_index=True)
            best = order[(begins[:, None] + np.arange(k)).ravel()]
            score[query[best].reshape(-1, k)[:, 0]] = every[best].reshape(-1, k)
            found[query[best].reshape(-1, k)[:, 0]] = every_id[best].reshape(-1, k)
        query, place = np.nonzero(score > -np.inf)
        return query, score[query, place], found[query, place]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    flat, sizes = np.asarray(column.flatten(), float), np.diff(np.asarray(column.offsets))
    out = np.zeros((len(sizes), size))
    out[np.arange(size) < sizes[:, None]] = flat
    return out


def search_shards(rows: DataFrame, anchors: DataFrame, shards: int, size: int, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every query of every anchor in each shard.

    ``anchors`` has the columns of ``rows`` and ``wanted``, the queries of each. Every
    task reads the rows of a shard, then streams the anchors past them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            kinds = np.asarray(batch.column("shard")) * 2 + np.asarray(batch.column("asks"))
            edges = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                if kinds[a] // 2 != shard:
                    shard, parts, tree = kinds[a] // 2, [], None
                some = batch.slice(a, b - a)
                values = [np.asarray(some.column(name)) for name in ("row", "id", "label")] + [_matrix(some.column("vector"), size)]
                if not kinds[a] % 2:
                    parts.append(values)
                    continue
                if tree is None and parts:
                    tree, parts = Tree(*map(np.concatenate, zip(*parts, strict=True))), []
                for at in range(0, b - a if tree else 0, BATCH):
                    row, _, label, vector = (v[at : at + BATCH] for v in values)
                    wanted = some.column("wanted").slice(at, BATCH)
                    counts = np.diff(np.asarray(wanted.offsets))
                    of, bounds = np.repeat(np.arange(len(row)), counts), wanted.flatten()
                    number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                    query, score, found = tree.search(row, label, vector, of, np.asarray(bounds.field("low")), np.asarray(bounds.field("high")), same, k)
                    yield pa.RecordBatch.from_arrays([pa.array(row[of[query]]), pa.array(number[query], pa.int32()), pa.array(score.astype(np.int64)), pa.array(found)],
                                                     ["anchor", "query", "score", "found"])

    everywhere = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = rows.withColumn("wanted", F.lit(None).cast(WANTED)).withColumn("asks", F.lit(0)).unionByName(everywhere.withColumn("asks", F.lit(1)))
    return both.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(run, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all shards, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "query").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``rows`` has ``id``, ``label`` and ``vector`` with whole numbers as components;
    ``anchors`` is a condition on ``id`` or ``label`` that picks the anchors. Scores are inner
    products, exact below 2**53; equal scores go by the smaller id. Positives are the
    anchor's best other rows of its label. Negatives are the best rows of other labels
    whose score is ``low`` to ``high`` percent of the positive's.

    Rows with a NULL in any of the three columns take no part, nor does a vector with
    a NULL or non-finite component. A shorter vector counts as ending in zeros.
    Repeated rows count each, also as anchors. An empty table gives no rows.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = stored(rows.where(usable).withColumn("row", F.monotonically_increasing_id()), "vectors")
    count, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(count / SHARD_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    asking = rows.where(anchors).drop("shard")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = stored(_best(search_shards(rows, asking.withColumn("wanted", everything), shards, size, True, positives), positives), "positives")
    score = F.col("positive.score")
    bounds = F.transform("positives", lambda p: F.struct(F.ceil(p["score"] * low / 100).cast("double").alias("low"), F.floor(p["score"] * high / 100).cast("double").alias("high")))
    own = best.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "score", "found"))).alias("positives"))
    asking = asking.join(own, "row")
    found = _best(search_shards(rows, asking.withColumn("wanted", bounds).drop("positives"), shards, size, False, negatives), negatives)
    return (found.join(asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "positives"), "anchor")
            .withColumn("positive", F.get("positives", F.col("query")))
            .select("anchor_id", F.col("positive.found").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                    score.alias("positive_score"), F.col("score").alias("negative_score")))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every 50th row of ``embeddings``, with components in steps of 1/256.

    The label of every 7th row is moved on by one, so that some near vectors differ in label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # a non-finite component stays as it is, and its row is left out
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")).otherwise(x))
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector"))
    return mine_hard_negatives(rows, "id % 50 = 0")
