"""Exact top-k search by inner product with a KD-tree per shard of vectors.

Each task cuts its vectors into shards and builds a tree of median splits over
each, with the tight bounding box of every node.  A query opens the node whose
box allows the highest score first and stops when no box can beat its k-th
best score so far.  That score is carried from tree to tree, and starts from a
few vectors scored in advance, so later trees are searched less.

Queries are handled in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, read_table

SHARD_ROWS = 1 << 15
LEAF_ROWS = 256
QUERIES_PER_BLOCK = 20_000
QUERIES_PER_STEP = 1_024
SEED_ROWS = 1_000
NONE = np.iinfo(np.int64).min


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in floating point where that is exact."""
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


@dataclass
class KdTree:
    """Vectors in leaf order; each node has a box, two children or a slice of the vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    low: list = field(default_factory=list)
    high: list = field(default_factory=list)
    children: list = field(default_factory=list)
    slices: list = field(default_factory=list)

    def __post_init__(self):
        order = np.arange(len(self.ids))

        def grow(start: int, end: int) -> int:
            own, node = self.vectors[order[start:end]], len(self.low)
            self.low.append(own.min(0))
            self.high.append(own.max(0))
            self.children.append((-1, -1))
            self.slices.append((start, end))
            if end - start > LEAF_ROWS and own.size and (self.high[node] > self.low[node]).any():
                split, middle = int(np.argmax(self.high[node] - self.low[node])), (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, split], middle)]
                self.children[node] = grow(start, start + middle), grow(start + middle, end)
            return node

        if len(order):
            grow(0, len(order))
        self.ids, self.vectors = self.ids[order], self.vectors[order]
        self.children = np.array(self.children, int).reshape(-1, 2)


def merge(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k best, highest score first, ties to the smaller id."""
    best = np.lexsort((ids, np.where(scores == NONE, np.iinfo(np.int64).max, -scores)))[:, :k]
    return np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)


def search(tree: KdTree, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
    """Improve the queries' best ``ids, scores`` (k columns, in place) with the tree's vectors."""
    if not len(tree.ids):
        return
    k = ids.shape[1]
    bounds = inner(np.maximum(queries, 0), np.array(tree.high)) + inner(np.minimum(queries, 0), np.array(tree.low))
    frontier = np.full(bounds.shape, NONE)
    frontier[:, 0] = bounds[:, 0]
    active = np.arange(len(queries))
    while True:
        node = frontier[active].argmax(1)
        limit = frontier[active, node]
        # A box that only equals the k-th score can still hold a smaller id.
        go = (limit != NONE) & (limit >= scores[active, -1])
        active, node = active[go], node[go]
        if not len(active):
            return
        frontier[active, node] = NONE
        for n in np.unique(node):
            own, (left, right) = active[node == n], tree.children[n]
            if left >= 0:
                frontier[own, left], frontier[own, right] = bounds[own, left], bounds[own, right]
                continue
            start, end = tree.slices[n]
            found = inner(queries[own], tree.vectors[start:end])
            found[query_ids[own, None] == tree.ids[None, start:end]] = NONE
            better = found >= scores[own, -1, None]
            hit = np.flatnonzero((better & (found != NONE)).any(1))
            if len(hit):
                wide = np.where(found[hit] == NONE, np.iinfo(np.int64).max, tree.ids[start:end])
                ids[own[hit]], scores[own[hit]] = merge(
                    np.concatenate([ids[own[hit]], wide], 1), np.concatenate([scores[own[hit]], found[hit]], 1), k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, <key>, score``: each query row's k best other rows by inner product.

    ``vector`` is an array of whole numbers whose inner products fit 64 bits.
    Ties go to the smaller key, and a query with fewer than k others gets all
    of them.  Rows with a null key, a null vector or a null component take no
    part; vectors are compared only with those of equal length.  Rows that
    share a query's key aren't candidates for it, and a repeated query key is
    asked once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"),
                          F.size(vector).alias("size"), is_query.alias("asked")).filter(usable).checkpoint()
    asked = rows.filter("asked")
    parts = []
    for size, count in sorted(tuple(r) for r in asked.groupBy("size").agg(F.count_distinct("id")).collect()):
        own = rows.filter(F.col("size") == size)
        blocks = -(-count // QUERIES_PER_BLOCK)
        for block in range(blocks):
            part = asked.filter((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
            parts.append(_search_block(own, part, size, k))
    if not parts:
        parts = [spark.createDataFrame([], "query_id long, id long, score long")]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def _search_block(rows: DataFrame, block: DataFrame, size: int, k: int) -> DataFrame:
    """The k best of every shard for one block of queries."""
    asked = block.select("id", "v").toPandas().drop_duplicates("id").sort_values("id")
    query_ids = asked["id"].to_numpy(np.int64)
    queries = np.array(asked["v"].tolist(), np.int64).reshape(len(asked), size)
    # The k-th best among a few vectors is a floor that the true k-th score can't be below.
    few = inner(queries, queries[:SEED_ROWS])
    few[query_ids[:, None] == query_ids[None, :SEED_ROWS]] = NONE
    floor = np.partition(few, -k, 1)[:, -k] if few.shape[1] >= k else np.full(len(asked), NONE)
    shipped = rows.sparkSession.sparkContext.broadcast((query_ids, queries, floor))

    def run(batches):
        query_ids, queries, floor = shipped.value
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        scores = np.repeat(floor[:, None], k, 1)  # places without an id hold the floor

        def add(tree: KdTree):
            for i in range(0, len(queries), QUERIES_PER_STEP):
                step = slice(i, i + QUERIES_PER_STEP)
                search(tree, query_ids[step], queries[step], ids[step], scores[step])

        held, count = [], 0
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            held.append((batch.column(0).to_numpy(), flat.reshape(batch.num_rows, size)))
            count += batch.num_rows
            if count >= SHARD_ROWS:
                add(KdTree(*(np.concatenate(c) for c in zip(*held))))
                held, count = [], 0
        if count:
            add(KdTree(*(np.concatenate(c) for c in zip(*held))))
        query, place = np.nonzero(ids != np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(ids[query, place]), pa.array(scores[query, place])], names=["query_id", "id", "score"])

    return rows.select("id", "v").mapInArrow(run, "query_id long, id long, score long")


def scaled(vector: str, scale: int = 1024) -> Column:
    """A vector's components times ``scale``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best other embeddings for every hundredth one."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return nearest(table, F.col("vec_id") % 100 == 0)
