"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into 64 signs that keep near
vectors near.  Codes are cut into four substrings with an index each.  Two codes
within a radius of each other must be close in at least one substring, so
probing the near values of every substring finds all codes within the radius.
What is found is ranked by inner products of the original vectors.

The radius is measured, not guessed: a few queries are compared with every
vector, and it is set to reach nearly all of their true neighbours.
"""

from __future__ import annotations

import io
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shards import new_folder
from tessera.session import checkpoint_root, read_table

BITS, PARTS = 64, 4
#: Vectors that the rotation is learned from, and queries that the radius is measured with.
FIT_ROWS, FIT_QUERIES = 10_000, 128
FIT_ROUNDS = 50
#: Share of true neighbours that the radius must reach in the fit.
REACH = 0.97
#: Vector components in one shard of the index, and in one block of queries.
SHARD_SIZE, BLOCK_SIZE = 1 << 22, 1 << 20


def learned_codes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A centre and a projection whose signs are the codes.

    Principal components are rotated so that the sample lies as near as
    possible to the corners of a cube.
    """
    centre = sample.mean(0)
    flat = sample - centre
    _, axes = np.linalg.eigh(flat.T @ flat)
    axes = axes[:, ::-1][:, :BITS]
    flat = flat @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, axes.shape[1])))[0].T
    for _ in range(FIT_ROUNDS):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ rotation > 0, 1.0, -1.0), full_matrices=False)
        rotation = left @ right
    return centre, axes @ rotation


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes them all equally long, so that the largest product is the nearest."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def codes(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The 64 signs of each vector as one unsigned number."""
    centre, projection = model
    return np.packbits((vectors - centre) @ projection > 0, axis=1, bitorder="little").view("<u8")[:, 0]


@cache
def near_values(reach: int) -> np.ndarray:
    """All differences of at most ``reach`` bits between two substrings."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << BITS // PARTS)) <= reach)


class CodeIndex:
    """Codes with an index of each substring: rows in order of its value, and where each value starts."""

    def __init__(self, code: np.ndarray):
        self.code = code
        self.parts = np.ascontiguousarray(code).view("<u2").reshape(-1, PARTS).T.astype(np.int64)
        self.order = np.argsort(self.parts, axis=1, kind="stable")
        self.starts = np.array([np.searchsorted(p[o], np.arange((1 << BITS // PARTS) + 1)) for p, o in zip(self.parts, self.order)])

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        own = np.array([code]).view("<u2").astype(np.int64)
        # If all parts differed by more than this, the codes would differ by more than the radius.
        reach = [radius // PARTS - (i > radius % PARTS) for i in range(PARTS)]
        found = []
        for i in range(PARTS):
            if reach[i] < 0:
                continue
            value = own[i] ^ near_values(reach[i])
            start = self.starts[i][value]
            size = self.starts[i][value + 1] - start
            start, size = start[size > 0], size[size > 0]
            rows = self.order[i][np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]
            rows = rows[np.bitwise_count(self.code[rows] ^ code) <= radius]
            for j in range(i):  # those that an earlier part has found already
                rows = rows[np.bitwise_count(self.parts[j][rows] ^ own[j]) > reach[j]]
            found.append(rows)
        return np.concatenate(found)


def first_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows left when each distinct vector keeps only its ``copies`` smallest ids."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))[:, 0]
    _, same = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, same))
    start = np.flatnonzero(np.diff(same[order], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(start, np.diff(start, append=len(ids)))
    return order[place < copies]


def best_places(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    some = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _index(rows: DataFrame, count: int, model: tuple, longest: float, size: int, k: int) -> DataFrame:
    """The index, written once: a row per shard with its ids, vectors and codes as a NumPy archive."""
    spark = rows.sparkSession
    most = max(1024, SHARD_SIZE // size)

    def build(batches):
        held, held_rows = [], 0

        def shard():
            ids, vectors = (np.concatenate(c) for c in zip(*held))
            # Of equal vectors only the smallest ids can be among a query's k best.
            kept = first_copies(ids, vectors, k + 1)
            out = io.BytesIO()
            np.savez(out, ids=ids[kept], vectors=vectors[kept], code=codes(extended(vectors[kept], longest), model))
            return pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], names=["shard"])

        for batch in batches:
            if batch.num_rows:
                held.append((batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, size)))
                held_rows += batch.num_rows
            if held_rows >= most:
                yield shard()
                held, held_rows = [], 0
        if held:
            yield shard()

    folder = new_folder(spark, "codes")
    tasks = max(spark.sparkContext.defaultParallelism, -(-count // most))
    rows.select("id", "v").coalesce(tasks).mapInArrow(build, "shard binary").write.parquet(folder)
    return spark.read.parquet(folder)


def _search(index: DataFrame, queries: DataFrame, model: tuple, size: int, radius: int, k: int) -> DataFrame:
    """``query_id, rank, id, score, distance`` for one block of queries; ``distance`` counts the bits that differ."""
    spark = index.sparkSession
    asked = queries.select("id", "v").dropDuplicates(["id"]).toArrow().combine_chunks()
    vectors = np.array(asked.column("v").to_pylist(), float).reshape(-1, size)
    # A query's length doesn't change which products are largest.
    flat = np.column_stack([vectors / np.sqrt((vectors**2).sum(1, keepdims=True)), np.zeros(len(vectors))])
    shipped = spark.sparkContext.broadcast((asked.column("id").to_numpy(), vectors, codes(flat, model)))

    def run(batches):
        query_ids, queries, code = shipped.value
        best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
        for batch in batches:
            for data in map(np.load, map(io.BytesIO, batch.column(0).to_pylist())):
                ids, vectors, near = data["ids"], data["vectors"], CodeIndex(data["code"])
                for i, own in enumerate(code):
                    for reach in range(radius, BITS + PARTS, PARTS):  # a query far from all others still gets its k
                        rows = near.within(own, min(reach, BITS))
                        rows = rows[ids[rows] != query_ids[i]]
                        if len(rows) >= k:
                            break
                    new = ids[rows], (vectors[rows] * queries[i]).sum(1), np.bitwise_count(near.code[rows] ^ own).astype(np.int64)
                    found = [np.concatenate(c) for c in zip(best[i], new)]
                    first = best_places(*found[:2], k)
                    best[i] = tuple(c[first] for c in found)
        ids, scores, distance = (np.concatenate(c) for c in zip(*best))
        query = np.repeat(query_ids, [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, ids, scores, distance)], names=["query_id", "id", "score", "distance"])

    found = index.mapInArrow(run, "query_id long, id long, score double, distance long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    folder = new_folder(spark, "neighbours")
    found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).write.parquet(folder)
    shipped.unpersist()
    return spark.read.parquet(folder)


def near_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, <key>, score``: k near other rows by inner product for each query row, nearest first.

    Scores are exact, and ties go to the smaller key.  At least nine in ten of
    the true k nearest are found where the queries are like those that the
    radius was measured with; a query always gets k rows if there are so many.
    Rows with a null key and vectors that are null, zero or hold a null or
    non-finite component take no part; vectors are compared only with those of
    equal length.  Rows that share a query's key aren't candidates for it, and a
    repeated query key is asked once.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asked")).filter(
        F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v")).checkpoint()
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)), F.max(square), F.count_if("asked")).filter("count_if(asked) > 0").collect()
    found = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    for size, count, square, asked in sorted(sizes):
        own, longest, shuffled = rows.filter(F.col("size") == size), square**0.5, F.xxhash64("id", F.lit("fit"))
        sample = own.orderBy(shuffled, "id").limit(FIT_ROWS).select("v").toArrow().column("v").to_pylist()
        model = learned_codes(extended(np.array(sample, float), longest))
        index = _index(own, count, model, longest, size, k)
        queries = own.filter("asked")
        exact = _search(index, queries.orderBy(shuffled, "id").limit(FIT_QUERIES), model, size, BITS, k)
        radius = int(exact.agg(F.coalesce(F.percentile("distance", F.lit(REACH)), F.lit(0))).first()[0]) + 1
        blocks = -(-asked * size // BLOCK_SIZE)
        for block in range(blocks):
            part = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            found = found.union(_search(index, part, model, size, radius, k).select("query_id", "rank", "id", "score"))
    return found.withColumnRenamed("id", key)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 near other embeddings for every twentieth one."""
    return near_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
