"""Ranked search for words with a K2-treap over a grid of terms and documents.

A grid has a row for each term asked for and a column for each document of a
shard; a cell holds the term's impact on the document's score.  The treap cuts
the grid into quarters again and again, leaves out empty quarters and keeps the
largest impact of each of the others.  An item starts with the range of all
documents and one path for each of its terms.  The range with the highest
bound, the sum over the paths of the largest impact below, is halved first, and
all paths step down together.  The search ends when no range can beat the
item's k-th best document.

Impacts are whole numbers: ``w * (10^9 tf div (1000 tf + 12 m))``, where ``m``
grows with the document's length and ``w`` with the term's rarity.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shards import new_folder
from tessera.session import checkpoint_root, read_table

#: Terms of items held in every task at once; more items are searched block by block.
TERMS_PER_BLOCK = 1 << 20
CELLS_PER_SHARD = 1 << 20
BYTES_PER_STEP = 1 << 20
#: Ranges taken from the front at once.
RANGES_PER_STEP = 64
LAST = np.iinfo(np.int64).max

#: ASCII letters in lower case and digits; all other ASCII characters separate terms.
_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_CHILDREN = np.bitwise_count(np.arange(16, dtype=np.uint8)).astype(np.int64)


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded number at a time."""
    text, start = (text or b"").translate(_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + BYTES_PER_STEP)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class K2Treap:
    """Largest impacts of a grid's quarters, level by level from single cells to the whole grid.

    In each level node 0 stands for an empty quarter.  ``first`` and ``mask``
    give a node's first child and which of its quarters have one.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.levels = max(1, int(max(row.max(initial=0), column.max(initial=0))).bit_length())
        code = np.zeros(len(row), np.int64)
        for bit in range(self.levels):
            code |= ((row >> bit & 1) << 1 | column >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, top = code[order], impact[order]
        self.top, self.first, self.mask = [np.append(0, top)], [None], [None]
        for _ in range(self.levels):
            start = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            top = np.maximum.reduceat(top, start) if len(start) else top
            mask = np.bitwise_or.reduceat(1 << (code & 3), start) if len(start) else code
            code = code[start] >> 2
            self.top.append(np.append(0, top))
            self.first.append(np.append(0, start + 1).astype(np.int32))
            self.mask.append(np.append(0, mask).astype(np.uint8))

    def halves(self, level: int, nodes: np.ndarray, row_bit: np.ndarray) -> Iterator[np.ndarray]:
        """The nodes that the paths reach in the lower and in the upper half of each range's documents."""
        mask, first = self.mask[level][nodes], self.first[level][nodes]
        for column_bit in (0, 1):
            quarter = (row_bit << 1 | column_bit).astype(np.uint8)
            yield np.where(mask >> quarter & 1, first + _CHILDREN[mask & ((1 << quarter) - 1)], 0)


def search(treap: K2Treap, docs: np.ndarray, rows: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple:
    """An item's ``best`` documents and scores (highest first) after adding those of the treap.

    ``rows`` are the item's terms, ``times`` how often it has each, and
    ``docs`` the documents of the columns.
    """
    ids, scores = best
    order = count()
    front = [(-LAST, next(order), treap.levels, np.zeros(1, np.int64), np.full(1, LAST), np.ones((1, len(rows)), np.int64))]
    while front:
        bound, _, level, column, bounds, nodes = heapq.heappop(front)
        if -bound < max(scores[-1], 1):
            break
        some = bounds >= scores[-1]
        column, nodes = column[some], nodes[some]
        below = list(treap.halves(level, nodes, rows >> (level - 1) & 1))
        column, nodes, level = np.concatenate([2 * column, 2 * column + 1]), np.concatenate(below), level - 1
        bounds = (treap.top[level][nodes] * times).sum(1)
        # A range that only equals the k-th score can still hold a smaller document.
        some = np.flatnonzero((bounds > 0) & (bounds >= scores[-1]))
        if not level:
            ids, scores = np.append(ids, docs[column[some]]), np.append(scores, bounds[some])
            first = np.lexsort((ids, -scores))[:len(best[0])]
            ids, scores = ids[first], scores[first]
            continue
        some = some[np.argsort(-bounds[some], kind="stable")]
        for part in (some[:RANGES_PER_STEP], some[RANGES_PER_STEP:]):
            if len(part):
                heapq.heappush(front, (-int(bounds[part[0]]), next(order), level, column[part], bounds[part], nodes[part]))
    return ids, scores


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item, term, times`` over each item's distinct texts."""

    def split(batches):
        for batch in batches:
            for item, t in zip(batch.column(0), batch.column(1).to_pylist()):
                found = Counter()
                for some in terms(t):
                    found.update(some)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(found), item.type), pa.array(list(found), pa.binary()),
                         pa.array(list(found.values()), pa.int64())], names=["item", "term", "times"])

    kind = items.schema[key].dataType.simpleString()
    rows = items.select(F.col(key).alias("item"), F.col(text).cast("binary").alias("text")).distinct()
    return rows.mapInArrow(split, f"item {kind}, term binary, times long").groupBy("item", "term").agg(F.sum("times").alias("times"))


def _postings(docs: DataFrame, vocabulary, key: str, text: str) -> DataFrame:
    """``doc, n, term, tf``: each document's number of terms, and its counts of those in the vocabulary."""

    def read(batches):
        row = vocabulary.value
        for batch in batches:
            sizes, found, counts = [], [], []
            for t in batch.column(1):
                size, own = 0, []
                for some in terms(t.as_py()):
                    size += len(some)
                    ids = np.fromiter(map(row.get, some, repeat(-1)), np.int32, len(some))
                    own.append(ids[ids >= 0])
                term, tf = np.unique(np.concatenate(own) if own else np.zeros(0, np.int32), return_counts=True)
                sizes.append(size)
                found.append(term)
                counts.append(tf)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc", "n", "term", "tf"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text")).filter("doc IS NOT NULL")
    return rows.mapInArrow(read, "doc long, n long, term array<int>, tf array<long>")


def _search_block(docs: DataFrame, block: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """``item, doc, score``: the k best documents of every shard for one block of items."""
    spark = docs.sparkSession
    asked = block.toArrow().combine_chunks()
    numbered = asked.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
    names = [(i, x) for i, x in enumerate(numbered.dictionary.to_pylist())]
    row = {t: i for i, t in enumerate(sorted(set(asked.column("term").to_pylist())))}
    vocabulary = spark.sparkContext.broadcast(row)
    folder = new_folder(spark, "postings")
    _postings(docs, vocabulary, key, text).write.parquet(folder)
    vocabulary.unpersist()
    postings = spark.read.parquet(folder)
    n_docs, all_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(postings.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(row))])
    # Rows of like weight lie side by side, so that a quarter's largest impact says more about each of them.
    place = np.argsort(np.argsort(-weight, kind="stable"))
    at = np.array([row[t] for t in asked.column("term").to_pylist()])
    number, times = numbered.indices.to_numpy(), asked.column("times").to_numpy()
    known = np.array([i in held for i in at.tolist()])  # a term that no document has finds nothing
    order = np.flatnonzero(known)[np.argsort(number[known], kind="stable")]
    ends = np.searchsorted(number[order], np.arange(1, len(names)))
    wanted = list(zip(np.split(place[at[order]], ends), np.split(times[order], ends)))
    shipped = spark.sparkContext.broadcast((wanted, weight, place))

    def run(batches):
        wanted, weight, place = shipped.value
        best = [(np.full(k, LAST), np.zeros(k, np.int64)) for _ in wanted]

        def add(parts):
            doc, n, size, term, tf = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(n, kind="stable")  # documents of like length side by side
            column = np.repeat(np.argsort(order), size)
            m = np.repeat(75 + 25 * n * n_docs // max(all_terms, 1), size)
            treap = K2Treap(place[term], column, weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m)))
            for i, (rows, times) in enumerate(wanted):
                if len(rows):
                    best[i] = search(treap, doc[order], rows, times, best[i])

        parts, cells = [], 0
        for batch in batches:
            doc, n = (c.to_numpy() for c in batch.columns[:2])
            size = np.diff(batch.column(2).offsets.to_numpy())
            parts.append((doc, n, size, batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()))
            cells += int(size.sum())
            if cells >= CELLS_PER_SHARD:
                add(parts)
                parts, cells = [], 0
        if cells:
            add(parts)
        item = np.repeat(np.arange(len(best)), k)
        ids, scores = (np.concatenate(c) for c in zip(*best))
        some = scores > 0
        yield pa.RecordBatch.from_arrays([pa.array(item[some]), pa.array(ids[some]), pa.array(scores[some])], names=["number", "doc", "score"])

    found = postings.filter(F.size("term") > 0).mapInArrow(run, "number long, doc long, score long")
    items = spark.createDataFrame(names, f"number long, item {block.schema['item'].dataType.simpleString()}")
    best = Window.partitionBy("number").orderBy(F.col("score").desc(), "doc")
    top = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    out = new_folder(spark, "ranked")
    top.join(F.broadcast(items), "number").select("item", "rank", "doc", "score").write.parquet(out)
    shipped.unpersist()
    return spark.read.parquet(out)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``<item>, rank, <key>, score``: the k documents with the highest scores above 0 for each item.

    Terms are runs of ASCII letters and digits and all other characters, in
    any script; only A-Z are lower-cased.  Equal scores go to the smaller key.
    A null or empty text has no terms: such a document is never found, and such
    an item finds nothing.  Rows without a document key take no part.  Rows that
    repeat a document's key are ranked each on their own; texts that share an
    item's key make up one item, repeated ones counting once.  Other columns
    are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    asked = _item_terms(items, item, item_text).checkpoint()
    blocks = -(-asked.count() // TERMS_PER_BLOCK)
    if not blocks:
        kind = items.schema[item].dataType.simpleString()
        return spark.createDataFrame([], f"{item} {kind}, rank int, {key} long, score long")
    found = None
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        part = _search_block(docs, own, k, key, text)
        found = part if found is None else found.union(part)
    return found.select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")


#: The same ranking, stated for every pair of an item and a document that share a term.
BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, term, count(*) AS times FROM (
        SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM benchmark) GROUP BY ALL
), sizes AS (
    SELECT doc_id, count(*) AS n FROM words GROUP BY ALL
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
