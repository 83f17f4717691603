"""Near-duplicate documents by SimHash fingerprints compared exactly, tile by tile.

A fingerprint has a bit for each position set in more than half the hashes of
the text's word shingles.  Equal fingerprints are merged first.  The distinct
ones are grouped into blocks by their number of set bits; only blocks whose
counts differ by no more than the radius can hold a link, and those are
compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import component_labels, star_links
from tessera.session import checkpoint_root, read_table

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Bounds of a block of fingerprints; blocks grow with the table so that fewer copies are shuffled.
BLOCK_ROWS = (8_192, 262_144)
BLOCKS = 48
HASHES_PER_STEP = 1 << 16
TILE = (64, 4_096)
LINKS_HELD = 1 << 21


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(SEED))
    total = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for done in range(0, total, HASHES_PER_STEP):
        h = np.fromiter(hashes, "<u8", min(HASHES_PER_STEP, total - done))
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, same, fp`` of every row; ``same`` is a hash of the text."""

    def run(batches):
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps, pa.int64())], names=["key", "same", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("same"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, same long, fp long")


def links_between(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits between fingerprints of two blocks, at most one per node kept.

    All of ``a`` have the same number of set bits, and so have all of ``b``.
    The number in the lower half of the bits then narrows the tiles further.
    """
    if not len(a) or not len(b):
        return a[:0], b[:0]
    low_a, low_b = (np.bitwise_count(x & np.uint64(0xFFFFFFFF)).astype(int) for x in (a, b))
    order_a, order_b = np.argsort(low_a, kind="stable"), np.argsort(low_b, kind="stable")
    a, low_a, b, low_b = a[order_a], low_a[order_a], b[order_b], low_b[order_b]
    more = int(np.bitwise_count(b[0])) - int(np.bitwise_count(a[0]))
    found: list[tuple] = []
    held = 0
    for i in range(0, len(a), TILE[0]):
        rows = a[i:i + TILE[0], None]
        # |d| + |more - d| <= radius for the lower half's difference d.
        first = np.searchsorted(low_b, low_a[i] + math.ceil((more - radius) / 2), "left")
        last = np.searchsorted(low_b, low_a[min(i + TILE[0], len(a)) - 1] + math.floor((more + radius) / 2), "right")
        for j in range(first, last, TILE[1]):
            columns = b[j:min(j + TILE[1], last)]
            x, y = np.nonzero(np.bitwise_count(rows ^ columns) <= radius)
            if len(x):
                found.append((rows[x, 0], columns[y]))
                held += len(x)
                if held > LINKS_HELD:
                    found = [star_links(*(np.concatenate(c) for c in zip(*found)))]
                    held = len(found[0][0])
    return star_links(*(np.concatenate(c) for c in zip(*found))) if found else (a[:0], b[:0])


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints (column ``fp``) within ``radius`` bits of each other.

    Fingerprints that are linked end up connected, though not every pair of a
    large group has a row of its own.
    """
    spark = distinct.sparkSession
    sizes = {r["bits"]: r["count"] for r in distinct.groupBy(F.bit_count("fp").alias("bits")).count().collect()}
    rows = min(max(sum(sizes.values()) // BLOCKS, BLOCK_ROWS[0]), BLOCK_ROWS[1])
    parts = F.array(*[F.lit(math.ceil(sizes.get(bits, 0) / rows)) for bits in range(65)])
    blocks = (
        distinct.select("fp", F.bit_count("fp").alias("bits"))
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.element_at(parts, F.col("bits") + 1)).cast("int"))
        .groupBy("bits", "part").agg(F.collect_list("fp").alias("fps"))
    )
    checkpoint_root(spark)
    blocks = blocks.checkpoint()

    def side(own: str, other: str, first: int, last: int, name: str) -> DataFrame:
        """Each block once for every block that it is compared with."""
        return (
            blocks.select(F.col("bits").alias(f"{own}_bits"), F.col("part").alias(f"{own}_part"), F.col("fps").alias(name))
            .withColumn(f"{other}_bits", F.explode(F.sequence(
                F.greatest(F.col(f"{own}_bits") + first, F.lit(0)), F.least(F.col(f"{own}_bits") + last, F.lit(64)))))
            .withColumn("n", F.element_at(parts, F.col(f"{other}_bits") + 1)).filter("n > 0")
            .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .filter("x_bits < y_bits OR x_part <= y_part").drop("n")
            .repartition(tasks, *pair)
        )

    pair = ["x_bits", "x_part", "y_bits", "y_part"]
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    both = side("x", "y", 0, radius, "a").join(side("y", "x", -radius, 0, "b"), pair).select("a", "b")

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (c[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
                x, y = links_between(a, b, radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], names=["a", "b"])

    return both.mapInArrow(compare, "a long, b long")


def _classes(docs: DataFrame, shingle: int, radius: int, key: str, text: str) -> DataFrame:
    """``key, same, fp, root`` of every row: its key, a hash of its text, its fingerprint and its component."""
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = rows.select("fp").distinct().checkpoint()
    labels = component_labels(near_links(distinct, radius))
    rooted = distinct.join(labels, distinct["fp"] == labels["node"], "left").select("fp", F.coalesce("root", "fp").alias("root"))
    return rows.join(rooted, "fp").checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fp, component`` for every row: documents linked by chains of near fingerprints share a component.

    The component is the smallest key in it (null only if all its keys are
    null).  Null, empty and blank texts have fingerprint 0, which is linked
    like any other.  Repeated keys keep a row each; an empty table gives none.
    """
    rows = _classes(docs, shingle, radius, key, text)
    firsts = rows.groupBy("root").agg(F.min("key").alias("component"))
    return rows.join(firsts, "root").select(F.col("key").alias(key), "fp", "component")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the one with the smallest key.

    Rows without a key come last.  Of rows that repeat the kept key and text,
    one stays.  All columns pass unchanged, whatever their names.
    """
    rows = _classes(docs, shingle, radius, key, text)
    first = F.min(F.struct(F.col("key").isNull(), "key", "same")).alias("first")
    kept = rows.groupBy("root").agg(first).select(F.col("first.key").alias("kept_key"), F.col("first.same").alias("kept_same")).checkpoint()
    marked = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("same"))
    out = marked.join(kept, F.col("key").eqNullSafe(F.col("kept_key")) & (F.col("same") == F.col("kept_same")), "left_semi")
    repeated = rows.groupBy("key", "same").count().filter("count > 1").limit(1).count()
    return (out.dropDuplicates(["key", "same"]) if repeated else out).select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document it is linked to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
