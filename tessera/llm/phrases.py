"""Phrases whose words occur together far more often than apart.

Every run of one to four words gets a Rabin-Karp fingerprint, cut out of prefix
polynomials over a whole stretch of text at once.  Fingerprints are counted in
three passes, shortest runs first; a longer run can only be frequent if the
runs inside it are, so most are never counted.  Frequent fingerprints are kept
in a bit table of fixed size, which may let some others through but loses none.

The last pass looks up the text of what is left.  Occurrences with the same
fingerprint are compared with the first of them word by word, so runs that
only share a fingerprint are told apart, and counted by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shards import new_folder
from tessera.session import read_table

LONGEST = 4
BYTES_PER_STEP = 4 << 20
#: Words whose bytes are spread out to numbers at once, which takes many times their memory.
WORDS_AT_ONCE = 1 << 15
#: Bits of the table of frequent fingerprints (8 MB); more bits let fewer others through.
TABLE_BITS = 26
#: Leading bits of a fingerprint that are counted apart; fewer bits make the shuffle smaller.
COUNTED_BITS = 40
#: Parts in which each language's phrases are ranked before its best are put together.
SLICES = 256

BASE = 0x9E3779B97F4A7C15
_WORD, _BLANK, _STOP = 0, 1, 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _STOP


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits spread evenly."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


#: A random number for every byte.
_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def fingerprints(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The polynomial of ``values[start:end]`` modulo 2^64 for every pair of bounds."""
    powers, inverse = np.full((2, len(values) + 1), 1, np.uint64)
    powers[1:], inverse[1:] = BASE, pow(BASE, -1, 1 << 64)
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix[1:])
    return (prefix[end] - prefix[start]) * inverse[start]


class Words:
    """The words of a stretch of text and the fingerprints of their runs.

    ``texts`` holds whole texts end to end, each closed by a stop; ``ends`` are
    their ends and ``group`` a number for each text's language.
    """

    def __init__(self, texts: np.ndarray, ends: np.ndarray, group: np.ndarray):
        self.texts = _LOWER[texts]
        kind = _KIND[texts]
        edge = np.diff((kind == _WORD).astype(np.int8), prepend=0, append=0)
        self.start, self.end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.piece = np.searchsorted(np.flatnonzero(kind == _STOP), self.start)
        self.row = np.searchsorted(ends, self.start, "right")
        self.group = group[self.row]
        self.hash = np.zeros(len(self.start), np.uint64)
        for i in range(0, len(self.start), WORDS_AT_ONCE):
            start, end = self.start[i:i + WORDS_AT_ONCE], self.end[i:i + WORDS_AT_ONCE]
            self.hash[i:i + WORDS_AT_ONCE] = fingerprints(_CODE[self.texts[start[0]:end[-1]]], start - start[0], end - start[0])
        self.hash = mixed(self.hash + self.group)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of the runs of ``size`` words within a piece."""
        first = np.arange(max(0, len(self.start) - size + 1))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        return first, mixed(fingerprints(self.hash, first, first + size))


def stretches(batch: pa.RecordBatch) -> Iterator[tuple[Words, int]]:
    """A batch's texts in stretches cut at stops, and the row that each stretch starts in."""
    column = batch.column(0).cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    texts = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    ends, group = bounds[1:] - bounds[0], batch.column(1).to_numpy().view(np.uint64)
    start = 0
    while start < len(texts):
        size = BYTES_PER_STEP
        while not len(stops := np.flatnonzero(_KIND[texts[start:start + size]] == _STOP)):
            size *= 2
        end = start + int(stops[-1]) + 1
        first, last = np.searchsorted(ends, [start, end - 1], "right")
        yield Words(texts[start:end], ends[first:last + 1] - start, group[first:last + 1]), int(first)
        start = end


def listed(table: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
    """Which fingerprints the bit table may hold."""
    slot = fingerprint >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, inner: int = 0, table: Broadcast | None = None) -> np.ndarray:
    """A bit table of the runs of these sizes that occur ``least`` times, if all runs of ``inner`` words in them are listed.

    With ``inner`` above 1 the single words of listed runs are in the table too.
    """

    def count(batches):
        for batch in batches:
            for words, _ in stretches(batch):
                found, known = [], np.zeros(len(words.start) + 1, bool)
                if table is not None:
                    at, inside = words.runs(inner)
                    known[at] = listed(table.value, inside)
                for size in sizes:
                    first, fingerprint = words.runs(size)
                    if table is not None:
                        fingerprint = fingerprint[np.logical_and.reduce([known[first + i] for i in range(size - inner + 1)])]
                    found.append(fingerprint)
                short = np.uint64(64 - COUNTED_BITS)
                values, counts = np.unique(np.concatenate(found) >> short, return_counts=True)
                if inner > 1:
                    member = np.logical_or.reduce([np.roll(known, i) for i in range(inner)])[:len(words.start)]
                    parts = np.unique(words.runs(1)[1][member] >> short)
                    values, counts = np.append(values, parts), np.append(counts, np.full(len(parts), least))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["run", "count"])

    runs = texts.mapInArrow(count, "run long, count long").groupBy("run").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)
    slot = F.shiftright("run", COUNTED_BITS - TABLE_BITS)
    bits = runs.select(F.shiftright(slot, 6).alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")).alias("bit"))
    found = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    out[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def first_alike(fingerprint: np.ndarray, equal: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For every item the place of the first one equal to it; only items with the same fingerprint are compared."""
    out, left = np.arange(len(fingerprint)), np.arange(len(fingerprint))
    while len(left):
        _, first, group = np.unique(fingerprint[left], return_index=True, return_inverse=True)
        other = left[first][group]
        same = equal(left, other)
        out[left[same]] = other[same]
        left = left[~same]
    return out


def phrase_texts(words: Words, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``first, count, text`` of the distinct listed runs, with ``first`` the first word of one occurrence."""
    length = words.end - words.start

    def same_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = [same_word(a[i:i + WORDS_AT_ONCE], b[i:i + WORDS_AT_ONCE]) for i in range(0, len(a), WORDS_AT_ONCE)]
        return np.concatenate(parts)

    def same_word(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (length[a] == length[b]) & (words.group[a] == words.group[b]) & (a != b)
        a, b = a[same], b[same]
        step = np.arange(length[a].sum()) - np.repeat(np.cumsum(length[a]) - length[a], length[a])
        differs = words.texts[np.repeat(words.start[a], length[a]) + step] != words.texts[np.repeat(words.start[b], length[a]) + step]
        same[same] = np.bincount(np.repeat(np.arange(len(a)), length[a])[differs], minlength=len(a)) == 0
        return same

    word = first_alike(words.hash, lambda a, b: (a == b) | same_words(a, b))
    distinct, place = np.unique(word, return_inverse=True)
    text = words.texts.tobytes()
    names = pa.array([text[i:j] for i, j in zip(words.start[distinct].tolist(), words.end[distinct].tolist())], pa.binary())
    out = []
    for size in range(1, LONGEST + 1):
        first, fingerprint = words.runs(size)
        some = listed(table, fingerprint)
        first, fingerprint = first[some], fingerprint[some]
        alike = first_alike(fingerprint, lambda a, b: np.logical_and.reduce([word[first[a] + i] == word[first[b] + i] for i in range(size)]))
        one, count = np.unique(alike, return_counts=True)
        parts = [names.take(pa.array(place[first[one] + i])) for i in range(size)]
        out.append((first[one], count, pc.binary_join_element_wise(*parts, b" ") if size > 1 else parts[0]))
    first, count, texts = zip(*out)
    return np.concatenate(first), np.concatenate(count), pa.concat_arrays(texts)


def phrase_counts(docs: DataFrame, least: int, group: str = "lang", text: str = "text") -> DataFrame:
    """``<group>, size, phrase, count`` of all runs of two to four words that occur ``least`` times in their group.

    The words that make up such runs have a row each, too, and the row of size
    0 counts all the group's words.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.col(group).cast("string"), F.lit("und"))
    texts = docs.select(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")).cast("binary").alias("text"),
                        F.xxhash64(name).alias("seed"), name.alias("name"))
    single = _frequent(texts, (1,), least)
    shipped = spark.sparkContext.broadcast(single)
    double = _frequent(texts, (2,), least, 1, shipped)
    shipped.unpersist()
    shipped = spark.sparkContext.broadcast(double)
    longer = _frequent(texts, tuple(range(3, LONGEST + 1)), least, 2, shipped)
    shipped.unpersist()
    table = spark.sparkContext.broadcast(double | longer)

    def read(batches):
        for batch in batches:
            for words, row in stretches(batch):
                if not len(words.start):
                    continue
                first, count, phrase = phrase_texts(words, table.value)
                groups, some, total = np.unique(words.group, return_index=True, return_counts=True)
                names = batch.column(2).take(pa.array(words.row[np.append(first, some)] + row))
                phrase = pa.concat_arrays([phrase, pa.array([b""] * len(groups), pa.binary())]).cast(pa.string())
                # One text holds both, as a phrase never holds a line break: a smaller row to shuffle.
                yield pa.RecordBatch.from_arrays(
                    [pc.binary_join_element_wise(names, phrase, "\n"), pa.array(np.append(count, total))], names=["key", "count"])

    found = texts.mapInArrow(read, "key string, count long").groupBy("key").agg(F.sum("count").alias("count"))
    phrase = F.substring_index("key", "\n", -1)
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    name = F.expr("left(key, length(key) - length(phrase) - 1)")
    return found.select("key", size.alias("size"), phrase.alias("phrase"), "count").filter(
        (F.col("count") >= least) | (F.col("size") == 0)).select(name.alias(group), "size", "phrase", "count")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, group: str = "lang", text: str = "text") -> DataFrame:
    """``<group>, rank, phrase, a, l, r, n, score``: each group's ``top`` phrases of two to four words.

    Words are runs of characters other than blanks and tabs, with A-Z in lower
    case; punctuation and line breaks end a phrase.  A phrase must occur
    ``least`` times (``a``).  It is cut in two where ``score``, the millionths
    that whole phrases make up of its parts' mean count, is lowest; ``l`` and
    ``r`` count the parts and ``n`` the group's words.  A phrase goes if a
    longer one that contains it occurs ``covered`` percent as often.  Equal
    scores are ranked by ``a``, then by the phrase's bytes.

    Null groups count as ``und``, null texts as empty.  Repeated rows count as
    often as they occur, other columns are ignored, and an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "phrases")
    phrase_counts(docs, least, group, text).withColumnRenamed(group, "group").write.parquet(folder)
    counts = spark.read.parquet(folder)
    words = counts.filter("size > 1").withColumnRenamed("count", "a").withColumn("words", F.split("phrase", " "))

    def part(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    cuts = words.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "group", "phrase", "a", "k", F.expr(part("1", "k")).alias("head"), F.expr(part("k + 1", "size - k")).alias("tail"))
    whole = counts.filter("size > 0")
    cuts = cuts.join(whole.select("group", F.col("phrase").alias("head"), F.col("count").alias("l")), ["group", "head"])
    cuts = cuts.join(whole.select("group", F.col("phrase").alias("tail"), F.col("count").alias("r")), ["group", "tail"])
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (cast(l AS decimal(20, 0)) + r)").alias("score")
    cuts = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inside = words.filter("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)"))).withColumn(
        "start", F.explode(F.expr("sequence(1, size - length + 1)"))).select("group", F.expr(part("start", "length")).alias("phrase"), "a")
    longer = inside.groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = cuts.join(longer, ["group", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered))
    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    some = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    best = Window.partitionBy("group").orderBy(*order)
    ranked = kept.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    total = counts.filter("size = 0").select("group", F.col("count").alias("n"))
    return ranked.join(total, "group").select(F.col("group").alias(group), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest-knit phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
