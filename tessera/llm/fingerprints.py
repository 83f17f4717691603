"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector and a text's fingerprint is the sum
of its paragraphs' vectors, each lane modulo 2^32.  The order of paragraphs
doesn't matter, and a paragraph is added to or taken from a text by adding or
subtracting its vector, without reading the rest.

The first lanes are a strong hash of whole paragraphs, for equality.  The
others count, for each bit of two hashes, in how many of the paragraph's
runs of three words it is set.  Read as votes for or against each bit, they form a
random projection, so the angle between two fingerprints estimates how much
of their texts is shared.

Everything here is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import order_buckets
from tessera.session import read_table

LANE = (1 << 32) - 1
#: One in both halves of a long: the lowest bit of two packed lanes.
PAIR = (1 << 32) + 1
#: One in each byte of a long.
BYTES = 0x0101010101010101
HASHES = 2
#: Scripts written without spaces; each of their characters is a word.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: A word or a line's end.  Long unbroken strings are several words, so that they compare too.
WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]{{1,16}}|[{UNSPACED}\p{{So}}\n]"
ROWS_PER_SLICE = 5_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(LANE))


def _high(x: Column) -> Column:
    return F.shiftrightunsigned(x, 32)


def _hashes(parts: Column, salt: int) -> Column:
    return F.transform(parts, lambda p: F.xxhash64(p, F.lit(salt)))


def word_runs(text: Column) -> Column:
    """A hash for each three words that follow each other in a line of the text; a shorter line is one run."""
    end = F.xxhash64(F.lit("\n"))
    words = F.transform(F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(WORD), 0), lambda w: F.xxhash64(w))

    def runs(words: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            second, third = F.get(words, i + 1), F.get(words, i + 2)
            full = (second != end) & (third != end)
            starts = F.coalesce(F.get(words, i - 1) == end, F.lit(True))
            return F.when((first != end) & (full | starts), F.xxhash64(first, second, F.when(second != end, third)))

        return F.transform(words, run)

    return F.filter(_let(words, runs), lambda r: r.isNotNull())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs with two 32-bit lanes each.

    Paragraphs are lines.  A null text counts as empty, which is one empty
    paragraph.
    """
    text = F.coalesce(text, F.lit(""))

    def strong(salt: int) -> Column:
        def total(hashes: Column, shift: int) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: _low(a + _low(F.shiftrightunsigned(h, shift))))

        return _let(_hashes(F.split(text, "\n"), salt), lambda h: total(h, 0).bitwiseOR(F.shiftleft(total(h, 32), 32)))

    def votes(runs: Column, salt: int) -> Column:
        # Each byte counts up to 127 runs, eight bits of the hash at once; their totals then go to the 32-bit lanes.
        def counted(hashes: Column) -> Column:
            return F.array(*[F.aggregate(
                hashes, F.lit(0).cast("long"), lambda a, h: a + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(BYTES))) for bit in range(8)])

        def lane(blocks: Column, bit: int) -> Column:
            return F.aggregate(blocks, F.lit(0).cast("long"), lambda a, b: a + F.shiftrightunsigned(b[bit % 8], bit - bit % 8).bitwiseAND(F.lit(127 * PAIR)))

        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(runs) / 127).cast("int")), lambda i: _let(_hashes(F.slice(runs, i * 127 + 1, 127), salt), counted))
        return _let(blocks, lambda blocks: F.array(*[lane(blocks, bit) for bit in range(32)]))

    return F.concat(F.array(*[strong(i) for i in range(HASHES)]), _let(word_runs(text), lambda runs: F.concat(
        F.array(F.size(runs).cast("long")), *[votes(runs, HASHES + i) for i in range(HASHES)])))


def _lanes(a: Column, b: Column, of: Callable[[Column, Column], Column]) -> Column:
    """Combine two fingerprints lane by lane, modulo 2^32."""
    return F.zip_with(a, b, lambda x, y: _low(of(_low(x), _low(y))).bitwiseOR(F.shiftleft(_low(of(_high(x), _high(y))), 32)))


def insert(fingerprint: Column, added: Column) -> Column:
    """The fingerprint with the paragraphs of another added."""
    return _lanes(fingerprint, added, lambda x, y: x + y)


def delete(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint with the paragraphs of another taken away."""
    return _lanes(fingerprint, removed, lambda x, y: x - y)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs in common, 0 to 1 (1 for equal fingerprints)."""

    def ballots(f: Column) -> Column:
        n = F.element_at(f, HASHES + 1)
        lanes = F.slice(f, HASHES + 2, 32 * HASHES)
        return _let(n, lambda n: F.flatten(F.transform(lanes, lambda x: F.array(
            (2 * _low(x) - n).cast("double"), (2 * _high(x) - n).cast("double")))))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    def angle(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        return F.coalesce(F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y))), F.lit(0.0))

    apart = _let(F.struct(ballots(a).alias("x"), ballots(b).alias("y")), angle)
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), apart)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, 16 for each long."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row columns of the next row by ``key``; after the last comes the first.

    ``columns`` maps new names to existing columns.  The table is cut into
    slices of the key's order.  A copy of each slice's first row goes to the
    end of the slice before it, so every row finds its next within its slice.
    A null key is the lowest; rows with equal keys follow each other in the
    order of their hashes.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    sliced, _ = order_buckets(docs.withColumn("_place", place), [("_place", True)], rows_per_bucket=ROWS_PER_SLICE)
    firsts = sorted(tuple(r) for r in sliced.groupBy("_bucket").agg(F.min("_place")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    ends = docs.sparkSession.createDataFrame(before, "_place long, _before int")  # a row for each slice
    copies = sliced.drop("_bucket").join(F.broadcast(ends), "_place").withColumnRenamed("_before", "_bucket")
    both = sliced.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True)))
    order = Window.partitionBy("_bucket").orderBy("_copy", "_place", F.xxhash64(*columns.values()))
    return (
        both.withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
        .filter(~F.col("_copy")).drop("_copy", "_place", "_bucket")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every text, an edited form of it and the next text, and compare them.

    The edited text has its second half replaced by as many first characters
    of the next document, or by all it has.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("own", fingerprint(F.col("text"))), "doc_id", {"next_text": "text", "next": "own"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.left("text", n - half), F.left("next_text", half)))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next", fingerprint(F.col("edited")).alias("other"),
    ).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
