"""Mix sources to target sizes by Pareto order sampling.

Each source has a target number of words.  A document's expected copies are
its source's target over its size, times the document's own preference; the
whole part is taken for certain and the fraction is the odds of one more copy.
Documents are ranked by ``u / (1 - u)`` over ``p / (1 - p)``, with ``u`` a hash
of the document, and the first of each source get that copy until the source
reaches its target: a sample of fixed size whose inclusion follows ``p``.

The cut of each source is found from sizes per slice of the ranking, so no
source is ever gathered in one task, and the texts themselves are not moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import fits_broadcast, keyed_join, running_totals
from tessera.session import checkpoint_root, read_table

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 2_000
#: Columns that the mix adds.
ADDED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")


def words_in(text: str = "text") -> Column:
    """Number of words of a text column (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    The sources, in code point order with null last, take the weights in turn
    and share the total size by them.  No target exceeds ``max_copies`` times
    its source's size; what is above is shared among the others by weight
    until none is above.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    # Sources reach their cap in the order of cap over weight.  The common level
    # per unit of weight, once the first of them are full, is highest where the
    # sharing settles.
    by_fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_w").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("_level", (F.sum("source_size").over(every) - full) / open_weight)
        .withColumn("target", F.least("_cap", F.max("_level").over(every) * F.col("_w")))
        .drop("_w", "_cap", "_level")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 0,
                preference: Column | None = None) -> DataFrame:
    """Add ``mix_size, mix_source_size, mix_target, mix_copies`` to ``docs`` (doc_id, source, text, ...).

    ``preference`` is a positive number per document (default 1; null or not
    positive counts as 1): within a source, expected copies are proportional
    to it.  Each source's copies come within half a document of its target
    where its documents allow it; none is taken more than ``max_copies``
    times.  A null source is a source of its own and null texts have size 0.
    Rows with equal id, source and size are treated alike, so repeated rows
    may be taken or left together.  An empty table stays empty.  All other
    columns pass unchanged, whatever their names; earlier columns of the four
    names are replaced.
    """
    prefer = F.lit(1.0) if preference is None else F.coalesce(F.when(preference > 0, preference.cast("double")), F.lit(1.0))
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", words_in().alias("mix_size"), prefer.alias("_prefer")).withColumns({
        # Two independent hashes of the row: its random number in (0, 1) and the order of ties.
        "_u": (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "mix_size"), F.lit(1 << 52)) + 0.5) / float(1 << 52),
        "_tie": F.xxhash64(F.lit(seed + 1), "doc_id", "mix_size"),
    })
    checkpoint_root(docs.sparkSession)
    slim = sized.select("source", "mix_size", "_prefer", "_u", "_tie").checkpoint()
    sources = source_targets(
        slim.groupBy("source").agg(
            F.sum("mix_size").alias("source_size"), F.count(F.lit(1)).alias("_rows"),
            F.sum(F.col("mix_size") * F.col("_prefer")).alias("_liked")),
        weights, max_copies,
    ).select("source", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), "_rows",
             F.coalesce(F.try_divide("target", "_liked"), F.lit(0.0)).alias("_rate")).checkpoint()
    if preference is not None:
        sources = _raise_rates(slim, sources, max_copies)

    ranked = _rank(keyed_join(slim, sources, ["source"], broadcast=fits_broadcast(sources)), max_copies)
    sure = ranked.groupBy("source").agg(F.sum(F.col("mix_size") * F.col("_whole")).alias("_sure"))
    # Buckets are slices of the ranking: for documents of equal preference the key is u itself.
    running = running_totals(
        ranked.filter(F.col("_part") > 0), [("_key", True), ("_tie", True)], by=["source"], row_number=None,
        sums={"_through": F.col("mix_size")},
        bucket=F.floor(F.col("_key") * F.ceil(F.col("_rows") / ROWS_PER_SLICE)).cast("int"))
    last = (
        keyed_join(running, sure, ["source"])
        .filter(F.col("_through") - F.col("mix_size") / 2 <= F.col("mix_target") - F.col("_sure"))
        .groupBy("source").agg(F.max(F.struct("_key", "_tie")).alias("_last"))
    )
    cuts = keyed_join(sources, last, ["source"], "left").checkpoint()
    extra = (F.col("_part") > 0) & F.coalesce(F.struct("_key", "_tie") <= F.col("_last"), F.lit(False))
    # One row per source: sent to the documents if it is small, so that texts stay where they are.
    return _rank(keyed_join(sized, cuts, ["source"], broadcast=fits_broadcast(cuts)), max_copies).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ADDED], "mix_size", "mix_source_size", "mix_target",
        (F.col("_whole") + extra.cast("int")).cast("int").alias("mix_copies"))


def _raise_rates(slim: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Raise each source's rate until its documents' expected copies, none above ``max_copies``, add up to its target.

    Documents at the maximum stay there when the rate rises, so each pass
    shares what is left of the target among the others, until no more reach it.
    """
    before = -1
    while True:
        full = F.col("_rate") * F.col("_prefer") >= max_copies
        left = keyed_join(slim, sources, ["source"], broadcast=fits_broadcast(sources)).groupBy("source").agg(
            F.count_if(full).alias("_full"), F.coalesce(F.sum(F.when(full, F.col("mix_size"))), F.lit(0)).alias("_taken"),
            F.sum(F.when(~full, F.col("mix_size") * F.col("_prefer"))).alias("_open")).checkpoint()
        now = left.agg(F.sum("_full")).first()[0] or 0
        if now == before:
            return sources
        before = now
        rate = F.try_divide(F.col("mix_target") - max_copies * F.col("_taken"), F.col("_open"))
        sources = keyed_join(sources, left, ["source"]).withColumn(
            "_rate", F.greatest("_rate", F.coalesce(rate, F.lit(0.0)))).drop("_full", "_taken", "_open").checkpoint()


def _rank(rows: DataFrame, max_copies: int) -> DataFrame:
    """Certain copies, the odds' fraction and the ranking key of each document, scaled into [0, 1)."""
    expected = F.least(F.col("_rate") * F.col("_prefer"), F.lit(float(max_copies)))
    odds = F.col("_part") / (1 - F.col("_part"))
    # Ranking by x = u/(1-u) / odds equals ranking by cx / (1 + cx) for any c > 0 of the
    # source; its own usual odds as c spread the keys evenly.
    usual = F.col("_rate") - F.floor("_rate")
    usual = F.when((usual > 1e-9) & (usual < 1 - 1e-9), usual / (1 - usual)).otherwise(1.0)
    x = F.col("_u") / (1 - F.col("_u")) / odds * usual
    return (
        rows.withColumn("_whole", F.floor(expected))
        .withColumn("_part", expected - F.col("_whole"))
        .withColumn("_key", F.when(F.col("_part") > 0, F.least(x / (1 + x), F.lit(1 - 2.0**-53))))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
