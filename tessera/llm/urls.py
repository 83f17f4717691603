"""Filter URLs by host and path rules, then by associations mined from labels.

Listed rules come first.  URLs that none of them fits are judged by
association rules: FP-growth finds combinations of URL tokens (domains, path
words, query keys) that occur often among labelled URLs, and those that mostly
lead to unwanted pages become rules.  An index from tokens to rules then finds
the rules whose tokens a URL has.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, read_table

UNWANTED = "label=unwanted"
#: A combination is a rule if so many unwanted URLs have it, however many others are labelled, and they are this share of all that have it.
MIN_UNWANTED = 5
MIN_CONFIDENCE = 0.5
#: Odds that chance alone gives any rule at all.
CHANCE = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host, its subdomains, and paths that start alike."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


LISTED = (
    ListedRule("net", "/", "block"),
    ListedRule("example.net", "/en/", "allow"),
    ListedRule("example.com", "/de/", "block"),
    ListedRule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows ``://`` up to the path, in lower case, and the path; both empty without ``://``."""
    rest = F.when(F.coalesce(F.instr(url, "://"), F.lit(0)) > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: each domain it is under, words of its path and keys of its query."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    words = F.transform(F.filter(F.split(path, r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}")), lambda w: F.concat(F.lit("path="), F.lower(w)))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), 1), lambda k: F.concat(F.lit("query="), k))
    return F.coalesce(F.array_distinct(F.concat(domains, words, keys)), F.array().cast("array<string>"))


def beats_chance(unwanted: Column, labelled: Column, share: float, tried: int) -> Column:
    """Whether ``unwanted`` of ``labelled`` URLs are more than chance would give the luckiest of ``tried`` combinations.

    Chernoff's bound on the odds of so many unwanted URLs, where ``share`` of
    all are unwanted, must stay below ``CHANCE`` after all tries.
    """
    part = unwanted / labelled
    rest = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0.0)
    return (part > share) & (labelled * (part * F.log(part / share) + rest) >= math.log(max(tried, 1) / CHANCE))


def mine_rules(labelled: DataFrame, min_unwanted: int = MIN_UNWANTED, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``tokens, confidence, unwanted`` of the combinations that mark unwanted URLs.

    ``labelled`` has ``url`` and boolean ``unwanted``; rows where either is
    null are no evidence, and repeated rows count once.  A rule's URLs must be
    unwanted clearly more often than labelled URLs in general, so labels that
    don't depend on the URL, or are all alike, give no rules.  A token that is
    a rule by itself is not combined with others, as its rule fits all their
    URLs; one that too few unwanted URLs have can't be part of a rule.
    """
    known = labelled.filter(F.col("url").isNotNull() & F.col("unwanted").isNotNull()).select("url", "unwanted").distinct().select(
        F.monotonically_increasing_id().alias("row"), "url", "unwanted").checkpoint()
    share = min(max(known.agg(F.avg(F.col("unwanted").cast("int"))).first()[0] or 0.0, 1e-9), 1 - 1e-9)
    rows = known.select("row", "unwanted", F.explode(url_tokens(F.col("url"))).alias("token"))
    counts = rows.groupBy("token").agg(F.count_if("unwanted").alias("unwanted"), F.count(F.lit(1)).alias("labelled")).filter(
        F.col("unwanted") >= min_unwanted).checkpoint()
    tried = counts.count()

    def rule(tried: int) -> Column:
        return (F.col("unwanted") / F.col("labelled") >= min_confidence) & beats_chance(F.col("unwanted"), F.col("labelled"), share, tried)

    # Fewer unwanted URLs than this can't beat chance even where all URLs of a combination are unwanted.
    least = max(min_unwanted, math.ceil(math.log(max(tried, 1) / CHANCE) / -math.log(share)))
    items = rows.join(counts.filter(~rule(tried) & (F.col("unwanted") >= least)).select("token"), "token").groupBy("row").agg(F.concat(
        F.collect_list("token"), F.when(F.first("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))).alias("items")).checkpoint()
    # Half a URL less, so that rounding doesn't ask for one more.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, items.count()))).fit(items).freqItemsets
    marked = F.array_contains("items", UNWANTED)
    combined = (
        found.groupBy(F.array_sort(F.array_remove("items", UNWANTED)).alias("tokens"))
        .agg(F.max(F.when(marked, F.col("freq"))).alias("unwanted"), F.max(F.when(~marked, F.col("freq"))).alias("labelled"))
        .filter((F.size("tokens") > 1) & (F.col("unwanted") >= least)).checkpoint()
    )
    rules = counts.filter(rule(tried)).withColumn("tokens", F.array("token")).drop("token").unionByName(
        combined.filter(rule(tried + combined.count())))
    return rules.select("tokens", (F.col("unwanted") / F.col("labelled")).alias("confidence"), "unwanted")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, confidence`` of the distinct URLs that have all tokens of a rule, with the surest rule's confidence."""
    indexed = rules.select(F.xxhash64(F.array_sort("tokens")).alias("rule"), "confidence", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    tokens = urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    return (
        tokens.join(indexed, "token").groupBy("url", "rule")
        .agg(F.count(F.lit(1)).alias("found"), F.first("size").alias("size"), F.first("confidence").alias("confidence"))
        .filter("found = size").groupBy("url").agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, listed: tuple[ListedRule, ...] = LISTED) -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages`` (url, ...).

    The longest listed rule that fits decides.  Without one, a URL is blocked
    if it matches a mined rule, else allowed; null URLs are allowed.  An empty
    ``labelled`` gives no mined rules.  All other columns pass unchanged,
    whatever their names; earlier columns of the four names are replaced.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(listed, key=lambda r: len(r.name)):
        rule = F.when(r.fits(F.col("_host"), F.col("_path")), r.name).otherwise(rule)
        verdict = F.when(r.fits(F.col("_host"), F.col("_path")), r.verdict).otherwise(verdict)
    rows = pages.select(F.struct("*").alias("row"), "url", host.alias("_host"), path.alias("_path")).withColumns({"_rule": rule, "_listed": verdict})
    mined = mine_rules(labelled).checkpoint()
    found = matched_urls(rows.filter("_listed IS NULL AND url IS NOT NULL"), mined).select(F.col("url").alias("_url"), "confidence")
    return rows.join(found, F.col("url") == F.col("_url"), "left").select(
        *[F.col(f"row.`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")],
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        F.coalesce("_listed", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL; the labels of toxic documents reach URLs through the document number in their path."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.col("toxic") == 1).alias("unwanted"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("long")
    labelled = pages.withColumn("doc_id", number).join(labels, "doc_id").select("url", "unwanted")
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict")
