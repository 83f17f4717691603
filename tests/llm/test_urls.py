"""URL rules: listed ones to the letter, mined ones against planted labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm import urls


def plain(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    tail = rest[end:]
    stop = min([tail.find(c) for c in "?#" if c in tail], default=len(tail))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), tail[:stop]


URLS = ["http://a.example.NET/en/1", "http://example.net/fr/", "http://net", "http://net/", "http://planet/x", "http://m.example.com/de/4?x=1#y",
        "http://example.com/DE/4", "https://É.b.org/fr/2#/de/", "http://b.org?q=http://c.net/", None, "", "no scheme", "http://example.com/de", "x\ny://a.net/z\n"]


def test_listed_rules(spark):
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, unwanted boolean")
    got = urls.judge_urls(table, none).collect()
    assert len(got) == 2 * len(URLS)
    for r in got:
        host, path = plain(r["url"])
        fit = [x for x in urls.LISTED if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fit, key=lambda x: len(x.name), default=None)
        assert (r["host"], r["path"]) == (host, path)
        assert (r["rule"], r["verdict"]) == ((best.name, best.verdict) if best else (None, "allow"))
    assert urls.judge_urls(table.limit(0), none).count() == 0


def test_mined_rules_find_planted_combinations(spark):
    """Only /casino/ pages of bad.example are unwanted; neither token is enough alone."""
    rows = []
    for i in range(400):
        host, word = ("bad" if i % 2 else "good"), ("casino" if i % 4 < 2 else "news")
        rows.append((f"https://{host}.example/{word}/{i}", host == "bad" and word == "casino"))
    labelled = spark.createDataFrame([*rows, (None, True), ("http://x.example/", None)], "url string, unwanted boolean")
    new = spark.createDataFrame([("https://bad.example/casino/900",), ("https://bad.example/news/900",), ("https://good.example/casino/900",)], "url string")
    rules = urls.mine_rules(labelled, min_confidence=0.9)
    assert rules.filter(F.array_contains("tokens", "path=casino") & F.array_contains("tokens", "host=bad.example")).count()
    assert [r["url"] for r in urls.matched_urls(new, rules).collect()] == ["https://bad.example/casino/900"]


def test_a_planted_host_stays_blocked_among_many_labelled_urls(spark):
    few = spark.range(10).select(F.format_string("https://planted.example/%d", "id").alias("url"), F.lit(True).alias("unwanted"))
    many = spark.range(20_000).select(F.format_string("https://h%d.example/page/%d", F.col("id") % 50, "id").alias("url"), F.lit(False).alias("unwanted"))
    pages = spark.createDataFrame([("https://planted.example/new",), ("https://h1.example/page/new",)], "url string")
    for labelled in (few.union(many.limit(100)), few.union(many)):
        got = {r["host"]: r["verdict"] for r in urls.judge_urls(pages, labelled).collect()}
        assert got == {"planted.example": "block", "h1.example": "allow"}


def test_random_labels_block_almost_nothing(spark):
    """URLs of seven random words, 30% of them unwanted whatever their words."""
    def table(first, n):
        words = [F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(40))) for k in range(7)]
        return spark.range(first, first + n).select(F.concat_ws("/", F.lit("https://a.example"), *words, "id").alias("url"),
                                                    (F.pmod(F.xxhash64("id"), F.lit(10)) < 3).alias("unwanted"))
    for n in (2_000, 8_000):
        assert urls.matched_urls(table(100_000, 2_000), urls.mine_rules(table(0, n))).count() < 20


def test_other_columns_pass_unchanged(spark):
    names = ["_url", "_host", "_path", "_rule", "_listed", "confidence", "row"]
    pages = spark.createDataFrame([("http://x.org/fr/", *names)], ["url", *names])
    got = urls.judge_urls(pages, spark.createDataFrame([], "url string, unwanted boolean"))
    assert got.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    assert got.select(*names).first() == tuple(names)
