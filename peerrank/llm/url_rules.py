"""URL filtering by fixed host and path rules and by association rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.llm.storage import saved


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


HOST_RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """The text after the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[HostRule] = HOST_RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL that rules combine: scheme, every parent domain, words of the host,
    path and query. Numbers are left out, as they name pages and not kinds of pages."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.concat(F.lit("host:"), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    words = F.transform(F.split(F.lower(host), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("name:"), w))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    parts = F.transform(F.split(F.lower(rest), r"[^\p{L}\p{N}_]+"), lambda w: F.concat(F.lit("path:"), w))
    scheme = F.array(F.concat(F.lit("scheme:"), F.lower(F.regexp_extract(url, r"^([A-Za-z]+)://", 1))))
    tokens = F.array_distinct(F.concat(scheme, domains, words, parts))
    return F.coalesce(F.filter(tokens, lambda t: ~t.rlike(r":\d*$")), F.array().cast("array<string>"))


def holding(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, tokens): which of ``urls(url, own)`` hold all ``tokens`` of a rule.

    The inverted index lists each rule under its rarest token, so a URL meets few rules that don't match. Rules with
    a token that no URL has match none.
    """
    named = rules.select("tokens", F.explode("tokens").alias("token"))
    counts = (urls.select(F.explode("own").alias("token")).join(named.select("token").distinct(), "token")
              .groupBy("token").count())
    index = named.join(counts, "token", "left").groupBy("tokens").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token")).alias("token"))
    return (urls.select("url", "own", F.explode("own").alias("token")).join(index, "token")
            .where(F.size(F.array_except("tokens", "own")) == 0).select("url", "tokens"))


def alike_urls(urls: DataFrame) -> DataFrame:
    """(own, bad, every): for each set of tokens that URLs of ``urls(url, own, bad)`` have, how many are bad, and how many there are."""
    return urls.groupBy(F.array_sort("own").alias("own")).agg(F.count_if("bad").alias("bad"), F.count("*").alias("every"))


def shortened(rules: DataFrame, alike: DataFrame, min_confidence: float, min_urls: int) -> DataFrame:
    """(tokens, confidence, urls): of each combination ``tokens``, the fewest tokens that make a rule, if any do.

    Tokens are taken in order of their number of good URLs among ``alike(own, bad, every)``, until enough of the URLs that
    hold them all are bad. URLs with the same tokens are compared with a rule once.
    """
    good = (alike.select((F.col("every") - F.col("bad")).alias("good"), F.explode("own").alias("token"))
            .join(rules.select(F.explode("tokens").alias("token")).distinct(), "token").groupBy("token").agg(F.sum("good").alias("count")))
    ordered = (rules.distinct().select("tokens", F.explode("tokens").alias("token")).join(good, "token", "left")
               .groupBy("tokens").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))).alias("by"))
               .select(F.col("by.token").alias("tokens"), F.col("by.token")[0].alias("token")))
    lacking = F.array_position(F.transform("tokens", lambda t: F.array_contains("own", t)), F.lit(False))
    held = F.when(lacking == 0, F.size("tokens")).otherwise(lacking - 1).cast("int")
    counts = (alike.select("own", "bad", "every", F.explode("own").alias("token")).join(ordered, "token")
              .groupBy("tokens", held.alias("held")).agg(F.sum("bad").alias("bad"), F.sum("every").alias("every"))
              .select("tokens", F.explode(F.sequence(F.lit(1), "held")).alias("length"), "bad", "every")
              .groupBy("tokens", "length").agg(F.sum("bad").alias("urls"), (F.sum("bad") / F.sum("every")).alias("confidence"))
              .where((F.col("confidence") >= min_confidence) & (F.col("urls") >= min_urls)))
    return (counts.groupBy("tokens").agg(F.min(F.struct("length", "confidence", "urls")).alias("least"))
            .select(F.array_sort(F.slice("tokens", 1, F.col("least.length"))).alias("tokens"), "least.confidence", "least.urls").distinct())


def grouped_tokens(held: DataFrame, min_urls: int) -> DataFrame:
    """(tokens): the tokens of ``held(url, token)`` in groups that occur in the same URLs, at least ``min_urls``."""
    marks = [F.bit_xor(F.xxhash64("url", F.lit(k))).alias(f"mark{k}") for k in range(2)]
    return (held.groupBy("token").agg(F.count("*").alias("urls"), *marks).where(F.col("urls") >= min_urls)
            .groupBy("urls", "mark0", "mark1").agg(F.array_sort(F.collect_list("token")).alias("tokens")).select("tokens"))


def mine_rules(labelled: DataFrame, *, min_confidence: float = 0.8, min_urls: int = 5) -> DataFrame:
    """(tokens, confidence, urls): token combinations of at least ``min_urls`` bad URLs that few good URLs hold.

    ``labelled(url, bad)`` holds labelled URLs; rows with a null in either are ignored, repeated ones count again.
    Of tokens that always occur together, one stands for all; those that occur in the same bad URLs are one item.
    Items that make a rule by themselves come first. Among the bad URLs that these don't block, FP-growth finds the
    combinations of items, and all labelled URLs decide on their confidence. An empty table gives no rules.
    """
    tokens = saved(labelled.where("url IS NOT NULL AND bad IS NOT NULL")
                   .select(F.uuid().alias("row"), "bad", url_tokens(F.col("url")).alias("own"))
                   .select(F.col("row").alias("url"), "bad", F.explode("own").alias("token")))
    named = grouped_tokens(tokens, min_urls).select(F.col("tokens")[0].alias("token"))
    told = saved(tokens.join(named, "token"))
    urls = saved(told.groupBy("url", "bad").agg(F.collect_list("token").alias("own")))
    alike = saved(alike_urls(urls))
    bad = told.where("bad")
    single = saved(shortened(grouped_tokens(bad, min_urls), alike, min_confidence, min_urls))

    left = saved(bad.join(holding(urls.where("bad"), single.select("tokens")).select("url").distinct(), "url", "left_anti"))
    items = saved(grouped_tokens(left, min_urls).withColumn("item", F.col("tokens")[0]))
    baskets = saved(left.join(items, F.col("token") == F.col("item")).groupBy("url").agg(F.collect_list("item").alias("items")))
    total = baskets.count()
    if total < min_urls:
        return single
    found = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / total).fit(baskets).freqItemsets.where("size(items) > 1")
    combined = (found.select("items", F.explode("items").alias("item")).join(items, "item")
                .groupBy("items").agg(F.flatten(F.collect_list("tokens")).alias("tokens")).select(F.array_sort("tokens").alias("tokens")))
    rules = saved(single.unionAll(shortened(saved(combined), alike, min_confidence, min_urls)).distinct())
    # A longer rule says nothing new where a shorter one that it contains blocks already.
    implied = (holding(rules.select(F.col("tokens").alias("url"), F.col("tokens").alias("own")), rules.select("tokens"))
               .where(F.size("tokens") < F.size("url")).select(F.col("url").alias("tokens")))
    return rules.join(implied, "tokens", "left_anti")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct URLs of ``urls(url)`` that hold all tokens of a rule."""
    tokens = saved(urls.where("url IS NOT NULL").distinct().select("url", url_tokens(F.col("url")).alias("own")))
    return holding(tokens, rules).select("url").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[HostRule] = HOST_RULES) -> DataFrame:
    """(id, host, path, rule, verdict) per row of ``pages``.

    The longest fixed rule decides; elsewhere a URL is blocked if an association rule mined from
    ``labelled(url, bad)`` matches, and allowed otherwise, as is a null URL.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    parts = rows.withColumns({"host": host_of(url), "path": path_of(url)})
    ruled = parts.withColumn("fixed", longest_rule(F.col("host"), F.col("path"), rules))
    open_urls = ruled.where("fixed IS NULL").select("url")
    blocked = matching_urls(open_urls, mine_rules(labelled)).withColumn("mined", F.lit("block"))
    return ruled.join(blocked, "url", "left").select(
        "id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "mined", F.lit("allow")).alias("verdict"))
