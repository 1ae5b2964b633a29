"""Filtering of pages by url: fixed rules first, then the reputation of the host.

The rules judge some pages of most hosts, and these verdicts are the outcomes that reputations rest on. A host
with few of them is drawn towards its registered domain, a domain towards its suffix, and a suffix towards all pages:
each level's beta distribution has its mean from the level above and as much weight as the levels' own spread supports.
Above the hosts, each member of a group counts about once, however many pages it has, so that one owner's pages say
little about other owners.
A page without a rule is blocked when even the lower bound of its host's share of blocked pages is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

# (verdict, host, path): a rule holds for its host and all below it, where the path starts as given.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
# Labels under which countries register domains one level further down, such as example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 200.0
BOUND_DEVIATIONS = 1.645  # one-sided, 95 %


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    fits = F.lit(None)
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        fits = F.when(here, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def registered(host: Column) -> tuple[Column, Column]:
    """The domain that an owner registers, and the suffix below which it lies. A host that is no more than a suffix is both."""
    country = host.rlike(rf"(^|\.)({'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}$")
    return (F.when(country, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)),
            F.when(country, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)))


def shrunk(level: DataFrame, keys: list[str], above: DataFrame, above_keys: list[str]) -> DataFrame:
    """``keys, n, blocked, a, b``: the beta posterior of each group, with a prior from the level above.

    The prior's weight follows from how far the groups' shares lie apart beyond chance (method of moments).
    """
    mean = F.col("above_a") / (F.col("above_a") + F.col("above_b"))
    joined = level.join(above.select(*above_keys, F.col("a").alias("above_a"), F.col("b").alias("above_b")), above_keys)
    judged = joined.where("n > 1")
    spread = judged.agg(
        F.sum(F.pow(F.col("blocked") - F.col("n") * mean, 2)).alias("seen"), F.sum(F.col("n") * mean * (1 - mean)).alias("chance"),
        F.sum(F.col("n") * (F.col("n") - 1) * mean * (1 - mean)).alias("most"), F.count("*").alias("groups")).first()
    weight = LEAST_WEIGHT
    if spread["groups"] > 1 and spread["most"]:  # a single group shows no spread
        alike = (spread["seen"] - spread["chance"]) / spread["most"]
        weight = min(MOST_WEIGHT, max(LEAST_WEIGHT, 1 / alike - 1 if alike > 0 else MOST_WEIGHT))
    return joined.select(*keys, "n", "blocked", (F.lit(weight) * mean + F.col("blocked")).alias("a"),
                         (F.lit(weight) * (1 - mean) + F.col("n") - F.col("blocked")).alias("b"))


def host_reputations(pages: DataFrame) -> DataFrame:
    """``host, n, blocked, a, b`` from ``host, verdict`` rows, where the verdict may be null."""
    counts = [F.sum(F.col(c) / (F.col("n") + 1)).alias(c) for c in ("n", "blocked")]
    hosts = pages.groupBy("host").agg(F.count("verdict").alias("n"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"))
    domain, suffix = registered(F.col("host"))
    hosts = staged(hosts.select("host", "n", "blocked", domain.alias("domain"), suffix.alias("suffix")))  # every level reads these counts, not the pages
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    total = suffixes.agg(*counts).select(F.lit(1).alias("all"), (F.coalesce("blocked", F.lit(0)) + 1).alias("a"), (
        F.coalesce(F.col("n") - F.col("blocked"), F.lit(0)) + 1).alias("b"))
    suffixes = shrunk(suffixes.withColumn("all", F.lit(1)), ["suffix"], total, ["all"])
    domains = shrunk(domains, ["domain"], suffixes, ["suffix"])
    return shrunk(hosts, ["host"], domains, ["domain"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, key: str = "page_id", url: str = "url",
               most_blocked: float = 0.5) -> DataFrame:
    """``key, host, path, rule, verdict, blocked_share`` per page.

    ``rule`` is null where the host's reputation decides; ``blocked_share`` is that reputation's mean. A null url, or one
    without ``://``, has an empty host and path, and the empty host is judged like any other. Rows stay as they are,
    repeated ones and null keys included. Other columns are ignored.
    """
    host, path = url_parts(F.coalesce(F.col(url), F.lit("")))
    parts = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "id", "host", "path", "found.rule", "found.verdict")
    a, b = F.col("a"), F.col("b")
    mean, deviation = a / (a + b), F.sqrt(a * b / (a + b + 1)) / (a + b)
    reputations = host_reputations(found.select("host", "verdict")).select("host", mean.alias("blocked_share"), F.when(
        mean - BOUND_DEVIATIONS * deviation > most_blocked, "block").otherwise("allow").alias("usual"))
    return found.join(reputations, "host", "left").select(
        F.col("id").alias(key), "host", "path", "rule", F.coalesce("verdict", "usual").alias("verdict"), "blocked_share")
