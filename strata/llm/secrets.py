"""Credentials in texts, and how widely each is copied.

Three patterns find secrets wherever they are: a value assigned to a telling name, access key ids and long
hexadecimal numbers. A wider pattern finds other long tokens whose letters and digits look drawn at random, unlike those of paths, file
names, UUIDs and joined words. Most are harmless all the same, and the corpus tells them apart: a token that different owners' documents share is a published example, while one that stays with a single
owner looks live and is reported as well. It still does when whole documents are copied to other owners, so equal texts count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+"
# (kind, pattern, shortest match); a kind's place in this list breaks ties between spans.
KINDS = (("assign", ASSIGN, 0), ("access", "AKIA[A-Z0-9]{14,}", 18), ("hex", "[0-9a-f]{16,}", 16), ("bare", TOKEN, 20))
SHORTEST_VALUE = 12
UUID = "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
# Where the kind of character changes in a way that words, numbers and capitals at their beginning rarely do.
CHANGE = "(?<=[a-z])[A-Z]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"
MASK = "[SECRET]"


def matches(text: Column, place: int) -> Column:
    """Array of ``(place, i, gap, value)``: each match and the characters since the one before."""
    _, pattern, shortest = KINDS[place]
    pattern = F.lit(pattern)
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    rows = F.transform(pairs, lambda p, i: F.struct(
        F.lit(place).alias("place"), i.alias("i"), p["gap"].alias("gap"), p["value"].alias("value")))
    return F.when(text.rlike(KINDS[place][1]), F.filter(rows, lambda r: r["value"].isNotNull()))


def looks_random(token: Column) -> Column:
    """Whether a token changes between letters, digits and capitals as often as a random one."""
    return (4 * F.regexp_count(token, F.lit(CHANGE)) >= F.length(token)) & ~token.rlike(UUID)


def find_spans(docs: DataFrame) -> DataFrame:
    """``id, owner, content, place, start, end, digest`` for ``id, owner, text`` rows; offsets in characters."""
    none = F.array().cast("array<struct<place:int,i:int,gap:int,value:string>>")
    found = F.concat(*(F.coalesce(matches(F.col("text"), place), none) for place in range(len(KINDS))))
    rows = docs.select("id", "owner", F.xxhash64("text").alias("content"), F.explode(found).alias("m")).select("id", "owner", "content", "m.*")
    before = Window.partitionBy("id", "place").orderBy("i")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(before))
    secret = F.when(F.col("place") == 0, F.regexp_extract("value", ASSIGN, 2)).otherwise(F.col("value"))
    long_enough = F.when(F.col("place") == 0, F.length(secret) >= SHORTEST_VALUE).when(
        F.col("place") == 3, (F.length("value") >= KINDS[3][2]) & looks_random(F.col("value"))).otherwise(F.lit(True))
    return rows.where(long_enough).select(
        "id", "owner", "content", "place", (F.col("end") - F.length("value")).alias("start"), "end", F.sha2(secret, 256).alias("digest"))


def ownership(spans: DataFrame) -> DataFrame:
    """``digest, owned``: whether a single owner has every distinct text that a value occurs in."""
    # A null owner has them all, for comparison. Copies are counted away step by step.
    holders = spans.select("digest", "content", "owner").distinct().select("digest", "content", F.explode(F.array("owner", F.lit(None))).alias("owner"))
    texts = holders.distinct().groupBy("digest", "owner").count()
    return texts.groupBy("digest").agg((F.max(F.when(F.col("owner").isNotNull(), F.col("count"))) == F.max("count")).alias("owned"))


def secret_spans(docs: DataFrame, key: str, text: str, owner: str) -> DataFrame:
    """All spans to report, with ``owned`` for those whose value stays with one owner."""
    source = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = staged(find_spans(source))
    known = spans.join(ownership(spans), "digest")
    # A bare token that another kind's span touches is reported there already.
    others = Window.partitionBy("id").orderBy("start", "end", "place")
    last = F.max(F.when(F.col("place") < 3, F.col("end"))).over(others)
    following = F.min(F.when(F.col("place") < 3, F.col("start"))).over(others.rowsBetween(1, Window.unboundedFollowing))
    known = known.withColumn("covered", F.coalesce(last > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False)))
    return known.where((F.col("place") < 3) | (~F.col("covered") & F.col("owned"))).drop("covered")


def joined_spans(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k, _, _ in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``key, n_assign, n_access, n_hex, n_bare, n_owned, base_spans, spans`` per document.

    Each document is a repository of the owner that ``owner`` names; a null owner is one of its own. Spans read
    ``kind:start:end`` in order of start and kind, in characters, joined by commas. ``base_spans`` leaves bare tokens out;
    ``n_owned`` counts the spans whose value stays with one owner, copies of whole texts aside. Null and empty texts have no spans. Keys are unique; rows
    with a null key are left out. Other columns are ignored.
    """
    span = F.struct("start", "place", "end")
    counts = [F.count(F.when(F.col("place") == i, 1)).alias(f"n_{kind}") for i, (kind, _, _) in enumerate(KINDS)]
    found = secret_spans(docs, key, text, owner).groupBy("id").agg(
        *counts, F.count(F.when(F.col("owned"), 1)).alias("n_owned"), F.sort_array(F.collect_list(span)).alias("all"))
    numbers = [f"n_{kind}" for kind, _, _ in KINDS] + ["n_owned"]
    return docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).join(found, "id", "left").select(
        F.col("id").alias(key), *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers),
        F.coalesce(joined_spans(F.filter("all", lambda s: s["place"] < 3)), F.lit("")).alias("base_spans"),
        F.coalesce(joined_spans(F.col("all")), F.lit("")).alias("spans"))


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with every reported span replaced by a mask; spans that overlap or touch share one.

    Rows without secrets stay as they are, as do those with a null key.
    """
    by_start = Window.partitionBy("id").orderBy("start", "end", "place")
    reached = F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.row_number().over(by_start) == 1
    pieces = secret_spans(docs, key, text, owner).select("id", "start", "end", reached.alias("reached"), first.alias("first")).select(
        "id", "end", F.struct("start", "end", "reached", (F.col("first") | (F.col("start") > F.col("reached"))).alias("new")).alias("piece"))
    # Few documents hold secrets. Staged, the masks' size is known, and the join broadcasts them instead of shuffling all texts.
    masks = staged(pieces.groupBy("id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"), F.max("end").alias("last")))
    # The rows travel as one column each, so that their names can't clash with those of the masks.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    kept = F.transform("pieces", lambda p: F.when(p["new"], F.concat(
        F.substring("text", p["reached"] + 1, p["start"] - p["reached"]), F.lit(MASK))).otherwise(F.lit("")))
    masked = F.concat(F.array_join(kept, ""), F.substring("text", F.col("last") + 1, F.length("text")))
    return rows.join(masks, "id", "left").select(*(
        F.when(F.col("last").isNull(), F.col("text")).otherwise(masked).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
