"""Shards and url verdicts on made-up rows."""

import zlib
from collections import Counter, defaultdict

import pytest

from strata.llm.shards import balanced_shards
from strata.llm.urls import judge_urls


@pytest.mark.parametrize("texts", [
    ["copy"] * 40 + [f"pair {i // 2}" for i in range(40)] + [f"single {i}" for i in range(37)] + [None, "é"],
    ["copy"] * 90, ["one"], []])
def test_shards_are_even_and_keep_copies_together(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = balanced_shards(docs, shards=6).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        homes[texts[r["doc_id"]]].add(r["shard"])
    counts = [len(slots[s]) for s in range(6)]
    assert max(counts) - min(counts) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter(texts)
    assert len(homes["copy"]) <= sizes["copy"] // max(1, len(texts) // 6) + 1  # a large group fills one shard after another
    pairs = [t for t in sizes if sizes[t] == 2]
    assert sum(len(homes[t]) > 1 for t in pairs) <= 0.1 * len(pairs)


def test_rules_come_before_reputation(spark):
    urls = [None, "example.org/es/", "HTTP://A.Example.ORG/es/x?q#f", "http://example.org/en/12", "http://example.org", "x://notexample.org/es/",
            "http://a.com/fr/", *(f"http://bad.com/de/{i}" for i in range(60)), "http://bad.com/en/", "http://b.net/fr/?u=://c.org/"]
    rows = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in (rows[i] for i in range(2, 7))] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "", None, rows[4]["verdict"]), ("notexample.org", "/es/", "org/", "allow"), ("a.com", "/fr/", "com/fr/", "allow")]
    assert rows[0]["host"] == rows[1]["host"] == "" and rows[0]["rule"] is None
    assert rows[67]["rule"] is None and rows[67]["verdict"] == "block"  # its host has only blocked pages
    assert (rows[68]["host"], rows[68]["path"]) == ("b.net", "/fr/")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_one_owner_says_little_about_others_of_its_suffix(spark):
    urls = [*(f"http://www.evil.co.uk/x{i}" for i in range(60)), "http://nice.co.uk/", "http://shop.evil.co.uk/", "http://www.evil.co.uk/other"]
    rules = [("block", "evil.co.uk", "/x")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("page_id >= 60").collect()
    verdicts = {r["host"]: (r["rule"], r["verdict"]) for r in rows}
    assert verdicts["nice.co.uk"] == (None, "allow") and verdicts["www.evil.co.uk"] == (None, "block")
