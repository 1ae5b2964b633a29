"""Fill-in-the-middle examples against plain string operations, on made-up texts."""

import hashlib
import random

import pytest

from strata.llm.infill import SENTINELS, fill_in_middle, restore_texts


def built_plainly(key, text, seed=1, sentinels=SENTINELS):
    text, key = text or "", "" if key is None else key
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    p, s, m = sentinels
    if not text or any(x in text for x in sentinels) or three % 100 >= 90:
        return len(text), "plain", None, None, text
    if four % 100 < 20:
        return len(text), "spm", a, b - a, s + text[b:] + p + text[:a] + m + text[a:b]
    return len(text), "psm", a, b - a, p + text[:a] + s + text[b:] + m + text[a:b]


@pytest.mark.parametrize("sentinels", [SENTINELS, ("␂prefix", "␃", "␄mid")])
def test_examples_and_restored_texts(spark, sentinels):
    rng = random.Random(4)
    texts = [None, "", "é", "🙂" * 3, "has <S> inside", "long " * 600_000, "<", "P>", *(
        "".join(rng.choice("ab<>PSM é🙂漢\n") for _ in range(rng.randrange(40))) for _ in range(300))]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(None, "no key", "clash", 7), (3, "again", "clash", 7), (3, "again", "clash", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, key int").repartition(3)
    examples = fill_in_middle(docs, sentinels=sentinels)
    found = restore_texts(examples, sentinels=sentinels).collect()
    want = [(k, *built_plainly(k, t, sentinels=sentinels), t or "") for k, t, *_ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_tables_and_unclear_sentinels(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore_texts(fill_in_middle(docs)).count() == 0
    for bad in [("<P>", "<P>>", "<M>"), ("aba", "b", "c"), ("<P>", "<S>"), ("", "<S>", "<M>")]:
        with pytest.raises(ValueError):
            fill_in_middle(docs, sentinels=bad)
