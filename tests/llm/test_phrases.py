"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import phrases
from strata.llm.phrases import count_pairs, mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_plainly(rows, longest, at_least, most_absorbed=50, best=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, longest + 1):
                counts.update((lang, *words[i:i + length]) for i in range(len(words) - length + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= at_least}
    found = {}
    for (lang, *words), a in frequent.items():
        cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        inside = [n for (other, *more), n in frequent.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if 100 * max(inside, default=0) < most_absorbed * a:
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, all_of in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(all_of)[:best])}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["New", "york", "city", "é", "漢字", "a", "b", "\x1f", " ", "x'y", "<p>", "-"]
    text = lambda: "".join(rng.choice(words[:rng.randrange(2, 13)]) + rng.choice(["  ", " ", " ", "\t", " ", " ", ". ", ",", "\n", "\v"]) for _ in range(60))
    return [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(150)] + [("en", None), ("en", ""), ("fr", "rare words"), ("en", "a a a a, A a")] * 2


@pytest.mark.parametrize("longest, at_least, best", [(3, 10, 2000), (2, 5, 7), (4, 3, 2000)])
def test_phrases_equal_a_plain_count(spark, texts, longest, at_least, best):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in texts], "lang string, text string, n long").repartition(3)
    found = mine_phrases(docs, longest=longest, at_least=at_least, best=best)
    assert sorted(map(tuple, found.collect())) == sorted(counted_plainly(texts, longest, at_least, best=best))


def test_small_parts_and_stretches_change_nothing(spark, texts, monkeypatch):
    # Executors get these with the task, as the function is shipped by value here.
    for name, value in {"COUNTED_TOGETHER": 50, "STRETCH_BYTES": 40}.items():
        monkeypatch.setattr(phrases, name, value)
    numbers = {}
    for stretch in phrases.stretches(texts[0][1].encode()):
        assert len(stretch) <= 40 or b"\n" not in stretch[40:-1]
        numbers.setdefault("all", []).append(stretch)
    assert b"".join(numbers["all"]) == texts[0][1].encode().translate(phrases.FOLDED)


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    ranks = np.minimum(rng.zipf(1.3, (2, 400_000)) - 1, 5000)
    a, b, n = count_pairs(*ranks)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(*ranks.tolist()))
    assert [len(c) for c in count_pairs(*np.zeros((2, 0), np.int64))] == [0, 0, 0]


def test_no_texts_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
