"""Held-out accuracy of the toxicity and quality scores. The texts and their insults are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from strata.llm.quality import score_quality
from strata.llm.toxicity import DISCOUNT, discount_for, freed_share, log_ratios, score_toxicity, word_model


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(2), []
    for i in range(1500):
        words = [rng.choice("the of and to in".split()) if rng.random() < 0.4 else f"{rng.choice('abcdefgh')}{'xyzuvw'[rng.randrange(6)]}{rng.choice('klmnop')}"
                 for _ in range(rng.randrange(20, 200))]
        toxic, poor = i % 7 == 0, i % 5 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["blockhead", "nitwit", "dunce"])
        rows.append((i, " ".join(f"{w}###" if poor else w for w in words), None, "x", int(not poor), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label string, quality int, toxic int")
    return table.select("doc_id", "text", "n_chars", "label"), table.select("doc_id", "quality", "toxic"), rows


@pytest.mark.parametrize("score, column", [(score_toxicity, 5), (score_quality, 4)])
def test_held_out_accuracy(labelled, score, column):
    docs, labels, rows = labelled
    found = {r["doc_id"]: r for r in score(docs, labels).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert {i for i, r in found.items() if r["held_out"]} == {r[0] for r in held}
    assert sum(found[r[0]]["predicted"] == r[column] for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_texts_without_words_and_tables_without_labels(spark, score):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = score(docs, none).collect()
    assert len(found) == 4 and all(0 <= r["score"] <= 1 for r in found)
    assert score(docs.limit(0), none).count() == 0


def test_rare_words_take_nothing_from_toxic_ones(spark, labelled):
    docs, labels, _ = labelled
    # These made-up words begin with the same 18 bits as an insult when hashed.
    texts = ["ismnoing liolber setrmly", "betmling enboning asseler", "dssaser abmmily dssaser", "unseen words only", "blockhead nitwit dunce"]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs.select("doc_id", "text").union(more), labels).where("doc_id >= 10000").collect()}
    assert found[10_000] == found[10_001] == found[10_002] == found[10_003] < 0.5 < found[10_004]


def test_models_give_the_shared_counts_what_they_take_from_their_own():
    ordinary, toxic = np.array([9.0, 1, 0, 40, 0]), np.array([2.0, 0, 30, 1, 0])
    shared = np.array([20.0, 5, 40, 60, 75])
    for counts in (ordinary, toxic):
        for discount in (0.75, DISCOUNT):
            model = word_model(counts, shared, discount)
            freed = sum(min(n, discount) for n in counts) / counts.sum()
            by_hand = [max(n - discount, 0) / counts.sum() + freed * s / 200 for n, s in zip(counts, shared)]
            assert model == pytest.approx(by_hand) and model.sum() == pytest.approx(1)
        assert freed_share(counts, discount_for(counts, 0.4)) == pytest.approx(0.4)
    ratios = log_ratios(ordinary, toxic, shared)
    assert ratios[2] > 0 > ratios[3] and ratios[[1, 4]] == pytest.approx(0)
    assert not log_ratios(*np.zeros((2, 5)), shared).any()
