"""Near-duplicate texts and vectors against all pairs computed in Python. All rows are made up for the tests."""

import random

import numpy as np
import pytest

from strata.llm.near_text import near_duplicates
from strata.llm.near_vectors import near_vectors


def classes(ids, linked):
    above = {i: i for i in ids}

    def head(i):
        while above[i] != i:
            i = above[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = head(a), head(b)
                above[max(x, y)] = min(x, y)
    return {i: head(i) for i in ids}


def shingle_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, share", [(5, 80), (3, 85)])
def test_texts_match_all_pairs(spark, size, share):
    rng = random.Random(size)
    texts = {}
    for base in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 60, 200]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            texts[len(texts)] = " ".join(copy)
    texts |= {90: None, 91: "", 92: " \n", 93: "one", 94: "ONE", 95: "one two"}
    sets = {i: shingle_set(t, size) for i, t in texts.items()}

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common and 100 * common >= share * len(sets[a] | sets[b])

    expected = classes(list(texts), linked)
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in texts.items()], "doc_id long, text string, id string, component int")
    found = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=size, similar=(share, 100)).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (expected[i] == i) for i, r in found.items())


def test_texts_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=16) for _ in range(60)]
    for _ in range(90):
        vectors.append(vectors[rng.integers(0, 20)] * rng.uniform(0.5, 3) + rng.normal(size=16) * rng.choice([0, 0.2, 0.4]))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] + [1.0] * 15), (205, [float("inf")] * 16),
           (206, [1.0, 2.0, 0.5])]
    rows += [(300, [1.0, 2.0]), (301, [2.0, 4.0]), (302, [3.0, 6.0]), (303, [3.0, 6.0]), (304, [-1.0, 1.0]), (305, [5.0]), (306, [7.0]), (307, [-7.0])]
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows}
    near = lambda a, b: len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9
    expected = classes(list(units), near) | {i: i for i, _ in odd}
    links = {i: sum(near(i, j) for j in units) - 1 for i in units} | {i: 0 for i, _ in odd}
    table = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows + odd], "vec_id long, embedding array<float>, id int, cell string")
    found = near_vectors(table).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == expected
    assert {r["vec_id"]: r["n_links"] for r in found} == links


def test_pairs_count_for_both_vectors_from_whichever_side_they_are_found(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12_000, 8))
    units = np.concatenate([base, base[:3000] + 0.18 * rng.normal(size=(3000, 8))]).astype(np.float32)
    rows = spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<float>")
    double = units.astype(float) / np.linalg.norm(units.astype(float), axis=1, keepdims=True)
    links = np.array([(double[i:i + 1000] @ double.T >= 0.9).sum(axis=1) - 1 for i in range(0, len(double), 1000)]).ravel()
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(rows).collect()}
    found = np.array([found[i] for i in range(len(units))])
    assert (found <= links).all() and found.sum() % 2 == 0 and found.sum() >= 0.98 * links.sum()


def test_vectors_without_any_direction(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert [(r["n_links"], r["kept"]) for r in near_vectors(rows).collect()] == [(0, True)] * 2
    assert near_vectors(rows.limit(0)).count() == 0
