"""The corpus pipeline on a small folder of made-up documents, odd ones included."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def landed(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_every_stage_drops_and_masks_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n=60: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n))
    insult = lambda: f"{text(20)} blockhead nitwit dunce {text(20)}"
    texts = {i: insult() if i % 5 == 1 else text() for i in range(400)}
    item, body = text(14), text()
    texts |= {500: None, 501: "", 502: None, 503: body, 504: body, 505: body + " one more", 506: f"{text(30)} {item} {text(30)}",
              507: f"{text(30)} token = abcdef0123456789 {text(30)}", 508: insult()}
    docs = [(i, t, None if i % 2 else "en", None if i % 3 else "a", None if t is None else len(t)) for i, t in texts.items()]
    labels = [(i, 1, int(i % 5 == 1)) for i in range(400)] + [(600, None, None)]
    folder = landed(spark, tmp_path, docs, labels, [("item", item), (None, None), ("empty", "")])

    table, kept = spark.createDataFrame(docs, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, folder)
        assert result.columns == table.columns
        result.write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r["doc_id"]: r["text"] for r in table.collect()})
    toxic, near, leaked, masked = kept
    assert 508 not in toxic and {500, 501, 502, 503, 504, 505, 506, 507} <= set(toxic)
    assert sum(i in toxic for i in range(400) if i % 5 == 1) <= 2 and sum(i in toxic for i in range(400) if i % 5 != 1) >= 318
    assert set(toxic) - set(near) == {504, 505} and set(near) - set(leaked) == {506} and set(leaked) == set(masked)
    assert {i for i in masked if masked[i] != leaked[i]} == {507} and "[SECRET]" in masked[507]

    tokens = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i: r["text"] for i, r in tokens.items()} == {i: t or "" for i, t in masked.items()}
    assert all(len(np.frombuffer(r["token_ids"], "<u4")) == r["n_tokens"] for r in tokens.values())


def test_an_empty_folder(spark, tmp_path):
    assert corpus_pipeline.run(spark, landed(spark, tmp_path, [], [], [])).count() == 0
