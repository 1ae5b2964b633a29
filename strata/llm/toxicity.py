"""Toxicity of texts by two Kneser-Ney language models, one of toxic and one of ordinary documents.

As in Kneser-Ney's lower orders, a word counts by the contexts it occurs in, not by how often: here a context
is a document, so that a word repeated in one text weighs no more than once. Each model takes an absolute discount from
its own counts and gives exactly that mass to backoff counts that both share, gathered from all documents, so that its
probabilities sum to 1. Both give the same share of their mass, the one with more documents by a greater discount. A word
that a model hardly knows therefore speaks for neither, and one that no labelled document has needs no place in them.

The score of a text is the largest difference of both log-likelihoods over any few words in a row, per word, so
that a long text can't dilute an insult. Documents that trained neither model turn it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import LETTERS_ONLY, SequenceHasher
from strata.llm.labels import fit_logistic, fold, training_labels
from strata.llm.workers import releasing

COUNTED_TOGETHER = 500_000  # words of texts that are summed up before they are handed over
DISCOUNT = 6.0  # contexts, at least; a word that fewer labelled documents have says nothing of its own
PASSAGE_WORDS = 3
CALIBRATION_DOCUMENTS = 20_000


def word_hashes(hasher: SequenceHasher, text: str) -> np.ndarray:
    return hasher(text.encode("utf-8", "replace").translate(LETTERS_ONLY).split()).view(np.int64)


def context_counts(docs: DataFrame) -> DataFrame:
    """``word, ordinary, toxic, shared``: documents that each hashed word occurs in, by label and over all.

    Words without a labelled document are summed up in one row, whose ``word`` is null.
    """
    def summed(found: list[np.ndarray], labels: list[int | None]) -> pa.RecordBatch:
        words, place = np.unique(np.concatenate(found), return_inverse=True)
        kinds = np.repeat([-1 if label is None else int(label > 0) for label in labels], [len(f) for f in found])
        counts = [np.bincount(place[chosen], minlength=len(words)) for chosen in (kinds == 0, kinds == 1, slice(None))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (words, *counts)], ["word", "ordinary", "toxic", "shared"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found, labels, size = SequenceHasher(), [], [], 0
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found.append(np.unique(word_hashes(hasher, text.as_py())))
                labels.append(label)
                size += len(found[-1])
                if size >= COUNTED_TOGETHER:
                    yield summed(found, labels)
                    found, labels, size = [], [], 0
        if found:
            yield summed(found, labels)

    sums = [F.sum(c).alias(c) for c in ("ordinary", "toxic", "shared")]
    words = docs.mapInArrow(releasing(count), "word long, ordinary long, toxic long, shared long").groupBy("word").agg(*sums)
    return words.groupBy(F.when(F.col("ordinary") + F.col("toxic") > 0, F.col("word")).alias("word")).agg(*sums)


def freed_share(counts: np.ndarray, discount: float) -> float:
    """The part of a model's mass that a discount takes from its own counts; all of it where there are none."""
    return float(np.minimum(counts, discount).sum() / counts.sum()) if counts.any() else 1.0


def discount_for(counts: np.ndarray, share: float) -> float:
    """The discount that frees ``share`` of the mass."""
    low, high = 0.0, float(counts.max(initial=0))
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if freed_share(counts, middle) < share else (low, middle)
    return high


def word_model(counts: np.ndarray, shared: np.ndarray, discount: float) -> np.ndarray:
    """Probability of each word: its discounted count, and its part of the freed mass by the shared counts."""
    own = np.maximum(counts - discount, 0) / max(1, counts.sum())
    return own + freed_share(counts, discount) * shared / max(1, shared.sum())


def log_ratios(ordinary: np.ndarray, toxic: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Per word, the toxic model's log-likelihood less the ordinary one's."""
    share = max(freed_share(counts, DISCOUNT) for counts in (ordinary, toxic))
    one, two = (word_model(counts, shared, discount_for(counts, share)) for counts in (ordinary, toxic))
    return np.log(two / one)


def worst_passage(ratios: np.ndarray) -> float:
    if not len(ratios):
        return 0.0
    size, sums = min(PASSAGE_WORDS, len(ratios)), np.append(0, np.cumsum(ratios))
    return float((sums[size:] - sums[:-size]).max() / size)


def ratios_of(words: np.ndarray, known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratio of each word by the sorted ``known`` ones; others speak for neither model."""
    if not len(known):
        return np.zeros(len(words))
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[place] == words, ratios[place], 0.0)


def raw_scores(docs: DataFrame, known: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """``id, raw``, and ``label`` where ``docs`` has one."""
    table = docs.sparkSession.sparkContext.broadcast((known, ratios))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SequenceHasher()
        for batch in batches:
            raw = [worst_passage(ratios_of(word_hashes(hasher, t.as_py()), *table.value)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(raw, pa.float64())], ["id", "label", "raw"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "label").mapInArrow(releasing(score), f"id {kind}, label int, raw double")


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``key, held_out, score, predicted`` per text; ``score`` is the probability of label 1.

    Labels of held-out documents (a fifth, by key) are never read. Null and empty texts score as texts
    without evidence. Without labels of both kinds, every score is that of the kind there is. Rows stay as they are, repeated
    ones and null keys included. Other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = training_labels(labels, key, label)
    # Folds 2 to 4 train the models, fold 1 the step from their difference to a probability.
    trained = source.join(known.where("fold > 1").select("id", "label"), "id", "left").select("text", "label")
    table = context_counts(trained).toArrow().sort_by("word")  # a null comes last
    ratios = log_ratios(*(table[c].to_numpy().astype(float) for c in ("ordinary", "toxic", "shared")))
    words = table["word"].drop_null().to_numpy()
    model = words, ratios[:len(words)]
    held = F.broadcast(known.where("fold = 1").select("id", "label").orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_DOCUMENTS))
    fitted = raw_scores(source.join(held, "id"), *model).select("raw", "label").toPandas()
    slope, offset = fit_logistic(fitted["raw"].to_numpy(), (fitted["label"] > 0).to_numpy().astype(float))
    score = 1 / (1 + F.exp(-(F.lit(float(slope)) * F.col("raw") + F.lit(float(offset)))))
    return raw_scores(source.withColumn("label", F.lit(None).cast("int")), *model).withColumn("score", score).select(
        F.col("id").alias(key), F.coalesce(fold(F.col("id")) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
