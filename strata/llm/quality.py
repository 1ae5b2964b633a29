"""Quality of texts by a factorisation machine over hashed words, structure and length.

Besides a weight for each feature, the machine learns a short vector for each, and two features that occur together
add the product of theirs. The sum over all pairs takes linear time: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import LETTERS_ONLY, SequenceHasher
from strata.llm.labels import fold, sigmoid, training_labels

WORD_BUCKETS, FACTORS = 1024, 6
TRAINING_DOCUMENTS = 12_000  # labelled documents that the machine is fitted on at most
STEPS, BATCH = 1_200, 512
# Bytes by kind: white space, digits, capitals, small letters, beyond ASCII, other signs.
KIND = np.array([0 if b in b" \t\n\r\v\f" else 1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122
                 else 4 if b >= 128 else 5 for b in range(256)])
STRUCTURE = 15


def features(hasher: SequenceHasher, text: str, stated_chars: int | None) -> np.ndarray:
    """Hashed words as a unit vector, then shares between 0 and 1 that describe the text's form and length."""
    raw = text.encode("utf-8", "replace")
    row = np.zeros(WORD_BUCKETS + STRUCTURE, np.float32)
    hashes = hasher(raw.translate(LETTERS_ONLY).split())
    counts = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=WORD_BUCKETS)
    row[:WORD_BUCKETS] = np.sqrt(counts / max(1, counts.sum()))
    size, words = max(1, len(raw)), max(1, len(hashes))
    of_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of_kind = np.bincount(KIND, weights=of_byte, minlength=6) / size
    signs = of_byte[KIND == 5]
    lines = text.split("\n")
    row[WORD_BUCKETS:] = [
        *of_kind, min(1, 5 * signs.max() / size), min(1, 3 * of_byte[[33, 35, 36, 37, 38, 42, 124]].sum() / size),
        len(np.unique(hashes)) / words, counts.max() / words, min(1, (hashes[1:] == hashes[:-1]).mean() * 2) if len(hashes) > 1 else 0,
        len(set(lines)) / len(lines), min(1, size / words / 20), np.log10(size) / 7,
        np.log10(1 + max(0, stated_chars if stated_chars is not None else len(text))) / 7]
    return row


@dataclass
class Machine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        pairs = (rows @ self.factors)**2 - rows**2 @ self.factors**2
        return self.bias[0] + rows @ self.weights + pairs.sum(axis=1) / 2


def fit_machine(rows: np.ndarray, labels: np.ndarray, decay: float = 1e-5) -> Machine:
    """Logistic loss by Adam over small batches."""
    random = np.random.default_rng(3)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    machine = Machine(np.array([np.log(share / (1 - share))]), np.zeros(WORD_BUCKETS + STRUCTURE),
                      random.normal(0, 0.05, (WORD_BUCKETS + STRUCTURE, FACTORS)))
    if len(set(labels.tolist())) < 2:
        machine.factors[:] = 0
        return machine
    parts = [machine.bias, machine.weights, machine.factors]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(rows), BATCH)
        x = rows[chosen].astype(float)
        error = (sigmoid(machine.logits(x)) - labels[chosen]) / BATCH
        slopes = [error.sum(keepdims=True), x.T @ error,
                  x.T @ (error[:, None] * (x @ machine.factors)) - (x**2).T @ error[:, None] * machine.factors]
        rate = 0.02 * (1 - step / (STEPS + 1))
        for part, slope, m, v in zip(parts, slopes, first, second):
            slope = slope + decay * part
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            part -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return machine


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", chars: str = "n_chars",
                  label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``key, held_out, score, predicted`` per text; ``score`` is the probability of label 1.

    ``chars`` is the length that the document's record states; where the column is missing or null, the text's own counts.
    Labels of held-out documents (a fifth, by key) are never read. Null texts count as empty and get a score like any other.
    Without labels of both kinds every score is near the kind there is. Rows stay as they are, repeated ones and null keys
    included. Other columns are ignored.
    """
    stated = F.col(chars) if chars in docs.columns else F.lit(None)
    source = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), stated.cast("long").alias("chars"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SequenceHasher()
        for batch in batches:
            rows = [features(hasher, t.as_py(), c).tobytes() for t, c in zip(batch.column(0), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(2)], ["row", "label"])

    known = training_labels(labels, key, label, TRAINING_DOCUMENTS).select("id", "label")
    sample = source.join(known, "id").select("text", "chars", "label").mapInArrow(describe, "row binary, label int").toPandas()
    rows = np.frombuffer(b"".join(sample["row"]), np.float32).reshape(-1, WORD_BUCKETS + STRUCTURE)
    machine = docs.sparkSession.sparkContext.broadcast(fit_machine(rows, (sample["label"] > 0).to_numpy().astype(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SequenceHasher()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = np.stack([features(hasher, t.as_py(), c) for t, c in zip(part.column(1), part.column(2).to_pylist())])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sigmoid(machine.value.logits(rows)))], ["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(key), F.coalesce(fold(F.col("id")) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
