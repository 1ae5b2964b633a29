"""Labelled documents for training, with a fifth of all documents held out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 200_000  # labelled documents that a model is fitted on at most


def fold(key: Column) -> Column:
    """0 to 4 from the key alone; documents of fold 0 never train a model."""
    return F.crc32(key.cast("string").cast("binary")) % 5


def training_labels(labels: DataFrame, key: str, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """``id, label, fold`` of at most ``most`` labelled documents outside fold 0, chosen by hash; small enough to broadcast."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.max(F.col(label).cast("int")).alias("label")).withColumn("fold", fold(F.col("id"))).where("fold > 0")
    return F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(most))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset that turn a raw score into a probability. With one class or none, the offset alone decides."""
    if len(set(y.tolist())) < 2:
        return 0.0, 3.0 if len(y) and y[0] else -3.0
    middle, width = float(x.mean()), float(x.std()) or 1.0
    z, weights = np.stack([(x - middle) / width, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = sigmoid(z @ weights)
        curve = (z * (p * (1 - p))[:, None]).T @ z + ridge * len(y) * np.diag([0.1, 1e-3])
        weights += np.linalg.solve(curve, z.T @ (y - p) - ridge * len(y) * np.array([0.1, 1e-3]) * weights)
    return weights[0] / width, weights[1] - weights[0] * middle / width
