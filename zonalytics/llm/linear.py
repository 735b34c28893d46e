"""Logistic regression on hashed features, fitted by numpy on a bounded labelled sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.arrays import sums


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and labels of at most ``most`` labelled documents, those with the lowest id hashes.

    Rows without an id or a label are left out; of an id's repeated labels the largest holds.
    The chosen ids are few enough to be sent to every executor.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(F.broadcast(chosen), "_id").select(F.col("_id").alias("doc_id"), "text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], target: np.ndarray, size: int, penalty: float = 1e-4, steps: int = 120, rate: float = 0.1
) -> tuple[np.ndarray, float]:
    """Weights and intercept for sparse rows and targets in [0, 1], by full-batch Adam.

    The rows come in blocks ``(first, features, values)``, of which row ``i`` holds
    ``features[first[i]:first[i + 1]]`` with their ``values``. Each step goes through one block
    at a time, so that it needs little memory besides the rows.
    """
    weights, bias = np.zeros(size + 1), 0.0
    targets = np.split(target, np.cumsum([len(first) - 1 for first, _, _ in blocks])[:-1])
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        bias = weights[size]
        slope, total = np.zeros(size + 1), 0.0
        for (first, features, values), wanted in zip(blocks, targets):
            error = (sigmoid(sums(weights[features] * values, first) + bias) - wanted) / len(target)
            slope += np.bincount(features, values * np.repeat(error, np.diff(first)), minlength=size + 1)
            total += error.sum()
        slope += penalty * weights
        slope[size] = total
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:size].copy(), float(weights[size])


def fit_calibration(scores: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into probabilities (Platt scaling).

    Targets are smoothed by class size, so that separable scores keep finite slopes.
    """
    positive = target.sum()
    soft = np.where(target > 0.5, (positive + 1) / (positive + 2), 1 / (len(target) - positive + 2))
    x, fit = np.stack([scores, np.ones(len(scores))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(fit @ x)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-4 * np.eye(2), x @ (p - soft) + 1e-4 * (fit - [1, 0]))
        fit = fit - np.clip(step, -2, 2)
    return float(fit[0]), float(fit[1])
