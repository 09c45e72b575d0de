"""Bounded samples of labelled documents for training, and logistic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are scored like all others, but no model is trained on them.
MAX_TRAIN_CHARS = 100_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column | None = None) -> pd.DataFrame:
    """At most `per_class` documents of each class 0 and 1, chosen by a hash of their id, as doc_id, text, label and weight.

    weight: how many labelled documents of its class a row stands for. usable: a condition on the labels' rows.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable))
    rows = rows.select("doc_id", F.col(label).alias("label")).distinct()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    chosen = [rows.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    sample = documents.select("doc_id", "text").where(F.length("text") <= MAX_TRAIN_CHARS).join(chosen, "doc_id").toPandas()
    weight = {c: n / max(1, min(n, per_class)) for c, n in sizes.items()}
    sample["weight"] = sample["label"].map(weight).astype(float)
    return sample.sort_values(["doc_id", "text"], ignore_index=True)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method; the last is the intercept, which isn't shrunk."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weight * (y - p)) - penalty @ beta
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
    return beta


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
