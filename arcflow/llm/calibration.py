"""Logistic calibration and bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the intercept comes last."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    y, w = np.asarray(labels, dtype=float), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    longest: int = 200_000) -> list[tuple[str, int]]:
    """About ``per_class`` labelled texts of each class (0 and 1), in order of a hash of the id.

    The choice is made on the narrow label table, so the text column is read for
    the chosen rows only.  Those are few by construction, so they are broadcast and no text is shuffled.
    Texts above ``longest`` characters are not learned from.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    unit = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col("label") == value, min(1.0, per_class / count)).otherwise(share)
    chosen = labels.where(unit < share)
    rows = (documents.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect())
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
