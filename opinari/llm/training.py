"""Labelled samples of bounded size, and small logistic models fitted on them.

Models are fitted on the driver from at most a stated number of labelled
documents; everything that grows with the corpus stays in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def labelled_sample(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, label) of at most ``limit`` labelled ids that are not held out.

    Ids are taken in the order of a hash, so the choice does not depend on how
    the table is laid out.
    """
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    return (rows.where("doc_id is not null and label in (0, 1)").where(~held_out())
            .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss of 0..1 targets plus a ridge penalty (Newton steps)."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
