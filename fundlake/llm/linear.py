"""Sparse logistic models fitted by follow-the-regularised-leader updates.

A model is fitted on a bounded sample of labelled documents in one task and
comes back to the driver as one fixed-size array of weights; scoring reads
every document where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import BROADCAST_ROWS

#: Bytes of features that a fit keeps for further passes; documents beyond them are learnt from once.
KEPT_BYTES = 300_000_000


class Ftrl:
    """Logistic regression with per-coordinate rates; L1 keeps unhelpful weights at exactly zero."""

    def __init__(self, slots: int, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.z, self.n = np.zeros(slots), np.zeros(slots)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0,
                        shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: float) -> None:
        """One update; ``slots`` holds no slot twice."""
        w = self.weights(slots)
        g = (sigmoid(w @ values) - label) * values
        n = self.n[slots]
        more = n + g * g
        self.z[slots] += g - (np.sqrt(more) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = more


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def learnable(id_col: Column) -> Column:
    """True for ids whose labels may be learnt from; the others measure the model."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 3 != 1, F.lit(False))


def labelled_sample(labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``rows`` learnable (doc_id, label) rows in hash order, one per id, small enough to broadcast."""
    if rows > BROADCAST_ROWS:
        raise ValueError(f"a sample may hold {BROADCAST_ROWS} rows at most")
    known = labels.where(learnable(F.col(id_col)) & F.col(label_col).isNotNull())
    return (known.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("double").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def fit_in_one_task(features: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Run ``fit`` over all rows of a bounded sample, in the order of its first column, on one executor.

    Without rows there is no task to run, and ``fit`` gives its empty model here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([fit(batches).astype(np.float32).tobytes()])], ["weights"])

    row = features.repartition(1).sortWithinPartitions(features.columns[0]).mapInArrow(run, "weights binary").first()
    return np.frombuffer(row["weights"], np.float32) if row else fit(iter(())).astype(np.float32)
