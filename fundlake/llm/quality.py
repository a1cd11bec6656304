"""Text quality as a logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.linear import KEPT_BYTES, Ftrl, fit_in_one_task, labelled_sample, sigmoid
from fundlake.llm.texts import TokenHashes, join_hashes

SLOT_BITS = 20
#: Labelled documents that a fit reads at most.
SAMPLE_DOCS = 6_000
PASSES = 4
_REPEAT = 0x5E9EA7


def _slots(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a run of documents and the bounds of each document's slots.

    A document's features are its tokens and its pairs of adjacent tokens. A
    token right after itself is one feature whichever token it is. Slot 0 is
    the constant feature, which every document has once.
    """
    shift = np.uint64(64 - SLOT_BITS)
    n = np.diff(bounds)
    pairs = join_hashes(hashes[:-1], hashes[1:]) if len(hashes) > 1 else hashes[:0]
    pairs[hashes[:-1] == hashes[1:]] = np.uint64(_REPEAT << 40)
    inner = np.ones(len(pairs), bool)
    edges = bounds[1:-1] - 1
    inner[edges[(edges >= 0) & (edges < len(pairs))]] = False
    doc = np.repeat(np.arange(len(n)), n)
    docs = np.concatenate([np.arange(len(n)), doc, doc[:-1][inner]])
    slots = np.concatenate([np.zeros(len(n), np.uint64), hashes >> shift, pairs[inner] >> shift])
    order = np.argsort(docs, kind="stable")
    return slots[order].astype(np.int32), np.searchsorted(docs[order], np.arange(len(n) + 1))


def _shares(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots with the weight each has in its document, the constant feature being 1."""
    found, counts = np.unique(slots, return_counts=True)
    values = counts / np.sqrt(max(1.0, float(np.square(counts[1:].astype(float)).sum())))
    values[0] = 1.0
    return found, values


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = TokenHashes()
    for b in batches:
        out = []
        for _, bounds, hashes, _ in reader.read(b.column(2)):
            slots, edges = _slots(hashes, bounds)
            out.extend(slots[x:y].tobytes() for x, y in zip(edges[:-1], edges[1:]))
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(out, pa.binary())],
                                         ["at", "label", "slots"])


def _fit(passes: int, kept_bytes: int = KEPT_BYTES):
    def fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model, kept, size = Ftrl(1 << SLOT_BITS, alpha=0.5, l1=0.02, l2=0.1), [], 0
        for b in batches:
            for label, slots in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                row = (*_shares(np.frombuffer(slots, np.int32)), label)
                model.learn(*row)
                size += row[0].nbytes + row[1].nbytes
                if size <= kept_bytes:
                    kept.append(row)
        for _ in range(passes - 1):
            for row in kept:
                model.learn(*row)
        return model.weights()

    return fit


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", sample_docs: int = SAMPLE_DOCS, passes: int = PASSES) -> np.ndarray:
    """Weights learnt from a bounded, hash-ordered sample of the labelled documents.

    Labels of ids held out for measuring are never read. Without any labelled
    document all weights are zero, so every text scores 0.5.
    """
    sample = labelled_sample(labels, label_col, sample_docs, id_col)
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "doc_id").select(F.xxhash64("doc_id").alias("at"), "label", "text"))
    return fit_in_one_task(rows.mapInArrow(_features, "at long, label double, slots binary"), _fit(passes))


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row, over its whole text.

    Null and empty texts get the score of the constant feature alone. Repeated
    rows stay repeated; a null id counts as held out from nothing (false); other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, w = TokenHashes(), shared.value.astype(np.float64)
        for b in batches:
            scores = []
            for _, bounds, hashes, _ in reader.read(b.column(2)):
                slots, edges = _slots(hashes, bounds)
                for x, y in zip(edges[:-1], edges[1:]):
                    found, values = _shares(slots[x:y])
                    scores.append(sigmoid(w[found] @ values))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(scores, pa.float64())],
                                             ["doc_id", "held_out", "score"])

    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
