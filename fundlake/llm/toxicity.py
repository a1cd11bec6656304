"""Toxicity categories predicted by a chain of linear models.

Each category has a logistic model over the words a document contains and over
the probabilities of the categories before it. In training those earlier
probabilities are predicted out of fold, so later models learn how far they can
be trusted on new documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.linear import KEPT_BYTES, Ftrl, fit_in_one_task, labelled_sample, sigmoid
from fundlake.llm.texts import TokenHashes

#: English words that tell kinds of toxic documents apart in training; the last category is the label itself.
CATEGORY_WORDS = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}
LABEL = "toxic"
SLOT_BITS = 18
#: Word beginnings (bytes) that are features beside whole words, as many words share a stem.
PREFIXES = (4, 5, 6, 7)
#: Labelled documents that a fit reads at most.
SAMPLE_DOCS = 8_000
FOLDS = 3
PASSES = 3


@dataclass(frozen=True)
class ToxicityChain:
    """Category names in chain order and, per category, weights of slots and of earlier categories."""

    categories: tuple[str, ...]
    weights: np.ndarray


def _slots(hashes: np.ndarray, heads: list[np.ndarray]) -> np.ndarray:
    """Slots 1 and up for a word and its beginnings, one row per word; 0 where it has no such beginning."""
    slots = np.stack([hashes, *heads], axis=1) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = TokenHashes(PREFIXES)
    for b in batches:
        out = []
        for _, bounds, hashes, heads in reader.read(pc.utf8_lower(b.column(2))):
            slots = _slots(hashes, heads)
            out.extend(np.unique(np.append(slots[x:y], 0)).astype(np.int32).tobytes()
                       for x, y in zip(bounds[:-1], bounds[1:]))
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(out, pa.binary())],
                                         ["at", "labels", "slots"])


def _fit(links: int, passes: int, folds: int, kept_bytes: int = KEPT_BYTES):
    width = (1 << SLOT_BITS) + links

    def learn(rows, labels, passes):
        model = Ftrl(width, alpha=1.0, l1=4.0, l2=0.1)
        for _ in range(passes):
            for (slots, values), label in zip(rows, labels):
                model.learn(slots, values, label)
        return model

    def with_earlier(slots, earlier):
        extra = np.arange(width - links, width - links + len(earlier), dtype=np.int32)
        return np.append(slots, extra), np.append(np.ones(len(slots), np.float32), np.asarray(earlier, np.float32))

    def fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        read = ((row, np.frombuffer(slots, np.int32)) for b in batches
                for row, slots in zip(b.column(1).to_pylist(), b.column(2).to_pylist()))
        docs, labels, size, later = [], [], 0, []
        for row, slots in read:
            size += slots.nbytes
            if size > kept_bytes:
                later = [(row, slots)]
                break
            docs.append(slots)
            labels.append(row)
        if not docs and not later:
            return np.zeros((links, width))
        # A feature of one document alone says nothing about others.
        seen = np.bincount(np.concatenate([np.zeros(0, np.int32), *docs]), minlength=width)
        docs = [x[seen[x] > 1] if len(docs) > 1 else x for x in docs]
        truth, earlier = np.array(labels, float).reshape(-1, links), np.zeros((len(docs), links))
        fold = np.arange(len(docs)) % folds
        models = []
        for k in range(links):
            rows = [with_earlier(x, earlier[i, :k]) for i, x in enumerate(docs)]
            models.append(learn(rows, truth[:, k], passes))
            for f in range(folds if k + 1 < links else 0):
                others = np.flatnonzero(fold != f)
                w = learn([rows[i] for i in others], truth[others, k], passes).weights()
                for i in np.flatnonzero(fold == f):
                    earlier[i, k] = sigmoid(w[rows[i][0]] @ rows[i][1])
        # Later documents are predicted before they are learnt from, so these probabilities are out of fold too.
        for row, slots in itertools.chain(later, read):
            seen[slots] += 1
            slots, before = slots[seen[slots] > 1], []
            for model, label in zip(models, row):
                at, values = with_earlier(slots, before)
                before.append(sigmoid(model.weights(at) @ values))
                model.learn(at, values, label)
        return np.stack([model.weights() for model in models])

    return fit


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = LABEL, id_col: str = "doc_id",
                 text_col: str = "text", category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
                 sample_docs: int = SAMPLE_DOCS, passes: int = PASSES, folds: int = FOLDS) -> ToxicityChain:
    """Fit the chain on a bounded, hash-ordered sample of the labelled documents.

    A document belongs to a word category if it is labelled toxic and has one of
    the category's words; the last category is the label. Without labelled
    documents all weights are zero and nothing is judged toxic. Documents beyond
    ``KEPT_BYTES`` of features are learnt from once instead of in every pass.
    """
    sample = labelled_sample(labels, label_col, sample_docs, id_col)
    text = F.lower(F.col(text_col))
    kinds = [F.when(text.rlike(rf"\b(?:{'|'.join(words)})\b"), F.col("label")).otherwise(0.0)
             for words in category_words.values()]
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
            .join(F.broadcast(sample), "doc_id").where(F.col(text_col).isNotNull())
            .select(F.xxhash64("doc_id").alias("at"), F.array(*kinds, "label").alias("labels"), text_col))
    names = (*category_words, LABEL)
    weights = fit_in_one_task(rows.mapInArrow(_features, "at long, labels array<double>, slots binary"),
                              _fit(len(names), passes, folds))
    return ToxicityChain(names, weights.reshape(len(names), -1))


def _predictor(chain_of, links: int):
    """Function from texts to category probabilities, one row per text."""

    def predict(reader: TokenHashes, texts: pa.Array) -> np.ndarray:
        weights = chain_of()
        slots_end = weights.shape[1] - links
        telling = weights[:, :slots_end].any(axis=0)
        telling[0] = False
        out = np.zeros((len(texts), links))
        for at, bounds, hashes, heads in reader.read(pc.utf8_lower(texts)):
            slots = _slots(hashes, heads)
            word, which = np.nonzero(telling[slots])
            n = len(bounds) - 1
            doc = np.searchsorted(bounds, word, "right") - 1
            pairs = np.unique(doc.astype(np.int64) << SLOT_BITS | slots[word, which])
            doc, slot = pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)
            p = np.zeros((n, links))
            for k in range(links):
                p[:, k] = sigmoid(np.bincount(doc, weights[k, slot], n) + weights[k, 0]
                                  + p[:, :k] @ weights[k, slots_end:slots_end + k])
            out[at:at + n] = p
        return out

    return predict


def _shared(docs: DataFrame, chain: ToxicityChain):
    weights = docs.sparkSession.sparkContext.broadcast(chain.weights.astype(np.float32))
    return _predictor(lambda: weights.value, len(chain.categories))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, one probability per category, is_toxic, kept) for every row, over its whole text.

    A document is toxic if the last category's probability is above
    ``threshold``. Null and empty texts are never toxic. Repeated rows stay
    repeated; other columns are ignored.
    """
    predict, names = _shared(docs, chain), chain.categories

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenHashes(PREFIXES)
        for b in batches:
            p = predict(reader, b.column(1))
            toxic = (p[:, -1] > threshold) & pc.greater(pc.binary_length(b.column(1)).fill_null(0), 0).to_numpy(False)
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, p.T), pa.array(toxic), pa.array(~toxic)],
                                             ["doc_id", *names, "is_toxic", "kept"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"`{n}` double" for n in names)
    return rows.mapInArrow(run, f"doc_id {id_type}, {columns}, is_toxic boolean, kept boolean")


def drop_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the toxic rows, all columns unchanged."""
    predict, at = _shared(docs, chain), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenHashes(PREFIXES)
        for b in batches:
            filled = pc.greater(pc.binary_length(b.column(at)).fill_null(0), 0).to_numpy(False)
            yield b.filter(pa.array(~((predict(reader, b.column(at))[:, -1] > threshold) & filled)))

    return docs.mapInArrow(run, docs.schema)
