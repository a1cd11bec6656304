"""Language of a text from string kernels.

Two texts are as alike as the n-grams (1 to 3 characters of lower-cased
text) that both contain, over the root of how many each contains. Kernel values
against a few landmark texts (Nystrom's approximation) are the inputs of one
kernel ridge regression per language against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.linear import learnable

UNKNOWN = "und"
GRAM_BITS = 14
LANDMARKS = 128
#: Labelled documents that a fit reads over all languages, give or take chance, and what each language has at least.
SAMPLE_DOCS = 4_000
LEAST_DOCS = 10
RIDGE = 1e-4
#: One sampled document in so many tells how much evidence texts of its size show; a size needs so many of them.
CALIBRATE_ONE_IN, CALIBRATE_DOCS = 5, 20
_BLOCK_DOCS = 128
_PART_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code point order, scaled n-gram sets of the landmarks, regression weights, and least evidence.

    ``floors`` holds the evidence that a text with 2^i to 2^(i+1) n-grams must exceed to be in a learnt language.
    """

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def _gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of documents, a matrix with 1 where the document (row) contains the n-gram (column)."""
    texts = pc.utf8_lower(texts)
    shift, factor, base = np.uint32(32 - GRAM_BITS), np.uint32(2654435761), np.uint32(16777619)
    for at in range(0, len(texts), _BLOCK_DOCS):
        block = texts.slice(at, _BLOCK_DOCS)
        found = np.zeros((len(block), 1 << GRAM_BITS), np.float32)
        for row, text in zip(found, block):
            text = text.as_py() or ""
            # Parts of a long text overlap by two characters, so no n-gram is lost between them.
            for first in range(0, len(text), _PART_CHARS):
                part = text[first:first + _PART_CHARS + 2].encode("utf-32-le")
                one = np.frombuffer(part, np.uint32) + np.uint32(1)
                two = one[:-1] * base + one[1:]
                three = two[:-1] * base + one[2:]
                for codes in (one, two, three):
                    row[codes * factor >> shift] = 1
        yield found


def _kernel(sets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of each text against each landmark."""
    return (sets @ landmarks) / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


def _size_class(sets: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(sets.sum(axis=1), 1)).astype(int)


def _floors(sizes: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Half the least evidence of each size class, as far as documents of that size were left out of the fit.

    Other classes take the next smaller one's. Below the smallest, each has half
    of the next larger one's, as short texts show less.
    """
    known = np.flatnonzero(np.bincount(sizes, minlength=GRAM_BITS + 1) >= CALIBRATE_DOCS)
    if not len(known):
        return np.zeros(GRAM_BITS + 1)
    least = np.array([max(0.0, evidence[sizes == i].min() / 2) for i in known])
    classes = np.arange(GRAM_BITS + 1)
    at = np.maximum(np.searchsorted(known, classes, "right") - 1, 0)
    return least[at] * 0.5 ** np.maximum(known[0] - classes, 0)


def fit_language(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                 sample_docs: int = SAMPLE_DOCS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from a bounded sample, as many documents of each language as far as they go.

    Languages are the non-null values of ``lang_col`` among learnable ids. Each
    is learnt, however rare: the sample holds one of its documents or more.
    """
    known = docs.where(learnable(F.col(id_col)) & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    chance = F.shiftrightunsigned(F.xxhash64(id_col, F.lit("language")), 11) / float(1 << 53)
    counts = (known.groupBy(F.col(lang_col).alias("lang"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(chance).alias("least")).collect())
    languages = tuple(sorted(r["lang"] for r in counts))
    if not languages:
        return LanguageModel((), np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros((0, 0), np.float32),
                             np.zeros(GRAM_BITS + 1))
    each_docs = max(sample_docs / len(languages), LEAST_DOCS)
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], max(r["least"], min(1.0, each_docs / r["n"])))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [np.packbits(row > 0).tobytes() for block in _gram_sets(b.column(1)) for row in block]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(sets, pa.binary())],
                                             ["lang", "chance", "grams"])

    sample = (known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), chance.alias("chance"))
              .where(F.col("chance") <= F.element_at(share, F.col("lang")))
              .mapInArrow(pack, "lang string, chance double, grams binary").toArrow().sort_by("chance"))
    number = {x: i for i, x in enumerate(languages)}
    truth = np.array([number[x] for x in sample["lang"].to_pylist()])
    packed = np.stack([np.frombuffer(x, np.uint8) for x in sample["grams"].to_pylist()])
    each = -(-landmarks // len(languages))
    chosen = np.concatenate([np.flatnonzero(truth == i)[:each] for i in range(len(languages))])
    marks = np.unpackbits(packed[chosen], axis=1).astype(np.float32)
    marks = (marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))).T.copy()
    left_out = np.arange(len(packed)) % CALIBRATE_ONE_IN == CALIBRATE_ONE_IN - 1
    left_out[chosen] = False
    # Sums over the documents learnt from while calibrating, and over those left out.
    inner = np.zeros((2, len(chosen), len(chosen)))
    outer = np.zeros((2, len(chosen), len(languages)))
    sizes, kernels = [np.zeros(0, int)], [np.zeros((0, len(chosen)))]
    for at in range(0, len(packed), 500):
        sets = np.unpackbits(packed[at:at + 500], axis=1).astype(np.float32)
        k, out = _kernel(sets, marks).astype(float), left_out[at:at + 500]
        for part, rows in enumerate((~out, out)):
            inner[part] += k[rows].T @ k[rows]
            outer[part] += k[rows].T @ np.eye(len(languages))[truth[at:at + 500][rows]]
        sizes.append(_size_class(sets[out]))
        kernels.append(k[out])
    penalty = RIDGE * (marks.T @ marks).astype(float) + 1e-8 * np.eye(len(chosen))
    tried = np.linalg.solve(inner[0] + (~left_out).sum() * penalty, outer[0])
    floors = _floors(np.concatenate(sizes), (np.concatenate(kernels) @ tried).max(axis=1))
    weights = np.linalg.solve(inner.sum(axis=0) + len(packed) * penalty, outer.sum(axis=0))
    return LanguageModel(languages, marks, weights.astype(np.float32), floors)


def _predictor(docs: DataFrame, model: LanguageModel):
    """Function from texts to (language, its share in the positive evidence, whether the evidence is enough)."""
    arrays = docs.sparkSession.sparkContext.broadcast((model.landmarks, model.weights))
    floors = model.floors
    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        marks, weights = arrays.value
        best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        enough = np.zeros(len(texts), bool)
        if len(languages) > 1:
            at = 0
            for sets in _gram_sets(texts):
                evidence = np.maximum(_kernel(sets, marks) @ weights, 0)
                top = evidence.argmax(axis=1)
                rows = slice(at, at + len(sets))
                best[rows] = top
                score[rows] = evidence.max(axis=1) / np.maximum(evidence.sum(axis=1), 1e-9)
                enough[rows] = evidence.max(axis=1) > floors[_size_class(sets)]
                at += len(sets)
        blank = ~pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
        best[blank], score[blank] = len(languages) - 1, 0.0
        return pa.array(languages[best], pa.string()), pa.array(np.clip(score, 0, 1), pa.float64()), pa.array(enough)

    return predict


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row, over its whole text.

    ``lang_pred`` is `und` with score 0 for texts that are null or have no letter,
    and for all texts if no language was learnt. Repeated rows stay repeated;
    other columns are ignored.
    """
    predict = _predictor(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *predict(b.column(2))[:2]],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.0,
                    text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language can't be told, all columns unchanged.

    Those are rows with prediction `und`, rows that score below ``min_score``,
    and rows that show much less evidence for their best language than labelled
    documents of their size, such as texts in a language never learnt.
    """
    predict, at = _predictor(docs, model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            language, score, enough = predict(b.column(at))
            known = pc.and_(pc.not_equal(language, UNKNOWN), enough)
            yield b.filter(pc.and_(known, pc.greater_equal(score, min_score)))

    return docs.mapInArrow(run, docs.schema)
