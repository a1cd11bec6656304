"""Hard negatives for contrastive training: near vectors of another label, for each anchor and near vector of its label.

Scores meet in a secondary sort: keys of (anchor, falling score, id) are packed into
bytes, dealt out by anchor and sorted within partitions. One pass over them
opens a window of scores at each positive and writes the negatives that fall into
it, so no anchor's candidates are ever held.

Before they are shuffled, scores are cut down to those that can count: of a shard
of vectors, an anchor needs no more than the first positives, and of each
positive's window no more than the first negatives.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.topk import exact_products, scaled, usable, vector_rows
from fundlake.session import checkpoint_root

POSITIVES, NEGATIVES = 5, 10
#: Negatives score between these percentages of the positive's score.
WINDOW = (30, 90)
SHARD_ROWS = ANCHOR_ROWS = 8_192
_SLICE = 1_024
_KEY = ">QQBQ"
_SIGN = 1 << 63
_COLUMNS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def packed_keys(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> list[bytes]:
    """Keys whose order as bytes is that of anchor, falling score, positives before negatives, and id."""
    rising = [(x.astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN)).tolist() for x in (anchors, np.invert(scores), ids)]
    return [struct.pack(_KEY, a, s, negative, i) for a, s, i in zip(*rising)]


def unpacked_key(key: bytes) -> tuple[int, int, bool, int]:
    """(anchor, score, negative, id) of a packed key."""
    anchor, score, negative, other = struct.unpack(_KEY, key)
    return anchor - _SIGN, ~(score - _SIGN), bool(negative), other - _SIGN


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's first ``k`` allowed scores; ``ids`` rise with the columns."""
    order = np.where(allowed, scores.astype(float), -np.inf)
    if order.shape[1] > k:
        least = np.partition(order, -k, axis=1)[:, -k]
        allowed = allowed & (order >= least[:, None])
    row, column = np.nonzero(allowed)
    ranked = np.lexsort((ids[column], np.invert(scores[row, column]), row))
    row, column = row[ranked], column[ranked]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _inside(scores: np.ndarray, positive: np.ndarray, window: tuple[int, int]) -> np.ndarray:
    """Whether 100 times each score lies between both percentages of the positive's."""
    return (100 * scores >= window[0] * positive) & (100 * scores <= window[1] * positive)


def _scored(anchors: DataFrame, rows: DataFrame, shards: int, blocks: int, choose: Callable) -> DataFrame:
    """Keys of the scores that ``choose`` picks, for every block of anchors against every shard of rows."""

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        keys: set[bytes] = set()
        if asked.num_rows and held.num_rows:
            held = held.sort_by("id")
            width = max(vector_rows(t["v"]).shape[1] for t in (asked, held))
            ids, labels, vectors = held["id"].to_numpy(), held["label"].to_numpy(), vector_rows(held["v"], width)
            for at in range(0, asked.num_rows, _SLICE):
                some = asked.slice(at, _SLICE)
                own, label = some["id"].to_numpy(), some["label"].to_numpy()
                scores = exact_products(vector_rows(some["v"], width), vectors)
                alike = label[:, None] == labels
                for row, column, negative in choose(some, scores, ids, alike, alike & (own[:, None] != ids)):
                    keys.update(packed_keys(own[row], scores[row, column], negative, ids[column]))
        return pa.table({"key": pa.array(list(keys), pa.binary())})

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def repeated(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = anchors.withColumn("block", dealt(blocks)).withColumn("shard", repeated(shards))
    # New column names tell the two sides apart, which come from the same rows.
    held = rows.toDF(*rows.columns).withColumn("shard", dealt(shards)).withColumn("block", repeated(blocks))
    return asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(score, "key binary")


def _by_anchor(keys: DataFrame) -> DataFrame:
    """The secondary sort: all keys of an anchor in one partition, in order."""
    return keys.repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")


def _first_positives(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, taken = None, 0
        for b in batches:
            keep = []
            for key in b.column(0).to_pylist():
                anchor, taken = (anchor, taken + 1) if key[:8] == anchor else (key[:8], 1)
                if taken <= k:
                    keep.append(unpacked_key(key))
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in keep], pa.int64()) for j in (0, 1, 3)],
                                             ["id", "score", "positive"])
    return run


def _windows(k: int, window: tuple[int, int]):
    """One pass over the sorted keys: positives open windows, negatives go to those that they fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for b in batches:
            found = []
            for key in b.column(0).to_pylist():
                own, score, negative, other = unpacked_key(key)
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for w in windows:
                    if w[2] < k and window[0] * w[1] <= 100 * score <= window[1] * w[1]:
                        w[2] += 1
                        found.append((anchor, w[0], w[2], other, w[1], score))
            kinds = [pa.int32() if c.endswith(" int") else pa.int64() for c in _COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in found], t) for j, t in enumerate(kinds)],
                                             [c.split()[0] for c in _COLUMNS.split(", ")])
    return run


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", shard_rows: int = SHARD_ROWS,
                        anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose id is divisible by ``anchor_every``. Scores are exact
    inner products of components scaled to whole numbers; higher ones come first,
    ties by the smaller id. An anchor's positives are its first others of the same
    label, and for each the first negatives are returned whose score lies in the
    window of percentages of the positive's score.

    Rows without an id or label, and vectors that are null or hold null or non-finite
    components, take no part. Of rows with the same id, the one with the smallest
    label and vector counts. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.struct(F.col(label_col).cast("long").alias("label"), scaled(F.col(vector_col)).alias("v")).alias("r"))
            .groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*").checkpoint())
    anchors = rows.where(F.col("id") % anchor_every == 0)
    shards, blocks = -(-rows.count() // shard_rows) or 1, -(-anchors.count() // anchor_rows) or 1

    def near_alike(some, scores, ids, alike, others):
        yield *_best(scores, ids, others, positives), False

    def near_different(some, scores, ids, alike, others):
        known = some["positives"].to_pylist()
        for k in range(positives):
            own = np.array([p[k] if len(p) > k else -1 for p in known], np.int64)[:, None]
            if (own >= 0).any():
                yield *_best(scores, ids, ~alike & (own >= 0) & _inside(scores, own, window), negatives), True

    best = (_by_anchor(_scored(anchors, rows, shards, blocks, near_alike))
            .mapInArrow(_first_positives(positives), "id long, score long, positive long").checkpoint())
    scores = best.groupBy("id").agg(F.collect_set("score").alias("positives"))
    opened = _scored(anchors.join(scores, "id"), rows, shards, blocks, near_different)
    known = best.toDF("id", "score", "positive").mapInArrow(_positive_keys, "key binary")
    return _by_anchor(opened.unionByName(known)).mapInArrow(_windows(negatives, window), _COLUMNS)


def _positive_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        anchor, score, other = (np.asarray(c) for c in b.columns)
        yield pa.RecordBatch.from_arrays([pa.array(packed_keys(anchor, score, False, other), pa.binary())], ["key"])
