"""Exact search for the vectors with the largest inner products.

Candidates lie in shards, each with a ball tree. Queries descend a tree in
order of the largest inner product that a node could hold, and leave out nodes
that can't reach their current k-th score. Every search starts from a k-th
score that all shards share: the one among the longest vectors of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import checkpoint_root

K = 5
SCALE = 256
SHARD_ROWS = QUERY_ROWS = 10_000
LEAF_ROWS = 256
#: Longest vectors that give every query its first k-th score.
LONG_VECTORS = 512
_NONE = np.iinfo(np.int64).min
_LARGEST_ID = np.iinfo(np.int64).max


def vector_rows(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width or 0, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact up to the range of a 64-bit integer and held at its ends beyond."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(x) if x.size else x.astype(object) for x in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, _NONE + 1, _LARGEST_ID).astype(np.int64)


class BallTree:
    """Nested balls around the rows of a matrix; children halve their parent along its widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        away = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = float(away.max())
        self.children: tuple[BallTree, ...] = ()
        if len(ids) > LEAF_ROWS and self.radius > 0:
            far = vectors[away.argmax()]
            other = vectors[np.linalg.norm(vectors - far, axis=1).argmax()]
            order = np.argsort(vectors @ (other - far), kind="stable")
            self.children = tuple(BallTree(ids[x], vectors[x]) for x in np.array_split(order, 2))


class Search:
    """The k best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.vectors, self.floors, self.k = ids, vectors, floors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.full((len(ids), k), _LARGEST_ID)

    def bounds(self, node: BallTree, rows: np.ndarray) -> np.ndarray:
        """Largest inner product that the node's ball could hold, with room for rounding."""
        reach = self.lengths[rows] * node.radius
        room = 1e-9 * (reach + self.lengths[rows] * np.linalg.norm(node.centre) + 1)
        return self.vectors[rows] @ node.centre + reach + room

    def visit(self, node: BallTree, rows: np.ndarray) -> None:
        rows = rows[self.bounds(node, rows) >= np.maximum(self.scores[rows, -1], self.floors[rows])]
        if not len(rows):
            return
        if not node.children:
            self.take(node, rows)
            return
        left, right = node.children
        first = self.bounds(left, rows) >= self.bounds(right, rows)
        for child, some in ((left, first), (right, first), (right, ~first), (left, ~first)):
            self.visit(child, rows[some])

    def take(self, leaf: BallTree, rows: np.ndarray) -> None:
        for at in range(0, len(leaf.ids), 4 * LEAF_ROWS):
            ids = leaf.ids[at:at + 4 * LEAF_ROWS]
            scores = exact_products(self.vectors[rows], leaf.vectors[at:at + 4 * LEAF_ROWS])
            scores[self.ids[rows][:, None] == ids] = _NONE
            better = np.flatnonzero(scores.max(axis=1) >= np.maximum(self.scores[rows, -1], self.floors[rows]))
            some = rows[better]
            scores = np.concatenate([self.scores[some], scores[better]], axis=1)
            found = np.concatenate([self.found[some], np.broadcast_to(ids, (len(some), len(ids)))], axis=1)
            found[scores == _NONE] = _LARGEST_ID
            # Inverted bits sort whole numbers downwards without overflow.
            best = np.lexsort((found, np.invert(scores)), axis=1)[:, :self.k]
            self.scores[some] = np.take_along_axis(scores, best, axis=1)
            self.found[some] = np.take_along_axis(found, best, axis=1)


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, as doubles that hold whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _dealt(row_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int")


def _repeated(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def top_products(vectors: DataFrame, query_every: int = 50, k: int = K, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = SCALE, shard_rows: int = SHARD_ROWS,
                 query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query, ties to the smaller id.

    Queries are the rows whose id is divisible by ``query_every``. Components
    are scaled and rounded down to whole numbers, so scores are exact. Rows
    without an id, and vectors that are null or hold null or non-finite
    components, take no part. Repeated rows count once. Vectors of different
    lengths are compared as if the shorter went on with zeros. Other columns are
    ignored. Each task holds one shard and one block of queries.
    """
    checkpoint_root(vectors.sparkSession)
    rows = (vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("v"))
            .distinct().checkpoint())
    queries = rows.where(F.col("id") % query_every == 0)
    shards, blocks = -(-rows.count() // shard_rows) or 1, -(-queries.count() // query_rows) or 1
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.orderBy(square.desc(), "id").limit(LONG_VECTORS).toArrow()
    shared = vectors.sparkSession.sparkContext.broadcast((longest["id"].to_numpy(), vector_rows(longest["v"])))

    def add_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, long = shared.value
        for b in batches:
            own, mine = b.column(0).to_numpy(), vector_rows(b.column(1), long.shape[1])
            scores = exact_products(mine, np.pad(long, ((0, 0), (0, mine.shape[1] - long.shape[1]))))
            scores[own[:, None] == ids] = _NONE
            floors = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(own), _NONE)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(floors)], ["id", "v", "floor"])

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        width = max(vector_rows(t["v"]).shape[1] if t.num_rows else 0 for t in (asked, shard))
        found = Search(asked["id"].to_numpy(), vector_rows(asked["v"], width), asked["floor"].to_numpy(), k)
        if asked.num_rows and shard.num_rows:
            found.visit(BallTree(shard["id"].to_numpy(), vector_rows(shard["v"], width)), np.arange(asked.num_rows))
        row, place = np.nonzero(found.scores != _NONE)
        return pa.table({"query_id": found.ids[row], "vec_id": found.found[row, place],
                         "score": found.scores[row, place]})

    asked = (queries.mapInArrow(add_floor, "id long, v array<double>, floor long")
             .withColumn("block", _dealt(F.col("id"), blocks)).withColumn("shard", _repeated(shards)))
    held = rows.withColumn("shard", _dealt(F.col("id"), shards)).withColumn("block", _repeated(blocks))
    found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
