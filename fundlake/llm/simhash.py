"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most 4 bits differ in at most one
bit in some third of them. So every distinct fingerprint is listed once per
segment and bit position with that bit left out (64 listings), equal listings
meet in one group, and the whole fingerprints are compared there. A group
yields no pairs, only links that keep its near fingerprints connected, so its
output never outgrows its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.texts import byte_texts
from fundlake.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Listings that meet in one group; larger groups are dealt out as pairs of blocks.
GROUP_ROWS = 20_000


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles, repeats included; 0 without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        return digest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate(([0], ends))[:len(parts) - words + 1]
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts.tolist(), (ends[words - 1:] - 1).tolist())), np.uint64, len(starts))
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes.

    Eight counters of one byte are added at once in each 64-bit number, over
    runs of 255 hashes, so that no counter overflows.
    """
    n = len(hashes)
    runs = np.zeros(-(-n // 255) * 255, np.uint64)
    runs[:n] = hashes
    runs = runs.reshape(-1, 255)
    lanes = np.uint64(0x0101010101010101)
    out = 0
    for bit in range(8):
        sums = ((runs >> np.uint64(bit)) & lanes).sum(axis=1, dtype=np.uint64)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for lane in np.flatnonzero(2 * counts > n).tolist():
            out |= 1 << (8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id bigint, row_key bigint, fp bigint) per row; ``row_key`` tells apart texts under one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [text_fingerprint(t, words) for t in byte_texts(b.column(2))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(np.array(fps, np.uint64).view(np.int64))],
                ["doc_id", "row_key", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, row_key long, fp long")


def _segment(fps: np.ndarray, k: int) -> np.ndarray:
    first, width = SEGMENTS[k]
    return (fps >> np.uint64(first)) & np.uint64((1 << width) - 1)


def _segment_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per fingerprint and segment: the segment's number and value in one integer."""
    for b in batches:
        fps = b.column(0).to_numpy().view(np.uint64)
        keys = np.concatenate([_segment(fps, k) | np.uint64(k << 22) for k in range(len(SEGMENTS))])
        yield pa.RecordBatch.from_arrays([pa.array(np.tile(fps, len(SEGMENTS)).view(np.int64)),
                                          pa.array(keys.astype(np.int32))], ["fp", "seg"])


def _crowded(values: DataFrame, group_rows: int) -> DataFrame:
    """Per segment value: the left-out bits whose group may exceed ``group_rows``, with its size at most.

    A group with bit b left out joins two segment values that differ in b, so
    one of them fills more than half of a group that is too large. ``bit`` -1
    stands for every bit.
    """
    counts = (values.groupBy("seg").count().where(F.col("count") > group_rows // 2))
    near = F.transform(F.sequence(F.lit(0), F.lit(21)), lambda b: F.struct(
        F.col("seg").bitwiseXOR(F.call_function("shiftleft", F.lit(1), b)).alias("seg"), b.alias("bit")))
    own = F.array(F.struct("seg", F.lit(-1).alias("bit")))
    return (counts.select("count", F.inline(F.concat(own, near)))
            .groupBy("seg").agg(F.collect_list(F.struct("bit", "count")).alias("crowd")))


def _listings(group_rows: int):
    """List each fingerprint once per segment and left-out bit.

    A group too large is cut into blocks by fingerprint, and each pair of blocks
    becomes a group of its own, which keeps every comparison and bounds each group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = b.column(0).to_numpy().view(np.uint64)
            segs = b.column(1).to_numpy().astype(np.uint64)
            which, values = segs >> np.uint64(22), segs & np.uint64((1 << 22) - 1)
            crowds = {i: c for i, c in enumerate(b.column(2).to_pylist()) if c}
            plain = np.ones(len(fps), bool)
            plain[list(crowds)] = False
            keys, pairs, out = [], [], []
            for k, (_, width) in enumerate(SEGMENTS):
                rows = np.flatnonzero((which == k) & plain)
                for bit in range(width):
                    keys.append((values[rows] & ~np.uint64(1 << bit)) | np.uint64((k * 22 + bit) << 22))
                    pairs.append(np.zeros(len(rows), np.int64))
                    out.append(fps[rows])
            for i, crowd in crowds.items():
                k, value, fp = int(which[i]), int(values[i]), int(fps[i])
                for bit in range(SEGMENTS[k][1]):
                    size = sum(c["count"] for c in crowd if c["bit"] in (-1, bit)) + group_rows // 2
                    blocks = -(-size // group_rows) if any(c["bit"] in (-1, bit) for c in crowd) else 1
                    own = (fp * 0x9E3779B97F4A7C15 >> 40) % blocks
                    meets = [min(own, j) * blocks + max(own, j) for j in range(blocks)]
                    keys.append(np.full(blocks, (value & ~(1 << bit)) | (k * 22 + bit) << 22, np.uint64))
                    pairs.append(np.array(meets, np.int64))
                    out.append(np.full(blocks, fp, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.concatenate(pairs)),
                 pa.array(np.concatenate(out).view(np.int64))], ["listing", "pair", "fp"])

    return run


def _near_links(max_bits: int):
    """Links that connect whatever is near within each group of equal listings.

    Rows arrive sorted by group. Neighbours in small groups are compared by
    offset, all groups at once; a larger group is searched outwards from each
    fingerprint not yet reached, which compares every pair that could still add
    a link.
    """
    small = 8

    def near(a, b):
        return np.bitwise_count(a ^ b) <= max_bits

    def search(fps: np.ndarray) -> tuple[list, list]:
        left, found = [], []
        rest = fps
        while len(rest):
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                at = frontier.pop()
                hit = near(rest, at)
                if hit.any():
                    reached = rest[hit]
                    left.append(np.full(len(reached), at))
                    found.append(reached)
                    frontier.extend(reached)
                    rest = rest[~hit]
        return left, found

    def link(groups: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], (groups[1:] != groups[:-1]).any(axis=1))))
        sizes = np.diff(np.append(starts, len(fps)))
        a, b = [], []
        few = np.repeat(sizes <= small, sizes)
        ids = np.repeat(np.arange(len(starts)), sizes)
        for step in range(1, min(small, len(fps))):
            hit = np.flatnonzero(few[step:] & (ids[step:] == ids[:-step]) & near(fps[step:], fps[:-step]))
            a.append(fps[hit])
            b.append(fps[hit + step])
        for i in np.flatnonzero(sizes > small):
            more = search(np.unique(fps[starts[i]:starts[i] + sizes[i]]))
            a.extend(more[0])
            b.extend(more[1])
        a, b = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            fps = batch.column(2).to_numpy().view(np.uint64)
            last = int(np.flatnonzero((groups != groups[-1]).any(axis=1))[-1:].sum() + 1) \
                if (groups[0] != groups[-1]).any() else 0
            if last or (waiting and (waiting[-1][0][-1] != groups[0]).any()):
                waiting.append((groups[:last], fps[:last]))
                yield link(*map(np.concatenate, zip(*waiting)))
                waiting = []
            waiting.append((groups[last:], fps[last:]))
        if waiting:
            yield link(*map(np.concatenate, zip(*waiting)))

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS,
                      group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints joined by steps of ``max_bits`` bits or fewer.

    ``distinct`` has one bigint column of fingerprints. The three segments hold
    for up to 5 bits; a larger distance is refused.
    """
    if max_bits >= 2 * len(SEGMENTS):
        raise ValueError("three segments find at most 5 differing bits")
    values = distinct.toDF("fp").mapInArrow(_segment_values, "fp long, seg int")
    listed = (values.join(_crowded(values, group_rows), "seg", "left").select("fp", "seg", "crowd")
              .mapInArrow(_listings(group_rows), "listing long, pair long, fp long"))
    return (listed.repartition("listing", "pair").sortWithinPartitions("listing", "pair")
            .mapInArrow(_near_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each row's fingerprint and near-duplicate class.

    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest id in
    reach over links of ``max_bits`` or fewer differing bits), class_key (one
    number per class) and row_key (one number per id and text).
    Texts without words, nulls included, have fingerprint zero and link like any
    other; fewer words than a shingle count as one shingle. Repeated rows stay
    repeated. A row without an id links too, but gives its class no id; a class of
    only such rows has a null component_id. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, words).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits, group_rows))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    # Stored, so that Spark can split the join at a very large class.
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    labels = rooted.join(classes, "root").select("fp", "root", "component_id")
    return marked.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
        F.col("root").alias("class_key"), "row_key")


def keep_first_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each near-duplicate class, all columns unchanged.

    The row with the class's smallest id stays, once if it is repeated; a row
    without an id stays only in a class of such rows. Options are those of
    ``near_duplicates``.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    kept = (near_duplicates(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("class_key").agg(F.min("row_key").alias("_kept_key")).select("_kept_key"))
    keyed = docs.withColumn("_kept_key", F.xxhash64(id_col, text_col))
    return keyed.join(kept, "_kept_key", "left_semi").dropDuplicates(["_kept_key"]).select(*docs.columns)
