"""The trie of all conversations' beginnings, with what sharing them would save.

Each beginning (prefix) of a conversation has a digest: the sum of its turns' hashes
times powers of an odd number, modulo 2^64, in two versions. Sums can be carried
over from one partition to the next, so even one very long conversation is spread
over many tasks.

Most prefixes belong to a single conversation. A count-min sketch of all digests
proves that for nearly all of them: where an estimate is one, the rest of the
conversation is unshared, and its nodes are written where they are. Only prefixes
that may be shared are shuffled and grouped exactly. The smallest member of a
node owns it, so every node is owned once, and sums over a subtree are sums over
the members of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.session import checkpoint_root

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WORD = 1 << 64
#: Counters of each of the sketch's two rows: four for each prefix, and never more than this (32 MB as bits).
MAX_COUNTERS = 1 << 28
_PIECE = 1 << 20
#: Conversation ids whose text is one piece of a node's list.
_LISTED_IDS = 1 << 16
_SHARED, _HEAD, _TAIL = 0, 1, 2
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _powers(base: int, start: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = pow(base, start, _WORD)
    return np.multiply.accumulate(steps)


def _columns(b: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [np.asarray(b.column(n)).view(np.uint64 if n in ("h1", "h2") else np.int64) for n in names]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, hash sums and bytes of a partition's first and last conversation, which may go on beside it."""
    found: list[list[int]] = []
    for b in batches:
        part, conv, h1, h2, size = _columns(b, "part", "conv", "h1", "h2", "size")
        edges = [0, *(np.flatnonzero(conv[1:] != conv[:-1]) + 1).tolist(), len(conv)]
        for x, y in zip(edges[:-1], edges[1:]):
            if x and y < len(conv):
                continue
            if not found or found[-1][1] != conv[x]:
                found = [*found[:1], [int(part[0]), int(conv[x]), 0, 0, 0, 0]]
            last = found[-1]
            for k, h in enumerate((h1, h2)):
                last[3 + k] = (last[3 + k] + int((h[x:y] * _powers(_BASES[k], last[2], y - x)).sum())) % _WORD
            last[2] += y - x
            last[5] += int(size[x:y].sum())
    if found:
        columns = [np.array(x, np.uint64).view(np.int64) if k in (3, 4) else np.array(x, np.int64)
                   for k, x in enumerate(zip(*found))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "conv", "n", "s1", "s2", "size"])


def _carry(summaries: list[tuple]) -> tuple[dict, dict]:
    """What precedes each partition's first conversation, and the totals of those in several partitions."""
    before, totals, conv, state = {}, {}, None, (0, 0, 0, 0)
    for part, this, n, s1, s2, size in sorted(summaries):
        if this != conv:
            conv, state = this, (0, 0, 0, 0)
        elif state[0]:
            before[part] = state
        k = state[0]
        sums = [(state[1 + j] + (s % _WORD) * pow(_BASES[j], k, _WORD)) % _WORD for j, s in enumerate((s1, s2))]
        state = (k + n, *sums, state[3] + size)
        totals[this] = (state[0], state[3])
    spread = {c for c in totals if sum(s[1] == c for s in summaries) > 1} if before else set()
    return before, {c: totals[c] for c in spread}


class _Prefixes:
    """Turns the sorted rows of a partition into prefixes with their digests."""

    def __init__(self, before: dict, totals: dict):
        self.before, self.totals = before, totals

    def _whole(self, rows: pa.Table, first: bool) -> dict[str, np.ndarray]:
        part, conv, h1, h2, size = _columns(rows, "part", "conv", "h1", "h2", "size")
        starts = np.append(0, np.flatnonzero(conv[1:] != conv[:-1]) + 1)
        counts = np.diff(np.append(starts, len(conv)))
        carried = self.before.get(int(part[0]), (0, 0, 0, 0)) if first else (0, 0, 0, 0)
        depth = np.arange(len(conv)) - np.repeat(starts, counts)
        depth[:counts[0]] += carried[0]
        out = {"conv": conv, "depth": depth}
        for k, h in enumerate((h1, h2)):
            own = h * _powers(_BASES[k], 0, int(depth.max()) + 1)[depth]
            sums = np.cumsum(own)
            sums -= np.repeat(sums[starts] - own[starts], counts)
            sums[:counts[0]] += np.uint64(carried[1 + k])
            out["ab"[k]], out["pq"[k]] = sums.view(np.int64), (sums - own).view(np.int64)
        upto = np.cumsum(size)
        upto -= np.repeat(upto[starts] - size[starts], counts)
        upto[:counts[0]] += carried[3]
        ends = starts + counts - 1
        last, total = depth[ends], upto[ends]
        for k in {0, len(starts) - 1}:
            if int(conv[starts[k]]) in self.totals:
                n, all_bytes = self.totals[int(conv[starts[k]])]
                last[k], total[k] = n - 1, all_bytes
        return out | {"rest": np.repeat(total, counts) - upto + size, "last": np.repeat(last, counts)}

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        """Prefixes of some conversations at a time, each with all that the partition has of it."""
        held, first = [], True
        for b in batches:
            (conv,) = _columns(b, "conv")
            if held and _columns(held[-1], "conv")[0][-1] != conv[0]:
                yield self._whole(pa.Table.from_batches(held), first)
                held, first = [], False
            cut = int(np.searchsorted(conv, conv[-1]))
            if cut:
                yield self._whole(pa.Table.from_batches([*held, b.slice(0, cut)]), first)
                held, first = [], False
            held.append(b.slice(cut))
        if held:
            yield self._whole(pa.Table.from_batches(held), first)


def _counters(a: np.ndarray, b: np.ndarray, counters: int) -> list[np.ndarray]:
    """The counter of each digest in both rows of the sketch; the second row follows the first."""
    found = []
    for k, (x, y) in enumerate(((a, b), (b, a))):
        h = x.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + y.view(np.uint64)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
        found.append(((h >> np.uint64(20)) % np.uint64(counters)).astype(np.int64) + k * counters)
    return found


def _sketch(rows: DataFrame, prefixes: _Prefixes, counters: int) -> np.ndarray:
    """One bit for each counter of the count-min sketch: whether it counted more than one prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in prefixes.read(batches):
            places, n = np.unique(np.concatenate(_counters(found["a"], found["b"], counters)), return_counts=True)
            cuts = np.flatnonzero(np.diff(places // _PIECE)) + 1
            one = [x[y == 1] for x, y in zip(np.split(places, cuts), np.split(n, cuts))]
            more = [x[y > 1] for x, y in zip(np.split(places, cuts), np.split(n, cuts))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[np.append(0, cuts)] // _PIECE),
                 *[pa.array([(x % _PIECE).astype("<u4").tobytes() for x in some], pa.binary()) for some in (one, more)]],
                ["piece", "one", "more"])

    def add_up(piece: pa.Table) -> pa.Table:
        seen, several = np.zeros(_PIECE, bool), np.zeros(_PIECE, bool)
        for one, more in zip(piece["one"].to_pylist(), piece["more"].to_pylist()):
            places = np.frombuffer(one, "<u4")
            several[places[seen[places]]] = True
            seen[places] = True
            several[np.frombuffer(more, "<u4")] = True
            seen[np.frombuffer(more, "<u4")] = True
        return pa.table({"piece": piece["piece"][:1], "bits": pa.array([np.packbits(several).tobytes()], pa.binary())})

    found = (rows.mapInArrow(count, "piece long, one binary, more binary").groupBy("piece")
             .applyInArrow(add_up, "piece long, bits binary").toArrow())
    bits = np.zeros((-(-2 * counters // _PIECE), _PIECE // 8), np.uint8)
    for piece, some in zip(found["piece"].to_pylist(), found["bits"].to_pylist()):
        bits[piece] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def _screened(rows: DataFrame, prefixes: _Prefixes, counters: int) -> DataFrame:
    """All prefixes; ``kind`` tells those that may be shared, the first unshared one, and the tail after it."""
    shared = rows.sparkSession.sparkContext.broadcast(_sketch(rows, prefixes, counters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for found in prefixes.read(batches):
            several = [bits[x >> 3] >> (7 - (x & 7)).astype(np.uint8) & 1
                       for x in _counters(found["a"], found["b"], counters)]
            # Once alone, a conversation stays alone: each row counts the unshared prefixes up to it.
            alone = np.cumsum((several[0] & several[1]) == 0)
            conv = found["conv"]
            starts = np.append(0, np.flatnonzero(conv[1:] != conv[:-1]) + 1)
            earlier = np.repeat(np.append(0, alone)[starts], np.diff(np.append(starts, len(conv))))
            found["kind"] = np.minimum(alone - earlier, _TAIL)
            yield pa.RecordBatch.from_pydict({k: pa.array(x.astype(np.int64)) for k, x in found.items()})

    return rows.mapInArrow(run, "conv long, depth long, a long, p long, b long, q long, rest long, last long, kind long")


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of sorted conversation ids of one node into text."""
    for b in batches:
        for at in range(0, b.num_rows, _LISTED_IDS):
            a, b_, conv = (np.asarray(c) for c in b.slice(at, _LISTED_IDS).columns)
            starts = np.append(0, np.flatnonzero((a[1:] != a[:-1]) | (b_[1:] != b_[:-1])) + 1)
            ids = conv.tolist()
            texts = [",".join(map(str, ids[x:y])) for x, y in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b_[starts]), pa.array(conv[starts]),
                                              pa.array(texts)], ["a", "b", "first", "ids"])


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's whole list from its sorted pieces."""
    node, sha = None, None

    def out(nodes: list[tuple], hashes: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n[0] for n in nodes], pa.int64()),
                                           pa.array([n[1] for n in nodes], pa.int64()), pa.array(hashes, pa.string())],
                                          ["a", "b", "ends_sha256"])

    for batch in batches:
        nodes, hashes = [], []
        for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
            if (a, b) != node:
                if node:
                    nodes.append(node)
                    hashes.append(sha.hexdigest())
                node, sha = (a, b), hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield out(nodes, hashes)
    if node:
        yield out([node], [sha.hexdigest()])


def _ends(shared: DataFrame) -> DataFrame:
    """Hash of the sorted ids of the conversations that end at each node; long lists are written by many tasks."""
    ends = shared.where(F.col("depth") == F.col("last")).select("a", "b", "conv")
    lists = (ends.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
             .mapInArrow(_id_lists, "a long, b long, first long, ids string"))
    return (lists.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(_list_hashes, "a long, b long, ends_sha256 string"))


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns as hashes and sizes in order, each conversation after a row for its empty beginning."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv"), F.lit(1).alias("is_turn"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(text, F.lit(1), role).alias("h2"),
        F.octet_length(text).cast("long").alias("size"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    begin = ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv")).distinct()
    zero = F.lit(0).cast("long")
    order = ["conv", "is_turn", "turn", "role", "h1"]
    return (own.unionByName(begin.select("conv", F.lit(0).alias("is_turn"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"),
                                         F.lit("").alias("role"), zero.alias("h1"), zero.alias("h2"), zero.alias("size")))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.spark_partition_id().cast("long").alias("part"), "conv", "h1", "h2", "size").checkpoint())


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation, from the empty one on.

    ``turns`` has conv_id, turn, role and text; turns go by ``turn``, null first, then
    by role and text hash. A null role or text is empty. Rows without a conv_id are ignored, as
    are other columns. ``conversations`` may name more conv_ids, which then have no turns.

    Columns: conv_id, the smallest member, and depth, the number of turns, name the
    node; parent_conv_id names its parent (null for the root); n_convs members;
    n_children; n_leaves below or at it; saved_tokens, the bytes of text that its
    subtree would not repeat if each node were kept once; ends_sha256, the hash of
    the ids of its members that end there. No conversations give no rows.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    rows = _sorted_turns(turns, conversations)
    summaries = rows.mapInArrow(_summaries, "part long, conv long, n long, s1 long, s2 long, size long").collect()
    counters = min(MAX_COUNTERS, max(_PIECE // 2, 1 << (4 * rows.count()).bit_length()))
    found = _screened(rows, _Prefixes(*_carry([tuple(r) for r in summaries])), counters).checkpoint()
    shared, heads, tails = (found.where(F.col("kind") == k) for k in (_SHARED, _HEAD, _TAIL))

    # The part of its path that each conversation owns begins at ``top``; ``owned`` are the bytes from there on.
    first = shared.groupBy("a", "b").agg(F.min(F.struct("conv", "depth", "rest")).alias("m"), F.max("last").alias("end"))
    owners = (first.select("m.*", (F.col("m.depth") == F.col("end")).alias("leaf"))
              .unionByName(heads.select("conv", "depth", "rest", F.lit(True).alias("leaf")))
              .groupBy("conv").agg(F.min("depth").alias("top"), F.max("rest").alias("owned"), F.max("leaf").alias("leaf"))
              .checkpoint())
    child = (F.col("depth") < F.col("last")) & (F.col("depth") + 1 >= F.col("top"))
    once = F.least("rest", F.coalesce("owned", F.lit(0)))
    nodes = (shared.join(owners, "conv", "left").groupBy("a", "b").agg(
        F.min(F.struct("conv", "top")).alias("m"), F.min("depth").alias("depth"), F.min("p").alias("p"), F.min("q").alias("q"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if(child).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.col("rest") - once).alias("saved_tokens"))
        .select("a", "b", "p", "q", F.col("m.conv").alias("conv_id"), "depth", F.col("m.top").alias("top"), "n_convs",
                "n_children", "n_leaves", "saved_tokens").checkpoint())

    listed = nodes.join(_ends(shared), ["a", "b"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))).drop("a", "b")
    alone = _unshared(heads.join(owners.select("conv", "top"), "conv"), "p", "q", "top")
    named = listed.unionByName(alone)
    # Where an owned path begins, the parent has another owner, and so more than one member.
    begins = (F.col("depth") == F.col("top")) & (F.col("depth") > 0)
    parents = nodes.select(F.col("a").alias("p"), F.col("b").alias("q"), F.col("conv_id").alias("parent_conv_id"))
    above = named.where(begins).join(parents, ["p", "q"], "left")
    below = named.where(~begins).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    rest = _unshared(tails).withColumn("parent_conv_id", F.col("conv_id"))
    return above.select(*_NODE).unionByName(below.select(*_NODE)).unionByName(rest.select(*_NODE))


def _unshared(prefixes: DataFrame, *more: str) -> DataFrame:
    """Nodes with one member, all but their parent."""
    one, ends = F.lit(1).cast("long"), F.col("depth") == F.col("last")

    def text_hash(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return prefixes.select(
        *more, F.col("conv").alias("conv_id"), "depth", one.alias("n_convs"), F.when(ends, 0).otherwise(1).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        text_hash(F.when(ends, F.col("conv").cast("string")).otherwise("")).alias("ends_sha256"))
