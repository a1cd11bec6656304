"""Text helpers shared by the operators: byte access, word runs and their hashes.

Everything works on whole texts. A null text counts as empty unless an
operator says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space (space and \t to \r).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Largest number of rows for which a table is broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 19


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null gives no bytes."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, most_bytes: int, text: int = 1) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about ``most_bytes``; a longer text has a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def kept_in_worker(shared: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What ``make`` builds of the broadcast dict's "source"; later tasks of the same Python worker find it there."""
    held = shared.value
    if "made" not in held:
        held["made"] = make(held["source"])
    return held["made"]


class RecentWords:
    """Encoded words that were used lately, in about ``most_bytes``; common words outlast rare ones.

    When the words of one generation fill half of the space, a new one begins, which
    takes over what it needs of the last.
    """

    entry_bytes = 180

    def __init__(self, most_bytes: int):
        self.most_bytes, self.ids, self.older, self.held_bytes = most_bytes, {}, {}, 0

    def missing(self, words: set, together: bool = False) -> set:
        """The words not held. All others stay in ``ids`` until the next call that is not ``together`` with this one."""
        if not together and self.held_bytes > self.most_bytes // 2:
            self.older, self.ids, self.held_bytes = self.ids, {}, 0
        new = words.difference(self.ids)
        again = new.intersection(self.older) if self.older else ()
        if again:
            self.add(list(again), [self.older[w] for w in again])
            new.difference_update(again)
        return new

    def add(self, words: list, ids: list[bytes]) -> None:
        self.ids.update(zip(words, ids))
        self.held_bytes += sum(map(len, words)) + sum(map(len, ids)) + self.entry_bytes * len(words)


def small_or_plain(table: DataFrame, rows: int) -> DataFrame:
    """The table with a broadcast hint if its known row count is small, else as it is."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash per position from several, depending on their order."""
    h = np.zeros_like(parts[0])
    for p in parts:
        h = _mix(h * np.uint64(31) + p)
    return h


def _classes() -> np.ndarray:
    """Byte classes: 0 white space, 1 letters, digits and non-ASCII, 2 marks."""
    kinds = np.full(256, 2, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[128:] = 1
    for first, last in (b"09", b"AZ", b"az"):
        kinds[first:last + 1] = 1
    return kinds


class TokenHashes:
    """Tokens (runs of word characters or of marks) of texts, as 64-bit hashes.

    ``read`` yields, for runs of documents of about 0.5 MB, the index of the first
    document, the token bounds per document, the token hashes and the hashes
    of the tokens' first 4, 5, 6 and 7 bytes where the token is longer (else 0).
    """

    def __init__(self, prefixes: tuple[int, ...] = ()):
        self.prefixes = prefixes
        self.kinds = _classes()
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            for name, base in (("powers", _MULTIPLIER), ("inverses", inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def _hash(self, data: np.ndarray, first: np.ndarray):
        kinds = self.kinds[data]
        change = np.ones(len(data), bool)
        change[1:] = kinds[1:] != kinds[:-1]
        change[first[first < len(data)]] = True
        bounds = np.flatnonzero(change)
        token = kinds[bounds] > 0
        ends = np.append(bounds[1:], len(data))
        values = (data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)]
        sums = np.add.reduceat(values, bounds) if len(bounds) else np.zeros(0, np.uint64)
        starts, ends = bounds[token], ends[token]
        hashes = _mix(sums[token] * self.inverses[starts])
        heads = []
        for size in self.prefixes:
            longer = np.flatnonzero(ends - starts > size)
            head = np.zeros(len(starts), np.uint64)
            total = np.zeros(len(longer), np.uint64)
            for j in range(size):
                total = total * np.uint64(257) + data[starts[longer] + j] + np.uint64(1)
            head[longer] = _mix(total * np.uint64(_MULTIPLIER) + np.uint64(size))
            heads.append(head)
        return starts, hashes, heads

    def read(self, texts: pa.Array) -> Iterator[tuple]:
        texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _CHUNK_BYTES, "right")) - 1)
            part = data[offsets[at]:offsets[stop]]
            edges = offsets[at:stop + 1] - offsets[at]
            self._grow(len(part))
            starts, hashes, heads = self._hash(part, edges)
            yield at, np.searchsorted(starts, edges), hashes, heads
            at = stop
