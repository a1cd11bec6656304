"""Byte-level BPE token ids of whole texts, and back.

Texts are split into pre-tokens, each of which is encoded by itself. A long text is
cut into overlapping chunks that are split in parallel. What a chunk splits near
its start may be wrong, as it began in mid-word; from the first boundary that it
shares with the chunk before it, both split alike, so there they are stitched.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reaches into the next one.
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 10
#: A boundary counts only if the chunk goes on for so many characters, more than any match looks ahead.
_LOOK_AHEAD = 16


def load_ranks(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """Bytes and rank of each token; without a path, of ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PieceEncoder:
    """Splits texts into pre-tokens and encodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        import tiktoken
        self.split = regex.compile(pattern)
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text that is one chunk, which the tokenizer splits itself."""
        return np.array(self.encoding.encode_ordinary(text), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids joined."""
        return self.encoding.decode_bytes(ids.tolist())

    def pieces(self, pieces: list[str]) -> np.ndarray:
        """Ids of the pre-tokens in order; each different one is encoded once."""
        known = {p: self.whole(p) for p in set(pieces)}
        return np.concatenate([np.zeros(0, np.int32), *map(known.__getitem__, pieces)])


def has_new_characters(text: str) -> bool:
    """True if a character may be too new for some Unicode tables, so that two libraries could split differently."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


def boundaries(split, text: str, start: int, last: bool) -> np.ndarray:
    """Positions in the whole text where pre-tokens start, as far as this chunk can tell."""
    found = np.fromiter((m.start() for m in split.finditer(text)), np.int64) + start
    return found if last else found[found <= start + len(text) - _LOOK_AHEAD]


def stitch(split, chunks: list[tuple[int, str, np.ndarray]], text: str) -> np.ndarray:
    """Pre-token starts of the whole text from those of its chunks (start, text, boundaries).

    Where two chunks share no boundary, as within one very long word, the text
    is split again from the last certain boundary on.
    """
    done, (_, _, current) = [], chunks[0]
    for k, (start, part, found) in enumerate(chunks[1:], 2):
        shared = np.intersect1d(current[current >= start], found, assume_unique=True)
        if len(shared):
            done.append(current[current < shared[0]])
            current = found[found >= shared[0]]
        else:
            again = int(current[-1])
            done.append(current[:-1])
            current = boundaries(split, text[again:start + len(part)], again, k == len(chunks))
    return np.concatenate([*done, current])


def _ids_batch(doc_ids: pa.Array, ids: list[np.ndarray], encoder: PieceEncoder | None) -> pa.RecordBatch:
    """Rows of id and token ids; with an encoder, also the bytes to which it decodes them."""
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
    columns = {"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(ends), values)}
    if encoder:
        columns["decoded"] = pa.array([encoder.decode(x) for x in ids], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
                 decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row, special tokens being ordinary text.

    With ``decode`` also ``decoded``, the bytes to which the ids decode.
    Null and empty texts have no ids. Repeated rows stay repeated; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars + overlap_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value, pattern)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                yield _ids_batch(part.column(0), [encoder.whole(t or "") for t in part.column(1).to_pylist()],
                                 encoder if decode else None)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, key, copies in zip(*(c.to_pylist() for c in b.columns)):
                starts = range(0, len(text), chunk_chars)
                for at in range(0, len(starts), 64):
                    some = starts[at:at + 64]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(some), b.column(0).type), pa.array([key] * len(some)),
                         pa.array([copies] * len(some)), pa.array(some, pa.int64()),
                         pa.array([text[x:x + chunk_chars + overlap_chars] for x in some]),
                         pa.array([x + chunk_chars >= len(text) for x in some])],
                        ["doc_id", "key", "copies", "start", "text", "last"])

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = PieceEncoder(shared.value, pattern).split
        for b in batches:
            found = [boundaries(split, text, start, last).tobytes() for start, text, last in
                     zip(*(b.column(k).to_pylist() for k in (3, 4, 5)))]
            yield pa.RecordBatch.from_arrays([*b.columns[:5], pa.array(found, pa.binary())],
                                             ["doc_id", "key", "copies", "start", "text", "found"])

    def join_chunks(table: pa.Table) -> pa.Table:
        encoder = PieceEncoder(shared.value, pattern)
        table = table.sort_by("start")
        starts, parts = table["start"].to_pylist(), table["text"].to_pylist()
        text = "".join(p[:chunk_chars] for p in parts)
        if has_new_characters(text):
            ids = encoder.whole(text)
        else:
            found = [np.frombuffer(x, np.int64) for x in table["found"].to_pylist()]
            cuts = stitch(encoder.split, list(zip(starts, parts, found)), text).tolist()
            ids = encoder.pieces([text[x:y] for x, y in zip(cuts, [*cuts[1:], len(text)])])
        one = _ids_batch(table["doc_id"].combine_chunks()[:1], [ids], encoder if decode else None)
        return pa.Table.from_batches([one]).append_column("copies", table["copies"][:1])

    columns = f"doc_id {id_type}, ids array<int>" + ", decoded binary" * decode
    short = rows.where(~is_long).mapInArrow(encode, columns)
    chunk_columns = f"doc_id {id_type}, key long, copies long, start long, text string, "
    long = (rows.where(is_long).groupBy("doc_id", "text").count()
            .select("doc_id", "text", F.xxhash64("text").alias("key"), "count")
            .mapInArrow(cut, chunk_columns + "last boolean").repartition("doc_id", "key", "start")
            .mapInArrow(split_chunks, chunk_columns + "found binary")
            .groupBy("doc_id", "key").applyInArrow(join_chunks, columns + ", copies long")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    return short.unionByName(long.select(*short.columns))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, decoded): the bytes of each row's ids joined; UTF-8 if the ids are those of a whole text."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for b in batches:
            values, ends = b.column(1).values.to_numpy(), b.column(1).offsets.to_pylist()
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                decoded = [encoder.decode(values[x:y]) for x, y in zip(ends[at:at + 500], ends[at + 1:at + 501])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded binary")
