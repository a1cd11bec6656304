"""Tokenised documents in files of fixed-width packed ids.

A token file is a Parquet folder of blocks. A block holds whole documents in
ascending id order; its ids are packed one after another in the fewest bits
that hold the vocabulary (least significant bit first), and it lists where each
document starts. A reader unpacks any range of ids with a few array operations,
and Parquet's statistics lead from a document id to its block.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.texts import RecentWords, byte_texts, kept_in_worker, slices, small_or_plain

END_ID = 2
#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 18
BLOCK_COLUMNS = ("shard int, block long, block_start long, first_doc long, last_doc long, doc_ids array<bigint>, "
                 "starts array<bigint>, bits int, n_ids long, ids binary")
#: Bytes of words and ids, with their bookkeeping, that a Python worker remembers.
REMEMBERED_BYTES = 128 << 20
#: Bytes of text whose new words are encoded at once.
_SLICE_BYTES = 1 << 21
_BETWEEN = "\x01"
_FIRST_ID = -(1 << 63)
_MARKS = re.escape(string.punctuation.encode())
_PIECE = re.compile(rb"(?:[%b]+[^\s%b]*|[^\s%b]+)(?:(?<![a-z0-9])[%b]+[^\s%b]*)*" % ((_MARKS,) * 5))
# Words of a to z and of the lower-case letters from U+00DF to U+00FF.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def id_bits(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    out = []
    for at in range(0, len(ids), 1 << 16):
        part = np.ascontiguousarray(ids[at:at + (1 << 16)], "<u4")
        columns = np.unpackbits(part.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
        out.append(np.packbits(columns, bitorder="little").tobytes())
    return b"".join(out)


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; no other byte is read."""
    if stop <= start:
        return np.zeros(0, np.uint32)
    first = start * bits
    wanted = np.frombuffer(packed, np.uint8)[first // 8:-(-stop * bits // 8)]
    if bits in (8, 16, 32):
        return wanted.view(f"<u{bits // 8}").astype(np.uint32)
    flat = np.unpackbits(wanted, bitorder="little")[first % 8:][:(stop - start) * bits].reshape(-1, bits)
    whole = np.zeros((len(flat), 32), np.uint8)
    whole[:, :bits] = flat
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


def join_packed(packed: list[bytes], sizes: list[int], bits: int) -> bytes:
    """Packed ids of several documents as one run without gaps."""
    if bits % 8 == 0:
        return b"".join(packed)
    return pack_ids(np.concatenate([unpack_ids(x, bits, 0, n) for x, n in zip(packed, sizes)]), bits)


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer's file; without a path, of ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts word by word, each different word once.

    Made for tokenizers that ignore case, never join what white space parts, and
    mark the last id of a pre-token by the suffix `</w>`. A word is made of
    pieces, which end where a mark follows a plain letter or digit. There the
    tokenizer parts pre-tokens too, so a word's ids are those of its pieces.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known = RecentWords(REMEMBERED_BYTES)
        (self.between,) = self._ids(self.tokenizer, _BETWEEN)
        # Lower-case Latin words need no normalising, and each is one pre-token.
        self.for_plain = Tokenizer.from_str(tokenizer_json)
        self.for_plain.normalizer = normalizers.Sequence([])
        self.for_plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    @staticmethod
    def _ids(tokenizer, text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _keep(self, pieces: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        packed = ids.tobytes()
        self.known.add(pieces, [packed[x:y] for x, y in zip((4 * starts).tolist(), (4 * ends).tolist())])

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; many pieces go to the tokenizer as one text."""
        # Words of plain letters are single pieces.
        plain = [w for w in words if w.isalpha() and w.islower()]
        pieces = {w: _PIECE.findall(w) for w in words.difference(plain)}
        new = self.known.missing(set().union(*pieces.values()).difference(plain), together=True)
        more = [p for p in new if _PLAIN.fullmatch(p)]
        plain += more
        if plain:
            ids = np.array(self._ids(self.for_plain, b" ".join(plain).decode()), "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            self._keep(plain, ids, np.append(0, ends[:-1]), ends)
        others = [p for p in new.difference(more) if _BETWEEN.encode() not in p]
        if others:
            ids = np.array(self._ids(self.tokenizer, f" {_BETWEEN} ".encode().join(others).decode()), "<u4")
            cuts = np.flatnonzero(ids == self.between)
            self._keep(others, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))
        odd = list(new.difference(more, others))
        self.known.add(odd, [np.array(self._ids(self.tokenizer, p.decode()), "<u4").tobytes() for p in odd])
        several = [w for w, parts in pieces.items() if len(parts) > 1]
        self.known.add(several, [b"".join(map(self.known.ids.__getitem__, pieces[w])) for w in several])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        # Small letters may join with combining marks where capitals do not.
        words = [(t if b"\xcc" in t or b"\xcd" in t else t.lower()).split() for t in texts]
        new = self.known.missing(set().union(*words))
        if new:
            self._learn(new)
        return [b"".join(map(self.known.ids.__getitem__, w)) for w in words]


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int | None = END_ID, id_col: str = "doc_id",
                     text_col: str = "text", bounds: Sequence[float] = ()) -> DataFrame:
    """(shard, doc_id, bits, packed ids, n_ids) for every row; a null text gives only the end id.

    ``shard`` is the number of ``bounds`` up to the document's id.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"source": tokenizer})
    edges = np.array(bounds, float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = kept_in_worker(shared, WordEncoder)
        bits = id_bits(max(encoder.tokenizer.get_vocab_size(), (end_id or 0) + 1))
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        for b in batches:
            for part in slices(b, _SLICE_BYTES):
                found = [np.frombuffer(x + end, "<u4") for x in encoder.encode(byte_texts(part.column(1)))]
                shards = np.searchsorted(edges, part.column(0).fill_null(_FIRST_ID).to_numpy(False), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards.astype(np.int32)), part.column(0), pa.array(np.full(len(found), bits, np.int32)),
                     pa.array([pack_ids(x, bits) for x in found], pa.binary()),
                     pa.array(np.array([len(x) for x in found], np.int64))], ["shard", "doc_id", "bits", "ids", "n_ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "shard int, doc_id long, bits int, ids binary, n_ids long")


def _blocks(block_ids: int):
    """Cut the sorted documents of each shard into blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start, docs, sizes, ids = None, 0, 0, [], [], []

        def block(bits: int) -> pa.RecordBatch:
            named = [d for d in docs if d is not None]
            starts = np.concatenate(([0], np.cumsum(sizes))).tolist()
            row = [shard, number, start, min(named, default=None), max(named, default=None), docs, starts, bits,
                   starts[-1], join_packed(ids, sizes, bits)]
            types = [pa.int32(), *[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2, pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                              [c.split()[0] for c in BLOCK_COLUMNS.split(", ")])

        bits = 0
        for b in batches:
            for at, doc, bits_, packed, n in zip(*(c.to_pylist() for c in b.columns[:5])):
                if docs and (at != shard or sum(sizes) + n > block_ids):
                    yield block(bits)
                    number, start, docs, sizes, ids = number + 1, start + sum(sizes), [], [], []
                if at != shard:
                    shard, number, start = at, 0, 0
                bits = bits_
                docs.append(doc)
                sizes.append(n)
                ids.append(packed)
        if docs:
            yield block(bits)

    return run


def partition_keys(spark: SparkSession, partitions: int) -> list[int]:
    """For each partition a number that ``repartition(partitions, key)`` deals to it."""
    tried = spark.range(64 * partitions).select(F.col("id").cast("int").alias("key"))
    found = tried.groupBy(F.pmod(F.hash("key"), F.lit(partitions)).alias("at")).agg(F.min("key").alias("key")).collect()
    keys = {r["at"]: r["key"] for r in found}
    return [keys.get(at, at) for at in range(partitions)]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = END_ID,
                      id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode documents and write them to the new folder ``path``, ids ascending over shards, blocks and places.

    Rows without an id come first. Rows of one id stand together, ordered by
    their packed ids. A shard is one range of ids. There are as many as shuffle
    partitions, with bounds from approximate quantiles of the ids, so they are
    about even whatever the numbering.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col(id_col).cast("double").alias("id"))
    bounds = sorted(set(ids.approxQuantile("id", [i / shards for i in range(1, shards)], 0.1 / shards)))
    place = F.get(F.lit(partition_keys(docs.sparkSession, shards)), F.col("shard"))
    (encode_documents(docs, tokenizer, end_id, id_col, text_col, bounds)
     .withColumn("place", place).repartition(shards, "place").sortWithinPartitions("shard", "doc_id", "ids")
     .mapInArrow(_blocks(block_ids), BLOCK_COLUMNS).write.parquet(path))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for offset, docs, starts, bits, packed in zip(*(c.to_pylist() for c in b.columns)):
            ids = unpack_ids(packed, bits, 0, starts[-1]).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array([offset + x for x in starts[:-1]], pa.int64()),
                 pa.array([ids[4 * x:4 * y] for x, y in zip(starts[:-1], starts[1:])], pa.binary())],
                ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) per document of a token file, ids as little-endian 32-bit integers.

    ``start`` is the number of ids of all documents before it in the file's order.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per written file; the running total over them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (blocks.join(small_or_plain(offsets, len(blocks.inputFiles())), "shard")
            .select((F.col("offset") + F.col("block_start")).alias("offset"), "doc_ids", "starts", "bits", "ids")
            .mapInArrow(_read_blocks, "doc_id long, start long, ids binary"))
