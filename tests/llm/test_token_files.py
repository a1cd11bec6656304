import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundlake.llm import token_files
from fundlake.llm.token_files import (WordEncoder, id_bits, pack_ids, partition_keys, read_token_files, tokenizer_json, unpack_ids,
                                      write_token_files)
from fundlake.session import fresh_work_dir


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 16, 17, 31])
def test_any_range_of_packed_ids_reads_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_001).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start, stop in ((0, len(ids)), (5, 5), (13, 14), (65_530, 65_541), (70_000, 70_001)):
        assert unpack_ids(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_fewest_bits():
    assert [id_bits(n) for n in (1, 2, 3, 256, 257, 49_408)] == [1, 1, 2, 8, 9, 16]


@pytest.mark.parametrize("block_ids", [1 << 18, 10])
def test_files_hold_all_documents_in_id_order(spark, odd_docs, block_ids):
    path = fresh_work_dir(spark, "test-tokens")
    write_token_files(odd_docs, tokenizer_json(), path, block_ids=block_ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted((-1 if r.doc_id is None else r.doc_id,
                       tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in odd_docs.collect())
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *(len(x) for _, x in expected)])[:-1].tolist()


def test_no_documents(spark, no_docs):
    path = fresh_work_dir(spark, "test-tokens")
    write_token_files(no_docs, tokenizer_json(), path)
    assert read_token_files(spark, path).count() == 0


def test_pieces_encode_like_whole_texts():
    tokenizer, rng = Tokenizer.from_str(tokenizer_json()), random.Random(3)
    tokenizer.encode_special_tokens = True
    pool = ["A", "b", "'", "s", "'re", " ", "\n", "\t", ".", "12", "\u00c9", "e\u0301", "=\u0338", "\u03a3", "\u6f22", "\x01",
            "\x1c", "\u00a0", "\u0130", "#%", "<|endoftext|>", "\U0001f642", "_", "stra\u00dfe", "T\u0308", "H\u0331", "\u00f7", "\u00f8re"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(25))) for _ in range(20_000)]
    found = WordEncoder(tokenizer_json()).encode([t.encode() for t in texts])
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected


@pytest.mark.parametrize("partitions", [1, 8, 211])
def test_each_partition_has_a_key(spark, partitions):
    keys = partition_keys(spark, partitions)
    rows = spark.createDataFrame([(k,) for k in keys], "key int").repartition(partitions, "key")
    assert rows.selectExpr("spark_partition_id() AS at", "key").orderBy("at").collect() == list(enumerate(keys))


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 100_000)
    encoder = WordEncoder(tokenizer_json())
    for k in range(0, 20_000, 500):
        encoder.encode([b" ".join(b"w%dx" % i for i in range(k, k + 500))])
    assert len(encoder.known.ids) + len(encoder.known.older) < 3_000


def test_words_stay_known_while_a_text_is_encoded():
    """Words and their pieces fill the memory again and again, with words of earlier texts among new ones."""
    encoder = WordEncoder(tokenizer_json())
    encoder.known.most_bytes = 40_000
    draw = random.Random(1)
    for i in range(300):
        # Invented words: many that come again, and a new one of several pieces.
        text = " ".join(["und", *(f"w{draw.randrange(150)}" for _ in range(40)), f"new{i}-x{i}"])
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == expected
