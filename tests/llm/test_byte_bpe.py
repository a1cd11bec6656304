import random

import numpy as np
import pytest
import regex
import tiktoken

from fundlake.llm.byte_bpe import PATTERN, boundaries, decode_ids, encode_texts, load_ranks, stitch


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


def chunks_of(split, text, size, overlap):
    starts = range(0, len(text), size)
    return [(x, text[x:x + size + overlap],
             boundaries(split, text[x:x + size + overlap], x, x + size >= len(text))) for x in starts]


@pytest.mark.parametrize("seed", range(40))
def test_stitched_chunks_split_like_the_whole_text(seed):
    rng, split = random.Random(seed), regex.compile(PATTERN)
    parts = ["a", "we'll", "'re", " ", "  ", "\n\n ", "é", "123", "!?", " '", "x" * 150, " " * 90, "'s", "漢字"]
    text = "".join(rng.choice(parts) for _ in range(300))
    found = stitch(split, chunks_of(split, text, 100, 40), text)
    assert found.tolist() == [m.start() for m in split.finditer(text)]


def test_same_ids_as_the_tokenizer_and_same_text_back(odd_docs, ranks):
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [r.text or "" for r in odd_docs.collect()]
    for size in (1 << 16, 5_000):
        encoded = encode_texts(odd_docs, ranks, chunk_chars=size, overlap_chars=100, decode=True)
        rows = encoded.collect()
        assert sorted(decode_ids(encoded, ranks).collect(), key=str) == sorted(rows, key=str)
        assert sorted(r.ids for r in rows) == sorted(whole.encode_ordinary(t) for t in texts)
        assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(texts)


def test_no_documents(no_docs, ranks):
    assert encode_texts(no_docs, ranks).count() == 0


def test_long_runs_without_a_boundary(spark, ranks):
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["ab" * 5000, " " * 3000 + "x", "tail " + "9" * 4000 + " \n" * 500, "\U0001fae9 new sign " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in encode_texts(docs, ranks, chunk_chars=500, overlap_chars=50).collect()}
    assert found == {i: whole.encode_ordinary(t) for i, t in enumerate(texts)}
    assert np.max([max(x) for x in found.values()]) < len(ranks)
