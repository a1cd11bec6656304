import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundlake.llm.token_files import tokenizer_json
from fundlake.llm.word_bpe import FragmentEncoder, encode_words

# Made-up parts: contractions, marks, combining signs, capitals whose small letters compose, odd white space, special tokens.
PARTS = ["A", "b", "'", "s", "'re", " ", "\n", "\t", ".", "12", "É", "é", "≠", "Σ", "漢", "字。", "\x01", "\x1c", "\xa0",
         " ", "İ", "#%", "<|endoftext|>", "<|ENDoftext|>", "\U0001f642", "_", "straße", "÷", "øre", "T̈", "H̱", "qxzj",
         "</w>", "K", "zqx" * 30]


@pytest.mark.parametrize("special_text", [True, False])
def test_fragments_encode_and_decode_like_whole_texts(special_text):
    tokenizer, rng = Tokenizer.from_str(tokenizer_json()), random.Random(3)
    tokenizer.encode_special_tokens = not special_text
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(20_000)]
    encoder = FragmentEncoder(tokenizer_json(), special_text, remembered_bytes=1 << 20)
    found = [x for at in range(0, len(texts), 700) for x in encoder.encode([t.encode() for t in texts[at:at + 700]])]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in expected]
    assert [encoder.decode(x).decode() for x in found[:3000]] == [
        tokenizer.decode(e.ids, skip_special_tokens=False) for e in expected[:3000]]


def test_long_texts_with_and_without_white_space():
    tokenizer = Tokenizer.from_str(tokenizer_json())
    texts = ["word and Word, " * 100_000, "漢字。ab1" * 50_000, "9" * 300_000, "x" * 3_000 + " y" * 10]
    found = FragmentEncoder(tokenizer_json()).encode([t.encode() for t in texts])
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents(spark, odd_docs, no_docs):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    rows = encode_words(odd_docs, tokenizer_json(), decode=True).collect()
    expected = [tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(expected)
    assert sorted(bytes(r.decoded).decode() for r in rows) == sorted(tokenizer.decode(x, skip_special_tokens=False) for x in expected)
    assert encode_words(no_docs, tokenizer_json()).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="word-end suffix"):
        FragmentEncoder(tokenizer_json(name="byte_bpe_50k.json"))
