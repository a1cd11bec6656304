"""Token ids of whole texts by BPE with word ends, and back, by cutting texts where no merge can reach.

A pair of bytes that stands in no token of the vocabulary can never be merged
across, so what lies on its two sides may be encoded apart and joined. White space
stands in no token at all: texts fall into words there. A word new to a
task is normalised and pre-tokenised, its pre-tokens are cut at every such pair, and
each different fragment is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import RecentWords, byte_texts, kept_in_worker, slices

#: Bytes of text that are split into words at a time; only a single longer word is taken whole.
RUN_BYTES = 1 << 20
#: Bytes of words and ids, with their bookkeeping, that a Python worker remembers.
REMEMBERED_BYTES = 128 << 20
# Places in a word where a pre-token ends whatever stands around: no character before or after joins across them.
_SURE_END = re.compile(r"(?<=[0-9])(?=[!-~])|(?<=[A-Za-z一-鿿])(?=[!-/:-@\[-`{-~0-9、。，])")
# White space beyond the ASCII characters at which words end.
_WHITE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


class FragmentEncoder:
    """Encodes and decodes by a tokenizer file whose BPE model marks word ends by a suffix.

    The file must split pre-tokens at white space, spell them in byte letters, and have no
    decoder, so that decoded tokens are joined by spaces. With ``special_text`` the
    strings of special tokens become those tokens, as in the tokenizers library;
    without, they are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_text: bool = True, remembered_bytes: int = REMEMBERED_BYTES):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        config = json.loads(tokenizer_json)
        self.suffix = config["model"].get("end_of_word_suffix")
        if not self.suffix or config.get("decoder"):
            raise ValueError("needs a BPE tokenizer with a word-end suffix and without a decoder")
        whole = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        whole.normalizer, whole.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        whole.encode_special_tokens = True
        self.ending, self.config = whole, config
        special = {t["content"]: t["id"] for t in config.get("added_tokens", ())} if special_text else {}
        self.special = {s.encode(): np.array([i], "<u4").tobytes() for s, i in special.items()}
        self.special_split = re.compile(b"(%s)" % b"|".join(map(re.escape, self.special)))
        self._read_vocabulary()
        self.words, self.pieces = RecentWords(remembered_bytes // 2), RecentWords(remembered_bytes // 2)

    @cached_property
    def inner(self):
        """Encodes fragments that end within a pre-token."""
        from tokenizers import Tokenizer, pre_tokenizers
        model = {**self.config["model"], "end_of_word_suffix": None}
        found = Tokenizer.from_str(json.dumps({**self.config, "model": model, "normalizer": None, "added_tokens": []}))
        found.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        return found

    def _read_vocabulary(self) -> None:
        vocabulary = self.ending.get_vocab(with_added_tokens=True)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token.encode()
        self.code = np.full(0x200, 256, np.int64)
        self.code[[ord(c) for c in byte_letters()]] = range(256)
        letters = self._codes(" ".join(t.removesuffix(self.suffix) for t in self.config["model"]["vocab"]))
        self.joined = np.zeros((257, 257), bool)
        self.joined[letters[:-1], letters[1:]] = True
        # Space parts the pre-tokens of a list and is no place to cut them.
        self.joined[256] = self.joined[:, 256] = True

    def _codes(self, text: str) -> np.ndarray:
        """The byte of each byte letter; 256 for a space."""
        return self.code[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _encode_each(self, tokenizer, fragments: list[str]) -> dict[str, bytes]:
        found = {}
        for at in range(0, len(fragments), 20_000):
            some = fragments[at:at + 20_000]
            encoding = tokenizer.encode(" ".join(some), add_special_tokens=False)
            edges = np.searchsorted(np.array(encoding.word_ids), np.arange(len(some) + 1)) * 4
            ids = np.array(encoding.ids, "<u4").tobytes()
            found.update(zip(some, (ids[x:y] for x, y in zip(edges[:-1].tolist(), edges[1:].tolist()))))
        return found

    def _encode_pretokens(self, pretokens: list[str]) -> dict[str, bytes]:
        """Ids of each different pre-token, which is cut at every pair of bytes that no token holds."""
        listed = " ".join(pretokens)
        codes = self._codes(listed)
        cuts = np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1
        owners = np.searchsorted(np.flatnonzero(codes == 256), cuts)
        inside: dict[int, list[int]] = {}
        for owner, cut in zip(owners.tolist(), cuts.tolist()):
            inside.setdefault(owner, []).append(cut)
        parts = {}
        for owner, edges in inside.items():
            end = listed.find(" ", edges[-1])
            end = end if end > 0 else len(listed)
            edges = [end - len(pretokens[owner]), *edges, end]
            parts[pretokens[owner]] = [listed[x:y] for x, y in zip(edges, edges[1:])]
        last = self._encode_each(self.ending, list({*set(pretokens).difference(parts), *(p[-1] for p in parts.values())}))
        if parts:
            first = self._encode_each(self.inner, list({f for p in parts.values() for f in p[:-1]}))
            last.update({p: b"".join([*map(first.__getitem__, f[:-1]), last[f[-1]]]) for p, f in parts.items()})
        return last

    def _pretokens(self, pieces: list[str]) -> list[list[str]]:
        """Each piece's pre-tokens in byte letters; pieces hold no white space."""
        listed = self.normalizer.normalize_str(" ".join(pieces))
        spaces = np.flatnonzero(np.frombuffer(listed.encode("utf-32-le"), "<u4") == 32)
        found: list[list[str]] = [[] for _ in pieces]
        pretokens = self.pre_tokenizer.pre_tokenize_str(listed)
        for k, (pretoken, _) in zip(np.searchsorted(spaces, [at for _, (at, _) in pretokens]).tolist(), pretokens):
            found[k].append(pretoken)
        return found

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words, which consist of pieces between sure ends."""
        listed = _SURE_END.sub("\n", _WHITE_SPACE.sub("\n", b" ".join(words).decode()))
        pieces = [w.split("\n") for w in listed.split(" ")]
        new = self.pieces.missing(set(chain.from_iterable(pieces)))
        plain = [p for p in new if p.isascii() and p.isalpha() and p.islower()]
        others = list(new.difference(plain, [""]))
        pretokens = self._pretokens(others)
        ids = self._encode_pretokens(list({*plain, *chain.from_iterable(pretokens)}))
        self.pieces.add(["", *plain], [b"", *map(ids.__getitem__, plain)])
        self.pieces.add(others, [b"".join(map(ids.__getitem__, found)) for found in pretokens])
        known = self.pieces.ids
        self.words.add(words, [known[p[0]] if len(p) == 1 else b"".join(map(known.__getitem__, p)) for p in pieces])

    def _runs(self, text: bytes) -> Iterator[bytes]:
        """The text in runs that end at white space or beside a special token."""
        # Small letters may join with combining marks where capitals do not, and special tokens mind the case.
        lower = text.lower()
        special = any(s.lower() in lower for s in self.special)
        if not (special or b"\xcc" in text or b"\xcd" in text):
            text = lower
        for part in self.special_split.split(text) if special else [text]:
            at = 0
            while len(part) - at > RUN_BYTES:
                stop = max(part.rfind(s, at, at + RUN_BYTES) for s in (b" ", b"\n", b"\t"))
                if stop <= at:
                    ends = [part.find(s, at + RUN_BYTES) for s in (b" ", b"\n", b"\t")]
                    stop = min((x for x in ends if x > 0), default=len(part))
                yield part[at:stop]
                at = stop
            yield part[at:]

    def _encode_runs(self, runs: list[bytes]) -> list[bytes]:
        words = [run.split() for run in runs]
        new = self.words.missing({*self.special, *chain.from_iterable(words)})
        self.words.ids.update(self.special)
        new.difference_update(self.special)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.ids.__getitem__, w)) for w in words]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers. Words new to several texts are encoded at once."""
        found: list[list[bytes]] = [[] for _ in texts]
        runs, owners, size = [], [], 0
        for k, text in enumerate(texts):
            for run in self._runs(text):
                runs.append(run)
                owners.append(k)
                size += len(run)
                if size > 2 * RUN_BYTES:
                    for owner, ids in zip(owners, self._encode_runs(runs)):
                        found[owner].append(ids)
                    runs, owners, size = [], [], 0
        for owner, ids in zip(owners, self._encode_runs(runs)):
            found[owner].append(ids)
        return [b"".join(x) for x in found]

    def decode(self, ids: bytes) -> bytes:
        """The text to which the library decodes the ids, special tokens included, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_words(docs: DataFrame, tokenizer_json: str, special_text: bool = True, decode: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row, ids as little-endian 32-bit integers; with ``decode`` also ``decoded``.

    Null and empty texts, and those of nothing but white space, have no ids. Repeated
    rows stay repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"source": tokenizer_json})
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "ids", *["decoded"] * decode]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(shared, lambda source: FragmentEncoder(source, special_text))
        for b in batches:
            for part in slices(b, 2 * RUN_BYTES):
                ids = encoder.encode(byte_texts(part.column(1)))
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(encoder.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, ids binary" + ", decoded binary" * decode)
