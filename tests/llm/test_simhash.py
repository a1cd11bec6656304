import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.simhash import fingerprint_links, keep_first_of_each, near_duplicates, text_fingerprint


def classes(nodes, near):
    """Smallest member of each node's class, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "one", "One two\x0bTHREE", "a b c d", "a b É c d e É",
                                  "x " * 3000, "w1 w2 w3 w4 w5 " * 400 + "end", None])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert text_fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, -5)] * 3
    random.Random(1).shuffle(links)
    frame = spark.createDataFrame(links + [(None, 3)], "a long, b long").repartition(7)
    found = {r.node: r.root for r in connected_components(frame).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}, 200: -5}
    assert connected_components(frame.limit(0)).count() == 0


@pytest.mark.parametrize("group_rows", [20_000, 4])
def test_links_connect_all_near_fingerprints_and_no_others(spark, group_rows):
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(150)}
    for seed in list(fps)[:6] + [0]:
        for _ in range(25):
            x = seed
            for _ in range(rng.randrange(1, 8)):
                x ^= 1 << rng.randrange(64)
            fps.add(x)
    signed = [int(np.uint64(x).view(np.int64)) for x in fps]
    links = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"), group_rows=group_rows)
    near = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4
    assert all(near(r.a, r.b) for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {x: found.get(x, x) for x in signed} == classes(signed, near)


def test_odd_rows_and_kept_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "a"), (3, base + " more", "b"), (5, base, "a"), (9, None, "c"), (8, "  ", "d"),
            (11, "alone in here", None), (None, "nobody names this text", "e"), (None, base, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_duplicates(docs)
    expected = [plain_fingerprint(r[1]) for r in rows]
    assert sorted(r.fingerprint for r in found.collect()) == sorted(f"{x:016x}" for x in expected)
    by_id = {r.doc_id: r.component_id for r in found.where("doc_id is not null").collect()}
    assert by_id == {5: 3, 3: 3, 9: 8, 8: 8, 11: 11}
    kept = keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id").toPandas()["doc_id"].astype("Int64"))) == ["11", "3", "8", "<NA>"]
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
