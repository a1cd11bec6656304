import math
import random

import pytest

from fundlake.llm.topk import top_products


def best(rows, every, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("shard_rows, query_rows", [(10_000, 10_000), (300, 40)])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, shard_rows, query_rows):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 3) for _ in range(6)] for _ in range(9)]
    rows = [(i, [round(c + rng.gauss(0, 0.2), 1) for c in rng.choice(centres)]) for i in range(1500)]
    rows += [(i, centres[0]) for i in range(1500, 1900)]
    rows += [(2000, None), (2010, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2020, [float("nan")] * 6),
             (2030, [float("inf")] * 6), (None, [9.0] * 6), (2040, [1e9] * 6), (2050, [0.0] * 6), (2060, [2.5, 1.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + rows[:3]], "vec_id long, embedding array<double>, rank int")
    found = top_products(vectors, query_every=10, shard_rows=shard_rows, query_rows=query_rows)
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()} == best(rows, 10, 5)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_products(vectors).collect()] == [(0, 1, 3, 256 * 512)]
    assert top_products(vectors.where("vec_id = 9")).count() == 0
