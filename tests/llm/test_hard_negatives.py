import random

import pytest

from fundlake.llm.hard_negatives import mine_hard_negatives, packed_keys, unpacked_key


def plain(rows, every, positives=5, negatives=10):
    """All scores of all pairs, sorted."""
    found = []
    rows = {i: (v, label) for i, v, label in rows if None not in (i, v, label) and None not in v and float("nan") not in v}
    for a in (i for i in rows if i % every == 0):
        scores = sorted((-sum(int(x * 256 // 1) * int(y * 256 // 1) for x, y in zip(rows[a][0], rows[i][0])), i)
                        for i in rows if i != a)
        for p, pos in [(-s, i) for s, i in scores if rows[i][1] == rows[a][1]][:positives]:
            fit = [(-s, i) for s, i in scores if rows[i][1] != rows[a][1] and 30 * p <= -100 * s <= 90 * p][:negatives]
            found += [(a, pos, rank, i, p, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows,anchor_rows", [(8192, 8192), (37, 5)])
def test_same_as_sorting_all_pairs(spark, shard_rows, anchor_rows):
    rng = random.Random(5)
    # Few different components make many ties and scores of zero.
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 1.0)) for _ in range(5)], rng.randrange(3)) for i in range(300)]
    rows += [(300, None, 1), (310, [0.5, None, 1.0, 0.0, 0.0], 1), (320, [0.5] * 5, None), (None, [0.5] * 5, 1)]
    vectors = spark.createDataFrame([(*r, 7, "x") for r in rows],
                                    "vec_id long, embedding array<float>, label int, score int, key string")
    found = mine_hard_negatives(vectors.unionByName(vectors.limit(50)), 10, shard_rows=shard_rows, anchor_rows=anchor_rows)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)
    assert mine_hard_negatives(vectors.where("vec_id < 0")).count() == 0


def test_keys_sort_by_anchor_falling_score_and_id():
    rows = [(-5, 3, False, 9), (0, 10, False, 2), (0, 10, True, 1), (0, 10, True, 4), (0, -2, False, 1), (7, 0, True, -1)]
    import numpy as np
    keys = [packed_keys(np.array([a]), np.array([s]), n, np.array([i]))[0] for a, s, n, i in rows]
    assert sorted(reversed(keys)) == keys
    assert [unpacked_key(k) for k in keys] == rows
