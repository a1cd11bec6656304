import hashlib
import random
from collections import defaultdict

import pytest

from fundlake.llm import prefix_trie
from fundlake.llm.prefix_trie import conversation_trie


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Every prefix as a tuple of turns, and sums over all of its extensions."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(str(c))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n, m in members.items())


def found_rows(trie):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("counters", [1 << 19, 4])
def test_same_as_comparing_all_prefixes(spark, monkeypatch, counters):
    """Also with a sketch so small that it proves nothing."""
    monkeypatch.setattr(prefix_trie, "MAX_COUNTERS", counters)
    rng = random.Random(1)
    made = {c: [(rng.choice("ua"), rng.choice(["", "yes", "nö"])) for _ in range(rng.randrange(7))] for c in range(-3, 400)}
    # One long conversation, a copy of it and one that ends early.
    made[900] = made[901] = [("u", f"turn {k % 50}") for k in range(250)]
    made[899] = made[900][:170]
    rows = [(c, k, role, text, "x", 1) for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string, depth int")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert found_rows(conversation_trie(turns, ids)) == plain_trie(made)


def test_nulls_repeats_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, None, None, "a"), (1, 0, "u", None), (2, 0, "", "a"), (2, 1, "u", ""), (None, 0, "u", "x"),
                                   (3, 0, "u", "b"), (3, 0, "u", "b")], schema)
    assert found_rows(conversation_trie(turns)) == plain_trie({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", "")],
                                                               3: [("u", "b"), ("u", "b")]})
    assert conversation_trie(turns.where("conv_id = 9")).count() == 0
