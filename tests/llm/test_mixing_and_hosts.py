import re
from collections import Counter, defaultdict

import pytest

from fundlake.llm.host_rules import host_verdicts, judge_documents, measure
from fundlake.llm.mixing import mix_documents, mix_sizes, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    fixed, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        unit = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if weight[s] * unit > 3 * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * unit for s in free}
        for s in over:
            fixed[s] = 3.0 * sizes[s]
            left -= fixed[s]


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100}, {"a": 1000, "b": 1, "c": 2, "": 5, None: 3}, {"only": 7},
    {"a": 0, "b": 10, "é": 20, "Z": 4000, "z": 1}, {"a": 0}])
def test_targets(spark, sizes):
    rows = [(s, n - n // 3) for s, n in sizes.items()] + [(s, n // 3) for s, n in sizes.items()]
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 40 + 1), "abcde"[i % 5] if i % 3 else "a", "kept")
                                  for i in range(6000)], "doc_id long, text string, source string, target string")
    rows = mix_sizes(docs).collect()
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r.size == r.doc_id % 40 + 1 and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert dict(taken) == pytest.approx(targets, rel=0.02)
    assert sorted(rows) == sorted(mix_sizes(docs.repartition(7)).collect())
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_odd_documents_are_mixed_and_judged(odd_docs, no_docs):
    rows = mix_sizes(odd_docs).collect()
    assert sorted(r.size for r in rows) == sorted(len(WORD.findall(r.text or "")) for r in odd_docs.collect())
    assert mix_documents(odd_docs).columns == odd_docs.columns
    assert mix_documents(odd_docs).count() == sum(r.copies for r in rows)
    assert len(judge_documents(odd_docs).collect()) == len(rows)
    assert mix_sizes(no_docs).count() == mix_documents(no_docs).count() == judge_documents(no_docs).count() == 0


@pytest.mark.parametrize("text", ["", " \n\t", "a b c a b c", "a a a a a", "x\ny\nx\n \n \nx ", "1 # $ * |é漢 🙂<>",
                                  "one two three four", "a b c d a b c d e a b", "tail\x0b\x0cfeed\r\nline\r\nline\r"])
def test_measures(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    assert measure(text.encode()) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                      len(lines) - len(set(lines)), len(covered), len(lines))


def test_bad_hosts_are_dropped_and_small_ones_get_the_benefit_of_the_doubt(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("tiny", True)]
    rows += [(f"good{i}", n < i) for i in range(20) for n in range(100)] + [(None, False)] * 5
    found = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert not found["bad"].host_kept and all(found[h].host_kept for h in ("tiny", "good0", "good19", None))
    assert found["bad"].failure_rate < 0.9 and 0 < found["good0"].failure_rate < 0.05
