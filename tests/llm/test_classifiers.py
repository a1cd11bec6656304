import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm.language import fit_language, identify_language, keep_identified
from fundlake.llm.quality import fit_quality, score_quality
from fundlake.llm.toxicity import _fit, drop_toxic, fit_toxicity, score_toxicity
from fundlake.llm.url_filter import CALIBRATE_ONE_IN, ORDER, fit_urls, judge_urls


def words(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in two invented languages, with symbol noise (low quality) and invective (toxic) in some."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(900):
        lang, syllables = [("aa", ["lo", "mi", "ra", "tun"]), ("bb", ["sch", "eif", "ü", "kz"])][i % 2]
        text = words(rng, syllables, rng.randint(20, 200))
        low, toxic = i % 7 == 0, i % 5 == 0
        text = text.replace(" ", "### ") if low else text
        text += rng.choice([" you moron", " worthless", " Trash!"]) if toxic else ""
        docs.append((i, text, lang, "held"))
        labels.append((i, int(not low), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_languages_of_held_out_documents(corpus):
    docs, _ = corpus
    truth = {r.doc_id: r.lang for r in docs.collect()}
    rows = [r for r in identify_language(docs, fit_language(docs)).collect() if r.held_out]
    assert len(rows) > 200 and all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in rows)


def test_languages_that_share_a_script(spark):
    """Made-up words of the same letters, which follow each other forwards in one language and backwards in the other."""
    rng, letters = random.Random(6), "कखगघचछजझ"

    def word(step):
        at = rng.randrange(8)
        return "".join(letters[(at + step * i) % 8] for i in range(6))

    docs = [(i, " ".join(word((1, -1)[i % 2]) for _ in range(40)), ("up", "down")[i % 2]) for i in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(table, fit_language(table)).collect() if r.held_out}
    assert len(found) > 40 and found == {i: lang for i, _, lang in docs if i in found}


def test_every_language_is_learnt(spark):
    """450 made-up languages with letters of their own, the last ones rarer than the others."""
    docs = [(f"{i}-{n}", " ".join(chr(0x4E00 + 9 * i + (n + j) % 9) * 2 for j in range(9)), f"l{i:03}")
            for i in range(450) for n in range(12 if i < 440 else 6)]
    table = spark.createDataFrame(docs, "doc_id string, text string, lang string")
    rare = table.where("lang >= 'l440'")
    found = {r.doc_id: r.lang_pred for r in identify_language(rare, fit_language(table)).collect()}
    assert found == {i: lang for i, _, lang in docs if lang >= "l440"}


def test_texts_in_languages_never_learnt_are_left_out(spark, corpus):
    """Made-up words of letters that no learnt language has, beside the documents learnt from."""
    docs, rng = corpus[0], random.Random(7)
    others = [(1000 + i, words(rng, [["жа", "ло", "ми"], ["qx", "vvj", "wpq"]][i % 2], 200), None, None) for i in range(20)]
    kept = keep_identified(docs.union(spark.createDataFrame(others, docs.schema)), fit_language(docs))
    assert {r.doc_id for r in kept.collect()} == set(range(900))


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = [r for r in score_quality(docs, fit_quality(docs, labels)).collect() if r.held_out]
    assert sum(r.predicted == truth[r.doc_id] for r in rows) > 0.97 * len(rows)


def test_toxic_documents_are_caught_and_others_left_alone(corpus):
    docs, labels = corpus
    truth = {r.doc_id: bool(r.toxic) for r in labels.collect()}
    chain = fit_toxicity(docs, labels)
    rows = score_toxicity(docs, chain).collect()
    assert {r.doc_id: r.is_toxic for r in rows} == truth
    left = drop_toxic(docs, chain)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, bad in truth.items() if not bad}


def test_toxic_documents_beyond_the_kept_features_are_learnt_from():
    """Slot 5 marks toxic documents, and only occurs after the features that are kept."""
    slots = [[0, 3]] * 50 + [[0, 5], [0, 3]] * 100
    batch = pa.RecordBatch.from_arrays([pa.array(range(250)), pa.array([[float(5 in x)] * 2 for x in slots]),
                                        pa.array([np.array(x, np.int32).tobytes() for x in slots])], ["at", "labels", "slots"])
    for kept in (0, 50 * 8):
        weights = _fit(2, 3, 3, kept_bytes=kept)(iter([batch]))
        assert (weights[:, 5] > 0).all() and not (weights[:, 3] > 0).any()


def test_odd_documents(corpus, odd_docs, no_docs):
    docs, labels = corpus
    model, chain, weights = fit_language(docs), fit_toxicity(docs, labels), fit_quality(docs, labels)
    found = {r.doc_id: r for r in identify_language(odd_docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {2, 3, 4, 5} and found[2].score == 0
    assert not {2, 3, 4, 5} & {r.doc_id for r in keep_identified(odd_docs, model).collect()}
    assert drop_toxic(odd_docs, chain).count() == score_toxicity(odd_docs, chain).count() == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in score_quality(odd_docs, weights).collect())
    for empty in (identify_language(no_docs, model), score_toxicity(no_docs, chain), score_quality(no_docs, weights),
                  keep_identified(no_docs, model), drop_toxic(no_docs, chain)):
        assert empty.count() == 0


def test_nothing_to_learn_from(odd_docs, no_docs, corpus):
    none = corpus[1].where("doc_id < 0")
    assert {r.lang_pred for r in identify_language(odd_docs, fit_language(no_docs)).collect()} == {"und"}
    assert {r.score for r in score_quality(odd_docs, fit_quality(odd_docs, none)).collect()} == {0.5}
    assert not any(r.is_toxic for r in score_toxicity(odd_docs, fit_toxicity(odd_docs, none)).collect())


def test_urls(spark):
    rng = random.Random(8)
    urls = [f"http://{words(rng, ['lo', 'mi'], 1)}.example.net/en/{rng.randrange(99)}" for _ in range(300)]
    urls += [f"https://{words(rng, ['bet', 'win'], 1)}.example.net/x/{rng.randrange(99)}" for _ in range(300)]
    odd = {"HTTP://A.Example.NET?x=/en/": ("a.example.net", "", None), "net/en/": ("", "", None),
           "x://notexample.net/en/1": ("notexample.net", "/en/1", "net/"), "s://example.com/de/#a": ("example.com", "/de/", "example.com/de/"),
           "s://example.com/de": ("example.com", "/de", None), "a://b://c/d": ("b:", "//c/d", None), None: ("", "", None),
           "": ("", "", None), "http://É.ORG/fr/é?": ("É.org", "/fr/é", "org/fr/"), "http://winbet.com/x/7": ("winbet.com", "/x/7", None),
           "http://lomi.com/en/7": ("lomi.com", "/en/7", None)}
    pages = spark.createDataFrame([(i, u, "allow") for i, u in enumerate([*urls, *odd])], "page_id long, url string, verdict string")
    rows = sorted(judge_urls(pages, fit_urls(pages)).collect())
    assert {u: (r.host, r.path, r.rule) for u, r in zip(odd, rows[600:])} == odd
    assert all((r.rule, r.verdict) == (("example.net/en/", "allow") if r.page_id < 300 else ("net/", "block")) for r in rows[:600])
    assert [r.verdict for r in rows[-2:]] == ["block", "allow"]
    assert {r.verdict for r in judge_urls(pages, fit_urls(pages.where("page_id < 0"))).where("rule is null").collect()} == {"allow"}
    assert judge_urls(pages.where("page_id < 0"), fit_urls(pages)).count() == 0


def test_url_models_keep_every_context_apart(spark):
    """Scores equal those of a plain model in dictionaries, on URLs with far more contexts than words have."""
    rng = random.Random(5)
    urls = [f"http://a.example.net/{lang}/{rng.getrandbits(200):x}~{rng.randrange(99)}-" for lang in ("en", "xx") * 300]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    held = {r.page_id for r in pages.where(F.pmod(F.xxhash64("url"), F.lit(CALIBRATE_ONE_IN)) == 0).collect()}
    followed = {"en": defaultdict(Counter), "xx": defaultdict(Counter)}

    def places(url):
        padded = "\0" * ORDER + url + "\0"
        return [(padded[i - ORDER:i], padded[i]) for i in range(ORDER, len(padded))]

    for i, url in enumerate(urls):
        for before, symbol in places(url) if i not in held else ():
            for k in range(ORDER + 1):
                followed[url[21:23]][before[ORDER - k:]][symbol] += 1

    def chance(seen, before, symbol):
        p = 1 / 257
        for k in range(ORDER + 1):
            if after := seen.get(before[ORDER - k:]):
                p = (after[symbol] + len(after) * p) / (after.total() + len(after))
        return p

    found = {r.page_id: r.score for r in judge_urls(pages, fit_urls(pages)).collect()}
    assert found == pytest.approx({i: sum(math.log(chance(followed["xx"], *x) / chance(followed["en"], *x)) for x in places(url))
                                   / (len(url) + 1) for i, url in enumerate(urls)})
