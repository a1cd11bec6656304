"""Quality rules for whole hosts.

Every document is measured against a few rules. A host's share of failing
documents, shrunk towards what hosts usually have (a beta prior fitted to all
hosts), decides whether the host's remaining documents are wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import byte_texts, small_or_plain
from fundlake.session import checkpoint_root

MIN_WORDS = 50
#: Per cent of words that may stand in repeated windows.
MAX_REPEATED = 50
#: Per cent of lines that may repeat an earlier line, and symbols per hundred words.
MAX_DUPLICATE_LINES, MAX_SYMBOLS = 30, 10
WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
#: Shrunk share of failing documents from which a host is unwanted.
MAX_HOST_FAILURES = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur at least twice in the text."""
    if len(words) <= WINDOW_WORDS:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    repeats = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), bool)
    for step in range(WINDOW_WORDS):
        covered[repeats + step] = True
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    in_words = b"".join(words)
    trails = len(in_words.translate(None, bytes(range(128)) + bytes(range(192, 256))))
    return (len(words), len(in_words) - trails, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = np.array([measure(t) for t in byte_texts(b.column(2))], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *map(pa.array, rows.T)],
                                         ["doc_id", "host", *MEASURES])


def host_verdicts(measured: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_kept), one row per host.

    The prior's mean and strength are matched to the mean and spread of the
    hosts' own rates. With one host, or hosts that differ no more than chance
    would have it, the prior weighs as much as a typical host.
    """
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"),
                                         F.count_if("failed").alias("n_failed"))
    rate, n = F.col("n_failed") / F.col("n_docs"), F.col("n_docs")
    failed, docs, count, squares = hosts.agg(F.sum("n_failed"), F.sum(n), F.count(n), F.sum(n * rate * rate)).first()
    mean = (failed or 0) / (docs or 1)
    chance = mean * (1 - mean)
    # Spread between hosts, each weighing as many as its documents, less what chance alone would give.
    between = (squares or 0) / (docs or 1) - mean * mean - chance * count / (docs or 1)
    strength = max(0.0, chance / between - 1) if between > 0 else (docs or 1) / (count or 1)
    shrunk = (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") < max_failures)


def judge_documents(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                    max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(doc_id, measures, host, failure_rate, base_failed, kept) for every row, over its whole text.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    windows. A document that passes is kept if its host is. Hosts are judged by
    the base rules and by symbols and repeated lines. A null text has no words;
    documents without a host form one host. Repeated rows stay repeated; other
    columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    more = ((100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
            | (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words")))
    measured = (rows.mapInArrow(_measure, f"doc_id {id_type}, host string, " + ", ".join(f"{m} long" for m in MEASURES))
                .withColumn("base_failed", base).withColumn("failed", base | more).checkpoint())
    hosts = host_verdicts(measured, max_host_failures).checkpoint()
    verdicts = small_or_plain(hosts.select(F.col("host").alias("_host"), "failure_rate", "host_kept"), hosts.count())
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host"))).select(
        "doc_id", *MEASURES, "host", "failure_rate", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"))
