"""URLs judged by rules, and where no rule fits by two character language models.

The URLs that rules allow or block teach one smoothed variable-order Markov
model each. Any other URL is blocked if the blocked model explains it better:
the difference of log-likelihoods per character is held against a threshold
calibrated on URLs that the models did not learn from.

A gram is a character with the characters before it. The models are a table of
how often each gram occurs, which grows with the URLs and is joined to those
to be judged, so it need not fit into one machine's memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundlake.session import fresh_work_dir

ALLOW, BLOCK = "allow", "block"
#: Rule (host, then path prefix) and verdict.
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
#: Characters of context that the models look back at most.
ORDER = 4
#: One URL in so many calibrates the threshold instead of teaching the models.
CALIBRATE_ONE_IN = 10
#: URLs that are scored together, about; each gram among them is looked up once.
PART_URLS = 2_000
_SYMBOL_BITS, _SYMBOLS = 9, 257
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Width of the steps in which the threshold is sought, and the furthest one.
_STEP, _FURTHEST = 0.01, 10.0


@dataclass(frozen=True)
class UrlModel:
    """Table of how often each gram occurs in allowed and in blocked URLs (gram, allow, block); and the threshold."""

    counts: DataFrame
    threshold: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substring_index(url, "://", 1))
    rest = F.when(rest.isNotNull(), F.substring(url, F.length(rest) + 4, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Gram of every character, the character itself in the lowest bits, and each URL's bounds.

    Letters count alike in either case. A URL's first characters have symbol 0
    before them, and symbol 0 ends it.
    """
    rows = [(b or b"").lower() for b in urls.cast(pa.binary()).to_pylist()]
    bounds = np.concatenate(([0], np.cumsum([len(r) + 1 for r in rows]))).astype(np.int64)
    symbols = np.frombuffer(b"\0".join([*rows, b""]), np.uint8).astype(np.int64) + 1
    symbols[bounds[1:] - 1] = 0
    depth = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = symbols.copy()
    for k in range(1, ORDER + 1):
        back = np.zeros(len(symbols), np.int64)
        back[k:] = symbols[:-k]
        grams |= np.where(depth >= k, back, 0) << (_SYMBOL_BITS * k)
    return grams, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each gram per verdict, summed within each batch."""
    for b in batches:
        grams, bounds = _grams(b.column(1))
        side = np.repeat(b.column(0).to_numpy(), np.diff(bounds)).astype(np.int64)
        found, n = np.unique(grams << 1 | side, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(n * (1 - (found & 1))), pa.array(n * (found & 1))],
                                         ["gram", "allow", "block"])


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to a new working folder, so that its uses don't compute it again."""
    path = fresh_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _evidence(counts: DataFrame, needed: DataFrame) -> DataFrame:
    """(gram, evidence) for all grams of both tables: log-probability if blocked less that if allowed.

    Each order's estimate is smoothed with the next lower order's, by how many
    different symbols followed the context (Witten and Bell's rule). A context
    has at most one row per symbol here, however often it occurs.
    """
    def last(column: str, symbols: int) -> Column:
        return F.col(column).bitwiseAND(F.lit((1 << _SYMBOL_BITS * symbols) - 1))

    sides = (ALLOW, BLOCK)
    asked = needed.select("gram", *(F.lit(0).cast("long").alias(s) for s in sides))
    cells = (counts.unionByName(asked)
             .select(F.posexplode(F.array(*(last("gram", k + 1) for k in range(ORDER + 1)))).alias("order", "cell"), *sides)
             .groupBy("order", "cell").agg(*(F.sum(s).alias(s) for s in sides)))
    context = Window.partitionBy("order", F.shiftright("cell", _SYMBOL_BITS))
    shares = []
    for s in sides:
        kinds = F.sum((F.col(s) > 0).cast("long")).over(context)
        total = F.sum(s).over(context) + kinds
        shares += [F.coalesce(F.try_divide(F.col(s), total), F.lit(0.0)).alias(s),
                   F.coalesce(F.try_divide(kinds, total), F.lit(1.0)).alias(f"{s}_rest")]
    cells = _stored(cells.select("order", "cell", *shares), "url-orders")
    found = cells.where("order = 0").select("cell", *((F.col(s) + F.col(f"{s}_rest") / _SYMBOLS).alias(s) for s in sides))
    for k in range(1, ORDER + 1):
        lower = found.select(F.col("cell").alias("shorter"), *(F.col(s).alias(f"{s}_lower") for s in sides))
        found = (cells.where(F.col("order") == k).withColumn("shorter", last("cell", k)).join(lower, "shorter")
                 .select("cell", *((F.col(s) + F.col(f"{s}_rest") * F.col(f"{s}_lower")).alias(s) for s in sides)))
    return found.select(F.col("cell").alias("gram"), (F.log(BLOCK) - F.log(ALLOW)).alias("evidence"))


def _needed(urls: pa.Table) -> pa.Table:
    """Each gram of one part's URLs once."""
    grams = np.unique(_grams(urls["url"])[0])
    return pa.table({"part": np.full(len(grams), urls["part"][0].as_py()), "gram": grams})


def _scored(rows: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """``rows`` with ``score``, the mean evidence of the URL's characters, in place of ``url``.

    Rows are dealt out to parts, and each part is sent the evidence of its grams.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts).cast("long")))
    needed = _stored(dealt.select("part", "url").groupBy("part").applyInArrow(_needed, "part long, gram long"), "url-grams")
    kept = [c for c in rows.columns if c != "url"]

    def score(urls: pa.Table, known: pa.Table) -> pa.Table:
        grams, bounds = _grams(urls["url"])
        order = np.argsort(known["gram"].to_numpy())
        at = order[np.searchsorted(known["gram"].to_numpy(), grams, sorter=order)]
        sums = np.add.reduceat(known["evidence"].to_numpy()[at], bounds[:-1])
        return urls.select(kept).append_column("score", pa.array(sums / np.diff(bounds)))

    told = needed.join(_evidence(counts, needed), "gram").select("part", "gram", "evidence")
    schema = StructType([*rows.select(*kept).schema.fields, StructField("score", DoubleType())])
    return dealt.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(score, schema)


def fit_urls(urls: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> UrlModel:
    """Learn from all URLs that a rule allows or blocks.

    The threshold is the one with the fewest errors on the calibration URLs, the
    share of each verdict counting alike. Without URLs of both verdicts there is
    nothing to tell apart, and the models block nothing.
    """
    host, path = url_parts(F.col(url_col))
    verdicts = F.create_map(*(F.lit(x) for rule, verdict in rules for x in (rule, int(verdict == BLOCK))))
    judged = (urls.select(F.element_at(verdicts, matching_rule(host, path, rules)).alias("side"),
                          F.col(url_col).alias("url")).where("side is not null"))
    calibrates = F.pmod(F.xxhash64("url"), F.lit(CALIBRATE_ONE_IN)) == 0
    counts = _stored(judged.where(~calibrates).mapInArrow(_count, "gram long, allow long, block long")
                     .groupBy("gram").agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)), "url-counts")
    if not all(counts.agg(F.sum(ALLOW), F.sum(BLOCK)).first()):
        return UrlModel(counts, float("inf"))
    parts = urls.count() // (PART_URLS * CALIBRATE_ONE_IN) + 1
    held = judged.where(calibrates).groupBy("side", "url").agg(F.count(F.lit(1)).alias("n"))
    step = F.floor(F.greatest(F.least("score", F.lit(_FURTHEST)), F.lit(-_FURTHEST)) / _STEP)
    seen = _scored(held, counts, parts).groupBy("side", step.alias("step")).agg(F.sum("n").alias("n")).collect()
    shares = np.zeros((2, 2 * int(_FURTHEST / _STEP) + 3))
    for r in seen:
        shares[r["side"], r["step"] + int(_FURTHEST / _STEP) + 1] += r["n"]
    if not shares.any(axis=1).all():
        return UrlModel(counts, 0.0)
    below = np.cumsum(shares / shares.sum(axis=1, keepdims=True), axis=1)
    wrong = below[1] + 1 - below[0]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    # The middle of the best steps leaves the same room on both sides.
    return UrlModel(counts, float((best[0] + best[-1]) / 2 - int(_FURTHEST / _STEP)) * _STEP)


def judge_urls(pages: DataFrame, model: UrlModel, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row.

    ``score`` is the models' difference per character, also where a rule
    decides. A null URL has empty parts and is judged like an empty URL.
    Repeated rows stay repeated; other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    rows = (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                         F.col(url_col).alias("url"))
            .select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"), "url"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules for x in pair))
    judged = _scored(rows, model.counts, pages.count() // PART_URLS + 1)
    by_model = F.when(F.col("score") > model.threshold, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce(F.element_at(verdicts, F.col("rule")), by_model).alias("verdict"), "score")
