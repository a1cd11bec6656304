"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import small_or_plain, word_count
from fundlake.operators.ids import with_row_ids
from fundlake.session import checkpoint_root

#: Weights of the sources in code point order (a null source last), repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: A target is at most so many times its source's size, and a document is taken as often at most.
MAX_REPEATS = 3
#: Seeds tried for each source; the one whose draws come closest to the target is used.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows, one row per source.

    Targets share the words of all sources by weight. A source whose share is
    above its limit gets the limit, and the excess is shared again among the
    others until no share is above. Each pass is one aggregate over the sources.
    """
    checkpoint_root(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_null", F.col("source").isNull())
    numbered = with_row_ids(totals, "n", order_by=["_null", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = (max_repeats * F.col("source_size")).cast("double")
    sources = numbered.select("source", "source_size", weight.alias("weight"), limit.alias("limit")).checkpoint()
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, capped = 0.0, -1
    while True:
        over = F.col("limit") <= F.lit(unit) * F.col("weight")
        row = sources.agg(F.count_if(over), F.sum(F.when(over, F.col("limit"))),
                          F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, unit = row[0], (total - (row[1] or 0.0)) / row[2]
    return sources.select("source", "source_size",
                          F.least("limit", F.lit(unit) * F.col("weight")).alias("target"))


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    """Times a document is taken: the whole part of its source's rate, and once more with the rest as chance."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _sizes(docs: DataFrame, source_col: str, id_col: str, text_col: str) -> DataFrame:
    """Stored (doc_id, source, key, size) rows, without the texts."""
    checkpoint_root(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.xxhash64(id_col, text_col).alias("key"),
                       word_count(F.col(text_col)).alias("size")).checkpoint()


def _source_rates(sizes: DataFrame, **options) -> DataFrame:
    """(_source, source_size, target, rate, seed), one row per source, with a broadcast hint if they are few."""
    targets = source_targets(sizes.select("source", "size"), **options)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate")).checkpoint()
    few = small_or_plain(rates, rates.count())
    drawn = sizes.join(few, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source").agg(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), F.lit(seed))).alias(f"s{seed}") for seed in range(SEEDS)])
    known = drawn.withColumnRenamed("_source", "_drawn").join(few, F.col("_drawn").eqNullSafe(F.col("_source")))
    misses = F.array(*[F.struct(F.abs(F.col(f"s{seed}") - F.col("target")), F.lit(seed).alias("seed"))
                       for seed in range(SEEDS)])
    found = known.select("_source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")).checkpoint()
    return small_or_plain(found, found.count())


def mix_sizes(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
              **options) -> DataFrame:
    """(doc_id, size, source, source_size, target, copies, taken) for every row.

    ``size`` is the number of words, 0 for null, and ``taken`` the words that the
    mix takes from the row. The draw depends on id, text and the source's seed,
    so reruns agree, and repeated rows are drawn alike. Other columns are ignored.
    """
    sizes = _sizes(docs, source_col, id_col, text_col)
    copies = _copies(F.col("rate"), F.col("key"), F.col("seed"))
    return (sizes.join(_source_rates(sizes, **options), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken")))


def mix_documents(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it, all columns unchanged.

    Documents without words add nothing to any target and follow their source's
    rate; those of a source without words are left out.
    """
    rates = _source_rates(_sizes(docs, source_col, id_col, text_col), **options).select(
        "_source", F.col("rate").alias("_rate"), F.col("seed").alias("_seed"))
    copies = _copies(F.col("_rate"), F.xxhash64(id_col, text_col), F.col("_seed"))
    return (docs.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns))
