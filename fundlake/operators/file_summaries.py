"""Profiles of the transaction history from small mergeable summaries, one stored per landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.transactions import clean_transactions

#: Distinct counts are within about 0.8 % (one standard error), whatever the number of merged summaries.
DISTINCT_BITS = 14
#: Quantiles are within about 0.3 % of the rank asked for.
QUANTILE_SIZE = 1000


def summarise_files(raw_transactions: DataFrame) -> DataFrame:
    """(file_id, month, n, investors, amounts): count and sketches of each file's clean rows, by month of landing."""
    clean = clean_transactions(raw_transactions, keep=("file_time",))
    return clean.groupBy("file_id", F.trunc("file_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("investor_id", DISTINCT_BITS).alias("investors"),
        F.kll_sketch_agg_double("amount", QUANTILE_SIZE).alias("amounts"))


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("month").agg(
        F.sum("n").alias("n"), F.hll_union_agg("investors").alias("investors"), F.kll_merge_agg_double("amounts").alias("amounts"))


def profile_summaries(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Rows, investors and median amount over the ``months`` ending with each month in which rows landed.

    A file summarised twice counts once.
    """
    monthly = _merged(summaries.dropDuplicates(["file_id", "month"]))
    reach = monthly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    periods = _merged(reach.withColumn("month", F.add_months("month", F.col("later"))))
    return periods.join(summaries.select("month").distinct(), "month", "left_semi").select(
        "month", F.col("n").alias("n_transactions"), F.hll_sketch_estimate("investors").alias("approx_investors"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("approx_median_amount"))
