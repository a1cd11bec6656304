"""Published NAVs that stand out from the days around them, such as decimal slips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days whose median is what a NAV is held against; funds with fewer are left out.
NEAR_DAYS = 5
#: Funds that a date needs before its median score counts as a move of the whole market.
MARKET_FUNDS = 10
SMALLEST_MOVE = 0.0001


def nav_scores(kept: DataFrame) -> DataFrame:
    """Each published NAV with the median of the days around it, and how many usual moves it lies from that.

    The usual move is the median daily change over the fund's history. Windows are per fund,
    which has one row a day at most.
    """
    fund = Window.partitionBy("amfi_code")
    days = fund.orderBy("date")
    reach = NEAR_DAYS - 1
    placed = kept.select("amfi_code", "date", "nav", F.row_number().over(days).alias("place"),
                         F.count(F.lit(1)).over(fund).alias("n"), F.lag("nav").over(days).alias("before"),
                         F.collect_list("nav").over(days.rowsBetween(-reach, reach)).alias("around"))
    # Near either end of the history, the first or last days stand in.
    first = F.greatest(F.lit(1), F.least(F.col("place") - NEAR_DAYS // 2, F.col("n") - reach))
    near = F.slice("around", first - F.greatest(F.lit(1), F.col("place") - reach) + 1, F.lit(NEAR_DAYS))
    expected = F.sort_array(near)[NEAR_DAYS // 2]
    usual = F.greatest(F.median(F.abs(F.col("nav") / F.col("before") - 1)).over(fund), F.lit(SMALLEST_MOVE))
    return (placed.where(F.col("n") >= NEAR_DAYS).withColumn("expected_nav", expected).withColumn("usual", usual)
            .select("amfi_code", "date", "nav", "expected_nav",
                    ((F.col("nav") / F.col("expected_nav") - 1) / F.col("usual")).alias("raw_score")))


def nav_outlier_days(kept: DataFrame, limit: float = 10.0) -> DataFrame:
    """Fund-days that lie over ``limit`` usual moves off, both by themselves and beside the other funds of the date."""
    scores = nav_scores(kept)
    market = scores.groupBy("date").agg(
        F.when(F.count(F.lit(1)) >= MARKET_FUNDS, F.median("raw_score")).otherwise(0.0).alias("market"))
    score = F.col("raw_score") - F.col("market")
    return (scores.where(F.abs("raw_score") > limit).join(market, "date").withColumn("score", score)
            .where((F.abs("score") > limit) & (F.signum("score") == F.signum("raw_score")))
            .select("amfi_code", "date", "nav", "expected_nav", "score"))
