"""NAV time-series analytics: daily returns, trailing volatility, drawdowns.

All of them start from the kept rows (one per fund and observed day) and reuse
the single shuffle by amfi_code that the cleaner already needs; per-fund
windows are bounded by the fund's calendar span, however often it is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.nav import clean_kept_lines


def _by_fund():
    return Window.partitionBy("amfi_code").orderBy("date")


def daily_returns_from_kept(kept: DataFrame) -> DataFrame:
    """Daily return per fund and calendar day except each fund's first day.

    On a filled day the carried NAV equals the previous day's, so the return is
    exactly 0; an observed day's return is against the previous observed NAV,
    which is the carried NAV of the day before. Computed on the kept rows and
    expanded with the calendar fill, so no second window over filled days is needed.
    """
    w = _by_fund()
    k = (kept.select("amfi_code", "date", "nav")
         .withColumn("_prev", F.lag("nav").over(w))
         .withColumn("_next", F.lead("date").over(w)))
    span_end = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    days = k.withColumn("_day", F.explode(F.sequence(F.col("date"), span_end)))
    ret = F.when(F.col("_day") == F.col("date"), F.col("nav") / F.col("_prev") - 1).otherwise(F.lit(0.0))
    return (days.where((F.col("_day") != F.col("date")) | F.col("_prev").isNotNull())
            .select("amfi_code", F.col("_day").alias("date"), "nav", ret.alias("daily_return")))


def fund_daily_returns(raw_nav: DataFrame, tasks: int | None = None) -> DataFrame:
    """Daily NAV returns from the raw NAV history (cleaned and gap-filled)."""
    return daily_returns_from_kept(clean_kept_lines(raw_nav, extras=(), tasks=tasks))


def rolling_volatility(returns: DataFrame, days: int = 30) -> DataFrame:
    """Sample standard deviation of the fund's daily returns over the ``days``
    calendar days ending on each date; null until the window holds ``days`` returns.

    Returns have no calendar gaps, so a row frame of ``days`` rows is exactly
    that many calendar days.
    """
    w = _by_fund().rowsBetween(-(days - 1), 0)
    full = F.count("daily_return").over(w) == days
    vol = F.when(full, F.stddev_samp("daily_return").over(w))
    return returns.select("amfi_code", "date", vol.alias("vol_30d"))


def max_drawdown(kept: DataFrame) -> DataFrame:
    """Largest peak-to-trough decline per fund, with its peak and trough dates.

    A filled day repeats the previous observed NAV, so its drawdown equals an
    earlier observed day's and the earliest extreme is always observed: the
    kept rows suffice. The peak in force on a day starts at the last strict new
    high on or before it.
    """
    w = _by_fund()
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    upto_now = w.rowsBetween(Window.unboundedPreceding, 0)
    k = kept.select("amfi_code", "date", "nav").withColumn("_prev_max", F.max("nav").over(upto_prev))
    new_high = F.col("_prev_max").isNull() | (F.col("nav") > F.col("_prev_max"))
    k = (k.withColumn("_peak", F.greatest("nav", F.coalesce("_prev_max", F.col("nav"))))
         .withColumn("_peak_date", F.max(F.when(new_high, F.col("date"))).over(upto_now))
         .withColumn("_dd", F.col("nav") / F.col("_peak") - 1))
    worst = F.min_by(F.struct(F.col("_dd").alias("dd"), F.col("date").alias("trough"),
                              F.col("_peak_date").alias("peak")),
                     F.struct("_dd", "date"))
    return (k.groupBy("amfi_code").agg(worst.alias("w"))
            .select("amfi_code", F.col("w.dd").alias("max_drawdown"),
                    F.col("w.peak").alias("peak_date"), F.col("w.trough").alias("trough_date")))


def max_drawdown_by_fund(raw_nav: DataFrame, tasks: int | None = None) -> DataFrame:
    return max_drawdown(clean_kept_lines(raw_nav, extras=(), tasks=tasks))
