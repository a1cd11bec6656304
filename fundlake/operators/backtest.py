"""What monthly investment plans would have earned in each fund from every possible start month."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSTALMENT = 1000.0
MONTHS = 36
_YEAR = 365.0


def month_start_navs(kept: DataFrame) -> DataFrame:
    """(amfi_code, month, nav) on the first day of every month in each fund's range.

    A NAV holds until the next published one, so only first days are made, not the whole calendar.
    """
    following = F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date"))
    start = F.when(F.dayofmonth("date") == 1, F.col("date")).otherwise(F.add_months(F.trunc("date", "month"), 1))
    spans = kept.select("amfi_code", "nav", start.alias("start"),
                        F.coalesce(F.date_sub(following, 1), F.col("date")).alias("end")).where("start <= end")
    return spans.select("amfi_code", F.explode(F.expr("sequence(start, end, interval 1 month)")).alias("month"), "nav")


def plan_growth(years: np.ndarray, final: np.ndarray) -> np.ndarray:
    """Yearly factor at which equal instalments, ``years`` before valuation, grow to ``final`` (in instalments).

    Newton's method on the factor's logarithm. The sum is convex in it, and the start, where all
    instalments are as old as their mean, is never below the root, so the steps only go down.
    """
    x = np.log(final / years.shape[1]) / years.mean(axis=1)
    for _ in range(1000):
        grown = np.exp(x[:, None] * years)
        step = (grown.sum(axis=1) - final) / (grown * years).sum(axis=1)
        x = x - step
        if not (np.abs(step) > 1e-13 * np.maximum(1, np.abs(x))).any():
            break
    return np.exp(x)


def _growth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        if len(b):
            years = np.stack(b["ages"].to_numpy()).astype(float) / _YEAR
            yield b.drop(columns="ages").assign(sip_growth=plan_growth(years, b["final_value"].to_numpy() / INSTALMENT))


def sip_backtest(kept: DataFrame) -> DataFrame:
    """Value and yearly growth of a three-year monthly plan, and growth of a single investment, per fund and start month."""
    ahead = Window.partitionBy("amfi_code").orderBy("month").rowsBetween(0, MONTHS)
    plans = month_start_navs(kept).select(
        "amfi_code", F.col("month").alias("start_month"), F.collect_list("nav").over(ahead).alias("navs"),
        F.collect_list("month").over(ahead).alias("months")).where(F.size("navs") == MONTHS + 1)
    last, end = F.element_at("navs", -1), F.element_at("months", -1)
    units = F.aggregate(F.slice("navs", 1, MONTHS), F.lit(0.0), lambda total, nav: total + INSTALMENT / nav)
    ages = F.transform(F.slice("months", 1, MONTHS), lambda m: F.datediff(F.element_at("months", -1), m))
    once = F.pow(last / F.col("navs")[0], _YEAR / F.datediff(end, "start_month"))
    valued = plans.select("amfi_code", "start_month", (units * last).alias("final_value"), once.alias("lump_sum_growth"),
                          ages.alias("ages"))
    grown = valued.mapInPandas(_growth_batches, "amfi_code string, start_month date, final_value double, "
                                                "lump_sum_growth double, sip_growth double")
    return grown.select("amfi_code", "start_month", "final_value", "sip_growth", "lump_sum_growth")
