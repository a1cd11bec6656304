"""Investor positions and money-weighted returns from cleaned transactions.

Investors are heavily skewed (one may hold a large share of all lines), so
every step pre-aggregates with map-side partial aggregation: holdings per
(investor, fund), and cash flows per (investor, day). An investor's dated
flows are therefore bounded by the number of calendar days, which is what the
per-investor XIRR solver receives.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import PURCHASE_LABELS
from fundlake.session import stored

_TYPED = ("SIP", "LUMPSUM", "REDEMPTION")


def holding_lines(clean_tx: DataFrame) -> DataFrame:
    """Transactions that move units: known investor, fund and units, a typed label."""
    return clean_tx.where(F.col("investor_id").isNotNull() & F.col("amfi_code").isNotNull()
                          & F.col("units").isNotNull() & F.col("transaction_type").isin(*_TYPED))


def investor_holdings(clean_tx: DataFrame, latest_nav: DataFrame) -> DataFrame:
    """Units held, invested and redeemed amounts, latest NAV and market value per
    (investor, fund). ``latest_nav`` has one row per fund (amfi_code, nav)."""
    buy = F.col("transaction_type").isin(*PURCHASE_LABELS)
    sell = F.col("transaction_type") == "REDEMPTION"
    pos = holding_lines(clean_tx).groupBy("investor_id", "amfi_code").agg(
        F.sum(F.when(buy, F.col("units")).when(sell, -F.col("units"))).alias("units_held"),
        F.sum(F.when(buy, F.col("amount")).otherwise(0.0)).alias("invested"),
        F.sum(F.when(sell, F.col("amount")).otherwise(0.0)).alias("redeemed"))
    navs = latest_nav.select("amfi_code", F.col("nav").alias("latest_nav"))
    return pos.join(navs, "amfi_code", "left").select(
        "investor_id", "amfi_code", "units_held", "invested", "redeemed", "latest_nav",
        (F.col("units_held") * F.col("latest_nav")).alias("market_value"))


# ----------------------------------------------------------------------------- XIRR

XIRR_LOW, XIRR_HIGH = -0.99, 10.0


# Even steps in log(1 + r), finer around 0 where most rates lie; both ends of the range included.
_GRID = np.unique(np.concatenate([np.linspace(np.log1p(XIRR_LOW), np.log1p(XIRR_HIGH), 300),
                                  np.log1p(np.linspace(-0.3, 0.6, 181))]))


def _halve(value, low: float, high: float) -> float:
    """Where ``value`` changes sign between two points at which its signs differ."""
    falling = value(low) > 0
    for _ in range(100):
        middle = 0.5 * (low + high)
        if (value(middle) > 0) == falling:
            low = middle
        else:
            high = middle
    return 0.5 * (low + high)


def solve_xirr(t: np.ndarray, f: np.ndarray) -> float | None:
    """Rate in (-0.99, 10) nearest 0 at which the flows' present value is zero, or None.

    ``t`` are years and ``f`` flows. Present value and slope are evaluated on a
    grid of log(1 + r). A change of the value's sign brackets a root. Where only
    the slope changes sign, the turning point is found first: beyond zero it
    parts two close roots, and at zero (up to rounding) it is a double root.
    """
    if len(f) == 0 or not (np.any(f > 0) and np.any(f < 0)):
        return None

    def value(x: float) -> float:
        return float(f @ np.exp(-x * t))

    def slope(x: float) -> float:
        return float(-(f * t) @ np.exp(-x * t))

    powers = np.exp(np.outer(-_GRID, t))
    values, slopes = powers @ f, -(powers @ (f * t))
    found = list(_GRID[1:-1][values[1:-1] == 0])
    for i in np.flatnonzero(values[:-1] * values[1:] < 0):
        found.append(_halve(value, _GRID[i], _GRID[i + 1]))
    turns = (slopes[:-1] * slopes[1:] < 0) & (values[:-1] * values[1:] > 0) & (values[:-1] * slopes[:-1] < 0)
    for i in np.flatnonzero(turns):
        turn = _halve(slope, _GRID[i], _GRID[i + 1])
        there = value(turn)
        if abs(there) <= 1e-13 * float(np.abs(f) @ np.exp(-turn * t)):
            found.append(turn)
        elif there * values[i] < 0:
            found += [_halve(value, _GRID[i], turn), _halve(value, turn, _GRID[i + 1])]
    rates = np.expm1(found)
    rates = rates[(rates > XIRR_LOW) & (rates < XIRR_HIGH)]
    return float(rates[np.abs(rates).argmin()]) if len(rates) else None


# The solver runs in executor Python workers; shipping this module's code with
# the task means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _xirr_batches(batches):
    for pdf in batches:
        rates = [solve_xirr(np.asarray(t, dtype=float), np.asarray(f, dtype=float)) if ok else None
                 for t, f, ok in zip(pdf["t"], pdf["f"], pdf["valuable"])]
        yield pd.DataFrame({"investor_id": pdf["investor_id"], "xirr": pd.Series(rates, dtype="float64")})


def investor_xirr(clean_tx: DataFrame, latest_nav: DataFrame) -> DataFrame:
    """Money-weighted annual return per investor with at least one purchase.

    Flows are purchases (out), redemptions (in) and the holdings' market value on
    the valuation date, the latest date of any fund's NAV. Null when a holding has
    no NAV or no rate in (-0.99, 10) fits; with several, the one nearest 0. Both
    inputs are stored first, as holdings and flows both need them.
    """
    lines = stored(holding_lines(clean_tx).select("investor_id", "amfi_code", "transaction_date", "transaction_type",
                                                  "units", "amount"), "holding-lines")
    latest = stored(latest_nav, "latest-nav")
    valuation = latest.agg(F.max("date")).first()[0]
    buys = F.col("transaction_type").isin(*PURCHASE_LABELS)
    traded = lines.select("investor_id", F.col("transaction_date").alias("d"),
                          F.when(buys, -F.col("amount")).otherwise(F.col("amount")).alias("f"),
                          buys.alias("buyer"), F.lit(True).alias("valuable"))
    held = investor_holdings(lines, latest).select(
        "investor_id", F.lit(valuation).cast("date").alias("d"), F.coalesce("market_value", F.lit(0.0)).alias("f"),
        F.lit(False).alias("buyer"), F.col("latest_nav").isNotNull().alias("valuable"))
    daily = traded.unionByName(held).groupBy("investor_id", "d").agg(
        F.sum("f").alias("f"), F.max("buyer").alias("buyer"), F.min("valuable").alias("valuable"))
    investors = daily.groupBy("investor_id").agg(
        F.min("d").alias("first"), F.collect_list(F.struct("d", "f")).alias("flows"),
        F.max("buyer").alias("buyer"), F.min("valuable").alias("valuable")).where("buyer")
    years = F.transform("flows", lambda x: F.datediff(x["d"], F.col("first")) / F.lit(365.0))
    return investors.select("investor_id", years.alias("t"), F.col("flows.f").alias("f"), "valuable").mapInPandas(
        _xirr_batches, "investor_id string, xirr double")
