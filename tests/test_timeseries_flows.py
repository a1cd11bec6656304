"""Time series and investor flows against brute force in pandas on the smallest scale."""

import math
import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fundlake.operators import flows, timeseries
from fundlake.operators.nav import clean_nav_history, latest_kept_nav
from fundlake.operators.transactions import clean_transactions
from fundlake.sources.payloads import latest_nav
from fundlake.sources.raw import read_raw
from fundlake.plans import jobs


@pytest.fixture(scope="module")
def dense(spark, sf001):
    pdf = clean_nav_history(read_raw(spark, sf001, "nav_history")).select(
        "amfi_code", "date", "nav").toPandas()
    return pdf.sort_values(["amfi_code", "date"]).reset_index(drop=True)


def test_daily_returns(spark, sf001, dense):
    exp = dense.assign(r=dense.groupby("amfi_code")["nav"].pct_change()).dropna(subset=["r"])
    got = timeseries.fund_daily_returns(read_raw(spark, sf001, "nav_history")).toPandas()
    m = exp.merge(got, on=["amfi_code", "date"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert np.allclose(m["r"], m["daily_return"], rtol=1e-12, atol=1e-15)


def test_rolling_volatility(spark, sf001, dense):
    d = dense.assign(r=dense.groupby("amfi_code")["nav"].pct_change())
    d["v"] = d.groupby("amfi_code")["r"].transform(lambda s: s.rolling(30, min_periods=30).std())
    exp = d.dropna(subset=["r"])
    got = timeseries.rolling_volatility(
        timeseries.fund_daily_returns(read_raw(spark, sf001, "nav_history"))).toPandas()
    m = exp.merge(got, on=["amfi_code", "date"])
    assert len(m) == len(exp) == len(got)
    assert (m["v"].isna() == m["vol_30d"].isna()).all()
    both = m.dropna(subset=["v"])
    assert np.allclose(both["v"], both["vol_30d"], rtol=1e-9, atol=1e-12)


def test_max_drawdown(spark, sf001, dense):
    rows = {}
    for code, g in dense.groupby("amfi_code"):
        nav, dates = g["nav"].to_numpy(), g["date"].to_numpy()
        best = (0.0, None, None)
        for j in range(len(nav)):
            i = int(np.argmax(nav[: j + 1]))
            dd = nav[j] / nav[i] - 1
            if dd < best[0] - 1e-15 or best[1] is None:
                if best[1] is None or dd < best[0]:
                    best = (dd, dates[i], dates[j])
        rows[code] = best
    got = timeseries.max_drawdown_by_fund(read_raw(spark, sf001, "nav_history")).collect()
    assert len(got) == len(rows)
    for r in got:
        dd, peak, trough = rows[r["amfi_code"]]
        assert math.isclose(r["max_drawdown"], dd, abs_tol=1e-12)
        if dd < 0:
            assert r["trough_date"] == trough


def test_holdings_sum_to_transactions(spark, sf001):
    tx = clean_transactions(read_raw(spark, sf001, "investor_transactions"))
    latest = latest_nav(read_raw(spark, sf001, "nav_payloads"))
    got = flows.investor_holdings(tx, latest).toPandas()
    lines = flows.holding_lines(tx).toPandas()
    buy = lines["transaction_type"].isin(["SIP", "LUMPSUM"])
    assert math.isclose(got["invested"].sum(), lines.loc[buy, "amount"].sum(), rel_tol=1e-9)
    assert math.isclose(got["redeemed"].sum(), lines.loc[~buy, "amount"].sum(), rel_tol=1e-9)
    assert len(got) == len(lines.groupby(["investor_id", "amfi_code"]))


def present_value(rates, t, f):
    return np.power.outer(1 + np.asarray(rates, float), -np.asarray(t)) @ np.asarray(f)


@pytest.mark.parametrize("rates", [[9.99], [9.8], [-0.9899], [0.0], [0.2, 0.2], [0.3, 0.3001], [-0.5, 4.0], [0.1, 0.1, 0.1], [12.0]])
def test_solver_finds_the_root_nearest_zero(rates):
    # The flows of a polynomial in 1 / (1 + r) with these roots, one flow a year.
    flow = np.poly([1 / (1 + r) for r in rates])[::-1] * 1000
    found = flows.solve_xirr(np.arange(len(flow), dtype=float), flow)
    inside = [r for r in rates if -0.99 < r < 10]
    assert found is None if not inside else found == pytest.approx(min(inside, key=abs), abs=2e-5 if len(rates) == 3 else 1e-6)


def test_investor_xirr(spark):
    day = dt.date
    tx = spark.createDataFrame(
        [("one", "A", day(2020, 1, 1), "SIP", 10.0, 100.0), ("one", "A", day(2020, 12, 31), "REDEMPTION", 5.0, 60.0),
         ("sold only", "A", day(2020, 1, 1), "REDEMPTION", 1.0, 10.0), ("no price", "B", day(2020, 1, 1), "SIP", 1.0, 10.0),
         ("one", "A", day(2020, 1, 1), "UNKNOWN", 9.0, 900.0)],
        "investor_id string, amfi_code string, transaction_date date, transaction_type string, units double, amount double")
    nav = spark.createDataFrame([("A", day(2021, 12, 31), 20.0)], "amfi_code string, date date, nav double")
    found = {r.investor_id: r.xirr for r in flows.investor_xirr(tx, nav).collect()}
    assert set(found) == {"one", "no price"} and found["no price"] is None
    assert present_value(found["one"], [0, 365 / 365, 730 / 365], [-100, 60, 100]) == pytest.approx(0, abs=1e-6)


def test_solver_simple_cases():
    assert math.isclose(flows.solve_xirr(np.array([0.0, 1.0]), np.array([-100.0, 110.0])), 0.1,
                        rel_tol=1e-9)
    assert flows.solve_xirr(np.array([0.0, 1.0]), np.array([-100.0, -5.0])) is None
    assert flows.solve_xirr(np.array([]), np.array([])) is None
