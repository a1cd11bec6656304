"""Plan shape: column pruning at the scan and no Python in the cleaning plans."""

from fundlake.operators import nav, timeseries, transactions
from fundlake.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_returns_read_only_needed_columns(spark, sf01):
    plan = _plan(timeseries.fund_daily_returns(read_raw(spark, sf01, "nav_history")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("scheme_name", "isin_growth", "repurchase_price", "source", "file_time"):
        assert unused not in scan


def test_cleaners_stay_in_the_jvm(spark, sf01):
    for df in (nav.clean_nav_history(read_raw(spark, sf01, "nav_history")),
               transactions.clean_transactions(read_raw(spark, sf01, "investor_transactions"))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_keep_last_combines_before_shuffle(spark, sf01):
    plan = _plan(nav.clean_kept_lines(read_raw(spark, sf01, "nav_history")))
    lines = plan.splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(amfi_code" in line)
    below = "\n".join(lines[shuffle:])
    assert "partial_max_by" in below
