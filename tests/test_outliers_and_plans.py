"""NAV outliers, investment plans, file summaries and the running key audit."""

import datetime as dt
import math

from pyspark.sql import functions as F

from fundlake.operators.backtest import sip_backtest
from fundlake.operators.file_summaries import profile_summaries, summarise_files
from fundlake.operators.outliers import nav_outlier_days
from fundlake.operators.transactions import clean_transactions
from fundlake.plans.landed_audit import incremental_constraint_audit
from fundlake.schemas import RAW_SCHEMAS
from fundlake.sources.raw import read_raw

NAV = "amfi_code string, date date, nav double"


def test_slips_are_found_and_market_moves_are_not(spark):
    start = dt.date(2024, 1, 1)
    rows = [(str(fund), start + dt.timedelta(i), (100 + fund) * (1 + 0.001 * (i % 2)) * (0.8 if i == 20 else 1))
            for fund in range(12) for i in range(40)]
    slip = ("3", start + dt.timedelta(9), 10.3)
    rows = [slip if r[:2] == slip[:2] else r for r in rows]
    # A fund with four days is too short to judge.
    rows += [("short", start + dt.timedelta(i), 1000.0 if i == 2 else 1.0) for i in range(4)]
    found = nav_outlier_days(spark.createDataFrame(rows, NAV)).collect()
    assert [(r.amfi_code, r.date, r.nav) for r in found] == [slip] and found[0].score < -10


def test_plans_of_steady_funds(spark):
    start, days = dt.date(2020, 1, 15), 1300
    rows = [("flat", start, 5.0), ("flat", start + dt.timedelta(days), 5.0), ("brief", start, 1.0)]
    rows += [("up", start + dt.timedelta(i), 3 * 1.12 ** (i / 365)) for i in range(days + 1)]
    found = {(r.amfi_code, r.start_month): r for r in sip_backtest(spark.createDataFrame(rows, NAV)).collect()}
    months = {dt.date(2020, m, 1) for m in range(2, 9)}
    assert found.keys() == {(fund, m) for fund in ("flat", "up") for m in months}
    for (fund, _), r in found.items():
        growth = 1 if fund == "flat" else 1.12
        assert math.isclose(r.sip_growth, growth, rel_tol=1e-9) and math.isclose(r.lump_sum_growth, growth, rel_tol=1e-9)
    assert math.isclose(found["flat", dt.date(2020, 2, 1)].final_value, 36000)


def test_profiles_from_summaries_stay_within_their_bounds(spark, sf01):
    raw = read_raw(spark, sf01, "investor_transactions")
    summaries = summarise_files(raw).checkpoint()
    found = profile_summaries(summaries.union(summaries)).collect()
    rows = clean_transactions(raw, keep=("file_time",)).select(F.trunc("file_time", "month"), "investor_id", "amount").collect()
    assert {r.month for r in found} == {r[0] for r in rows} and len(found) == len({r.month for r in found})
    for r in found:
        inside = [x for x in rows if 0 <= 12 * (r.month.year - x[0].year) + r.month.month - x[0].month < 12]
        investors = len({x[1] for x in inside} - {None})
        amounts = [x[2] for x in inside]
        assert r.n_transactions == len(inside)
        assert abs(r.approx_investors - investors) <= max(1, 0.05 * investors)
        assert r.approx_median_amount in amounts
        assert max(sum(a < r.approx_median_amount for a in amounts), sum(a > r.approx_median_amount for a in amounts)) <= 0.51 * len(amounts)


def test_audit_after_each_file(spark, tmp_dir):
    # Made-up files; the master that lists fund 7 lands after its first facts.
    files = [("nav_history", "amfi code,date,nav\n7,01-01-2024,5\n7,01-01-2024,5\n8,01-01-2024,5\n9,junk,5\n"),
             ("fund_master", "amfi code,fund name\n7,a\n7,b\n 6 ,c\n,d\n"),
             ("notes", "a\n1\n"),
             ("investor_transactions", "date,amount,type,amfi code\n01-01-2024,5,SIP,8\n01-01-2024,5,SIP,7\n01-01-2024,5,SIP,\n"),
             ("fund_master", "amfi code,fund name\n8,a\n7,b\n"),
             ("nav_history", "amfi code,date,nav\n5,01-01-2024,5\n8,01-01-2024,5\n")]
    landed = spark.createDataFrame([(10 - i, f"in/{name}.csv", dt.datetime(2024, 1, 1 + i), text) for i, (name, text) in enumerate(files)],
                                   RAW_SCHEMAS["landed_files"])
    expected = {10: (0, 3, 0, 0), 9: (1, 1, 0, 0), 7: (1, 1, 1, 0), 6: (2, 0, 0, 0), 5: (2, 1, 0, 0)}
    tables = ("fund_master", "nav_history", "investor_transactions", "scheme_performance")
    for batches in (1, 4):
        rows = incremental_constraint_audit(spark, landed, f"{tmp_dir}/{batches}", batches).collect()
        assert len(rows) == 20 and {(r.file_id, r.table_name): r.violations for r in rows} == {
            (file, table): n for file, counts in expected.items() for table, n in zip(tables, counts)}
