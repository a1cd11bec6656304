"""Reports over small made-up warehouse tables, with results worked out by hand."""

import pytest

from fundlake.plans import jobs, reports

NAV = [("A", 20240130, 10.0), ("A", 20240131, 14.0), ("A", 20240201, 20.0), ("B", 20231231, 5.0), ("B", 20240101, 7.0)]
TRANSACTIONS = [("A", 20220105, "SIP", 100.0, "Kerala", "Verified"), ("A", 20220110, "SIP", 50.0, "Kerala", "Verified"),
                ("B", 20230301, "REDEMPTION", 70.0, None, "Unknown"), (None, 20240301, "SIP", 300.0, "Goa", "Verified"),
                ("B", 20240302, "LUMPSUM", 40.0, "Goa", "Pending"), ("B", 20240310, "REDEMPTION", 15.0, "Goa", "Pending"),
                ("A", 20240310, "UNKNOWN", 1.0, "Kerala", "Verified")]
PERFORMANCE = [("A", 1.0, 10.0, 9.0, 0), ("A", 2.0, 20.0, None, 1), ("B", None, 16.0, 3.0, 1), ("C", 2.5, None, None, 1),
               (None, 0.5, 40.0, 1.0, 1), ("C", 2.6, None, None, 1)]
AUM = [("A", 20240101, 500.0), ("A", 20240201, 100.0), ("B", 20240101, 300.0), ("C", 20230101, 300.0)]
FUNDS = [("A", "North", "Equity", "Large"), ("B", None, "Debt", None), ("D", "Idle", "Debt", None)]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "fact_nav": spark.createDataFrame(NAV, "amfi_code string, date_id int, nav double"),
        "fact_transactions": spark.createDataFrame(TRANSACTIONS, "amfi_code string, date_id int, transaction_type string,"
                                                                 " amount double, state string, kyc_status string"),
        "fact_performance": spark.createDataFrame(PERFORMANCE, "amfi_code string, expense_ratio double, return_1y double,"
                                                               " return_3y double, anomaly_flag int"),
        "fact_aum": spark.createDataFrame(AUM, "amfi_code string, date_id int, aum_value double"),
        "dim_fund": spark.createDataFrame(FUNDS, "amfi_code string, fund_house string, category string, subcategory string"),
    }


@pytest.mark.parametrize("report, expected", [
    (reports.top_funds_by_peak_aum, [("A", 500.0), ("B", 300.0), ("C", 300.0)]),
    (reports.top_funds_by_latest_aum, [("B", 20240101, 300.0), ("C", 20230101, 300.0), ("A", 20240201, 100.0)]),
    (reports.monthly_avg_nav, [("A", 2024, 1, 12.0), ("A", 2024, 2, 20.0), ("B", 2023, 12, 5.0), ("B", 2024, 1, 7.0)]),
    (reports.monthly_nav_volatility, [("A", 2024, 1, 8 ** 0.5), ("A", 2024, 2, None), ("B", 2023, 12, None),
                                      ("B", 2024, 1, None)]),
    (reports.yearly_sip_total, [(2022, 150.0), (2023, 0.0), (2024, 300.0)]),
    (reports.sip_yoy_growth, [(2022, 150.0, None, None), (2023, 0.0, 150.0, -1.0), (2024, 300.0, 0.0, None)]),
    (reports.transactions_by_state, [("Goa", 3, 355.0), ("Kerala", 3, 151.0), (None, 1, 70.0)]),
    (reports.monthly_redemptions, [(2023, 3, 70.0), (2024, 3, 15.0)]),
    (reports.funds_in_expense_range, [(None, 0.5, 1), ("A", 1.0, 2), ("C", 2.5, 1)]),
    (reports.top_funds_by_1y_return, [(None, 40.0), ("B", 16.0), ("A", 15.0), ("C", None)]),
    # Fund C is in no master line, so its house is unknown like that of B; rows without a code drop out.
    (reports.expense_by_fund_house, [("North", 1.5), (None, 2.55)]),
    (reports.anomalies_by_fund, [("C", 2), ("A", 1), ("B", 1), (None, 1)]),
    (reports.investor_flow_by_fund_house, [(None, 2023, 3, 0.0, 70.0, -70.0, 1), (None, 2024, 3, 40.0, 15.0, 25.0, 2),
                                           ("North", 2022, 1, 150.0, 0.0, 150.0, 2), ("North", 2024, 3, 0.0, 0.0, 0.0, 1)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(tables, report, expected):
    assert [pytest.approx(tuple(r)) for r in report(tables).collect()] == expected


def scans(df) -> list[str]:
    """Tables that the plan reads, one entry per scan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sorted(name for line in plan.splitlines() if "Relation [" in line
                  for name, column in (("transactions", "investor_id"), ("nav", "isin_growth"), ("performance", "return_5y"),
                                       ("master", "fund_house")) if column in line)


@pytest.mark.parametrize("job, tables_read", [
    (jobs.yearly_sip_total, ["transactions"]), (jobs.monthly_avg_nav, ["nav"]),
    (jobs.expense_by_fund_house, ["master", "performance"]), (jobs.monthly_redemptions, ["transactions"])])
def test_reports_scan_only_what_they_show(spark, sf001, job, tables_read):
    assert scans(job(spark, sf001)) == tables_read
