"""Audits on small made-up tables, with results worked out by hand."""

from datetime import date

import pytest

from fundlake.operators import audits

TX = ("file_id long, line_no long, transaction_date date, amount double, transaction_type string, kyc_status string, "
      "state string, amfi_code string, investor_id string, units double, price double")
DAY = date(2024, 1, 5)


@pytest.fixture(scope="module")
def navs(spark):
    rows = [("A", DAY, 10.0), ("A", date(2024, 2, 29), 12.0), ("A", date(2024, 3, 31), 15.0), ("A", date(2021, 3, 31), 15 / 1.331)]
    return spark.createDataFrame(rows, "amfi_code string, date date, nav double")


def test_transactions(spark, navs):
    def line(number, file=1, day=DAY, code="A", amount=100.0, units=10.0, price=10.0):
        return (file, number, day, amount, "SIP", "Verified", None, code, "I", units, price)

    rows = [line(1), line(2), line(5), line(1, file=2), line(6, units=9.0), line(7, price=11.0, amount=110.0),
            line(8, day=date(2020, 1, 1)), line(9, code=None), line(10, units=None, price=None)]
    found = audits.transaction_audit(spark.createDataFrame(rows, TX), navs)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 2, "repeated"), (1, 5, "repeated"), (1, 6, "amount_mismatch"), (1, 7, "price_off_nav"), (1, 8, "no_nav")]


def test_equal_lines_are_combined_before_they_are_shuffled(spark, navs):
    rows = [(1, n, DAY, 100.0, "SIP", "Verified", None, "A", "I", 10.0, 10.0) for n in range(1, 5)]
    found = audits.transaction_audit(spark.createDataFrame(rows, TX), navs)
    assert sorted(r.line_no for r in found.collect()) == [2, 3, 4]
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_reported_returns(spark, navs):
    end = date(2024, 3, 31)
    rows = [(1, 1, "A", end, 99.0, 1.0, None, None, None, None), (2, 1, "A", end, 25.0, None, 7.0, None, 11.0, None),
            (1, 2, None, end, 1.0, None, None, None, None, None)]
    schema = "file_id long, line_no long, amfi_code string, date date, " + ", ".join(f"{h} double" for h in audits.HORIZONS)
    found = {r.horizon: (r.reported, r.computed, r.difference) for r in
             audits.reported_returns_check(spark.createDataFrame(rows, schema), navs).collect()}
    assert found == {"return_1m": (25.0, pytest.approx(25.0), 0.0), "return_6m": (7.0, None, None),
                     "return_3y": (11.0, pytest.approx(10.0), pytest.approx(1.0))}


def test_retention(spark):
    def sip(investor, month, kind="SIP"):
        return (1, month, date(2024, month, 9), 1.0, kind, None, None, None, investor, None, None)

    rows = [sip("a", 1), sip("a", 1), sip("b", 1), sip("a", 3), sip("c", 3), sip(None, 5), sip("b", 4, "REDEMPTION")]
    found = audits.sip_retention(spark.createDataFrame(rows, TX)).collect()
    assert sorted((r.cohort_month.month, r.month.month, r.cohort_size, r.active_investors, r.retention) for r in found) == [
        (1, 1, 2, 2, 1.0), (1, 2, 2, 0, 0.0), (1, 3, 2, 1, 0.5), (3, 3, 1, 1, 1.0)]
