"""Cleaning of landed files on made-up files with differing headers."""

import datetime as dt

import pytest

from fundlake.plans import landed_data

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
FILES = [
    (1, "a/nav_history.csv", LATE, "Scheme Code,nav_date,Net Asset Value\n7,01-01-2024,10\n7,03-01-2024,12\n,01-01-2024,1\n"),
    (2, "b/NAV History.csv", EARLY, "nav,amfi,date\r\n99,7,01-01-2024\r\n5,8,2024-01-05\r\nNA,8,06-01-2024\r\n"),
    (3, "c/nav_history.csv", EARLY, "nav,date\n1,01-01-2024\n"),
    (4, "d/nav_history.csv", EARLY, "amfi,nav,date\n1,1,01-01-2024,extra\n"),
    (5, "e/Investor_Transactions.csv", EARLY, "Type,Trade Date,Folio Value,Region,Units,Note\n"
                                              "S.I.P.,01-01-2024,100, Goa ,1.5,x\nSIP,01-01-2024,100, Goa ,1.5,x\n,01-01-2024,5,Goa,,\nSELL,,5,Goa,,\n"),
    (6, "f/scheme_performance.csv", EARLY, "Expense Ratio (%),AMFI,Return_1Y,Total Return %\n1.25%,7,10,x\n98,8,11,3\n,9,,4\n"),
    (7, "g/investor_transactions.csv", EARLY, "date,amount\n01-01-2024,5\n"),
    (8, "h/Fund Master.csv", EARLY, "Scheme Name,Code,AMC\nAlpha,7,North\n"),
]


@pytest.fixture(scope="module")
def landed(spark):
    return landed_data.match_files(
        spark.createDataFrame(FILES, "file_id long, path string, landed_at timestamp_ntz, content string"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_nav_files(landed):
    day = dt.date
    assert rows(landed_data.clean_landed_nav(landed)) == [
        ("7", day(2024, 1, 1), 10.0, 1), ("7", day(2024, 1, 2), 10.0, None), ("7", day(2024, 1, 3), 12.0, 1),
        ("8", day(2024, 1, 5), 5.0, 2)]
    assert rows(landed_data.landed_nav_rejects(landed)) == [(1, 3, "missing_code"), (2, 3, "bad_nav")]
    assert rows(landed_data.unusable_files(landed, "nav_history")) == [
        (3, "c/nav_history.csv", "missing_column"), (4, "d/nav_history.csv", "unreadable")]


def test_transaction_files(landed):
    found = rows(landed_data.clean_landed_transactions(landed))
    assert found == [(5, n, dt.date(2024, 1, 1), 100.0, label, "Unknown", " Goa ", None, None, 1.5, None)
                     for n, label in ((1, found[0][4]), (2, "SIP"))]
    assert rows(landed_data.landed_transaction_rejects(landed)) == [(5, 3, "missing_type"), (5, 4, "bad_date")]
    assert [r[0] for r in rows(landed_data.unusable_files(landed, "investor_transactions"))] == [7]


def test_performance_files(landed):
    found = {r.record_no: r for r in landed_data.clean_landed_performance(landed).collect()}
    assert [(r.amfi_code, r.expense_ratio, r.expense_ratio_flag, r.return_1y, r.return_5y, r.date)
            for _, r in sorted(found.items())] == [("7", 1.25, False, 10.0, None, None), ("8", 0.98, False, 11.0, None, None),
                                                   ("9", None, True, None, None, None)]
    assert [r.performance_note == "ok" for _, r in sorted(found.items())] == [False, True, False]


def test_column_roles(landed):
    found = {(r.file_id, r.role): (r.header, r.blocking) for r in landed_data.conform_dataset_columns(landed).collect()}
    assert found[5, "amount"] == ("Folio Value", False) and found[5, "state"] == ("Region", False)
    assert found[5, "kyc_status"] == (None, False) and found[7, "transaction_type"] == (None, True)
    assert found[6, "expense_ratio"] == ("Expense Ratio (%)", False) and found[6, "return_1y"] == ("Return_1Y", False)
    assert found[8, "fund_house"] == ("AMC", False) and found[8, "amfi_code"] == ("Code", False)
    assert {i for i, _ in found} == {5, 6, 7, 8}


def test_column_types(spark):
    text = 'a,a,b,c,d,e,f\n007, TRUE ,1.5,NA,x,9223372036854775808,1\n-1,false,2,,2,1,01-01-2024\n'
    files = spark.createDataFrame([(1, "x.csv", EARLY, text), (2, "y.csv", EARLY, "only\n")],
                                  "file_id long, path string, landed_at timestamp_ntz, content string")
    assert rows(landed_data.profile_column_types(files)) == [
        (1, 1, "a", "bigint", 0), (1, 2, "a", "boolean", 0), (1, 3, "b", "double", 0), (1, 4, "c", "void", 2),
        (1, 5, "d", "string", 0), (1, 6, "e", "double", 0), (1, 7, "f", "string", 0), (2, 1, "only", "void", 0)]
