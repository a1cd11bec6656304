"""A folder of small made-up raw tables, for jobs whose results can be worked out by hand."""

import datetime as dt

from fundlake.schemas import RAW_SCHEMAS

T = dt.datetime(2024, 5, 1)
NAV = [  # file_id, line_no, amfi_code, nav, nav_date, source
    (1, 2, " 100 ", "10", "01-01-2024", "amfi"), (1, 3, "100", "12", "04-01-2024", None),
    (1, 4, "", "5", "01-01-2024", None), (2, 2, "100", "11", "2024-01-01", "registrar"),
    (2, 3, "20", "N.A.", "02-01-2024", None), (2, 4, "20", "3.5", "02-01-2024", "amfi"),
    (2, 5, "20", "4", "30-02-2024", None), (2, 4, "20", "3.5", "02-01-2024", "amfi")]
TRANSACTIONS = [  # file_id, line_no, date, amount, type, kyc, state, code, investor, units, price
    (1, 2, "02-01-2024", "100", "S.I.P.", "verified", "Goa", "100", "INV1", "10", "10"),
    (1, 3, "03-01-2024", "60", "withdrawal", "KYC-OK", " Delhi ", "100 ", "INV1", "4", "15"),
    (1, 4, "03-01-2024", "0", "SIP", None, "Goa", "100", "INV2", None, None),
    (1, 5, "junk", "5", "SIP", None, "Goa", "100", "INV2", None, None),
    (2, 2, "05-02-2023", "40", "odd", " Approved", None, None, "INV2", "x", None),
    (2, 2, "05-02-2023", "40", "odd", " Approved", None, None, "INV2", "x", None)]
PERFORMANCE = [  # file_id, line_no, code, date, returns, expense, aum
    (1, 2, "100", "31-01-2024", ("1", "2", "3", "4", "5", "6"), "1.25%", "500"),
    (1, 3, "30", "31-01-2024", ("1", "--", "3", None, "5", "6"), "3.85", None),
    (2, 2, "100", "31-01-2024", ("1", "2", "3", "4", "5", "6"), "junk", "700")]
MASTER = [  # file_id, line_no, code, name, house, category, subcategory, risk
    (1, 2, "100", "Alpha", "North", "Equity", None, "High"), (1, 3, "100", "Alpha", "North", "Equity", None, "High"),
    (2, 2, "100 ", "Alpha Plus", "North", "Equity", "Large", "High"), (2, 3, "40", "Idle", None, "Debt", None, None),
    (2, 4, None, "No code", "South", "Debt", None, None)]
PAYLOADS = [(1, "100", '{"meta": {}, "data": [{"date": "04-01-2024", "nav": "12.5"}, {"date": "09-01-2024", "nav": "1"}]}'),
            (2, "20", "<html>")]
FILES = [(1, "x/fund_master.csv", "AMFI Code,Name\n100,a\n100,a\n40,\n"), (2, "x/nav_history.csv", "amfi code,nav\n100,1\n"),
         (3, "a/broken.csv", "h\n1,2\n"), (4, "y/empty.csv", "h,h\n")]


def write_raw(spark, folder: str) -> str:
    rows = {
        "nav_history": [dict(file_id=f, line_no=n, file_time=T, amfi_code=c, nav=v, nav_date=d, source=s)
                        for f, n, c, v, d, s in NAV],
        "investor_transactions": [dict(zip(("file_id", "line_no", "transaction_date", "amount", "transaction_type", "kyc_status",
                                            "state", "amfi_code", "investor_id", "units", "price"), r), file_time=T)
                                  for r in TRANSACTIONS],
        "scheme_performance": [dict(zip(("return_1m", "return_3m", "return_6m", "return_1y", "return_3y", "return_5y"), r),
                                    file_id=f, line_no=n, amfi_code=c, as_of_date=d, expense_ratio=e, aum=a)
                               for f, n, c, d, r, e, a in PERFORMANCE],
        "fund_master": [dict(zip(("file_id", "line_no", "amfi_code", "fund_name", "fund_house", "category", "subcategory",
                                  "risk_grade"), r)) for r in MASTER],
        "nav_payloads": [dict(fetch_id=i, scheme_code=c, fetched_at=T, body=b) for i, c, b in PAYLOADS],
        "landed_files": [dict(file_id=i, path=p, landed_at=T, content=c) for i, p, c in FILES],
    }
    for name, table in rows.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in table], schema).write.parquet(
            f"{folder}/{name}.parquet")
    return folder
