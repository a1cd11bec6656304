"""Jobs over a folder of small made-up raw tables, with results worked out by hand."""

from datetime import date, datetime

import pytest

from fundlake.plans import jobs, warehouse
from fundlake.session import fresh_work_dir
from tests.raw_folder import write_raw

BAD = "non-numeric return values present"
EXPECTED = {
    "code_distinct_count": [(2,)],
    "approx_code_distinct_count": [(2,)],
    "approx_distinct_investors_by_state": [(" Delhi ", 1), ("Goa", 1), (None, 1)],
    "approx_nav_quantiles_by_category": [("Equity", 0.0, 0.0, pytest.approx(1 / 11))],
    "code_length_histogram": [(2, 1), (3, 3)],
    "code_prefix_histogram": [("10", 3), ("40", 1)],
    "codes_missing_nav": [("40",)],
    "normalize_codes": [(1, 2, "100"), (1, 3, "100"), (1, 4, None), (2, 2, "100"), (2, 3, "20"), (2, 4, "20"), (2, 5, "20")],
    "parse_dates": [(1, 2, "01-01-2024", date(2024, 1, 1)), (1, 3, "04-01-2024", date(2024, 1, 4)),
                    (1, 4, "01-01-2024", date(2024, 1, 1)), (2, 2, "2024-01-01", date(2024, 1, 1)),
                    (2, 3, "02-01-2024", date(2024, 1, 2)), (2, 4, "02-01-2024", date(2024, 1, 2)), (2, 5, "30-02-2024", None)],
    "coerce_numeric": [(1, 2, "10", 10.0), (1, 3, "12", 12.0), (1, 4, "5", 5.0), (2, 2, "11", 11.0), (2, 3, "N.A.", None),
                       (2, 4, "3.5", 3.5), (2, 5, "4", 4.0)],
    "densify_calendar": [("100", date(2024, 1, 1), 11.0, True), ("100", date(2024, 1, 2), None, False),
                         ("100", date(2024, 1, 3), None, False), ("100", date(2024, 1, 4), 12.0, True),
                         ("20", date(2024, 1, 2), 3.5, True)],
    "forward_fill": [("100", date(2024, 1, 1), 11.0), ("100", date(2024, 1, 2), 11.0), ("100", date(2024, 1, 3), 11.0),
                     ("100", date(2024, 1, 4), 12.0), ("20", date(2024, 1, 2), 3.5)],
    "normalize_transaction_types": [(1, 2, "S.I.P.", "SIP"), (1, 3, "withdrawal", "REDEMPTION"), (1, 4, "SIP", "SIP"),
                                    (1, 5, "SIP", "SIP"), (2, 2, "odd", "UNKNOWN")],
    "normalize_kyc_statuses": [(1, 2, "verified", "Verified"), (1, 3, "KYC-OK", "Unknown"), (1, 4, None, "Unknown"),
                               (1, 5, None, "Unknown"), (2, 2, " Approved", "Approved")],
    "normalize_expense_ratios": [(1, 2, "1.25%", 1.25), (1, 3, "3.85", pytest.approx(0.0385)), (2, 2, "junk", None)],
    "flag_expense_ratios": [(1, 2, False), (1, 3, False), (2, 2, True)],
    "flag_bad_returns": [(1, 2, "ok"), (1, 3, BAD), (2, 2, "ok")],
    "profile_distinct_values": [("category", 1, "Equity"), ("category", 2, "Debt"), ("fund_house", 1, "North"),
                                ("fund_house", 2, "South"), ("risk_grade", 1, "High"), ("subcategory", 1, "Large")],
    "profile_duplicate_rows": [("fund_master", 5, 1), ("investor_transactions", 6, 1), ("nav_history", 8, 1),
                               ("scheme_performance", 3, 0)],
    "fetch_land_nav_payloads": [(1, "100", "ok", 2, date(2024, 1, 9), 1.0), (2, "20", "malformed", None, None, None)],
    "payload_quarantine": [(2, "20", datetime(2024, 5, 1), "malformed", "<html>")],
    "payload_history_reconcile": [("100", date(2024, 1, 4), 12.5, 12.0, "value_mismatch"),
                                  ("100", date(2024, 1, 9), 1.0, None, "missing_in_history")],
    "ingest_quality_summary": [
        (1, "Failed to read broken.csv"),
        (2, "fund_master: Missing values present in 1 column(s): Name, 1 duplicate row(s)"),
        (3, "nav_history: no obvious anomalies detected."), (4, "empty: Empty dataset, Duplicate column names detected"),
        (5, "Detected 2 unique AMFI/scheme codes in fund_master."),
        (6, "1 AMFI codes from fund_master are missing in nav_history.")],
    # Dates run from 5 February 2023 to 31 January 2024; codes are 100, 20, 30 and 40.
    "build_star_schema": [("dim_date", 361), ("dim_fund", 4), ("fact_aum", 1), ("fact_nav", 5), ("fact_performance", 3),
                          ("fact_transactions", 3)],
    "clean_load_warehouse": [("fact_nav", 5), ("fact_performance", 3), ("fact_transactions", 3)],
}
# Facts without their ids, which may number the rows in any order.
FACTS = {
    "fact_nav": [("100", 20240101, 11.0, "registrar"), ("100", 20240102, 11.0, None), ("100", 20240103, 11.0, None),
                 ("100", 20240104, 12.0, None), ("20", 20240102, 3.5, "amfi")],
    "fact_transactions": [("100", 20240102, "SIP", 100.0, 10.0, 10.0, "Goa", "Verified", "INV1"),
                          ("100", 20240103, "REDEMPTION", 60.0, 4.0, 15.0, " Delhi ", "Unknown", "INV1"),
                          (None, 20230205, "UNKNOWN", 40.0, None, None, None, "Approved", "INV2")],
    "fact_performance": [("100", 20240131, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 1.25, 500.0, 0),
                         ("100", 20240131, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None, 700.0, 1),
                         ("30", 20240131, 1.0, None, 3.0, None, 5.0, 6.0, pytest.approx(0.0385), None, 1)],
    "fact_aum": [("100", 20240131, 700.0)],
    "surrogate_keys": [(1, 2), (1, 3), (2, 2)],
}


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("raw")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, raw_dir, job):
    assert rows(getattr(jobs, job)(spark, raw_dir)) == EXPECTED[job]


@pytest.mark.parametrize("job", FACTS)
def test_rows_with_ids(spark, raw_dir, job):
    found = getattr(jobs, job)(spark, raw_dir).collect()
    assert sorted(r[0] for r in found) == list(range(1, len(found) + 1))
    assert sorted((tuple(r[1:]) for r in found), key=str) == FACTS[job]


def test_previews_and_nulls(spark, raw_dir):
    preview = rows(jobs.profile_preview(spark, raw_dir))
    assert [r[1:] for r in preview if r[0] == "nav_history"] == [(1, 1, 2), (2, 1, 3), (3, 1, 4), (4, 2, 2), (5, 2, 3)]
    nulls = {(r[0], r[1]): r[3] for r in jobs.profile_nulls(spark, raw_dir).collect()}
    assert nulls["nav_history", "amfi_code"] == 1 and nulls["nav_history", "source"] == 4
    assert nulls["fund_master", "subcategory"] == 4 and len(nulls) == 6 + 9 + 9 + 10


def test_audit_of_damaged_and_whole_warehouses(spark, raw_dir):
    assert {r.violations for r in jobs.constraint_audit(spark, raw_dir).collect()} == {0}
    codes = [str(i) for i in range(1, 21)]
    dates = spark.createDataFrame([(20240101, "2024-01-01"), (20240101, None)], "date_id int, date string")
    tables = {name: spark.createDataFrame([(i, c, 20240101 + (i == 3)) for i, c in enumerate(codes)] + [(5, None, None)],
                                          f"{key} int, amfi_code string, date_id int") for name, key in warehouse.TABLE_IDS.items()
              if name.startswith("fact")}
    tables |= {"dim_date": dates, "dim_fund": warehouse.damage_dim_fund(spark.createDataFrame(
        [(i, c) for i, c in enumerate(codes, 1)], "fund_id int, amfi_code string"))}
    found = {(r.table_name, r.rule): r.violations for r in warehouse.constraint_audit(tables).collect()}
    # Funds 7 and 14 are stored twice, 10 and 20 are gone.
    assert {k: v for k, v in found.items() if v} == {
        ("dim_fund", "unique:fund_id"): 2, ("dim_fund", "unique:amfi_code"): 2, ("dim_date", "unique:date_id"): 1,
        ("dim_date", "unique:date"): 1, ("dim_date", "not_null:date"): 1, ("fact_nav", "not_null:amfi_code"): 1,
        ("fact_nav", "not_null:date_id"): 1,
        **{(t, f"unique:{key}"): 1 for t, key in warehouse.TABLE_IDS.items() if t.startswith("fact")},
        **{(t, "foreign_key:amfi_code"): 2 for t in tables if t.startswith("fact")},
        **{(t, "foreign_key:date_id"): 1 for t in tables if t.startswith("fact")}}


def test_second_load_missing_input_and_spaces(spark, raw_dir, tmp_path):
    from fundlake.plans.load import clean_load_warehouse
    exports, root = fresh_work_dir(spark, "exports"), fresh_work_dir(spark, "warehouse")
    for _ in range(2):
        assert clean_load_warehouse(spark, raw_dir, exports, root).count() == 3
    assert warehouse.read_table(spark, root, "fact_nav").count() == 5
    exported = spark.read.option("header", True).csv(f"{exports}/investor_transactions_cleaned")
    assert {r.state for r in exported.collect()} == {"Goa", " Delhi ", None}
    assert clean_load_warehouse(spark, str(tmp_path), exports, root).count() == 0
    assert warehouse.read_table(spark, root, "fact_nav").count() == 5
    (tmp_path / "nav_history.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        clean_load_warehouse(spark, str(tmp_path), exports, root)


def test_every_priced_fund_has_a_cluster(spark, sf001):
    found = jobs.fund_return_clusters(spark, sf001).collect()
    assert found and len({r[0] for r in found}) == len(found)
