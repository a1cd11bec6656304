"""Explicit schemas: raw landing tables (data columns as text) and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns that say where a raw line landed rather than what it says.
LANDING_COLUMNS = ("file_id", "line_no", "file_time")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "fund_master": _struct(
        ("file_id", L), ("line_no", L), ("amfi_code", S), ("fund_name", S), ("fund_house", S),
        ("category", S), ("subcategory", S), ("risk_grade", S)),
    "nav_history": _struct(
        ("file_id", L), ("line_no", L), ("file_time", T.TimestampNTZType()), ("amfi_code", S),
        ("scheme_name", S), ("isin_growth", S), ("isin_reinvest", S), ("nav", S),
        ("repurchase_price", S), ("sale_price", S), ("nav_date", S), ("source", S)),
    "investor_transactions": _struct(
        ("file_id", L), ("line_no", L), ("file_time", T.TimestampNTZType()), ("transaction_date", S),
        ("amount", S), ("transaction_type", S), ("kyc_status", S), ("state", S), ("amfi_code", S),
        ("investor_id", S), ("units", S), ("price", S)),
    "scheme_performance": _struct(
        ("file_id", L), ("line_no", L), ("amfi_code", S), ("as_of_date", S), ("return_1m", S),
        ("return_3m", S), ("return_6m", S), ("return_1y", S), ("return_3y", S), ("return_5y", S),
        ("expense_ratio", S), ("aum", S)),
    "nav_payloads": _struct(
        ("fetch_id", L), ("scheme_code", S), ("fetched_at", T.TimestampNTZType()), ("body", S)),
    "landed_files": _struct(
        ("file_id", L), ("path", S), ("landed_at", T.TimestampNTZType()), ("content", S)),
}

FUND_TABLES = ("fund_master", "nav_history", "investor_transactions", "scheme_performance")

NAV_EXTRAS = ("scheme_name", "isin_growth", "isin_reinvest", "repurchase_price", "sale_price", "source")
RETURN_COLUMNS = ("return_1m", "return_3m", "return_6m", "return_1y", "return_3y", "return_5y")
MASTER_ATTRIBUTES = ("fund_name", "fund_house", "category", "subcategory", "risk_grade")

CLEAN_NAV = _struct(("amfi_code", S), ("date", T.DateType()), ("nav", D),
                    *[(c, S) for c in NAV_EXTRAS])

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_fund": _struct(
        ("fund_id", L), ("amfi_code", S), ("fund_name", S), ("fund_house", S), ("category", S),
        ("subcategory", S), ("risk_grade", S), ("expense_ratio", D), ("aum", D)),
    "dim_date": _struct(
        ("date_id", I), ("date", S), ("year", I), ("quarter", S), ("month", I), ("month_name", S),
        ("day", I), ("weekday", I), ("weekday_name", S), ("week_of_year", I)),
    "fact_nav": _struct(("nav_id", L), ("amfi_code", S), ("date_id", I), ("nav", D), ("source", S)),
    "fact_transactions": _struct(
        ("transaction_id", L), ("amfi_code", S), ("date_id", I), ("transaction_type", S),
        ("amount", D), ("units", D), ("price", D), ("state", S), ("kyc_status", S),
        ("investor_id", S)),
    "fact_performance": _struct(
        ("performance_id", L), ("amfi_code", S), ("date_id", I),
        *[(c, D) for c in RETURN_COLUMNS], ("expense_ratio", D), ("aum", D), ("anomaly_flag", I)),
    "fact_aum": _struct(("aum_id", L), ("amfi_code", S), ("date_id", I), ("aum_value", D)),
}

# Primary-key column of each warehouse table.
TABLE_IDS = {"dim_fund": "fund_id", "dim_date": "date_id", "fact_nav": "nav_id",
             "fact_transactions": "transaction_id", "fact_performance": "performance_id",
             "fact_aum": "aum_id"}
FACT_TABLES = ("fact_nav", "fact_transactions", "fact_performance", "fact_aum")
