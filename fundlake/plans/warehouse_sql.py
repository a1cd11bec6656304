"""Reference SQL (DuckDB dialect) for the transaction and performance cleaners,
the warehouse tables and the reports. Raw tables are views named after them.

Used by the tests as an independent statement of each job's result.
"""

from __future__ import annotations

from fundlake.functions.rules import KYC_STATUSES, TRANSACTION_TYPE_LABELS
from fundlake.operators.nav_sql import CLEAN_NAV_HISTORY_SQL, sql_code, sql_date, sql_number, sql_trim

_TYPE_CASE = "CASE trim(regexp_replace(lower(transaction_type), '[^a-z0-9]+', ' ', 'g')) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in TRANSACTION_TYPE_LABELS.items()) + " ELSE 'UNKNOWN' END"
_KYC = f"lower({sql_trim('kyc_status')})"
_KYC_CASE = (f"CASE WHEN {_KYC} IN ({', '.join(repr(k) for k in KYC_STATUSES)}) "
             f"THEN upper(substr({_KYC}, 1, 1)) || substr({_KYC}, 2) ELSE 'Unknown' END")

CLEAN_TRANSACTIONS_SQL = f"""
SELECT file_id, line_no, {sql_date('transaction_date')} AS transaction_date,
       {sql_number('amount')} AS amount, {_TYPE_CASE} AS transaction_type, {_KYC_CASE} AS kyc_status,
       state, {sql_code('amfi_code')} AS amfi_code, investor_id,
       {sql_number('units')} AS units, {sql_number('price')} AS price
FROM (SELECT DISTINCT * FROM investor_transactions)
WHERE {sql_date('transaction_date')} IS NOT NULL AND {sql_number('amount')} > 0
  AND nullif({sql_trim('transaction_type')}, '') IS NOT NULL
"""

TRANSACTION_REJECTS_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN {sql_date('transaction_date')} IS NULL THEN 'bad_date'
            WHEN nullif({sql_trim('transaction_type')}, '') IS NULL THEN 'missing_type'
            ELSE 'bad_amount' END AS reason
FROM (SELECT DISTINCT * FROM investor_transactions)
WHERE NOT ({sql_date('transaction_date')} IS NOT NULL AND coalesce({sql_number('amount')} > 0, false)
           AND nullif({sql_trim('transaction_type')}, '') IS NOT NULL)
"""


def _ratio(x: str) -> str:
    v = sql_number(f"replace({x}, '%', '')")
    scaled = f"(CASE WHEN {v} > 2.5 AND {v} <= 100 THEN {v} / 100.0 ELSE {v} END)"
    return f"(CASE WHEN {scaled} >= 0.001 AND {scaled} <= 2.5 THEN {scaled} END)"


_RETURNS = ("return_1m", "return_3m", "return_6m", "return_1y", "return_3y", "return_5y")

CLEAN_PERFORMANCE_SQL = f"""
SELECT file_id, line_no, {sql_code('amfi_code')} AS amfi_code, {sql_date('as_of_date')} AS date,
       {_ratio('expense_ratio')} AS expense_ratio, {_ratio('expense_ratio')} IS NULL AS expense_ratio_flag,
       CASE WHEN {' OR '.join(f"{sql_number(r)} IS NULL" for r in _RETURNS)}
            THEN 'non-numeric return values present' ELSE 'ok' END AS performance_note,
       {', '.join(f"{sql_number(r)} AS {r}" for r in _RETURNS)}, {sql_number('aum')} AS aum
FROM (SELECT DISTINCT * FROM scheme_performance)
"""

_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def _key(d: str) -> str:
    return _KEY.format(d=d)


FACTS_CTE = f"""
clean_nav AS ({CLEAN_NAV_HISTORY_SQL}),
clean_tx AS ({CLEAN_TRANSACTIONS_SQL}),
clean_perf AS ({CLEAN_PERFORMANCE_SQL}),
fact_nav AS (SELECT amfi_code, {_key('date')} AS date_id, nav, source FROM clean_nav),
fact_transactions AS (SELECT amfi_code, {_key('transaction_date')} AS date_id, transaction_type, amount,
                             units, price, state, kyc_status, investor_id FROM clean_tx),
fact_performance AS (SELECT amfi_code, {_key('date')} AS date_id, {', '.join(_RETURNS)}, expense_ratio, aum,
                            CASE WHEN expense_ratio_flag OR performance_note <> 'ok' THEN 1 ELSE 0 END
                            AS anomaly_flag FROM clean_perf),
fact_aum AS (SELECT amfi_code, {_key('date')} AS date_id, arg_max(aum, (file_id, line_no)) AS aum_value
             FROM clean_perf WHERE aum IS NOT NULL AND amfi_code IS NOT NULL AND date IS NOT NULL
             GROUP BY ALL),
all_dates AS (SELECT date_id FROM fact_nav UNION ALL SELECT date_id FROM fact_transactions
              UNION ALL SELECT date_id FROM fact_performance UNION ALL SELECT date_id FROM fact_aum),
span AS (SELECT strptime(CAST(min(date_id) AS VARCHAR), '%Y%m%d')::DATE AS lo,
                strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d')::DATE AS hi FROM all_dates),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
dim_date AS (SELECT {_key('d')} AS date_id, strftime(d, '%Y-%m-%d') AS date, CAST(year(d) AS INTEGER) AS year,
                    'Q' || quarter(d) AS quarter, CAST(month(d) AS INTEGER) AS month,
                    strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day,
                    CAST(isodow(d) - 1 AS INTEGER) AS weekday, strftime(d, '%A') AS weekday_name,
                    CAST(weekofyear(d) AS INTEGER) AS week_of_year FROM days),
master AS (SELECT file_id, line_no, {sql_code('amfi_code')} AS amfi_code, fund_name, fund_house, category,
                  subcategory, risk_grade FROM fund_master),
codes AS (SELECT amfi_code FROM master UNION SELECT amfi_code FROM fact_nav
          UNION SELECT amfi_code FROM fact_transactions UNION SELECT amfi_code FROM fact_performance
          UNION SELECT amfi_code FROM fact_aum),
attrs AS (SELECT amfi_code, arg_max({{'fund_name': fund_name, 'fund_house': fund_house, 'category': category,
                 'subcategory': subcategory, 'risk_grade': risk_grade}}, (file_id, line_no)) AS a
          FROM master WHERE amfi_code IS NOT NULL GROUP BY ALL),
ratio AS (SELECT amfi_code, arg_max(expense_ratio, (date, file_id, line_no)) AS expense_ratio FROM clean_perf
          WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND expense_ratio IS NOT NULL GROUP BY ALL),
aum AS (SELECT amfi_code, arg_max(aum, (date, file_id, line_no)) AS aum FROM clean_perf
        WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND aum IS NOT NULL GROUP BY ALL),
dim_fund AS (SELECT row_number() OVER (ORDER BY c.amfi_code) AS fund_id, c.amfi_code, a.a.fund_name,
                    a.a.fund_house, a.a.category, a.a.subcategory, a.a.risk_grade, r.expense_ratio, m.aum
             FROM codes c LEFT JOIN attrs a USING (amfi_code) LEFT JOIN ratio r USING (amfi_code)
             LEFT JOIN aum m USING (amfi_code) WHERE c.amfi_code IS NOT NULL)
"""


def _with_facts(select: str) -> str:
    return f"WITH {FACTS_CTE}\n{select}"


REPORT_SQL: dict[str, str] = {
    "top_funds_by_latest_aum": _with_facts(
        "SELECT amfi_code, max(date_id) AS date_id, arg_max(aum_value, date_id) AS latest_aum FROM fact_aum "
        "GROUP BY amfi_code ORDER BY latest_aum DESC, amfi_code LIMIT 5"),
    "transactions_by_kyc_status": _with_facts(
        "SELECT kyc_status, transaction_type, count(*) AS transaction_count, sum(amount) AS total_amount "
        "FROM fact_transactions GROUP BY ALL"),
    "monthly_net_flows_by_fund": _with_facts(
        """SELECT amfi_code, d.year, d.month,
                  sum(CASE WHEN transaction_type IN ('SIP', 'LUMPSUM') THEN amount ELSE 0 END) AS inflow,
                  sum(CASE WHEN transaction_type = 'REDEMPTION' THEN amount ELSE 0 END) AS outflow,
                  inflow - outflow AS net_flow, count(*) AS n_transactions
           FROM fact_transactions t JOIN dim_date d ON t.date_id = d.date_id GROUP BY ALL"""),
    "category_return_summary": _with_facts(
        "SELECT f.category, f.subcategory, count(DISTINCT p.amfi_code) AS n_funds, "
        "avg(p.return_1y) AS avg_return_1y, avg(p.return_3y) AS avg_return_3y, "
        "avg(p.expense_ratio) AS avg_expense_ratio FROM fact_performance p "
        "JOIN dim_fund f ON p.amfi_code = f.amfi_code GROUP BY ALL"),
    "dim_date": _with_facts("SELECT * FROM dim_date"),
    "dim_fund": _with_facts("SELECT * FROM dim_fund"),
}
