"""Reference SQL (DuckDB dialect) per job, keyed by job name.

Each statement reads the raw tables as views named after them and states the
job's result independently of the Spark plan; the tests compare both.
"""

from __future__ import annotations

from fundlake.operators.nav_sql import (CLEAN_NAV_HISTORY_SQL, DEDUPE_KEEP_LAST_SQL,
                                        DROP_INVALID_ROWS_SQL, FUND_DAILY_RETURNS_SQL,
                                        NAV_DUPLICATE_CONFLICTS_SQL, NAV_GAP_SUMMARY_SQL, NAV_OUTLIER_DAYS_SQL,
                                        NAV_REJECTS_SQL, ROLLING_NAV_VOLATILITY_SQL)
from fundlake.plans.warehouse_sql import (CLEAN_PERFORMANCE_SQL, CLEAN_TRANSACTIONS_SQL, REPORT_SQL,
                                          TRANSACTION_REJECTS_SQL)

REFERENCE_SQL: dict[str, str] = {
    "clean_nav_history": CLEAN_NAV_HISTORY_SQL,
    # The incremental merge ends equal to one full clean of the same lines.
    "incremental_nav_merge": CLEAN_NAV_HISTORY_SQL,
    "drop_invalid_rows": DROP_INVALID_ROWS_SQL,
    "dedupe_keep_last": DEDUPE_KEEP_LAST_SQL,
    "nav_rejects": NAV_REJECTS_SQL,
    "nav_duplicate_conflicts": NAV_DUPLICATE_CONFLICTS_SQL,
    "nav_gap_summary": NAV_GAP_SUMMARY_SQL,
    "nav_outlier_days": NAV_OUTLIER_DAYS_SQL,
    "fund_daily_returns": FUND_DAILY_RETURNS_SQL,
    "rolling_nav_volatility": ROLLING_NAV_VOLATILITY_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "transaction_rejects": TRANSACTION_REJECTS_SQL,
    "clean_performance": CLEAN_PERFORMANCE_SQL,
    **REPORT_SQL,
}
