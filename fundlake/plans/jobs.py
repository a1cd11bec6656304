"""Runnable jobs: each reads the raw landing tables under ``raw_dir`` and returns
a DataFrame. These are the entry points a scheduler or notebook calls; the
operators they compose live in ``fundlake.operators`` and ``fundlake.sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import (audits, aum, backtest, clusters, file_summaries, flows, forecast, house_names, nav, outliers,
                                performance, profiling, timeseries, transactions)
from fundlake.operators.ids import with_row_ids
from fundlake.operators.rows import tasks_for
from fundlake.plans import history, landed_audit, landed_data, landed_load, quality, refresh, reports, warehouse
from fundlake.session import fresh_work_dir
from fundlake.sources import landed, payloads
from fundlake.sources.raw import read_fund_tables, read_raw


def _nav(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "nav_history")


def _tx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "investor_transactions")


def _perf(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "scheme_performance")


def _master(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "fund_master")


def _landed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "landed_files")


def _payloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "nav_payloads")


# ---------------------------------------------------------------- landed files

def csv_scan(spark, raw_dir):
    return landed.csv_scan(_landed(spark, raw_dir))


def csv_catalog(spark, raw_dir):
    return landed.csv_catalog(_landed(spark, raw_dir))


def conform_columns(spark, raw_dir):
    return landed.conform_columns(_landed(spark, raw_dir))


def profile_shape(spark, raw_dir):
    return landed.profile_shape(_landed(spark, raw_dir))


def ingest_quality_summary(spark, raw_dir):
    """Summary lines; also writes them as one text file in a fresh work folder."""
    lines = quality.ingest_quality_summary(_landed(spark, raw_dir))
    quality.write_summary(lines, fresh_work_dir(spark, "quality-summary"))
    return lines


def conform_dataset_columns(spark, raw_dir):
    return landed_data.conform_dataset_columns(landed_data.match_files(_landed(spark, raw_dir)))


def profile_column_types(spark, raw_dir):
    return landed_data.profile_column_types(_landed(spark, raw_dir))


def _clean_landed(spark, raw_dir, dataset, clean, rejects=None):
    """Clean a dataset's landed files; rejects and unusable files go to tables in a fresh work folder.

    The files are parsed once, into a table of that folder.
    """
    work = fresh_work_dir(spark, f"landed-{dataset}")
    matched = landed_data.match_files(_landed(spark, raw_dir))
    matched.where(F.col("dataset") == dataset).write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    landed_data.unusable_files(files, dataset).write.parquet(f"{work}/unusable_files")
    if rejects:
        rejects(files).write.parquet(f"{work}/rejects")
    return clean(files)


def clean_landed_nav(spark, raw_dir):
    return _clean_landed(spark, raw_dir, "nav_history", landed_data.clean_landed_nav, landed_data.landed_nav_rejects)


def clean_landed_transactions(spark, raw_dir):
    return _clean_landed(spark, raw_dir, "investor_transactions", landed_data.clean_landed_transactions,
                         landed_data.landed_transaction_rejects)


def clean_landed_performance(spark, raw_dir):
    return _clean_landed(spark, raw_dir, "scheme_performance", landed_data.clean_landed_performance)


def load_landed_folder(spark, raw_dir):
    """Builds the warehouse from all landed files in a fresh work folder; returns one row per file."""
    return landed_load.load_landed_folder(spark, _landed(spark, raw_dir), fresh_work_dir(spark, "landed-load"))


def incremental_constraint_audit(spark, raw_dir):
    """Key-rule violations after every landed file, from counts stored in a fresh work folder."""
    return landed_audit.incremental_constraint_audit(spark, _landed(spark, raw_dir), fresh_work_dir(spark, "landed-audit"))


# ---------------------------------------------------------------- payloads

def payload_quarantine(spark, raw_dir):
    """Stores the unusable payloads as a table in a fresh work folder and returns it."""
    path = fresh_work_dir(spark, "payload-quarantine")
    payloads.payload_quarantine(_payloads(spark, raw_dir)).write.parquet(path)
    return spark.read.parquet(path)


def nav_payload_validate(spark, raw_dir):
    return payloads.nav_payload_validate(_payloads(spark, raw_dir))


def nav_payload_flatten(spark, raw_dir):
    return payloads.nav_payload_flatten(_payloads(spark, raw_dir))


def latest_nav(spark, raw_dir):
    return payloads.latest_nav(_payloads(spark, raw_dir))


def fetch_land_nav_payloads(spark, raw_dir):
    """Per-fetch report; lands each scheme's latest ok payload in a fresh work folder."""
    p = _payloads(spark, raw_dir)
    payloads.land_payloads(p, fresh_work_dir(spark, "nav-landing"))
    return payloads.fetch_report(p)


def payload_history_reconcile(spark, raw_dir):
    from fundlake.plans.reconcile import payload_history_reconcile as run
    return run(_payloads(spark, raw_dir), _nav(spark, raw_dir))


# ---------------------------------------------------------------- profiling

def profile_preview(spark, raw_dir):
    return profiling.profile_preview(read_fund_tables(spark, raw_dir))


def profile_nulls(spark, raw_dir):
    return profiling.profile_nulls(read_fund_tables(spark, raw_dir))


def profile_duplicate_rows(spark, raw_dir):
    return profiling.profile_duplicate_rows(read_fund_tables(spark, raw_dir))


def profile_distinct_values(spark, raw_dir):
    return profiling.profile_distinct_values(_master(spark, raw_dir))


def house_name_variants(spark, raw_dir):
    return house_names.house_name_variants(_master(spark, raw_dir))


def code_length_histogram(spark, raw_dir):
    return profiling.code_length_histogram(_master(spark, raw_dir))


def code_prefix_histogram(spark, raw_dir):
    return profiling.code_prefix_histogram(_master(spark, raw_dir))


def code_distinct_count(spark, raw_dir):
    return profiling.code_distinct_count(_master(spark, raw_dir))


def codes_missing_nav(spark, raw_dir):
    return profiling.codes_missing_nav(_master(spark, raw_dir), _nav(spark, raw_dir))


def approx_code_distinct_count(spark, raw_dir):
    return profiling.approx_code_distinct_count(_nav(spark, raw_dir))


# ---------------------------------------------------------------- NAV cleaning

def normalize_codes(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return nav.normalize_codes(raw, tasks_for(raw))


def parse_dates(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return nav.parse_dates(raw, tasks_for(raw))


def coerce_numeric(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return nav.coerce_numeric(raw, tasks_for(raw))


def drop_invalid_rows(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return nav.drop_invalid_rows(raw, tasks_for(raw))


def nav_rejects(spark, raw_dir):
    """Quarantine of the NAV cleaner: each distinct failing line with its first reason."""
    raw = _nav(spark, raw_dir)
    return nav.nav_rejects(raw, tasks_for(raw))


def dedupe_keep_last(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    tasks = tasks_for(raw)
    return nav.dedupe_keep_last(nav.drop_invalid_rows(raw, tasks), tasks)


def densify_calendar(spark, raw_dir):
    return nav.densify_calendar(dedupe_keep_last(spark, raw_dir))


def forward_fill(spark, raw_dir):
    return nav.forward_fill(densify_calendar(spark, raw_dir))


def clean_nav_history(spark, raw_dir):
    """Cleaned NAV history in export order (fund, then date)."""
    raw = _nav(spark, raw_dir)
    return nav.clean_nav_history(raw, tasks=tasks_for(raw)).orderBy("amfi_code", "date")


def nav_duplicate_conflicts(spark, raw_dir):
    return nav.nav_duplicate_conflicts(_nav(spark, raw_dir))


def nav_gap_summary(spark, raw_dir):
    return nav.nav_gap_summary(_nav(spark, raw_dir))


def fund_daily_returns(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return timeseries.fund_daily_returns(raw, tasks_for(raw))


def rolling_nav_volatility(spark, raw_dir):
    return timeseries.rolling_volatility(fund_daily_returns(spark, raw_dir))


def max_drawdown_by_fund(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return timeseries.max_drawdown_by_fund(raw, tasks_for(raw))


def nav_outlier_days(spark, raw_dir):
    return outliers.nav_outlier_days(nav.clean_kept_lines(_nav(spark, raw_dir), extras=()))


def sip_backtest(spark, raw_dir):
    return backtest.sip_backtest(nav.clean_kept_lines(_nav(spark, raw_dir), extras=()))


# ---------------------------------------------------------------- transactions

def normalize_transaction_types(spark, raw_dir):
    return transactions.normalize_transaction_types(_tx(spark, raw_dir))


def normalize_kyc_statuses(spark, raw_dir):
    return transactions.normalize_kyc_statuses(_tx(spark, raw_dir))


def clean_transactions(spark, raw_dir):
    """Cleaned transactions in export order (fund, then date, nulls last)."""
    return transactions.export_order(transactions.clean_transactions(_tx(spark, raw_dir)))


def transaction_rejects(spark, raw_dir):
    return transactions.transaction_rejects(_tx(spark, raw_dir))


def surrogate_keys(spark, raw_dir):
    clean = transactions.clean_transactions(_tx(spark, raw_dir)).select("file_id", "line_no")
    return with_row_ids(clean, "row_id", order_by=["file_id", "line_no"])


def _holdings_inputs(spark, raw_dir):
    clean = transactions.clean_transactions(_tx(spark, raw_dir))
    nav_raw = _nav(spark, raw_dir)
    return clean, nav.latest_kept_nav(nav_raw)


def investor_holdings(spark, raw_dir):
    clean, latest = _holdings_inputs(spark, raw_dir)
    return flows.investor_holdings(clean, latest)


def investor_xirr(spark, raw_dir):
    return flows.investor_xirr(*_holdings_inputs(spark, raw_dir))


def approx_distinct_investors_by_state(spark, raw_dir):
    clean = transactions.clean_transactions(_tx(spark, raw_dir))
    return clean.groupBy("state").agg(
        F.approx_count_distinct("investor_id", 0.01).alias("approx_investors"))


def transaction_audit(spark, raw_dir):
    return audits.transaction_audit(transactions.clean_transactions(_tx(spark, raw_dir)),
                                    nav.clean_nav_history(_nav(spark, raw_dir), extras=()))


def sip_retention(spark, raw_dir):
    return audits.sip_retention(transactions.clean_transactions(_tx(spark, raw_dir)))


def sketch_profile_by_file(spark, raw_dir):
    """Stores one summary per transaction file in a fresh work folder and profiles the history from those."""
    path = fresh_work_dir(spark, "file-summaries")
    file_summaries.summarise_files(_tx(spark, raw_dir)).write.parquet(path)
    return file_summaries.profile_summaries(spark.read.parquet(path))


def redemption_forecast(spark, raw_dir):
    return forecast.redemption_forecast(transactions.clean_transactions(_tx(spark, raw_dir)))


# ---------------------------------------------------------------- performance

def normalize_expense_ratios(spark, raw_dir):
    return performance.normalize_expense_ratios(_perf(spark, raw_dir))


def flag_expense_ratios(spark, raw_dir):
    return performance.flag_expense_ratios(_perf(spark, raw_dir))


def flag_bad_returns(spark, raw_dir):
    return performance.flag_bad_returns(_perf(spark, raw_dir))


def clean_performance(spark, raw_dir):
    return performance.clean_performance(_perf(spark, raw_dir))


def reported_returns_check(spark, raw_dir):
    return audits.reported_returns_check(performance.clean_performance(_perf(spark, raw_dir)),
                                         nav.clean_nav_history(_nav(spark, raw_dir), extras=()))


def aum_change_drivers(spark, raw_dir):
    clean = performance.clean_performance(_perf(spark, raw_dir))
    return aum.aum_change_drivers(warehouse.fact_aum(clean, with_ids=False), nav.clean_kept_lines(_nav(spark, raw_dir), extras=()))


def fund_return_clusters(spark, raw_dir):
    feats = clusters.fund_features(_nav(spark, raw_dir),
                                   performance.clean_performance(_perf(spark, raw_dir)))
    return clusters.fund_return_clusters(feats)


# ---------------------------------------------------------------- warehouse

def _inputs(spark, raw_dir) -> warehouse.StarInputs:
    return warehouse.StarInputs.from_raw(read_fund_tables(spark, raw_dir))


def dim_date(spark, raw_dir):
    return warehouse.dim_date(_inputs(spark, raw_dir).fact_dates())


def dim_fund(spark, raw_dir):
    i = _inputs(spark, raw_dir)
    return warehouse.dim_fund(i.master, i.clean_perf, i.fact_codes())


def fact_nav(spark, raw_dir):
    raw = _nav(spark, raw_dir)
    return warehouse.fact_nav(nav.clean_nav_history(raw, tasks=tasks_for(raw)))


def fact_transactions(spark, raw_dir):
    return warehouse.fact_transactions(transactions.clean_transactions(_tx(spark, raw_dir)))


def fact_performance(spark, raw_dir):
    return warehouse.fact_performance(performance.clean_performance(_perf(spark, raw_dir)))


def fact_aum(spark, raw_dir):
    return warehouse.fact_aum(performance.clean_performance(_perf(spark, raw_dir)))


def build_star_schema(spark, raw_dir):
    """Builds and registers the warehouse in a fresh work folder; returns row counts."""
    return warehouse.build_star_schema(spark, read_fund_tables(spark, raw_dir),
                                       fresh_work_dir(spark, "warehouse"))


def constraint_audit(spark, raw_dir):
    """Stores the warehouse in a fresh work folder and audits it with a deliberately damaged dim_fund."""
    root = fresh_work_dir(spark, "warehouse")
    warehouse.build_star_schema(spark, read_fund_tables(spark, raw_dir), root)
    tables = {name: warehouse.read_table(spark, root, name) for name in warehouse.WAREHOUSE_SCHEMAS}
    tables["dim_fund"] = warehouse.damage_dim_fund(tables["dim_fund"])
    return warehouse.constraint_audit(tables)


def clean_load_warehouse(spark, raw_dir):
    from fundlake.plans.load import clean_load_warehouse as run
    return run(spark, raw_dir, fresh_work_dir(spark, "exports"), fresh_work_dir(spark, "warehouse"))


def warehouse_refresh(spark, raw_dir):
    """Loads all but the newest tenth of each raw table's files into a fresh store, then those; returns what each load did."""
    store = fresh_work_dir(spark, "warehouse-refresh")
    halves = {name: refresh.split_newest_files(df) for name, df in read_fund_tables(spark, raw_dir).items()}
    for load in (0, 1):
        refresh.refresh_warehouse(spark, {name: half[load] for name, half in halves.items()}, store)
    return refresh.refresh_report(spark, store)


def dim_fund_history(spark, raw_dir, commits: int = 3):
    """Merge the master's files into a fresh stored history, in about ``commits`` commits."""
    master = _master(spark, raw_dir)
    files = master.select(F.count_distinct("file_id")).first()[0]
    return history.merge_new_master_files(spark, master, fresh_work_dir(spark, "fund-history"),
                                          max(1, -(-files // commits)))


# ---------------------------------------------------------------- reports

def _report(fn):
    def run(spark, raw_dir):
        return fn(warehouse.report_tables(spark, raw_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


top_funds_by_peak_aum = _report(reports.top_funds_by_peak_aum)
top_funds_by_latest_aum = _report(reports.top_funds_by_latest_aum)
monthly_avg_nav = _report(reports.monthly_avg_nav)
monthly_nav_volatility = _report(reports.monthly_nav_volatility)
yearly_sip_total = _report(reports.yearly_sip_total)
sip_yoy_growth = _report(reports.sip_yoy_growth)
transactions_by_state = _report(reports.transactions_by_state)
transactions_by_kyc_status = _report(reports.transactions_by_kyc_status)
monthly_redemptions = _report(reports.monthly_redemptions)
monthly_net_flows_by_fund = _report(reports.monthly_net_flows_by_fund)
investor_flow_by_fund_house = _report(reports.investor_flow_by_fund_house)
funds_in_expense_range = _report(reports.funds_in_expense_range)
top_funds_by_1y_return = _report(reports.top_funds_by_1y_return)
expense_by_fund_house = _report(reports.expense_by_fund_house)
anomalies_by_fund = _report(reports.anomalies_by_fund)
category_return_summary = _report(reports.category_return_summary)


def approx_nav_quantiles_by_category(spark, raw_dir):
    t = warehouse.report_tables(spark, raw_dir)
    rets = timeseries.fund_daily_returns(_nav(spark, raw_dir))
    joined = rets.join(t["dim_fund"].select("amfi_code", "category"), "amfi_code", "left")
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], 10000)
    return joined.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


# ---------------------------------------------------------------- incremental

def incremental_nav_merge(spark, raw_dir, batches: int = 4):
    """Merge the NAV history into a fresh store in ascending file order, in about
    ``batches`` commits, and return the stored clean table."""
    from fundlake.streaming.nav_merge import incremental_nav_merge as merge
    raw = _nav(spark, raw_dir)
    files = raw.select(F.count_distinct("file_id")).first()[0]
    per_commit = max(1, -(-files // batches))
    return merge(spark, raw, fresh_work_dir(spark, "nav-merge"), batch_files=per_commit)
