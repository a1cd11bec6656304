"""Reports over the star schema.

Each report takes the warehouse tables (a dict of DataFrames, stored or built
in-session) and returns a DataFrame. Year and month come from the date key, and
only reports that show fund attributes join ``dim_fund``, which adaptive execution
broadcasts if it is small. Aggregates run with map-side partial aggregation, so
hot funds and states are combined before the shuffle. Sorts carry the grouping
keys as a final tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import PURCHASE_LABELS

Tables = dict[str, DataFrame]


def _with_calendar(fact: DataFrame) -> DataFrame:
    """Rows with a date, and its year and month, which a date key (yyyymmdd) holds itself."""
    key = F.col("date_id")
    return (fact.where(key.isNotNull()).withColumn("year", F.floor(key / 10000).cast("int"))
            .withColumn("month", F.floor(key / 100 % 100).cast("int")))


def _with_fund(fact: DataFrame, t: Tables, *attributes: str) -> DataFrame:
    """Rows with a code, and the fund's attributes; every code of a fact is a fund."""
    return fact.where(F.col("amfi_code").isNotNull()).join(
        t["dim_fund"].select("amfi_code", *attributes), "amfi_code", "left")


def _nav_by_fund_month(t: Tables) -> DataFrame:
    return _with_calendar(t["fact_nav"].select("amfi_code", "date_id", "nav")).where(F.col("amfi_code").isNotNull())


def top_funds_by_peak_aum(t: Tables, n: int = 5) -> DataFrame:
    """The n funds with the highest AUM ever recorded (column named latest_aum)."""
    peak = t["fact_aum"].groupBy("amfi_code").agg(F.max("aum_value").alias("latest_aum"))
    return peak.orderBy(F.desc("latest_aum"), F.asc_nulls_last("amfi_code")).limit(n)


def top_funds_by_latest_aum(t: Tables, n: int = 5) -> DataFrame:
    """The n funds with the highest AUM on their own most recent date."""
    latest = t["fact_aum"].groupBy("amfi_code").agg(
        F.max_by(F.struct("date_id", "aum_value"), "date_id").alias("l"))
    return (latest.select("amfi_code", F.col("l.date_id").alias("date_id"),
                          F.col("l.aum_value").alias("latest_aum"))
            .orderBy(F.desc("latest_aum"), F.asc_nulls_last("amfi_code")).limit(n))


def monthly_avg_nav(t: Tables) -> DataFrame:
    """Mean NAV per fund and calendar month; filled days count like observed ones."""
    return (_nav_by_fund_month(t).groupBy("amfi_code", "year", "month")
            .agg(F.avg("nav").alias("avg_nav")).orderBy("amfi_code", "year", "month"))


def monthly_nav_volatility(t: Tables, n: int = 20) -> DataFrame:
    """The n fund-months with the highest sample standard deviation of NAV levels.

    Values equal after rounding to 9 decimals tie; ties go to the smaller keys.
    """
    vol = (_nav_by_fund_month(t).groupBy("amfi_code", "year", "month")
           .agg(F.stddev_samp("nav").alias("nav_volatility")))
    return (vol.orderBy(F.desc_nulls_last(F.round("nav_volatility", 9)), "amfi_code", "year", "month")
            .limit(n))


def yearly_sip_total(t: Tables) -> DataFrame:
    """SIP amount per year with any transaction; a year without SIPs gives 0."""
    tx = _with_calendar(t["fact_transactions"].select("date_id", "transaction_type", "amount"))
    sip = F.when(F.col("transaction_type") == "SIP", F.col("amount")).otherwise(F.lit(0.0))
    return tx.groupBy("year").agg(F.sum(sip).alias("total_sip")).orderBy("year")


def sip_yoy_growth(t: Tables) -> DataFrame:
    """Yearly SIP totals with the previous year's total and the growth over it."""
    yearly = yearly_sip_total(t)
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("total_sip").alias("prev_total_sip"))
    growth = F.when(F.col("prev_total_sip") != 0,
                    (F.col("total_sip") - F.col("prev_total_sip")) / F.col("prev_total_sip"))
    return (yearly.join(prev, "year", "left")
            .select("year", "total_sip", "prev_total_sip", growth.alias("yoy_growth"))
            .orderBy("year"))


def transactions_by_state(t: Tables) -> DataFrame:
    """Count and amount per state as landed (null is a group), largest amount first."""
    return (t["fact_transactions"].groupBy("state")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"))
            .orderBy(F.desc("total_amount"), F.asc_nulls_last("state")))


def transactions_by_kyc_status(t: Tables) -> DataFrame:
    """Count and amount per (KYC label, transaction label) pair."""
    return (t["fact_transactions"].groupBy("kyc_status", "transaction_type")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"))
            .orderBy("kyc_status", "transaction_type"))


def monthly_redemptions(t: Tables) -> DataFrame:
    """Redemption amount per calendar month; months without redemptions are absent."""
    red = t["fact_transactions"].where(F.col("transaction_type") == "REDEMPTION")
    return (_with_calendar(red.select("date_id", "amount")).groupBy("year", "month")
            .agg(F.sum("amount").alias("redemption_total")).orderBy("year", "month"))


def _monthly_flows(transactions: DataFrame, by: str) -> DataFrame:
    """Inflow (SIP, LUMPSUM), outflow (REDEMPTION), net flow and count per ``by`` and month."""
    kind, amount = F.col("transaction_type"), F.col("amount")
    flows = _with_calendar(transactions).groupBy(by, "year", "month").agg(
        F.sum(F.when(kind.isin(*PURCHASE_LABELS), amount).otherwise(0.0)).alias("inflow"),
        F.sum(F.when(kind == "REDEMPTION", amount).otherwise(0.0)).alias("outflow"),
        F.count(F.lit(1)).alias("n_transactions"))
    return flows.select(by, "year", "month", "inflow", "outflow",
                        (F.col("inflow") - F.col("outflow")).alias("net_flow"), "n_transactions")


def monthly_net_flows_by_fund(t: Tables) -> DataFrame:
    """Investor flows per fund and month; transactions without a code are one group."""
    return _monthly_flows(t["fact_transactions"], "amfi_code")


def investor_flow_by_fund_house(t: Tables) -> DataFrame:
    """Investor flows per fund house (as it is now) and month; funds without a house are one group."""
    return _monthly_flows(_with_fund(t["fact_transactions"], t, "fund_house"), "fund_house").orderBy(
        "fund_house", "year", "month")


def funds_in_expense_range(t: Tables, lo: float = 0.001, hi: float = 2.5) -> DataFrame:
    """Per fund, the lowest ratio within [lo, hi] and how many rows fall in that range."""
    rows = t["fact_performance"].where(F.col("expense_ratio").between(lo, hi))
    return (rows.groupBy("amfi_code")
            .agg(F.min("expense_ratio").alias("expense_ratio"),
                 F.count(F.lit(1)).alias("performance_rows"))
            .orderBy("expense_ratio", F.asc_nulls_last("amfi_code")))


def top_funds_by_1y_return(t: Tables, n: int = 10) -> DataFrame:
    """The n funds (null code is a group) with the highest mean one-year return."""
    avg = t["fact_performance"].groupBy("amfi_code").agg(F.avg("return_1y").alias("avg_1y_return"))
    return avg.orderBy(F.desc_nulls_last("avg_1y_return"), F.asc_nulls_last("amfi_code")).limit(n)


def expense_by_fund_house(t: Tables) -> DataFrame:
    """Mean ratio per fund house over joined performance rows, lowest first, nulls first."""
    perf = t["fact_performance"].select("amfi_code", "expense_ratio")
    joined = _with_fund(perf, t, "fund_house")
    return (joined.groupBy("fund_house").agg(F.avg("expense_ratio").alias("avg_expense_ratio"))
            .orderBy(F.asc_nulls_first("avg_expense_ratio"), F.asc_nulls_last("fund_house")))


def anomalies_by_fund(t: Tables) -> DataFrame:
    """Flagged performance rows per fund, most first."""
    return (t["fact_performance"].where(F.col("anomaly_flag") == 1).groupBy("amfi_code")
            .agg(F.count(F.lit(1)).alias("anomaly_count"))
            .orderBy(F.desc("anomaly_count"), F.asc_nulls_last("amfi_code")))


def category_return_summary(t: Tables) -> DataFrame:
    """Funds, mean 1y and 3y returns and mean ratio per (category, subcategory).

    Two-level aggregation: sums and counts per fund first (so the distinct fund
    count needs no separate distinct aggregate), then per category pair.
    """
    perf = _with_fund(t["fact_performance"], t, "category", "subcategory")
    per_fund = perf.groupBy("category", "subcategory", "amfi_code").agg(
        F.sum("return_1y").alias("s1"), F.count("return_1y").alias("n1"),
        F.sum("return_3y").alias("s3"), F.count("return_3y").alias("n3"),
        F.sum("expense_ratio").alias("se"), F.count("expense_ratio").alias("ne"))

    def mean(s: str, n: str):
        return F.when(F.sum(n) > 0, F.sum(s) / F.sum(n))

    return per_fund.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("n_funds"), mean("s1", "n1").alias("avg_return_1y"),
        mean("s3", "n3").alias("avg_return_3y"), mean("se", "ne").alias("avg_expense_ratio"))
