"""Checks of reported figures against the data they should follow from."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.transactions import CLEAN_COLUMNS

#: Months back and years of annualising per reported return.
HORIZONS = {"return_1m": (1, 1), "return_3m": (3, 1), "return_6m": (6, 1), "return_1y": (12, 1),
            "return_3y": (36, 3), "return_5y": (60, 5)}
#: Largest difference that is no issue, as a share.
TOLERANCE = 0.01


def transaction_audit(clean_tx: DataFrame, clean_nav: DataFrame) -> DataFrame:
    """(file_id, line_no, issue) for each way in which a transaction contradicts other figures.

    repeated: an earlier line of the file says the same. amount_mismatch: units
    times price is not the amount. no_nav: the fund has no NAV on that day.
    price_off_nav: the price is not that day's NAV.
    """
    said = [c for c in CLEAN_COLUMNS if c != "line_no"]
    # Equal lines are combined before they are shuffled, so a line sent very often never gathers in one task.
    firsts = (clean_tx.groupBy(*(F.col(c).alias(f"_{c}") for c in said))
              .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last")).where("_first < _last"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in said))
    lines = clean_tx.join(firsts, same, "left").select(
        *CLEAN_COLUMNS, F.coalesce(F.col("line_no") > F.col("_first"), F.lit(False)).alias("_earlier"))
    navs = clean_nav.select(F.col("amfi_code").alias("_code"), F.col("date").alias("_date"), F.col("nav").alias("_nav"))
    rows = lines.join(
        navs, (F.col("amfi_code") == F.col("_code")) & (F.col("transaction_date") == F.col("_date")), "left")
    off = F.abs(F.col("units") * F.col("price") - F.col("amount")) > TOLERANCE * F.col("amount")
    issues = F.array(
        F.when(F.col("_earlier"), "repeated"), F.when(off, "amount_mismatch"),
        F.when(F.col("amfi_code").isNotNull() & F.col("_nav").isNull(), "no_nav"),
        F.when(F.abs(F.col("price") - F.col("_nav")) > TOLERANCE * F.col("_nav"), "price_off_nav"))
    return rows.select("file_id", "line_no", F.explode(F.array_compact(issues)).alias("issue"))


def reported_returns_check(clean_perf: DataFrame, clean_nav: DataFrame) -> DataFrame:
    """Each reported return of a fund's last restated snapshots beside the return its NAV gives, in percent."""
    last = (clean_perf.where(F.col("amfi_code").isNotNull() & F.col("date").isNotNull()).groupBy("amfi_code", "date")
            .agg(F.max_by(F.struct(*HORIZONS), F.struct("file_id", "line_no")).alias("r")))
    told = last.select("amfi_code", "date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("horizon"), F.col("r")[name].alias("reported"), F.lit(months).alias("months"),
                 F.lit(years).alias("years")) for name, (months, years) in HORIZONS.items()]))).where("reported is not null")
    navs = clean_nav.select("amfi_code", "date", "nav")
    bases = navs.select("amfi_code", F.col("date").alias("base_date"), F.col("nav").alias("base"))
    found = (told.withColumn("base_date", F.add_months("date", -F.col("months")))
             .join(navs, ["amfi_code", "date"], "left").join(bases, ["amfi_code", "base_date"], "left"))
    computed = 100 * (F.pow(F.col("nav") / F.col("base"), 1 / F.col("years")) - 1)
    difference = F.col("reported") - F.col("computed")
    return (found.withColumn("computed", computed)
            .select("amfi_code", "date", "horizon", "reported", "computed",
                    F.when(F.abs(difference) < 1e-9, 0.0).otherwise(difference).alias("difference")))


def sip_retention(clean_tx: DataFrame) -> DataFrame:
    """Per month of first SIP and month since, how many of its investors still pay into a SIP."""
    months = (clean_tx.where((F.col("transaction_type") == "SIP") & F.col("investor_id").isNotNull())
              .select("investor_id", F.trunc("transaction_date", "month").alias("month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("investor_id")))
    active = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_investors"))
    # One row per pair of months, so a single window over all of them is small.
    latest = F.max("month").over(Window.partitionBy())
    grid = (active.withColumn("latest", latest).where(F.col("cohort_month") == F.col("month")).select(
        "cohort_month", F.col("active_investors").alias("cohort_size"),
        F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month")))
    counted = F.coalesce("active_investors", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", counted.alias("active_investors"),
        (counted / F.col("cohort_size")).alias("retention"))
