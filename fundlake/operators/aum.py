"""What moved a fund's assets between two snapshots: the market, or investors' money."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.rules import date_key


def aum_change_drivers(aum: DataFrame, kept_nav: DataFrame) -> DataFrame:
    """Each change in assets since the fund's snapshot before, split into market movement and investor money.

    ``aum`` has amfi_code, date_id and aum_value, one row per fund and date; ``kept_nav``
    the last NAV line per fund and day. The NAV of a snapshot is that of its day in
    the gap-free history: the latest one published so far, none outside the fund's own
    range. Without a NAV on either date, only the whole change is known.

    Snapshots and NAVs meet in one shuffle by fund, without filling the calendar.
    """
    snapshots = aum.select("amfi_code", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("date"),
                           F.lit(None).cast("double").alias("nav"), "aum_value")
    prices = kept_nav.select("amfi_code", "date", "nav", F.lit(None).cast("double").alias("aum_value"))
    fund = Window.partitionBy("amfi_code")
    so_far = fund.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = snapshots.unionByName(prices).select(
        "amfi_code", "date", "aum_value", F.last("nav", ignorenulls=True).over(so_far).alias("nav"),
        F.max(F.when(F.col("nav").isNotNull(), F.col("date"))).over(fund).alias("last_priced"))
    in_order = fund.orderBy("date")
    known = priced.where(F.col("aum_value").isNotNull()).select(
        "amfi_code", "date", "aum_value", F.when(F.col("date") <= F.col("last_priced"), F.col("nav")).alias("nav"))
    changes = known.select("*", *[F.lag(c).over(in_order).alias(f"prev_{c}") for c in ("date", "aum_value", "nav")])
    change = F.col("aum_value") - F.col("prev_aum_value")
    market = F.col("prev_aum_value") * (F.col("nav") / F.col("prev_nav") - 1)
    return changes.where(F.col("prev_date").isNotNull()).select(
        "amfi_code", date_key("date").alias("date_id"), date_key("prev_date").alias("prev_date_id"),
        change.alias("aum_change"), market.alias("market_change"), (change - market).alias("flow_change"))
