"""Drivers of asset changes and redemption forecasts, on made-up funds and on the small tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from fundlake.operators.aum import aum_change_drivers
from fundlake.operators.forecast import redemption_forecast
from fundlake.operators.transactions import clean_transactions
from fundlake.plans import jobs
from fundlake.sources.raw import read_raw

DAY = dt.date


def test_changes_split_into_market_and_money(spark):
    aum = spark.createDataFrame([("7", 20240131, 100.0), ("7", 20240229, 130.0), ("7", 20240430, 90.0), ("8", 20240131, 5.0),
                                 ("9", 20240131, 5.0), ("9", 20240229, 6.0)], "amfi_code string, date_id int, aum_value double")
    nav = spark.createDataFrame([("7", DAY(2024, 1, 30), 10.0), ("7", DAY(2024, 2, 29), 11.0), ("7", DAY(2024, 3, 1), 12.0)],
                                "amfi_code string, date date, nav double")
    found = {(r.amfi_code, r.date_id): r for r in aum_change_drivers(aum, nav).collect()}
    assert found.keys() == {("7", 20240229), ("7", 20240430), ("9", 20240229)}
    # No NAV on 31 January, so that of the day before counts.
    one = found["7", 20240229]
    assert one.prev_date_id == 20240131 and one.aum_change == 30 and math.isclose(one.market_change, 10) and math.isclose(one.flow_change, 20)
    # The NAV history ended before April; fund 9 has none.
    assert [(r.aum_change, r.market_change, r.flow_change) for r in (found["7", 20240430], found["9", 20240229])] == [
        (-40, None, None), (1, None, None)]


def test_changes_add_up_to_last_minus_first(spark, sf01):
    clean = jobs.fact_aum(spark, sf01)
    ends = clean.groupBy("amfi_code").agg((F.max_by("aum_value", "date_id") - F.min_by("aum_value", "date_id")).alias("x"))
    total = jobs.aum_change_drivers(spark, sf01).groupBy("amfi_code").agg(F.sum("aum_change").alias("y"))
    rows = ends.join(total, "amfi_code").collect()
    assert rows and all(math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-6) for r in rows)


def test_forecasts_beat_last_month_and_never_look_ahead(spark, sf01):
    clean = clean_transactions(read_raw(spark, sf01, "investor_transactions")).checkpoint()
    rows = redemption_forecast(clean).collect()
    funds, months = {r.amfi_code for r in rows}, sorted({r.month for r in rows})
    assert len(months) == 12 and len(rows) == 12 * len(funds)
    redeemed = clean.where("transaction_type = 'REDEMPTION' AND amfi_code IS NOT NULL")
    actual = {(r[0], r[1]): r[2] for r in redeemed.groupBy("amfi_code", F.trunc("transaction_date", "month")).agg(F.sum("amount")).collect()}
    before = {m: (m - dt.timedelta(days=1)).replace(day=1) for m in months}
    assert all(math.isclose(r.actual, actual.get((r.amfi_code, r.month), 0)) and r.forecast >= 0 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= sum(
        (actual.get((r.amfi_code, before[r.month]), 0) - r.actual) ** 2 for r in rows)
    late = F.col("transaction_date") >= F.lit(months[6])
    changed = redemption_forecast(clean.withColumn("amount", F.when(late, F.col("amount") * 50 + 7).otherwise(F.col("amount"))))
    assert {(r.amfi_code, r.month): r.forecast for r in changed.where(F.col("month") <= F.lit(months[6])).collect()} == {
        (r.amfi_code, r.month): r.forecast for r in rows if r.month <= months[6]}


def test_forecast_without_redemptions(spark, sf001):
    clean = clean_transactions(read_raw(spark, sf001, "investor_transactions"))
    assert redemption_forecast(clean.where("transaction_type = 'SIP'")).count() == 0
