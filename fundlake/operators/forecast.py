"""Redemptions one month ahead, by exponential smoothing whose pace is chosen on past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import checkpoint_root

#: Weights of the newest month that compete; 1 repeats last month's amount.
PACES = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)
MONTHS = 12


def _smoothed(amounts: Column, pace: float) -> Column:
    """The level after each month: the newest amount with weight ``pace``, the level before with the rest.

    Early months weigh alike, as in a plain mean, until that gives less than ``pace``.
    """
    def step(levels: Column, amount: Column) -> Column:
        n = F.size(levels)
        weight = F.greatest(F.lit(pace), 1 / (n + 1))
        before = F.coalesce(F.get(levels, n - 1), F.lit(0.0))
        return F.concat(levels, F.array(before + weight * (amount - before)))

    return F.aggregate(amounts, F.array().cast("array<double>"), step)


def redemption_forecast(clean: DataFrame, months: int = MONTHS, paces: tuple[float, ...] = PACES) -> DataFrame:
    """(amfi_code, month, actual, forecast) of the last ``months`` months, for every fund that has redemptions.

    Each fund's monthly amounts, zero where there are none, are smoothed at several
    paces. A month is forecast at the pace whose forecasts for all earlier months and funds had the
    least squared error. So only earlier transactions count, and an earlier forecast
    never changes. Nothing was known of a fund before its first redemption: the forecast is 0.

    The series hold one number per calendar month, however many transactions there are.
    """
    spark = clean.sparkSession
    checkpoint_root(spark)
    month = F.trunc("transaction_date", "month")
    monthly = (clean.where((F.col("transaction_type") == "REDEMPTION") & F.col("amfi_code").isNotNull())
               .groupBy("amfi_code", month.alias("month")).agg(F.sum("amount").alias("amount")).checkpoint())
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    funds = monthly.groupBy("amfi_code").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("known"))
    span = F.sequence(F.least("first", F.add_months(last, 1 - months)), last, F.expr("INTERVAL 1 MONTH"))
    series = funds.select("amfi_code", "first", span.alias("month"), F.transform(
        F.filter(span, lambda m: m >= F.col("first")), lambda m: F.coalesce(F.col("known")[m], F.lit(0.0))).alias("amounts"))
    levels = series.select("amfi_code", "month", "amounts", (F.size("month") - F.size("amounts")).alias("skip"),
                           F.array(*[_smoothed(F.col("amounts"), p) for p in paces]).alias("levels"))
    rows = levels.select("amfi_code", "amounts", "skip", "levels", F.posexplode("month").alias("i", "month"))
    at = F.col("i") - F.col("skip")
    guesses = rows.select(
        "amfi_code", "month", F.when(at >= 0, F.get("amounts", at)).otherwise(0.0).alias("actual"),
        F.transform("levels", lambda x: F.when(at > 0, F.get(x, at - 1)).otherwise(0.0)).alias("guesses")).checkpoint()

    errors = guesses.groupBy("month").agg(*[
        F.sum((F.col("guesses")[k] - F.col("actual")) ** 2).alias(f"e{k}") for k in range(len(paces))])
    # One row per calendar month.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    choice = errors.select("month", F.array_min(F.array(*[
        F.struct(F.coalesce(F.sum(f"e{k}").over(earlier), F.lit(0.0)), F.lit(k).alias("k"))
        for k in range(len(paces))]))["k"].alias("k"))
    recent = guesses.where(F.col("month") > F.add_months(last, -months))
    return recent.join(choice, "month").select("amfi_code", "month", "actual", F.get("guesses", F.col("k")).alias("forecast"))
