"""Reconcile the latest fetched NAV payload of each scheme with the cleaned history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import parse_date, parse_number
from fundlake.operators.nav import clean_nav_history
from fundlake.sources.payloads import latest_ok_payloads

TOLERANCE = 0.00005


def payload_history_reconcile(payloads: DataFrame, raw_nav: DataFrame,
                              tolerance: float = TOLERANCE) -> DataFrame:
    """Days where the latest ok payload of a scheme disagrees with the cleaned history.

    Uses the usable entries (real date, NAV > 0) of each scheme's latest ok
    payload; a date repeated within it takes its lowest position.
    ``missing_in_history``: no cleaned row for the fund and day;
    ``value_mismatch``: NAVs differ by more than ``tolerance``.
    """
    latest = latest_ok_payloads(payloads)
    entries = (latest.select(F.col("scheme_code").alias("amfi_code"),
                             F.posexplode("elements").alias("pos", "e"))
               .select("amfi_code", "pos", parse_date(F.col("e")["date"]).alias("date"),
                       parse_number(F.col("e")["nav"]).alias("payload_nav"))
               .where(F.col("date").isNotNull() & (F.col("payload_nav") > 0)))
    firsts = entries.groupBy("amfi_code", "date").agg(F.min_by("payload_nav", "pos").alias("payload_nav"))
    history = clean_nav_history(raw_nav, extras=()).select("amfi_code", "date", F.col("nav").alias("history_nav"))
    joined = firsts.join(history, ["amfi_code", "date"], "left")
    status = (F.when(F.col("history_nav").isNull(), F.lit("missing_in_history"))
              .when(F.abs(F.col("payload_nav") - F.col("history_nav")) > tolerance, F.lit("value_mismatch")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("amfi_code", "date", "payload_nav", "history_nav", "status"))
