"""Scheme performance cleaning: returns, AUM, normalised expense ratio, flag and note."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import (NOTE_BAD_RETURNS, NOTE_OK, clean_code, expense_ratio,
                                      parse_date, parse_number)
from fundlake.schemas import RETURN_COLUMNS


def normalize_expense_ratios(raw: DataFrame) -> DataFrame:
    """Raw expense ratio text and its normalised value per distinct line."""
    return (raw.select("file_id", "line_no", "expense_ratio").distinct()
            .withColumn("ratio", expense_ratio("expense_ratio")))


def flag_expense_ratios(raw: DataFrame) -> DataFrame:
    """True where the ratio is missing, unparseable or out of the kept range."""
    return (raw.select("file_id", "line_no", "expense_ratio").distinct()
            .select("file_id", "line_no",
                    expense_ratio("expense_ratio").isNull().alias("expense_ratio_flag")))


def _return_note():
    any_bad = F.exists(F.array(*[parse_number(c) for c in RETURN_COLUMNS]), lambda v: v.isNull())
    return F.when(any_bad, F.lit(NOTE_BAD_RETURNS)).otherwise(F.lit(NOTE_OK))


def flag_bad_returns(raw: DataFrame) -> DataFrame:
    """Note lines where any of the six return horizons is missing or non-numeric."""
    return (raw.select("file_id", "line_no", *RETURN_COLUMNS).distinct()
            .select("file_id", "line_no", _return_note().alias("performance_note")))


def clean_performance(raw: DataFrame, note: Column | None = None) -> DataFrame:
    """One row per distinct line, none dropped: parsed code, date, returns and AUM,
    normalised expense ratio, its flag and the returns note (``note``, if the
    input has its own)."""
    ratio = expense_ratio("expense_ratio")
    return raw.distinct().select(
        "file_id", "line_no", clean_code("amfi_code").alias("amfi_code"),
        parse_date("as_of_date").alias("date"), ratio.alias("expense_ratio"),
        ratio.isNull().alias("expense_ratio_flag"), (_return_note() if note is None else note).alias("performance_note"),
        *[parse_number(c).alias(c) for c in RETURN_COLUMNS], parse_number("aum").alias("aum"))
