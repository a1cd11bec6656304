"""Investor transaction cleaning: labels, parsed numbers and a reject quarantine.

Every rule is a narrow projection; the only shuffle is the line dedupe that
drops copies of files landed twice (double submissions on other lines stay).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import (clean_code, is_blank, kyc_label, parse_date, parse_number,
                                      transaction_type_label)
from fundlake.operators.rows import keep_rows

BAD_DATE = "bad_date"
MISSING_TYPE = "missing_type"
BAD_AMOUNT = "bad_amount"

CLEAN_COLUMNS = ("file_id", "line_no", "transaction_date", "amount", "transaction_type",
                 "kyc_status", "state", "amfi_code", "investor_id", "units", "price")


def normalize_transaction_types(raw: DataFrame) -> DataFrame:
    """Raw transaction type and its label per distinct line; nothing is dropped."""
    return (raw.select("file_id", "line_no", "transaction_type").distinct()
            .withColumn("type_label", transaction_type_label("transaction_type")))


def normalize_kyc_statuses(raw: DataFrame) -> DataFrame:
    """Raw KYC status and its label per distinct line; nothing is dropped."""
    return (raw.select("file_id", "line_no", "kyc_status").distinct()
            .withColumn("kyc_label", kyc_label("kyc_status")))


def transaction_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct lines with every cleaned column, the raw columns ``keep`` and the first reject
    reason (bad_date, missing_type, bad_amount) or null for a kept line."""
    # Parsed first, judged in a second step, so that no rule is written twice.
    parsed = raw.distinct().withColumns({"_date": parse_date("transaction_date"), "_amount": parse_number("amount")})
    date, amount = F.col("_date"), F.col("_amount")
    reason = (F.when(date.isNull(), F.lit(BAD_DATE))
              .when(is_blank("transaction_type"), F.lit(MISSING_TYPE))
              .when(F.coalesce(amount <= 0, F.lit(True)), F.lit(BAD_AMOUNT)))
    return parsed.select(
        "file_id", "line_no", date.alias("transaction_date"), amount.alias("amount"),
        transaction_type_label("transaction_type").alias("transaction_type"),
        kyc_label("kyc_status").alias("kyc_status"), "state",
        clean_code("amfi_code").alias("amfi_code"), "investor_id",
        parse_number("units").alias("units"), parse_number("price").alias("price"), *keep,
        reason.alias("reason"))


def clean_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Kept lines: real date, positive amount, present type; labels and numbers parsed, raw columns ``keep`` as they are."""
    return keep_rows(transaction_lines(raw, keep), F.col("reason").isNull()).select(*CLEAN_COLUMNS, *keep)


def transaction_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine of the distinct lines the cleaner drops, each with one reason."""
    lines = transaction_lines(raw).select("file_id", "line_no", "reason")
    return keep_rows(lines, F.col("reason").isNotNull())


def export_order(clean: DataFrame) -> DataFrame:
    """Cleaned transactions in export order: fund, then date, nulls last."""
    return clean.orderBy(F.asc_nulls_last("amfi_code"), F.asc_nulls_last("transaction_date"),
                         "file_id", "line_no")
