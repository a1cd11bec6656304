"""Value rules on made-up edge values (every input below is invented for the test)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundlake.functions import rules as R


def _apply(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(rule("v")).collect()]


def test_dates_accepted(spark):
    got = _apply(spark, R.parse_date, ["03-02-2024", "3/2/2024", "2024-02-03", "03-Feb-2024",
                                       "03-02-2024 10:30:00", "2024-02-03T10:30:00", " 03.02.2024\t",
                                       "03-feb-2024"])
    assert got == [dt.date(2024, 2, 3)] * 8


def test_usual_forms_and_their_padded_ones_agree(spark):
    for rule, text in ((R.parse_date, "03-02-2024"), (R.parse_number, "12.5"), (R.clean_code, "100347")):
        usual, *padded = _apply(spark, rule, [text, f"{text}\n", f" {text}", f"\u00a0{text}\t"])
        assert usual is not None and padded == [usual] * 3


def test_dates_rejected(spark):
    got = _apply(spark, R.parse_date, ["31-02-2024", "03-02-24", "junk", None, "", "00-01-2024",
                                       "01-01-0000", "2024-13-01", "03-Fbr-2024"])
    assert got == [None] * 9


def test_numbers(spark):
    got = _apply(spark, R.parse_number, [" 2", "1e3", "-5", ".5", "+7.", " 1.25　"])
    assert got == [2.0, 1000.0, -5.0, 0.5, 7.0, 1.25]
    bad = _apply(spark, R.parse_number, ["1,000", "12.5%", "NaN", "inf", "1d", "N.A.", "", None,
                                         "1e999", "--1", "0x10"])
    assert bad == [None] * 11


def test_codes(spark):
    assert _apply(spark, R.clean_code, [" 0123 ", "\t\n", "", None, "A1 "]) == \
        ["0123", None, None, None, "A1"]


def test_transaction_types(spark):
    got = _apply(spark, R.transaction_type_label,
                 ["SIP", "S.I.P.", "Systematic_Investment_Plan", "Lump-Sum", "One-Time", "SELL",
                  "withdrawal", "redeem", "purchase", None, "  lumpsum  "])
    assert got == ["SIP", "SIP", "SIP", "LUMPSUM", "LUMPSUM", "REDEMPTION", "REDEMPTION",
                   "UNKNOWN", "UNKNOWN", "UNKNOWN", "LUMPSUM"]


def test_kyc(spark):
    got = _apply(spark, R.kyc_label, ["VERIFIED", " pending ", "expired", "verified.", None, "Disabled"])
    assert got == ["Verified", "Pending", "Unknown", "Unknown", "Unknown", "Disabled"]


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), ("1.5%", 1.5), ("2.5", 2.5), ("0.001", 0.001), ("2.6", 0.026), ("75", 0.75),
    ("100", 1.0), ("100.01", None), ("0.0005", None), ("0", None), ("-1", None), ("abc", None),
    (None, None)])
def test_expense_ratio(spark, text, expected):
    got = _apply(spark, R.expense_ratio, [text])[0]
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, rel_tol=1e-12)


def test_na_tokens(spark):
    got = _apply(spark, R.na_to_null, ["", "NA", "n/a", "NULL", "#N/A", "None", "x", " NA", "nan"])
    assert got == [None, None, None, None, None, None, "x", " NA", None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    assert df.select(R.date_key("d")).first()[0] == 20241230


def test_rules_stay_in_the_jvm(spark):
    """No rule brings Python into the plan."""
    df = spark.createDataFrame([("1",)], "v string")
    plan = df.select(R.parse_date("v"), R.parse_number("v"), R.expense_ratio("v"),
                     R.transaction_type_label("v"), R.kyc_label("v"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
