"""Value rules shared by every cleaner, written as Spark column expressions.

Each function takes and returns a ``Column`` built only from built-in Spark
functions, so the rules run inside whole-stage codegen with no Python in the
hot path. The same rule is applied to NAV lines, transactions, performance
snapshots and payload entries, which keeps every dataset consistent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces).
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain finite decimal: optional sign, digits with optional point and digits
# (or a point and digits), optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Everything from the first space, or from a 'T' right after a digit, is a time of day.
_T_TIME_OF_DAY = r"(?<=[0-9])T.*$"

# The usual forms of codes, numbers and dates, which need no trimming or folding.
_USUAL_CODE = r"^[0-9A-Za-z]+\z"
_USUAL_NUMBER = r"^\d{1,15}(\.\d{1,15})?\z"
_USUAL_DATE = r"^\d\d-\d\d-(?!0000)\d{4}\z"

# Accepted date shapes after folding '/' and '.' to '-': day-month-year,
# year-month-day and day-monthname-year; a four-digit year other than 0000.
_DATE_DMY = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
_DATE_YMD = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$"
_DATE_DMONY = r"^\d{1,2}-[A-Za-z]{3}-(?!0000)\d{4}$"

# Free-text transaction types after folding, and the label each one maps to.
TRANSACTION_TYPE_LABELS = {
    "sip": "SIP",
    "s i p": "SIP",
    "systematic investment": "SIP",
    "systematic investment plan": "SIP",
    "lumpsum": "LUMPSUM",
    "lump sum": "LUMPSUM",
    "one time": "LUMPSUM",
    "redemption": "REDEMPTION",
    "sell": "REDEMPTION",
    "withdrawal": "REDEMPTION",
}
PURCHASE_LABELS = ("SIP", "LUMPSUM")

# KYC statuses that are kept (title-cased); anything else is Unknown.
KYC_STATUSES = ("pending", "approved", "verified", "rejected", "registered", "disabled")

# Expense ratio bounds: values in (2.5, 100] are read as basis-point-like and
# divided by 100; results are kept only inside [0.001, 2.5].
EXPENSE_RESCALE_ABOVE = 2.5
EXPENSE_RESCALE_UPTO = 100.0
EXPENSE_MIN = 0.001
EXPENSE_MAX = 2.5

# The tokens that count as a missing CSV cell, besides the empty string.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

NOTE_OK = "ok"
NOTE_BAD_RETURNS = "non-numeric return values present"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Null when the text is null or empty."""
    c = _col(c)
    return F.when(c != "", c)


def clean_code(c: Column | str) -> Column:
    """Scheme code as trimmed text; blank becomes null. Case and suffixes are kept."""
    c = _col(c)
    return F.when(c.rlike(_USUAL_CODE), c).otherwise(blank_to_null(strip_ws(c)))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or empty after trimming."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def parse_number(c: Column | str) -> Column:
    """Plain finite decimal text to double; anything else (NaN, inf, 1,000, 12%) is null."""
    c = _col(c)
    t = strip_ws(c)
    v = t.try_cast("double")
    finite = (F.abs(v) != F.lit(float("inf")))
    return F.when(c.rlike(_USUAL_NUMBER), c.try_cast("double")).when(t.rlike(PLAIN_NUMBER) & finite, v)


def parse_date(c: Column | str) -> Column:
    """Day-first date text to a date; anything that is not a real calendar day is null.

    Drops a time of day, folds '/' and '.' to '-', then tries d-M-yyyy,
    yyyy-M-d and d-MMM-yyyy (English month abbreviation, any case).
    """
    c = _col(c)
    usual = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    day = F.regexp_replace(F.substring_index(strip_ws(c), " ", 1), _T_TIME_OF_DAY, "")
    t = F.translate(day, "/.", "--")
    year_first = F.regexp_replace(t, _DATE_DMY, "$3-$2-$1")
    return (
        F.when(c.rlike(_USUAL_DATE), usual.try_cast("date"))
        .when(year_first.rlike(_DATE_YMD), year_first.try_cast("date"))
        .when(t.rlike(_DATE_DMONY), F.try_to_date(t, "d-MMM-yyyy"))
    )


def date_key(c: Column | str) -> Column:
    """yyyymmdd of a date as an integer."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def transaction_type_label(c: Column | str) -> Column:
    """Map free text to SIP, LUMPSUM, REDEMPTION or UNKNOWN.

    Lower-cases, turns every run outside a-z0-9 into one space and trims, then
    looks the result up; case, punctuation and outer spaces do not matter.
    """
    folded = F.trim(F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", " "))
    lookup = F.create_map(*[F.lit(x) for kv in TRANSACTION_TYPE_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, folded), F.lit("UNKNOWN"))


def kyc_label(c: Column | str) -> Column:
    """Title-case the six allowed KYC statuses; anything else is Unknown."""
    k = F.lower(strip_ws(c))
    return F.when(k.isin(*KYC_STATUSES), F.initcap(k)).otherwise(F.lit("Unknown"))


def expense_ratio(c: Column | str) -> Column:
    """Normalised expense ratio: strip '%', rescale (2.5, 100] by 1/100, keep [0.001, 2.5]."""
    v = parse_number(F.regexp_replace(_col(c), "%", ""))
    scaled = F.when((v > EXPENSE_RESCALE_ABOVE) & (v <= EXPENSE_RESCALE_UPTO), v / 100.0).otherwise(v)
    return F.when((scaled >= EXPENSE_MIN) & (scaled <= EXPENSE_MAX), scaled)


def na_to_null(c: Column | str) -> Column:
    """A CSV cell that is empty or exactly a standard missing-value token becomes null."""
    c = _col(c)
    return F.when((c != "") & ~c.isin(*NA_TOKENS), c)
