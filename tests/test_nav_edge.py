"""NAV cleaning on a small made-up table with the known traps."""

import datetime as dt

from fundlake.operators import nav as N
from fundlake.schemas import RAW_SCHEMAS


def _raw(spark, rows):
    """Made-up NAV lines: (line_no, code, date text, nav text), all in file 1."""
    full = [(1, n, dt.datetime(2024, 1, 1), c, None, None, None, v, None, None, d, "feed")
            for n, c, d, v in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["nav_history"])


ROWS = [
    (1, "A", "04-01-2024", "12"),
    (2, "A", "01-01-2024", "10"),
    (3, " A ", "01-01-2024", "11"),
    (4, "A", "01-01-2024", "0"),
    (5, "A", "03-01-2024", "abc"),
    (6, "A", "06-01-2024", "-1"),
    (7, "B", "02-01-2024", "50"),
    (8, None, "02-01-2024", "9"),
    (9, "B", "31-02-2024", "51"),
    (7, "B", "02-01-2024", "50"),  # a copy of line 7 (file landed twice)
]


def test_clean_history(spark):
    got = sorted((r["amfi_code"], r["date"].day, r["nav"])
                 for r in N.clean_nav_history(_raw(spark, ROWS)).collect())
    assert got == [("A", 1, 11.0), ("A", 2, 11.0), ("A", 3, 11.0), ("A", 4, 12.0), ("B", 2, 50.0)]


def test_rejects_have_first_reason(spark):
    got = sorted((r["line_no"], r["reason"]) for r in N.nav_rejects(_raw(spark, ROWS)).collect())
    assert got == [(4, "bad_nav"), (5, "bad_nav"), (6, "bad_nav"), (8, "missing_code"), (9, "bad_date")]


def test_observed_flag_and_extras(spark):
    rows = N.clean_nav_history(_raw(spark, ROWS), with_observed=True).where("amfi_code = 'A'").collect()
    observed = {r["date"].day: (r["observed"], r["source"]) for r in rows}
    assert observed == {1: (True, "feed"), 2: (False, None), 3: (False, None), 4: (True, "feed")}


def test_duplicate_conflicts(spark):
    got = [(r["amfi_code"], r["n_values"], r["min_nav"], r["max_nav"], r["kept_nav"])
           for r in N.nav_duplicate_conflicts(_raw(spark, ROWS)).collect()]
    assert got == [("A", 2, 10.0, 11.0, 11.0)]


def test_gap_summary(spark):
    got = {r["amfi_code"]: (r["days"], r["observed_days"], r["filled_days"], r["longest_fill"])
           for r in N.nav_gap_summary(_raw(spark, ROWS)).collect()}
    assert got == {"A": (4, 2, 2, 2), "B": (1, 1, 0, 0)}


def test_result_does_not_depend_on_partitioning(spark, sf01):
    from fundlake.sources.raw import read_raw
    raw = read_raw(spark, sf01, "nav_history")
    a = N.clean_nav_history(raw)
    b = N.clean_nav_history(raw.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
