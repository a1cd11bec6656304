"""Loading a made-up landing folder into the warehouse."""

import datetime as dt

from fundlake.plans import warehouse
from fundlake.plans.landed_load import load_landed_folder
from tests.test_landed_data import FILES, EARLY

SCHEMA = "file_id long, path string, landed_at timestamp_ntz, content string"
OTHERS = [(9, "i/readme_notes.csv", EARLY, "a,b\n1,2\n"),
          (10, "j/fund_master.csv", EARLY, "amfi code,Fund Name,Fund House\n7,Old name,North\n,Nameless,South\n9,Nine,East\n")]


def report(spark, files, root):
    return {r.file_id: tuple(r)[1:] for r in load_landed_folder(spark, spark.createDataFrame(files, SCHEMA), root).collect()}


def test_every_file_is_accounted_for_and_fills_the_warehouse(spark, tmp_dir):
    root = f"{tmp_dir}/load"
    found = report(spark, FILES + OTHERS, root)
    assert found == {
        1: ("nav_history", "loaded", 3, 2), 2: ("nav_history", "loaded", 3, 2), 3: ("nav_history", "missing_column", None, None),
        4: ("nav_history", "unreadable", None, None), 5: ("investor_transactions", "loaded", 4, 2),
        6: ("scheme_performance", "loaded", 3, 3), 7: ("investor_transactions", "missing_column", None, None),
        8: ("fund_master", "loaded", 1, 1), 9: ("other", "ignored", None, None), 10: ("fund_master", "loaded", 3, 2)}
    tables = {name: warehouse.read_table(spark, f"{root}/warehouse", name) for name in warehouse.WAREHOUSE_SCHEMAS}
    # File 2 has the lower NAV for fund 7 on the same day, but file 1 landed later.
    assert sorted((r.amfi_code, r.date_id, r.nav) for r in tables["fact_nav"].collect()) == [
        ("7", 20240101, 10.0), ("7", 20240102, 10.0), ("7", 20240103, 12.0), ("8", 20240105, 5.0)]
    # Files 8 and 10 landed at the same time, so the greater file id names fund 7.
    assert {r.amfi_code: r.fund_name for r in tables["dim_fund"].collect()} == {"7": "Old name", "8": None, "9": "Nine"}
    assert tables["fact_transactions"].count() == 2 and tables["fact_performance"].count() == 3
    assert sorted(map(tuple, spark.read.parquet(f"{root}/rejects").collect())) == [
        (1, 3, "missing_code"), (2, 3, "bad_nav"), (5, 3, "missing_type"), (5, 4, "bad_date"), (10, 2, "missing_code")]


def test_a_bad_file_changes_no_other_row(spark, tmp_dir):
    good = report(spark, FILES + OTHERS, f"{tmp_dir}/good")
    broken = [(i, p, t, '"\n,,,,\n' * 9 if i == 1 else text) for i, p, t, text in FILES + OTHERS]
    bad = report(spark, broken, f"{tmp_dir}/bad")
    assert bad.pop(1)[1] == "unreadable" and good.pop(1) and bad == good


def test_no_files(spark, tmp_dir):
    assert report(spark, [(1, "x/readme.csv", dt.datetime(2024, 1, 1), "")], f"{tmp_dir}/none") == {1: ("other", "ignored", None, None)}
