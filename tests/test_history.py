"""Versioned fund master against a line-by-line loop on made-up and real lines."""

import pandas as pd

from fundlake.plans import history
from fundlake.schemas import MASTER_ATTRIBUTES, RAW_SCHEMAS
from fundlake.sources.raw import read_raw


def _brute(pdf: pd.DataFrame) -> set:
    out = set()
    pdf = pdf.sort_values(["amfi_code", "file_id", "line_no"])
    for code, g in pdf.groupby("amfi_code"):
        prev, version = None, 0
        for r in g.itertuples(index=False):
            a = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in MASTER_ATTRIBUTES)
            if a != prev:
                version += 1
                out.add((code, version, r.file_id) + a)
            prev = a
    return out


def _got(df) -> set:
    return {(r["amfi_code"], r["version"], r["valid_from_file"], *[r[c] for c in MASTER_ATTRIBUTES])
            for r in df.collect()}


def test_made_up_lines(spark):
    # Made-up master lines: (file_id, line_no, code, name, house, category, subcategory, risk).
    rows = [(1, 1, "A", "Alpha", "H", "Eq", None, "High"), (1, 2, "A", "Alpha", "H", "Eq", None, "High"),
            (1, 3, "B", "Beta", "H", "Debt", "Gilt", "Low"), (2, 1, "A", "Alpha", "H", "Eq", None, "High"),
            (2, 2, "A", "Alpha", "H", "Eq", "Large", "High"), (3, 1, "A", "Alpha", "H", "Eq", None, "High"),
            (3, 2, "B", "Beta", "H", "Debt", "Gilt", "Low"), (3, 3, " ", "Blank", None, None, None, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["fund_master"])
    got = history.dim_fund_history(df)
    assert _got(got) == _brute(history.master_lines(df).toPandas())
    current = {(r["amfi_code"], r["version"]) for r in got.where("is_current").collect()}
    assert current == {("A", 3), ("B", 1)}


def test_real_lines(spark, sf01):
    master = read_raw(spark, sf01, "fund_master")
    assert _got(history.dim_fund_history(master)) == _brute(history.master_lines(master).toPandas())


def test_file_by_file_merge_equals_full(spark, sf01, tmp_dir):
    """A stored history merged with later files equals the full history; merging
    the same files again changes nothing. Each merge reads the stored table, as a
    scheduled merge does."""
    from pyspark.sql import functions as F
    master = read_raw(spark, sf01, "fund_master")
    cut = master.approxQuantile("file_id", [0.5], 0.0)[0]
    later = master.where(F.col("file_id") > cut)

    def stored(df, name):
        df.write.parquet(f"{tmp_dir}/{name}")
        return spark.read.parquet(f"{tmp_dir}/{name}")

    first = stored(history.dim_fund_history(master.where(F.col("file_id") <= cut)), "h0")
    merged = stored(history.merge_master_file(first, later), "h1")
    full = history.dim_fund_history(master)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    again = stored(history.merge_master_file(merged, later), "h2")
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_stored_history_grows_file_by_file_and_ignores_merged_files(spark, sf01, tmp_dir):
    master = read_raw(spark, sf01, "fund_master")
    whole = sorted(map(tuple, history.dim_fund_history(master).collect()), key=str)
    half = master.approxQuantile("file_id", [0.5], 0.01)[0]
    history.merge_new_master_files(spark, master.where(master.file_id <= half), tmp_dir, files_per_commit=3)
    for _ in range(2):
        found = history.merge_new_master_files(spark, master, tmp_dir, files_per_commit=5)
        assert sorted(map(tuple, found.collect()), key=str) == whole
