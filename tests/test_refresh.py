"""A refreshed warehouse equals one built from all files, and what was stored keeps its ids."""

import pytest
from pyspark.sql import functions as F

from fundlake.plans import jobs, refresh, warehouse
from fundlake.schemas import TABLE_IDS, WAREHOUSE_SCHEMAS
from fundlake.sources.raw import read_fund_tables
from tests.raw_folder import write_raw

KEYS = {"dim_fund": ["amfi_code"], "dim_date": ["date_id"], "fact_nav": ["amfi_code", "date_id"], "fact_aum": ["amfi_code", "date_id"]}


def _without_ids(df, name):
    return df if name == "dim_date" else df.drop(TABLE_IDS[name])


def _assert_equals_rebuild(spark, raw, store, root):
    warehouse.build_star_schema(spark, raw, root)
    for name in WAREHOUSE_SCHEMAS:
        got, built = refresh.refreshed_table(spark, store, name), warehouse.read_table(spark, root, name)
        a, b = _without_ids(got, name), _without_ids(built, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        if name != "dim_date":
            ids = got.agg(F.min(TABLE_IDS[name]), F.max(TABLE_IDS[name]), F.count_distinct(TABLE_IDS[name]), F.count("*")).first()
            assert ids[3] == 0 or tuple(ids) == (1, ids[3], ids[3], ids[3]), name


def test_refresh_equals_rebuild_and_keeps_ids(spark, sf001, tmp_dir):
    raw = read_fund_tables(spark, sf001)
    halves = {name: refresh.split_newest_files(df) for name, df in raw.items()}
    store = f"{tmp_dir}/store"
    refresh.refresh_warehouse(spark, {name: h[0] for name, h in halves.items()}, store)
    before = {name: refresh.refreshed_table(spark, store, name).toPandas() for name in WAREHOUSE_SCHEMAS}
    # Files loaded before are passed again and add nothing.
    refresh.refresh_warehouse(spark, raw, store)
    _assert_equals_rebuild(spark, raw, store, f"{tmp_dir}/second")

    report = {(r.load, r.table_name): r for r in refresh.refresh_report(spark, store).collect()}
    for name, old in before.items():
        now = refresh.refreshed_table(spark, store, name).toPandas()
        row_id = TABLE_IDS[name]
        both = old.merge(now, on=row_id, suffixes=("", "_now"))
        assert len(both) == len(old)
        assert all((both[k].fillna("") == both[f"{k}_now"].fillna("")).all() for k in KEYS.get(name, ["amfi_code"]) if k != row_id)
        values = [c for c in old.columns if c != row_id]
        differs = sum(~((both[c] == both[f"{c}_now"]) | (both[c].isna() & both[f"{c}_now"].isna())) for c in values) > 0
        line = report[2, name]
        assert (line.n_added, line.n_changed, line.row_count) == (len(now) - len(old), int(differs.sum()), len(now)), name
    refresh.refresh_warehouse(spark, raw, store)
    third = refresh.refresh_report(spark, store).where("load = 3").collect()
    assert len(third) == 6 and all((r.n_added, r.n_changed) == (0, 0) for r in third)


def test_stopped_load_is_done_again_and_late_files_do_not_win(spark, tmp_dir, monkeypatch):
    raw = read_fund_tables(spark, write_raw(spark, f"{tmp_dir}/raw"))
    store = f"{tmp_dir}/store"
    second, first = ({name: df.where(F.col("file_id") == n) for name, df in raw.items()} for n in (2, 1))
    refresh.refresh_warehouse(spark, second, store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "_refresh_dates", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_warehouse(spark, first, store)
    assert refresh.last_load(spark, store).number == 0
    refresh.refresh_warehouse(spark, first, store)
    # The older file lands last, but lines of the newer one still count.
    _assert_equals_rebuild(spark, raw, store, f"{tmp_dir}/built")
    fund = refresh.refreshed_table(spark, store, "dim_fund").where("amfi_code = '100'").first()
    assert (fund.fund_name, fund.aum, fund.expense_ratio) == ("Alpha Plus", 700, 1.25)


def test_new_day_leaves_other_years_as_they_are(spark, tmp_dir):
    raw = read_fund_tables(spark, write_raw(spark, f"{tmp_dir}/raw"))
    store = f"{tmp_dir}/store"
    refresh.refresh_warehouse(spark, raw, store)
    old = refresh.last_load(spark, store).parts["fact_nav"]
    row = raw["nav_history"].where("file_id = 1 AND line_no = 3").withColumn("file_id", F.lit(9).cast("long"))
    later = {**raw, "nav_history": row.withColumn("nav_date", F.lit("02-01-2025"))}
    refresh.refresh_warehouse(spark, later, store)
    more = {**raw, "nav_history": row.withColumn("file_id", F.lit(10).cast("long")).withColumn("nav_date", F.lit("03-01-2025"))}
    middle = refresh.last_load(spark, store).parts["fact_nav"]
    refresh.refresh_warehouse(spark, more, store)
    parts = refresh.last_load(spark, store).parts["fact_nav"]
    assert {p for p, by in parts.items() if by == 2} == {p for p in parts if p[1] == 2025}
    assert old.keys() < middle.keys() == parts.keys()


def test_job_reports_both_loads(spark, tmp_dir):
    rows = jobs.warehouse_refresh(spark, write_raw(spark, f"{tmp_dir}/raw")).collect()
    assert sorted({(r.load, r.table_name) for r in rows}) == [(n, t) for n in (1, 2) for t in sorted(WAREHOUSE_SCHEMAS)]
