"""The incremental NAV merge ends equal to the full cleaner, whatever the batching."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fundlake.operators.nav import clean_nav_history
from fundlake.schemas import RAW_SCHEMAS
from fundlake.sources.raw import read_raw
from fundlake.streaming.nav_merge import (incremental_nav_merge, last_commit, merge_nav_lines, stored_clean_nav,
                                          stored_nav_rejects, stream_nav_to_clean)
from fundlake.operators.nav import nav_rejects


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("batch_files", [1500, 5000])
def test_equals_full_clean(spark, sf01, tmp_dir, batch_files):
    raw = read_raw(spark, sf01, "nav_history")
    got = incremental_nav_merge(spark, raw, f"{tmp_dir}/store", batch_files=batch_files)
    _same(got, clean_nav_history(raw))
    _same(stored_nav_rejects(spark, f"{tmp_dir}/store"), nav_rejects(raw))


def test_resume_after_stop(spark, sf01, tmp_dir):
    raw = read_raw(spark, sf01, "nav_history")
    store = f"{tmp_dir}/store"
    incremental_nav_merge(spark, raw, store, batch_files=900, max_commits=2)
    stopped = last_commit(spark, store)
    assert stopped.number == 1 and stopped.last_file_id is not None
    # A later run with another batch size picks up after the last commit.
    got = incremental_nav_merge(spark, raw, store, batch_files=1500)
    _same(got, clean_nav_history(raw))
    # Nothing is left: a further run adds no commit.
    before = last_commit(spark, store)
    incremental_nav_merge(spark, raw, store, batch_files=1500)
    assert last_commit(spark, store) == before


def _lines(spark, rows):
    """Made-up NAV lines: (file_id, line_no, code, nav text, date text)."""
    full = [(f, n, dt.datetime(2024, 1, 1), c, "Scheme " + c, None, None, nav, None, None, d, "feed")
            for f, n, c, nav, d in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["nav_history"])


def test_late_line_refills_and_relanded_file(spark, tmp_dir):
    rows = [
        (1, 1, "A", "10.0", "01-01-2024"), (1, 2, "A", "12.0", "05-01-2024"),
        (1, 3, "B", "5.0", "03-01-2024"), (1, 4, "B", "bad", "04-01-2024"),
        # File 2 arrives late for an old day of A, inside its range.
        (2, 1, "A", "11.0", "03-01-2024"),
        # File 3 moves B's range earlier and restates B on 03-01.
        (3, 1, "B", "4.0", "01-01-2024"), (3, 2, "B", "6.0", "03-01-2024"),
        # File 3 landed again: an identical copy of its lines.
        (3, 1, "B", "4.0", "01-01-2024"), (3, 2, "B", "6.0", "03-01-2024"),
        (4, 1, " ", "1.0", "01-01-2024"), (4, 2, "A", "13.0", "2024-01-07"),
    ]
    raw = _lines(spark, rows)
    got = incremental_nav_merge(spark, raw, f"{tmp_dir}/s", batch_files=1)
    _same(got, clean_nav_history(raw))
    a = {r["date"].day: r["nav"] for r in got.where("amfi_code = 'A'").collect()}
    assert a == {1: 10.0, 2: 10.0, 3: 11.0, 4: 11.0, 5: 12.0, 6: 12.0, 7: 13.0}
    b = {r["date"].day: r["nav"] for r in got.where("amfi_code = 'B'").collect()}
    assert b == {1: 4.0, 2: 4.0, 3: 6.0}
    assert last_commit(spark, f"{tmp_dir}/s").number == 3
    reasons = sorted(r["reason"] for r in stored_nav_rejects(spark, f"{tmp_dir}/s").collect())
    assert reasons == ["bad_nav", "missing_code"]


def test_empty_store_reads_empty(spark, tmp_dir):
    assert stored_clean_nav(spark, f"{tmp_dir}/none").count() == 0


def test_only_touched_buckets_and_years_are_written(spark, tmp_dir):
    codes = [f"F{i}" for i in range(30)]
    first = [(1, 10 * i + k, c, "10", f"0{k + 1}-06-{y}") for i, c in enumerate(codes) for k, y in enumerate((2021, 2022, 2024))]
    incremental_nav_merge(spark, _lines(spark, first), f"{tmp_dir}/s")
    before = last_commit(spark, f"{tmp_dir}/s")
    more = _lines(spark, first + [(2, 0, "F3", "12", "05-06-2024"), (3, 0, "F3", "bad", "06-06-2024")])
    _same(incremental_nav_merge(spark, more, f"{tmp_dir}/s", batch_files=1), clean_nav_history(more))
    after = last_commit(spark, f"{tmp_dir}/s")
    changed = {part for part, written_by in after.parts.items() if before.parts[part] != written_by}
    assert after.number == 2 and after.parts.keys() == before.parts.keys()
    # The fund's bucket in the line's year, and the bucket's spans.
    assert len({b for b, _ in changed}) == 1 and {y for _, y in changed} == {0, 2024}


def test_a_new_day_of_all_funds_leaves_old_years_untouched(spark, tmp_dir):
    codes = [f"F{i}" for i in range(30)]
    first = [(1, 10 * i + k, c, "10", f"01-06-{y}") for i, c in enumerate(codes) for k, y in enumerate(range(2018, 2025))]
    incremental_nav_merge(spark, _lines(spark, first), f"{tmp_dir}/s")
    more = _lines(spark, first + [(2, i, c, "11", "02-06-2024") for i, c in enumerate(codes)])
    _same(incremental_nav_merge(spark, more, f"{tmp_dir}/s"), clean_nav_history(more))
    parts = last_commit(spark, f"{tmp_dir}/s").parts
    assert {y for (_, y), written_by in parts.items() if written_by == 1} == {0, 2024}


@pytest.mark.parametrize("seed", [4])
def test_lines_over_many_years_in_any_order(spark, tmp_dir, seed):
    """Made-up funds with gaps of years, merged file by file in shuffled order."""
    rng = random.Random(seed)
    rows = [(f, n, rng.choice("ABC"), str(rng.randrange(1, 90)), f"{rng.choice((1, 15, 31)):02}-{rng.choice((1, 12)):02}-{rng.randrange(2015, 2025)}")
            for f in range(6) for n in range(4)]
    order = rng.sample(range(6), 6)
    for number, f in enumerate(order):
        batch = _lines(spark, [r for r in rows if r[0] == f])
        merge_nav_lines(batch, f"{tmp_dir}/s", number, last_commit(spark, f"{tmp_dir}/s"))
        seen = _lines(spark, [r for r in rows if r[0] in order[:number + 1]])
        if number in (2, 5):
            _same(stored_clean_nav(spark, f"{tmp_dir}/s"), clean_nav_history(seen))


def test_stream_of_files_in_shuffled_order_with_a_restart(spark, sf001, tmp_dir):
    raw = read_raw(spark, sf001, "nav_history")
    parts = raw.withColumn("part", F.pmod(F.xxhash64("file_id"), F.lit(6)))
    args = (f"{tmp_dir}/in/*", f"{tmp_dir}/s", f"{tmp_dir}/ck", 1)
    for some in ((4, 0), (5, 2), (1, 3, 4)):  # part 4 lands twice
        for part in some:
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in/{part}")
        found = stream_nav_to_clean(spark, *args)
    _same(found, clean_nav_history(raw))
    _same(stored_nav_rejects(spark, f"{tmp_dir}/s"), nav_rejects(raw))
    # The newest batch run again, as after a stop before it was noted down.
    number = last_commit(spark, f"{tmp_dir}/s").number
    merge_nav_lines(raw.where("file_id % 2 = 0"), f"{tmp_dir}/s", number, last_commit(spark, f"{tmp_dir}/s", before=number))
    merge_nav_lines(raw, f"{tmp_dir}/s", number, last_commit(spark, f"{tmp_dir}/s", before=number))
    _same(stored_clean_nav(spark, f"{tmp_dir}/s"), clean_nav_history(raw))
