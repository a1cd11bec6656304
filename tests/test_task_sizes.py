"""Steps that sort or group lines in memory share them out, so that no task's part grows with the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.operators import rows
from fundlake.plans import jobs
from fundlake.schemas import RAW_SCHEMAS

FUNDS, DAYS = 200, 4


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up NAV lines: each fund has one for each of a few days."""
    path = str(tmp_path_factory.mktemp("lines"))
    lines = [(day, fund + 2, dt.datetime(2024, 1, day), f"F{fund}", None, None, None, "10", None, None, f"0{day}-01-2024", None)
             for day in range(1, DAYS + 1) for fund in range(FUNDS)]
    spark.createDataFrame(lines, RAW_SCHEMAS["nav_history"]).write.parquet(f"{path}/nav_history.parquet")
    return path


def _check(spark, folder, monkeypatch, job, expected):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 20)
    sizes = [r["count"] for r in job(spark, folder).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == expected
    assert max(sizes) <= 100


def test_forward_fill(spark, folder, monkeypatch):
    _check(spark, folder, monkeypatch, jobs.forward_fill, FUNDS * DAYS)


def test_rolling_volatility(spark, folder, monkeypatch):
    _check(spark, folder, monkeypatch, jobs.rolling_nav_volatility, FUNDS * (DAYS - 1))


def test_drop_invalid_rows(spark, folder, monkeypatch):
    _check(spark, folder, monkeypatch, jobs.drop_invalid_rows, FUNDS * DAYS)


def test_fact_nav(spark, folder, monkeypatch):
    _check(spark, folder, monkeypatch, jobs.fact_nav, FUNDS * DAYS)


def test_parse_dates(spark, folder, monkeypatch):
    _check(spark, folder, monkeypatch, jobs.parse_dates, FUNDS * DAYS)
