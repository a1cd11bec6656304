import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from fundlake.session import build_session
    ckpt = tempfile.mkdtemp(prefix="fundlake-test-ckpt-")
    s = build_session("local[4]", app_name="fundlake-tests", conf={
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(sf01):
    import duckdb
    con = duckdb.connect()
    for t in ("fund_master", "nav_history", "investor_transactions", "scheme_performance",
              "nav_payloads", "landed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="fundlake-test-")
