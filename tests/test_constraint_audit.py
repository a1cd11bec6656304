"""The audit of a fact's ids, on made-up tables."""

from fundlake.plans import warehouse
from fundlake.schemas import WAREHOUSE_SCHEMAS


def _audit(spark, ids):
    tables = {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
    tables["fact_nav"] = spark.createDataFrame([(i, None, 20240101, 1.0, None) for i in ids], WAREHOUSE_SCHEMAS["fact_nav"])
    return warehouse.constraint_audit(tables)


def test_repeated_and_missing_ids_are_violations(spark):
    audit = _audit(spark, [1, 1, 32768, 32769, -5, -5, 0, 2**62, 2**62, None])
    found = {(r["table_name"], r["rule"]): r["violations"] for r in audit.collect()}
    assert found["fact_nav", "unique:nav_id"] == 4
    assert found["fact_nav", "not_null:amfi_code"] == 10
    assert found["fact_nav", "not_null:date_id"] == 0
    assert found["fact_aum", "unique:aum_id"] == 0


def test_ids_are_not_shuffled_one_by_one(spark):
    plan = _audit(spark, [1, 2])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(nav_id" not in plan
