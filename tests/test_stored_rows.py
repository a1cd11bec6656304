"""Costly steps are computed once, although several later steps read their rows."""

from fundlake.operators.clusters import fund_return_clusters
from fundlake.operators.ids import with_row_ids


def _counted(spark, rows, schema):
    """Made-up rows, and a counter of how many were computed."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            computed.add(b.num_rows)
            yield b

    return spark.createDataFrame(rows, schema).mapInArrow(count, schema), computed


def test_cluster_features_are_computed_once(spark):
    schema = "amfi_code string, avg_return_1y double, avg_return_3y double, volatility double, max_drawdown double"
    rows = [(str(i), float(i % 5), float(i % 3), i / 10, -i / 40) for i in range(20)]
    features, computed = _counted(spark, rows, schema)
    assert fund_return_clusters(features).count() == 20
    assert computed.value == 20


def test_rows_with_ids_are_computed_once(spark):
    rows, computed = _counted(spark, [(i,) for i in range(50)], "x long")
    assert sorted(r.id for r in with_row_ids(rows, "id").collect()) == list(range(1, 51))
    assert computed.value == 50
