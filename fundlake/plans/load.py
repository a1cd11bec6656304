"""Clean, export and load: the batch job that refreshes the warehouse facts.

For each raw dataset that exists: clean it, write the cleaned dataset as a
header CSV export (replacing the previous export), and replace its fact table
with this run's rows. Missing inputs are skipped and never loaded from an old
export. The six tables are first created with their declared schemas when absent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import nav, performance, transactions
from fundlake.plans import warehouse
from fundlake.session import checkpoint_root, is_missing, stored
from fundlake.sources.raw import read_raw


def raw_table_exists(spark: SparkSession, raw_dir: str, name: str) -> bool:
    try:
        read_raw(spark, raw_dir, name)
        return True
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return False


def export_csv(df: DataFrame, path: str) -> None:
    """Replace a cleaned-dataset export with ``df`` as header CSV."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def clean_load_warehouse(spark: SparkSession, raw_dir: str, export_dir: str,
                         warehouse_root: str) -> DataFrame:
    """Run the three cleaners, export them, load their facts; return row counts."""
    checkpoint_root(spark)
    warehouse.create_tables_if_absent(spark, warehouse_root)
    counts = []
    if raw_table_exists(spark, raw_dir, "nav_history"):
        # Each dataset is cleaned once: its export and its fact both read the stored rows.
        clean = stored(nav.clean_nav_history(read_raw(spark, raw_dir, "nav_history")), "clean-nav")
        export_csv(clean.orderBy("amfi_code", "date"), f"{export_dir}/nav_history_cleaned")
        counts.append(("fact_nav", _load(warehouse.fact_nav(clean), warehouse_root, "fact_nav")))
    if raw_table_exists(spark, raw_dir, "investor_transactions"):
        clean = stored(transactions.clean_transactions(read_raw(spark, raw_dir, "investor_transactions")), "clean-transactions")
        export_csv(transactions.export_order(clean), f"{export_dir}/investor_transactions_cleaned")
        counts.append(("fact_transactions",
                       _load(warehouse.fact_transactions(clean), warehouse_root, "fact_transactions")))
    if raw_table_exists(spark, raw_dir, "scheme_performance"):
        clean = stored(performance.clean_performance(read_raw(spark, raw_dir, "scheme_performance")), "clean-performance")
        export_csv(clean, f"{export_dir}/scheme_performance_cleaned")
        counts.append(("fact_performance",
                       _load(warehouse.fact_performance(clean), warehouse_root, "fact_performance")))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _load(df: DataFrame, root: str, name: str) -> int:
    from pyspark.sql import Observation
    obs = Observation(f"load_{name}")
    conformed = warehouse.conform_to_schema(df, name).observe(obs, F.count(F.lit(1)).alias("n"))
    warehouse.write_fresh_table(conformed, root, name)
    return int(obs.get["n"])
