"""Load a whole landing folder into the warehouse, and account for every file.

Each file is parsed once and its headers are matched to its dataset's columns.
The records of all usable files are stored as raw tables, from which the warehouse
is built and rejected records are set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code
from fundlake.operators.nav import MISSING_CODE, nav_rejects
from fundlake.operators.transactions import transaction_rejects
from fundlake.plans.landed_data import LOADED, dataset_records, match_files
from fundlake.plans.warehouse import build_star_schema
from fundlake.schemas import FUND_TABLES, RAW_SCHEMAS

# Raw columns that landed files know by another role name.
_ROLE_COLUMNS = {"nav_history": {"code": "amfi_code", "date": "nav_date"}, "scheme_performance": {"date": "as_of_date"}}


def raw_records(files: DataFrame, dataset: str) -> DataFrame:
    """A dataset's records in the shape of its raw table; columns that a file lacks are null.

    ``file_id`` is a pair of landing time and file id, so that a record landed later comes
    later in file order.
    """
    records = dataset_records(files, dataset).withColumn("file_id", F.struct("landed_at", "file_id"))
    records = records.withColumnsRenamed(_ROLE_COLUMNS.get(dataset, {}))
    return records.select("file_id", "line_no", *[
        (F.col(f.name) if f.name in records.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in RAW_SCHEMAS[dataset].fields if f.name not in ("file_id", "line_no")])


def record_rejects(raw: dict[str, DataFrame]) -> DataFrame:
    """(file_id, record_no, reason) of records that the cleaners drop, and of master records without a code."""
    nameless = raw["fund_master"].where(clean_code("amfi_code").isNull()).select(
        "file_id", "line_no", F.lit(MISSING_CODE).alias("reason"))
    found = [nav_rejects(raw["nav_history"]), transaction_rejects(raw["investor_transactions"]), nameless]
    return reduce(DataFrame.unionByName, found).select(
        F.col("file_id.file_id").alias("file_id"), F.col("line_no").alias("record_no"), "reason")


def load_landed_folder(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Build the warehouse from all landed files under the new folder ``root``, and report on each file.

    Stores ``files`` (the parse), ``records`` (raw tables), ``rejects`` and
    ``warehouse``. Returns file_id, dataset, status (ignored, unreadable,
    missing_column or loaded), n_records and n_kept, the last two only for loaded
    files. No file changes what is said of another.
    """
    match_files(landed).write.parquet(f"{root}/files")
    files = spark.read.parquet(f"{root}/files")
    for name in FUND_TABLES:
        raw_records(files, name).write.parquet(f"{root}/records/{name}")
    raw = {name: spark.read.parquet(f"{root}/records/{name}") for name in FUND_TABLES}
    record_rejects(raw).write.parquet(f"{root}/rejects")
    build_star_schema(spark, raw, f"{root}/warehouse")
    rejected = spark.read.parquet(f"{root}/rejects").groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rejects"))
    loaded = F.col("use") == LOADED
    return files.select("file_id", "dataset", "use", "n_records").join(rejected, "file_id", "left").select(
        "file_id", "dataset", F.col("use").alias("status"), F.when(loaded, F.col("n_records")).alias("n_records"),
        F.when(loaded, F.col("n_records") - F.coalesce("n_rejects", F.lit(0))).alias("n_kept"))
