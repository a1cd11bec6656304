"""How many stored records break the warehouse's key rules after each landed file.

Files are taken in landing order, any number at a time. What is stored is a count per
table and fund code, so a new file is never held against old records: listing a code
takes its earlier facts off the violations, and a fact of an unlisted code adds to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code
from fundlake.operators.ids import with_row_ids
from fundlake.operators.nav import valid_nav_lines
from fundlake.operators.transactions import clean_transactions
from fundlake.plans.landed_data import LOADED, match_files
from fundlake.plans.landed_load import raw_records
from fundlake.schemas import FUND_TABLES
from fundlake.session import checkpoint_root
from fundlake.streaming.store import BATCH, latest_batch, read_batches, read_snapshot, write_batch

MASTER = "fund_master"
_CODES = "table_name string, amfi_code string, n bigint"
_AUDIT = "file_id bigint, table_name string, rule string, violations bigint"


def code_counts(files: DataFrame) -> DataFrame:
    """(file, table_name, amfi_code, n): kept records of each file by code; ``file`` sorts in landing order."""
    raw = {name: raw_records(files, name) for name in FUND_TABLES}
    kept = {name: df.select("file_id", clean_code("amfi_code").alias("amfi_code")) for name, df in raw.items()}
    kept["nav_history"] = valid_nav_lines(raw["nav_history"], extras=())
    kept["investor_transactions"] = clean_transactions(raw["investor_transactions"])
    rows = [df.select(F.col("file_id").alias("file"), F.lit(name).alias("table_name"), "amfi_code") for name, df in kept.items()]
    return reduce(DataFrame.unionByName, rows).where("amfi_code IS NOT NULL").groupBy(
        "file", "table_name", "amfi_code").agg(F.count(F.lit(1)).alias("n"))


def violations(codes: DataFrame) -> DataFrame:
    """(table_name, total) of stored counts: repeated master codes, and facts whose code the master lacks."""
    listed = codes.where(F.col("table_name") == MASTER)
    orphans = codes.where(F.col("table_name") != MASTER).join(listed.select("amfi_code"), "amfi_code", "left_anti")
    return (listed.select("table_name", (F.col("n") - 1).alias("n")).union(orphans.select("table_name", "n"))
            .groupBy("table_name").agg(F.sum("n").alias("total")))


def _changes(new: DataFrame, before: DataFrame) -> DataFrame:
    """(file, table_name, change): what each file adds to or takes off the violations."""
    listed = before.where(F.col("table_name") == MASTER).select("amfi_code")
    masters = new.where(F.col("table_name") == MASTER)
    first = masters.groupBy("amfi_code").agg(F.min("file").alias("listed_at")).join(listed, "amfi_code", "left_anti")
    facts = new.unionByName(before, allowMissingColumns=True).where(F.col("table_name") != MASTER)
    early = (facts.join(listed, "amfi_code", "left_anti").join(first, "amfi_code", "left")
             .where(F.col("file").isNull() | F.col("listed_at").isNull() | (F.col("file") < F.col("listed_at"))))
    changes = [masters.select("file", "table_name", "n"),
               first.select("listed_at", F.lit(MASTER), F.lit(-1).cast("long")),
               early.where("file IS NOT NULL").select("file", "table_name", "n"),
               early.where("listed_at IS NOT NULL").select("listed_at", "table_name", -F.col("n"))]
    return reduce(DataFrame.union, changes).groupBy("file", "table_name").agg(F.sum("n").alias("change"))


def audit_files(files: DataFrame, store: str) -> None:
    """Take matched files that landed after all earlier ones into the stored counts, and store the audit after each."""
    spark = files.sparkSession
    checkpoint_root(spark)
    last = latest_batch(spark, f"{store}/audit")
    number = 0 if last is None else last + 1
    before = read_snapshot(spark, f"{store}/codes", _CODES, before=number)
    new = code_counts(files).checkpoint()
    write_batch(before.unionByName(new.drop("file")).groupBy("table_name", "amfi_code").agg(F.sum("n").alias("n")),
                f"{store}/codes", number)
    rows = files.where(F.col("use") == LOADED).select(
        F.struct("landed_at", "file_id").alias("file"), F.explode(F.array(*map(F.lit, FUND_TABLES))).alias("table_name"))
    # One row per file of the batch and table.
    upto = Window.partitionBy("table_name").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce("total", F.lit(0)) + F.sum(F.coalesce("change", F.lit(0))).over(upto)
    rule = F.when(F.col("table_name") == MASTER, "unique:amfi_code").otherwise("foreign_key:amfi_code")
    write_batch(rows.join(_changes(new, before), ["file", "table_name"], "left").join(violations(before), "table_name", "left")
                .select("file.file_id", "table_name", rule.alias("rule"), total.alias("violations")), f"{store}/audit", number)


def stored_audit(spark: SparkSession, store: str) -> DataFrame:
    """(file_id, table_name, rule, violations) after every loaded file."""
    return read_batches(spark, f"{store}/audit", spark.createDataFrame([], _AUDIT).schema).drop(BATCH)


def incremental_constraint_audit(spark: SparkSession, landed: DataFrame, store: str, batches: int = 3) -> DataFrame:
    """Audit all landed files under the new folder ``store``, in about ``batches`` runs of files in landing order."""
    match_files(landed).write.parquet(f"{store}/files")
    files = spark.read.parquet(f"{store}/files")
    order = with_row_ids(files.select("landed_at", "file_id"), "place", ["landed_at", "file_id"]).drop("landed_at")
    size = max(1, -(-order.count() // batches))
    for start in range(batches):
        audit_files(files.join(order.where(F.floor((F.col("place") - 1) / size) == start), "file_id", "left_semi"), store)
    return stored_audit(spark, store)
