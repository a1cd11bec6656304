"""A stream that cleans investor transaction files as they land, each by its own header spelling.

Every micro-batch parses its new files once, into a table that also says which files
could not be used. Their records are cleaned from there. All folders are keyed by batch,
so one that is run again replaces its own output, and a file delivered again is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.landed_data import clean_landed_transactions, landed_transaction_rejects, match_files, unusable_files
from fundlake.schemas import RAW_SCHEMAS
from fundlake.streaming.store import BATCH, batch_folder, read_batches, write_batch
from fundlake.streaming.transactions import CLEAN_SCHEMA

DATASET = "investor_transactions"
_FILE_SCHEMA = "file_id bigint, path string, dataset string, use string"
_REJECT_SCHEMA = "file_id bigint, record_no bigint, reason string"


def _read(spark: SparkSession, store: str, table: str, schema) -> DataFrame:
    return read_batches(spark, f"{store}/{table}", spark.createDataFrame([], schema).schema)


def merge_landed_files(batch: DataFrame, number: int, store: str) -> None:
    """Add the clean records and rejects of the batch's transaction files; other files add nothing."""
    spark = batch.sparkSession
    known = _read(spark, store, "files", _FILE_SCHEMA).where(F.col(BATCH) != number).select("file_id")
    named = batch.where(F.lower("path").endswith(f"{DATASET}.csv")).dropDuplicates(["file_id"])
    matched = match_files(named.join(known, "file_id", "left_anti")).where(F.col("dataset") == DATASET)
    write_batch(matched, f"{store}/files", number)
    files = spark.read.schema(matched.schema).parquet(batch_folder(f"{store}/files", number))
    write_batch(clean_landed_transactions(files), f"{store}/records", number)
    write_batch(landed_transaction_rejects(files), f"{store}/rejects", number)


def stored_landed_transactions(spark: SparkSession, store: str) -> DataFrame:
    """All clean records so far; ``record_no`` is 1 for the first record after the header."""
    names = [("record_no" if f.name == "line_no" else f.name, f.dataType) for f in CLEAN_SCHEMA.fields]
    return _read(spark, store, "records", ", ".join(f"{name} {kind.simpleString()}" for name, kind in names)).drop(BATCH)


def stored_landed_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined records: (file_id, record_no, reason)."""
    return _read(spark, store, "rejects", _REJECT_SCHEMA).drop(BATCH)


def stored_unusable_files(spark: SparkSession, store: str) -> DataFrame:
    """Transaction files that gave no rows: (file_id, path, reason)."""
    return unusable_files(_read(spark, store, "files", _FILE_SCHEMA), DATASET)


def stream_landed_transactions(spark: SparkSession, landing: str, store: str, checkpoint: str,
                               files_per_trigger: int = 64) -> DataFrame:
    """Take in every landed file (parquet rows of path and content) not yet processed, then return the stored table.

    Files may land in any order. Rerunning with the same checkpoint resumes where it stopped.
    """
    query = (spark.readStream.schema(RAW_SCHEMAS["landed_files"]).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing).writeStream.foreachBatch(lambda df, number: merge_landed_files(df, number, store))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_landed_transactions(spark, store)
