"""Streams of landed transaction files: the cleaned fact and monthly flows.

Both read landed transaction files with Structured Streaming (the file source
keeps the processed-file log in the checkpoint) and merge each micro-batch with
``foreachBatch``:

* the batch is cleaned exactly as the batch cleaner does it (copies of a line
  inside the batch collapse in the cleaner's ``distinct``), in one pass that clean
  lines and rejects are then taken from;
* lines already stored by an earlier batch are skipped with an anti-join, against
  the stored keys of the batch's own files;
* kept lines, rejects and the flow snapshot are written to folders keyed by the
  batch id, so a replayed batch rewrites its own output and never doubles it.

The monthly flows table is tiny (months x four labels); each batch writes a new
snapshot = previous snapshot + the batch's delta, so the table is read in one
folder and a late line simply adds to its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators.transactions import CLEAN_COLUMNS, transaction_lines
from fundlake.schemas import RAW_SCHEMAS
from fundlake.session import fresh_work_dir
from fundlake.streaming.store import (BATCH, read_batches, read_snapshot, write_batch)

CLEAN_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("transaction_date", T.DateType()), T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()), T.StructField("kyc_status", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("amfi_code", T.StringType()),
    T.StructField("investor_id", T.StringType()), T.StructField("units", T.DoubleType()),
    T.StructField("price", T.DoubleType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType())])
FLOW_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_count", T.LongType()), T.StructField("total_amount", T.DoubleType())])

_KEY = ["file_id", "line_no"]


def read_landed_transactions(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    """Streaming read of landed transaction files (parquet, raw text schema)."""
    return (spark.readStream.schema(RAW_SCHEMAS["investor_transactions"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def _stored_keys(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                 schema: T.StructType) -> DataFrame:
    """(file_id, line_no) already stored under ``root`` by other batches, for the
    batch's file ids only."""
    stored = read_batches(spark, root, schema).where(F.col(BATCH) != batch_id)
    stored = stored.join(batch.select("file_id").distinct(), "file_id", "left_semi")
    return stored.select(*_KEY)


def merge_transaction_batch(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Append the batch's new clean lines and rejects under ``store``; return the
    new clean lines (read back from the store, so callers reuse the written rows).

    Lines are parsed once, into a table that is emptied when both are stored.
    """
    spark = batch.sparkSession
    lines_root, rejects_root = f"{store}/lines", f"{store}/rejects"
    work = fresh_work_dir(spark, "transaction-lines")
    parsed = transaction_lines(batch)
    parsed.write.parquet(work)
    lines = spark.read.schema(parsed.schema).parquet(work)
    kept, rejected = lines.where("reason IS NULL"), lines.where("reason IS NOT NULL")
    seen = _stored_keys(spark, lines_root, lines, batch_id, CLEAN_SCHEMA)
    write_batch(kept.join(seen, _KEY, "left_anti").select(*CLEAN_COLUMNS), lines_root, batch_id)
    quarantined = _stored_keys(spark, rejects_root, rejected, batch_id, REJECT_SCHEMA)
    write_batch(rejected.select(*_KEY, "reason").join(quarantined, _KEY, "left_anti"), rejects_root, batch_id)
    spark.createDataFrame([], parsed.schema).write.mode("overwrite").parquet(work)
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{lines_root}/{BATCH}={batch_id}")


def stored_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned transaction table built by the stream."""
    return read_batches(spark, f"{store}/lines", CLEAN_SCHEMA).drop(BATCH)


def stored_transaction_rejects(spark: SparkSession, store: str) -> DataFrame:
    """The quarantine built by the stream: (file_id, line_no, reason)."""
    return read_batches(spark, f"{store}/rejects", REJECT_SCHEMA).drop(BATCH)


def monthly_flows(clean: DataFrame) -> DataFrame:
    """Count and amount per (year, month, transaction type) of cleaned lines."""
    d = F.col("transaction_date")
    return clean.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"))


def merge_flow_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Add the batch's new lines to the flows: snapshot N = snapshot before N + delta."""
    spark = batch.sparkSession
    new = merge_transaction_batch(batch, batch_id, store)
    previous = read_snapshot(spark, f"{store}/flows", FLOW_SCHEMA, before=batch_id)
    combined = (previous.unionByName(monthly_flows(new))
                .groupBy("year", "month", "transaction_type")
                .agg(F.sum("transaction_count").alias("transaction_count"),
                     F.sum("total_amount").alias("total_amount")))
    write_batch(combined.coalesce(1), f"{store}/flows", batch_id)


def stored_monthly_flows(spark: SparkSession, store: str) -> DataFrame:
    """The newest monthly flows snapshot."""
    return read_snapshot(spark, f"{store}/flows", FLOW_SCHEMA)


def _run(stream: DataFrame, merge, store: str, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(lambda df, bid: merge(df, bid, store))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_transactions_to_fact(spark: SparkSession, landing: str, store: str, checkpoint: str,
                                files_per_trigger: int = 64) -> DataFrame:
    """Process every landed transaction file not yet processed, then return the
    stored clean table. Rerunning with the same checkpoint resumes where it stopped."""
    _run(read_landed_transactions(spark, landing, files_per_trigger), merge_transaction_batch,
         store, checkpoint)
    return stored_transactions(spark, store)


def stream_monthly_flows(spark: SparkSession, landing: str, store: str, checkpoint: str,
                         files_per_trigger: int = 64) -> DataFrame:
    """Process every landed transaction file not yet processed into the monthly
    flows, then return the newest snapshot."""
    _run(read_landed_transactions(spark, landing, files_per_trigger), merge_flow_batch,
         store, checkpoint)
    return stored_monthly_flows(spark, store)
