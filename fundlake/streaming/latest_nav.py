"""Stream of NAV payloads keeping a latest-NAV table per fund current.

Each micro-batch is validated exactly as the batch validator does it; payloads
that are not ok are quarantined with their status. Every ok payload yields its
best usable entry; the stored table keeps, per fund, the candidate with the
greatest (date, fetched_at, fetch_id). That order is total and the merge is a
max, so the result does not depend on arrival order or batch sizes, and a
replayed batch (same candidates) changes nothing.

The stored table has one row per fund (dimension-sized); each batch writes a
new snapshot folder keyed by the batch id, so a reader always sees a complete
table and a failed batch leaves the previous snapshot in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.schemas import RAW_SCHEMAS
from fundlake.sources.payloads import OK, payload_latest_entries
from fundlake.streaming.store import read_batches, read_snapshot, write_batch, BATCH

STATE_SCHEMA = T.StructType([
    T.StructField("amfi_code", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("nav", T.DoubleType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("scheme_code", T.StringType()),
    T.StructField("status", T.StringType())])


def read_landed_payloads(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    """Streaming read of landed payload files (parquet, raw schema)."""
    return (spark.readStream.schema(RAW_SCHEMAS["nav_payloads"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def newest_per_fund(candidates: DataFrame) -> DataFrame:
    """Per fund, the candidate with the greatest (date, fetched_at, fetch_id)."""
    best = F.max_by(F.struct(*STATE_SCHEMA.fieldNames()[1:]), F.struct("date", "fetched_at", "fetch_id"))
    return candidates.groupBy("amfi_code").agg(best.alias("b")).select("amfi_code", "b.*")


def merge_payload_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Quarantine the batch's bad payloads and fold its entries into a new snapshot."""
    spark = batch.sparkSession
    entries = payload_latest_entries(batch).persist()
    try:
        write_batch(entries.where(F.col("status") != OK).select(*QUARANTINE_SCHEMA.fieldNames()),
                    f"{store}/quarantine", batch_id)
        candidates = entries.where(F.col("best").isNotNull()).select(
            "amfi_code", F.col("best.date").alias("date"), F.col("best.nav").alias("nav"),
            "fetched_at", "fetch_id")
        previous = read_snapshot(spark, f"{store}/latest", STATE_SCHEMA, before=batch_id)
        write_batch(newest_per_fund(previous.unionByName(candidates)), f"{store}/latest", batch_id)
    finally:
        entries.unpersist()


def stored_latest_nav(spark: SparkSession, store: str) -> DataFrame:
    """The newest latest-NAV snapshot: amfi_code, date, nav."""
    return read_snapshot(spark, f"{store}/latest", STATE_SCHEMA).select("amfi_code", "date", "nav")


def stored_payload_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Payloads the stream set aside: fetch_id, scheme_code, status."""
    return read_batches(spark, f"{store}/quarantine", QUARANTINE_SCHEMA).drop(BATCH)


def stream_latest_nav(spark: SparkSession, landing: str, store: str, checkpoint: str,
                      files_per_trigger: int = 64) -> DataFrame:
    """Process every landed payload file not yet processed, then return the stored
    latest NAV per fund. Rerunning with the same checkpoint resumes where it stopped."""
    query = (read_landed_payloads(spark, landing, files_per_trigger).writeStream
             .foreachBatch(lambda df, bid: merge_payload_batch(df, bid, store))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_latest_nav(spark, store)
