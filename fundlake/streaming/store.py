"""Idempotent stores for incremental and streaming jobs.

Every write is keyed by the micro-batch (or commit) that produced it and lands in
its own ``batch_id=N`` folder with ``mode("overwrite")``. Replaying a batch after a
failure rewrites the same folder with the same rows, so a sink driven by
``foreachBatch`` (at-least-once) ends exactly-once. Readers take the folders of
all batches (appended tables) or the greatest batch's folder (snapshots).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundlake.session import is_missing

BATCH = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) one batch's rows under ``root``."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches of an appended table with their ``batch_id``; empty if none yet."""
    full = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return spark.createDataFrame([], full).limit(0)  # known to be empty, so that joins with it fall away


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Greatest batch id written under ``root`` (below ``before`` when given).

    Rows are scanned, but only their batch id, which is in the folder names.
    """
    try:
        ids = spark.read.parquet(root).select(BATCH).distinct()
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None
    if before is not None:
        ids = ids.where(F.col(BATCH) < before)
    row = ids.agg(F.max(BATCH)).first()
    return None if row is None or row[0] is None else int(row[0])


def read_snapshot(spark: SparkSession, root: str, schema: StructType | str,
                  before: int | None = None) -> DataFrame:
    """The newest snapshot under ``root`` (older than ``before`` when given); empty if none."""
    b = latest_batch(spark, root, before)
    if b is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, b))
