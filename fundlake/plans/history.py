"""Versioned fund master (slowly changing dimension, type 2).

A code gets a new version at its first master line and at every later line
whose attributes differ from the version in force (null equals null). Batch
and incremental forms give the same table: the incremental merge treats the
stored current version as the line just before the new file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code
from fundlake.schemas import MASTER_ATTRIBUTES
from fundlake.streaming.store import latest_batch, read_snapshot, write_batch

HISTORY_COLUMNS = ("amfi_code", "version", *MASTER_ATTRIBUTES, "valid_from_file", "valid_to_file",
                   "is_current")
HISTORY_SCHEMA = ", ".join(["amfi_code string", "version int", *[f"{c} string" for c in MASTER_ATTRIBUTES],
                            "valid_from_file bigint", "valid_to_file bigint", "is_current boolean"])
MERGED_SCHEMA = "last_file_id bigint"


def master_lines(master: DataFrame) -> DataFrame:
    """Distinct master lines with a trimmed non-empty code."""
    return (master.select("file_id", "line_no", clean_code("amfi_code").alias("amfi_code"),
                          *MASTER_ATTRIBUTES).distinct()
            .where(F.col("amfi_code").isNotNull()))


def _version_starts(lines: DataFrame) -> DataFrame:
    """Lines that start a version: the first of a code, or attributes that differ
    (null-safe) from the previous line of the same code in file order.

    The comparison is split by (code, file): inside a file each line meets the
    line before it, and a file's first line meets the last line of the code's
    previous file, found from one summary row per (code, file). No window holds
    more than one file's lines of one code, so a code present on a large share of
    all lines is spread over its files.
    """
    attrs = F.struct(*MASTER_ATTRIBUTES)
    in_file = Window.partitionBy("amfi_code", "file_id").orderBy("line_no")
    tagged = lines.withColumn("_a", attrs).withColumn("_prev", F.lag("_a").over(in_file))
    files = tagged.groupBy("amfi_code", "file_id").agg(
        F.min("line_no").alias("_first_line"), F.max_by("_a", "line_no").alias("_last"))
    by_file = Window.partitionBy("amfi_code").orderBy("file_id")
    files = files.select("amfi_code", "file_id", "_first_line",
                         F.lag("_last").over(by_file).alias("_prev_file_last"))
    joined = tagged.join(files, ["amfi_code", "file_id"])
    prev = F.when(F.col("line_no") == F.col("_first_line"), F.col("_prev_file_last")).otherwise(F.col("_prev"))
    start = prev.isNull() | ~prev.eqNullSafe(F.col("_a"))
    return joined.where(start).drop("_a", "_prev", "_first_line", "_prev_file_last")


def _close_versions(starts: DataFrame, version_offset: DataFrame | None = None) -> DataFrame:
    w = Window.partitionBy("amfi_code").orderBy("file_id", "line_no")
    out = (starts.withColumn("version", F.row_number().over(w))
           .withColumn("valid_to_file", F.lead("file_id").over(w))
           .withColumn("is_current", F.lead("file_id").over(w).isNull()))
    if version_offset is not None:
        out = (out.join(version_offset, "amfi_code", "left")
               .withColumn("version", F.col("version") + F.coalesce("_v0", F.lit(0))))
    return out.select("amfi_code", F.col("version").cast("int"), *MASTER_ATTRIBUTES,
                      F.col("file_id").alias("valid_from_file"), "valid_to_file", "is_current")


def dim_fund_history(master: DataFrame) -> DataFrame:
    """Full history computed from every master line at once."""
    return _close_versions(_version_starts(master_lines(master)))


def merge_master_file(history: DataFrame, new_master_lines: DataFrame) -> DataFrame:
    """Merge lines of newer master files into a stored history.

    The current version of each code acts as the line just before the new
    ones; unchanged repeats start nothing, changed attributes close the current
    version (``valid_to_file``) and append new versions. Lines from files at or
    before a code's current ``valid_from_file`` never reopen history, so
    re-merging an already merged file changes nothing.
    """
    lines = master_lines(new_master_lines)
    current = history.where("is_current")
    fresh = (lines.join(current.select("amfi_code", F.col("valid_from_file").alias("_cur_file")),
                        "amfi_code", "left")
             .where(F.col("_cur_file").isNull() | (F.col("file_id") > F.col("_cur_file")))
             .drop("_cur_file"))
    seed = current.select("amfi_code", F.col("valid_from_file").alias("file_id"),
                          F.lit(-1).cast("long").alias("line_no"), *MASTER_ATTRIBUTES)
    starts = _version_starts(seed.unionByName(fresh))
    # The seed row is the version in force; only later starts are new versions.
    new_starts = starts.where(F.col("line_no") != -1)
    offset = current.select("amfi_code", (F.col("version") - 1).alias("_v0"))
    merged_current = seed.join(new_starts.select("amfi_code").distinct(), "amfi_code", "left_semi")
    renumbered = _close_versions(
        merged_current.unionByName(new_starts), offset)
    touched = renumbered.select("amfi_code").distinct()
    untouched = history.join(touched, "amfi_code", "left_anti")
    old_closed = history.join(touched, "amfi_code", "left_semi").where(~F.col("is_current"))
    return untouched.unionByName(old_closed).unionByName(renumbered.select(*HISTORY_COLUMNS))


def stored_fund_history(spark: SparkSession, store: str) -> DataFrame:
    """The history as of the newest commit."""
    return read_snapshot(spark, f"{store}/history", HISTORY_SCHEMA)


def merge_new_master_files(spark: SparkSession, master: DataFrame, store: str, files_per_commit: int = 100) -> DataFrame:
    """Merge the master files not yet merged into the history under ``store``, and return it.

    Files are taken in ascending id, so many per commit. The history is written
    before the marker that names its last file; a run that breaks off in between
    merges the same files again, to the same result.
    """
    while True:
        commit = latest_batch(spark, f"{store}/merged")
        merged = None if commit is None else read_snapshot(spark, f"{store}/merged", MERGED_SCHEMA).first()["last_file_id"]
        pending = master if merged is None else master.where(F.col("file_id") > merged)
        last = (pending.select("file_id").distinct().orderBy("file_id").limit(files_per_commit)
                .agg(F.max("file_id")).first()[0])
        if last is None:
            return stored_fund_history(spark, store)
        number = 0 if commit is None else commit + 1
        history = read_snapshot(spark, f"{store}/history", HISTORY_SCHEMA, before=number)
        write_batch(merge_master_file(history, pending.where(F.col("file_id") <= last)), f"{store}/history", number)
        write_batch(spark.createDataFrame([(last,)], MERGED_SCHEMA), f"{store}/merged", number)
