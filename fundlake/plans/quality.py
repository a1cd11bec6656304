"""Data-quality summary of the landing folder, as numbered text lines.

Per landed file (ascending path order): a read failure, or the file's
anomalies (empty, repeated header names, columns with missing cells, duplicate
records). Then fund-master notes: distinct scheme codes of the last readable
master file and how many of them the last readable NAV file lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import strip_ws
from fundlake.operators.ids import with_row_ids
from fundlake.sources.landed import NAV_ROLES, UNREADABLE, parse_landed_files, role_positions

NO_MASTER = "fund_master dataset not found; expected file name like fund_master.csv."
NO_MASTER_CODE = "Could not detect an AMFI/scheme code column in fund_master."
NO_NAV_CODE = "Could not detect a scheme code column in nav_history for validation."
ALL_PRESENT = "All AMFI codes in fund_master exist in nav_history."


def _file_line(f: DataFrame) -> Column:
    rows, header, width = F.col("rows"), F.col("header"), F.col("n_columns")
    missing_idx = F.filter(F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
                           lambda i: F.exists(rows, lambda r: F.get(r, i - 1).isNull()))
    missing_idx = F.when(width > 0, missing_idx).otherwise(F.array().cast("array<int>"))
    # As JSON text, in which missing and empty differ, records compare by hash instead of pair by pair.
    dups = F.size(rows) - F.size(F.array_distinct(F.transform(rows, lambda r: F.to_json(r))))
    anomalies = F.filter(F.array(
        F.when(F.col("n_records") == 0, F.lit("Empty dataset")),
        F.when(F.size(F.array_distinct(header)) < F.size(header), F.lit("Duplicate column names detected")),
        F.when(F.size(missing_idx) > 0, F.concat(
            F.lit("Missing values present in "), F.size(missing_idx).cast("string"), F.lit(" column(s): "),
            F.array_join(F.transform(missing_idx, lambda i: F.element_at(header, i)), ", "))),
        F.when(dups > 0, F.concat(dups.cast("string"), F.lit(" duplicate row(s)")))),
        lambda a: a.isNotNull())
    readable_line = F.when(F.size(anomalies) > 0,
                           F.concat(F.col("dataset"), F.lit(": "), F.array_join(anomalies, ", "))
                           ).otherwise(F.concat(F.col("dataset"), F.lit(": no obvious anomalies detected.")))
    return F.when(F.col("status") == UNREADABLE,
                  F.concat(F.lit("Failed to read "), F.col("dataset"), F.lit(".csv"))).otherwise(readable_line)


def ingest_quality_summary(landed: DataFrame) -> DataFrame:
    """Numbered summary lines (line_no from 1, line)."""
    files = parse_landed_files(landed)
    file_lines = files.select(F.lit(0).alias("_grp"), F.struct("path", "file_id").alias("_ord"),
                              _file_line(files).alias("line"))

    readable = files.where(F.col("status") != UNREADABLE)
    last = (readable.where(F.col("role").isin("fund_master", "nav_history")).groupBy("role")
            .agg(F.max(F.struct("path", "file_id"))["file_id"].alias("file_id")))
    picked = readable.join(last, ["role", "file_id"], "left_semi").select("role", "header", "rows")
    code_idx = role_positions(F.col("header"), NAV_ROLES[:1])[0]
    picked = picked.withColumn("_ci", code_idx)
    codes = (picked.where(F.col("_ci").isNotNull())
             .select("role", F.explode("rows").alias("r"), "_ci")
             .select("role", F.element_at("r", F.col("_ci")).alias("c"))
             .select("role", F.when(strip_ws("c") != "", strip_ws("c")).alias("code"))
             .where(F.col("code").isNotNull()).distinct())
    per_code = codes.groupBy("code").agg(
        F.max(F.col("role") == "fund_master").alias("in_m"),
        F.max(F.col("role") == "nav_history").alias("in_n"))
    null_i = F.lit(None).cast("long")
    null_b = F.lit(None).cast("boolean")
    flags = picked.agg(
        F.max(F.col("role") == "fund_master").alias("has_m"),
        F.max((F.col("role") == "fund_master") & F.col("_ci").isNotNull()).alias("m_code"),
        F.max(F.col("role") == "nav_history").alias("has_n"),
        F.max((F.col("role") == "nav_history") & F.col("_ci").isNotNull()).alias("n_code"),
        null_i.alias("n_codes"), null_i.alias("n_missing"))
    counts = per_code.agg(
        null_b.alias("has_m"), null_b.alias("m_code"), null_b.alias("has_n"), null_b.alias("n_code"),
        F.count_if(F.col("in_m")).cast("long").alias("n_codes"),
        F.count_if(F.col("in_m") & ~F.col("in_n")).cast("long").alias("n_missing"))
    one = flags.unionByName(counts).agg(*[F.max(c).alias(c) for c in
                                         ("has_m", "m_code", "has_n", "n_code", "n_codes", "n_missing")])
    has_m, m_code = F.coalesce("has_m", F.lit(False)), F.coalesce("m_code", F.lit(False))
    has_n, n_code = F.coalesce("has_n", F.lit(False)), F.coalesce("n_code", F.lit(False))
    n_codes, n_missing = F.coalesce("n_codes", F.lit(0)), F.coalesce("n_missing", F.lit(0))
    notes = F.filter(F.array(
        F.when(~has_m, F.lit(NO_MASTER)),
        F.when(has_m & ~m_code, F.lit(NO_MASTER_CODE)),
        F.when(has_m & m_code, F.concat(F.lit("Detected "), n_codes.cast("string"),
                                        F.lit(" unique AMFI/scheme codes in fund_master."))),
        F.when(has_m & m_code & has_n & ~n_code, F.lit(NO_NAV_CODE)),
        F.when(has_m & m_code & has_n & n_code & (n_missing > 0), F.concat(
            n_missing.cast("string"), F.lit(" AMFI codes from fund_master are missing in nav_history."))),
        F.when(has_m & m_code & has_n & n_code & (n_missing == 0), F.lit(ALL_PRESENT))),
        lambda x: x.isNotNull())
    note_lines = one.select(F.posexplode(notes).alias("p", "line")).select(
        F.lit(1).alias("_grp"), F.struct(F.lit("").alias("path"), F.col("p").cast("long").alias("file_id")
                                         ).alias("_ord"), "line")
    both = file_lines.unionByName(note_lines)
    numbered = with_row_ids(both, "line_no", order_by=["_grp", "_ord"])
    return numbered.select(F.col("line_no").cast("int"), "line")


def write_summary(lines: DataFrame, path: str) -> None:
    """Write the summary as one text file, lines in order."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
