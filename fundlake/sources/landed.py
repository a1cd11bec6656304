"""Landed CSV files: parse file text into records and cells, catalogue and profile them.

The landing table holds one row per file (path, text). Files are split into
records and fields in parallel, each in its own row; roles, shapes and cells are
then array expressions on that row. One unreadable file only changes its own
status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import na_to_null
from fundlake.sources.csv_text import split_files

ROLE_NAMES = {
    "fund_master": ("fund_master", "fund master", "fundmaster"),
    "nav_history": ("nav_history", "nav history", "navhistory"),
}

UNREADABLE, EMPTY, OK = "unreadable", "empty", "ok"


def dataset_name(path: Column) -> Column:
    """File name without folders and without the '.csv' suffix."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.csv$", "")


def dataset_role(dataset: Column) -> Column:
    low = F.lower(dataset)
    return (F.when(low.isin(*ROLE_NAMES["fund_master"]), F.lit("fund_master"))
            .when(low.isin(*ROLE_NAMES["nav_history"]), F.lit("nav_history"))
            .otherwise(F.lit("other")))


def parse_landed_files(landed: DataFrame) -> DataFrame:
    """One row per landed file with its parse.

    Columns: file_id, path, landed_at, dataset, role, status (ok, empty, unreadable),
    header (fields as written, unquoted), rows (data records, each padded with
    nulls to the header width, missing-value tokens as null), n_columns and
    n_records (null when unreadable).

    Each file is split by itself, so a file that breaks the format changes
    nothing but its own row.
    """
    texts = landed.select(
        "file_id", "path", "landed_at", dataset_name(F.col("path")).alias("dataset"),
        F.coalesce(F.regexp_replace("content", r"(?U)\s+", "") == "", F.lit(True)).alias("_blank"), "content")
    parsed = texts.mapInArrow(split_files, "file_id bigint, path string, landed_at timestamp_ntz, "
                              "dataset string, _blank boolean, "
                              "_recs array<array<string>>")
    shaped = parsed.select(
        "file_id", "path", "landed_at", "dataset", "_blank", F.get(F.col("_recs"), 0).alias("_hdr"),
        F.size("_recs").alias("_n"),
        F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_data"))
    width = F.size("_hdr")
    widest = F.coalesce(F.array_max(F.transform("_data", lambda r: F.size(r))), F.lit(0))
    status = (F.when(F.col("_blank") | (F.col("_n") == 0) | (widest > width), F.lit(UNREADABLE))
              .when(F.col("_n") == 1, F.lit(EMPTY)).otherwise(F.lit(OK)))
    flagged = shaped.select("file_id", "path", "landed_at", "dataset", "_hdr", "_data", width.alias("_w"),
                            status.alias("status"))
    padded = F.transform("_data", lambda r: F.transform(
        F.array_repeat(F.lit(0), F.col("_w")), lambda _, i: na_to_null(F.get(r, i))))
    readable = F.col("status") != UNREADABLE
    return flagged.select(
        "file_id", "path", "landed_at", "dataset", dataset_role(F.col("dataset")).alias("role"), "status",
        F.when(readable, F.col("_hdr")).alias("header"),
        F.when(readable, padded).alias("rows"),
        F.when(readable, F.col("_w")).cast("int").alias("n_columns"),
        F.when(readable, F.size("_data")).cast("long").alias("n_records"))


def csv_catalog(landed: DataFrame) -> DataFrame:
    """Dataset name, role, readability, width and record count per landed file."""
    return parse_landed_files(landed).select(
        "file_id", "path", "dataset", "role", "status", "n_columns", "n_records")


def csv_scan(landed: DataFrame) -> DataFrame:
    """One row per cell of every data record of every readable file.

    record_no counts data records from 1; column_no is 1-based; header is that
    position's header field; value is null when empty or a missing-value token.
    """
    files = parse_landed_files(landed).where(F.col("status") != UNREADABLE)
    recs = files.select("file_id", "header", F.posexplode("rows").alias("pos", "rec"))
    cells = recs.select(
        "file_id", (F.col("pos") + 1).cast("long").alias("record_no"),
        F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("rec").alias("v"))).alias("cpos", "cell"))
    return cells.select("file_id", "record_no", (F.col("cpos") + 1).cast("int").alias("column_no"),
                        F.col("cell.h").alias("header"), F.col("cell.v").alias("value"))


def profile_shape(landed: DataFrame) -> DataFrame:
    """Records, columns, emptiness and repeated header names of each readable file."""
    files = parse_landed_files(landed).where(F.col("status") != UNREADABLE)
    return files.select(
        "file_id", "dataset", F.col("n_records").alias("n_rows"), "n_columns",
        (F.col("n_records") == 0).alias("empty"),
        (F.size(F.array_distinct("header")) < F.size("header")).alias("repeated_headers"))


# ------------------------------------------------------------------ column roles

def _norm_header(h: Column) -> Column:
    return F.trim(F.translate(F.lower(h), "_-", "  "))


# Role, canonical name, then keywords in order (normalised: '_' and '-' read as spaces).
NAV_ROLES = (
    ("code", "amfi code", ("amfi", "scheme code", "scheme code", "code")),
    ("date", "date", ("date",)),
    ("nav", "nav", ("nav", "nav value", "net asset value")),
)


def role_positions(header: Column, roles=NAV_ROLES) -> Column:
    """Array of the 1-based position of the header that plays each role, null where none does.

    Roles choose in order and never take a header that an earlier one has: first one equal
    to the canonical name or a keyword, failing that one that contains a keyword.
    """
    names = F.transform(header, _norm_header)
    wanted = F.array(*[F.struct(F.array(*map(F.lit, (canonical, *keywords))).alias("equal"),
                                F.array(*map(F.lit, keywords)).cast("array<string>").alias("within"))
                       for _, canonical, keywords in roles])

    def choose(taken: Column, role: Column) -> Column:
        def rank(name: Column, i: Column) -> Column:
            equal = F.array_position(role["equal"], name)
            within = F.array_position(F.transform(role["within"], lambda word: name.contains(word)), True)
            free = ~F.coalesce(F.array_contains(taken, i + 1), F.lit(False))
            place = F.when(equal > 0, equal).when(within > 0, within + F.size(role["equal"]))
            return F.struct(F.when(free, place).alias("place"), (i + 1).alias("i"))

        fit = F.filter(F.transform(names, rank), lambda x: x["place"].isNotNull())
        return F.concat(taken, F.array(F.array_min(fit)["i"]))

    return F.aggregate(wanted, F.array().cast("array<int>"), choose)


def conform_columns(landed: DataFrame) -> DataFrame:
    """Header chosen for the code, date and NAV roles of each readable NAV file;
    ``missing`` marks a role no header plays."""
    files = parse_landed_files(landed).where(
        (F.col("role") == "nav_history") & (F.col("status") != UNREADABLE))
    rows = F.arrays_zip(F.array(*[F.lit(role) for role, _, _ in NAV_ROLES]).alias("role"),
                        role_positions(F.col("header")).alias("idx"))
    exploded = files.select("file_id", "header", F.inline(rows))
    header = F.when(F.col("idx").isNotNull(), F.element_at("header", F.col("idx")))
    return exploded.select("file_id", "role", header.alias("header"),
                           F.col("idx").isNull().alias("missing"))
