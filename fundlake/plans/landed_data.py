"""Clean the data files of a landing folder, whatever their header spellings.

Each file's headers are matched to the columns that its dataset needs. The
records of all usable files then go through the same cleaners as the raw
tables, with the record's number in its file as line number. Files that can't
be used are listed, and never affect the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import NOTE_BAD_RETURNS, NOTE_OK, parse_number, strip_ws
from fundlake.operators import nav, performance, transactions
from fundlake.schemas import RETURN_COLUMNS
from fundlake.sources.landed import NAV_ROLES, UNREADABLE, parse_landed_files, role_positions

MISSING_COLUMN, LOADED, IGNORED = "missing_column", "loaded", "ignored"
OTHER = "other"


def _roles(**keywords: tuple[str, ...]) -> tuple:
    """Roles in order, each with its own name as the canonical header."""
    return tuple((role, role.replace("_", " "), words) for role, words in keywords.items())


#: Per dataset, its columns in the order in which they choose a header, with the words that mark one.
DATASET_ROLES = {
    "nav_history": NAV_ROLES,
    "investor_transactions": _roles(
        transaction_date=("date", "transaction date", "trade date"),
        amount=("amount", "transaction amount", "folio value"), transaction_type=("transaction type", "type"),
        kyc_status=("kyc",), state=("state", "region"), amfi_code=("amfi", "fund code", "scheme code", "code"),
        investor_id=("investor", "client id"), units=(), price=()),
    "scheme_performance": _roles(
        expense_ratio=("expense ratio", "expense"), amfi_code=("amfi", "scheme code", "code"), date=("date",),
        **dict.fromkeys(RETURN_COLUMNS, ()), aum=()),
    "fund_master": _roles(
        amfi_code=("amfi", "scheme code", "code"), fund_name=("fund name", "scheme name"),
        fund_house=("fund house", "asset management company", "amc"), subcategory=("sub category", "subcategory"),
        category=("category",), risk_grade=("risk grade", "risk")),
}
#: Columns without which a file is of no use.
REQUIRED = {
    "nav_history": ("code", "date", "nav"), "investor_transactions": ("transaction_date", "amount", "transaction_type"),
    "scheme_performance": ("expense_ratio",), "fund_master": ("amfi_code",),
}


def match_files(landed: DataFrame) -> DataFrame:
    """Every landed file parsed once, with its dataset, whether it can be used, and its columns' positions.

    ``dataset`` is one of those with known roles, else other. ``use`` is ignored, unreadable,
    missing_column or loaded. ``at`` maps each role to the 1-based position of its header.
    The functions below take this table; jobs that use it several times store it first.
    """
    files = parse_landed_files(landed)
    name = F.regexp_replace(F.lower("dataset"), r"\.csv$", "")
    named = F.when(F.col("role") != OTHER, F.col("role")).when(
        name.isin("investor_transactions", "scheme_performance"), name).otherwise(OTHER)
    at, complete = F.lit(None).cast("map<string,int>"), F.lit(True)
    for dataset, roles in DATASET_ROLES.items():
        here = F.col("dataset") == dataset
        found = F.map_from_arrays(F.array(*[F.lit(role) for role, _, _ in roles]), role_positions(F.col("header"), roles))
        at = F.when(here, found).otherwise(at)
        complete = F.when(here, F.forall(F.array(*map(F.lit, REQUIRED[dataset])), lambda r: F.col("at")[r].isNotNull())
                          ).otherwise(complete)
    use = (F.when(F.col("dataset") == OTHER, IGNORED).when(F.col("status") == UNREADABLE, UNREADABLE)
           .when(~complete, MISSING_COLUMN).otherwise(LOADED))
    return (files.withColumn("dataset", named).withColumn("at", at).withColumn("use", use)
            .select("file_id", "path", "landed_at", "dataset", "use", "at", "header", "rows", "n_records"))


def unusable_files(files: DataFrame, dataset: str) -> DataFrame:
    """(file_id, path, reason) of the dataset's files that give no rows: unreadable or missing_column."""
    return files.where((F.col("dataset") == dataset) & (F.col("use") != LOADED)).select(
        "file_id", "path", F.col("use").alias("reason"))


def conform_dataset_columns(files: DataFrame) -> DataFrame:
    """Header chosen for each role of the readable transaction, performance and master files.

    ``blocking`` marks a required role that no header plays.
    """
    required = F.lit(False)
    for dataset, roles in REQUIRED.items():
        required = F.when(F.col("dataset") == dataset, F.col("role").isin(*roles)).otherwise(required)
    readable = files.where(~F.col("dataset").isin(OTHER, "nav_history") & (F.col("use") != UNREADABLE))
    return readable.select("file_id", "dataset", "header", F.explode("at").alias("role", "i")).select(
        "file_id", "role", F.get("header", F.col("i") - 1).alias("header"), (required & F.col("i").isNull()).alias("blocking"))


def dataset_records(files: DataFrame, dataset: str) -> DataFrame:
    """One row per record of the dataset's usable files, with a text column per role."""
    usable = files.where((F.col("dataset") == dataset) & (F.col("use") == LOADED))
    rows = usable.select("file_id", "landed_at", "header", "at", F.posexplode("rows").alias("n", "cells"))
    return rows.select("file_id", (F.col("n") + 1).cast("long").alias("line_no"), "landed_at", "header", "at", "cells",
                       *[F.get("cells", F.col("at")[role] - 1).alias(role) for role, _, _ in DATASET_ROLES[dataset]])


def _nav_records(files: DataFrame) -> DataFrame:
    return dataset_records(files, "nav_history").withColumnsRenamed({"code": "amfi_code", "date": "nav_date"})


def clean_landed_nav(files: DataFrame) -> DataFrame:
    """Daily NAV per fund from all usable NAV files; the record landed last wins its day.

    ``file_id`` names the file of an observed day and is null on days filled in.
    """
    valid = nav.valid_nav_lines(_nav_records(files), extras=("landed_at",))
    last = F.max_by(F.struct("nav", "file_id"), F.struct("landed_at", "file_id", "line_no")).alias("k")
    kept = valid.groupBy("amfi_code", "date").agg(last).select("amfi_code", "date", "k.*")
    return nav.fill_days(kept).select("amfi_code", "date", "nav", F.when(F.col("observed"), F.col("file_id")).alias("file_id"))


def landed_nav_rejects(files: DataFrame) -> DataFrame:
    """(file_id, record_no, reason) of the NAV records that fail a rule."""
    return nav.nav_rejects(_nav_records(files)).withColumnRenamed("line_no", "record_no")


def _transaction_records(files: DataFrame) -> DataFrame:
    return dataset_records(files, "investor_transactions").drop("landed_at", "header", "at", "cells")


def clean_landed_transactions(files: DataFrame) -> DataFrame:
    """Cleaned records of all usable transaction files; equal records stay separate."""
    return transactions.clean_transactions(_transaction_records(files)).withColumnRenamed("line_no", "record_no")


def landed_transaction_rejects(files: DataFrame) -> DataFrame:
    """(file_id, record_no, reason) of the transaction records that fail a rule."""
    return transactions.transaction_rejects(_transaction_records(files)).withColumnRenamed("line_no", "record_no")


def clean_landed_performance(files: DataFrame) -> DataFrame:
    """Every record of all usable performance files; columns a file lacks are null.

    The note looks at the return columns that the file has, whatever their
    horizon: those whose header speaks of a return or a percentage.
    """
    records = dataset_records(files, "scheme_performance")
    returns = F.filter(F.arrays_zip("header", "cells", F.sequence(F.lit(1), F.size("header")).alias("i")), lambda x: (
        F.lower(x["header"]).rlike("return|%") & (x["i"] != F.col("at")["expense_ratio"])))
    bad = F.exists(returns, lambda x: parse_number(x["cells"]).isNull())
    noted = records.select("file_id", "line_no", "amfi_code", F.col("date").alias("as_of_date"), "expense_ratio",
                           *RETURN_COLUMNS, "aum", F.when(bad, NOTE_BAD_RETURNS).otherwise(NOTE_OK).alias("note"))
    clean = performance.clean_performance(noted, note=F.col("note"))
    return clean.withColumnRenamed("line_no", "record_no")


def profile_column_types(landed: DataFrame) -> DataFrame:
    """Narrowest type that fits all cells of each column of each readable file, and its missing cells."""
    files = parse_landed_files(landed).where(F.col("status") != UNREADABLE)
    heads = files.select("file_id", F.posexplode("header").alias("i", "header"))
    cells = (files.select("file_id", F.explode("rows").alias("r")).select("file_id", F.posexplode("r").alias("i", "v")))
    text = strip_ws("v")
    whole = text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("decimal(38,0)").between(-2 ** 63, 2 ** 63 - 1)
    fits = {"boolean": F.lower(text).isin("true", "false"), "bigint": F.coalesce(whole, F.lit(False)),
            "double": parse_number("v").isNotNull()}
    seen = cells.groupBy("file_id", "i").agg(
        F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("n_missing"),
        *[F.min(F.when(F.col("v").isNotNull(), fit)).alias(name) for name, fit in fits.items()])
    kind = F.when(F.coalesce("n", F.lit(0)) == 0, "void")
    for name in fits:
        kind = kind.when(F.col(name), name)
    return heads.join(seen, ["file_id", "i"], "left").select(
        "file_id", (F.col("i") + 1).cast("int").alias("column_no"), "header",
        kind.otherwise("string").alias("inferred_type"), F.coalesce("n_missing", F.lit(0)).alias("n_missing"))
