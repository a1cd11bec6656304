"""A stored warehouse that takes in newly landed files without building its facts again.

Each load folds the files that no earlier load has seen into the six tables:

* transactions and performance lines are appended;
* daily NAVs and asset values are split by bucket of funds and by year, and only the
  parts that a new line touches are written again;
* the two dimensions, small beside the facts, are written whole. ``dim_fund`` keeps which
  line each attribute came from, so a file that lands late never replaces a later one.

A row keeps its surrogate id for good. New rows get the next free ids, so a table's ids
are always 1 to its row count.

Data folders are numbered by load and written first; the load's row in ``_loads`` comes last.
A load that stops half-way is not listed, and the next one writes the same folders again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code, date_key
from fundlake.operators.ids import with_row_ids
from fundlake.operators.performance import clean_performance
from fundlake.operators.transactions import clean_transactions
from fundlake.plans.warehouse import conform_to_schema, dim_date, fact_performance, fact_transactions
from fundlake.schemas import MASTER_ATTRIBUTES, TABLE_IDS, WAREHOUSE_SCHEMAS
from fundlake.session import checkpoint_root, stored
from fundlake.streaming.nav_merge import DAY_SCHEMA, fund_bucket, last_commit, merge_nav_lines, read_parts, write_parts
from fundlake.streaming.store import BATCH, batch_folder, latest_batch, read_batches, write_batch

LINE = ("file_id", "line_no")
LOAD_SCHEMA = ("table_name string, n_added bigint, n_changed bigint, row_count bigint, "
               "parts array<struct<bucket: int, year: int, written_by: bigint>>")
_FILE_SCHEMA = "table_name string, file_id bigint"
_LINE_TYPE = "file_id: bigint, line_no: bigint"
# Stored columns beyond those of the warehouse table: where a row's values came from.
_AUM_SCHEMA = f"aum_id bigint, amfi_code string, date_id int, latest struct<{_LINE_TYPE}, aum_value: double>"
_FUND_SCHEMA = (f"fund_id bigint, amfi_code string, "
                f"listed struct<{_LINE_TYPE}, {', '.join(f'{c}: string' for c in MASTER_ATTRIBUTES)}>, "
                f"charged struct<date_id: int, {_LINE_TYPE}, expense_ratio: double>, "
                f"held struct<date_id: int, {_LINE_TYPE}, aum: double>")
_APPENDED = ("fact_transactions", "fact_performance")
Parts = dict[tuple[int, int], int]


@dataclass(frozen=True)
class Load:
    """A finished load: its number, each table's row count and which load wrote each part of it."""

    number: int
    row_count: dict[str, int]
    parts: dict[str, Parts]


def last_load(spark: SparkSession, store: str) -> Load:
    """The newest finished load; number -1 and no rows if there is none."""
    number = latest_batch(spark, f"{store}/_loads")
    if number is None:
        return Load(-1, dict.fromkeys(WAREHOUSE_SCHEMAS, 0), {name: {} for name in WAREHOUSE_SCHEMAS})
    rows = spark.read.schema(LOAD_SCHEMA).parquet(batch_folder(f"{store}/_loads", number)).collect()
    return Load(number, {r.table_name: r.row_count for r in rows},
                {r.table_name: {(p.bucket, p.year): p.written_by for p in r.parts or ()} for r in rows})


def _stored(spark: SparkSession, store: str, name: str, load: Load) -> DataFrame:
    """A table as it is stored, as of ``load``."""
    if name in _APPENDED:
        loads = [batch_folder(f"{store}/{name}", n) for n in range(load.number + 1)]
        return spark.read.parquet(*loads) if loads else spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
    if name in ("fact_nav", "fact_aum"):
        return read_parts(spark, store, name, load.parts[name], _AUM_SCHEMA if name == "fact_aum" else WAREHOUSE_SCHEMAS[name])
    schema = _FUND_SCHEMA if name == "dim_fund" else WAREHOUSE_SCHEMAS[name]
    if load.number < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(f"{store}/{name}", load.number))


def _values(name: str) -> list[Column]:
    """Columns of a warehouse table beside its ids, from its stored form."""
    if name == "dim_fund":
        return [*[F.col(f"listed.{c}").alias(c) for c in MASTER_ATTRIBUTES], F.col("charged.expense_ratio"), F.col("held.aum")]
    if name == "fact_aum":
        return [F.col("latest.aum_value")]
    return [F.col(c) for c in ("nav", "source")]


def refreshed_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A warehouse table as of the newest finished load."""
    stored = _stored(spark, store, name, last_load(spark, store))
    if name in ("dim_fund", "fact_aum"):
        stored = stored.select("*", *_values(name))
    return conform_to_schema(stored, name)


def refresh_report(spark: SparkSession, store: str) -> DataFrame:
    """(load, table_name, n_added, n_changed, row_count) of every finished load, numbered from 1."""
    loads = read_batches(spark, f"{store}/_loads", spark.createDataFrame([], LOAD_SCHEMA).schema)
    return loads.select((F.col(BATCH) + 1).cast("int").alias("load"), "table_name", "n_added", "n_changed", "row_count")


def _keep_ids(now: DataFrame, before: DataFrame, name: str, keys: list[str], count: int) -> tuple[DataFrame, int, int]:
    """Rows of ``now`` with the ids they had ``before``, or else ids from ``count`` + 1; and how many are new or changed.

    ``now`` holds every key of ``before``.
    """
    row_id = TABLE_IDS[name]
    had = before.select(*keys, row_id, F.struct(*_values(name)).alias("_had"))
    both = stored(now.join(had, keys, "left").withColumn("_has", F.struct(*_values(name))), "kept-ids")
    new = F.col(row_id).isNull()
    n = both.agg(F.count_if(new).alias("added"), F.count_if(~new & ~F.col("_has").eqNullSafe(F.col("_had"))).alias("changed")).first()
    fresh = with_row_ids(both.where(new).select(*now.columns), row_id).withColumn(row_id, F.col(row_id) + count)
    return both.where(~new).select(row_id, *now.columns).unionByName(fresh), n.added, n.changed


def _append(rows: DataFrame, store: str, name: str, number: int, count: int) -> int:
    """Write new lines as load ``number`` of an appended table; returns how many."""
    row_id = TABLE_IDS[name]
    write_batch(with_row_ids(rows, row_id).withColumn(row_id, F.col(row_id) + count), f"{store}/{name}", number)
    return rows.sparkSession.read.parquet(batch_folder(f"{store}/{name}", number)).count()


def _refresh_nav(lines: DataFrame, store: str, number: int, last: Load) -> tuple[int, int, Parts]:
    """Merge NAV lines into the clean daily table, then give the days of its new parts their ids."""
    spark = lines.sparkSession
    merge_nav_lines(lines, f"{store}/clean_nav", number, last_commit(spark, f"{store}/clean_nav", before=number))
    merged = last_commit(spark, f"{store}/clean_nav", before=number + 1).parts
    touched = {part: by for part, by in merged.items() if by == number and part[1]}
    if not touched:
        return 0, 0, last.parts["fact_nav"]
    days = read_parts(spark, f"{store}/clean_nav", "days", touched, DAY_SCHEMA).select(
        "amfi_code", date_key("date").alias("date_id"), "nav", "source")
    had = {part: by for part, by in last.parts["fact_nav"].items() if part in touched}
    rows, added, changed = _keep_ids(days, read_parts(spark, store, "fact_nav", had, WAREHOUSE_SCHEMAS["fact_nav"]),
                                     "fact_nav", ["amfi_code", "date_id"], last.row_count["fact_nav"])
    write_parts(rows, _year(), store, "fact_nav", number)
    return added, changed, {**last.parts["fact_nav"], **touched}


def _year() -> Column:
    return F.floor(F.col("date_id") / 10000).cast("int")


def _refresh_aum(snapshots: DataFrame, store: str, number: int, last: Load) -> tuple[int, int, Parts]:
    """Fold the asset values of new performance lines into their parts; the line last in file order counts."""
    spark = snapshots.sparkSession
    keys = ["amfi_code", "date_id"]
    new = snapshots.where("aum IS NOT NULL AND amfi_code IS NOT NULL AND date_id IS NOT NULL").select(
        *keys, F.struct(*LINE, F.col("aum").alias("aum_value")).alias("latest"))
    touched = {(r[0], r[1]): number for r in new.select(fund_bucket(), _year()).distinct().collect()}
    if not touched:
        return 0, 0, last.parts["fact_aum"]
    had = {part: by for part, by in last.parts["fact_aum"].items() if part in touched}
    before = read_parts(spark, store, "fact_aum", had, _AUM_SCHEMA)
    now = before.drop("aum_id").unionByName(new).groupBy(*keys).agg(F.max("latest").alias("latest"))
    rows, added, changed = _keep_ids(now, before, "fact_aum", keys, last.row_count["fact_aum"])
    write_parts(rows, _year(), store, "fact_aum", number)
    return added, changed, {**last.parts["fact_aum"], **touched}


def _refresh_funds(master: DataFrame, snapshots: DataFrame, codes: DataFrame, store: str, number: int,
                   last: Load) -> tuple[int, int]:
    """Fold new master and performance lines, and codes that only facts have, into the fund dimension."""
    before = _stored(master.sparkSession, store, "dim_fund", last)
    listed = master.select(clean_code("amfi_code").alias("amfi_code"), F.struct(*LINE, *MASTER_ATTRIBUTES).alias("listed"))
    dated = snapshots.where("date_id IS NOT NULL").select("amfi_code", *[
        F.when(F.col(value).isNotNull(), F.struct("date_id", *LINE, value)).alias(name)
        for name, value in (("charged", "expense_ratio"), ("held", "aum"))])
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [before.drop("fund_id"), listed, dated, codes])
    # Each value is led by its line's place, so the greatest one is the newest.
    now = lines.where("amfi_code IS NOT NULL").groupBy("amfi_code").agg(
        *[F.max(c).alias(c) for c in ("listed", "charged", "held")])
    rows, added, changed = _keep_ids(now, before, "dim_fund", ["amfi_code"], last.row_count["dim_fund"])
    write_batch(rows, f"{store}/dim_fund", number)
    return added, changed


def _refresh_dates(date_ids: DataFrame, store: str, number: int, last: Load) -> int:
    """Stretch the date dimension over the dates of new facts; returns how many days that adds."""
    spark = date_ids.sparkSession
    known = _stored(spark, store, "dim_date", last).select("date_id")
    days = known.union(date_ids).select(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("date"))
    write_batch(conform_to_schema(dim_date(days), "dim_date"), f"{store}/dim_date", number)
    return spark.read.parquet(batch_folder(f"{store}/dim_date", number)).count() - last.row_count["dim_date"]


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], store: str) -> None:
    """Fold the files of the raw fund tables that are not in the warehouse yet into it, as one load.

    Files count as whole: one that an earlier load took in adds nothing, whichever
    lines are passed. A load without new files changes no table.
    """
    checkpoint_root(spark)
    last = last_load(spark, store)
    number = last.number + 1
    seen = read_batches(spark, f"{store}/files", spark.createDataFrame([], _FILE_SCHEMA).schema).where(F.col(BATCH) < number)
    new = {name: df.join(seen.where(F.col("table_name") == name).select("file_id"), "file_id", "left_anti").select(*df.columns)
           for name, df in raw.items()}

    added, changed, parts = {}, dict.fromkeys(WAREHOUSE_SCHEMAS, 0), dict.fromkeys(WAREHOUSE_SCHEMAS)
    for name, rows in (
            ("fact_transactions", fact_transactions(clean_transactions(new["investor_transactions"]), False, LINE)),
            ("fact_performance", fact_performance(clean_performance(new["scheme_performance"]), False, LINE))):
        added[name] = _append(rows, store, name, number, last.row_count[name])
    trades, snapshots = (spark.read.parquet(batch_folder(f"{store}/{name}", number)) for name in _APPENDED)
    added["fact_nav"], changed["fact_nav"], parts["fact_nav"] = _refresh_nav(new["nav_history"], store, number, last)
    added["fact_aum"], changed["fact_aum"], parts["fact_aum"] = _refresh_aum(snapshots, store, number, last)

    # What this load wrote of the facts holds every code and date that the dimensions may lack.
    written = {part: by for part, by in parts["fact_nav"].items() if by == number}
    prices = read_parts(spark, store, "fact_nav", written, WAREHOUSE_SCHEMAS["fact_nav"])
    keys = reduce(DataFrame.union, [df.select("amfi_code", "date_id") for df in (trades, snapshots, prices)])
    added["dim_fund"], changed["dim_fund"] = _refresh_funds(
        new["fund_master"], snapshots, keys.select("amfi_code").distinct(), store, number, last)
    added["dim_date"] = _refresh_dates(keys.select("date_id"), store, number, last)

    files = [df.select(F.lit(name).alias("table_name"), "file_id").distinct() for name, df in new.items()]
    write_batch(reduce(DataFrame.union, files), f"{store}/files", number)
    report = [(name, added[name], changed[name], last.row_count[name] + added[name],
               [(*part, by) for part, by in (parts[name] or {}).items()]) for name in WAREHOUSE_SCHEMAS]
    write_batch(spark.createDataFrame(report, LOAD_SCHEMA).coalesce(1), f"{store}/_loads", number)


def split_newest_files(raw: DataFrame, share: int = 10) -> tuple[DataFrame, DataFrame]:
    """All files but the newest ``1 / share`` of them (rounded up), and those."""
    files = with_row_ids(raw.select("file_id").distinct(), "place", order_by=["file_id"])
    n = files.count()
    first = files.where(F.col("place") > n - -(-n // share)).agg(F.min("file_id")).first()[0]
    newest = F.col("file_id") >= F.lit(first).cast("long")
    return raw.where(~newest), raw.where(newest)
