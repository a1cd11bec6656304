"""Star-schema warehouse: two dimensions and four facts built from the raw tables.

Facts come from the cleaners. The dimensions are derived from cheap inputs
(per-line dates and codes with partial aggregation), not by re-reading the
facts, so a report can join them without recomputing the NAV cleaning:

* ``dim_date`` spans the earliest to the latest fact date. The NAV range over
  all funds equals the range of valid NAV lines, so a min/max over valid lines
  is enough.
* ``dim_fund`` has one row per code seen in the master or any fact, with the
  master attributes of the last line in file order and the latest ratio and AUM.

``build_star_schema`` writes each table to a fresh location, then lists that load
as the table's newest and registers it for SQL.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code, date_key
from fundlake.operators.ids import with_row_ids
from fundlake.operators.nav import clean_nav_history, valid_nav_lines
from fundlake.operators.performance import clean_performance
from fundlake.operators.transactions import clean_transactions
from fundlake.schemas import (FACT_TABLES, MASTER_ATTRIBUTES, RETURN_COLUMNS, TABLE_IDS,
                              WAREHOUSE_SCHEMAS)
from fundlake.session import checkpoint_root, is_missing, stored
from fundlake.sources.raw import read_fund_tables

#: Largest number of codes that are broadcast; more are joined by shuffle.
BROADCAST_CODES = 200_000

# ---------------------------------------------------------------- facts


def fact_nav(clean_nav: DataFrame, with_ids: bool = True) -> DataFrame:
    """Daily NAV fact keyed by (amfi_code, date_id).

    Each fund's cleaned rows cover every day of its range, so the id is the
    fund's cumulative offset (funds in code order) plus the day's index in its
    range: no sort or checkpoint of the largest table is needed.
    """
    base = clean_nav.select("amfi_code", "date", date_key("date").alias("date_id"), "nav", "source")
    if not with_ids:
        return base.drop("date")
    spans = clean_nav.groupBy("amfi_code").agg(F.min("date").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    # One row per fund (a dimension-sized table), ordered by code.
    before = Window.orderBy("amfi_code").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("amfi_code", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    nav_id = (F.col("_off") + F.datediff("date", "_first") + 1).cast("long")
    return base.join(offsets, "amfi_code").select(
        nav_id.alias("nav_id"), "amfi_code", "date_id", "nav", "source")


def fact_transactions(clean_tx: DataFrame, with_ids: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Transaction fact with date key, and the columns ``keep`` of the input; double submissions stay as separate rows."""
    base = clean_tx.select(
        *keep, "amfi_code", date_key("transaction_date").alias("date_id"), "transaction_type", "amount",
        "units", "price", "state", "kyc_status", "investor_id")
    return with_row_ids(base, "transaction_id") if with_ids else base


def fact_performance(clean_perf: DataFrame, with_ids: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Performance fact: six horizons, ratio, AUM and ``anomaly_flag`` (1 when the
    ratio is flagged or any return is missing), and the columns ``keep`` of the input."""
    flag = (F.col("expense_ratio_flag") | (F.col("performance_note") != "ok")).cast("int")
    base = clean_perf.select(
        *keep, "amfi_code", date_key("date").alias("date_id"), *RETURN_COLUMNS, "expense_ratio", "aum",
        flag.alias("anomaly_flag"))
    return with_row_ids(base, "performance_id") if with_ids else base


def fact_aum(clean_perf: DataFrame, with_ids: bool = True) -> DataFrame:
    """AUM per (amfi_code, date_id); the restatement last in file order wins."""
    rows = clean_perf.where(F.col("aum").isNotNull() & F.col("amfi_code").isNotNull()
                            & F.col("date").isNotNull())
    base = (rows.groupBy("amfi_code", date_key("date").alias("date_id"))
            .agg(F.max_by("aum", F.struct("file_id", "line_no")).alias("aum_value")))
    return with_row_ids(base, "aum_id") if with_ids else base


# ---------------------------------------------------------------- dimensions


def dim_date(dates: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest date in ``dates.date``.

    Calendar quarter Q1-Q4, full English month and day names, Monday = 0 and the
    ISO-8601 week number.
    """
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_id"), F.date_format(d, "yyyy-MM-dd").alias("date"),
        F.year(d).alias("year"), F.concat(F.lit("Q"), F.quarter(d)).alias("quarter"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"), F.weekday(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"), F.weekofyear(d).alias("week_of_year"))


def fund_attributes(master: DataFrame) -> DataFrame:
    """Attributes of each code in the master, from its line last in file order."""
    m = master.select("file_id", "line_no", clean_code("amfi_code").alias("amfi_code"),
                      *MASTER_ATTRIBUTES).where(F.col("amfi_code").isNotNull())
    return (m.groupBy("amfi_code").agg(F.max_by(F.struct(*MASTER_ATTRIBUTES), F.struct("file_id", "line_no")).alias("a"))
            .select("amfi_code", "a.*"))


def dim_fund(master: DataFrame, clean_perf: DataFrame, fact_codes: DataFrame) -> DataFrame:
    """One row per code from the master or any fact.

    Attributes come from the master line last in file order; ``expense_ratio`` and
    ``aum`` from the performance row with the greatest (date, file_id, line_no)
    among rows where that value and the date are present. ``fund_id`` numbers
    codes 1..N in ascending (binary) code order.
    """
    attrs = fund_attributes(master)
    order = F.struct("date", "file_id", "line_no")
    dated = clean_perf.where(F.col("amfi_code").isNotNull() & F.col("date").isNotNull())
    latest = dated.groupBy("amfi_code").agg(
        F.max_by("expense_ratio", F.when(F.col("expense_ratio").isNotNull(), order)).alias("expense_ratio"),
        F.max_by("aum", F.when(F.col("aum").isNotNull(), order)).alias("aum"))
    codes = attrs.select("amfi_code").union(fact_codes.select("amfi_code")).where(
        F.col("amfi_code").isNotNull()).distinct()
    dim = (codes.join(attrs, "amfi_code", "left").join(latest, "amfi_code", "left")
           .select("amfi_code", *MASTER_ATTRIBUTES, "expense_ratio", "aum"))
    return with_row_ids(dim, "fund_id", order_by=["amfi_code"])


# ---------------------------------------------------------------- assembled


@dataclass
class StarInputs:
    """Cleaned datasets the warehouse is built from."""
    master: DataFrame
    clean_nav: DataFrame
    clean_tx: DataFrame
    clean_perf: DataFrame
    nav_valid: DataFrame = field(repr=False)
    raw: dict[str, DataFrame] = field(repr=False)

    @classmethod
    def from_raw(cls, raw: dict[str, DataFrame]) -> "StarInputs":
        nav_raw = raw["nav_history"]
        return cls(master=raw["fund_master"], clean_nav=clean_nav_history(nav_raw, extras=("source",)),
                   clean_tx=clean_transactions(raw["investor_transactions"]),
                   clean_perf=clean_performance(raw["scheme_performance"]),
                   nav_valid=valid_nav_lines(nav_raw, extras=()), raw=raw)

    def fact_dates(self) -> DataFrame:
        """All fact dates, from the cheapest source of each."""
        return (self.nav_valid.select("date")
                .union(self.clean_tx.select(F.col("transaction_date").alias("date")))
                .union(self.clean_perf.select("date")))

    def fact_codes(self) -> DataFrame:
        """Codes that a fact carries and the master lacks; only the lines of such codes are cleaned."""
        listed = fund_attributes(self.master).select("amfi_code")
        prices = valid_nav_lines(lines_of_other_codes(self.raw["nav_history"], listed), extras=())
        trades = clean_transactions(lines_of_other_codes(self.raw["investor_transactions"], listed))
        # The cleaner drops no performance line, and fact_aum's codes are among them.
        snapshots = self.raw["scheme_performance"].select(clean_code("amfi_code").alias("amfi_code"))
        return prices.select("amfi_code").union(trades.select("amfi_code")).union(snapshots).distinct()


def lines_of_other_codes(raw: DataFrame, listed: DataFrame) -> DataFrame:
    """Raw lines whose code is not in ``listed.amfi_code``.

    The codes are compared once each. If those left over are few, they are broadcast, so
    that the lines are filtered where they are read.
    """
    code = clean_code("amfi_code")
    others = stored(raw.select(code.alias("amfi_code")).distinct().join(listed, "amfi_code", "left_anti")
                    .select(F.col("amfi_code").alias("_other")), "other-codes")
    few = others.count() <= BROADCAST_CODES
    return raw.join(F.broadcast(others) if few else others, code == F.col("_other"), "left_semi")


def report_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """What reports read of the warehouse, built in-session from the raw tables.

    Facts have no ids, and ``dim_fund`` only the master's attributes, so a report
    scans nothing but the tables whose figures it shows.
    """
    raw = read_fund_tables(spark, raw_dir)
    performance = clean_performance(raw["scheme_performance"])
    nav = clean_nav_history(raw["nav_history"], extras=())
    return {
        "dim_fund": fund_attributes(raw["fund_master"]),
        "fact_nav": nav.select("amfi_code", date_key("date").alias("date_id"), "nav"),
        "fact_transactions": fact_transactions(clean_transactions(raw["investor_transactions"]), with_ids=False),
        "fact_performance": fact_performance(performance, with_ids=False),
        "fact_aum": fact_aum(performance, with_ids=False),
    }


# ---------------------------------------------------------------- storage


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_fresh_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` to a new load folder of table ``name``, then list the load as the newest.

    Loads are only ever added to the list, so a write that fails at any point
    leaves the table as it was.
    """
    spark = df.sparkSession
    load = f"load-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/{load}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").text(
        f"{root.rstrip('/')}/{name}/_loads")
    return path


def current_table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Location of the newest load of ``name``, or None when the table was never created."""
    try:
        loads = spark.read.text(f"{root.rstrip('/')}/{name}/_loads")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None
    newest = loads.agg(F.max("value")).first()[0]
    return f"{root.rstrip('/')}/{name}/{newest}" if newest else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current load of a warehouse table with its declared schema."""
    path = current_table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"warehouse table {name} has no load under {root}")
    return spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(path)


def create_tables_if_absent(spark: SparkSession, root: str) -> list[str]:
    """Create each declared table that has no load yet, as an empty table of its schema."""
    created = []
    for name, schema in WAREHOUSE_SCHEMAS.items():
        if current_table_path(spark, root, name) is None:
            write_fresh_table(spark.createDataFrame([], schema), root, name)
            created.append(name)
    return created


def _counted_write(df: DataFrame, root: str, name: str) -> int:
    from pyspark.sql import Observation
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
    write_fresh_table(df.observe(obs, F.count(F.lit(1)).alias("n")), root, name)
    return int(obs.get["n"])


def build_star_schema(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Build all six tables, write each to a fresh load, register each as a view.

    Facts are written first; the dimensions take their dates and codes from the
    stored facts, so nothing is cleaned twice for them. Returns one row per
    table with its row count (counted during the write).
    """
    checkpoint_root(spark)
    performance = clean_performance(raw["scheme_performance"])
    facts = {
        "fact_nav": fact_nav(stored(clean_nav_history(raw["nav_history"], extras=("source",)), "clean-nav")),
        "fact_transactions": fact_transactions(clean_transactions(raw["investor_transactions"])),
        "fact_performance": fact_performance(performance),
        "fact_aum": fact_aum(performance),
    }
    counts = [(name, _counted_write(conform_to_schema(df, name), root, name)) for name, df in facts.items()]
    keys = reduce(DataFrame.unionByName, [read_table(spark, root, name).select("amfi_code", "date_id") for name in facts])
    dates = keys.select(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("date"))
    dimensions = {"dim_date": dim_date(dates), "dim_fund": dim_fund(raw["fund_master"], performance, keys)}
    counts += [(name, _counted_write(conform_to_schema(df, name), root, name)) for name, df in dimensions.items()]
    for name in WAREHOUSE_SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _one_row_per_rule(df: DataFrame, name: str, counts: Sequence[tuple[str, Column]]) -> DataFrame:
    one = df.agg(*[n.alias(f"v{i}") for i, (_, n) in enumerate(counts)])
    return one.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations")) for i, (rule, _) in enumerate(counts)])))


def _fact_violations(fact: DataFrame, name: str, not_null: Sequence[str]) -> DataFrame:
    """The rules on a fact's own columns. Distinct ids are counted as bits, so that a fact's ids are not shuffled one by one."""
    key = TABLE_IDS[name]
    groups = fact.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count(F.lit(1)).alias("_rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("_ids"),
        *[F.count_if(F.col(c).isNull()).alias(f"_no_{c}") for c in not_null])
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in groups.columns[1:]}
    return _one_row_per_rule(groups, name, [(f"unique:{key}", total["_rows"] - total["_ids"]),
                                            *[(f"not_null:{c}", total[f"_no_{c}"]) for c in not_null]])


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Count primary-key, unique, not-null and foreign-key violations.

    unique: rows minus distinct non-null values; not_null: rows with null;
    foreign_key: rows whose non-null value is absent from the dimension key.
    Meant for stored tables: the rules on one table's own columns share one scan.
    """
    own = {"dim_fund": (("fund_id", "amfi_code"), ("amfi_code",)), "dim_date": (("date_id", "date"), ("date",))}
    found = [_fact_violations(tables[name], name, ("amfi_code", "date_id") if name == "fact_nav" else ()) for name in FACT_TABLES]
    for name, (unique, not_null) in own.items():
        counts = [*[(f"unique:{c}", F.count(F.lit(1)) - F.count_distinct(c)) for c in unique],
                  *[(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in not_null]]
        found.append(_one_row_per_rule(tables[name], name, counts))
    for name in FACT_TABLES:
        for col, dim in (("amfi_code", "dim_fund"), ("date_id", "dim_date")):
            # Values are counted first, so a common one is looked up once.
            values = tables[name].where(F.col(col).isNotNull()).groupBy(col).count()
            orphans = values.join(tables[dim].select(col).distinct(), col, "left_anti")
            found.append(orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"), "violations"))
    return reduce(DataFrame.unionByName, found)


def damage_dim_fund(dim: DataFrame) -> DataFrame:
    """A deliberately damaged copy of dim_fund for exercising the audit: rows whose
    fund_id is a multiple of 10 removed, multiples of 7 (but not 10) stored twice."""
    kept = dim.where(F.col("fund_id") % 10 != 0)
    twice = kept.where(F.col("fund_id") % 7 == 0)
    return kept.unionByName(twice)


__all__ = ["fact_nav", "fact_transactions", "fact_performance", "fact_aum", "dim_date",
           "dim_fund", "StarInputs", "report_tables", "build_star_schema",
           "constraint_audit", "damage_dim_fund", "read_table", "write_fresh_table",
           "create_tables_if_absent", "current_table_path"]
