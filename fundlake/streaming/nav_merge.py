"""A stored clean daily NAV table that newly landed files update in place, in whatever order they arrive.

The store is split by bucket of funds and by year. A commit writes new folders for
the parts that its lines touch and leaves the others as they are:

* ``days``  - every day of each fund's range, equal to what the batch NAV cleaner makes of
  all lines so far. Observed days carry the id of their line, days filled in have none.
  A line replaces the stored one of its fund and day if it is later in file order, so
  the order of arrival does not matter;
* ``spans`` - per fund and year, the first and last observed day and the last NAV;

plus ``rejects`` (the quarantine, with reasons) and ``_commits`` (per commit, the
greatest file id merged and which commit wrote each part). Folders that no part of
the newest commit names are of no more use and may be deleted.

A day filled in looks back to the last observed one, perhaps years before. The spans
tell that without reading old days: a fund's year is redone if it has a new line, or
if its filled days may hang on one. So a new day's file rewrites only that year.

Restart: data folders are written first and the commit row last. A half-written
commit is written again (every folder is overwritten), so no line is lost or counted
twice. A file landed again has the same lines, which changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators.nav import dedupe_keep_last, nav_rejects, valid_nav_lines
from fundlake.schemas import CLEAN_NAV, NAV_EXTRAS, RAW_SCHEMAS
from fundlake.session import stored as store_rows
from fundlake.streaming.store import BATCH, batch_folder, latest_batch, read_batches, write_batch

DAY_SCHEMA = T.StructType([
    T.StructField("amfi_code", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("nav", T.DoubleType()), *[T.StructField(c, T.StringType()) for c in NAV_EXTRAS]])
SPAN_SCHEMA = "amfi_code string, in_year int, first date, last date, nav double"
REJECT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType())])
COMMIT_SCHEMA = "last_file_id bigint, bucket int, year int, written_by bigint"
#: Funds are dealt to so many buckets; a large part is stored as several files.
BUCKETS = 4
_NO_YEAR = 0


@dataclass(frozen=True)
class Commit:
    """State of the store: newest commit, greatest merged file id, and the commit that wrote each part.

    Parts are pairs of bucket and year; year 0 stands for the bucket's spans.
    """

    number: int
    last_file_id: int | None
    parts: dict[tuple[int, int], int]


def last_commit(spark: SparkSession, store: str, before: int | None = None) -> Commit:
    """The newest commit (below ``before`` when given); number -1 and no parts if there is none."""
    number = latest_batch(spark, f"{store}/_commits", before)
    if number is None:
        return Commit(-1, None, {})
    rows = spark.read.schema(COMMIT_SCHEMA).parquet(batch_folder(f"{store}/_commits", number)).collect()
    return Commit(number, rows[0]["last_file_id"],
                  {(r["bucket"], r["year"]): r["written_by"] for r in rows if r["bucket"] is not None})


def fund_bucket() -> Column:
    return F.pmod(F.xxhash64("amfi_code"), F.lit(BUCKETS)).cast("int")


def read_parts(spark: SparkSession, store: str, table: str, parts: dict[tuple[int, int], int],
                schema: T.StructType | str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[
        f"{batch_folder(f'{store}/{table}', by)}/bucket={b}/year={y}" for (b, y), by in sorted(parts.items())])


def write_parts(df: DataFrame, year: Column, store: str, table: str, commit: int) -> None:
    # Rebalancing gives each part few files, and splits one that is large.
    (df.withColumn("bucket", fund_bucket()).withColumn("year", year).hint("rebalance", "bucket", "year")
     .write.mode("overwrite").partitionBy("bucket", "year").parquet(batch_folder(f"{store}/{table}", commit)))


def _days(spark: SparkSession, store: str, commit: Commit) -> DataFrame:
    return read_parts(spark, store, "days", {k: by for k, by in commit.parts.items() if k[1] != _NO_YEAR}, DAY_SCHEMA)


def stored_clean_nav(spark: SparkSession, store: str) -> DataFrame:
    """The clean daily NAV table as of the newest commit."""
    return _days(spark, store, last_commit(spark, store)).select(*CLEAN_NAV.fieldNames())


def stored_nav_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined NAV lines of every commit, each once: file_id, line_no, reason."""
    rejects = read_batches(spark, f"{store}/rejects", REJECT_SCHEMA)
    return rejects.where(F.col(BATCH) <= last_commit(spark, store).number).drop(BATCH).distinct()


def years_to_redo(new: DataFrame, spans: DataFrame) -> DataFrame:
    """(amfi_code, redo) for the funds of new lines: the years in which a day may change.

    Those are the years of the lines. Days filled in after a line reach to the next
    year with an observed day; days before it are new if the fund's history ended earlier.
    """
    touched = new.groupBy("amfi_code").agg(F.collect_set(F.year("date")).alias("years"))
    had = spans.groupBy("amfi_code").agg(F.collect_set("in_year").alias("had"))
    both = touched.join(had, "amfi_code", "left").withColumn("had", F.coalesce("had", F.array().cast("array<int>")))

    def reach(year: Column) -> Column:
        latest, following = F.array_max("had"), F.array_min(F.filter(F.array_union("had", "years"), lambda y: y > year))
        return F.sequence(F.when(latest < year, latest).otherwise(year), F.coalesce(following, year))

    return both.select("amfi_code", F.array_distinct(F.flatten(F.transform("years", reach))).alias("redo"))


def redo_days(observed: DataFrame, spans: DataFrame, redo: DataFrame) -> DataFrame:
    """All days of the years to redo, from their observed days and the spans of the fund's other years."""
    known = spans.join(redo, "amfi_code").where(~F.array_contains("redo", F.col("in_year")))
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in DAY_SCHEMA.fields[2:] if f.name != "nav"]
    # A year left as it is counts by its first day, which ends filling, and its last, which starts it.
    ends = [known.select("amfi_code", F.col(c).alias("date"), "nav", *blank, "redo", F.lit(kind).alias("kind"))
            for kind, c in enumerate(("first", "last"))]
    rows = (observed.join(redo, "amfi_code").withColumn("kind", F.lit(2))
            .unionByName(ends[0]).unionByName(ends[1]))
    following = F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date", "kind"))
    start = F.when(F.col("kind") == 2, F.col("date")).when(F.col("kind") == 1, F.date_add("date", 1))
    end = F.coalesce(F.date_sub("next", 1), F.col("date"))
    days = (rows.withColumn("next", following).where(start <= end)
            .withColumn("day", F.explode(F.sequence(start, end))).where(F.array_contains("redo", F.year("day"))))
    own = (F.col("day") == F.col("date")) & (F.col("kind") == 2)
    return days.select("amfi_code", F.col("day").alias("date"), *[
        F.when(own, F.col(c)).alias(c) if c != "nav" else F.col(c) for c in DAY_SCHEMA.fieldNames()[2:]])


def merge_nav_lines(batch: DataFrame, store: str, number: int, last: Commit, last_file_id: int | None = None) -> None:
    """Fold raw NAV lines into the store as commit ``number``, on top of commit ``last``."""
    spark = batch.sparkSession
    write_batch(nav_rejects(batch), f"{store}/rejects", number)
    new = store_rows(dedupe_keep_last(valid_nav_lines(batch)).select(*DAY_SCHEMA.fieldNames()), "new-nav")
    buckets = [r[0] for r in new.select(fund_bucket()).distinct().collect()]
    spans = read_parts(spark, store, "spans", {(b, _NO_YEAR): last.parts[b, _NO_YEAR] for b in buckets
                                                if (b, _NO_YEAR) in last.parts}, SPAN_SCHEMA)
    redo = store_rows(years_to_redo(new, spans), "years-to-redo")
    cells = [tuple(r) for r in redo.select(fund_bucket(), F.explode("redo")).distinct().collect()]
    stored = read_parts(spark, store, "days", {c: last.parts[c] for c in cells if c in last.parts}, DAY_SCHEMA)
    stored = stored.join(redo, "amfi_code", "left")
    redone = F.coalesce(F.array_contains("redo", F.year("date")), F.lit(False))
    observed = dedupe_keep_last(stored.where(redone & F.col("file_id").isNotNull()).drop("redo").unionByName(new))
    # Both the days and the spans are made from these.
    observed = store_rows(observed.select(*DAY_SCHEMA.fieldNames()), "observed-nav")
    days = stored.where(~redone).drop("redo").unionByName(redo_days(observed, spans, redo))
    new_spans = observed.groupBy("amfi_code", F.year("date").alias("in_year")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.max_by("nav", "date").alias("nav"))
    kept_spans = spans.join(redo, "amfi_code", "left").where(
        ~F.coalesce(F.array_contains("redo", F.col("in_year")), F.lit(False))).drop("redo")
    if cells:
        write_parts(days, F.year("date"), store, "days", number)
        write_parts(kept_spans.unionByName(new_spans), F.lit(_NO_YEAR), store, "spans", number)
    parts = {**last.parts, **dict.fromkeys([*cells, *((b, _NO_YEAR) for b in buckets)], number)}
    marker = [(last_file_id, b, y, by) for (b, y), by in parts.items()] or [(last_file_id, None, None, None)]
    write_batch(spark.createDataFrame(marker, COMMIT_SCHEMA).coalesce(1), f"{store}/_commits", number)


def incremental_nav_merge(spark: SparkSession, raw: DataFrame, store: str,
                          batch_files: int = 1000, max_commits: int | None = None) -> DataFrame:
    """Merge every file of ``raw`` above the last committed file id, ``batch_files``
    files per commit (at most ``max_commits`` commits when given), and return the
    stored clean table."""
    done = 0
    while max_commits is None or done < max_commits:
        last = last_commit(spark, store)
        pending = raw if last.last_file_id is None else raw.where(F.col("file_id") > last.last_file_id)
        upto = (pending.select("file_id").distinct().orderBy("file_id").limit(batch_files)
                .agg(F.max("file_id")).first()[0])
        if upto is None:
            break
        merge_nav_lines(pending.where(F.col("file_id") <= upto), store, last.number + 1, last, upto)
        done += 1
    return stored_clean_nav(spark, store)


def stream_nav_to_clean(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        files_per_trigger: int = 64) -> DataFrame:
    """Merge every landed NAV file (parquet, raw text schema) not yet processed, then return the stored clean table.

    Files may land in any order. Rerunning with the same checkpoint resumes where it
    stopped; a batch that is run again replaces its own commit.
    """
    def merge(batch: DataFrame, number: int) -> None:
        merge_nav_lines(batch, store, number, last_commit(spark, store, before=number))

    query = (spark.readStream.schema(RAW_SCHEMAS["nav_history"]).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_clean_nav(spark, store)
