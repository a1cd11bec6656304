"""NAV history cleaning: per-line rules, keep-last, calendar fill and forward fill.

Plan shape of :func:`clean_nav_history` (two shuffles, no Python):

1. Per-line rules (code, date, NAV) are narrow projections of the scan.
2. Keep-last per (fund, day) is a grouped ``max_by`` keyed on (amfi_code, date)
   with map-side partial aggregation. This collapses a fund that is sent many
   times a day before anything crosses the network, so a hot fund never lands
   in one task as raw lines.
3. The kept rows (at most one per fund and day, so a fund is bounded by its
   calendar span) are shuffled by amfi_code; ``lead(date)`` gives each row the
   next observed day and ``explode(sequence(...))`` emits the row's own day plus
   the filled days up to the next observation, carrying the NAV forward. Fill
   and forward-fill fuse into that one generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code, parse_date, parse_number
from fundlake.operators.rows import distinct_lines, keep_rows
from fundlake.schemas import NAV_EXTRAS

MISSING_CODE = "missing_code"
BAD_DATE = "bad_date"
BAD_NAV = "bad_nav"

_LINE = ("file_id", "line_no")

#: Among so many groups the lines of one fund and day are dealt before the last one is found.
_SHARES = 64


def _line_order() -> Column:
    return F.struct("file_id", "line_no")


def normalize_codes(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Trimmed scheme code per distinct NAV line; blank becomes null."""
    return distinct_lines(raw.select(*_LINE, clean_code("amfi_code").alias("amfi_code")), tasks)


def parse_dates(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw ``nav_date`` text and its parsed date per distinct NAV line."""
    return distinct_lines(raw.select(*_LINE, "nav_date"), tasks).withColumn("date", parse_date("nav_date"))


def coerce_numeric(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw ``nav`` text and its numeric value per distinct NAV line (zero and negatives kept)."""
    return distinct_lines(raw.select(*_LINE, "nav"), tasks).withColumn("nav_value", parse_number("nav"))


def nav_lines(raw: DataFrame, extras: Sequence[str] = NAV_EXTRAS) -> DataFrame:
    """Every raw line (copies included) with normalised code, date and NAV and a
    reject reason: the first of missing_code, bad_date, bad_nav that applies."""
    # Parsed first, judged in a second step: rules written twice make one step too large to be compiled.
    parsed = raw.select(*_LINE, clean_code("amfi_code").alias("amfi_code"), parse_date("nav_date").alias("date"),
                        parse_number("nav").alias("nav"), *extras)
    reason = (F.when(F.col("amfi_code").isNull(), F.lit(MISSING_CODE))
              .when(F.col("date").isNull(), F.lit(BAD_DATE))
              .when(F.coalesce(F.col("nav") <= 0, F.lit(True)), F.lit(BAD_NAV)))
    return parsed.withColumn("reason", reason)


def valid_nav_lines(raw: DataFrame, extras: Sequence[str] = NAV_EXTRAS) -> DataFrame:
    """Lines with a code, a real date and a positive NAV; copies are not removed here."""
    return keep_rows(nav_lines(raw, extras), F.col("reason").isNull()).drop("reason")


def drop_invalid_rows(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct valid NAV lines: (file_id, line_no, amfi_code, date, nav)."""
    return distinct_lines(valid_nav_lines(raw, extras=()), tasks)


def nav_rejects(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Quarantine: distinct NAV lines that fail a rule, with the first failing reason."""
    lines = nav_lines(raw, extras=()).select(*_LINE, "reason")
    return distinct_lines(keep_rows(lines, F.col("reason").isNotNull()), tasks)


def dedupe_keep_last(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (amfi_code, date): the line with the greatest (file_id, line_no).

    Copies of a line are identical, so they never compete. All non-key columns
    of the input ride along in the kept struct.

    With ``tasks``, so many tasks share the lines, and then the funds: each fund ends up whole and sorted by date
    in one task, as later steps by fund need it. A fund and day with very many lines is first reduced in shares.
    """
    keep = [c for c in valid.columns if c not in ("amfi_code", "date")]
    kept = F.max_by(F.struct(*keep), _line_order()).alias("k")
    if tasks:
        shares = valid.withColumn("_share", F.pmod(F.xxhash64(*_LINE), F.lit(_SHARES)))
        valid = (shares.repartition(tasks, "amfi_code", "date", "_share").groupBy("amfi_code", "date", "_share").agg(kept)
                 .select("amfi_code", "date", "k.*").repartition(tasks, "amfi_code"))
    return valid.groupBy("amfi_code", "date").agg(kept).select("amfi_code", "date", "k.*")


def _with_next_date(kept: DataFrame) -> DataFrame:
    w = Window.partitionBy("amfi_code").orderBy("date")
    return kept.withColumn("_next", F.lead("date").over(w))


def fill_days(kept: DataFrame) -> DataFrame:
    """Explode each kept row over its own day and the unobserved days before the
    fund's next kept day; ``observed`` marks the row's own day."""
    span_end = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    return (_with_next_date(kept)
            .withColumn("_day", F.explode(F.sequence(F.col("date"), span_end)))
            .withColumn("observed", F.col("_day") == F.col("date"))
            .drop("date", "_next").withColumnRenamed("_day", "date"))


def densify_calendar(kept: DataFrame) -> DataFrame:
    """A row for every calendar day of each fund's own range; nav is null and
    ``observed`` false on added days."""
    return fill_days(kept.select("amfi_code", "date", "nav")).select(
        "amfi_code", "date", F.when(F.col("observed"), F.col("nav")).alias("nav"), "observed")


def forward_fill(dense: DataFrame, value: str = "nav") -> DataFrame:
    """Carry each fund's last non-null value forward over later days, with no gap limit."""
    w = (Window.partitionBy("amfi_code").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dense.select("amfi_code", "date", F.last(value, ignorenulls=True).over(w).alias(value))


def clean_kept_lines(raw: DataFrame, extras: Sequence[str] = NAV_EXTRAS, tasks: int | None = None) -> DataFrame:
    """Valid lines reduced to the last line per fund and day, with line ids (and the
    named ``extras``). Jobs name only those that they need: the kept struct cannot be pruned after the aggregate, so
    leaving the extras out keeps them out of the scan and the shuffle."""
    return dedupe_keep_last(valid_nav_lines(raw, extras=extras), tasks)


def densify_kept(kept: DataFrame, with_observed: bool = False) -> DataFrame:
    """Fill and forward-fill kept rows in one pass: every day of a fund's range,
    NAV carried from the latest observed day, extras only on observed days."""
    filled = fill_days(kept)
    extras = [F.when(F.col("observed"), F.col(c)).alias(c) for c in kept.columns if c in NAV_EXTRAS]
    cols = ["amfi_code", "date", "nav", *extras]
    if with_observed:
        cols.append("observed")
    return filled.select(*cols)


def clean_nav_history(raw: DataFrame, with_observed: bool = False,
                      extras: Sequence[str] = NAV_EXTRAS, tasks: int | None = None) -> DataFrame:
    """Full NAV cleaner: valid lines, last line per fund-day, every calendar day
    filled and NAV carried forward, extra columns kept on observed days.

    An input without valid lines gives an empty table of the same schema.
    """
    return densify_kept(clean_kept_lines(raw, extras, tasks), with_observed=with_observed)


def nav_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Fund-days whose distinct valid lines carry two or more NAV values, with the
    extremes and the value the keep-last rule retains.

    Every step is a grouped aggregate with map-side combining, so a fund-day that
    holds a large share of all lines is never sent whole to one task: copies of a
    line collapse on the line id (spread by line, not by day), then lines collapse
    to one row per (fund, day, value) with its count and last line, and only those
    rows meet per fund-day.
    """
    lines = valid_nav_lines(raw, extras=()).dropDuplicates(["file_id", "line_no"])
    values = lines.groupBy("amfi_code", "date", "nav").agg(
        F.count(F.lit(1)).alias("_n"), F.max(_line_order()).alias("_last"))
    return (values.groupBy("amfi_code", "date")
            .agg(F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_values"),
                 F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav"),
                 F.max_by("nav", "_last").alias("kept_nav"))
            .where(F.col("n_values") >= 2))


def nav_gap_summary(raw: DataFrame) -> DataFrame:
    """Per fund: cleaned range, days, observed and filled days, longest run of fills.

    Computed on the kept rows only (one per observed day); the gap after a kept
    row is the number of days until the next one minus one.
    """
    kept = _with_next_date(clean_kept_lines(raw, extras=()).select("amfi_code", "date"))
    gap = F.coalesce(F.datediff("_next", "date") - 1, F.lit(0))
    per_fund = kept.groupBy("amfi_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"), F.max(gap).alias("longest_fill"))
    days = (F.datediff("last_date", "first_date") + 1).cast("long")
    return per_fund.select(
        "amfi_code", "first_date", "last_date", days.alias("days"), "observed_days",
        (days - F.col("observed_days")).alias("filled_days"),
        F.col("longest_fill").cast("long").alias("longest_fill"))


def latest_kept_nav(raw: DataFrame) -> DataFrame:
    """Each fund's NAV on its last cleaned date (always an observed day) and that date."""
    valid = valid_nav_lines(raw, extras=())
    return valid.groupBy("amfi_code").agg(
        F.max_by(F.struct("date", "nav"), F.struct("date", "file_id", "line_no")).alias("l")
    ).select("amfi_code", F.col("l.date").alias("date"), F.col("l.nav").alias("nav"))
