"""NAV history payloads (one JSON document per fetch): validate, flatten, land.

Bodies are read strictly, one payload at a time, so a bad one only changes its
own status. Per-payload answers (entry count, latest usable entry) are computed
inside the payload's own row with array functions; only the per-fund choice
across payloads groups rows, one row per payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.rules import parse_date, parse_number, strip_ws
from fundlake.sources.nav_json import OK, read_payloads

#: Element keys that become columns of the flattened table; rarer ones share a map column.
KEY_COLUMNS = 1_000


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload with ``status``, ``entries`` and, when ok, its parsed ``elements``."""
    read = payloads.select("fetch_id", "scheme_code", "fetched_at", "body").mapInArrow(
        read_payloads, "fetch_id bigint, scheme_code string, fetched_at timestamp_ntz, status string, "
                       "elements array<map<string,string>>")
    return read.select("fetch_id", "scheme_code", "fetched_at", "status",
                       F.when(F.col("status") == OK, F.size("elements")).cast("long").alias("entries"), "elements")


def nav_payload_validate(payloads: DataFrame) -> DataFrame:
    """Status (ok, malformed, bad_structure, empty) and entry count per fetch."""
    return validate_payloads(payloads).select("fetch_id", "scheme_code", "status", "entries")


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that are not ok, with their status and body as landed, for a later look or another try."""
    bad = validate_payloads(payloads).where(F.col("status") != OK).select("fetch_id", "status")
    return payloads.join(bad, "fetch_id").select("fetch_id", "scheme_code", "fetched_at", "status", "body")


def element_keys(valid: DataFrame, most: int = KEY_COLUMNS) -> tuple[list[str], bool]:
    """Sorted keys of the elements of all ok payloads, and whether they are all.

    Of more than ``most`` keys, those in the most payloads are taken, then the first by name.
    """
    keys = (valid.where(F.col("status") == OK)
            .select(F.explode(F.array_distinct(F.flatten(
                F.transform("elements", lambda e: F.map_keys(e))))).alias("k"))
            .groupBy("k").count().orderBy(F.desc("count"), "k").limit(most + 1).collect())
    return sorted(r["k"] for r in keys[:most]), len(keys) <= most


def nav_payload_flatten(payloads: DataFrame, keys: list[str] | None = None, key_columns: int = KEY_COLUMNS) -> DataFrame:
    """One row per element of every ok payload: fetch_id, trimmed amfi_code,
    0-based position, then one text column per element key (sorted).

    If there are more than ``key_columns`` keys, the rarer ones and their values are in the map
    column ``other_keys``, so that an odd payload stops nothing.
    """
    valid = validate_payloads(payloads)
    keys, complete = element_keys(valid, key_columns) if keys is None else (sorted(keys), True)
    rows = valid.where(F.col("status") == OK).select(
        "fetch_id", strip_ws("scheme_code").alias("amfi_code"),
        F.posexplode("elements").alias("position", "e"))
    columns = [F.col("e")[k].alias(k) for k in keys]
    if not complete:
        columns.append(F.map_filter("e", lambda k, _: ~F.array_contains(F.lit(keys), k)).alias("other_keys"))
    return rows.select("fetch_id", "amfi_code", F.col("position").cast("long"), *columns)


def _best_entry(elements: Column) -> Column:
    """Greatest usable (date, nav) of one payload; the lowest position wins a date tie."""
    indexed = F.transform(elements, lambda e, i: F.struct(
        parse_date(e["date"]).alias("date"), (-i).alias("neg_pos"), parse_number(e["nav"]).alias("nav")))
    usable = F.filter(indexed, lambda x: x["date"].isNotNull() & (x["nav"] > 0))
    return F.array_max(usable)


def payload_latest_entries(payloads: DataFrame) -> DataFrame:
    """Per fetch: code, fetch time, status, entries and its latest usable entry."""
    valid = validate_payloads(payloads)
    best = F.when(F.col("status") == OK, _best_entry(F.col("elements")))
    return valid.select("fetch_id", "scheme_code", strip_ws("scheme_code").alias("amfi_code"),
                        "fetched_at", "status", "entries", best.alias("best"))


def latest_nav(payloads: DataFrame) -> DataFrame:
    """Most recent usable NAV per fund across all payloads, chosen by date; a date
    tie goes to the latest fetch (fetched_at, then fetch_id)."""
    per_fetch = payload_latest_entries(payloads).where(F.col("best").isNotNull())
    order = F.struct(F.col("best.date"), "fetched_at", "fetch_id")
    return (per_fetch.groupBy("amfi_code")
            .agg(F.max_by(F.struct(F.col("best.date").alias("date"), F.col("best.nav").alias("nav")),
                          order).alias("l"))
            .select("amfi_code", "l.date", "l.nav"))


def fetch_report(payloads: DataFrame) -> DataFrame:
    """Per fetch: status, entries and the latest usable entry's date and NAV."""
    return payload_latest_entries(payloads).select(
        "fetch_id", "scheme_code", "status", "entries",
        F.col("best.date").alias("latest_date"), F.col("best.nav").alias("latest_nav"))


def _csv_cell(v: Column) -> Column:
    v = F.coalesce(v, F.lit(""))
    needs = v.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def _payload_csv(elements: Column) -> Column:
    """CSV text of one payload: header of the sorted union of its element keys, one
    line per element in array order, absent keys empty."""
    keys = F.array_sort(F.array_distinct(F.flatten(F.transform(elements, lambda e: F.map_keys(e)))))
    header = F.array_join(F.transform(keys, _csv_cell), ",")
    lines = F.transform(elements, lambda e: F.array_join(
        F.transform(keys, lambda k: _csv_cell(e[k])), ","))
    return F.array_join(F.concat(F.array(header), lines), "\n")


def latest_ok_payloads(payloads: DataFrame) -> DataFrame:
    """Per trimmed scheme code, its ok payload with the greatest (fetched_at, fetch_id).

    The choice moves only ids; bodies are read again for the chosen fetches.
    """
    ok = validate_payloads(payloads).where(F.col("status") == OK)
    chosen = (ok.groupBy(strip_ws("scheme_code").alias("code"))
              .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")).select("fetch_id"))
    bodies = payloads.join(chosen, "fetch_id", "left_semi")
    return (validate_payloads(bodies).select("fetch_id", strip_ws("scheme_code").alias("scheme_code"), "elements")
            .join(bodies.select("fetch_id", "body"), "fetch_id"))


def land_payloads(payloads: DataFrame, target: str) -> None:
    """Write, per scheme code, the latest ok payload's body and its flattened CSV.

    Layout: ``<target>/scheme_code=<code>/artifact=payload.json/`` and
    ``.../artifact=history.csv/``. Dynamic partition overwrite replaces only the
    folders of schemes present in this run; others are left as they are.
    """
    latest = latest_ok_payloads(payloads)
    files = latest.select("scheme_code", F.inline(F.array(
        F.struct(F.lit("payload.json").alias("artifact"), F.col("body").alias("value")),
        F.struct(F.lit("history.csv").alias("artifact"), _payload_csv(F.col("elements")).alias("value")))))
    (files.repartition("scheme_code", "artifact").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("scheme_code", "artifact").text(target))
