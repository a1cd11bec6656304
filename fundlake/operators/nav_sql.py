"""Reference SQL (DuckDB dialect) for the NAV cleaning rules, used by the tests to
check the Spark operators against an independent formulation.

The raw tables are expected as views named after them. The calendar fill is
written as a range join against a generated calendar with an as-of lookup, a
different shape from the Spark plan on purpose.
"""

from __future__ import annotations

# Unicode white space in RE2 terms: ASCII space class, vertical tab, NEL and
# every Unicode separator.
_WS = r"[\s\x0B\x{85}\pZ]"


def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_code(x: str) -> str:
    return f"nullif({sql_trim(x)}, '')"


def sql_number(x: str) -> str:
    t = sql_trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _make_date(y: str, m: str, d: str) -> str:
    return (f"(CASE WHEN {y} >= 1 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
            f"AND {d} <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END)")


_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def sql_date(x: str) -> str:
    t = (f"translate(regexp_replace({sql_trim(x)}, '( |([0-9])T).*$', '\\2'), '/.', '--')")
    dmy = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
    ymd = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dmony = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"

    def g(p: str, i: int) -> str:
        return f"TRY_CAST(regexp_extract({t}, '{p}', {i}) AS INTEGER)"

    mon = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{dmony}', 2)))"
    return (f"(CASE WHEN regexp_matches({t}, '{dmy}') THEN {_make_date(g(dmy, 3), g(dmy, 2), g(dmy, 1))} "
            f"WHEN regexp_matches({t}, '{ymd}') THEN {_make_date(g(ymd, 1), g(ymd, 2), g(ymd, 3))} "
            f"WHEN regexp_matches({t}, '{dmony}') AND {mon} > 0 "
            f"THEN {_make_date(g(dmony, 3), mon, g(dmony, 1))} END)")


NAV_LINES_SQL = f"""
SELECT DISTINCT file_id, line_no, {sql_code('amfi_code')} AS amfi_code, {sql_date('nav_date')} AS date,
       {sql_number('nav')} AS nav, scheme_name, isin_growth, isin_reinvest, repurchase_price,
       sale_price, source
FROM nav_history
"""

VALID_NAV_LINES_SQL = f"""
SELECT * FROM ({NAV_LINES_SQL}) WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0
"""

KEPT_NAV_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY file_id DESC, line_no DESC) AS rn
  FROM ({VALID_NAV_LINES_SQL})) WHERE rn = 1
"""

CLEAN_NAV_HISTORY_SQL = f"""
WITH kept AS ({KEPT_NAV_SQL}),
span AS (SELECT amfi_code, min(date) AS lo, max(date) AS hi FROM kept GROUP BY amfi_code),
days AS (SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.amfi_code, d.date, k.nav,
       CASE WHEN k.date = d.date THEN k.scheme_name END AS scheme_name,
       CASE WHEN k.date = d.date THEN k.isin_growth END AS isin_growth,
       CASE WHEN k.date = d.date THEN k.isin_reinvest END AS isin_reinvest,
       CASE WHEN k.date = d.date THEN k.repurchase_price END AS repurchase_price,
       CASE WHEN k.date = d.date THEN k.sale_price END AS sale_price,
       CASE WHEN k.date = d.date THEN k.source END AS source
FROM days d ASOF JOIN kept k ON d.amfi_code = k.amfi_code AND d.date >= k.date
"""

DROP_INVALID_ROWS_SQL = f"""
SELECT DISTINCT file_id, line_no, amfi_code, date, nav FROM ({VALID_NAV_LINES_SQL})
"""

DEDUPE_KEEP_LAST_SQL = f"""
SELECT amfi_code, date, file_id, line_no, nav FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, date ORDER BY file_id DESC, line_no DESC) AS rn
  FROM ({DROP_INVALID_ROWS_SQL})) WHERE rn = 1
"""

NAV_REJECTS_SQL = f"""
SELECT DISTINCT file_id, line_no,
       CASE WHEN amfi_code IS NULL THEN 'missing_code' WHEN date IS NULL THEN 'bad_date'
            ELSE 'bad_nav' END AS reason
FROM ({NAV_LINES_SQL})
WHERE amfi_code IS NULL OR date IS NULL OR NOT coalesce(nav > 0, false)
"""

NAV_DUPLICATE_CONFLICTS_SQL = f"""
WITH v AS ({DROP_INVALID_ROWS_SQL})
SELECT amfi_code, date, count(*) AS n_lines, count(DISTINCT nav) AS n_values,
       min(nav) AS min_nav, max(nav) AS max_nav,
       (SELECT k.nav FROM v k WHERE k.amfi_code = g.amfi_code AND k.date = g.date
        ORDER BY k.file_id DESC, k.line_no DESC LIMIT 1) AS kept_nav
FROM v g GROUP BY amfi_code, date HAVING count(DISTINCT nav) >= 2
"""

NAV_GAP_SUMMARY_SQL = f"""
WITH c AS (SELECT h.amfi_code, h.date, k.amfi_code IS NOT NULL AS observed
           FROM ({CLEAN_NAV_HISTORY_SQL}) h
           LEFT JOIN ({KEPT_NAV_SQL}) k ON k.amfi_code = h.amfi_code AND k.date = h.date),
runs AS (SELECT amfi_code, date, observed,
                sum(CASE WHEN observed THEN 1 ELSE 0 END) OVER (PARTITION BY amfi_code ORDER BY date) AS grp
         FROM c),
fills AS (SELECT amfi_code, grp, count(*) FILTER (WHERE NOT observed) AS n FROM runs GROUP BY ALL)
SELECT c.amfi_code, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS days,
       count(*) FILTER (WHERE observed) AS observed_days,
       CAST(count(*) FILTER (WHERE NOT observed) AS BIGINT) AS filled_days,
       CAST((SELECT max(n) FROM fills f WHERE f.amfi_code = c.amfi_code) AS BIGINT) AS longest_fill
FROM c GROUP BY c.amfi_code
"""

FUND_DAILY_RETURNS_SQL = f"""
SELECT amfi_code, date, nav, daily_return FROM (
  SELECT amfi_code, date, nav,
         nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
  FROM ({CLEAN_NAV_HISTORY_SQL})) WHERE daily_return IS NOT NULL
"""

ROLLING_NAV_VOLATILITY_SQL = f"""
SELECT amfi_code, date,
       CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w END AS vol_30d
FROM ({FUND_DAILY_RETURNS_SQL})
WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

NAV_OUTLIER_DAYS_SQL = f"""
WITH placed AS (
  SELECT amfi_code, date, nav, row_number() OVER w AS place, count(*) OVER (PARTITION BY amfi_code) AS n,
         abs(nav / lag(nav) OVER w - 1) AS move
  FROM ({DEDUPE_KEEP_LAST_SQL}) WINDOW w AS (PARTITION BY amfi_code ORDER BY date)),
usual AS (SELECT amfi_code, greatest(median(move), 0.0001) AS usual FROM placed GROUP BY amfi_code),
near AS (
  SELECT a.amfi_code, a.date, a.nav, median(b.nav) AS expected_nav
  FROM placed a JOIN placed b ON b.amfi_code = a.amfi_code
   AND b.place - greatest(1, least(a.place - 2, a.n - 4)) BETWEEN 0 AND 4
  WHERE a.n >= 5 GROUP BY ALL),
scored AS (SELECT near.*, (nav / expected_nav - 1) / usual AS raw_score FROM near JOIN usual USING (amfi_code)),
market AS (SELECT date, CASE WHEN count(*) >= 10 THEN median(raw_score) ELSE 0 END AS market FROM scored GROUP BY date)
SELECT amfi_code, date, nav, expected_nav, raw_score - market AS score FROM scored JOIN market USING (date)
WHERE least(raw_score, raw_score - market) > 10 OR greatest(raw_score, raw_score - market) < -10
"""
