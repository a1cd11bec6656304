"""Landed CSV parsing and payload validation on made-up files and payloads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlake.sources import landed, payloads
from fundlake.sources.csv_text import split_csv
from fundlake.sources.nav_json import read_payload
from fundlake.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1)

# Made-up landed files: (file_id, path, content).
FILES = [
    (1, "in/nav_history.csv", 'Scheme Code,nav_date,nav_value\r\n101,01-01-2024,"1,5"\r\n102,,NA\r\n'),
    (2, "in/fund_master.csv", 'amfi_code,note\n101,"line one\nline two"\n102,"say ""hi"""\n'),
    (3, "in/header_only.csv", "a,a\n"),
    (4, "in/zero.csv", ""),
    (5, "in/ragged.csv", "x,y\n1,2,3\n"),
    (6, "late/nav_history.csv", "amfi,nav\n1,2\n"),
]


def _landed(spark):
    return spark.createDataFrame([(f, p, T0, c) for f, p, c in FILES], RAW_SCHEMAS["landed_files"])


def test_catalog(spark):
    got = {r["file_id"]: (r["status"], r["n_columns"], r["n_records"], r["role"])
           for r in landed.csv_catalog(_landed(spark)).collect()}
    assert got[1] == ("ok", 3, 2, "nav_history")
    assert got[2] == ("ok", 2, 2, "fund_master")
    assert got[3][:3] == ("empty", 2, 0)
    assert got[4][0] == "unreadable" and got[5][0] == "unreadable"


def test_scan_cells(spark):
    cells = {(r["file_id"], r["record_no"], r["header"]): r["value"]
             for r in landed.csv_scan(_landed(spark)).collect()}
    assert cells[(1, 1, "nav_value")] == "1,5"
    assert cells[(1, 2, "nav_date")] is None and cells[(1, 2, "nav_value")] is None
    assert cells[(2, 1, "note")] == "line one\nline two"
    assert cells[(2, 2, "note")] == 'say "hi"'


def test_shape_flags_repeated_headers(spark):
    got = {r["file_id"]: (r["empty"], r["repeated_headers"])
           for r in landed.profile_shape(_landed(spark)).collect()}
    assert got[3] == (True, True) and got[1] == (False, False)


def test_conform_columns(spark):
    got = {(r["file_id"], r["role"]): (r["header"], r["missing"])
           for r in landed.conform_columns(_landed(spark)).collect()}
    assert got[(1, "code")] == ("Scheme Code", False)
    assert got[(1, "date")] == ("nav_date", False)
    assert got[(1, "nav")] == ("nav_value", False)
    assert got[(6, "code")] == ("amfi", False)
    assert got[(6, "date")] == (None, True)


# Made-up payloads: (fetch_id, scheme_code, body).
PAYLOADS = [
    (1, "101", '{"meta": {"x": 1}, "data": [{"date": "02-01-2024", "nav": "11"}, '
               '{"date": "03-01-2024", "nav": "12", "x": "y"}]}'),
    (2, "102", "<html>not json</html>"),
    (3, "103", '{"data": [{"date": "01-01-2024", "nav": "1"}]}'),
    (4, "104", '{"meta": {}, "data": []}'),
    (5, "105", '{"meta": {}, "data": [{"date": "01-01-2024", "nav": "1"}]} trailing'),
    (6, "101", '{"meta": {}, "data": [{"date": "03-01-2024", "nav": "13"}]}'),
]


def _payloads(spark):
    rows = [(f, c, T0 + dt.timedelta(hours=f), b) for f, c, b in PAYLOADS]
    return spark.createDataFrame(rows, RAW_SCHEMAS["nav_payloads"])


def test_validate(spark):
    got = {r["fetch_id"]: (r["status"], r["entries"])
           for r in payloads.nav_payload_validate(_payloads(spark)).collect()}
    assert got == {1: ("ok", 2), 2: ("malformed", None), 3: ("bad_structure", None),
                   4: ("empty", None), 5: ("malformed", None), 6: ("ok", 1)}


def test_flatten_union_of_keys(spark):
    df = payloads.nav_payload_flatten(_payloads(spark))
    assert df.columns == ["fetch_id", "amfi_code", "position", "date", "nav", "x"]
    rows = {(r["fetch_id"], r["position"]): r["x"] for r in df.collect()}
    assert rows == {(1, 0): None, (1, 1): "y", (6, 0): None}


def test_latest_by_date_then_fetch(spark):
    got = {r["amfi_code"]: (r["date"], r["nav"]) for r in payloads.latest_nav(_payloads(spark)).collect()}
    # Both fetches of 101 reach 03-01-2024; the later fetch wins the tie.
    assert got == {"101": (dt.date(2024, 1, 3), 13.0)}


# Made-up file texts and their records.
@pytest.mark.parametrize("text, records", [
    ('\ufeffa,b\r\n1,"x ""y"", \n z"\n\n', [["a", "b"], ["1", 'x "y", \n z']]),
    ('size,n\n5" pipe,1\n6" pipe,2', [["size", "n"], ['5" pipe', "1"], ['6" pipe', "2"]]),
    ('a\n"never closed,1\n2', [["a"], ['"never closed', "1"], ["2"]]),
    ('a,\n,\n""\n', [["a", ""], ["", ""], [""]]),
    ("lone\rreturn\r\nx\r", [["lone\rreturn"], ["x"]]),
    ("", []), ("\r\n\n", []),
])
def test_split_csv(text, records):
    assert split_csv(text) == records


def test_long_quoted_field_and_bad_neighbour(spark):
    long = '"' + '""' * 100_000 + '"'
    rows = [(1, "a.csv", T0, f"h\n{long}\n"), (2, "b.csv", T0, "h\n1,2\n"), (3, "c.csv", T0, "h\n1\n")]
    files = spark.createDataFrame(rows, RAW_SCHEMAS["landed_files"])
    assert {r.file_id: r.status for r in landed.csv_catalog(files).collect()} == {1: "ok", 2: "unreadable", 3: "ok"}
    assert {r.file_id: len(r.value) for r in landed.csv_scan(files).collect()} == {1: 100_000, 3: 1}


# Made-up payload bodies: status and elements.
@pytest.mark.parametrize("body, expected", [
    ('{"meta": {}, "data": [{"nav": 10.10}]} junk', ("malformed", None)),
    ('{"meta": {}, "data": [1]} ] , [ {"a": 1}', ("malformed", None)),
    ('{"meta": {}, "data": [{"nav": NaN}]}', ("malformed", None)),
    ("[{}]", ("malformed", None)), (None, ("malformed", None)), ('{"meta": {}, "data": [', ("malformed", None)),
    ('{"meta": null, "data": "[1,2]"}', ("empty", None)), ('{"meta": null, "data": null}', ("empty", None)),
    ('{"data": [1]}', ("bad_structure", None)),
    (' {"meta": 1, "data": [{"nav": 10.10, "x": null, "y": true, "z": ""}, 5, {"o": [1.0, {"k": "v"}]}]}\n',
     ("ok", [{"nav": "10.10", "x": None, "y": "true", "z": ""}, {}, {"o": '[1.0,{"k":"v"}]'}])),
])
def test_read_payload(body, expected):
    assert read_payload(body) == expected


def test_every_element_is_a_row_and_a_blank_code_stays_blank(spark):
    rows = [(1, " ", T0, '{"meta": {}, "data": [3, {"nav": 1.50}]}')]
    flat = payloads.nav_payload_flatten(spark.createDataFrame(rows, RAW_SCHEMAS["nav_payloads"]))
    assert sorted(tuple(r) for r in flat.collect()) == [(1, "", 0, None), (1, "", 1, "1.50")]


def test_landing_replaces_only_this_runs_schemes(spark, tmp_dir):
    payloads.land_payloads(_payloads(spark), tmp_dir)
    other = spark.createDataFrame([(9, "909", T0, '{"meta": {}, "data": [{"nav": "a,b", "date": "d"}]}')],
                                  RAW_SCHEMAS["nav_payloads"])
    payloads.land_payloads(other, tmp_dir)
    files = {(r.scheme_code, r.artifact): r.lines for r in spark.read.text(tmp_dir).groupBy("scheme_code", "artifact")
             .agg(F.collect_list("value").alias("lines")).collect()}
    assert set(files) == {(c, a) for c in (101, 909) for a in ("payload.json", "history.csv")}
    assert files[101, "payload.json"] == [PAYLOADS[5][2]]
    assert files[909, "history.csv"] == ["date,nav", 'd,"a,b"']
