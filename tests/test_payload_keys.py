"""Payloads whose elements have more different keys than the flattened table has columns."""

import datetime as dt
import json

from fundlake.sources.payloads import nav_payload_flatten


def test_rare_keys_share_a_column(spark):
    odd = {f"k{i:04}": str(i) for i in range(1_500)}
    bodies = [{"meta": {}, "data": [{"date": "01-01-2024", "nav": "1"}]}, {"meta": {}, "data": [{"date": "02-01-2024", "nav": "2", **odd}]}]
    rows = [(i, "7", dt.datetime(2024, 1, 3), json.dumps(b)) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "fetch_id long, scheme_code string, fetched_at timestamp_ntz, body string")
    found = {r.fetch_id: r for r in nav_payload_flatten(payloads).collect()}
    assert len(found[0]) == 3 + 1_000 + 1 and (found[0].date, found[0].nav, found[0].other_keys) == ("01-01-2024", "1", {})
    assert found[1].nav == "2" and found[1].k0997 == "997" and found[1].other_keys == {f"k{i:04}": str(i) for i in range(998, 1_500)}
    few = nav_payload_flatten(payloads.where("fetch_id = 0"))
    assert few.columns == ["fetch_id", "amfi_code", "position", "date", "nav"]
