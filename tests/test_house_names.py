"""Spellings of made-up fund houses."""

from pyspark.sql import functions as F

from fundlake.operators.house_names import house_name_variants, linked_groups, name_core

SPELLINGS = {
    "Northwind Mutual Fund": 3, "NORTHWIND  MUTUAL FUND": 1, " northwind amc ltd.": 1, "Nortwhind": 1, "Northwnd AMC": 1,
    # One slip from the last, two from the first.
    "Northwnt": 1,
    "Southgate": 2, "Southgate Limited": 2, "Northgate": 5,
    # Too short for slips; nothing but closing words; neither letter nor digit.
    "Abcde": 1, "Abcdf": 1, "AMC Ltd": 1, "Mutual Fund": 1, "--": 1}


def test_slips_and_closing_words_join_spellings(spark):
    rows = [(1, 100 * i + k, name) for i, (name, n) in enumerate(SPELLINGS.items()) for k in range(n)]
    master = spark.createDataFrame(rows + rows[:4] + [(2, 1, None)], "file_id long, line_no long, fund_house string")
    found = {r.fund_house: (r.house, r.n_lines) for r in house_name_variants(master).collect()}
    north = ["Northwind Mutual Fund", "NORTHWIND  MUTUAL FUND", " northwind amc ltd.", "Nortwhind", "Northwnd AMC", "Northwnt"]
    groups = {**dict.fromkeys(north, "Northwind Mutual Fund"), **dict.fromkeys(("Southgate", "Southgate Limited"), "Southgate")}
    assert found == {name: (groups.get(name, name), n) for name, n in SPELLINGS.items() if name != "--"}
    assert house_name_variants(master.where("file_id = 3")).count() == 0


def test_cores(spark):
    names = {"A&B Asset Management Company Ltd": "a b", "Été-Fonds  (AMC)": "été fonds", "mutual fund mutual fund": "mutual fund",
             "Limited Edition": "limited edition"}
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", name_core(F.col("n"))).collect()
    assert dict(map(tuple, rows)) == names


def test_long_chains_are_one_group(spark):
    chain = [(f"{i:03}", f"{i + 1:03}") for i in range(40)]
    nodes = spark.createDataFrame([(f"{i:03}",) for i in range(42)], "node string")
    found = dict(map(tuple, linked_groups(nodes, spark.createDataFrame(chain + [(b, a) for a, b in chain], "a string, b string")).collect()))
    assert found == {f"{i:03}": "000" if i < 41 else "041" for i in range(42)}
