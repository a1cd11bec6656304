"""Group the spellings of each fund house, so that reports by house count it once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.session import checkpoint_root

# Words that may close a house's name without changing which house is meant.
CLOSING_WORDS = ("mutual fund", "asset management company", "amc", "ltd", "limited")
#: Shorter names count as the same only if they are equal.
LEAST_LENGTH = 6


def name_core(name: Column) -> Column:
    """Lower-case words without punctuation and closing words; at least one word stays."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.regexp_replace(words, rf"^(.+?)(?: (?:{'|'.join(CLOSING_WORDS)}))+$", "$1")


def one_slip(a: Column, b: Column) -> Column:
    """True if one character is added, missing or replaced, or two neighbours are swapped."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == b

    return (F.levenshtein(a, b) <= 1) | F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped)


def slip_links(cores: DataFrame) -> DataFrame:
    """(a, b), both ways, of the cores that are one slip apart.

    Two such names become equal if one character, or none, is left out of each. So only
    names that share such a rest are compared; there are at most a few for each rest.
    """
    long = cores.where(F.length("core") >= LEAST_LENGTH)
    rests = F.transform(F.sequence(F.lit(1), F.length("core") + 1), lambda i: F.concat(
        F.substring(F.col("core"), F.lit(1), i - 1), F.substring(F.col("core"), i + 1, F.length("core"))))
    keyed = long.select("core", F.explode(F.array_distinct(rests)).alias("rest"))
    pairs = keyed.toDF("a", "rest").join(keyed.toDF("b", "rest"), "rest").where("a <> b").select("a", "b").distinct()
    return pairs.where(one_slip(F.col("a"), F.col("b")))


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, least): the smallest node that each node reaches over ``links`` (a, b), given both ways.

    In each round a node takes the least of its neighbours' and then that one's own, so
    long chains take few rounds.
    """
    links = links.checkpoint()
    now = nodes.toDF("node").withColumn("least", F.col("node")).checkpoint()
    while True:
        near = links.join(now, F.col("b") == F.col("node")).groupBy("a").agg(F.min("least").alias("near"))
        closer = now.join(near, F.col("node") == F.col("a"), "left").select(
            "node", "least", F.least("least", "near").alias("next")).checkpoint()
        if closer.where(F.col("next") < F.col("least")).isEmpty():
            return now
        ahead = closer.select(F.col("node").alias("next"), F.col("next").alias("after"))
        now = closer.join(ahead, "next").select("node", F.col("after").alias("least")).checkpoint()


def house_name_variants(master: DataFrame) -> DataFrame:
    """(fund_house, house, n_lines): every spelling with a letter or digit, and the one that its group uses most.

    Spellings belong together if their cores are equal or one typing slip apart, also
    through others. Of spellings on equally many lines, the first in binary order names the group.
    """
    checkpoint_root(master.sparkSession)
    lines = master.select("file_id", "line_no", "fund_house").where(F.col("fund_house").rlike(r"[\p{L}\p{Nd}]")).distinct()
    spellings = (lines.groupBy("fund_house").agg(F.count(F.lit(1)).alias("n_lines"))
                 .withColumn("core", name_core(F.col("fund_house"))).checkpoint())
    cores = spellings.select("core").distinct()
    grouped = spellings.join(linked_groups(cores, slip_links(cores)), F.col("core") == F.col("node"))
    names = grouped.groupBy("least").agg(F.min(F.struct(-F.col("n_lines"), "fund_house"))["fund_house"].alias("house"))
    return grouped.join(names, "least").select("fund_house", "house", "n_lines")
