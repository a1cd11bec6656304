"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import checkpoint_root


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links of each node to its smallest known node."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    for b in batches:
        for u, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            a, b_ = find(u), find(v)
            if a != b_:
                parent[max(a, b_)] = min(a, b_)
    nodes = list(parent)
    for at in range(0, len(nodes), 100_000):
        part = nodes[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()),
                                          pa.array([find(x) for x in part], pa.int64())], ["u", "v"])


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour.

    The smallest neighbour comes from a grouped minimum and a join. The minimum is stored
    first: Spark splits a join at a node with very many neighbours only if both
    sides come straight from a shuffle.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else links
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")).checkpoint()
    met = both.join(least, "u")
    if larger:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (met.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots, root being its smallest reachable node.

    ``links`` has two bigint columns, in any order and with any repeats; links
    with a null end or to the node itself say nothing and are ignored.
    Links shrink to forests inside each partition, then nodes are relinked to
    their smallest neighbours, alternating sides, until nothing changes.
    Each round is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    u, v = links.columns
    now = (links.where(F.col(u) != F.col(v))
           .select(F.greatest(u, v).cast("long").alias("u"), F.least(u, v).cast("long").alias("v"))
           .mapInArrow(_forest, "u long, v long").checkpoint())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        wide = _relink(now, larger=True).mapInArrow(_forest, "u long, v long").distinct().checkpoint()
        now = _relink(wide, larger=False).checkpoint()
