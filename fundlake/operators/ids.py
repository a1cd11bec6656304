"""Gap-free integer ids 1..N for tables of any size.

A global ``row_number()`` window moves the whole table into one task. Instead
the rows are (optionally) range-partitioned and sorted, tagged with their
partition and position, and stored so that partition contents are fixed.
Each partition's count (one small row per partition) gives a cumulative
offset, and ``id = offset + position + 1``. With an ordering the id is the row's
global rank, so a rerun on the same input gives the same assignment whatever
the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import stored


def with_row_ids(df: DataFrame, id_col: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Add ``id_col`` holding each integer from 1 to the row count exactly once.

    ``order_by`` makes the ids the rank in that order (ties are broken by position);
    without it ids follow the current partitioning, which is cheaper.
    """
    base = df
    if order_by:
        base = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = stored(base.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id()), "row-ids")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    # One row per partition: a single small window is fine here.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_p0",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(offsets, "_pid")
    new_id = (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("long")
    return out.select(new_id.alias(id_col), *df.columns)
