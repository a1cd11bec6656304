"""Data-quality profiles of the raw fund tables and scheme codes.

Each profile is one aggregate pass (with map-side partial aggregation) per
table; results are small tables, never collected rows of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.rules import clean_code, is_blank
from fundlake.schemas import LANDING_COLUMNS

MASTER_ROLES = ("fund_house", "category", "subcategory", "risk_grade")


def content_columns(df: DataFrame) -> list[str]:
    """Every column except the landing columns (file_id, line_no, file_time)."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing count (null or blank after trimming) per content column, copies included."""
    frames = []
    for name, df in tables.items():
        cols = content_columns(df)
        counts = df.agg(*[F.count_if(is_blank(c)).alias(c) for c in cols])
        stack = F.expr("stack({n}, {args})".format(
            n=len(cols),
            args=", ".join(f"'{c}', {i + 1}, `{c}`" for i, c in enumerate(cols))))
        frames.append(counts.select(F.lit(name).alias("table_name"),
                                    stack.alias("column_name", "column_pos", "null_count")))
    return _union_all(frames).select("table_name", "column_name",
                                     F.col("column_pos").cast("int"),
                                     F.col("null_count").cast("long"))


def profile_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct content combinations (null equals null), per table.

    Grouping on all content columns is exact; map-side partial aggregation folds
    repeated rows before the shuffle, so a heavily repeated row costs nothing extra.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*content_columns(df)).agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("k")).select(
            F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.col("n_rows") - F.col("k"), F.lit(0)).cast("long").alias("duplicate_rows")))
    return _union_all(frames)


def profile_preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The n distinct lines of each table with the smallest (file_id, line_no).

    ``dense_rank`` gives copies of a line one rank; the rank limit is applied
    per input partition before the shuffle, so only a few rows per partition move.
    """
    frames = []
    for name, df in tables.items():
        frames.append(df.select(F.lit(name).alias("table_name"), "file_id", "line_no"))
    lines = _union_all(frames)
    w = Window.partitionBy("table_name").orderBy("file_id", "line_no")
    ranked = lines.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return ranked.select("table_name", F.col("rank").cast("int"), "file_id", "line_no").distinct()


def profile_distinct_values(master: DataFrame, fund_house_limit: int = 20) -> DataFrame:
    """Distinct non-blank values per master role, ranked by first appearance in file order."""
    long = master.select("file_id", "line_no", F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("value")) for r in MASTER_ROLES
    ])).alias("rv")).select("file_id", "line_no", "rv.role", "rv.value")
    firsts = (long.where(~is_blank("value")).groupBy("role", "value")
              .agg(F.min(F.struct("file_id", "line_no")).alias("first")))
    w = Window.partitionBy("role").orderBy("first")
    ranked = firsts.withColumn("rank", F.row_number().over(w))
    keep = (F.col("role") != "fund_house") | (F.col("rank") <= fund_house_limit)
    return ranked.where(keep).select("role", F.col("rank").cast("int"), "value")


def _codes(df: DataFrame) -> DataFrame:
    return df.select(clean_code("amfi_code").alias("code")).where(F.col("code").isNotNull())


def code_length_histogram(master: DataFrame) -> DataFrame:
    """Master rows per trimmed code length."""
    return (_codes(master).groupBy(F.length("code").cast("int").alias("code_length"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def code_prefix_histogram(master: DataFrame) -> DataFrame:
    """Master rows per two-character code prefix."""
    return (_codes(master).groupBy(F.substring("code", 1, 2).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def code_distinct_count(master: DataFrame) -> DataFrame:
    """Exact number of distinct trimmed master codes."""
    return _codes(master).agg(F.count_distinct("code").alias("distinct_codes"))


def codes_missing_nav(master: DataFrame, nav: DataFrame) -> DataFrame:
    """Distinct master codes that occur on no NAV line at all, valid or not."""
    priced = _codes(nav).distinct()
    return (_codes(master).distinct().join(priced, "code", "left_anti")
            .select(F.col("code").alias("amfi_code")).orderBy("amfi_code"))


def approx_code_distinct_count(nav: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed codes over the whole NAV history."""
    return _codes(nav).agg(F.approx_count_distinct("code", rsd).alias("approx_distinct_codes"))
