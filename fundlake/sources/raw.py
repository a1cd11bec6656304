"""Readers for the raw landing tables, always with explicit text schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.schemas import FUND_TABLES, RAW_SCHEMAS


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_fund_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four raw fund tables keyed by name."""
    return {name: read_raw(spark, base_dir, name) for name in FUND_TABLES}
