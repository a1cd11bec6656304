"""Spark session settings and shared working folders.

Jobs that cut lineage (id assignment, incremental stores, streams) need a
folder every executor can reach. It is taken from the session's
``spark.checkpoint.dir``; only a local-mode session without one gets a fresh
folder of its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fundlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without one gets its own fresh temp folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="fundlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fundlake-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """The rows of ``df``, computed once: written to a new table under the shared checkpoint root and read from there.

    Takes a fraction of the disk space of ``DataFrame.checkpoint``, and readers fetch only the columns they need.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because nothing is at its path, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"
