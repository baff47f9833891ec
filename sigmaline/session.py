"""Session-level helpers: the wall clock, scratch space and sized broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmaline.config import BROADCAST_MAX_ROWS


def use_plant_clock(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Readings carry plant-local wall-clock times with no zone. With the
    session in UTC, timestamps parse, format and collect unchanged.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A repeated key is legal JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and sinks below it.
    On a cluster the setting is required. Only a local-mode session without
    it gets a fresh folder of its own, which is then recorded as the
    session's checkpoint directory.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="sigmaline-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the cluster's file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``).
    Beyond the bound the DataFrame is returned unmarked, so the join falls
    back to a shuffle join instead of shipping a large table to every task.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared folder and read back, so that it is
    computed once and joins know its size."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Redistribute a scan that yields fewer splits than the cluster has
    task slots, so expensive per-row decoding runs on every core.

    A large table arrives in thousands of splits and is returned as is; a
    small file stored as one row group would otherwise be decoded by one
    task. Rows are hash-partitioned on ``key``, which is deterministic, so
    a retried task sees the same rows.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, key)
    return df
