"""Access to the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read lazily; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


# Bytes of files that one micro-batch takes, but for the last file.
BATCH_BYTES = 1 << 30


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored table as a streaming source of Parquet files.

    File streams watch a folder: a table stored as a folder is watched as
    it is, a table stored as one file is picked out of its parent folder by
    name, so later files of the same name pattern are picked up too. A
    backlog is worked off in batches of about ``batch_bytes``.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir.rstrip("/"))
