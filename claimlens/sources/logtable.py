"""Append-only tables that survive interrupted writes.

A table is a folder of batch folders.  Each append writes one new batch
folder in a single Spark job; Spark marks a finished job with a ``_SUCCESS``
file, and readers only read batches that carry it.  A run stopped halfway
leaves an unmarked folder that is never read, so a rerun neither loses nor
doubles rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, table_path: str) -> list[str]:
    """Batch folders of the table whose write finished, in name order."""
    fs, root = file_system(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            p = status.getPath()
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
            if fs.exists(marker):
                out.append(p.toString())
    return sorted(out)


def read_log_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All committed rows of the table; an absent table reads as empty."""
    batches = committed_batches(spark, table_path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches)


def append_log_table(df: DataFrame, table_path: str, batch_name: str | None = None) -> str:
    """Append ``df`` as one new batch, creating the table when absent; returns the batch path.

    Batch names sort in write order when they start with a time stamp, which
    callers may pass; the default is a random name.
    """
    name = batch_name or f"batch-{uuid.uuid4().hex}"
    path = f"{table_path.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path
