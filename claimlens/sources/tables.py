"""Reading input tables and writing result tables as snapshots.

Every written table goes to a new snapshot folder under the session's shared
output root (``spark.checkpoint.dir``), and is read back so that later steps
start from the stored data instead of recomputing the whole lineage.  Parquet
has no transactional replace, so a snapshot is only visible once its write
has finished; readers never see a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def output_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh snapshot folder for the table ``name``."""
    return f"{output_root(spark)}/claimlens/{name}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` and scan it back."""
    return write_snapshot(df, table_location(df.sparkSession, name))


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` in one write, creating it if absent."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
