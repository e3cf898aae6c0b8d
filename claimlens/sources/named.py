"""Tables and models that every session finds by name, in their newest complete version.

Each write makes a new folder with the next version number. Spark marks it with a
``_SUCCESS`` file once it is complete, and that one step makes it the current version.
Until then, and if the run stops early, readers get the version before. Earlier
versions stay, so that readers that have begun can finish; when to clear them away is
up to whoever runs the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.logtable import committed_batches, file_system
from claimlens.sources.tables import output_root


def versions_of(spark: SparkSession, name: str) -> str:
    """The folder that holds all versions of ``name``."""
    return f"{output_root(spark)}/claimlens-named/{name}"


def next_version(spark: SparkSession, name: str) -> str:
    """A folder for the version after the last one, complete or not. Of two runs at once, each gets its own."""
    fs, root = file_system(spark, versions_of(spark, name))
    known = [int(s.getPath().getName().split("-")[1]) for s in fs.listStatus(root)] if fs.exists(root) else []
    return f"{versions_of(spark, name)}/version-{max(known, default=0) + 1:012d}-{uuid.uuid4().hex}"


def current_version(spark: SparkSession, name: str) -> str:
    """The folder of the newest complete version; ``LookupError`` if there is none."""
    complete = committed_batches(spark, versions_of(spark, name))
    if not complete:
        raise LookupError(f"nothing is stored under the name {name}")
    return complete[-1]


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the current version of table ``name`` and read it back."""
    path = next_version(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of table ``name``."""
    return spark.read.parquet(current_version(spark, name))
