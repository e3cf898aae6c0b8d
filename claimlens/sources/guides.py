"""Investigation guide files: current file set, and writing guides as text files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_guide_files(revisions: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """The readable guide text files as of ``as_of`` (default: all revisions).

    For each path the highest revision modified at or before ``as_of`` counts;
    the file is current when that revision is not a deletion, its content is
    readable (non-null) and the path ends with ``.txt``.  One row per file.
    """
    r = revisions
    if as_of is not None:
        r = r.filter(F.col("modified_at") <= F.lit(as_of).cast("timestamp"))
    latest = r.groupBy("path").agg(
        F.max(F.struct("revision", "modified_at", "deleted", "content")).alias("_last")
    )
    return latest.filter(
        ~F.coalesce(F.col("_last.deleted"), F.lit(False))
        & F.col("_last.content").isNotNull()
        & F.col("path").endswith(".txt")
    ).select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("_last.revision").alias("revision"),
        F.col("_last.modified_at").alias("modified_at"),
        F.col("_last.content").alias("content"),
    )


def guide_file_text(docs: DataFrame) -> DataFrame:
    """The text of a guide file: id, type and title lines, two blank lines, then the body.

    ``docs`` has ``doc_id``, ``doc_type``, ``title`` and ``body``; the body starts
    at line index 5.  Returns ``file_name`` and ``content``.
    """
    return docs.select(
        F.concat(F.col("doc_id"), F.lit(".txt")).alias("file_name"),
        F.concat(
            F.lit("Document ID: "), F.col("doc_id"), F.lit("\n"),
            F.lit("Type: "), F.col("doc_type"), F.lit("\n"),
            F.lit("Title: "), F.col("title"), F.lit("\n\n\n"),
            F.col("body"), F.lit("\n"),
        ).alias("content"),
    )


def write_guide_files(docs: DataFrame, directory: str) -> DataFrame:
    """Write one ``<doc_id>.txt`` per document into ``directory`` and read them back.

    Files are written by the executors holding the rows (one task per
    partition, each writing its own files), overwriting existing files of the
    same name.  Returns ``file_name`` and the content read back.
    """
    spark = docs.sparkSession
    files = guide_file_text(docs)
    target = directory.rstrip("/")
    files.foreachPartition(_writer(target))
    read = (
        spark.read.option("pathGlobFilter", "*.txt")
        .text(target, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    )
    return read.join(files.select("file_name"), "file_name", "left_semi")


def _writer(target: str):
    def write(rows):
        import os
        import urllib.parse

        base = urllib.parse.urlparse(target)
        root = base.path if base.scheme in ("", "file") else None
        if root is None:
            raise ValueError("write_guide_files writes to a mounted shared folder (a local or file: path)")
        os.makedirs(root, exist_ok=True)
        for r in rows:
            tmp = os.path.join(root, f".{r['file_name']}.tmp")
            with open(tmp, "w", encoding="utf-8", newline="\n") as fh:
                fh.write(r["content"])
            os.replace(tmp, os.path.join(root, r["file_name"]))

    return write
