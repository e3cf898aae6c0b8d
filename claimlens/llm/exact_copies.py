"""Exact copies of texts, found step by step with DataFrame functions alone.

Texts are first told apart by length, then by a hash of their beginning, and only
those that share both with another are read whole and hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import maybe_among, stored

#: Space, tab, line feed, vertical tab, form feed and carriage return make no difference between texts.
IGNORED = " \t\n\v\f\r"
#: Characters of a text's beginning that are hashed first.
BEGINNING = 200


def normalised(text: str = "text") -> Column:
    """What of a text counts in comparisons; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def shared(rows: DataFrame, *columns: str) -> DataFrame:
    """The values of ``columns`` that stand in several rows."""
    return rows.groupBy(*columns).agg(F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row with the row that stays for it: the longest of its copies, then the one with the smallest doc_id.

    ``docs`` has columns doc_id and text. Texts are copies if they are equal without
    white space of ASCII; null counts as empty, and empty texts are copies of each
    other. All columns but text are kept, and these are added, or replaced: keep_id,
    group_size (rows with such a text) and kept. A null doc_id stays only if no copy as long has
    one. Repeated rows count once each; those that bear the id that stays are all marked
    as kept.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    length, text = F.char_length(F.coalesce("text", F.lit(""))), normalised()
    size, beginning = F.octet_length(text).alias("_size"), F.xxhash64(F.octet_length(text), F.left(text, F.lit(BEGINNING))).alias("_beginning")
    measured = stored(docs.select(size, beginning), "text-beginnings")
    same_size = maybe_among(measured, F.col("_size"), shared(measured, "_size"), "_open").where("_open")
    suspects = shared(same_size, "_beginning")

    rows = maybe_among(docs.select("*", beginning), F.col("_beginning"), suspects, "_open")
    # Others get a key of their own, so that they spread over all tasks.
    alone = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    rows = rows.withColumn("_length", length).withColumn("_key", F.when(F.col("_open"), F.sha2(text, 256)).otherwise(alone))
    rows = stored(rows.drop("text", "_beginning"), "text-hashes")
    best = F.min(F.struct((-F.col("_length")).alias("length"), F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("keep_id")))
    groups = rows.where("_open").groupBy("_key").agg(F.count("*").alias("group_size"), best.alias("_best")).where("group_size > 1")
    # Stored, so that the join below has a plain table on either side and Spark can split a very large group.
    groups = stored(groups.select("_key", "group_size", "_best.keep_id"), "copies")
    found = rows.join(groups, "_key", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    kept = F.col("doc_id").eqNullSafe(keep_id)
    others = [c for c in docs.columns if c != "text"]
    return found.select(*others, keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), kept.alias("kept"))
