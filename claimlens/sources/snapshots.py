"""Keyed tables kept as snapshots: upserts, batched setting changes and change sets.

Without a transactional table format, a table is replaced by writing a new
snapshot.  Upserts and change sets are joins on the key, so they run in
parallel and never gather a table in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key appears in ``updates`` and insert the rest.

    ``updates`` must hold each key once; ``ValueError`` is raised otherwise.
    """
    dup = updates.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("updates repeat a key")
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*target.columns))


def rejected_setting_batches(changes: DataFrame) -> DataFrame:
    """Batches that set one key more than once, with the repeated keys."""
    return (
        changes.groupBy("batch_id", "config_key")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list("config_key")).alias("repeated_keys"))
    )


def apply_setting_batches(
    changes: DataFrame, through_batch: int | None = None, current: DataFrame | None = None
) -> DataFrame:
    """The key-value table after applying batches of changes in batch order.

    A batch that sets a key twice is rejected whole.  Otherwise a change
    replaces its key's value and time, or inserts it; a null value deletes
    the key.  Applying batches one after another leaves each key with the
    value of the last accepted batch that touched it, so the result is one
    aggregate per key rather than a sequential loop.  ``current`` is the table
    before the first batch (empty when None).
    """
    c = changes
    if through_batch is not None:
        c = c.filter(F.col("batch_id") <= F.lit(through_batch))
    accepted = c.join(rejected_setting_batches(c).select("batch_id"), "batch_id", "left_anti")
    rows = accepted.select("batch_id", "config_key", "config_value", "updated_at")
    if current is not None:
        base = current.select(
            F.lit(None).cast("long").alias("batch_id"), "config_key", "config_value", "updated_at"
        )
        rows = base.unionByName(rows)
    last = rows.groupBy("config_key").agg(
        F.max_by(F.struct("config_value", "updated_at"), F.coalesce(F.col("batch_id"), F.lit(-(2**62)))).alias("_last")
    )
    return last.filter(F.col("_last.config_value").isNotNull()).select(
        "config_key", F.col("_last.config_value").alias("config_value"), F.col("_last.updated_at").alias("updated_at")
    )


def table_changes(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str], carry: list[str]) -> DataFrame:
    """Rows inserted, updated or deleted between two snapshots of a keyed table.

    A key only in ``new`` is an insert, only in ``old`` a delete, and in both
    with any ``compare`` column different (two nulls count as equal) an
    update.  ``carry`` columns take the new values, or the old ones for
    deletes.
    """
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    out = j.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
    return out.select(
        *keys,
        "change_type",
        *[
            F.when(F.col("change_type") == "delete", F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}")).alias(c)
            for c in carry
        ],
    )
