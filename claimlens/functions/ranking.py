"""Ranking rows without gathering an unbounded set into one task.

* ``top_k`` keeps the first k rows of a global order.  Spark plans
  ``orderBy().limit(k)`` as a per-partition top-k followed by a merge of at
  most k rows per partition, so only ``k * partitions`` rows meet in one task.
* ``rank_all`` numbers every row of a global order.  It range-partitions the
  rows by the order, stores them with their partition number, numbers rows inside
  each partition, and adds the row counts of the earlier partitions (a table with
  one row per partition).
* ``rank_small`` numbers rows with a one-partition window; use it only where
  the row count is bounded by a small domain (schemes, claim types, months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.sources.tables import store_table


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with 1-based ranks.  ``order`` must be a total order."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_small(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based ranks over a small, bounded set of rows."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, groups: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based ranks (long) in ``order`` inside each group of ``groups`` (empty: one global order).

    ``order`` must make rows unique within a group.  The rows are
    range-partitioned on (groups, order), numbered inside each partition, and
    shifted by the row counts of the same group in earlier partitions.  A hot
    group is spread over many partitions instead of landing in one task.
    """
    cols = df.columns
    full = [F.col(g) for g in groups] + list(order)
    # Range bounds are drawn anew whenever the plan runs, so the numbers must be stored before two steps use them.
    ordered = store_table(df.repartitionByRange(*full).withColumn("_part", F.spark_partition_id()), "ranked_rows")
    numbered = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order))
    )
    sizes = numbered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = F.col("_part") == F.col("_o_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return numbered.join(offsets, cond).select(
        *cols, (F.col("_offset") + F.col("_local")).cast("long").alias(rank_col)
    )


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based ranks over every row of ``df`` in ``order`` (a total order), distributed."""
    return rank_within(df, [], order, rank_col)
