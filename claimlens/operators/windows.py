"""Ordered operations per key that stay bounded when one key is hot.

A window partitioned by a key puts all rows of that key in one task.  When a
provider or member holds a large share of all claims, that task holds a large
share of the data.  These helpers split each key's rows into time buckets:
row-level windows run per (key, bucket), and a second window runs over one
summary row per (key, bucket), whose count is bounded by the number of
buckets, not by the number of claims.  Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _key_join(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def neighbour_row(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: list[str],
    carry: list[str],
    out: str,
    direction: str = "previous",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``out``: a struct of ``order + carry`` from the previous (or next) row of the same key.

    Rows are ordered by ``order`` (its first column is the timestamp ``ts``;
    the rest break ties).  The first row of a key gets null.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    rec = F.struct(*[F.col(c) for c in order + carry])
    d = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds)).withColumn("_rec", rec)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inside = F.lag("_rec").over(w) if direction == "previous" else F.lead("_rec").over(w)
    d = d.withColumn("_inside", inside)
    edge = F.max("_rec") if direction == "previous" else F.min("_rec")
    edges = d.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    shifted = F.lag("_edge").over(wb) if direction == "previous" else F.lead("_edge").over(wb)
    edges = edges.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"), shifted.alias("_adjacent"))
    cond = F.col("_bucket") == F.col("_k_bucket")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = d.join(edges, cond, "left")
    return joined.select(
        *df.columns, F.coalesce(F.col("_inside"), F.col("_adjacent")).alias(out)
    )


def prefix_sums(
    events: DataFrame,
    queries: DataFrame,
    keys: list[str],
    ts: str,
    values: list[str],
    inclusive: bool,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """For each distinct (keys, ts) of ``queries``, sums of ``values`` over events of the key.

    Events count when their time is before the query time (``inclusive``:
    at or before).  Returns ``keys + [ts] + values``; keys must be non-null.
    """
    ev = events.select(*keys, F.col(ts), *[F.col(v).cast("long").alias(v) for v in values])
    ev = ev.groupBy(*keys, ts).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_is_query", F.lit(0))
    q = queries.select(*keys, ts).distinct()
    q = q.select(*keys, ts, *[F.lit(0).cast("long").alias(v) for v in values], F.lit(1).alias("_is_query"))
    rows = ev.unionByName(q).withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))

    # Totals of earlier buckets, from one summary row per (key, bucket).
    totals = rows.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(v).over(wb), F.lit(0)).alias(f"_b_{v}") for v in values]
    )

    # Running totals inside the bucket.  At equal times, events sort before
    # queries when inclusive, after them otherwise.
    tie = F.col("_is_query") if inclusive else -F.col("_is_query")
    wi = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts), tie).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select(
        *keys, ts, "_bucket", "_is_query", *[F.sum(v).over(wi).alias(f"_i_{v}") for v in values]
    ).filter(F.col("_is_query") == 1)
    joined = inside.join(before, [*keys, "_bucket"], "left")
    return joined.select(
        *keys, ts, *[(F.col(f"_i_{v}") + F.coalesce(F.col(f"_b_{v}"), F.lit(0))).alias(v) for v in values]
    )
