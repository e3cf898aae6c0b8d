"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random sign flips, each followed by a fast
Hadamard transform) turns a unit vector; the signed axis it then lies nearest to
is its bucket. Every table has rotations of its own. A query looks not only into
its own bucket of a table but into those of its ``probes`` nearest signed axes,
and each candidate found is scored exactly.

Buckets depend on direction alone, while a long vector has large products in many
directions. Vectors of a length that few others have are therefore compared with
every query, and so are all vectors with a query that found fewer than asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import stored

#: Measured recall of the 20 nearest with these values, on 64 dimensions: 0.97 of 2,000 vectors, more of larger tables.
TABLES, PROBES = 8, 16
#: Indexed vectors that one task holds of a bucket at most, on average; larger buckets are split.
BUCKET_ROWS = 20_000
#: Lengths are told apart by quarter powers of two; a band of at most this many vectors is compared with every query.
BAND_ROWS = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x / np.sqrt(width)


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Each rotated row's product with every signed axis, 2 * width columns."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * signs)
    return np.concatenate([turned, -turned], axis=1)


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def scored(asked: DataFrame, kept: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` items of each query among those with equal ``keys``, exactly scored."""

    def score(asked: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        kept = kept.assign(vector=kept["vector"].map(bytes)).drop_duplicates(["id", "vector"])
        found = []
        if len(asked) and len(kept):
            ids = kept["id"].to_numpy()
            y = np.frombuffer(b"".join(kept["vector"]), dtype=np.float64).reshape(len(kept), -1)
            for start in range(0, len(asked), 1024):
                block = asked.iloc[start : start + 1024]
                x = np.frombuffer(b"".join(block["vector"]), dtype=np.float64).reshape(len(block), -1)
                near = x @ y.T
                near[block["id"].to_numpy()[:, None] == ids] = -np.inf
                if len(ids) > k:
                    least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k]
                    row, col = np.nonzero(near >= least[:, None] - 1e-9 * np.abs(least[:, None]))
                else:
                    row, col = np.nonzero(near > -np.inf)
                row, col = row[near[row, col] > -np.inf], col[near[row, col] > -np.inf]
                exact = np.einsum("ij,ij->i", x[row], y[col])
                order = np.lexsort((ids[col], -exact, row))
                row, col, exact = row[order], col[order], exact[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                top = place < k
                found.append(pd.DataFrame({"query_id": block["id"].to_numpy()[row[top]], "id": ids[col[top]], "score": exact[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    # Both sides may descend from one table; new column instances keep them apart.
    asked, kept = (df.select(*(F.col(c).alias(c) for c in [*keys, "id", "vector"])) for df in (asked, kept))
    return asked.groupBy(keys).cogroup(kept.groupBy(keys)).applyInPandas(score, "query_id long, id long, score double")


def in_buckets(asked: DataFrame, kept: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """Each query's best items in the buckets it looks into."""

    def hashed(copies: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for width, rows in batch.groupby("width"):
                    x = np.stack(rows["vector"].to_numpy())
                    raw = np.array([v.tobytes() for v in x], dtype=object)
                    for table in range(tables):
                        buckets = np.argsort(-signed_axes(x, table), axis=1)[:, :copies]
                        each = buckets.shape[1]
                        yield pd.DataFrame({"width": width, "table": table, "bucket": buckets.ravel(), "id": np.repeat(rows["id"].to_numpy(), each), "vector": np.repeat(raw, each)})

        return run

    schema = "width int, table int, bucket int, id long, vector binary"
    bucket = ["width", "table", "bucket"]
    kept = kept.select("width", "id", "vector").mapInPandas(hashed(1), schema)
    # At most two rows per table and dimension: small at any number of vectors.
    sizes = F.broadcast(kept.groupBy(bucket).agg(F.ceil(F.count("*") / F.lit(BUCKET_ROWS)).cast("int").alias("parts")))
    kept = kept.join(sizes, bucket).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    asked = asked.select("width", "id", "vector").mapInPandas(hashed(probes), schema).join(sizes, bucket).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return scored(asked, kept, [*bucket, "part"], k)


def among_all(asked: DataFrame, kept: DataFrame, k: int) -> DataFrame:
    """Each query's best items, every pair being scored; blocks of queries meet blocks of items."""
    parts = [max(1, -(-df.count() // BUCKET_ROWS)) for df in (asked, kept)]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in parts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    asked = asked.withColumn("query_part", own[0]).withColumn("part", every[1])
    kept = kept.withColumn("part", own[1]).withColumn("query_part", every[0])
    return scored(asked, kept, ["width", "query_part", "part"], k)


def best_of(pairs: DataFrame, k: int) -> DataFrame:
    """The first ``k`` items of each query, ranked."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest(queries: DataFrame, items: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` items of largest inner product found for each query, or all if there are fewer.

    ``queries`` and ``items`` have columns ``id`` (long) and ``vector`` (array of
    numbers). Returns query_id, rank from 1, id and score; equal scores go to the
    smaller id. A query never finds the item with its own id. Rows whose id is
    null, or whose vector is null, zero or holds a null or non-finite component,
    take no part; nor do items whose vector has another length than the query's.
    Repeated items count once per id and vector. Other columns are ignored.
    """
    asked, kept = (
        df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))
        for df in (queries, items)
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    kept = kept.withColumn("band", F.round(4 * F.log2(F.greatest(norm, F.lit(1e-300)))).cast("int"))
    sizes = kept.groupBy("width", "band").count().collect()
    rare = [(r["width"], r["band"]) for r in sizes if r["count"] <= BAND_ROWS]
    pairs = in_buckets(asked, kept, k, tables, probes)
    if rare:
        bands = F.broadcast(asked.sparkSession.createDataFrame(rare, "width int, band int"))
        pairs = pairs.union(among_all(asked, kept.join(bands, ["width", "band"], "left_semi"), k))
    found = stored(best_of(pairs, k), "nearest")
    short = asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti")
    if short.isEmpty():
        return found
    widths = F.broadcast(short.select("width").distinct())
    return best_of(found.select("query_id", "id", "score").union(among_all(short, kept.join(widths, "width", "left_semi"), k)), k)
