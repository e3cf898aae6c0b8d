"""Approximate nearest-neighbour join of a vector table with itself.

Random unit vectors, the anchors, stand for buckets. Each row is filed under the
anchors nearest to it, and as a query it looks under more of them. The number of
anchors grows with the table, so a query scores a falling share of it. How many
anchors a query visits is settled before the join, on a sample of queries whose exact
hits are known: the fewest that find the wanted share of them. Rows with equal vectors
are searched once and share their hits, and large buckets are compared in parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.search import common_length, usable
from claimlens.sources.tables import store_table

#: Anchors under which a row is filed.
FILED_UNDER = 8
#: Queries whose exact hits are looked up to choose the settings and to foretell the recall.
SAMPLED_QUERIES = 2_000
#: What the sample must find beyond the target, as the whole table may find a little less.
MARGIN = 0.015
#: Rows of a bucket that are compared at once, on either side.
PART_ROWS = 4_096
#: Rows that are compared with all sampled queries at once.
SAMPLE_ROWS = 1_024
#: Products with anchors that are held at once.
PRODUCTS = 1 << 21


def anchors_for(rows: int) -> int:
    """A power of two near 16 times the square root of the number of rows."""
    return max(64, 1 << round(math.log2(16 * math.sqrt(max(rows, 1)))))


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.tolist()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def anchors(count: int, size: int) -> np.ndarray:
    x = np.random.default_rng(11).normal(size=(count, size))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_anchors(x: np.ndarray, table: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` anchors nearest to each row, in any order."""
    found = np.empty((len(x), min(count, len(table))), np.int32)
    rows = max(1, PRODUCTS // len(table))
    for at in range(0, len(x), rows):
        distances = -(x[at : at + rows] @ table.T)
        found[at : at + rows] = np.argpartition(distances, found.shape[1] - 1, axis=1)[:, :count]
    return found


def anchors_to_visit(queries: np.ndarray, filed: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How many anchors each query must visit, nearest first, to come to one of those in its row of ``filed``."""
    found = np.empty(len(queries), np.int64)
    rows = max(1, PRODUCTS // len(table))
    for at in range(0, len(queries), rows):
        products = queries[at : at + rows] @ table.T
        nearest = np.take_along_axis(products, filed[at : at + rows], axis=1).max(axis=1, keepdims=True)
        found[at : at + rows] = (products > nearest).sum(axis=1) + 1
    return found


@dataclass
class JoinPlan:
    """Settings of a join, and what they will find.

    rows: usable rows (vec_id, label, key); vectors: one row per distinct vector (key,
    vector, copies, members: the first k + 1 of its rows). Both are stored tables.
    """

    rows: DataFrame
    vectors: DataFrame
    k: int
    size: int
    anchors: int
    visited: int
    queries: int
    exact_hits: int
    recall: float | None


def distinct_vectors(table: DataFrame, k: int) -> tuple[DataFrame, DataFrame, int]:
    """The usable rows of the common length, their distinct vectors, and that length."""
    size = common_length(table) or 0
    rows = table.where(usable(F.col("embedding")) & (F.size("embedding") == size))
    key = F.concat(*(F.lpad(F.hex(h("embedding").cast("long")), 16, "0") for h in (F.xxhash64, F.hash)))
    rows = rows.select("vec_id", "label", "embedding", key.alias("key"))
    first = Window.partitionBy("key").orderBy("vec_id")
    members = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    members = members.groupBy("key").agg(F.min_by("embedding", "place").alias("vector"), F.array_sort(F.collect_list(F.struct("vec_id", "label"))).alias("members"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    return store_table(rows.drop("embedding"), "join_rows"), store_table(members.join(copies, "key"), "join_vectors"), size


def exact_sample(vectors: DataFrame, sample: pd.DataFrame, k: int, table: np.ndarray) -> pd.DataFrame:
    """The exact nearest vectors of each sampled one: query (number), score, members, and reach.

    reach tells how many anchors the query must visit, nearest first, to find the hit.
    """
    queries, places = unit(sample["vector"]), pd.Index(sample["key"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SAMPLE_ROWS):
                part = batch.iloc[at : at + SAMPLE_ROWS]
                x = unit(part["vector"])
                scores = queries @ x.T
                own = places.get_indexer(part["key"])
                scores[own[own >= 0], np.flatnonzero(own >= 0)] = -np.inf
                query, hit = best(scores, k)
                kept, hit_rows = np.unique(hit, return_inverse=True)
                filed = nearest_anchors(x[kept], table, FILED_UNDER)[hit_rows]
                yield pd.DataFrame({"query": query, "score": scores[query, hit], "filed": list(filed), "members": part["members"].to_numpy()[hit]})

    members = dict(vectors.dtypes)["members"]
    found = vectors.mapInPandas(search, f"query long, score double, filed array<int>, members {members}")
    ranked = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "members")))
    rows = ranked.where(F.col("place") <= k).select("query", "score", "filed", F.explode("members.vec_id").alias("vec_id"))
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
    hits = ranked.where(F.col("place") <= k).toPandas()
    filed = np.array(hits["filed"].to_list(), np.int64).reshape(len(hits), -1)
    return hits.assign(reach=anchors_to_visit(queries[hits["query"]], filed, table))


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, with those equal to the last of them."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        return np.nonzero((scores >= least) & (scores > -np.inf))
    return np.nonzero(scores > -np.inf)


def plan_join(table: DataFrame, k: int = 3, target: float = 0.9) -> JoinPlan:
    """Choose the settings with which `approximate_join` finds the share ``target`` of all exact hits.

    ``table`` has vec_id, embedding and label. Vectors that are null, zero or of an
    uncommon length take no part. All hits of up to SAMPLED_QUERIES distinct vectors are
    looked up exactly, each in one pass over the table. Copies of one vector find each
    other always; the sample counts what else they need.
    """
    rows, vectors, size = distinct_vectors(table, k)
    queries, count = rows.count(), vectors.count()
    exact_hits = queries * min(k, max(queries - 1, 0))
    plan = JoinPlan(rows, vectors, k, size, anchors_for(count), 1, queries, exact_hits, 1.0 if exact_hits else None)
    # Who has k copies or more needs no search.
    seeking = vectors.where(F.col("copies") <= k)
    sample = seeking.orderBy("key").limit(SAMPLED_QUERIES).select("key", "vector", "copies").toPandas()
    if not exact_hits or sample.empty or count < 2:
        return plan
    hits = exact_sample(vectors, sample, k, anchors(plan.anchors, size))
    copies = sample["copies"].to_numpy()[hits["query"]]
    wanted = hits["place"].to_numpy() <= k - copies + 1
    weights = np.bincount(hits["reach"][wanted], copies[wanted], minlength=plan.anchors + 1)
    missing = (weights.sum() - np.cumsum(weights)) * seeking.count() / len(sample)
    recall = 1 - missing / exact_hits
    plan.visited = max(1, int(np.argmax(recall >= min(1, target + MARGIN))))
    plan.recall = float(recall[plan.visited])
    return plan


def parts(size: str) -> Column:
    return F.ceil(F.col(size) / PART_ROWS).cast("int")


def approximate_join(plan: JoinPlan) -> DataFrame:
    """The nearest other rows of each row: query_id, rank, vec_id, label, score (exact cosine similarity)."""
    k, size, count = plan.k, plan.size, plan.anchors
    kind = dict(plan.vectors.dtypes)["vector"]

    def filed(under: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            table = anchors(count, size)
            for batch in batches:
                for at in range(0, len(batch), PART_ROWS):
                    part = batch.iloc[at : at + PART_ROWS]
                    yield pd.DataFrame({"key": part["key"], "vector": part["vector"], "anchors": list(nearest_anchors(unit(part["vector"]), table, under))})

        rows = plan.vectors.select("key", "vector").mapInPandas(run, f"key string, vector {kind}, anchors array<int>")
        return rows.select("key", "vector", F.explode("anchors").alias("anchor"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with a part of their own, once for each part of the other side."""
        rows = rows.join(F.broadcast(sizes), "anchor").withColumn(own, F.pmod(F.xxhash64("key"), parts(f"{own}_rows")).cast("int"))
        return rows.select("anchor", own, F.explode(F.sequence(F.lit(0), parts(f"{other}_rows") - 1)).alias(other), "key", "vector")

    index, queries = store_table(filed(FILED_UNDER), "join_index"), store_table(filed(plan.visited), "join_queries")
    # One row for each anchor, of which there are few even for very large tables.
    sizes = index.groupBy("anchor").agg(F.count("*").alias("index_rows")).join(queries.groupBy("anchor").agg(F.count("*").alias("query_rows")), "anchor")
    sizes = store_table(sizes, "join_buckets")

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query": [], "hit": [], "score": []})
        scores = unit(asking["vector"]) @ unit(there["vector"]).T
        names, hits = asking["key"].to_numpy(), there["key"].to_numpy()
        scores[names[:, None] == hits[None, :]] = -np.inf
        query, hit = best(scores, k)
        return pd.DataFrame({"query": names[query], "hit": hits[hit], "score": scores[query, hit]})

    bucket = ["anchor", "query", "index"]
    left, right = dealt(queries, "query", "index"), dealt(index, "index", "query")
    found = left.groupBy(*bucket).cogroup(right.groupBy(*bucket)).applyInPandas(compare, "query string, hit string, score double")
    found = found.groupBy("query", "hit").agg(F.max("score").alias("score"))
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "hit"))).where(F.col("place") <= k)
    members = plan.vectors.select(F.col("key").alias("hit"), "members")
    own = members.select(F.col("hit").alias("query"), F.lit(1.0).alias("score"), "members")
    near = found.join(members, "hit").select("query", "score", "members").union(own)
    entry = F.struct((-F.col("score")).alias("distance"), F.col("member.vec_id").alias("vec_id"), F.col("member.label").alias("label"))
    lists = near.select("query", "score", F.explode("members").alias("member")).groupBy("query").agg(F.array_sort(F.collect_list(entry)).alias("hits"))
    lists = store_table(lists.select(F.col("query").alias("key"), F.slice("hits", 1, k + 1).alias("hits")), "join_hits")
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k)
    rows = plan.rows.select(F.col("vec_id").alias("query_id"), "key").join(lists, "key").select("query_id", F.posexplode(others).alias("rank", "hit"))
    return rows.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.label", (-F.col("hit.distance")).alias("score"))


def similarity_join_lsh(table: DataFrame, k: int = 3, target: float = 0.9) -> DataFrame:
    """Nearly all hits of the exact join, with exact scores, for a share of its work that falls as the table grows."""
    return approximate_join(plan_join(table, k, target))


def similarity_join_lsh_recall(table: DataFrame, k: int = 3, target: float = 0.9) -> DataFrame:
    """One row that foretells what the join will find: queries, exact_hits and recall (null without exact hits)."""
    plan = plan_join(table, k, target)
    return table.sparkSession.createDataFrame([(plan.queries, plan.exact_hits, plan.recall)], "queries long, exact_hits long, recall double")
