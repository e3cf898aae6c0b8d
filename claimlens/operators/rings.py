"""Rings of providers that share members, a sign of referrals for money.

No single claim shows such a ring. Two providers are linked when several members
have claims with both, and a ring is everything that links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.components import connected_components
from claimlens.sources.tables import store_table

#: Providers of one member that meet in one task; longer lists are paired block by block.
BLOCK_PROVIDERS = 1_000


def provider_links(claims: DataFrame, min_shared: int = 3, block_providers: int = BLOCK_PROVIDERS) -> DataFrame:
    """Pairs of providers (a < b) with at least ``min_shared`` members in common.

    A member's providers are split into blocks and each two blocks are joined on
    their own, so no task holds all pairs of a busy member. Counts are added up
    before the shuffle. Claims without member or provider link nothing, and repeated
    claims count once.
    """
    seen = claims.select(F.col("claimant_info.member_id").alias("member"), F.col("provider_info.provider_id").alias("provider"))
    seen = seen.where("member is not null and provider is not null").distinct()
    sizes = seen.groupBy("member").agg(F.count("*").alias("n")).where("n > 1")
    rows = seen.join(sizes.select("member", F.ceil(F.col("n") / block_providers).cast("int").alias("blocks")), "member")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("provider"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    left, right = (rows.select("member", "low", "high", F.col("provider").alias(side), F.col("block").alias(f"{side}_block")) for side in "ab")
    pairs = left.join(right, ["member", "low", "high"]).where("a < b and (low = high or a_block != b_block)")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared_members")).where(F.col("shared_members") >= min_shared)


#: Members with more providers than this are busy: no pairs are made of their providers.
BUSY_PROVIDERS = 1_000


def provider_links_bounded(claims: DataFrame, min_shared: int = 3, busy: int = BUSY_PROVIDERS) -> DataFrame:
    """Pairs of providers (a, b) whose connected groups are those of `provider_links`, in bounded number.

    Pairs are listed only for members with up to ``busy`` providers; how many busy
    members such a pair shares is read off both providers' short lists of them.
    Providers that share busy members alone are linked if they have ``min_shared`` of
    them in common: each such set of busy members ties its providers to the first of
    them, and providers with equal lists are tied to one that stands for all.
    """
    seen = claims.select(F.col("claimant_info.member_id").alias("member"), F.col("provider_info.provider_id").alias("provider"))
    seen = seen.where("member is not null and provider is not null").distinct()
    sizes = seen.groupBy("member").agg(F.count("*").alias("n")).where("n > 1")
    rows = store_table(seen.join(sizes, "member"), "shared_members")
    lists = rows.where(F.col("n") > busy).groupBy("provider").agg(F.array_sort(F.collect_set("member")).alias("busy"))
    lists = store_table(lists, "busy_members")

    few = rows.where(F.col("n") <= busy)
    pairs = few.select("member", F.col("provider").alias("a")).join(few.select("member", F.col("provider").alias("b")), "member").where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    for side in "ab":
        pairs = pairs.join(lists.select(F.col("provider").alias(side), F.col("busy").alias(f"busy_{side}")), side, "left")
    both = F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    links = pairs.where(F.col("shared") + F.when(F.col("busy_a").isNull() | F.col("busy_b").isNull(), 0).otherwise(both) >= min_shared).select("a", "b")

    alike = lists.where(F.size("busy") >= min_shared)
    first = store_table(alike.groupBy("busy").agg(F.min("provider").alias("first")), "busy_lists")
    same = alike.join(first, "busy").where("provider != first").select(F.col("first").alias("a"), F.col("provider").alias("b"))
    sets = first.select("first", "busy", F.array().cast("array<string>").alias("chosen"))
    for _ in range(min_shared):
        later = F.filter("busy", lambda m: (F.size("chosen") == 0) | (m > F.array_max("chosen")))
        sets = sets.select("first", "busy", "chosen", F.explode(later).alias("member")).select("first", "busy", F.array_append("chosen", F.col("member")).alias("chosen"))
    sets = sets.select("chosen", "first")
    least = sets.groupBy("chosen").agg(F.min("first").alias("a"))
    tied = sets.join(least, "chosen").where("first != a").select("a", F.col("first").alias("b")).distinct()
    return links.union(same).union(tied)


def provider_rings_bounded(claims: DataFrame, min_shared: int = 3, busy: int = BUSY_PROVIDERS) -> DataFrame:
    """The rings of `provider_rings`, also where single members have very many providers."""
    return rings_of(provider_links_bounded(claims, min_shared, busy))


def rings_of(links: DataFrame) -> DataFrame:
    rings = connected_components(links.select("a", "b")).toDF("provider_id", "ring_id")
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return rings.join(sizes, "ring_id").select("provider_id", "ring_id", "ring_size")


def provider_rings(claims: DataFrame, min_shared: int = 3) -> DataFrame:
    """One row per linked provider: its ring, named by the smallest provider id in it, and the ring's size."""
    return rings_of(provider_links(claims, min_shared))


#: Reference SQL (DuckDB, with the claims table as a view).
PROVIDER_RINGS_SQL = """
WITH RECURSIVE seen AS (
  SELECT DISTINCT claimant_info.member_id AS m, provider_info.provider_id AS p
  FROM claims WHERE claimant_info.member_id IS NOT NULL AND provider_info.provider_id IS NOT NULL
), links AS (
  SELECT x.p AS a, y.p AS b FROM seen x JOIN seen y ON x.m = y.m AND x.p <> y.p GROUP BY ALL HAVING count(*) >= 3
), reached AS (
  SELECT a AS p, a AS r FROM links
  UNION
  SELECT links.b, reached.r FROM reached JOIN links ON links.a = reached.p
), rings AS (
  SELECT p AS provider_id, min(r) AS ring_id FROM reached GROUP BY p
)
SELECT provider_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM rings
"""
