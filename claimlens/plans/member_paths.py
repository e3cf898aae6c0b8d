"""What a member's claims tell in order of time: the history behind each claim, and moves between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.windows import neighbour_row, prefix_sums
from claimlens.sources.claims import distinct_claims

#: Amounts are added up in whole ten-thousandths, so that the order of claims makes no difference.
UNITS = 10_000


def claimant_history(claims: DataFrame) -> DataFrame:
    """Each claim with its member's earlier claims, their amount and last date, and others on the same day (UTC).

    Earlier means a strictly earlier claim_date. Claims without member keep their row,
    with nulls.
    """
    claims = distinct_claims(claims.select("claim_id", "claim_date", "claim_amount", F.col("claimant_info.member_id").alias("member_id")))
    known = claims.where("member_id is not null").select(
        "member_id", "claim_date", F.lit(1).alias("prior_claims"), F.round(F.col("claim_amount") * UNITS).cast("long").alias("prior_amount")
    )
    sums = prefix_sums(known, known, ["member_id"], "claim_date", ["prior_claims", "prior_amount"], inclusive=False)
    times = neighbour_row(known.select("member_id", "claim_date").distinct(), ["member_id"], "claim_date", ["claim_date"], [], "previous")
    day = F.to_date("claim_date").alias("day")
    days = known.groupBy("member_id", day).agg((F.count("*") - 1).alias("concurrent_claims"))
    rows = claims.join(sums, ["member_id", "claim_date"], "left").join(times, ["member_id", "claim_date"], "left")
    return rows.withColumn("day", F.to_date("claim_date")).join(days, ["member_id", "day"], "left").select(
        "claim_id", "member_id", "prior_claims", (F.col("prior_amount") / UNITS).alias("prior_amount"),
        F.col("previous.claim_date").alias("previous_claim_date"), "concurrent_claims",
    )


def referral_flows(claims: DataFrame, days: float = 30) -> DataFrame:
    """How often members go from one provider straight to another within ``days``, and the share of all moves out of the first."""
    visits = claims.select("claim_id", "claim_date", F.col("claimant_info.member_id").alias("member"), F.col("provider_info.provider_id").alias("provider"))
    visits = distinct_claims(visits.where("member is not null and provider is not null"))
    visits = neighbour_row(visits, ["member"], "claim_date", ["claim_date", "claim_id"], ["provider"], "following", "next")
    soon = F.unix_micros("following.claim_date") - F.unix_micros("claim_date") <= int(days * 86_400_000_000)
    moves = visits.where((F.col("provider") != F.col("following.provider")) & soon)
    # First by member, so that a busy pair of providers is counted in many tasks.
    by_member = moves.groupBy(F.col("provider").alias("from_provider_id"), F.col("following.provider").alias("to_provider_id"), "member").agg(F.count("*").alias("moves"))
    flows = by_member.groupBy("from_provider_id", "to_provider_id").agg(F.sum("moves").alias("moves"), F.count("*").alias("members"))
    totals = flows.groupBy("from_provider_id").agg(F.sum("moves").alias("total"))
    return flows.join(totals, "from_provider_id").withColumn("share_pct", 100 * F.col("moves") / F.col("total")).drop("total")


#: Reference SQL (DuckDB, with the claims table as a view).
CLAIMANT_HISTORY_SQL = """
WITH c AS (
  SELECT DISTINCT ON (claim_id) claim_id, claimant_info.member_id AS m, claim_date AS d, claim_amount AS a FROM claims
)
SELECT x.claim_id, x.m AS member_id,
       CASE WHEN x.m IS NOT NULL THEN count(y.claim_id) FILTER (y.d < x.d) END AS prior_claims,
       CASE WHEN x.m IS NOT NULL THEN coalesce(sum(y.a) FILTER (y.d < x.d), 0) END AS prior_amount,
       max(y.d) FILTER (y.d < x.d) AS previous_claim_date,
       CASE WHEN x.m IS NOT NULL THEN count(y.claim_id) FILTER (y.claim_id <> x.claim_id AND CAST(y.d AS DATE) = CAST(x.d AS DATE)) END AS concurrent_claims
FROM c x LEFT JOIN c y ON x.m = y.m GROUP BY x.claim_id, x.m
"""

REFERRAL_FLOWS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (claim_id) claim_id, claimant_info.member_id AS m, provider_info.provider_id AS p, claim_date AS d FROM claims
  WHERE claimant_info.member_id IS NOT NULL AND provider_info.provider_id IS NOT NULL
), steps AS (
  SELECT m, p, lead(p) OVER w AS q, d, lead(d) OVER w AS e FROM c WINDOW w AS (PARTITION BY m ORDER BY d, claim_id)
), flows AS (
  SELECT p, q, count(*) AS moves, count(DISTINCT m) AS members FROM steps WHERE p <> q AND e - d <= INTERVAL 720 HOURS GROUP BY p, q
)
SELECT p AS from_provider_id, q AS to_provider_id, moves, members, 100.0 * moves / sum(moves) OVER (PARTITION BY p) AS share_pct FROM flows
"""
