"""Treatment episodes: a member's claims for one diagnosis that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.exact import cents
from claimlens.operators.windows import prefix_sums
from claimlens.sources.claims import distinct_claims
from claimlens.sources.tables import store_table

DAY_MICROS = 86_400_000_000


def treatment_episodes(claims: DataFrame, gap_days: float = 30) -> DataFrame:
    """Episodes of each member and diagnosis code, and the share of the code's episodes that are shorter.

    A claim more than ``gap_days`` after the previous one with the same code starts a new
    episode. Claims without member and null codes are left out; a claim with several codes
    belongs to an episode of each.
    """
    rows = distinct_claims(claims.select("claim_id", "claim_date", "claim_amount", "diagnosis_codes", "claimant_info", "provider_info").where("claimant_info.member_id is not null"))
    rows = rows.select(
        F.col("claimant_info.member_id").alias("member_id"), F.explode(F.array_distinct("diagnosis_codes")).alias("diagnosis_code"),
        "claim_date", F.col("provider_info.provider_id").alias("provider"), cents(F.col("claim_amount")).alias("amount"),
    ).where("diagnosis_code is not null")
    course = ["member_id", "diagnosis_code"]
    gap = int(gap_days * DAY_MICROS)
    # Claims in one period of the gap's length belong together, so a course has at most one row per period and provider.
    period = F.floor(F.unix_micros("claim_date") / F.lit(max(gap, 1)))
    visits = rows.groupBy(*course, "provider", period.alias("period")).agg(
        F.min("claim_date").alias("started_at"), F.max("claim_date").alias("ended_at"), F.count("*").alias("claims"), F.sum("amount").alias("amount")
    )
    in_order = Window.partitionBy(*course).orderBy("started_at", "provider")
    last_end = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.unix_micros("started_at") - F.unix_micros(last_end) <= gap, 0).otherwise(1)
    numbered = visits.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    # First by provider, so that distinct providers are counted without gathering them.
    by_provider = numbered.groupBy(*course, "episode", "provider").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("claims").alias("claims"), F.sum("amount").alias("amount")
    )
    episodes = by_provider.groupBy(*course, "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("claims").alias("claims"),
        F.count("provider").alias("providers"), (F.sum("amount") / 100).alias("total_amount"),
    )
    # Lengths as instants after the epoch, since running sums go by time.
    length = F.timestamp_micros(F.unix_micros("ended_at") - F.unix_micros("started_at"))
    # Stored, since the comparison of lengths reads the episodes several times.
    episodes = store_table(episodes.drop("episode").withColumn("length", length), "treatment_episodes")
    lengths = episodes.groupBy("diagnosis_code", "length").agg(F.count("*").alias("shorter"))
    shorter = prefix_sums(lengths, lengths, ["diagnosis_code"], "length", ["shorter"], inclusive=False)
    totals = lengths.groupBy("diagnosis_code").agg(F.sum("shorter").alias("total"))
    return episodes.join(shorter, ["diagnosis_code", "length"]).join(totals, "diagnosis_code").select(
        *course, "started_at", "ended_at", "claims", "providers", "total_amount",
        (F.unix_micros("length") / DAY_MICROS).alias("duration_days"), (100 * F.col("shorter") / F.col("total")).alias("shorter_pct"),
    )


#: Reference SQL (DuckDB, with the claims table as a view), for pauses of 30 days.
TREATMENT_EPISODES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (claim_id) claim_id, claimant_info.member_id AS m, provider_info.provider_id AS p, claim_date AS d, claim_amount AS a,
         list_distinct(diagnosis_codes) AS codes
  FROM claims WHERE claimant_info.member_id IS NOT NULL
), x AS (SELECT m, p, d, a, claim_id, unnest(codes) AS code FROM c),
s AS (
  SELECT *, CASE WHEN epoch_us(d) - epoch_us(lag(d) OVER w) <= 30 * 86400000000 THEN 0 ELSE 1 END AS fresh
  FROM x WHERE code IS NOT NULL WINDOW w AS (PARTITION BY m, code ORDER BY d, claim_id)
), n AS (SELECT *, sum(fresh) OVER (PARTITION BY m, code ORDER BY d, claim_id) AS episode FROM s),
e AS (
  SELECT m, code, min(d) AS b, max(d) AS z, count(*) AS claims, count(DISTINCT p) AS providers, sum(a) AS total, epoch_us(max(d)) - epoch_us(min(d)) AS us
  FROM n GROUP BY m, code, episode
)
SELECT m AS member_id, code AS diagnosis_code, b AS started_at, z AS ended_at, claims, providers, total AS total_amount, us / 86400000000 AS duration_days,
       100.0 * (rank() OVER (PARTITION BY code ORDER BY us) - 1) / count(*) OVER (PARTITION BY code) AS shorter_pct
FROM e
"""
