"""Claim and fraud figures for every combination of month, claim type and location, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.exact import cents
from claimlens.functions.replies import strip_text
from claimlens.functions.timeparts import utc_month
from claimlens.sources.claims import distinct_claims

DIMENSIONS = ["month", "claim_type", "location"]


def fraud_statistics(claims: DataFrame) -> DataFrame:
    """One row per subset of month, claim type and location and combination of their values.

    ``breakdown`` names the subset. A dimension outside it is null; inside it, null
    stands for unknown values. Claims are first added up per member, so that the eight
    subsets are formed from those sums and not from single claims.
    """
    location = F.upper(strip_text(F.col("claimant_info.location")))
    rows = distinct_claims(claims.select("claim_id", "claim_date", "claim_type", "claimant_info", "claim_amount", "is_fraud"))
    rows = rows.select(
        utc_month(F.col("claim_date")).alias("month"), "claim_type", F.when(location != "", location).alias("location"),
        F.col("claimant_info.member_id").alias("member"), cents(F.col("claim_amount")).alias("amount"), F.coalesce("is_fraud", F.lit(False)).alias("fraud"),
    )
    per_member = rows.groupBy(*DIMENSIONS, "member").agg(
        F.count("*").alias("claims"), F.count_if("fraud").alias("fraud_claims"), F.sum("amount").alias("amount"), F.sum(F.when(F.col("fraud"), F.col("amount"))).alias("fraud_amount")
    )
    named = [F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS]
    return per_member.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *named).alias("breakdown"), F.sum("claims").alias("claims"), F.count_distinct("member").alias("members"), F.sum("fraud_claims").alias("fraud_claims"),
        (F.coalesce(F.sum("amount"), F.lit(0)) / 100).alias("total_amount"), (F.coalesce(F.sum("fraud_amount"), F.lit(0)) / 100).alias("fraud_amount"),
    ).select("breakdown", *DIMENSIONS, "claims", "members", "fraud_claims", "total_amount", "fraud_amount")


#: Reference SQL (DuckDB, with the claims table as a view).
FRAUD_STATISTICS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (claim_id) CAST(date_trunc('month', claim_date) AS DATE) AS month, claim_type,
         nullif(upper(trim(claimant_info.location, ' ' || chr(9) || chr(10) || chr(13))), '') AS location,
         claimant_info.member_id AS m, claim_amount AS a, is_fraud AS f
  FROM claims
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(claim_type) = 0 THEN 'claim_type' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END) AS breakdown,
       month, claim_type, location, count(*) AS claims, count(DISTINCT m) AS members, count(*) FILTER (f) AS fraud_claims,
       sum(a) AS total_amount, coalesce(sum(a) FILTER (f), 0) AS fraud_amount
FROM c GROUP BY CUBE (month, claim_type, location)
"""
