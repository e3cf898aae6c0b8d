"""How closely shared members tie each provider to confirmed fraud.

Guilt spreads by a random walk from claim to claim of the same member, which starts
anew at a fraudulent claim in 15% of its steps. A provider's score is its share of all
visits; its lift is that share relative to its share of all claims.

Lifts are simpler to compute than scores: a step gives each member the mean lift of its
claims' providers, and each provider the mean of its claims' members. The sum of
all steps, weighted by how often the walk gets that far, is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.claims import distinct_claims
from claimlens.sources.tables import store_table

RESTART = 0.15
#: Largest error of a score, relative to it.
TOLERANCE = 0.0005


def fraud_network_scores(claims: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Claims, fraudulent claims, score and lift of every provider that has claims with a member.

    Scores add up to 1, or are all 0 without fraud. Claims without member or provider
    are left out.
    """
    rows = claims.select("claim_id", F.col("claimant_info.member_id").alias("member"), F.col("provider_info.provider_id").alias("provider_id"), "is_fraud")
    rows = distinct_claims(rows.where("member is not null and provider_id is not null"))
    ties = store_table(rows.groupBy("provider_id", "member").agg(F.count("*").alias("claims"), F.count_if("is_fraud").alias("fraud_claims")), "member_ties")
    providers = ties.groupBy("provider_id").agg(F.sum("claims").alias("claims"), F.sum("fraud_claims").alias("fraud_claims"))
    total, fraud = ties.agg(F.sum("claims"), F.sum("fraud_claims")).first()
    if not fraud:
        return providers.withColumns({"score": F.lit(0.0), "lift": F.lit(0.0)})

    def mean(value: str) -> F.Column:
        return F.sum(F.col("claims") * F.col(value)) / F.sum("claims")

    start = F.col("fraud_claims") / F.col("claims") * (total / fraud)
    state = store_table(providers.select("provider_id", start.alias("now"), (RESTART * start).alias("lift")), "network_lifts")
    reached, weight = state.where("lift > 0").count(), 1.0
    while True:
        weight *= 1 - RESTART
        of_members = ties.join(state, "provider_id").groupBy("member").agg(mean("now").alias("of_member"))
        moved = ties.join(of_members, "member").groupBy("provider_id").agg(mean("of_member").alias("next"))
        state = store_table(
            state.join(moved, "provider_id").select(
                "provider_id", F.col("next").alias("now"), (F.col("lift") + RESTART * weight * F.col("next")).alias("lift"), F.abs(F.col("next") - F.col("now")).alias("change")
            ),
            "network_lifts",
        )
        change, least, now_reached = state.agg(F.max("change"), F.min(F.when(F.col("lift") > 0, F.col("lift"))), F.count_if(F.col("lift") > 0)).first()
        # No later step changes a lift by more than this one did, so taking all of them as equal to this one errs by no more than:
        error = weight * change * (1 - RESTART) / RESTART
        if now_reached == reached and error <= tolerance * least:
            break
        reached = now_reached
    lift = F.col("lift") + weight * (1 - RESTART) * F.col("now")
    return providers.join(state, "provider_id").select("provider_id", providers["claims"], "fraud_claims", (lift * F.col("claims") / total).alias("score"), lift.alias("lift"))
