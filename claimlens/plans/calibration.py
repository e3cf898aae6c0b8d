"""Correcting reported fraud probabilities by how often they proved true."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.plans.analysis import WITH_ANALYSIS
from claimlens.plans.fraud_model import CUTOFF
from claimlens.sources.claims import distinct_claims


def calibrate_fraud_probability(claims: DataFrame, analysis: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Reported and calibrated fraud probability of each analysed claim from ``cutoff`` on.

    Earlier claims teach the share of fraud at each reported probability, smoothed to
    the closest function that never decreases. It is a step function: between two
    reported probabilities the lower one's value holds, and below all of them the first. Null
    without earlier claims, and for a claim without reported probability.
    """
    reported = analysis.where("status != 'failed'").select("claim_id", "fraud_probability")
    rows = distinct_claims(claims.select("claim_id", "claim_date", "is_fraud")).join(reported, "claim_id")
    outcome = F.coalesce("is_fraud", F.lit(False)).cast("double")
    past = rows.where((F.col("claim_date") < F.lit(cutoff)) & F.col("fraud_probability").isNotNull())
    past = past.groupBy("fraud_probability").agg(F.avg(outcome).alias("outcome"), F.count("*").cast("double").alias("claims"))
    later = rows.where(F.col("claim_date") >= F.lit(cutoff)).select("claim_id", "fraud_probability")
    if past.isEmpty():
        return later.withColumn("calibrated_probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="fraud_probability", labelCol="outcome", weightCol="claims").fit(past)
    starts: dict[float, float] = {}  # each value of the function and where it begins
    for start, value in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True):
        starts.setdefault(value, start)
    steps = Bucketizer(splits=[-math.inf, *list(starts.values())[1:], math.inf], inputCol="fraud_probability", outputCol="step", handleInvalid="keep")
    value = F.get(F.array(*[F.lit(v) for v in starts]), F.col("step").cast("int"))
    return steps.transform(later).select("claim_id", "fraud_probability", F.when(F.col("fraud_probability").isNotNull(), value).alias("calibrated_probability"))


#: Reference SQL (DuckDB, with claims and model replies as views), for the cutoff 2024-11-01.
#: At each place the function is the largest of the least means over ranges around it.
CALIBRATE_FRAUD_PROBABILITY_SQL = WITH_ANALYSIS + """, r AS (
  SELECT claim_id, fraud_probability AS p, CAST(is_fraud AS INT) AS y, claim_date < TIMESTAMPTZ '2024-11-01 00:00:00+00' AS past
  FROM analysis JOIN (SELECT DISTINCT claim_id, is_fraud, claim_date FROM claims) c USING (claim_id) WHERE status <> 'failed'
), g AS (SELECT p, sum(sum(y)) OVER w AS ys, sum(count(*)) OVER w AS n, sum(y) AS y1, count(*) AS n1 FROM r WHERE past GROUP BY p WINDOW w AS (ORDER BY p)),
means AS (SELECT a.p AS low, b.p AS high, (b.ys - a.ys + a.y1) / (b.n - a.n + a.n1) AS mean FROM g a JOIN g b ON a.p <= b.p),
least_means AS (SELECT g.p, low, min(mean) AS mean FROM g JOIN means ON low <= g.p AND high >= g.p GROUP BY g.p, low),
f AS (SELECT p, max(mean) AS value FROM least_means GROUP BY p)
SELECT claim_id, r.p AS fraud_probability,
       (SELECT arg_min(value, abs(f.p - r.p)) FROM f WHERE f.p <= greatest(r.p, (SELECT min(p) FROM f))) AS calibrated_probability
FROM r WHERE NOT past
"""
