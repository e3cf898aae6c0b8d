"""The trained fraud model: what it finds, and what must not change its scores."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.plans import fraud_model
from claimlens.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    return claims, fraud_model.train_fraud_classifier(claims).cache()


def test_fraud_scores_above_other_claims(scored):
    claims, scores = scored
    later = claims.where(F.col("claim_date") >= F.lit(fraud_model.CUTOFF)).dropDuplicates(["claim_id"])
    rows = scores.join(later.select("claim_id", F.col("is_fraud").cast("double").alias("label")), "claim_id")
    assert rows.count() == later.count() == scores.where("fraud_probability between 0 and 1").count()
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(rows) > 0.85


def test_outcomes_of_scored_claims_change_nothing(spark, scored):
    claims, scores = scored
    late = F.col("claim_date") >= F.lit(fraud_model.CUTOFF)
    turned = claims.withColumn("is_fraud", F.when(late, ~F.col("is_fraud")).otherwise(F.col("is_fraud"))).withColumn("fraud_type", F.when(~late, F.col("fraud_type")))
    other = fraud_model.train_fraud_classifier(turned.union(turned.where(late))).withColumnRenamed("fraud_probability", "other")
    assert other.count() == scores.count()
    assert scores.join(other, "claim_id").where("abs(fraud_probability - other) > 1e-9").count() == 0


def test_odd_claims_and_the_stored_model(spark, scored, odd):
    claims = read_table(spark, odd, "claims")
    blank = claims.limit(1).select(*(F.lit("blank").alias(c) if c == "claim_id" else F.lit(None).cast(t).alias(c) for c, t in claims.dtypes))
    scores = fraud_model.score_claims(spark, claims.union(blank))
    assert scores.where("fraud_probability between 0 and 1").count() == claims.select("claim_id").distinct().count() + 1
    assert {r["fraud_probability"] for r in fraud_model.train_fraud_classifier(claims.where(F.col("claim_date") >= F.lit(fraud_model.CUTOFF))).collect()} == {0.5}


def test_texts_are_split_once(spark):
    """Words and word pairs come from one pass over a text."""
    claims = spark.createDataFrame([], schemas.CLAIMS)
    plan = claims.select(fraud_model.signs().alias("signs"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("split(") == 1
