"""A fraud model trained on claims with known outcomes, which scores later claims without a hosted model.

What a claim says is turned into short signs: words and word pairs of its texts, its
type, diagnosis codes, provider, hour, and its amount in steps. Signs are hashed into a
vector of fixed length, on which a logistic regression is fitted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.claims import distinct_claims
from claimlens.sources.named import current_version, next_version
from claimlens.sources.tables import store_table

CUTOFF = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
#: The name under which the current model is stored.
MODEL = "fraud_model"
HASHED_SIGNS = 1 << 17
#: Strength of the penalty on large weights.
PENALTY = 0.01


def signs() -> Column:
    """What a claim shows, as an array of strings; never null."""
    text = F.lower(F.concat_ws(" . ", "claim_text", "treatment_description"))
    # Ids and amounts stand in the texts too; their digits say nothing about other claims.
    words = F.filter(F.split(text, r"[^\p{L}]+"), lambda w: w != "")

    def with_pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.concat(words, F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b)))

    # As a lambda's argument, the text is split once and not for each use of its words.
    spoken = F.element_at(F.transform(F.array(words), with_pairs), 1)

    def sign(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("none")))

    amount = F.round(F.log2(F.greatest("claim_amount", F.lit(0.0)) + 1) * 2)
    others = F.array(
        sign("type", F.col("claim_type")), sign("amount", amount), sign("type and amount", F.concat_ws(" ", "claim_type", amount)),
        sign("provider", F.col("provider_info.provider_id")), sign("hour", F.hour("claim_date")), sign("codes", F.size("diagnosis_codes")),
        sign("away", F.upper(F.trim("claimant_info.location")) != F.upper(F.trim("provider_info.location"))),
    )
    codes = F.transform(F.filter(F.coalesce("diagnosis_codes", F.array().cast("array<string>")), lambda c: c.isNotNull()), lambda c: F.concat(F.lit("code="), c))
    return F.concat(spoken, others, codes)


def train_fraud_model(claims: DataFrame, cutoff: dt.datetime = CUTOFF) -> str | None:
    """Learn is_fraud from the claims dated before ``cutoff`` and store the model as the current one.

    Returns the folder of the stored version, or None if no claim is that old.
    """
    past = distinct_claims(claims.where(F.col("claim_date") < F.lit(cutoff)))
    past = past.select(signs().alias("signs"), F.col("is_fraud").cast("double").alias("label"))
    if past.isEmpty():
        return None
    hashing = HashingTF(inputCol="signs", outputCol="features", numFeatures=HASHED_SIGNS, binary=True)
    # The regression reads its input more than once.
    learned = store_table(hashing.transform(past).select("features", "label"), "fraud_model_input")
    regression = LogisticRegression(regParam=PENALTY, maxIter=60, standardization=False)
    path = next_version(claims.sparkSession, MODEL)
    PipelineModel([hashing, regression.fit(learned)]).write().save(path)
    # Marks the version as complete, as Spark does for tables.
    claims.sparkSession.createDataFrame([(cutoff,)], "cutoff timestamp").write.mode("append").parquet(path)
    return path


def score_claims(spark: SparkSession, claims: DataFrame, path: str | None = None) -> DataFrame:
    """claim_id and fraud_probability of each distinct claim, by the current model or the one stored at ``path``."""
    model = PipelineModel.load(path or current_version(spark, MODEL))
    scored = model.transform(distinct_claims(claims.drop("is_fraud", "fraud_type", "fraud_indicators")).select("claim_id", signs().alias("signs")))
    return scored.select("claim_id", vector_to_array("probability")[1].alias("fraud_probability"))


def train_fraud_classifier(claims: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Train on the claims before ``cutoff`` and score the others; without any to learn from, each gets one half."""
    path = train_fraud_model(claims, cutoff)
    later = claims.where(F.col("claim_date") >= F.lit(cutoff))
    if path is None:
        return distinct_claims(later).select("claim_id", F.lit(0.5).alias("fraud_probability"))
    return score_claims(claims.sparkSession, later, path)
