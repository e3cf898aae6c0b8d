"""The claims feed: typed load, de-duplication of repeated deliveries, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.sources.named import replace_table


def read_claims_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered claim records with the declared claims schema."""
    return spark.read.schema(schemas.CLAIMS).parquet(path)


def distinct_claims(claims: DataFrame) -> DataFrame:
    """One row per claim_id.

    Repeated deliveries of a claim are identical copies, so any copy stands for
    the claim.  Copies in one input partition collapse before the
    shuffle. Select the columns needed first, as all others would be sorted and moved.
    """
    return claims.dropDuplicates(["claim_id"])


def _failed_field(df: DataFrame):
    checks = []
    for name in schemas.CLAIMS_REQUIRED:
        cond = F.col(name).isNull()
        if name == "claim_amount":
            cond = cond | F.isnan(F.col(name)) | (F.abs(F.col(name)) == float("inf"))
        checks.append((cond, name))
    expr = None
    for cond, name in reversed(checks):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def validate_claims(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a claims feed into valid distinct claims and quarantined records.

    A record is invalid when a field the schema declares non-null is null, or
    when its amount is not a finite number.  Valid claims keep all columns and
    values unchanged; the quarantine holds ``claim_id`` and the first failed
    field in schema order.
    """
    checked = feed.withColumn("_failed_field", _failed_field(feed))
    valid = distinct_claims(checked.filter(F.col("_failed_field").isNull())).drop("_failed_field")
    quarantine = (
        checked.filter(F.col("_failed_field").isNotNull())
        .select("claim_id", F.col("_failed_field").alias("failed_field"))
        .dropDuplicates(["claim_id", "failed_field"])
    )
    return valid.select(*[f.name for f in schemas.CLAIMS.fields]), quarantine


def load_claims_table(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read the feed, validate it, store the quarantine and the typed claims table.

    Returns the stored claims table.  Each run replaces the tables claims_data and
    claims_quarantine, so rerunning on the same feed leaves the same rows.
    """
    valid, quarantine = validate_claims(read_claims_feed(spark, feed_path))
    replace_table(quarantine, "claims_quarantine")
    return replace_table(valid, "claims_data")
