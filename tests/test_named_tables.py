"""Tables found by name, and the run that rebuilds them all."""

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.plans.analysis import analyze_claims
from claimlens.plans.refresh import TABLES, refresh_claim_tables
from claimlens.sources.named import current_table, next_version, replace_table
from claimlens.sources.tables import read_table


def test_a_new_version_replaces_the_old_one_in_one_step(spark):
    with pytest.raises(LookupError):
        current_table(spark, "never written")
    replace_table(spark.range(3), "numbers")
    old = current_table(spark, "numbers")
    # A run that stopped early: files are there, but nothing says that they are complete.
    stopped = next_version(spark, "numbers")
    spark.range(100).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert current_table(spark, "numbers").count() == 3
    replace_table(spark.range(5), "numbers")
    assert current_table(spark.newSession(), "numbers").count() == 5 and old.count() == 3
    replace_table(spark.range(0), "numbers")
    assert current_table(spark, "numbers").columns == ["id"] and current_table(spark, "numbers").count() == 0


def test_refresh(spark, sf001):
    feed = spark.read.schema(schemas.CLAIMS).parquet(f"{sf001}/claims.parquet")
    replies, guides = read_table(spark, sf001, "model_replies"), read_table(spark, sf001, "guide_files")
    broken = feed.limit(1).withColumn("claim_id", F.lit("broken")).withColumn("claim_amount", F.lit(float("nan")))
    first = {r["table_name"]: r["row_count"] for r in refresh_claim_tables(feed.union(broken), replies, guides).collect()}
    ids = feed.select("claim_id").distinct().count()
    assert list(first) == TABLES and first["claims_data"] == first["fraud_claims_complete"] == ids
    assert first["fraud_analysis"] == analyze_claims(feed, replies).count() and first["fraud_cases_kb"] == first["fraud_cases_index"] > 0
    assert [tuple(r) for r in current_table(spark, "claims_quarantine").collect()] == [("broken", "claim_amount")]
    fewer = feed.where("claim_type = 'Dental'")
    again = {r["table_name"]: r["row_count"] for r in refresh_claim_tables(fewer, replies, guides.limit(0)).collect()}
    assert again["claims_data"] == fewer.select("claim_id").distinct().count() < ids
    assert 0 < again["fraud_analysis"] < first["fraud_analysis"] and again["fraud_cases_kb"] == again["fraud_cases_index"] == 0
