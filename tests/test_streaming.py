"""Streams stopped and resumed between files end like one batch run, whatever the order of arrival."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators.detectors import duplicate_billing
from claimlens.plans.analysis import analyze_claims
from claimlens.sources.tables import read_table
from claimlens.streaming.analyze import stream_analyze_claims
from claimlens.streaming.duplicates import stream_duplicate_billing
from tests.oracle import normalise


def claim(i, hours, member="m", codes=("a",)):
    """A claim made up for the test."""
    when = dt.datetime(2024, 9, 1) + dt.timedelta(hours=hours)
    return (f"c{i:03}", 10.0, when, "Dental", (member, None, None, None), ("p", None, None), codes and list(codes), None, "text", False, None, None, when)


def test_duplicates_in_any_order_of_arrival(spark, scratch_dir):
    rng = random.Random(2)
    rows = [claim(i, rng.randrange(400), rng.choice("mn"), rng.choice([("a",), ("a", "b"), None])) for i in range(90)] + [claim(200, 5, None)]
    rows = rows[::-1] + rows[:10]
    rng.shuffle(rows)
    source, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "state"))
    for part in range(3):
        seen = rows[: (part + 1) * 34]
        spark.createDataFrame(rows[part * 34 : (part + 1) * 34], schemas.CLAIMS).repartition(2).write.mode("append").parquet(source)
        flags = stream_duplicate_billing(spark, source, sink, checkpoint)
        wanted = duplicate_billing(spark.createDataFrame(seen, schemas.CLAIMS).dropDuplicates(["claim_id"]))
        assert wanted.count() > 3 and normalise(flags.collect()) == normalise(wanted.collect())


def test_analysis_resumes_without_loss_or_repeats(spark, sf001, scratch_dir):
    claims, replies = spark.read.schema(schemas.CLAIMS).parquet(f"{sf001}/claims.parquet").limit(600), read_table(spark, sf001, "model_replies")
    claims = claims.cache()
    source, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "state"))
    for part in (F.col("claim_type") != "Dental", F.col("claim_amount") > 2000):
        claims.where(part).coalesce(1).write.mode("append").parquet(source)
        found = stream_analyze_claims(spark, source, replies, sink, checkpoint)
    wanted = analyze_claims(claims.where("claim_type != 'Dental' or claim_amount > 2000"), replies)
    assert normalise(found.collect()) == normalise(wanted.collect())
