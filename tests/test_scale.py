"""Results that must not depend on how many partitions the rows fill."""

import pytest
from pyspark.sql import functions as F

from claimlens.functions.ranking import rank_all
from claimlens.operators.detectors import exact_medians


@pytest.fixture()
def many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_ranks_are_complete(spark, many_partitions):
    rows = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("cases"), "id")
    ranked = rank_all(rows, [F.desc("cases"), F.asc("id")])
    assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 200_000, 1, 200_000)


def test_medians_are_exact(spark, many_partitions):
    rows = spark.range(100_001).select((F.col("id") % 3).alias("kind"), (F.pmod(F.xxhash64("id"), F.lit(10**6)) / 100).alias("amount"), "id")
    found = {r["kind"]: r["typical_amount"] for r in exact_medians(rows, "kind", "amount", "id").collect()}
    wanted = {r["kind"]: r["m"] for r in rows.groupBy("kind").agg(F.median("amount").alias("m")).collect()}
    assert found == pytest.approx(wanted)
