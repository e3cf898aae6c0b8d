import pytest
from pyspark.sql import functions as F

from claimlens.plans import analysis, audit_trail, calibration, episodes, fraud_statistics, monitoring
from claimlens.sources.tables import read_table, store_table
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_fraud_statistics(spark, base):
    assert_same(fraud_statistics.fraud_statistics(read_table(spark, base, "claims")), base, fraud_statistics.FRAUD_STATISTICS_SQL)


def test_treatment_episodes(spark, base):
    assert_same(episodes.treatment_episodes(read_table(spark, base, "claims")), base, episodes.TREATMENT_EPISODES_SQL)


def test_claim_audit_trail(spark, base):
    tables = [read_table(spark, base, name) for name in ("claims", "claim_uploads", "model_replies", "agent_traces")]
    assert_same(audit_trail.claim_audit_trail(*tables), base, audit_trail.CLAIM_AUDIT_TRAIL_SQL)


def test_monitor_service(spark, base):
    tables = [read_table(spark, base, name) for name in ("agent_traces", "model_replies", "claims")]
    assert_same(monitoring.monitor_service(*tables), base, monitoring.MONITOR_SERVICE_SQL)


def test_calibrated_probabilities(spark, base):
    claims = read_table(spark, base, "claims")
    analysed = store_table(analysis.analyze_claims(claims, read_table(spark, base, "model_replies")), "analysed")
    assert_same(calibration.calibrate_fraud_probability(claims, analysed), base, calibration.CALIBRATE_FRAUD_PROBABILITY_SQL)


def test_calibration_without_earlier_claims(spark, sf001):
    claims = read_table(spark, sf001, "claims").where("claim_date >= timestamp'2024-12-01 00:00:00Z'")
    result = calibration.calibrate_fraud_probability(claims, analysis.analyze_claims(claims, read_table(spark, sf001, "model_replies")))
    assert result.count() and result.where("calibrated_probability is not null").isEmpty()


def test_episodes_across_periods_read_the_claims_once(spark):
    # Made-up visits of one member: pauses of exactly 30 days, then of 30 days and a second.
    times = ["2024-01-30 12:00:00", "2024-02-29 12:00:00", "2024-03-30 12:00:00", "2024-04-29 12:00:01", "2024-04-29 12:00:01"]
    rows = [(f"C{i}", t, 10.0, ["ICD-1", "ICD-1", None], ("M",), (p,)) for i, (t, p) in enumerate(zip(times, ["P", "Q", "P", None, "Q"], strict=True))]
    claims = spark.createDataFrame(
        rows, "claim_id string, claim_date string, claim_amount double, diagnosis_codes array<string>, claimant_info struct<member_id: string>, provider_info struct<provider_id: string>"
    ).withColumn("claim_date", F.to_timestamp("claim_date"))
    result = episodes.treatment_episodes(claims)
    got = [tuple(r) for r in result.orderBy("started_at").select("claims", "providers", "total_amount", "duration_days", "shorter_pct").collect()]
    assert got == [(3, 2, 30.0, 60.0, 50.0), (2, 1, 20.0, 0.0, 0.0)]
    # The comparison of lengths starts from the stored episodes.
    assert "Generate" not in result._jdf.queryExecution().optimizedPlan().toString()
