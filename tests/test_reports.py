import pytest

from claimlens import jobs
from claimlens.plans import reports as rp
from tests.oracle import assert_same

CASES = [
    ("claims_profile", jobs.run_claims_profile, rp.CLAIMS_PROFILE_SQL),
    ("claims_kpis", jobs.run_claims_kpis, rp.CLAIMS_KPIS_SQL),
    ("fraud_rate_by_claim_type", jobs.run_fraud_rate_by_claim_type, rp.FRAUD_RATE_BY_CLAIM_TYPE_SQL),
    ("amount_by_claim_type", jobs.run_amount_by_claim_type, rp.AMOUNT_BY_CLAIM_TYPE_SQL),
    ("amount_distribution", jobs.run_amount_distribution, rp.AMOUNT_DISTRIBUTION_SQL),
    ("monthly_fraud_amounts", jobs.run_monthly_fraud_amounts, rp.MONTHLY_FRAUD_AMOUNTS_SQL),
    ("claims_by_label", jobs.run_claims_by_label, rp.CLAIMS_BY_LABEL_SQL),
    ("lookup_claims", jobs.run_lookup_claims, rp.LOOKUP_CLAIMS_SQL),
    ("recent_claims", jobs.run_recent_claims, rp.RECENT_CLAIMS_SQL),
    ("high_value_fraud", jobs.run_high_value_fraud, rp.HIGH_VALUE_FRAUD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, name, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), base, sql)


COMPLETE_CASES = [
    ("analysis_summary", jobs.run_analysis_summary, rp.ANALYSIS_SUMMARY_SQL),
    ("detection_kpis", jobs.run_detection_kpis, rp.DETECTION_KPIS_SQL),
    ("analysis_coverage", jobs.run_analysis_coverage, rp.ANALYSIS_COVERAGE_SQL),
    ("fraud_by_scheme", jobs.run_fraud_by_scheme, rp.FRAUD_BY_SCHEME_SQL),
    ("top_red_flags", jobs.run_top_red_flags, rp.TOP_RED_FLAGS_SQL),
    ("daily_trend", jobs.run_daily_trend, rp.DAILY_TREND_SQL),
    ("flagged_claims", jobs.run_flagged_claims, rp.FLAGGED_CLAIMS_SQL),
    ("claims_above", jobs.run_claims_above, rp.CLAIMS_ABOVE_SQL),
    ("multi_flag_claims", jobs.run_multi_flag_claims, rp.MULTI_FLAG_CLAIMS_SQL),
    ("recent_unusual_claims", jobs.run_recent_unusual_claims, rp.RECENT_UNUSUAL_CLAIMS_SQL),
    ("top_claims", jobs.run_top_claims, rp.TOP_CLAIMS_SQL),
    ("monthly_trend", jobs.run_monthly_trend, rp.MONTHLY_TREND_SQL),
    ("provider_fraud_rates", jobs.run_provider_fraud_rates, rp.PROVIDER_FRAUD_RATES_SQL),
    ("detection_quality", jobs.run_detection_quality, rp.DETECTION_QUALITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", COMPLETE_CASES, ids=[c[0] for c in COMPLETE_CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_analysis_reports_match_reference_sql(spark, request, where, name, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), base, sql)
