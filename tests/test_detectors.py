import pytest

from claimlens import jobs
from claimlens.operators import detectors as dt
from tests.oracle import assert_same

CASES = [
    ("duplicate_billing", jobs.run_duplicate_billing, dt.DUPLICATE_BILLING_SQL),
    ("inflated_charges", jobs.run_inflated_charges, dt.INFLATED_CHARGES_SQL),
    ("provider_outliers", jobs.run_provider_outliers, dt.PROVIDER_OUTLIERS_SQL),
    ("multi_location_claimants", jobs.run_multi_location_claimants, dt.MULTI_LOCATION_CLAIMANTS_SQL),
    ("geographic_mismatch", jobs.run_geographic_mismatch, dt.GEOGRAPHIC_MISMATCH_SQL),
    ("rare_code_pairs", jobs.run_rare_code_pairs, dt.RARE_CODE_PAIRS_SQL),
    ("off_hours_billing", jobs.run_off_hours_billing, dt.OFF_HOURS_BILLING_SQL),
    ("provider_screening", jobs.run_provider_screening, dt.PROVIDER_SCREENING_SQL),
    ("provider_shopping", jobs.run_provider_shopping, dt.PROVIDER_SHOPPING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, name, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_provider_history_matches_reference_sql(spark, request, where):
    base = request.getfixturevalue(where)
    assert_same(jobs.run_provider_history(spark, base), base, dt.PROVIDER_HISTORY_SQL)
