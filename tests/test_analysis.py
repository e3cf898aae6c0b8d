import pytest

from claimlens import jobs
from claimlens.functions import replies as rs
from claimlens.plans import analysis as an
from tests.oracle import assert_same

CASES = [
    ("parse_model_replies", jobs.run_parse_model_replies, rs.PARSE_MODEL_REPLIES_SQL),
    ("analyze_claims_batch", jobs.run_analyze_claims_batch, an.ANALYSIS_SQL),
    ("claims_complete", jobs.run_claims_complete, an.CLAIMS_COMPLETE_SQL),
    ("unanalyzed_claims", jobs.run_unanalyzed_claims, an.UNANALYZED_CLAIMS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, name, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), base, sql)
