import pytest

from claimlens.plans import member_paths
from claimlens.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    ("plan", "sql"),
    [(member_paths.claimant_history, member_paths.CLAIMANT_HISTORY_SQL), (member_paths.referral_flows, member_paths.REFERRAL_FLOWS_SQL)],
)
def test_member_paths(spark, request, folder, plan, sql):
    base = request.getfixturevalue(folder)
    assert_same(plan(read_table(spark, base, "claims")), base, sql)
