"""Provider rings, on claims made up for the test and against reference SQL."""

import random

import pytest

from claimlens import jobs
from claimlens.operators.rings import PROVIDER_RINGS_SQL, provider_links, provider_rings, provider_rings_bounded
from tests.oracle import assert_same

CLAIMS = "claimant_info struct<member_id:string>, provider_info struct<provider_id:string>"


def claims(spark, shared):
    """Claims in which each pair of providers shares so many members of its own."""
    rows = [((f"{a}{b}{i}",), (p,)) for (a, b), n in shared.items() for i in range(n) for p in (a, b, a)]
    return spark.createDataFrame([*rows, ((None,), ("A",)), (("m",), (None,)), (None, None)], CLAIMS)


def test_a_chain_is_one_ring(spark):
    found = provider_rings(claims(spark, {("B", "C"): 3, ("C", "A"): 4, ("D", "A"): 2, ("E", "F"): 3})).collect()
    assert sorted(map(tuple, found)) == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("E", "E", 2), ("F", "E", 2)]
    assert provider_rings(claims(spark, {("A", "B"): 2})).count() == 0


def test_long_provider_lists_lose_no_pair(spark):
    rows = spark.createDataFrame([((f"m{m}",), (f"P{p:02}",)) for m in range(3) for p in range(25)], CLAIMS)
    found = provider_links(rows, block_providers=4).collect()
    assert len(found) == 25 * 24 // 2 and {r["shared_members"] for r in found} == {3}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where):
    base = request.getfixturevalue(where)
    assert_same(jobs.run_provider_rings(spark, base), base, PROVIDER_RINGS_SQL)


def test_bounded_links_give_the_same_rings(spark):
    """Members and providers made up for the test; some members have many providers."""
    rng = random.Random(3)
    pairs = {(f"m{rng.randrange(60)}", f"p{rng.randrange(80)}") for _ in range(260)}
    pairs |= {(f"busy{m}", f"p{p}") for m in range(5) for p in range(80) if rng.random() < 0.3}
    rows = spark.createDataFrame([((m,), (p,)) for m, p in pairs] + [((None,), ("p1",)), (("m1",), (None,))], CLAIMS)
    for min_shared in (2, 3):
        wanted = sorted(map(tuple, provider_rings(rows, min_shared).collect()))
        for busy in (1, 6):
            assert sorted(map(tuple, provider_rings_bounded(rows, min_shared, busy).collect())) == wanted


def test_members_with_very_many_providers(spark):
    seen = spark.range(100_000).selectExpr("id", "explode(array('a', 'b', 'c')) as member").where("member != 'c' or id % 2 = 0")
    rows = seen.selectExpr("struct(member as member_id) as claimant_info", "struct(cast(id as string) as provider_id) as provider_info")
    found = provider_rings_bounded(rows)
    assert found.count() == 50_000 and found.select("ring_id", "ring_size").distinct().collect() == [("0", 50_000)]
