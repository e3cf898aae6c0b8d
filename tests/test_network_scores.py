import numpy as np
import pytest

from claimlens.plans.network_scores import fraud_network_scores
from claimlens.sources.tables import read_table

CLAIMS = "claim_id string, claimant_info struct<member_id:string>, provider_info struct<provider_id:string>, is_fraud boolean"


def solved(rows):
    """Scores from the linear equations of the walk, with all providers in one matrix."""
    rows = [r for r in set(rows) if r[1] is not None and r[2] is not None]
    members, providers = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    ties, fraud = np.zeros((len(providers), len(members))), np.zeros(len(providers))
    for _, member, provider, is_fraud in rows:
        ties[providers.index(provider), members.index(member)] += 1
        fraud[providers.index(provider)] += is_fraud
    move = (ties / ties.sum(1, keepdims=True)) @ (ties / ties.sum(0)).T
    start = fraud / max(fraud.sum(), 1)
    score = np.linalg.solve(np.eye(len(providers)) - 0.85 * move.T, 0.15 * start)
    return dict(zip(providers, zip(score, score / (ties.sum(1) / ties.sum()), strict=True), strict=True))


def check(claims):
    picked = claims.select("claim_id", "claimant_info.member_id", "provider_info.provider_id", "is_fraud")
    expected = solved([tuple(r) for r in picked.collect()])
    found = {r["provider_id"]: (r["score"], r["lift"]) for r in fraud_network_scores(claims).collect()}
    assert found.keys() == expected.keys()
    for provider, values in expected.items():
        assert found[provider] == pytest.approx(values, rel=1e-3, abs=1e-15), provider


def test_scores_solve_the_equations(spark, sf001):
    check(read_table(spark, sf001, "claims"))


def test_distant_and_separate_providers(spark):
    # A chain of providers, each sharing one member with the next; fraud at one end only, and a pair apart from all.
    chain = [(f"c{i}{side}", (f"m{i}",), (f"p{i + side}",), i == 0 and side == 0) for i in range(6) for side in (0, 1)]
    apart = [("x", ("far",), ("q1",), False), ("y", ("far",), ("q2",), False), ("z", (None,), ("q2",), True), ("w", ("far",), (None,), True)]
    claims = spark.createDataFrame(chain + apart + chain[:3], CLAIMS)
    check(claims)
    none = fraud_network_scores(claims.where("not is_fraud")).collect()
    assert len(none) == 8 and all(r["score"] == r["lift"] == 0 for r in none)
