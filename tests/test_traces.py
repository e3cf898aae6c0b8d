"""Trace operators against a plain-Python replay of the pairing and answer rules."""

import pytest

from claimlens import jobs
from tests.oracle import normalise


def messages(spark, base):
    rows = {}
    for r in jobs.read_table(spark, base, "agent_traces").collect():
        rows[(r["trace_id"], r["seq"])] = r
    return sorted(rows.values(), key=lambda r: (r["trace_id"], r["seq"]))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_pairing_matches_replay(spark, request, where):
    base = request.getfixturevalue(where)
    want = []
    by_trace = {}
    for m in messages(spark, base):
        by_trace.setdefault(m["trace_id"], []).append(m)
    for trace, ms in by_trace.items():
        open_calls = {}
        out = {}
        for m in ms:
            if m["type"] == "ai":
                for pos, call in enumerate(m["tool_calls"] or []):
                    key = (trace, m["seq"], pos)
                    out[key] = [trace, m["seq"], pos, call["name"], call["args"], None, "No result"]
                    if call["name"] is not None:
                        open_calls.setdefault(call["name"], []).append(key)
            elif m["type"] == "tool" and m["name"] is not None:
                waiting = open_calls.get(m["name"], [])
                if waiting:
                    key = waiting.pop(0)
                    out[key][5] = m["seq"]
                    out[key][6] = m["content"]
        want.extend(tuple(v) for v in out.values())
    got = jobs.run_pair_tool_calls(spark, base).collect()
    assert normalise(got) == normalise(want)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_final_answers_match_replay(spark, request, where):
    base = request.getfixturevalue(where)
    per = {}
    for m in messages(spark, base):
        ans = per.setdefault(m["trace_id"], [])
        if m["type"] == "ai" and (m["content"] or "").strip() and not m["tool_calls"]:
            ans.append(m)
    want = [
        (t, a[0]["seq"] if a else None, a[0]["content"] if a else None, max(len(a) - 1, 0)) for t, a in per.items()
    ]
    got = jobs.run_final_answers(spark, base).collect()
    assert normalise(got) == normalise(want)
