"""Exact copies against plain grouping, on rows made up for the test."""

import re
from collections import defaultdict

from claimlens.llm.exact_copies import mark_copies

SCHEMA = "doc_id long, text string, keep_id string, n int"


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i if i is not None else 0, i))
    out = []
    for i, text in rows:
        group = groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")]
        keep = min(group)[3]
        out.append((i, keep, len(group), i == keep))
    return sorted(out, key=repr)


def test_copies(spark):
    long = "word " * 50_000
    texts = ["a b", "ab", "a\tb ", "ba", "é é", "éé", "é é", None, "", " \n", long, long + "x", long + "y", long + " x", "same start " * 40 + "1", "same start " * 40 + "2"]
    rows = [*enumerate(texts), (3, "ba"), (None, "no id"), (None, "alone"), (50, "noid "), *((100 + i, "copied text") for i in range(60))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = mark_copies(docs)
    assert found.columns == ["doc_id", "n", "keep_id", "group_size", "kept"]
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()), key=repr) == expected(rows)
    assert mark_copies(docs.limit(0)).count() == 0
