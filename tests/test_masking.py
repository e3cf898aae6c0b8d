"""Masking of members, on texts made up for the test and over whole tables."""

import hashlib
import hmac
import re

from pyspark.sql import functions as F

from claimlens.plans.masking import MASK, masked_claims
from claimlens.sources.tables import read_table


def test_what_is_masked(spark, sf001):
    cases = [
        ("MEM-1", "Ann Lee", "ann lee saw Ann Leeds, mem-12 and MEM-, xMEM-7y", f"{MASK} saw {MASK}ds, {MASK} and MEM-, x{MASK}y"),
        (" A.1 ", "Me", "A.1 A11 MEM-5 me", f"{MASK} A11 {MASK} {MASK}"),
        ("MEM-3x", "MEM-3x Jo", "MEM-3x Jo, MEM-3x, MEM-33", f"{MASK}, {MASK}, {MASK}"),
        (None, " ", "nobody  here\t", "nobody  here\t"),
        ("Q\\E(", "Éva", "q\\e( éva", f"{MASK} {MASK}"),
    ]
    base = read_table(spark, sf001, "claims").limit(1).drop("claimant_info", "claim_text", "claim_id", "treatment_description")
    texts = spark.createDataFrame([(str(i), (m, n, "7", "CA"), t) for i, (m, n, t, _) in enumerate(cases)], "claim_id string, claimant_info struct<member_id:string,name:string,age:string,location:string>, claim_text string")
    found = masked_claims(texts.crossJoin(base).withColumn("treatment_description", F.lit(None).cast("string")), b"secret").orderBy("claim_id").collect()
    assert [r["claim_text"] for r in found] == [wanted for *_, wanted in cases]
    assert [r["member_key"] for r in found] == [m and hmac.new(b"secret", m.encode(), hashlib.sha256).hexdigest() for m, *_ in cases]
    assert {r["treatment_description"] for r in found} == {None}


def test_whole_table(spark, odd):
    claims = read_table(spark, odd, "claims")
    rows = masked_claims(claims, b"k" * 100).collect()
    assert len(rows) == claims.select("claim_id").distinct().count()
    assert not any(re.search("MEM-[0-9]", f"{r['claim_text']} {r['treatment_description']}", re.I) for r in rows)
    assert len({r["member_key"] for r in rows}) == len({r[0] for r in claims.select("claimant_info.member_id").distinct().collect()})
