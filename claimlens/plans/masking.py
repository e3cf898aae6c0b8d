"""Claims for analysts, without members' names and ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.replies import strip_text
from claimlens.sources.claims import distinct_claims

MASK = "[MEMBER]"
#: How ids of members are written.
MEMBER_ID = "MEM-[0-9]+"


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a string as hexadecimal text; null for null."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def member_pattern() -> Column:
    """A pattern for all ids of members and for the claim's own id and name, of which the longest match counts.

    A regular expression takes the first alternative that fits. Names that begin with a
    whole id are longer than it and come first; all others come after it, longest first.
    """
    own = F.array(strip_text(F.col("claimant_info.member_id")), strip_text(F.col("claimant_info.name")))
    own = F.array_sort(F.filter(own, lambda v: F.length(v) > 0), lambda a, b: F.length(b) - F.length(a))

    def quoted(values: Column) -> Column:
        return F.transform(values, lambda v: F.concat(F.lit("\\Q"), F.replace(v, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")))

    longer = F.filter(own, lambda v: v.rlike(f"(?i)^{MEMBER_ID}[^0-9]"))
    return F.concat(F.lit("(?iu)"), F.array_join(F.concat(quoted(longer), F.array(F.lit(MEMBER_ID)), quoted(F.array_except(own, longer))), "|"))


def masked_claims(claims: DataFrame, secret: bytes) -> DataFrame:
    """One row per claim with a member_key in place of the member's id, and names and ids masked in its texts.

    Equal ids have equal keys in every run with the same ``secret``, without which the
    key can't be told from the id. Who can read query plans can read the secret too.
    """
    pattern = member_pattern()

    def masked(text: str) -> Column:
        return F.regexp_replace(F.col(text), pattern, F.lit(MASK)).alias(text)

    return distinct_claims(claims).select(
        "claim_id", "claim_date", "claim_type", "claim_amount", keyed_hash(F.col("claimant_info.member_id"), secret).alias("member_key"),
        F.col("claimant_info.age").alias("age"), F.col("claimant_info.location").alias("location"), "provider_info", "diagnosis_codes",
        F.when(F.col("treatment_description").isNotNull(), masked("treatment_description")).alias("treatment_description"), masked("claim_text"),
        "is_fraud", "fraud_type", "fraud_indicators",
    )
