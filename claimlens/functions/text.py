"""Text helpers for claims: previews and guide-search text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.claims import distinct_claims

CLAIMANT_FIELDS = ["age", "location", "member_id", "name"]
PROVIDER_FIELDS = ["location", "provider_id", "specialty"]


def preview(text: Column, n: int, mode: str = "never") -> Column:
    """The first ``n`` characters, with '...' never, always, or only when the text was cut."""
    if mode not in ("never", "always", "when_cut"):
        raise ValueError("mode must be 'never', 'always' or 'when_cut'")
    head = F.substring(text, 1, n)
    if mode == "never":
        return head
    if mode == "always":
        return F.concat(head, F.lit("..."))
    return F.when(F.length(text) > n, F.concat(head, F.lit("..."))).otherwise(head)


def preview_text(claims: DataFrame, n: int = 100, mode: str = "always") -> DataFrame:
    return distinct_claims(claims).select("claim_id", preview(F.col("claim_text"), n, mode).alias("preview"))


def _entries(struct: str, fields: list[str]) -> tuple[Column, Column]:
    parts = [
        F.when(F.col(f"{struct}.{f}").isNotNull(), F.concat(F.lit(f"{f}: "), F.col(f"{struct}.{f}")))
        for f in fields
    ]
    present = F.coalesce(*[F.col(f"{struct}.{f}") for f in fields]).isNotNull()
    return F.concat_ws(", ", *parts), present


def search_text(claim_type: Column | None = None) -> Column:
    """'<type> claim', then ' involving <claimant entries>' and ' from provider <provider entries>'."""
    ctype = F.col("claim_type") if claim_type is None else claim_type
    who, has_who = _entries("claimant_info", CLAIMANT_FIELDS)
    prov, has_prov = _entries("provider_info", PROVIDER_FIELDS)
    return F.concat(
        ctype,
        F.lit(" claim"),
        F.when(has_who, F.concat(F.lit(" involving "), who)).otherwise(F.lit("")),
        F.when(has_prov, F.concat(F.lit(" from provider "), prov)).otherwise(F.lit("")),
    )


def claim_search_text(claims: DataFrame) -> DataFrame:
    return distinct_claims(claims).select("claim_id", search_text().alias("search_text"))
