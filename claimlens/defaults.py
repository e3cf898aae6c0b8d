"""Default parameters shared by the jobs."""

import datetime as _dt

# Reference instant for `now` / `as_of` parameters when the caller gives none:
# 2025-01-01 00:00 UTC, the end of the claims period.
DEFAULT_NOW = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# The eight fraud schemes, in their canonical order.
SCHEMES = [
    "Upcoding", "Unbundling", "Phantom", "Duplicate",
    "Unnecessary", "Kickback", "Identity", "Prescription",
]

# Claim types known to the screening forms.
CLAIM_TYPES = [
    "Medical-Inpatient", "Medical-Outpatient", "Prescription", "DME",
    "Home Health", "Dental", "Lab Services",
]

# Assessment tools, in the order an assessment runs them.
AGENT_TOOLS = [
    "classify_claim", "extract_indicators", "search_guides",
    "claim_history", "explain_decision",
]

COST_PER_TOOL_CALL_USD = 0.0005

#: Stands in every prompt between the instructions and the claim's text.
CLAIM_MARK = "\n\nClaim: "
