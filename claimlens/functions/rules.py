"""Deterministic rule backend for classifying, extracting indicators and explaining claims.

When no model reply exists, claims are scored by a lexicon of wording cues.
Each cue is (label, scheme or None, pattern, points): a scheme cue adds 45
points and becomes a red flag, a general cue adds 20 and becomes a
suspicious pattern, and a cue directly preceded by a negation ("no", "not",
"without", "never") does not count.  The billed-versus-typical amount rule
adds 45 when the text quotes a billed figure at least twice a typical one.
Scores are not calibrated probabilities:

* ``fraud_probability = min(99, 5 + points) / 100``, fraudulent from 0.5;
* ``risk_score = min(100, points) / 100``; ``confidence = max(p, 1 - p)``;
* the scheme with most points wins (ties in scheme order), ``None`` for a
  legitimate claim and ``Unknown`` for a fraudulent one without a scheme cue.

All rules are SQL expressions, so they can be registered as SQL functions. Whole
tables are first searched for the wording of all cues at once, in one pass over each
text, as most texts have none of it and need no rule.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.defaults import CLAIM_MARK, SCHEMES

# The cue lexicon: (label, scheme or None, regular expression, points).
LEXICON = [
    ("service billed differs from service recorded", "Upcoding", r"higher level of (care|service)|more complex (visit|service)|coded higher", 45),
    ("complexity code exceeds documentation", "Upcoding", r"complexity code|upcod", 45),
    ("panel components billed separately", "Unbundling", r"billed separately|unbundl|each component billed", 45),
    ("services with no record of delivery", "Phantom", r"no record of (the )?(visit|service|delivery)|never (received|rendered)|phantom", 45),
    ("service billed twice", "Duplicate", r"billed twice|duplicate (bill|claim|charge)|same service again", 45),
    ("service without medical need", "Unnecessary", r"not medically necessary|without medical need|no clinical need|beyond clinical need", 45),
    ("referral tied to payment", "Kickback", r"kickback|referral (fee|payment)|paid for referrals?", 45),
    ("member identity mismatch", "Identity", r"identity (theft|mismatch)|stolen (id|identity)|does not match enrollment", 45),
    ("early or excessive refills", "Prescription", r"early refills?|many prescribers|multiple prescribers|doctor shopping", 45),
    ("unusual billing volume", None, r"unusual volume|high volume of claims", 20),
    ("member and provider in different states", None, r"different states?|out of[- ]state|out-of[- ]state", 20),
    ("charge far above typical", None, r"far above typical|well above (the )?typical", 20),
    ("rare procedure combination", None, r"rare combination", 20),
]

NEGATIONS = ["no", "not", "without", "never"]

PARTS_PER_CORE = 4

AMOUNT_RULE = "billed amount at least twice the typical amount"

# Recommended actions per scheme, and for legitimate claims.
ACTIONS = {
    "Upcoding": "Compare the billed codes with the chart notes",
    "Unbundling": "Rebundle the components under the panel code",
    "Phantom": "Confirm with the member that the service took place",
    "Duplicate": "Match against earlier claims for the same service",
    "Unnecessary": "Request a medical necessity review",
    "Kickback": "Review referral arrangements of the provider",
    "Identity": "Verify the member's identity with enrollment records",
    "Prescription": "Review the member's prescription history across pharmacies",
    "Unknown": "Refer to an investigator for manual review",
    "None": "Approve for payment",
}


# Ids of members, providers and diagnoses. The single letter in front lets a search pass over other text quickly.
ENTITY = r"[MPI](?:(?<=M)EM|(?<=P)RV|(?<=I)CD)-[0-9]+"


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _cue_pattern(pattern: str) -> str:
    """``pattern`` unless directly negated; the negation is looked for only where the pattern matches."""
    return f"(?i)(?={pattern})" + "".join(f"(?<!\\b{n}\\s)" for n in NEGATIONS)


ANY_CUE = _cue_pattern("|".join(p for _, _, p, _ in LEXICON))


def _literal_starts(pattern: str) -> list[str]:
    """How the alternatives of ``pattern`` begin, up to their first group, class or optional letter."""
    return [re.match(r"[a-z -]+(?![?])", a).group() for a in re.split(r"\|(?![^(]*\))", pattern)]


def _cue_sql(text: str, lowered: str, pattern: str) -> str:
    """Whether ``text`` has a cue; plain substring tests on the lower-cased text spare most texts the pattern."""
    possible = " OR ".join(f"contains({lowered}, {_quote(s)})" for s in _literal_starts(pattern))
    return f"coalesce(({possible}) AND {text} RLIKE {_quote(_cue_pattern(pattern))}, false)"


def _amount_sql(text: str, lowered: str) -> str:
    billed = f"try_cast(regexp_replace(regexp_extract({text}, {_quote(r'(?i)billed[^$]{0,40}[$]([0-9][0-9,]*)')}, 1), ',', '') AS DOUBLE)"
    typical = f"try_cast(regexp_replace(regexp_extract({text}, {_quote(r'(?i)typical[^$]{0,40}[$]([0-9][0-9,]*)')}, 1), ',', '') AS DOUBLE)"
    return f"coalesce(contains({lowered}, 'typical') AND contains({lowered}, 'billed') AND {billed} >= 2 * {typical} AND {typical} > 0, false)"


def _hits_sql(text: str) -> str:
    """SQL for an array of one array: whether each cue, and last the amount rule, applies to ``text``."""
    found = ", ".join(_cue_sql(text, "low", pattern) for _, _, pattern, _ in LEXICON)
    return f"transform(array(lower({text})), low -> array({found}, {_amount_sql(text, 'low')}))"


def _once_per_text(text: str, result) -> str:
    """SQL for ``result(hit, amount)``, with every pattern evaluated at most once."""
    return f"element_at(transform({_hits_sql(text)}, h -> {result(lambda i: f'h[{i}]', f'h[{len(LEXICON)}]')}), 1)"


def _points_sql(hit, amount: str) -> str:
    terms = [f"IF({hit(i)}, {pts}, 0)" for i, (_, _, _, pts) in enumerate(LEXICON)]
    terms.append(f"IF({amount}, 45, 0)")
    return " + ".join(terms)


def _scheme_sql(hit) -> str:
    # Highest score wins; ties go to the earlier scheme.
    scores = []
    for order, scheme in enumerate(SCHEMES):
        parts = [f"IF({hit(i)}, {pts}, 0)" for i, (_, s, _, pts) in enumerate(LEXICON) if s == scheme]
        if parts:
            score = " + ".join(parts)
            scores.append(f"named_struct('score', {score}, 'order', {-order}, 'name', IF({score} > 0, {_quote(scheme)}, NULL))")
    return f"greatest({', '.join(scores)}).name"


def _blank_sql(text: str) -> str:
    return f"({text} IS NULL OR NOT {text} RLIKE '(?U)\\\\S')"


def _classify_from(hit, amount: str, blank: str) -> str:
    p = f"(least(99, 5 + ({_points_sql(hit, amount)})) / 100.0)"
    return (
        f"CASE WHEN {blank} THEN NULL ELSE named_struct("
        f"'is_fraudulent', {p} >= 0.5, "
        f"'fraud_probability', CAST({p} AS DOUBLE), "
        f"'fraud_type', CASE WHEN {p} < 0.5 THEN 'None' ELSE coalesce({_scheme_sql(hit)}, 'Unknown') END, "
        f"'confidence', CAST(greatest({p}, 1 - {p}) AS DOUBLE)) END"
    )


def _extract_from(hit, amount: str, blank: str, text: str) -> str:
    flags = [f"IF({hit(i)}, {_quote(label)}, NULL)" for i, (label, s, _, _) in enumerate(LEXICON) if s is not None]
    flags.append(f"IF({amount}, {_quote(AMOUNT_RULE)}, NULL)")
    patterns = [f"IF({hit(i)}, {_quote(label)}, NULL)" for i, (label, s, _, _) in enumerate(LEXICON) if s is None]
    entities = f"array_distinct(regexp_extract_all({text}, {_quote(ENTITY)}, 0))"
    risk = f"CAST(least(100, {_points_sql(hit, amount)}) / 100.0 AS DOUBLE)"
    return (
        f"CASE WHEN {blank} THEN NULL ELSE named_struct("
        f"'red_flags', filter(array({', '.join(flags)}), x -> x IS NOT NULL), "
        f"'suspicious_patterns', filter(array({', '.join(patterns)}), x -> x IS NOT NULL), "
        f"'risk_score', {risk}, "
        f"'affected_entities', {entities}) END"
    )


def classify_sql(text: str = "text") -> str:
    """SQL for ``struct<is_fraudulent, fraud_probability, fraud_type, confidence>``; null for blank text."""
    return _once_per_text(text, lambda hit, amount: _classify_from(hit, amount, _blank_sql(text)))


def extract_sql(text: str = "text") -> str:
    """SQL for ``struct<red_flags, suspicious_patterns, risk_score, affected_entities>``; null for blank text."""
    return _once_per_text(text, lambda hit, amount: _extract_from(hit, amount, _blank_sql(text), text))


def explain_sql(
    text: str = "text", is_fraudulent: str = "is_fraudulent", fraud_type: str = "fraud_type", any_cue: str | None = None
) -> str:
    """SQL for ``struct<explanation, evidence, recommendations>`` from text, verdict and scheme.

    ``any_cue`` says whether the text has a cue, if that is known already.
    """
    any_cue = any_cue or f"exists(slice({_hits_sql(text)}[0], 1, {len(LEXICON)}), h -> h)"
    sentences = f"split({text}, '(?<=[.!?])\\\\s+')"
    # A sentence has no cue that its text hasn't.
    evidence = f"IF({any_cue}, filter({sentences}, s -> s RLIKE {_quote(ANY_CUE)}), cast(array() AS array<string>))"
    action_map = "map(" + ", ".join(f"{_quote(k)}, {_quote(v)}" for k, v in ACTIONS.items()) + ")"
    scheme = f"coalesce({fraud_type}, 'Unknown')"
    explanation = (
        f"CASE WHEN {is_fraudulent} THEN concat('The claim shows signs of ', {scheme}, ' fraud in its wording.') "
        f"ELSE 'The billed service and amount are consistent with the description.' END"
    )
    recs = (
        f"CASE WHEN {is_fraudulent} THEN array(coalesce(element_at({action_map}, {scheme}), "
        f"{_quote(ACTIONS['Unknown'])}), 'Hold payment pending review') ELSE array({_quote(ACTIONS['None'])}) END"
    )
    return (
        f"CASE WHEN {_blank_sql(text)} OR {is_fraudulent} IS NULL THEN NULL ELSE named_struct("
        f"'explanation', {explanation}, 'evidence', {evidence}, 'recommendations', {recs}) END"
    )


def may_have_cue(lowered: Column) -> Column:
    """Whether a lower-cased text has the beginning of any cue or a typical amount; all are looked for in one pass."""
    wording = "|".join(re.escape(s) for _, _, pattern, _ in LEXICON for s in _literal_starts(pattern)) + "|typical"

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, wording)

    return search(lowered)


def with_cue_hits(df: DataFrame, text: str = "text") -> DataFrame:
    """Add one boolean column per cue (and the amount and blank checks), each pattern evaluated once."""

    def checked(rule: str) -> Column:
        return F.expr(f"IF(_may, {rule}, false)")

    return df.withColumn("_low", F.lower(text)).withColumn("_may", may_have_cue(F.col("_low"))).select(
        "*",
        *[checked(_cue_sql(text, "_low", pattern)).alias(f"_h{i}") for i, (_, _, pattern, _) in enumerate(LEXICON)],
        checked(_amount_sql(text, "_low")).alias("_hamt"),
        F.expr(_blank_sql(text)).alias("_hblank"),
    ).drop("_low", "_may")


_STAGED = ((lambda i: f"_h{i}"), "_hamt", "_hblank")


def distinct_texts(claims: DataFrame) -> DataFrame:
    """claim_id and text of every distinct claim, in several parts for each core: rules take long for few bytes."""
    texts = claims.dropDuplicates(["claim_id"]).select("claim_id", F.col("claim_text").alias("text"))
    return texts.repartition(PARTS_PER_CORE * claims.sparkSession.sparkContext.defaultParallelism, "claim_id")


def classify_claims(claims: DataFrame) -> DataFrame:
    """Rule classification of every distinct claim: ``claim_id`` plus the four result fields."""
    d = with_cue_hits(distinct_texts(claims))
    return d.select("claim_id", F.expr(_classify_from(*_STAGED)).alias("c")).select(
        "claim_id", "c.is_fraudulent", "c.fraud_probability", "c.fraud_type", "c.confidence"
    )


def extract_indicators(claims: DataFrame) -> DataFrame:
    """Rule indicators of every distinct claim."""
    d = with_cue_hits(distinct_texts(claims))
    return d.select("claim_id", F.expr(_extract_from(*_STAGED, "text")).alias("x")).select(
        "claim_id", "x.red_flags", "x.suspicious_patterns", "x.risk_score", "x.affected_entities"
    )


def explain_decisions(claims: DataFrame) -> DataFrame:
    """Explanations of the rule classification for every distinct claim."""
    d = with_cue_hits(distinct_texts(claims))
    any_cue = F.expr(" OR ".join(f"_h{i}" for i in range(len(LEXICON))))
    c = d.select("claim_id", "text", any_cue.alias("any_cue"), F.expr(_classify_from(*_STAGED)).alias("c")).select(
        "claim_id", "text", "any_cue", F.col("c.is_fraudulent").alias("is_fraudulent"), F.col("c.fraud_type").alias("fraud_type")
    )
    return c.select("claim_id", F.expr(explain_sql("text", any_cue="any_cue")).alias("e")).select(
        "claim_id", "e.explanation", "e.evidence", "e.recommendations"
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``fraud_classify``, ``fraud_extract_indicators`` and ``fraud_generate_explanation``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fraud_classify(text STRING) "
        "RETURNS STRUCT<is_fraudulent: BOOLEAN, fraud_probability: DOUBLE, fraud_type: STRING, confidence: DOUBLE> "
        f"RETURN {classify_sql('text')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fraud_extract_indicators(text STRING) "
        "RETURNS STRUCT<red_flags: ARRAY<STRING>, suspicious_patterns: ARRAY<STRING>, risk_score: DOUBLE, "
        "affected_entities: ARRAY<STRING>> "
        f"RETURN {extract_sql('text')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fraud_generate_explanation("
        "text STRING, is_fraudulent BOOLEAN, fraud_type STRING) "
        "RETURNS STRUCT<explanation: STRING, evidence: ARRAY<STRING>, recommendations: ARRAY<STRING>> "
        f"RETURN {explain_sql('text', 'is_fraudulent', 'fraud_type')}"
    )


CUES = [(scheme, points, _literal_starts(pattern), re.compile(_cue_pattern(pattern))) for _, scheme, pattern, points in LEXICON]


def rule_reply(prompt: str | None) -> str:
    """A local stand-in model: the classification of a prompt's text as a JSON reply."""
    if prompt is None:
        raise ValueError("empty prompt")
    # The instructions before the claim name the schemes, so only the claim counts.
    prompt = prompt.partition(CLAIM_MARK)[2] or prompt
    points = 0
    schemes: dict[str, int] = {}
    # Letters outside ASCII can match ASCII ones in another case, so only plain text is tested for substrings first.
    lowered = prompt.lower() if prompt.isascii() else None
    for scheme, pts, starts, cue in CUES:
        if (lowered is None or any(s in lowered for s in starts)) and cue.search(prompt):
            points += pts
            if scheme:
                schemes[scheme] = schemes.get(scheme, 0) + pts
    p = min(99, 5 + points) / 100
    fraud = p >= 0.5
    best = max(SCHEMES, key=lambda s: (schemes.get(s, 0), -SCHEMES.index(s)))
    ftype = "None" if not fraud else (best if schemes.get(best) else "Unknown")
    return json.dumps({"is_fraudulent": fraud, "fraud_probability": p, "fraud_type": ftype, "confidence": max(p, 1 - p)})
