"""Cross-claim red-flag detectors.

A single claim's text cannot show that it repeats another claim, that its
provider bills far more than peers, or that its member was in two states on
one day.  These detectors compare claims with each other as table operators.
Each returns one row per flagged claim (or claim and reason) with ``rule``,
free-text ``evidence`` and detector-specific columns.  The claims
they take must hold each claim once (``claimlens.sources.claims.distinct_claims``),
so that one de-duplicated table serves all of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.defaults import DEFAULT_NOW
from claimlens.functions.replies import strip_text
from claimlens.functions.timeparts import utc_date, utc_hour
from claimlens.operators.windows import neighbour_row, prefix_sums
from claimlens.plans.analysis import WITH_COMPLETE

def _member():
    return F.col("claimant_info.member_id")


def _provider():
    return F.col("provider_info.provider_id")


def _norm_location(c):
    """Location code with surrounding white space removed and upper-cased; null when empty."""
    v = F.upper(strip_text(c))
    return F.when(F.length(v) > 0, v)


def duplicate_billing(claims: DataFrame, hours: float = 24) -> DataFrame:
    """Claims repeating the previous claim of the same member, provider, amount and codes.

    Matching claims are ordered by claim_date then claim_id.  A claim is
    flagged when the matching claim just before it is at most ``hours``
    earlier.  Rows are split into buckets of ``hours``, so only a claim's own
    bucket and the one before it need to be consulted.
    """
    d = claims.select(
        "claim_id", "claim_date",
        _member().alias("member_id"), _provider().alias("provider_id"), "claim_amount", "diagnosis_codes",
    ).filter(
        F.col("member_id").isNotNull() & F.col("provider_id").isNotNull()
        & F.col("claim_amount").isNotNull() & F.col("diagnosis_codes").isNotNull()
    )
    keys = ["member_id", "provider_id", "claim_amount", "diagnosis_codes"]
    bucket = max(1, int(hours * 3600))
    with_prev = neighbour_row(
        d, keys, "claim_date", ["claim_date", "claim_id"], [], "_prev", "previous", bucket
    )
    gap = F.unix_micros("claim_date") - F.unix_micros(F.col("_prev.claim_date"))
    flagged = with_prev.filter(F.col("_prev").isNotNull() & (gap <= F.lit(int(hours * 3600 * 1_000_000))))
    return flagged.select(
        "claim_id",
        F.lit("duplicate_billing").alias("rule"),
        F.concat(
            F.lit("repeats claim "), F.col("_prev.claim_id"),
            F.lit(" with the same member, provider, amount and codes"),
        ).alias("evidence"),
        F.col("_prev.claim_id").alias("matched_claim_id"),
    )


def exact_medians(values: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: the middle value, or the mean of the two middle ones.

    Values are ranked inside each group by a distributed sort (see
    ``claimlens.functions.ranking.rank_within``), so no group is gathered in
    one task.
    """
    from claimlens.functions.ranking import rank_within

    ranked = rank_within(values.select(group, value, tiebreak), [group], [F.col(value), F.col(tiebreak)], "_r")
    counts = values.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    mid = ranked.join(counts, group).filter(
        (F.col("_r") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_r") == F.floor(F.col("_n") / 2) + 1)
    )
    return mid.groupBy(group).agg(F.avg(value).alias("typical_amount"))


def _inflated(d: DataFrame, typical: DataFrame, ratio: float) -> DataFrame:
    j = d.join(F.broadcast(typical), "claim_type")  # one row per claim type
    return j.filter(F.col("claim_amount") > F.lit(float(ratio)) * F.col("typical_amount")).select(
        "claim_id",
        F.lit("inflated_charges").alias("rule"),
        F.concat(F.lit("amount above "), F.lit(str(ratio)), F.lit(" times the typical "), F.col("claim_type"), F.lit(" amount")).alias("evidence"),
        "claim_amount",
        "typical_amount",
    )


def inflated_charges(claims: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Claims billed at more than ``ratio`` times the exact median amount of their claim type."""
    d = claims.select("claim_id", "claim_type", "claim_amount")
    typical = exact_medians(d, "claim_type", "claim_amount", "claim_id")
    return _inflated(d, typical, ratio)


def inflated_charges_approx(claims: DataFrame, ratio: float = 2.0, accuracy: int = 10000) -> DataFrame:
    """As ``inflated_charges`` with an approximate median (rank error at most 1/accuracy of the count)."""
    d = claims.select("claim_id", "claim_type", "claim_amount")
    typical = d.groupBy("claim_type").agg(
        F.percentile_approx("claim_amount", 0.5, accuracy).alias("typical_amount")
    )
    return _inflated(d, typical, ratio)


def provider_volumes(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Claims with provider and specialty, and per (specialty, provider) volumes with peer statistics."""
    d = claims.select(
        "claim_id", _provider().alias("provider_id"), F.col("provider_info.specialty").alias("specialty")
    ).filter(F.col("provider_id").isNotNull() & F.col("specialty").isNotNull())
    volumes = d.groupBy("specialty", "provider_id").agg(F.count(F.lit(1)).alias("provider_claims"))
    peers = volumes.groupBy("specialty").agg(
        F.avg("provider_claims").alias("peer_mean"),
        F.stddev_pop("provider_claims").alias("peer_sd"),
        F.count(F.lit(1)).alias("peers"),
    )
    return d, volumes.join(peers, "specialty")


def provider_outliers(claims: DataFrame, z: float = 3.0) -> DataFrame:
    """Every claim of a provider whose volume exceeds its specialty's mean by more than ``z`` deviations."""
    d, stats = provider_volumes(claims)
    outliers = stats.filter(
        (F.col("peers") > 1) & (F.col("peer_sd") > 0)
        & (F.col("provider_claims") > F.col("peer_mean") + F.lit(float(z)) * F.col("peer_sd"))
    )
    return d.join(outliers, ["specialty", "provider_id"]).select(
        "claim_id",
        F.lit("provider_outlier").alias("rule"),
        F.concat(
            F.lit("provider "), F.col("provider_id"), F.lit(" billed "), F.col("provider_claims").cast("string"),
            F.lit(" "), F.col("specialty"), F.lit(" claims"),
        ).alias("evidence"),
        "provider_id",
        F.col("provider_claims").cast("long").alias("provider_claims"),
        "peer_mean",
    )


def provider_history(complete: DataFrame, min_prior: int = 10, rate: float = 0.2) -> DataFrame:
    """Analysed claims whose provider's strictly earlier analysed claims were often detected as fraud."""
    a = complete.filter(F.col("analysis_timestamp").isNotNull() & _provider().isNotNull()).select(
        "claim_id", _provider().alias("provider_id"), "claim_date",
        F.lit(1).alias("prior_claims"),
        F.when(F.col("ai_detected_fraud"), 1).otherwise(0).alias("prior_flagged"),
    )
    prior = prefix_sums(a, a, ["provider_id"], "claim_date", ["prior_claims", "prior_flagged"], inclusive=False)
    j = a.select("claim_id", "provider_id", "claim_date").join(prior, ["provider_id", "claim_date"])
    flagged = j.filter(
        (F.col("prior_claims") >= F.lit(min_prior))
        & (F.col("prior_flagged") >= F.lit(float(rate)) * F.col("prior_claims"))
    )
    return flagged.select(
        "claim_id",
        F.lit("provider_history").alias("rule"),
        F.concat(
            F.lit("provider "), F.col("provider_id"), F.lit(" had "), F.col("prior_flagged").cast("string"),
            F.lit(" of "), F.col("prior_claims").cast("string"), F.lit(" earlier claims detected"),
        ).alias("evidence"),
        F.col("prior_claims").cast("long").alias("prior_claims"),
        F.col("prior_flagged").cast("long").alias("prior_flagged"),
    )


def multi_location_claimants(claims: DataFrame) -> DataFrame:
    """Claims of members served in two or more states on the same UTC day."""
    d = claims.select(
        "claim_id", _member().alias("member_id"), utc_date(F.col("claim_date")).alias("day"),
        _norm_location(F.col("provider_info.location")).alias("loc"),
    ).filter(F.col("member_id").isNotNull())
    per_day = d.groupBy("member_id", "day").agg(F.count_distinct("loc").alias("locations"))
    hits = per_day.filter(F.col("locations") >= 2)
    return d.filter(F.col("loc").isNotNull()).join(hits, ["member_id", "day"]).select(
        "claim_id",
        F.lit("multi_location").alias("rule"),
        F.concat(
            F.lit("member "), F.col("member_id"), F.lit(" served in "), F.col("locations").cast("string"),
            F.lit(" states on "), F.col("day").cast("string"),
        ).alias("evidence"),
        "member_id",
        F.col("locations").cast("int").alias("locations"),
    )


def geographic_mismatch(claims: DataFrame) -> DataFrame:
    """Claims whose member and provider locations differ (ignoring case and surrounding spaces)."""
    d = claims.select(
        "claim_id",
        _norm_location(F.col("claimant_info.location")).alias("claimant_location"),
        _norm_location(F.col("provider_info.location")).alias("provider_location"),
    )
    return d.filter(
        F.col("claimant_location").isNotNull() & F.col("provider_location").isNotNull()
        & (F.col("claimant_location") != F.col("provider_location"))
    ).select(
        "claim_id",
        F.lit("geographic_mismatch").alias("rule"),
        F.concat(F.lit("member in "), F.col("claimant_location"), F.lit(", provider in "), F.col("provider_location")).alias(
            "evidence"
        ),
        "claimant_location",
        "provider_location",
    )


def code_pairs(codes) -> F.Column:
    """Unordered pairs of a claim's distinct non-null codes, as 'a|b' with a < b."""
    c = F.sort_array(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))
    n = F.size(c)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n - 2),
                lambda i: F.transform(
                    F.sequence(i + 1, n - 1), lambda j: F.concat(F.element_at(c, i + 1), F.lit("|"), F.element_at(c, j + 1))
                ),
            )
        ),
    ).otherwise(F.array().cast("array<string>"))


def rare_code_pairs(claims: DataFrame, max_support: int = 1) -> DataFrame:
    """Claims billing a diagnosis code pair that at most ``max_support`` claims have."""
    pairs = claims.select("claim_id", F.explode(code_pairs(F.col("diagnosis_codes"))).alias("pair"))
    support = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("support"))
    rare = support.filter(F.col("support") <= F.lit(max_support)).select("pair")
    hits = pairs.join(rare, "pair", "left_semi")
    per_claim = hits.groupBy("claim_id").agg(F.sort_array(F.collect_list("pair")).alias("rare_pairs"))
    return per_claim.select(
        "claim_id",
        F.lit("rare_code_pair").alias("rule"),
        F.concat(F.lit("rare code pairs: "), F.array_join("rare_pairs", ", ")).alias("evidence"),
        "rare_pairs",
    )


def off_hours_billing(claims: DataFrame, holidays: DataFrame, start_hour: int = 7, end_hour: int = 19) -> DataFrame:
    """Claims billed outside ``[start_hour, end_hour)`` UTC, or on a holiday; one row per reason."""
    d = claims.select(
        "claim_id", utc_hour(F.col("claim_date")).alias("hour"), utc_date(F.col("claim_date")).alias("day")
    )
    off = d.filter((F.col("hour") < start_hour) | (F.col("hour") >= end_hour)).select(
        "claim_id",
        F.lit("off_hours").alias("reason"),
        F.concat(F.lit("billed at hour "), F.col("hour").cast("string"), F.lit(" UTC")).alias("evidence"),
    )
    hol = holidays.select(F.col("holiday_date").alias("day"), F.col("name").alias("holiday")).dropDuplicates(["day"])
    on_holiday = d.join(hol, "day").select(
        "claim_id",
        F.lit("holiday").alias("reason"),
        F.concat(F.lit("billed on holiday "), F.col("holiday")).alias("evidence"),
    )
    return off.unionByName(on_holiday).select(
        "claim_id", F.lit("off_hours_billing").alias("rule"), "evidence", "reason"
    )


def provider_screening(claims: DataFrame, providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Claims from unregistered providers, or from providers excluded on the claim's UTC date."""
    d = claims.select(
        "claim_id", _provider().alias("provider_id"), utc_date(F.col("claim_date")).alias("day")
    ).filter(F.col("provider_id").isNotNull())
    unregistered = d.join(providers.select("provider_id"), "provider_id", "left_anti").select(
        "claim_id",
        F.lit("unregistered").alias("reason"),
        F.concat(F.lit("provider "), F.col("provider_id"), F.lit(" is not registered")).alias("evidence"),
    )
    ex = exclusions.select("provider_id", "excluded_on", "reinstated_on")
    excluded = (
        d.join(ex, "provider_id")
        .filter(
            (F.col("excluded_on") <= F.col("day"))
            & (F.col("reinstated_on").isNull() | (F.col("reinstated_on") > F.col("day")))
        )
        .select("claim_id", "provider_id")
        .distinct()
        .select(
            "claim_id",
            F.lit("excluded").alias("reason"),
            F.concat(F.lit("provider "), F.col("provider_id"), F.lit(" is excluded")).alias("evidence"),
        )
    )
    return unregistered.unionByName(excluded).select(
        "claim_id", F.lit("provider_screening").alias("rule"), "evidence", "reason"
    )


def provider_shopping(claims: DataFrame, days: int = 90, min_providers: int = 8) -> DataFrame:
    """Prescription claims whose member used ``min_providers`` or more providers in the trailing ``days``.

    A claim's window holds the member's prescription claims dated in
    ``(claim_date - days, claim_date]``.  Each (member, provider) occurrence at
    time s keeps the provider in the window for times in
    ``[s, min(next occurrence, s + days))``; these spans do not overlap, so the
    distinct count at time t is a running sum of +1/-1 span events, computed
    per member in time buckets.
    """
    span = int(days * 86400 * 1_000_000)
    d = claims.filter(
        (F.col("claim_type") == "Prescription") & _member().isNotNull() & _provider().isNotNull()
    ).select("claim_id", _member().alias("member_id"), _provider().alias("provider_id"), "claim_date")
    occ = d.select("member_id", "provider_id", "claim_date").distinct()
    occ = neighbour_row(occ, ["member_id", "provider_id"], "claim_date", ["claim_date"], [], "_next", "next")
    start = F.unix_micros("claim_date")
    end = F.least(
        F.coalesce(F.unix_micros(F.col("_next.claim_date")), start + F.lit(span)), start + F.lit(span)
    )
    events = occ.select(
        "member_id",
        F.explode(
            F.array(
                F.struct(F.col("claim_date").alias("t"), F.lit(1).alias("delta")),
                F.struct(F.timestamp_micros(end).alias("t"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("member_id", F.col("e.t").alias("claim_date"), F.col("e.delta").alias("providers"))
    counts = prefix_sums(events, d, ["member_id"], "claim_date", ["providers"], inclusive=True)
    j = d.join(counts, ["member_id", "claim_date"])
    return j.filter(F.col("providers") >= F.lit(min_providers)).select(
        "claim_id",
        F.lit("provider_shopping").alias("rule"),
        F.concat(
            F.lit("member "), F.col("member_id"), F.lit(" used "), F.col("providers").cast("string"),
            F.lit(" prescribers in "), F.lit(str(days)), F.lit(" days"),
        ).alias("evidence"),
        "member_id",
        F.col("providers").cast("int").alias("providers"),
    )


def combined_flags(
    claims: DataFrame,
    complete: DataFrame,
    holidays: DataFrame,
    providers: DataFrame,
    exclusions: DataFrame,
) -> DataFrame:
    """The union of all detectors with default parameters: ``claim_id, rule, reason, evidence``."""
    parts = [
        duplicate_billing(claims),
        inflated_charges(claims),
        provider_outliers(claims),
        provider_history(complete),
        multi_location_claimants(claims),
        geographic_mismatch(claims),
        rare_code_pairs(claims),
        off_hours_billing(claims, holidays),
        provider_screening(claims, providers, exclusions),
        provider_shopping(claims),
    ]
    out = None
    for p in parts:
        reason = F.col("reason") if "reason" in p.columns else F.lit(None).cast("string")
        p = p.select("claim_id", "rule", reason.alias("reason"), "evidence")
        out = p if out is None else out.unionByName(p)
    return out


def detector_summary(flags: DataFrame, claims: DataFrame) -> DataFrame:
    """Per rule: distinct flagged claims, how many are truly fraudulent, and that share."""
    truth = claims.select("claim_id", "is_fraud")
    per = flags.select("rule", "claim_id").distinct().join(truth, "claim_id", "left")
    agg = per.groupBy("rule").agg(
        F.count(F.lit(1)).alias("flagged_claims"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("true_fraud_claims"),
    )
    return agg.withColumn(
        "share_true_fraud_pct", F.col("true_fraud_claims") * F.lit(100.0) / F.col("flagged_claims")
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_C = "(SELECT DISTINCT ON (claim_id) * FROM claims)"
_UTC_DATE = "CAST(timezone('UTC', claim_date) AS DATE)"
_STRIP = r"regexp_replace({x}, '^[\s\x{{a0}}]+|[\s\x{{a0}}]+$', '', 'g')"


def _loc_sql(x: str) -> str:
    return f"nullif(upper({_STRIP.format(x=x)}), '')"


DUPLICATE_BILLING_SQL = f"""
WITH m AS (
  SELECT claim_id, claim_date, claimant_info.member_id AS m, provider_info.provider_id AS p,
         claim_amount AS a, diagnosis_codes AS codes
  FROM {_C}
  WHERE claimant_info.member_id IS NOT NULL AND provider_info.provider_id IS NOT NULL
    AND claim_amount IS NOT NULL AND diagnosis_codes IS NOT NULL
), o AS (
  SELECT *, lag(claim_id) OVER w AS prev_id, lag(claim_date) OVER w AS prev_date
  FROM m WINDOW w AS (PARTITION BY m, p, a, codes ORDER BY claim_date, claim_id)
)
SELECT claim_id, 'duplicate_billing' AS rule,
       'repeats claim ' || prev_id || ' with the same member, provider, amount and codes' AS evidence,
       prev_id AS matched_claim_id
FROM o WHERE prev_id IS NOT NULL AND epoch_us(claim_date) - epoch_us(prev_date) <= CAST(24 * 3600 AS BIGINT) * 1000000
"""

INFLATED_CHARGES_SQL = f"""
WITH d AS (SELECT claim_id, claim_type, claim_amount FROM {_C}),
t AS (SELECT claim_type, quantile_cont(claim_amount, 0.5) AS typical_amount FROM d GROUP BY claim_type)
SELECT claim_id, 'inflated_charges' AS rule,
       'amount above 2.0 times the typical ' || claim_type || ' amount' AS evidence,
       claim_amount, typical_amount
FROM d JOIN t USING (claim_type) WHERE claim_amount > 2.0 * typical_amount
"""

PROVIDER_OUTLIERS_SQL = f"""
WITH d AS (
  SELECT claim_id, provider_info.provider_id AS provider_id, provider_info.specialty AS specialty FROM {_C}
  WHERE provider_info.provider_id IS NOT NULL AND provider_info.specialty IS NOT NULL
), v AS (SELECT specialty, provider_id, count(*) AS provider_claims FROM d GROUP BY ALL),
s AS (SELECT specialty, avg(provider_claims) AS peer_mean, stddev_pop(provider_claims) AS sd, count(*) AS peers
      FROM v GROUP BY ALL)
SELECT d.claim_id, 'provider_outlier' AS rule,
       'provider ' || v.provider_id || ' billed ' || v.provider_claims || ' ' || v.specialty || ' claims' AS evidence,
       v.provider_id, v.provider_claims, s.peer_mean
FROM d JOIN v USING (specialty, provider_id) JOIN s USING (specialty)
WHERE s.peers > 1 AND s.sd > 0 AND v.provider_claims > s.peer_mean + 3.0 * s.sd
"""

MULTI_LOCATION_CLAIMANTS_SQL = f"""
WITH d AS (
  SELECT claim_id, claimant_info.member_id AS member_id, {_UTC_DATE} AS day,
         {_loc_sql('provider_info.location')} AS loc
  FROM {_C} WHERE claimant_info.member_id IS NOT NULL
), h AS (
  SELECT member_id, day, count(DISTINCT loc) AS locations FROM d GROUP BY ALL HAVING count(DISTINCT loc) >= 2
)
SELECT claim_id, 'multi_location' AS rule,
       'member ' || member_id || ' served in ' || locations || ' states on ' || CAST(day AS VARCHAR) AS evidence,
       member_id, CAST(locations AS INTEGER) AS locations
FROM d JOIN h USING (member_id, day) WHERE loc IS NOT NULL
"""

GEOGRAPHIC_MISMATCH_SQL = f"""
WITH d AS (
  SELECT claim_id, {_loc_sql('claimant_info.location')} AS claimant_location,
         {_loc_sql('provider_info.location')} AS provider_location
  FROM {_C}
)
SELECT claim_id, 'geographic_mismatch' AS rule,
       'member in ' || claimant_location || ', provider in ' || provider_location AS evidence,
       claimant_location, provider_location
FROM d WHERE claimant_location IS NOT NULL AND provider_location IS NOT NULL AND claimant_location <> provider_location
"""

RARE_CODE_PAIRS_SQL = f"""
WITH codes AS (
  SELECT DISTINCT c.claim_id, t.x AS code FROM {_C} c, unnest(c.diagnosis_codes) AS t(x) WHERE t.x IS NOT NULL
), pairs AS (
  SELECT a.claim_id, a.code || '|' || b.code AS pair FROM codes a JOIN codes b ON a.claim_id = b.claim_id AND a.code < b.code
), sup AS (SELECT pair, count(*) AS support FROM pairs GROUP BY pair),
r AS (
  SELECT p.claim_id, list_sort(list(p.pair)) AS rare_pairs FROM pairs p JOIN sup USING (pair)
  WHERE support <= 1 GROUP BY p.claim_id
)
SELECT claim_id, 'rare_code_pair' AS rule, 'rare code pairs: ' || array_to_string(rare_pairs, ', ') AS evidence, rare_pairs
FROM r
"""

OFF_HOURS_BILLING_SQL = f"""
WITH d AS (SELECT claim_id, hour(timezone('UTC', claim_date)) AS h, {_UTC_DATE} AS day FROM {_C})
SELECT claim_id, 'off_hours_billing' AS rule, 'billed at hour ' || h || ' UTC' AS evidence, 'off_hours' AS reason
FROM d WHERE h < 7 OR h >= 19
UNION ALL
SELECT d.claim_id, 'off_hours_billing', 'billed on holiday ' || hl.name, 'holiday'
FROM d JOIN (SELECT DISTINCT ON (holiday_date) * FROM holidays) hl ON hl.holiday_date = d.day
"""

PROVIDER_SCREENING_SQL = f"""
WITH d AS (
  SELECT claim_id, provider_info.provider_id AS provider_id, {_UTC_DATE} AS day
  FROM {_C} WHERE provider_info.provider_id IS NOT NULL
)
SELECT claim_id, 'provider_screening' AS rule, 'provider ' || provider_id || ' is not registered' AS evidence,
       'unregistered' AS reason
FROM d WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = d.provider_id)
UNION ALL
SELECT DISTINCT d.claim_id, 'provider_screening', 'provider ' || d.provider_id || ' is excluded', 'excluded'
FROM d JOIN provider_exclusions e ON e.provider_id = d.provider_id
WHERE e.excluded_on <= d.day AND (e.reinstated_on IS NULL OR e.reinstated_on > d.day)
"""

PROVIDER_SHOPPING_SQL = f"""
WITH d AS (
  SELECT claim_id, claimant_info.member_id AS member_id, provider_info.provider_id AS provider_id, claim_date
  FROM {_C}
  WHERE claim_type = 'Prescription' AND claimant_info.member_id IS NOT NULL AND provider_info.provider_id IS NOT NULL
), w AS (
  SELECT a.claim_id, a.member_id, count(DISTINCT b.provider_id) AS providers
  FROM d a JOIN d b ON a.member_id = b.member_id
   AND epoch_us(b.claim_date) <= epoch_us(a.claim_date)
   AND epoch_us(b.claim_date) > epoch_us(a.claim_date) - 90 * 86400 * CAST(1000000 AS BIGINT)
  GROUP BY a.claim_id, a.member_id
)
SELECT claim_id, 'provider_shopping' AS rule,
       'member ' || member_id || ' used ' || providers || ' prescribers in 90 days' AS evidence,
       member_id, CAST(providers AS INTEGER) AS providers
FROM w WHERE providers >= 8
"""


PROVIDER_HISTORY_SQL = WITH_COMPLETE + """
, a AS (
  SELECT claim_id, provider_info.provider_id AS provider_id, epoch_us(claim_date) AS t, ai_detected_fraud
  FROM complete WHERE analysis_timestamp IS NOT NULL AND provider_info.provider_id IS NOT NULL
), p AS (
  SELECT claim_id, provider_id,
         count(*) OVER w AS prior_claims,
         count(*) FILTER (WHERE ai_detected_fraud) OVER w AS prior_flagged
  FROM a WINDOW w AS (PARTITION BY provider_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT claim_id, 'provider_history' AS rule,
       'provider ' || provider_id || ' had ' || prior_flagged || ' of ' || prior_claims || ' earlier claims detected'
         AS evidence,
       prior_claims, prior_flagged
FROM p WHERE prior_claims >= 10 AND prior_flagged >= 0.2 * prior_claims
"""
