"""Dashboard and analyst reports over claims, analyses and screening results.

All reports are aggregations planned by Catalyst: partial aggregation runs
before the shuffle, so a hot provider or claim type costs no more than any
other key.  Rounded figures use exact integer arithmetic (see
``claimlens.functions.exact``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.defaults import DEFAULT_NOW
from claimlens.functions.exact import cents, rounded_mean_amount, rounded_mean_score, rounded_pct
from claimlens.functions.ranking import rank_all, rank_small, top_k
from claimlens.functions.timeparts import utc_date, utc_month
from claimlens.sources.claims import distinct_claims
from claimlens.plans.analysis import WITH_ANALYSIS, WITH_COMPLETE


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _analysed() -> Column:
    return F.col("analysis_timestamp").isNotNull()


# ---------------------------------------------------------------- claims table


def claims_profile(claims: DataFrame) -> DataFrame:
    """Counts by true label and mean amounts overall and per label (cents, halves away from zero)."""
    fraud = F.col("is_fraud")
    return distinct_claims(claims).agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(fraud).alias("fraud_claims"),
        _count_if(~fraud).alias("legit_claims"),
        rounded_mean_amount(F.col("claim_amount")).alias("avg_amount"),
        rounded_mean_amount(F.col("claim_amount"), fraud).alias("avg_fraud_amount"),
        rounded_mean_amount(F.col("claim_amount"), ~fraud).alias("avg_legit_amount"),
    )


def claims_kpis(claims: DataFrame) -> DataFrame:
    """Headline figures: claims, true fraud count and rate, mean amount, fraudulent dollars."""
    fraud = F.col("is_fraud")
    agg = distinct_claims(claims).agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(fraud).alias("fraud_claims"),
        rounded_mean_amount(F.col("claim_amount")).alias("avg_claim_amount"),
        F.coalesce(F.sum(F.when(fraud, cents(F.col("claim_amount")))), F.lit(0)).alias("_fraud_cents"),
    )
    return agg.select(
        "total_claims",
        "fraud_claims",
        rounded_pct(F.col("fraud_claims"), F.col("total_claims")).alias("fraud_rate"),
        "avg_claim_amount",
        (F.col("_fraud_cents") / F.lit(100.0)).alias("total_fraud_amount"),
    )


def fraud_rate_by_claim_type(claims: DataFrame) -> DataFrame:
    """True fraud count and rate per claim type, highest rate first."""
    agg = distinct_claims(claims).groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(F.col("is_fraud")).alias("fraud_claims"),
    )
    agg = agg.withColumn("fraud_rate_pct", rounded_pct(F.col("fraud_claims"), F.col("total_claims")))
    # One row per claim type: a small, bounded domain.
    return rank_small(agg, [F.desc("fraud_rate_pct"), F.asc("claim_type")])


def amount_by_claim_type(claims: DataFrame) -> DataFrame:
    """Mean claim amount per claim type, overall and by true label."""
    fraud = F.col("is_fraud")
    return distinct_claims(claims).groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        rounded_mean_amount(F.col("claim_amount")).alias("avg_amount"),
        rounded_mean_amount(F.col("claim_amount"), fraud).alias("avg_fraud_amount"),
        rounded_mean_amount(F.col("claim_amount"), ~fraud).alias("avg_legit_amount"),
    )


def amount_distribution(claims: DataFrame, width: float = 5000.0) -> DataFrame:
    """Histogram of amounts in bins of ``width`` dollars with the true fraud count per bin."""
    b = F.floor(F.col("claim_amount") / F.lit(float(width)))
    return (
        distinct_claims(claims)
        .groupBy((b * F.lit(float(width))).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("claims"), _count_if(F.col("is_fraud")).alias("fraud_claims"))
    )


def monthly_fraud_amounts(claims: DataFrame, by: str = "claim_type") -> DataFrame:
    """Truly fraudulent claims and dollars per UTC month and claim type (or scheme)."""
    if by not in ("claim_type", "fraud_type"):
        raise ValueError("by must be 'claim_type' or 'fraud_type'")
    return (
        distinct_claims(claims)
        .filter(F.col("is_fraud"))
        .groupBy(utc_month(F.col("claim_date")).alias("month"), F.col(by).alias("group_value"))
        .agg(
            F.count(F.lit(1)).alias("fraud_claims"),
            (F.sum(cents(F.col("claim_amount"))) / F.lit(100.0)).alias("fraud_amount"),
        )
    )


def claims_by_label(claims: DataFrame, is_fraud: bool, limit: int | None = None) -> DataFrame:
    """Claims with one true label in claim_id order, optionally only the first ``limit``."""
    rows = (
        distinct_claims(claims)
        .filter(F.col("is_fraud") == F.lit(bool(is_fraud)))
        .select("claim_id", "claim_type", "claim_amount", "fraud_type", "claim_text", "fraud_indicators")
        .orderBy("claim_id")
    )
    return rows.limit(limit) if limit is not None else rows


def lookup_claims(claims: DataFrame, ids) -> DataFrame:
    """Claims whose id equals one of ``ids`` (a list, or a one-column DataFrame of ids)."""
    d = distinct_claims(claims)
    if isinstance(ids, DataFrame):
        keys = ids.select(ids.columns[0]).withColumnRenamed(ids.columns[0], "claim_id")
        d = d.join(keys, "claim_id", "left_semi")
    else:
        d = d.filter(F.col("claim_id").isin(list(ids)))
    return d.select("claim_id", "claim_amount", "claim_date", "claim_type", "claim_text", "is_fraud")


def recent_claims(claims: DataFrame, limit: int = 10) -> DataFrame:
    """The newest claims, newest first, ranked 1..limit."""
    d = distinct_claims(claims).select("claim_id", "claim_date", "claim_type", "claim_amount", "is_fraud")
    r = top_k(d, [F.desc("claim_date"), F.asc("claim_id")], limit)
    return r.select("claim_id", "rank", "claim_date", "claim_type", "claim_amount", "is_fraud")


def high_value_fraud(claims: DataFrame, min_amount: float = 30000.0, k: int = 10) -> DataFrame:
    """The largest truly fraudulent claims strictly above ``min_amount``."""
    d = (
        distinct_claims(claims)
        .filter(F.col("is_fraud") & (F.col("claim_amount") > F.lit(float(min_amount))))
        .select("claim_id", "claim_amount", "claim_type", "fraud_type")
    )
    r = top_k(d, [F.desc("claim_amount"), F.asc("claim_id")], k)
    return r.select("claim_id", "rank", "claim_amount", "claim_type", "fraud_type")


# ------------------------------------------------------------- analysis table


def analysis_summary(analysis: DataFrame) -> DataFrame:
    """Claims analysed, fraud detected and rate, mean risk and the run's time span."""
    agg = analysis.agg(
        F.count(F.lit(1)).alias("total_analyzed"),
        _count_if(F.col("is_fraudulent")).alias("fraud_cases"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.min("analysis_timestamp").alias("analysis_start"),
        F.max("analysis_timestamp").alias("analysis_end"),
    )
    return agg.select(
        "total_analyzed",
        "fraud_cases",
        rounded_pct(F.col("fraud_cases"), F.col("total_analyzed")).alias("fraud_rate_pct"),
        "avg_risk_score",
        "analysis_start",
        "analysis_end",
    )


def detection_kpis(analysis: DataFrame) -> DataFrame:
    """Dashboard detection figures rounded for display."""
    agg = analysis.agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(F.col("is_fraudulent")).alias("fraud_cases"),
        rounded_mean_score(F.col("risk_score")).alias("avg_risk_score"),
    )
    return agg.select(
        "total_claims",
        "fraud_cases",
        rounded_pct(F.col("fraud_cases"), F.col("total_claims")).alias("fraud_rate"),
        "avg_risk_score",
    )


def analysis_coverage(analysis: DataFrame) -> DataFrame:
    """Analysed claims, those whose explanation was skipped, and failed classifications."""
    return analysis.agg(
        F.count(F.lit(1)).alias("analyzed_claims"),
        _count_if(F.col("explanation") == F.lit("No explanation available")).alias("skipped_claims"),
        _count_if(F.col("status") == F.lit("failed")).alias("failed_claims"),
    )


def fraud_by_scheme(analysis: DataFrame) -> DataFrame:
    """Detected fraud per scheme, largest first."""
    agg = (
        analysis.filter(F.col("is_fraudulent"))
        .groupBy("fraud_type")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    # One row per reported scheme name: a small domain.
    return rank_small(agg, [F.desc("cases"), F.asc_nulls_last("fraud_type")])


# ------------------------------------------------------- combined claims view


def top_red_flags(complete: DataFrame, column: str = "red_flags", k: int = 10) -> DataFrame:
    """Most frequent red flags on detected fraud, or true indicators on true fraud."""
    if column == "red_flags":
        rows = complete.filter(F.col("ai_detected_fraud"))
    elif column == "ground_truth_indicators":
        rows = complete.filter(F.col("ground_truth_is_fraud"))
    else:
        raise ValueError("column must be 'red_flags' or 'ground_truth_indicators'")
    counts = (
        rows.select(F.explode(F.col(column)).alias("flag"))
        .filter(F.col("flag").isNotNull())
        .groupBy("flag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    r = top_k(counts, [F.desc("occurrences"), F.asc("flag")], k)
    return r.select("flag", "occurrences", "rank")


def daily_trend(complete: DataFrame, time_col: str = "analysis_timestamp") -> DataFrame:
    """Analysed claims and detected fraud per UTC date of ``time_col``."""
    if time_col not in ("analysis_timestamp", "claim_date"):
        raise ValueError("time_col must be 'analysis_timestamp' or 'claim_date'")
    return (
        complete.filter(_analysed())
        .groupBy(utc_date(F.col(time_col)).alias("date"))
        .agg(F.count(F.lit(1)).alias("total_claims"), _count_if(F.col("ai_detected_fraud")).alias("fraud_cases"))
    )


def flagged_claims(complete: DataFrame, scheme: str | None = None) -> DataFrame:
    """Claims the analysis detected as fraud, optionally of one scheme."""
    rows = complete.filter(F.col("ai_detected_fraud"))
    if scheme is not None:
        rows = rows.filter(F.col("ai_detected_fraud_type") == F.lit(scheme))
    return rows.select(
        "claim_id", "claim_type", "claim_amount", "ground_truth_is_fraud",
        "fraud_probability", "risk_score", "ai_detected_fraud_type",
    )


def claims_above(complete: DataFrame, column: str = "claim_amount", threshold: float = 50000.0) -> DataFrame:
    """Claims whose amount or risk score is strictly above ``threshold``."""
    if column not in ("claim_amount", "risk_score"):
        raise ValueError("column must be 'claim_amount' or 'risk_score'")
    return complete.filter(F.col(column) > F.lit(float(threshold))).select(
        "claim_id", "claim_amount", "risk_score", "ai_detected_fraud"
    )


def multi_flag_claims(complete: DataFrame, min_flags: int = 2) -> DataFrame:
    """Analysed claims with at least ``min_flags`` red flags, repeats counted."""
    return (
        complete.filter(_analysed())
        .select("claim_id", F.size("red_flags").cast("int").alias("flag_count"), "red_flags")
        .filter(F.col("flag_count") >= F.lit(min_flags))
    )


def recent_unusual_claims(
    complete: DataFrame, as_of: _dt.datetime = DEFAULT_NOW, days: int = 7
) -> DataFrame:
    """Analysed claims of the last ``days`` before ``as_of`` with a suspicious pattern."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(days))
    return complete.filter(
        _analysed()
        & (F.col("claim_date") >= start)
        & (F.col("claim_date") < end)
        & (F.size("suspicious_patterns") > 0)
    ).select("claim_id", "claim_date", "claim_type", "suspicious_patterns")


def top_claims(complete: DataFrame, by: str = "risk_score", k: int = 10) -> DataFrame:
    """The first ``k`` analysed claims by risk, probability or amount, descending."""
    if by not in ("risk_score", "fraud_probability", "claim_amount"):
        raise ValueError("by must be 'risk_score', 'fraud_probability' or 'claim_amount'")
    rows = complete.filter(_analysed()).select("claim_id", F.col(by).cast("double").alias("value"))
    r = top_k(rows, [F.desc_nulls_last("value"), F.asc("claim_id")], k)
    return r.select("claim_id", "rank", "value")


def monthly_trend(
    complete: DataFrame, last_month: _dt.date = _dt.date(2024, 12, 1), months: int = 6
) -> DataFrame:
    """Claims, analysed claims, detections and detection rate for each of the last ``months`` months."""
    spark = complete.sparkSession
    last = F.trunc(F.lit(last_month).cast("date"), "month")
    calendar = spark.range(months).select(
        F.add_months(last, (F.col("id") - F.lit(months - 1)).cast("int")).alias("month")
    )
    first = F.add_months(last, -(months - 1))
    counts = (
        complete.withColumn("month", utc_month(F.col("claim_date")))
        .filter((F.col("month") >= first) & (F.col("month") <= last))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count("analysis_timestamp").alias("analyzed_claims"),
            _count_if(F.col("ai_detected_fraud")).alias("detected_claims"),
        )
    )
    joined = F.broadcast(calendar).join(counts, "month", "left")
    return joined.select(
        "month",
        F.coalesce("total_claims", F.lit(0)).alias("total_claims"),
        F.coalesce("analyzed_claims", F.lit(0)).alias("analyzed_claims"),
        F.coalesce("detected_claims", F.lit(0)).alias("detected_claims"),
        rounded_pct(F.coalesce("detected_claims", F.lit(0)), F.coalesce("analyzed_claims", F.lit(0))).alias(
            "detection_rate_pct"
        ),
    )


def provider_fraud_rates(
    complete: DataFrame,
    k: int | None = None,
    period: tuple[_dt.datetime, _dt.datetime] | None = None,
) -> DataFrame:
    """Claims, detected fraud and rate per provider, ranked by detected cases."""
    rows = complete.filter(F.col("provider_info.provider_id").isNotNull())
    if period is not None:
        start, end = period
        rows = rows.filter(
            (F.col("claim_date") >= F.lit(start).cast("timestamp")) & (F.col("claim_date") < F.lit(end).cast("timestamp"))
        )
    agg = rows.groupBy(F.col("provider_info.provider_id").alias("provider_id")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(F.col("ai_detected_fraud")).alias("fraud_cases"),
    )
    agg = agg.withColumn("fraud_rate_pct", rounded_pct(F.col("fraud_cases"), F.col("total_claims")))
    order = [F.desc("fraud_cases"), F.asc("provider_id")]
    ranked = top_k(agg, order, k) if k is not None else rank_all(agg, order)
    return ranked.select("provider_id", "total_claims", "fraud_cases", "fraud_rate_pct", F.col("rank").cast("int").alias("rank"))


def detection_quality(complete: DataFrame) -> DataFrame:
    """Confusion counts and ratios of detection against the true labels, on analysed claims."""
    truth = F.col("ground_truth_is_fraud")
    det = F.coalesce(F.col("ai_detected_fraud"), F.lit(False))
    agg = complete.filter(_analysed()).agg(
        F.count(F.lit(1)).alias("analyzed_claims"),
        _count_if(truth & det).alias("true_positives"),
        _count_if(~truth & det).alias("false_positives"),
        _count_if(~truth & ~det).alias("true_negatives"),
        _count_if(truth & ~det).alias("false_negatives"),
        F.avg(F.when(det, F.col("classification_confidence"))).alias("mean_confidence_detected"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den.cast("double"))

    tp, fp, tn, fn = (F.col(c) for c in ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    return agg.select(
        "analyzed_claims", "true_positives", "false_positives", "true_negatives", "false_negatives",
        ratio(tp + tn, F.col("analyzed_claims")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(fp, fp + tn).alias("false_positive_rate"),
        "mean_confidence_detected",
    )


# ------------------------------------------------------ screening and guides


def batch_summary(results: DataFrame) -> DataFrame:
    """Totals of one screening run; ERROR rows count as legitimate, as the screen shows them."""
    agg = results.agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(F.col("verdict") == F.lit("FRAUD")).alias("fraud_claims"),
        _count_if(F.col("verdict") == F.lit("ERROR")).alias("error_claims"),
    )
    return agg.select(
        "total_claims",
        "fraud_claims",
        (F.col("total_claims") - F.col("fraud_claims")).alias("legitimate_claims"),
        "error_claims",
        F.coalesce(
            F.when(F.col("total_claims") > 0, F.col("fraud_claims") * F.lit(100.0) / F.col("total_claims")),
            F.lit(0.0),
        ).alias("fraud_pct"),
    )


def knowledge_base_stats(chunks: DataFrame) -> DataFrame:
    """Chunk count, distinct documents and chunk size statistics."""
    return chunks.agg(
        F.count(F.lit(1)).alias("total_chunks"),
        F.count_distinct("doc_id").alias("unique_documents"),
        F.avg("char_count").alias("avg_chunk_size"),
        F.min("char_count").cast("int").alias("min_chunk_size"),
        F.max("char_count").cast("int").alias("max_chunk_size"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  Each
# statement restates what its report returns; tests compare the two.

_DISTINCT_CLAIMS = "(SELECT DISTINCT ON (claim_id) * FROM claims)"
_CENTS = "CAST(round(claim_amount * 100) AS BIGINT)"


def _mean_cents_sql(filter_sql: str = "TRUE") -> str:
    s = f"sum({_CENTS}) FILTER (WHERE {filter_sql})"
    n = f"count(*) FILTER (WHERE {filter_sql})"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"


def _pct_sql(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN CAST((20000 * {part} + {total}) // (2 * {total}) AS DOUBLE) / 100 END"


CLAIMS_PROFILE_SQL = f"""
SELECT count(*) AS total_claims,
       count(*) FILTER (WHERE is_fraud) AS fraud_claims,
       count(*) FILTER (WHERE NOT is_fraud) AS legit_claims,
       {_mean_cents_sql()} AS avg_amount,
       {_mean_cents_sql('is_fraud')} AS avg_fraud_amount,
       {_mean_cents_sql('NOT is_fraud')} AS avg_legit_amount
FROM {_DISTINCT_CLAIMS}
"""

CLAIMS_KPIS_SQL = f"""
SELECT count(*) AS total_claims,
       count(*) FILTER (WHERE is_fraud) AS fraud_claims,
       {_pct_sql('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS fraud_rate,
       {_mean_cents_sql()} AS avg_claim_amount,
       CAST(coalesce(sum({_CENTS}) FILTER (WHERE is_fraud), 0) AS DOUBLE) / 100 AS total_fraud_amount
FROM {_DISTINCT_CLAIMS}
"""

FRAUD_RATE_BY_CLAIM_TYPE_SQL = f"""
WITH t AS (
  SELECT claim_type, count(*) AS total_claims, count(*) FILTER (WHERE is_fraud) AS fraud_claims
  FROM {_DISTINCT_CLAIMS} GROUP BY claim_type
), r AS (SELECT *, {_pct_sql('fraud_claims', 'total_claims')} AS fraud_rate_pct FROM t)
SELECT claim_type, total_claims, fraud_claims, fraud_rate_pct,
       CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, claim_type) AS INTEGER) AS rank
FROM r
"""

AMOUNT_BY_CLAIM_TYPE_SQL = f"""
SELECT claim_type, count(*) AS total_claims,
       {_mean_cents_sql()} AS avg_amount,
       {_mean_cents_sql('is_fraud')} AS avg_fraud_amount,
       {_mean_cents_sql('NOT is_fraud')} AS avg_legit_amount
FROM {_DISTINCT_CLAIMS} GROUP BY claim_type
"""

AMOUNT_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(claim_amount / 5000.0) * 5000.0 AS DOUBLE) AS bin_start,
       count(*) AS claims, count(*) FILTER (WHERE is_fraud) AS fraud_claims
FROM {_DISTINCT_CLAIMS} GROUP BY 1
"""

MONTHLY_FRAUD_AMOUNTS_SQL = f"""
SELECT CAST(date_trunc('month', CAST(timezone('UTC', claim_date) AS DATE)) AS DATE) AS month,
       claim_type AS group_value,
       count(*) AS fraud_claims,
       CAST(sum({_CENTS}) AS DOUBLE) / 100 AS fraud_amount
FROM {_DISTINCT_CLAIMS} WHERE is_fraud GROUP BY 1, 2
"""

CLAIMS_BY_LABEL_SQL = f"""
SELECT claim_id, claim_type, claim_amount, fraud_type, claim_text, fraud_indicators
FROM {_DISTINCT_CLAIMS} WHERE is_fraud ORDER BY claim_id
"""

LOOKUP_CLAIMS_SQL = f"""
SELECT claim_id, claim_amount, claim_date, claim_type, claim_text, is_fraud
FROM {_DISTINCT_CLAIMS}
WHERE claim_id IN (SELECT claim_id FROM search_queries WHERE claim_id IS NOT NULL)
"""

RECENT_CLAIMS_SQL = f"""
SELECT claim_id, CAST(row_number() OVER (ORDER BY claim_date DESC, claim_id) AS INTEGER) AS rank,
       claim_date, claim_type, claim_amount, is_fraud
FROM {_DISTINCT_CLAIMS} ORDER BY claim_date DESC, claim_id LIMIT 10
"""

HIGH_VALUE_FRAUD_SQL = f"""
SELECT claim_id, CAST(row_number() OVER (ORDER BY claim_amount DESC, claim_id) AS INTEGER) AS rank,
       claim_amount, claim_type, fraud_type
FROM {_DISTINCT_CLAIMS} WHERE is_fraud AND claim_amount > 30000
ORDER BY claim_amount DESC, claim_id LIMIT 10
"""

# Reports over the analysis table and the combined view.  The statements
# start from the reference analysis SQL for now = 2025-01-01 00:00 UTC.


_BILLIONTHS = "CAST(round(risk_score * 1000000000) AS HUGEINT)"

ANALYSIS_SUMMARY_SQL = WITH_ANALYSIS + f"""
SELECT count(*) AS total_analyzed, count(*) FILTER (WHERE is_fraudulent) AS fraud_cases,
       {_pct_sql('count(*) FILTER (WHERE is_fraudulent)', 'count(*)')} AS fraud_rate_pct,
       avg(risk_score) AS avg_risk_score,
       min(analysis_timestamp) AS analysis_start, max(analysis_timestamp) AS analysis_end
FROM analysis
"""

DETECTION_KPIS_SQL = WITH_ANALYSIS + f"""
SELECT count(*) AS total_claims, count(*) FILTER (WHERE is_fraudulent) AS fraud_cases,
       {_pct_sql('count(*) FILTER (WHERE is_fraudulent)', 'count(*)')} AS fraud_rate,
       CASE WHEN count(risk_score) > 0 THEN
         CAST((2 * sum({_BILLIONTHS}) + count(risk_score) * 10000000) // (2 * count(risk_score) * 10000000) AS DOUBLE) / 100
       END AS avg_risk_score
FROM analysis
"""

ANALYSIS_COVERAGE_SQL = WITH_ANALYSIS + """
SELECT count(*) AS analyzed_claims,
       count(*) FILTER (WHERE explanation = 'No explanation available') AS skipped_claims,
       count(*) FILTER (WHERE status = 'failed') AS failed_claims
FROM analysis
"""

FRAUD_BY_SCHEME_SQL = WITH_ANALYSIS + """
SELECT fraud_type, count(*) AS cases,
       CAST(row_number() OVER (ORDER BY count(*) DESC, fraud_type ASC NULLS LAST) AS INTEGER) AS rank
FROM analysis WHERE is_fraudulent GROUP BY fraud_type
"""

TOP_RED_FLAGS_SQL = WITH_COMPLETE + """
, f AS (
  SELECT t.flag, count(*) AS occurrences
  FROM complete c, unnest(c.red_flags) AS t(flag)
  WHERE c.ai_detected_fraud AND t.flag IS NOT NULL GROUP BY t.flag
)
SELECT flag, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, flag) AS INTEGER) AS rank
FROM f ORDER BY occurrences DESC, flag LIMIT 10
"""

DAILY_TREND_SQL = WITH_COMPLETE + """
SELECT CAST(timezone('UTC', analysis_timestamp) AS DATE) AS date, count(*) AS total_claims,
       count(*) FILTER (WHERE ai_detected_fraud) AS fraud_cases
FROM complete WHERE analysis_timestamp IS NOT NULL GROUP BY 1
"""

FLAGGED_CLAIMS_SQL = WITH_COMPLETE + """
SELECT claim_id, claim_type, claim_amount, ground_truth_is_fraud, fraud_probability, risk_score, ai_detected_fraud_type
FROM complete WHERE ai_detected_fraud
"""

CLAIMS_ABOVE_SQL = WITH_COMPLETE + """
SELECT claim_id, claim_amount, risk_score, ai_detected_fraud FROM complete WHERE claim_amount > 50000
"""

MULTI_FLAG_CLAIMS_SQL = WITH_COMPLETE + """
SELECT claim_id, CAST(len(red_flags) AS INTEGER) AS flag_count, red_flags
FROM complete WHERE analysis_timestamp IS NOT NULL AND len(red_flags) >= 2
"""

RECENT_UNUSUAL_CLAIMS_SQL = WITH_COMPLETE + """
SELECT claim_id, claim_date, claim_type, suspicious_patterns FROM complete
WHERE analysis_timestamp IS NOT NULL
  AND claim_date >= TIMESTAMPTZ '2024-12-25 00:00:00+00' AND claim_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND len(suspicious_patterns) > 0
"""

TOP_CLAIMS_SQL = WITH_COMPLETE + """
SELECT claim_id, CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, claim_id) AS INTEGER) AS rank,
       CAST(risk_score AS DOUBLE) AS value
FROM complete WHERE analysis_timestamp IS NOT NULL
ORDER BY risk_score DESC NULLS LAST, claim_id LIMIT 10
"""

MONTHLY_TREND_SQL = WITH_COMPLETE + f"""
, months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-07-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
g AS (
  SELECT months.month, count(c.claim_id) AS total_claims, count(c.analysis_timestamp) AS analyzed_claims,
         count(*) FILTER (WHERE c.ai_detected_fraud) AS detected_claims
  FROM months LEFT JOIN complete c
    ON CAST(date_trunc('month', CAST(timezone('UTC', c.claim_date) AS DATE)) AS DATE) = months.month
  GROUP BY months.month
)
SELECT month, total_claims, analyzed_claims, detected_claims,
       {_pct_sql('detected_claims', 'analyzed_claims')} AS detection_rate_pct
FROM g
"""

PROVIDER_FRAUD_RATES_SQL = WITH_COMPLETE + f"""
, g AS (
  SELECT provider_info.provider_id AS provider_id, count(*) AS total_claims,
         count(*) FILTER (WHERE ai_detected_fraud) AS fraud_cases
  FROM complete WHERE provider_info.provider_id IS NOT NULL GROUP BY 1
)
SELECT provider_id, total_claims, fraud_cases, {_pct_sql('fraud_cases', 'total_claims')} AS fraud_rate_pct,
       CAST(row_number() OVER (ORDER BY fraud_cases DESC, provider_id) AS INTEGER) AS rank
FROM g
"""

DETECTION_QUALITY_SQL = WITH_COMPLETE + """
, q AS (
  SELECT count(*) AS analyzed_claims,
         count(*) FILTER (WHERE ground_truth_is_fraud AND ai_detected_fraud) AS true_positives,
         count(*) FILTER (WHERE NOT ground_truth_is_fraud AND ai_detected_fraud) AS false_positives,
         count(*) FILTER (WHERE NOT ground_truth_is_fraud AND NOT ai_detected_fraud) AS true_negatives,
         count(*) FILTER (WHERE ground_truth_is_fraud AND NOT ai_detected_fraud) AS false_negatives,
         avg(classification_confidence) FILTER (WHERE ai_detected_fraud) AS mean_confidence_detected
  FROM complete WHERE analysis_timestamp IS NOT NULL
)
SELECT analyzed_claims, true_positives, false_positives, true_negatives, false_negatives,
       CASE WHEN analyzed_claims > 0 THEN (true_positives + true_negatives) / analyzed_claims END AS accuracy,
       CASE WHEN true_positives + false_positives > 0 THEN true_positives / (true_positives + false_positives) END AS precision,
       CASE WHEN true_positives + false_negatives > 0 THEN true_positives / (true_positives + false_negatives) END AS recall,
       CASE WHEN false_positives + true_negatives > 0 THEN false_positives / (false_positives + true_negatives) END
         AS false_positive_rate,
       mean_confidence_detected
FROM q
"""


def escalation_queue(complete: DataFrame, history_flags: DataFrame) -> DataFrame:
    """Approve, Investigate or Deny per analysed claim, with sorted reasons.

    Reasons: ``high_amount`` (above 50,000), ``multiple_flags`` (two or more red
    flags) and ``provider_history`` (flagged by that detector).  Deny needs a
    reason and a detection; it is a recommendation for a human reviewer.
    """
    hist = history_flags.select("claim_id", F.lit(True).alias("_hist")).dropDuplicates(["claim_id"])
    a = complete.filter(_analysed()).join(hist, "claim_id", "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("claim_amount") > 50000, F.lit("high_amount")),
            F.when(F.size("red_flags") >= 2, F.lit("multiple_flags")),
            F.when(F.coalesce("_hist", F.lit(False)), F.lit("provider_history")),
        ),
        lambda r: r.isNotNull(),
    )
    out = a.select("claim_id", F.sort_array(reasons).alias("reasons"), "ai_detected_fraud", "claim_amount")
    decision = (
        F.when(F.size("reasons") == 0, F.lit("Approve"))
        .when(F.col("ai_detected_fraud"), F.lit("Deny"))
        .otherwise(F.lit("Investigate"))
    )
    return out.select("claim_id", decision.alias("decision"), "reasons", "ai_detected_fraud", "claim_amount")


def provider_risk_report(
    complete: DataFrame,
    providers: DataFrame,
    exclusions: DataFrame,
    outlier_flags: DataFrame,
    as_of: _dt.date = _dt.date(2025, 1, 1),
) -> DataFrame:
    """One line per provider: volume, true and detected fraud, registry, exclusion and volume outlier."""
    pid = F.col("provider_info.provider_id")
    per = complete.filter(pid.isNotNull()).groupBy(pid.alias("provider_id")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        _count_if(F.col("ground_truth_is_fraud")).alias("true_fraud_claims"),
        F.count("analysis_timestamp").alias("analyzed_claims"),
        _count_if(F.col("ai_detected_fraud")).alias("detected_claims"),
    )
    day = F.lit(as_of).cast("date")
    registered = providers.select("provider_id", F.lit(True).alias("registered")).dropDuplicates(["provider_id"])
    excluded = (
        exclusions.filter(
            (F.col("excluded_on") <= day) & (F.col("reinstated_on").isNull() | (F.col("reinstated_on") > day))
        )
        .select("provider_id", F.lit(True).alias("excluded"))
        .dropDuplicates(["provider_id"])
    )
    outliers = outlier_flags.select("provider_id", F.lit(True).alias("volume_outlier")).dropDuplicates(["provider_id"])
    j = per.join(registered, "provider_id", "left").join(excluded, "provider_id", "left").join(outliers, "provider_id", "left")
    return j.select(
        "provider_id", "total_claims", "true_fraud_claims", "analyzed_claims", "detected_claims",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
        F.coalesce("volume_outlier", F.lit(False)).alias("volume_outlier"),
    )


def distinct_members_per_provider_approx(claims: DataFrame, log2_size: int = 14) -> DataFrame:
    """Approximate distinct members per provider, from HyperLogLog sketches of 2**``log2_size`` buckets.

    Each provider keeps a fixed-size sketch instead of its member set, so a hot
    provider costs no more memory than any other; repeated deliveries do not
    change a sketch.
    """
    pid = F.col("provider_info.provider_id")
    return claims.filter(pid.isNotNull()).groupBy(pid.alias("provider_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("claimant_info.member_id"), F.lit(log2_size))).alias("approx_members")
    )
