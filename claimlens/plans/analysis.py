"""The fraud analysis table and the combined claims view.

Model replies are logged one row per call attempt.  For each claim and task
(classify, extract, explain) the reply used is the successful call with the
lowest attempt, then the earliest request, then the smallest call id.  That
choice is a ``min`` over a struct inside a single hash aggregate on claim_id,
so the three tasks are resolved in one shuffle with map-side partial
aggregation, and nothing is ranked with a window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.defaults import DEFAULT_NOW
from claimlens.functions.replies import reply_checks_sql, with_parsed_reply
from claimlens.sources.claims import distinct_claims
from claimlens.sources.logtable import append_log_table, read_log_table

TASKS = ("classify", "extract", "explain")

NO_EXPLANATION = "No explanation available"

def empty_strings() -> Column:
    return F.array().cast("array<string>")


def chosen_replies(replies: DataFrame, origin: str, key: Column | None = None) -> DataFrame:
    """One row per key (claim_id by default) with the chosen reply text per task.

    Columns: ``key``, then ``classify_reply``, ``extract_reply`` and
    ``explain_reply`` (null when no successful call exists).  Every key with
    any reply row of ``origin`` appears, even when all its calls failed.
    """
    key = F.col("claim_id") if key is None else key
    ok = F.col("error").isNull()
    aggs = [
        F.min(
            F.when(
                (F.col("task") == t) & ok,
                F.struct("attempt", "requested_at", "call_id", "reply"),
            )
        ).alias(f"_{t}")
        for t in TASKS
    ] + [F.max(F.col("task") == t).alias(f"{t}_rows") for t in TASKS]
    grouped = (
        replies.filter(F.col("origin") == origin)
        .select(key.alias("claim_id"), "task", "error", "attempt", "requested_at", "call_id", "reply")
        .groupBy("claim_id")
        .agg(*aggs)
    )
    return grouped.select(
        "claim_id",
        *[F.col(f"_{t}.reply").alias(f"{t}_reply") for t in TASKS],
        *[F.col(f"_{t}").isNotNull().alias(f"{t}_called") for t in TASKS],
        *[F.coalesce(F.col(f"{t}_rows"), F.lit(False)).alias(f"{t}_rows") for t in TASKS],
    )


def parsed_choices(chosen: DataFrame) -> DataFrame:
    """Parse each chosen reply once, giving per-task validity and typed fields."""
    out = chosen
    for t in TASKS:
        out = with_parsed_reply(out, t, f"{t}_reply", prefix=f"{t}_")
        # A task without a successful call counts as not valid.
        out = out.withColumn(f"{t}_valid", F.col(f"{t}_reply").isNotNull() & F.col(f"{t}_valid"))
    return out


def analysis_from_replies(replies: DataFrame, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Analysis rows, one per claim_id having any analysis reply row.

    Missing or invalid replies fall back to the pipeline defaults: not fraud,
    probabilities and risk 0.0, scheme ``Unknown``, empty lists, and the
    explanation ``No explanation available``.  An explanation is only used when
    the classification is valid.  ``status`` is ``failed`` without a valid
    classification, ``complete`` when all three replies are valid, else
    ``partial``.
    """
    p = parsed_choices(chosen_replies(replies, "analysis"))
    c_ok = F.col("classify_valid")
    x_ok = F.col("extract_valid")
    e_ok = c_ok & F.col("explain_valid")
    return p.select(
        "claim_id",
        F.lit(now).cast("timestamp").alias("analysis_timestamp"),
        F.when(c_ok, F.col("classify_is_fraudulent")).otherwise(F.lit(False)).alias("is_fraudulent"),
        F.when(c_ok, F.col("classify_fraud_probability")).otherwise(F.lit(0.0)).alias("fraud_probability"),
        F.when(c_ok, F.col("classify_fraud_type")).otherwise(F.lit("Unknown")).alias("fraud_type"),
        F.when(c_ok, F.col("classify_confidence")).otherwise(F.lit(0.0)).alias("classification_confidence"),
        F.when(x_ok, F.col("extract_red_flags")).otherwise(empty_strings()).alias("red_flags"),
        F.when(x_ok, F.col("extract_suspicious_patterns")).otherwise(empty_strings()).alias("suspicious_patterns"),
        F.when(x_ok, F.col("extract_risk_score")).otherwise(F.lit(0.0)).alias("risk_score"),
        F.when(x_ok, F.col("extract_affected_entities")).otherwise(empty_strings()).alias("affected_entities"),
        F.when(e_ok, F.col("explain_explanation")).otherwise(F.lit(NO_EXPLANATION)).alias("explanation"),
        F.when(e_ok, F.col("explain_evidence")).otherwise(empty_strings()).alias("evidence"),
        F.when(e_ok, F.col("explain_recommendations")).otherwise(empty_strings()).alias("recommendations"),
        F.when(~c_ok, F.lit("failed"))
        .when(x_ok & F.col("explain_valid"), F.lit("complete"))
        .otherwise(F.lit("partial"))
        .alias("status"),
    )


def analyze_claims(claims: DataFrame, replies: DataFrame, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The fraud analysis table: one row per distinct claim with analysis replies."""
    analysis = analysis_from_replies(replies, now)
    return analysis.join(claims.select("claim_id"), "claim_id", "left_semi").select(*schemas.ANALYSIS_COLUMNS)


COMPLETE_COLUMNS = [
    "claim_id", "claim_date", "claim_type", "claim_amount", "provider_info", "claimant_info",
    "diagnosis_codes", "treatment_description", "claim_text",
    "ground_truth_is_fraud", "ground_truth_fraud_type", "ground_truth_indicators",
    "analysis_timestamp", "ai_detected_fraud", "fraud_probability", "ai_detected_fraud_type",
    "classification_confidence", "red_flags", "suspicious_patterns", "risk_score",
    "affected_entities", "explanation", "evidence", "recommendations",
]


def claims_complete(claims: DataFrame, analysis: DataFrame) -> DataFrame:
    """Every distinct claim left-joined to its analysis row.

    True labels are renamed ``ground_truth_*`` and verdicts ``ai_detected_*``;
    claims without analysis keep nulls.  Both sides are keyed on claim_id, so
    the join reuses the partitioning of the de-duplication.
    """
    c = distinct_claims(claims).select(
        "claim_id", "claim_date", "claim_type", "claim_amount", "provider_info", "claimant_info",
        "diagnosis_codes", "treatment_description", "claim_text",
        F.col("is_fraud").alias("ground_truth_is_fraud"),
        F.col("fraud_type").alias("ground_truth_fraud_type"),
        F.col("fraud_indicators").alias("ground_truth_indicators"),
    )
    a = analysis.select(
        "claim_id", "analysis_timestamp",
        F.col("is_fraudulent").alias("ai_detected_fraud"),
        "fraud_probability",
        F.col("fraud_type").alias("ai_detected_fraud_type"),
        "classification_confidence", "red_flags", "suspicious_patterns", "risk_score",
        "affected_entities", "explanation", "evidence", "recommendations",
    )
    return c.join(a, "claim_id", "left").select(*COMPLETE_COLUMNS)


def complete_view(claims: DataFrame, replies: DataFrame, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """``claims_complete`` computed straight from the claims and the reply log."""
    return claims_complete(claims, analysis_from_replies(replies, now))


def unanalyzed_claims(claims: DataFrame, replies: DataFrame) -> DataFrame:
    """The backlog: distinct claims with no analysis reply row."""
    analysed = replies.filter(F.col("origin") == "analysis").select("claim_id")
    return (
        distinct_claims(claims)
        .join(analysed, "claim_id", "left_anti")
        .select("claim_id", "claim_date", "claim_type", "claim_amount", "received_at")
    )


def extend_analysis(
    claims: DataFrame, replies: DataFrame, table_path: str, now: _dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Append analysis rows for the backlog to the analysis log table and return the whole table.

    Existing rows are never re-analysed.  The append is one committed batch, so
    a run stopped before its commit leaves nothing behind and the next run
    recomputes the same backlog; a rerun with the same inputs adds nothing.
    """
    spark = claims.sparkSession
    existing = read_log_table(spark, table_path, schemas.ANALYSIS)
    fresh = incremental_analyze(claims, replies, existing, now)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    append_log_table(fresh, table_path, f"batch-{stamp}")
    return read_log_table(spark, table_path, schemas.ANALYSIS)


def incremental_analyze(
    claims: DataFrame, replies: DataFrame, existing: DataFrame, now: _dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """New analysis rows for claims that ``existing`` lacks (the rows to append)."""
    fresh = analyze_claims(claims, replies, now)
    return fresh.join(existing.select("claim_id"), "claim_id", "left_anti")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).  ANALYSIS_SQL is the analysis table for now =
# 2025-01-01 00:00 UTC; COMPLETE_SQL joins it to the claims.

def _task_sql(task: str) -> str:
    return reply_checks_sql(f"(SELECT * FROM pick WHERE task = '{task}')", "reply", task, "claim_id")


_ANALYSIS_CTES = f"""
ids AS (
  SELECT DISTINCT claim_id FROM model_replies
  WHERE origin = 'analysis' AND claim_id IN (SELECT claim_id FROM claims)
), pick AS (
  SELECT claim_id, task, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id, task ORDER BY attempt, requested_at, call_id) AS rn
    FROM model_replies WHERE origin = 'analysis' AND error IS NULL
  ) WHERE rn = 1
), cls AS ({_task_sql('classify')}),
ext AS ({_task_sql('extract')}),
exp AS ({_task_sql('explain')}),
analysis AS (
  SELECT ids.claim_id,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS analysis_timestamp,
         CASE WHEN coalesce(cls.valid, false) THEN cls.is_fraudulent ELSE false END AS is_fraudulent,
         CASE WHEN coalesce(cls.valid, false) THEN cls.fraud_probability ELSE 0.0 END AS fraud_probability,
         CASE WHEN coalesce(cls.valid, false) THEN cls.fraud_type ELSE 'Unknown' END AS fraud_type,
         CASE WHEN coalesce(cls.valid, false) THEN cls.confidence ELSE 0.0 END AS classification_confidence,
         CASE WHEN coalesce(ext.valid, false) THEN ext.red_flags ELSE [] END AS red_flags,
         CASE WHEN coalesce(ext.valid, false) THEN ext.suspicious_patterns ELSE [] END AS suspicious_patterns,
         CASE WHEN coalesce(ext.valid, false) THEN ext.risk_score ELSE 0.0 END AS risk_score,
         CASE WHEN coalesce(ext.valid, false) THEN ext.affected_entities ELSE [] END AS affected_entities,
         CASE WHEN coalesce(cls.valid, false) AND coalesce(exp.valid, false) THEN exp.explanation
              ELSE 'No explanation available' END AS explanation,
         CASE WHEN coalesce(cls.valid, false) AND coalesce(exp.valid, false) THEN exp.evidence ELSE [] END AS evidence,
         CASE WHEN coalesce(cls.valid, false) AND coalesce(exp.valid, false) THEN exp.recommendations ELSE [] END
           AS recommendations,
         CASE WHEN NOT coalesce(cls.valid, false) THEN 'failed'
              WHEN coalesce(ext.valid, false) AND coalesce(exp.valid, false) THEN 'complete'
              ELSE 'partial' END AS status
  FROM ids LEFT JOIN cls USING (claim_id) LEFT JOIN ext USING (claim_id) LEFT JOIN exp USING (claim_id)
)"""

WITH_ANALYSIS = f"WITH {_ANALYSIS_CTES}\n"

ANALYSIS_SQL = WITH_ANALYSIS + "SELECT * FROM analysis"

WITH_COMPLETE = f"""WITH {_ANALYSIS_CTES}, complete AS (
  SELECT c.claim_id, c.claim_date, c.claim_type, c.claim_amount, c.provider_info, c.claimant_info,
         c.diagnosis_codes, c.treatment_description, c.claim_text,
         c.is_fraud AS ground_truth_is_fraud, c.fraud_type AS ground_truth_fraud_type,
         c.fraud_indicators AS ground_truth_indicators,
         a.analysis_timestamp, a.is_fraudulent AS ai_detected_fraud, a.fraud_probability,
         a.fraud_type AS ai_detected_fraud_type, a.classification_confidence, a.red_flags,
         a.suspicious_patterns, a.risk_score, a.affected_entities, a.explanation, a.evidence, a.recommendations
  FROM (SELECT DISTINCT ON (claim_id) * FROM claims) c LEFT JOIN analysis a USING (claim_id)
)
"""

CLAIMS_COMPLETE_SQL = WITH_COMPLETE + "SELECT * FROM complete"

UNANALYZED_CLAIMS_SQL = """
SELECT claim_id, claim_date, claim_type, claim_amount, received_at
FROM (SELECT DISTINCT ON (claim_id) * FROM claims) c
WHERE NOT EXISTS (SELECT 1 FROM model_replies r WHERE r.origin = 'analysis' AND r.claim_id = c.claim_id)
"""
