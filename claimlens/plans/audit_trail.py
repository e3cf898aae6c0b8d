"""Everything recorded about a claim, in order of time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.ranking import rank_within
from claimlens.functions.replies import strip_text
from claimlens.operators.traces import distinct_messages
from claimlens.sources.claims import distinct_claims


def claim_audit_trail(claims: DataFrame, uploads: DataFrame, replies: DataFrame, traces: DataFrame) -> DataFrame:
    """Service, receipt, uploads, model calls and session messages of each claim id, numbered from 1.

    Copies of a record count once. Uploaded rows without an id are left out. ``known``
    tells whether the claims table has the id; events of other ids stay. Events at the
    same time are ordered by kind, then by reference.
    """
    nothing = F.lit(None).cast("string")

    def events(rows: DataFrame, claim_id: Column, at: str, event: str, ref: Column, detail: Column = nothing, error: Column = nothing) -> DataFrame:
        return rows.select(claim_id.alias("claim_id"), F.col(at).alias("event_at"), F.lit(event).alias("event"), ref.alias("ref"), detail.alias("detail"), error.alias("error"))

    own = F.col("claim_id")
    known = distinct_claims(claims.select("claim_id", "claim_date", "received_at"))
    uploaded = uploads.select("upload_id", "row_number", "uploaded_at", "file_name", strip_text(own).alias("claim_id")).dropDuplicates(["upload_id", "row_number"])
    calls = replies.select("call_id", "claim_id", "requested_at", "task", "error").dropDuplicates(["call_id"])
    messages = distinct_messages(traces.select("trace_id", "seq", "claim_id", "logged_at", "type"))
    trail = reduce(DataFrame.union, [
        events(known, own, "claim_date", "service", F.lit("")),
        events(known, own, "received_at", "receipt", F.lit("")),
        events(uploaded.where("claim_id != ''"), own, "uploaded_at", "upload", F.concat_ws("/", "upload_id", "row_number"), F.col("file_name")),
        events(calls, own, "requested_at", "model_call", F.col("call_id").cast("string"), F.col("task"), F.col("error")),
        events(messages, own, "logged_at", "message", F.concat_ws("/", "trace_id", "seq"), F.col("type")),
    ])
    trail = trail.join(known.select("claim_id", F.lit(True).alias("known")), "claim_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    order = [F.col("event_at"), F.col("event"), F.col("ref")]
    return rank_within(trail, ["claim_id"], order, "step").select("claim_id", "step", "event_at", "event", "ref", "detail", "error", "known")


#: Reference SQL (DuckDB, with the four tables as views).
CLAIM_AUDIT_TRAIL_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) claim_id, claim_date, received_at FROM claims),
events AS (
  SELECT claim_id, claim_date AS event_at, 'service' AS event, '' AS ref, NULL AS detail, NULL AS error FROM c
  UNION ALL SELECT claim_id, received_at, 'receipt', '', NULL, NULL FROM c
  UNION ALL SELECT trim(claim_id, ' ' || chr(9) || chr(10) || chr(13)), uploaded_at, 'upload', upload_id || '/' || row_number, file_name, NULL
    FROM (SELECT DISTINCT * FROM claim_uploads) WHERE trim(claim_id, ' ' || chr(9) || chr(10) || chr(13)) <> ''
  UNION ALL SELECT claim_id, requested_at, 'model_call', CAST(call_id AS VARCHAR), task, error FROM (SELECT DISTINCT ON (call_id) * FROM model_replies)
  UNION ALL SELECT claim_id, logged_at, 'message', trace_id || '/' || seq, type, NULL FROM (SELECT DISTINCT ON (trace_id, seq) * FROM agent_traces)
)
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY event_at, event, ref) AS step, event_at, event, ref, detail, error,
       claim_id IN (SELECT claim_id FROM c) AS known
FROM events
"""
