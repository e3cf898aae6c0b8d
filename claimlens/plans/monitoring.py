"""Daily figures of the screening service: speed, tool use, errors and how right its verdicts are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.replies import parse_model_replies, reply_checks_sql
from claimlens.functions.timeparts import utc_date
from claimlens.operators.traces import distinct_messages, final_answers
from claimlens.sources.claims import distinct_claims


def monitor_service(traces: DataFrame, replies: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per UTC date, metric and label that has data: date, metric, label and value.

    Sessions count on the day of their first message, model calls on the day of the
    request. ``response_seconds`` is the mean time to the final answer, ``tool_calls`` the
    number of calls of the tool in ``label``, ``error_rate`` the share of failed calls of the
    task in ``label``; ``accuracy`` and ``false_positive_rate`` compare verdicts with the
    claims' true labels.
    """

    def daily(rows: DataFrame, metric: str, value: Column, label: str | None = None) -> DataFrame:
        name = F.lit("") if label is None else F.col(label)
        return rows.groupBy("date", name.alias("label")).agg(value.cast("double").alias("value")).select("date", F.lit(metric).alias("metric"), "label", "value")

    messages = distinct_messages(traces)
    first = messages.groupBy("trace_id").agg(F.min(F.struct("seq", "logged_at"))["logged_at"].alias("begun")).withColumn("date", utc_date(F.col("begun")))
    answers = final_answers(traces).select("trace_id", F.col("final_seq").alias("seq")).join(messages.select("trace_id", "seq", "logged_at"), ["trace_id", "seq"])
    micros = F.unix_micros("logged_at") - F.unix_micros("begun")
    tools = messages.where("type = 'ai'").select("trace_id", F.explode("tool_calls.name").alias("tool")).where("tool is not null")

    calls = replies.dropDuplicates(["call_id"]).withColumn("date", utc_date(F.col("requested_at")))
    verdicts = parse_model_replies(replies.where("task = 'classify' and origin = 'analysis'")).where("valid").select("call_id", "claim_id", "is_fraudulent")
    truth = distinct_claims(claims.select("claim_id", "is_fraud"))
    judged = verdicts.join(calls.select("call_id", "date"), "call_id").join(truth, "claim_id")
    # Both figures come from one pass, as reading the replies is most of the work.
    figures = judged.groupBy("date").agg(
        F.avg((F.col("is_fraudulent") == F.col("is_fraud")).cast("int")).alias("right"),
        F.avg(F.when(~F.col("is_fraud"), F.col("is_fraudulent").cast("int"))).alias("false_alarms"),
        F.count_if(~F.col("is_fraud")).alias("legitimate"),
    )
    rates = F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.lit("").alias("label"), F.col("right").alias("value")),
        F.when(F.col("legitimate") > 0, F.struct(F.lit("false_positive_rate").alias("metric"), F.lit("").alias("label"), F.col("false_alarms").alias("value"))),
    )
    return reduce(DataFrame.union, [
        daily(answers.join(first, "trace_id"), "response_seconds", F.avg(micros) / 1_000_000),
        daily(tools.join(first, "trace_id"), "tool_calls", F.count("*"), "tool"),
        daily(calls, "error_rate", F.avg(F.col("error").isNotNull().cast("int")), "task"),
        figures.select("date", F.explode(F.array_compact(rates)).alias("rate")).select("date", "rate.*"),
    ])


_VERDICTS = reply_checks_sql(
    "(SELECT DISTINCT ON (call_id) * FROM model_replies WHERE task = 'classify' AND origin = 'analysis')", "reply", "classify", "claim_id, requested_at"
)

#: Reference SQL (DuckDB, with the three tables as views).
MONITOR_SERVICE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (trace_id, seq) * FROM agent_traces),
s AS (
  SELECT trace_id, arg_min(logged_at, seq) AS begun,
         arg_min(logged_at, seq) FILTER (type = 'ai' AND trim(coalesce(content, ''), ' ' || chr(9) || chr(10) || chr(13)) <> '' AND coalesce(len(tool_calls), 0) = 0) AS answered
  FROM m GROUP BY trace_id
),
t AS (SELECT trace_id, unnest(tool_calls).name AS tool FROM m WHERE type = 'ai'),
v AS (SELECT CAST(requested_at AS DATE) AS date, is_fraudulent AS f, c.is_fraud AS g
      FROM ({_VERDICTS}) r JOIN (SELECT DISTINCT claim_id, is_fraud FROM claims) c USING (claim_id) WHERE valid)
SELECT CAST(begun AS DATE) AS date, 'response_seconds' AS metric, '' AS label, avg(epoch_us(answered) - epoch_us(begun)) / 1e6 AS value
FROM s WHERE answered IS NOT NULL GROUP BY ALL
UNION ALL SELECT CAST(begun AS DATE), 'tool_calls', tool, count(*) FROM t JOIN s USING (trace_id) WHERE tool IS NOT NULL GROUP BY ALL
UNION ALL SELECT CAST(requested_at AS DATE), 'error_rate', task, avg(CAST(error IS NOT NULL AS INT))
FROM (SELECT DISTINCT ON (call_id) * FROM model_replies) GROUP BY ALL
UNION ALL SELECT date, 'accuracy', '', avg(CAST(f = g AS INT)) FROM v GROUP BY ALL
UNION ALL SELECT date, 'false_positive_rate', '', avg(CAST(f AS INT)) FROM v WHERE NOT g GROUP BY ALL
"""
