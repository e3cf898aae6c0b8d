"""Assessment session traces: tool use, call/result pairing and final answers.

A trace is the ordered message log of one interactive assessment: human, ai
and tool messages, with tool calls listed on ai messages.  Sessions are short,
so the per-trace windows here hold one session each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.defaults import AGENT_TOOLS, COST_PER_TOOL_CALL_USD
from claimlens.functions.replies import strip_text


def distinct_messages(traces: DataFrame) -> DataFrame:
    """One row per (trace_id, seq); repeated log rows are identical copies."""
    return traces.dropDuplicates(["trace_id", "seq"])


def tool_usage(traces: DataFrame) -> DataFrame:
    """Per trace: calls made, distinct tools, tools never called, cost and saving against all five."""
    m = distinct_messages(traces)
    is_ai = F.col("type") == "ai"
    per_trace = m.groupBy("trace_id").agg(
        F.sum(F.when(is_ai, F.coalesce(F.size("tool_calls"), F.lit(0))).otherwise(0)).cast("long").alias("calls")
    )
    names = (
        m.filter(is_ai)
        .select("trace_id", F.explode("tool_calls.name").alias("name"))
        .filter(F.col("name").isNotNull())
        .groupBy("trace_id")
        .agg(F.collect_set("name").alias("names"))
    )
    j = per_trace.join(names, "trace_id", "left").withColumn(
        "names", F.coalesce("names", F.array().cast("array<string>"))
    )
    skipped = F.filter(F.array(*[F.lit(t) for t in AGENT_TOOLS]), lambda t: ~F.array_contains(F.col("names"), t))
    return j.select(
        "trace_id",
        "calls",
        F.size("names").cast("int").alias("distinct_tools"),
        skipped.alias("skipped_tools"),
        (F.col("calls") * F.lit(int(COST_PER_TOOL_CALL_USD * 10000)) / F.lit(10000.0)).alias("cost_usd"),
        (F.size(skipped) * 20).cast("int").alias("saving_pct"),
    )


def pair_tool_calls(traces: DataFrame) -> DataFrame:
    """Each tool call with the tool result that answered it; unanswered calls read 'No result'.

    Within a trace and tool name, results answer the earliest unanswered
    earlier call.  A result with no unanswered earlier call is dropped: it is
    the result that takes the running balance (calls minus results) to a new
    low below zero.  The k-th kept result then answers the k-th call.
    """
    m = distinct_messages(traces)
    calls = m.filter(F.col("type") == "ai").select(
        "trace_id", F.col("seq").alias("call_seq"), F.posexplode("tool_calls").alias("call_pos", "call")
    ).select(
        "trace_id", "call_seq", F.col("call_pos").cast("int").alias("call_pos"),
        F.col("call.name").alias("name"), F.col("call.args").alias("args"),
    )
    results = m.filter((F.col("type") == "tool") & F.col("name").isNotNull()).select(
        "trace_id", "name", F.col("seq").alias("result_seq"), F.col("content").alias("result")
    )
    named = calls.filter(F.col("name").isNotNull())
    events = named.select(
        "trace_id", "name", F.col("call_seq").alias("seq"), F.col("call_pos").alias("pos"), F.lit(1).alias("delta")
    ).unionByName(
        results.select("trace_id", "name", F.col("result_seq").alias("seq"), F.lit(-1).alias("pos"), F.lit(-1).alias("delta"))
    )
    w = Window.partitionBy("trace_id", "name").orderBy("seq", "pos")
    bal = events.withColumn("balance", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bal = bal.withColumn(
        "low_before",
        F.least(F.coalesce(F.min("balance").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)), F.lit(0)),
    )
    kept = bal.filter((F.col("delta") == -1) & (F.col("balance") >= F.col("low_before")))
    kept = kept.withColumn("k", F.row_number().over(Window.partitionBy("trace_id", "name").orderBy("seq")))
    kept = kept.select("trace_id", "name", "k", F.col("seq").alias("result_seq")).join(
        results, ["trace_id", "name", "result_seq"]
    )
    numbered = named.withColumn("k", F.row_number().over(Window.partitionBy("trace_id", "name").orderBy("call_seq", "call_pos")))
    paired = numbered.join(kept, ["trace_id", "name", "k"], "left").select(
        "trace_id", "call_seq", "call_pos", "name", "args", "result_seq",
        F.when(F.col("result_seq").isNull(), F.lit("No result")).otherwise(F.col("result")).alias("result"),
    )
    unnamed = calls.filter(F.col("name").isNull()).select(
        "trace_id", "call_seq", "call_pos", "name", "args",
        F.lit(None).cast("int").alias("result_seq"), F.lit("No result").alias("result"),
    )
    return paired.unionByName(unnamed)


def final_answers(traces: DataFrame) -> DataFrame:
    """Per trace, the first ai message with content and no tool calls, and how many such came later."""
    m = distinct_messages(traces)
    answer = (
        (F.col("type") == "ai")
        & (F.length(strip_text(F.coalesce("content", F.lit("")))) > 0)
        & (F.col("tool_calls").isNull() | (F.size("tool_calls") == 0))
    )
    agg = m.groupBy("trace_id").agg(
        F.min(F.when(answer, F.struct("seq", "content"))).alias("first"),
        F.count(F.when(answer, 1)).alias("answers"),
    )
    return agg.select(
        "trace_id",
        F.col("first.seq").alias("final_seq"),
        F.col("first.content").alias("final_answer"),
        F.greatest(F.col("answers") - 1, F.lit(0)).cast("int").alias("later_thoughts"),
    )
