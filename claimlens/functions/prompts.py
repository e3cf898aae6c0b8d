"""Prompts for a language model, and applying a user's model to a prompt column."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.defaults import CLAIM_MARK

TASK_INSTRUCTIONS = {
    "classify": (
        "You review health-insurance claims for fraud. Decide whether the claim below is fraudulent. "
        "Signs include a billed service that differs from the one recorded, a provider with a fraud pattern, "
        "and an amount two to three times the typical one. Answer with a JSON object with keys "
        "is_fraudulent (boolean), fraud_probability (0 to 1), fraud_type (one of Upcoding, Unbundling, Phantom, "
        "Duplicate, Unnecessary, Kickback, Identity, Prescription, or None) and confidence (0 to 1)."
    ),
    "extract": (
        "List the fraud indicators in the claim below. Answer with a JSON object with keys red_flags and "
        "suspicious_patterns (lists of short phrases), risk_score (0 to 1) and affected_entities (member, "
        "provider and code identifiers)."
    ),
    "explain": (
        "Explain the decision on the claim below for an investigator. Answer with a JSON object with keys "
        "explanation (text), evidence (quotes from the claim) and recommendations (next steps)."
    ),
}


def prompt(task: str, text: Column, decision: Column | None = None, scheme: Column | None = None,
           max_chars: int | None = None) -> Column:
    """One prompt per row; explain prompts add the decision and scheme; null text gives null."""
    if task not in TASK_INSTRUCTIONS:
        raise ValueError("task must be classify, extract or explain")
    body = F.substring(text, 1, max_chars) if max_chars else text
    parts = [F.lit(TASK_INSTRUCTIONS[task] + CLAIM_MARK), body]
    if task == "explain":
        verdict = F.when(decision, F.lit("fraudulent")).when(~decision, F.lit("legitimate")).otherwise(F.lit("undecided"))
        parts += [F.lit("\nDecision: "), verdict, F.lit("\nScheme: "), F.coalesce(scheme, F.lit("None"))]
    return F.when(text.isNotNull(), F.concat(*parts))


def build_prompts(claims: DataFrame, analysis: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Prompts for all three tasks per distinct claim; explain uses the analysis decision and scheme."""
    d = claims.dropDuplicates(["claim_id"]).select("claim_id", "claim_text").join(
        analysis.select("claim_id", "is_fraudulent", "fraud_type"), "claim_id", "left"
    )
    text = F.col("claim_text")
    rows = F.array(
        F.struct(F.lit("classify").alias("task"), prompt("classify", text, max_chars=max_chars).alias("prompt")),
        F.struct(F.lit("extract").alias("task"), prompt("extract", text, max_chars=max_chars).alias("prompt")),
        F.struct(
            F.lit("explain").alias("task"),
            prompt("explain", text, F.col("is_fraudulent"), F.col("fraud_type"), max_chars).alias("prompt"),
        ),
    )
    return d.select("claim_id", F.inline(rows))


def model_infer(
    prompts: DataFrame, model_fn: Callable[[str], str], prompt_col: str = "prompt", max_tries: int = 3
) -> DataFrame:
    """Apply ``model_fn`` to every prompt with up to ``max_tries`` tries, keeping every row.

    Adds ``reply`` (null when every try failed), ``error`` (the last error,
    null on success) and ``attempts``.  Calls run on executors in Arrow
    batches; the number of partitions bounds how many run at once.  A retried
    task may call the model again for rows it had already answered, so store
    the replies before reusing them.
    """
    schema = T.StructType(
        prompts.schema.fields
        + [
            T.StructField("reply", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("attempts", T.IntegerType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            replies, errors, tries = [], [], []
            for p in pdf[prompt_col]:
                reply, error, n = None, None, 0
                while n < max_tries:
                    n += 1
                    try:
                        reply = model_fn(p)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                replies.append(reply)
                errors.append(error)
                tries.append(n)
            out = pdf.copy()
            out["reply"] = pd.Series(replies, dtype=object, index=pdf.index)
            out["error"] = pd.Series(errors, dtype=object, index=pdf.index)
            out["attempts"] = pd.Series(tries, dtype="int32", index=pdf.index)
            yield out

    return prompts.mapInPandas(run, schema)
