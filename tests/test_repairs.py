"""Single rules of parsing, scoring and search, on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlens.functions.replies import reply_variant
from claimlens.functions.rules import explain_decisions, rule_reply
from claimlens.functions.prompts import prompt


@pytest.mark.parametrize(
    ("reply", "valid"),
    [('{"a": 1}', True), ('```json\n{"a": 1}\n```', True), ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1} so {done}', False), ('{"a": 1', False)],
)
def test_a_reply_is_one_object(spark, reply, valid):
    row = spark.createDataFrame([(reply,)], "r string").select(reply_variant(F.col("r")).isNotNull()).first()
    assert row[0] is valid


def test_negated_cues_are_no_evidence(spark):
    text = "Routine visit. There were no early refills noted."
    row = explain_decisions(spark.createDataFrame([("CLM-1", text)], "claim_id string, claim_text string")).first()
    assert row["evidence"] == []


def test_instructions_do_not_count_as_claim(spark):
    asked = spark.range(1).select(prompt("classify", F.lit("Routine visit for a cold."))).first()[0]
    assert '"is_fraudulent": false' in rule_reply(asked)
