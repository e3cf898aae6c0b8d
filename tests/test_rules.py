"""The rule backend on small claims built here, including negated cues and blank text."""

from pyspark.sql import functions as F

from claimlens.functions import rules as rl

# Made-up claim narratives for the test.
ROWS = [
    ("A", "Outpatient claim. Billed $9,000 while the typical charge is $3,000. Panel components billed separately."),
    ("B", "Routine visit with no early refills noted."),
    ("C", "   "),
    ("D", None),
    ("E", "Member reports early refills from many prescribers."),
]


def _claims(spark):
    return spark.createDataFrame(ROWS, "claim_id string, claim_text string")


def test_classification(spark):
    got = {r["claim_id"]: r for r in rl.classify_claims(_claims(spark)).collect()}
    assert got["A"]["is_fraudulent"] and got["A"]["fraud_type"] == "Unbundling"
    assert got["A"]["fraud_probability"] == 0.95
    assert not got["B"]["is_fraudulent"] and got["B"]["fraud_type"] == "None"
    assert got["C"]["is_fraudulent"] is None and got["D"]["fraud_type"] is None
    assert got["E"]["fraud_type"] == "Prescription" and got["E"]["confidence"] == 0.5


def test_indicators(spark):
    got = {r["claim_id"]: r for r in rl.extract_indicators(_claims(spark)).collect()}
    assert got["A"]["red_flags"] == ["panel components billed separately", rl.AMOUNT_RULE]
    assert got["B"]["red_flags"] == [] and got["B"]["risk_score"] == 0.0
    assert got["D"]["red_flags"] is None


def test_sql_functions_agree_with_dataframe_rules(spark):
    rl.register_sql_functions(spark)
    _claims(spark).createOrReplaceTempView("rule_claims")
    sql = {r["claim_id"]: r["c"] for r in spark.sql("SELECT claim_id, fraud_classify(claim_text) AS c FROM rule_claims").collect()}
    df = {r["claim_id"]: r for r in rl.classify_claims(_claims(spark)).collect()}
    for cid, c in sql.items():
        if c is None:
            assert df[cid]["is_fraudulent"] is None
        else:
            assert (c["is_fraudulent"], c["fraud_type"], c["fraud_probability"]) == (
                df[cid]["is_fraudulent"], df[cid]["fraud_type"], df[cid]["fraud_probability"]
            )


def test_sql_functions_evaluate_each_pattern_once(spark):
    rl.register_sql_functions(spark)
    _claims(spark).createOrReplaceTempView("rule_claims")
    for name in ("fraud_classify", "fraud_extract_indicators"):
        plan = spark.sql(f"SELECT {name}(claim_text) AS c FROM rule_claims")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("early refills?") == 1


def test_every_cue_is_found_in_any_case_unless_negated(spark):
    # Made-up wordings, one or more per cue.
    cues = [
        ["coded HIGHER"], ["Upcoding"], ["each component billed", "unbundled"], ["no record of the visit", "never rendered"], ["duplicate charge"],
        ["beyond clinical need"], ["paid for referral", "paid for referrals"], ["stolen ID"], ["Early Refill", "early refills"],
        ["high volume of claims"], ["out-of-state", "different state"], ["well above the typical"], ["rare combination"],
    ]
    rows = [(i, text) for i, texts in enumerate(cues) for text in texts]
    df = spark.createDataFrame(rows, "cue int, text string")
    for r in rl.with_cue_hits(df).collect():
        assert [i for i in range(len(cues)) if r[f"_h{i}"]] == [r["cue"]]
    negated = df.selectExpr("cue", "concat('Without ', text) AS text")
    assert not any(r[f"_h{i}"] for r in rl.with_cue_hits(negated).collect() for i in range(len(cues)))


def test_few_claims_are_scored_on_every_core(spark):
    claims = spark.createDataFrame([(str(i), "A routine visit.") for i in range(50)], "claim_id string, claim_text string")
    for rule in (rl.classify_claims, rl.extract_indicators, rl.explain_decisions):
        assert rule(claims).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert rule(claims.union(claims)).count() == 50


def test_texts_are_searched_once_for_all_cues(spark):
    texts = ["Upcoding.", "An OUT-OF-STATE visit", "typical", "walked out of the room", "A routine visit.", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(rl.may_have_cue(F.lower("text"))).collect()] == [True, True, True, True, False, False, None]
