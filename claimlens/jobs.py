"""Runnable jobs: each reads the input tables under one folder and returns its result.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as ``<name>.parquet``, and uses the defaults of the operator it runs.
Jobs whose purpose is to store a table write a new snapshot under the
session's shared output root and return the stored rows.
"""

from __future__ import annotations

import datetime as _dt
import re
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import prompts as pr
from claimlens.functions import rules as rl
from claimlens.functions import text as tx
from claimlens.operators import approximate_join as aj
from claimlens.operators import detectors as dt
from claimlens.operators import index as ix
from claimlens.operators import knowledge as kb
from claimlens.operators import rings
from claimlens.operators import search as se
from claimlens.operators import traces as tr
from claimlens.plans import analysis as an
from claimlens.plans import audit_trail as at
from claimlens.plans import calibration as cb
from claimlens.plans import episodes as ep
from claimlens.plans import fraud_model as fm
from claimlens.plans import fraud_statistics as fs
from claimlens.plans import guide_search as gq
from claimlens.plans import guide_sync as gs
from claimlens.plans import masking as mk
from claimlens.plans import member_paths as mp
from claimlens.plans import monitoring as mo
from claimlens.plans import network_scores as ns
from claimlens.plans import refresh as rf
from claimlens.plans import reports as rp
from claimlens.plans import screening as sc
from claimlens.sources import claims as cl
from claimlens.sources import guides as gd
from claimlens.sources import snapshots as sn
from claimlens.sources import uploads as up
from claimlens.sources.logtable import file_system
from claimlens.sources.named import replace_table
from claimlens.sources.tables import output_root, read_table, store_table, table_location, write_snapshot


# ------------------------------------------------------------------ inputs


def claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claims")


def replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_replies")


_STORED: dict[tuple, str] = {}


def _input_stamp(spark: SparkSession, base_dir: str, names: list[str]) -> tuple:
    """Time and size of each input table, on any storage, by which changed inputs are noticed."""
    stamp = []
    for name in names:
        fs, path = file_system(spark, f"{base_dir.rstrip('/')}/{name}.parquet")
        stamp.append((name, fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()))
    return tuple(stamp)


def lasting_location(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where a table that runs add to is kept for the inputs under ``base_dir``, the same in every session."""
    key = re.sub(r"[^\w.-]+", "_", base_dir.strip("/"))
    return f"{output_root(spark)}/claimlens/{name}/{key}"


def stored_once(spark: SparkSession, base_dir: str, name: str, inputs: list[str], build) -> DataFrame:
    """Build a derived table once per session and input state, store it, and reuse the snapshot.

    Reports read the stored table rather than recomputing its lineage, as a
    production deployment reads the table written by the batch job.
    """
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), name, _input_stamp(spark, base_dir, inputs))
    path = _STORED.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:
            _STORED.pop(key, None)
    path = table_location(spark, name)
    stored = write_snapshot(build(), path)
    _STORED[key] = path
    return stored


#: What the detectors read of a claim; its text is not among it.
DETECTOR_COLUMNS = ["claim_id", "claim_type", "claim_amount", "claim_date", "claimant_info", "provider_info", "diagnosis_codes", "is_fraud"]


def claims_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table of distinct claims that all detectors share."""
    return stored_once(
        spark, base_dir, "distinct_claims", ["claims"],
        lambda: cl.distinct_claims(claims(spark, base_dir).select(*DETECTOR_COLUMNS)),
    )


def analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored fraud analysis table for the inputs under ``base_dir``."""
    return stored_once(
        spark, base_dir, "fraud_analysis", ["claims", "model_replies"],
        lambda: an.analyze_claims(claims(spark, base_dir), replies(spark, base_dir)),
    )


def complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims joined to the stored analysis table."""
    return an.claims_complete(claims(spark, base_dir), analysis(spark, base_dir))


# ---------------------------------------------------------- claims and analysis


def run_load_claims_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.load_claims_table(spark, f"{base_dir.rstrip('/')}/claims.parquet")


def run_refresh_claim_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all stored tables and count what a new session finds under their names."""
    return rf.refresh_claim_tables(cl.read_claims_feed(spark, f"{base_dir.rstrip('/')}/claims.parquet"), replies(spark, base_dir), read_table(spark, base_dir, "guide_files"))


def run_train_fraud_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return fm.train_fraud_classifier(claims(spark, base_dir))


def run_calibrate_fraud_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return cb.calibrate_fraud_probability(claims(spark, base_dir), analysis(spark, base_dir))


def run_fraud_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(fs.fraud_statistics(claims(spark, base_dir)), "fraud_statistics")


def run_publish_masked_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the masked claims table, with the secret in the setting spark.claimlens.maskingSecret.

    Without that setting a new secret is drawn, and members' keys differ from those of other runs.
    """
    secret = spark.conf.get("spark.claimlens.maskingSecret", None) or secrets.token_hex(32)
    return replace_table(mk.masked_claims(claims(spark, base_dir), secret.encode()), "masked_claims")


def run_parse_model_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    from claimlens.functions.replies import parse_model_replies

    return parse_model_replies(replies(spark, base_dir))


def run_analyze_claims_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(an.analyze_claims(claims(spark, base_dir), replies(spark, base_dir)), "fraud_analysis")


def run_claims_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete(spark, base_dir)


def run_unanalyzed_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.unanalyzed_claims(claims(spark, base_dir), replies(spark, base_dir))


# ------------------------------------------------------------------ reports


def run_claims_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.claims_profile(claims(spark, base_dir))


def run_claims_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.claims_kpis(claims(spark, base_dir))


def run_fraud_rate_by_claim_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.fraud_rate_by_claim_type(claims(spark, base_dir))


def run_amount_by_claim_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.amount_by_claim_type(claims(spark, base_dir))


def run_amount_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.amount_distribution(claims(spark, base_dir))


def run_monthly_fraud_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_fraud_amounts(claims(spark, base_dir))


def run_claims_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.claims_by_label(claims(spark, base_dir), True)


def run_lookup_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look up the claims named by searches made by claim id."""
    ids = read_table(spark, base_dir, "search_queries").select("claim_id").filter(F.col("claim_id").isNotNull())
    return rp.lookup_claims(claims(spark, base_dir), ids)


def run_recent_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.recent_claims(claims(spark, base_dir))


def run_high_value_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.high_value_fraud(claims(spark, base_dir))


def run_analysis_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.analysis_summary(analysis(spark, base_dir))


def run_detection_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.detection_kpis(analysis(spark, base_dir))


def run_analysis_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.analysis_coverage(analysis(spark, base_dir))


def run_fraud_by_scheme(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.fraud_by_scheme(analysis(spark, base_dir))


def run_top_red_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_red_flags(complete(spark, base_dir))


def run_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.daily_trend(complete(spark, base_dir))


def run_flagged_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.flagged_claims(complete(spark, base_dir))


def run_claims_above(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.claims_above(complete(spark, base_dir))


def run_multi_flag_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.multi_flag_claims(complete(spark, base_dir))


def run_recent_unusual_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.recent_unusual_claims(complete(spark, base_dir))


def run_top_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.top_claims(complete(spark, base_dir))


def run_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.monthly_trend(complete(spark, base_dir))


def run_provider_fraud_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.provider_fraud_rates(complete(spark, base_dir))


def run_detection_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.detection_quality(complete(spark, base_dir))


# ---------------------------------------------------------------- detectors


def _dim(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def run_duplicate_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.duplicate_billing(claims_once(spark, base_dir))


def run_inflated_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.inflated_charges(claims_once(spark, base_dir))


def run_inflated_charges_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.inflated_charges_approx(claims_once(spark, base_dir))


def run_provider_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.provider_outliers(claims_once(spark, base_dir))


def run_provider_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.provider_history(complete(spark, base_dir))


def run_multi_location_claimants(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.multi_location_claimants(claims_once(spark, base_dir))


def run_geographic_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.geographic_mismatch(claims_once(spark, base_dir))


def run_rare_code_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.rare_code_pairs(claims_once(spark, base_dir))


def run_off_hours_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.off_hours_billing(claims_once(spark, base_dir), _dim(spark, base_dir, "holidays"))


def run_provider_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.provider_screening(
        claims_once(spark, base_dir), _dim(spark, base_dir, "providers"), _dim(spark, base_dir, "provider_exclusions")
    )


def run_provider_shopping(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.provider_shopping(claims_once(spark, base_dir))


def run_provider_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rings.provider_rings(claims(spark, base_dir))


def run_provider_rings_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    return rings.provider_rings_bounded(claims(spark, base_dir))


def run_claimant_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return mp.claimant_history(claims(spark, base_dir))


def run_referral_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return mp.referral_flows(claims(spark, base_dir))


def run_treatment_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ep.treatment_episodes(claims(spark, base_dir))


def run_fraud_network_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ns.fraud_network_scores(claims(spark, base_dir))


def run_run_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored flags of all detectors."""
    tables = ["holidays", "providers", "provider_exclusions"]
    return stored_once(
        spark, base_dir, "claim_flags", ["claims", "model_replies", *tables],
        lambda: dt.combined_flags(claims_once(spark, base_dir), complete(spark, base_dir), *(_dim(spark, base_dir, name) for name in tables)),
    )


def run_detector_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dt.detector_summary(run_run_detectors(spark, base_dir), claims_once(spark, base_dir))


# ------------------------------------------------------- uploads and screening


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.read_claim_uploads(read_table(spark, base_dir, "claim_uploads"))


def _screened(spark: SparkSession, base_dir: str, depth: str = "Standard") -> DataFrame:
    return sc.screen_claims(_accepted(spark, base_dir), replies(spark, base_dir), depth)


def run_read_claim_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    uploads = read_table(spark, base_dir, "claim_uploads")
    store_table(up.rejected_uploads(uploads), "upload_rejections")
    store_table(up.quarantined_rows(uploads), "upload_quarantine")
    return up.read_claim_uploads(uploads)


def run_screen_uploaded_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screen at Standard depth, log the run, export it, and return the results."""
    results = store_table(_screened(spark, base_dir), "screening_results")
    up.append_batch_results(results, lasting_location(spark, base_dir, "screening_log"))
    up.export_results_csv(results, table_location(spark, "screening_export"))
    return results


def run_filter_by_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.filter_by_verdict(_screened(spark, base_dir), "FRAUD")


def run_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.batch_summary(_screened(spark, base_dir))


def run_append_batch_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.append_batch_results(_screened(spark, base_dir), lasting_location(spark, base_dir, "batch_results"))


def run_export_results_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.export_results_csv(_screened(spark, base_dir), table_location(spark, "screening_export"))


def run_route_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_table(sc.route_claims(claims(spark, base_dir), replies(spark, base_dir)), "tool_audit")


def run_incremental_analyze_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the analysis backlog to the incremental analysis table kept for this input folder."""
    table = lasting_location(spark, base_dir, "fraud_analysis_incremental")
    return an.extend_analysis(claims(spark, base_dir), replies(spark, base_dir), table)


# -------------------------------------------------------------------- traces


def run_tool_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.tool_usage(read_table(spark, base_dir, "agent_traces"))


def run_pair_tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.pair_tool_calls(read_table(spark, base_dir, "agent_traces"))


def run_final_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.final_answers(read_table(spark, base_dir, "agent_traces"))


def run_monitor_service(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.monitor_service(read_table(spark, base_dir, "agent_traces"), replies(spark, base_dir), claims(spark, base_dir))


def run_claim_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    uploads, traces = (read_table(spark, base_dir, name) for name in ("claim_uploads", "agent_traces"))
    return at.claim_audit_trail(claims(spark, base_dir), uploads, replies(spark, base_dir), traces)


# ------------------------------------------------------- guides and search


def _guide_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return gd.current_guide_files(read_table(spark, base_dir, "guide_files"))


def knowledge_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored knowledge base for the guide files under ``base_dir``."""
    return stored_once(
        spark, base_dir, "knowledge_base", ["guide_files"], lambda: kb.knowledge_base(_guide_files(spark, base_dir))
    )


def guide_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored chunk index (hashed embeddings) for the guide files under ``base_dir``."""
    return stored_once(
        spark, base_dir, "guide_index", ["guide_files"], lambda: ix.build_index(knowledge_chunks(spark, base_dir))
    )


def run_read_guide_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return _guide_files(spark, base_dir)


def run_parse_guide_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kb.parse_guide_headers(_guide_files(spark, base_dir)).drop("path")


def run_split_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return kb.split_sections(kb.parse_guide_headers(_guide_files(spark, base_dir))).drop("path")


def run_pack_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    sections = kb.split_sections(kb.parse_guide_headers(_guide_files(spark, base_dir)))
    return kb.pack_chunks(sections).drop("path")


def run_extract_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    sections = kb.split_sections(kb.parse_guide_headers(_guide_files(spark, base_dir)))
    return kb.extract_keywords(kb.pack_chunks(sections)).drop("path")


def run_build_knowledge_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(kb.knowledge_base(_guide_files(spark, base_dir)), "fraud_cases_kb")


def run_knowledge_base_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.knowledge_base_stats(knowledge_chunks(spark, base_dir))


def run_index_knowledge_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return replace_table(ix.build_index(knowledge_chunks(spark, base_dir)), "fraud_cases_index")


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embeddings")


def run_similarity_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector of the table as a query, k = 3."""
    return se.vector_search(_vectors(spark, base_dir), None, 3)


def run_filtered_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector as a query, candidates restricted to label 0, k = 3."""
    return se.vector_search(_vectors(spark, base_dir), None, 3, label_filter=0)


def run_similarity_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.similarity_join(_vectors(spark, base_dir), 3)


def run_similarity_join_lsh(spark: SparkSession, base_dir: str) -> DataFrame:
    return aj.similarity_join_lsh(_vectors(spark, base_dir))


def run_similarity_join_lsh_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    return aj.similarity_join_lsh_recall(_vectors(spark, base_dir))


def run_rank_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    hits = se.vector_search(_vectors(spark, base_dir), None, 5)
    return se.rank_bands(hits).select("query_id", "rank", "vec_id", "score", "rank_score", "band")


# ------------------------------------------------------ claim text and queues


def run_preview_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.preview_text(claims(spark, base_dir), 100, "always")


def run_claim_search_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.claim_search_text(claims(spark, base_dir))


def run_escalation_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    c = complete(spark, base_dir)
    return replace_table(rp.escalation_queue(c, dt.provider_history(c)), "review_queue")


def run_provider_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.provider_risk_report(
        complete(spark, base_dir),
        _dim(spark, base_dir, "providers"),
        _dim(spark, base_dir, "provider_exclusions"),
        dt.provider_outliers(claims_once(spark, base_dir)),
    )


def run_distinct_members_per_provider_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.distinct_members_per_provider_approx(claims(spark, base_dir))


# ------------------------------------------------ settings and guide changes

GUIDES_T0 = _dt.datetime(2024, 10, 1, tzinfo=_dt.timezone.utc)
GUIDES_T1 = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def run_upsert_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = read_table(spark, base_dir, "setting_changes")
    store_table(sn.rejected_setting_batches(changes), "rejected_setting_batches")
    return replace_table(sn.apply_setting_batches(changes), "app_settings")


def run_guide_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chunk changes between the knowledge bases as of 2024-10-01 and 2025-01-01 (UTC)."""
    return gs.guide_changes(read_table(spark, base_dir, "guide_files"), GUIDES_T0, GUIDES_T1)


def run_sync_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the index as of 2024-10-01, then sync it to all revisions up to 2025-01-01 (UTC)."""
    revisions = read_table(spark, base_dir, "guide_files")
    old = store_table(ix.build_index(gs.knowledge_base_as_of(revisions, GUIDES_T0)), "guide_index")
    return store_table(gs.sync_index(revisions, old, GUIDES_T1), "guide_index")


def run_search_by_claim_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return gq.search_by_claim_id(
        read_table(spark, base_dir, "search_queries"), claims(spark, base_dir), guide_index(spark, base_dir)
    )


def run_guide_search_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    searches = read_table(spark, base_dir, "search_queries")
    store_table(gq.rejected_searches(searches), "rejected_searches")
    return gq.guide_search(searches, guide_index(spark, base_dir))


def run_screen_claims_deep(spark: SparkSession, base_dir: str) -> DataFrame:
    return gq.screen_claims_deep(_accepted(spark, base_dir), replies(spark, base_dir), guide_index(spark, base_dir))


def past_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_once(
        spark, base_dir, "similar_past_claims", ["claims"], lambda: gq.similar_past_claims(claims(spark, base_dir))
    )


def run_similar_past_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return past_claims(spark, base_dir)


def run_full_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    return gq.full_assessment(
        claims(spark, base_dir), analysis(spark, base_dir), guide_index(spark, base_dir), past_claims(spark, base_dir)
    )


# ------------------------------------------------------------ rule backend


def run_classify_claims_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.classify_claims(claims(spark, base_dir))


def run_extract_indicators_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.extract_indicators(claims(spark, base_dir))


def run_explain_decisions_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.explain_decisions(claims(spark, base_dir))


def run_sql_scoring_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the scorers for SQL and score every distinct claim with them in one statement."""
    rl.register_sql_functions(spark)
    claims(spark, base_dir).dropDuplicates(["claim_id"]).createOrReplaceTempView("claims_to_score")
    return spark.sql(
        """
        SELECT claim_id, c.is_fraudulent, c.fraud_probability, c.fraud_type, c.confidence,
               x.red_flags, x.risk_score, e.explanation
        FROM (
          SELECT claim_id, claim_text, c, fraud_extract_indicators(claim_text) AS x,
                 fraud_generate_explanation(claim_text, c.is_fraudulent, c.fraud_type) AS e
          FROM (SELECT claim_id, claim_text, fraud_classify(claim_text) AS c FROM claims_to_score)
        )
        """
    )


def run_build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.build_prompts(claims(spark, base_dir), analysis(spark, base_dir))


def run_model_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify prompts for every claim, answered by the local rule model."""
    prompts = pr.build_prompts(claims(spark, base_dir), analysis(spark, base_dir)).filter(F.col("task") == "classify")
    return pr.model_infer(prompts, rl.rule_reply)
