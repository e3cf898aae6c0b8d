"""One run that rebuilds every stored table of the screening system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.defaults import DEFAULT_NOW
from claimlens.operators.index import build_index
from claimlens.operators.knowledge import knowledge_base
from claimlens.plans.analysis import analyze_claims, claims_complete
from claimlens.sources.claims import validate_claims
from claimlens.sources.guides import current_guide_files
from claimlens.sources.named import current_table, replace_table

#: The stored tables, in the order in which they are rebuilt.
TABLES = ["claims_data", "fraud_analysis", "fraud_claims_complete", "fraud_cases_kb", "fraud_cases_index"]


def refresh_claim_tables(feed: DataFrame, replies: DataFrame, guide_revisions: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild the claims, analysis, combined, knowledge-base and index tables; returns table_name and row_count.

    Each table replaces its previous version in one step, once it is complete, and
    later tables are built from the stored ones before them. Claims that break the
    schema go to the table claims_quarantine with the field that failed. The counts are
    those that a new session finds under the names.
    """
    spark: SparkSession = feed.sparkSession
    valid, quarantine = validate_claims(feed)
    replace_table(quarantine, "claims_quarantine")
    claims = replace_table(valid, "claims_data")
    analysis = replace_table(analyze_claims(claims, replies, now), "fraud_analysis")
    replace_table(claims_complete(claims, analysis), "fraud_claims_complete")
    chunks = replace_table(knowledge_base(current_guide_files(guide_revisions)), "fraud_cases_kb")
    replace_table(build_index(chunks), "fraud_cases_index")
    counts = [current_table(spark, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name in TABLES]
    result = counts[0]
    for more in counts[1:]:
        result = result.union(more)
    return result
