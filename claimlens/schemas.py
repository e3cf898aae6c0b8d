"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

CLAIMANT = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("location", T.StringType()),
])

PROVIDER = T.StructType([
    T.StructField("provider_id", T.StringType()),
    T.StructField("specialty", T.StringType()),
    T.StructField("location", T.StringType()),
])

CLAIMS = T.StructType([
    T.StructField("claim_id", T.StringType(), False),
    T.StructField("claim_amount", T.DoubleType(), False),
    T.StructField("claim_date", T.TimestampType(), False),
    T.StructField("claim_type", T.StringType(), False),
    T.StructField("claimant_info", CLAIMANT),
    T.StructField("provider_info", PROVIDER),
    T.StructField("diagnosis_codes", T.ArrayType(T.StringType())),
    T.StructField("treatment_description", T.StringType()),
    T.StructField("claim_text", T.StringType(), False),
    T.StructField("is_fraud", T.BooleanType(), False),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("fraud_indicators", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType(), False),
])

CLAIMS_REQUIRED = [f.name for f in CLAIMS.fields if not f.nullable]

ANALYSIS = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("analysis_timestamp", T.TimestampType()),
    T.StructField("is_fraudulent", T.BooleanType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("classification_confidence", T.DoubleType()),
    T.StructField("red_flags", T.ArrayType(T.StringType())),
    T.StructField("suspicious_patterns", T.ArrayType(T.StringType())),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("affected_entities", T.ArrayType(T.StringType())),
    T.StructField("explanation", T.StringType()),
    T.StructField("evidence", T.ArrayType(T.StringType())),
    T.StructField("recommendations", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])

ANALYSIS_COLUMNS = [f.name for f in ANALYSIS.fields]

GUIDE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])

CHUNK_COLUMNS = [
    "doc_id", "doc_type", "title", "content", "keywords", "chunk_index",
    "total_chunks", "char_count", "created_at", "file_name",
]

INDEX_COLUMNS = [
    "file_name", "chunk_index", "doc_id", "doc_type", "title", "content", "vector",
]

BATCH_RESULTS = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("claim_text", T.StringType()),
    T.StructField("claim_amount", T.DoubleType()),
    T.StructField("is_fraudulent", T.BooleanType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])
