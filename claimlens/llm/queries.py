"""The operators applied to the corpus tables: each job takes (spark, base_dir) and reads <base_dir>/<table>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import alignment, decontamination, exact_copies, labelled, licences, nearest, packing, quality, repeats, similar, toxicity, webtext, whitening

GOOD_QUALITY, TOXIC = 0.7, 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest.nearest(vectors.where("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def predicted(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of those not held out."""
    documents = table(spark, base_dir, "documents")
    model = quality.fit_quality(labelled.labelled_sample(documents, table(spark, base_dir, "labels"), "quality", quality.MAX_ROWS))
    return model.score(documents.select("doc_id", "text")).select("doc_id", labelled.held_out().alias("held_out"), "score", predicted(GOOD_QUALITY))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of those not held out."""
    documents = table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(labelled.labelled_sample(documents, table(spark, base_dir, "labels"), "toxic", toxicity.MAX_ROWS))
    return model.score(documents).select("doc_id", labelled.held_out().alias("held_out"), "score", predicted(TOXIC))


def run_pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return webtext.main_text(table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row for each pair."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(documents, table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def run_licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence text or notice found in a document, with its place."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    return licences.with_licences(documents, licences.template_table(spark)).select("doc_id", F.inline("licences"))


def run_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.similar_groups(table(spark, base_dir, "documents"))


def run_remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings does to every document: bytes and stretches removed, and a digest of the rest."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    documents = table(spark, base_dir, "documents").select("doc_id", F.octet_length(raw).cast("long").alias("n_bytes"), F.sha2(raw, 256).alias("whole"), F.unhex(F.md5(raw)).alias("key"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    found = repeats.repeated_spans(table(spark, base_dir, "documents")).select("key", removed.alias("removed"), F.size("spans").cast("long").alias("n"), F.sha2("kept", 256).alias("rest"))
    zero = F.lit(0).cast("long")
    return documents.join(found, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", zero).alias("n_removed"), F.coalesce("n", zero).alias("n_spans"), F.coalesce("rest", "whole").alias("kept_sha256")
    )


def run_whiten_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the eight components of largest variance, scaled to variance one."""
    vectors = table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whiten(vectors).withColumnRenamed("id", "vec_id")


def run_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies, and a digest of its text without white space."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", F.sha2(exact_copies.normalised(), 256).alias("text_sha256"))
    return exact_copies.mark_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def run_align_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document, with a digest of the groups."""
    found = alignment.align_tokens(table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
