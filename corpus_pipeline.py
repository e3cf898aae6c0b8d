"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of
the corpus tables. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontamination, labelled, packing, quality, repeats, similar
from claimlens.llm.queries import GOOD_QUALITY, table
from claimlens.llm.storage import stored


#: Bytes from which on a repeated string is cut out. Fifty words have about 300, hardly ever less than this.
PASSAGE = 240


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the votes of labelled ones reject."""
    rows = labelled.labelled_sample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), "quality", quality.MAX_ROWS)
    return quality.fit_quality(rows).score(docs).where(F.col("score") >= GOOD_QUALITY).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without id stay."""
    chosen = similar.similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand in several places; every document stays."""
    return repeats.without_repeats(docs, PASSAGE).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item of the benchmark."""
    return decontamination.with_leaks(docs, table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and cut it into sequences of power-of-two length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
