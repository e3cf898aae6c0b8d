"""Uploaded claim CSV files, whose columns and quality vary from file to file.

Files with the same header are read together, each by Spark's CSV reader with that
header as its schema. A record with more or fewer cells than its header is set aside
with its text.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.named import replace_table
from claimlens.sources.uploads import REQUIRED_COLUMNS, quarantined_rows, read_claim_uploads

#: Columns that say which upload and row a record is; every file needs them.
PLACE_COLUMNS = ["upload_id", "row_number"]
OPTIONAL_COLUMNS = ["claim_amount", "claim_type", "notes"]
DAMAGED = "_damaged"
FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED, "columnPruning": "false", "recursiveFileLookup": "true"}


def files_by_header(spark: SparkSession, folder: str) -> list[tuple[str, list[str]]]:
    """Each header line found under ``folder``, with the files that begin with it. Only names and first lines reach the driver."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value", F.monotonically_increasing_id().alias("place"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return [(r["header"], r["files"]) for r in first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()]


class ClaimFiles:
    """What a folder of claim files holds: accepted rows, rejected files and quarantined records."""

    def __init__(self, accepted: DataFrame, rejected: DataFrame, quarantined: DataFrame):
        self.accepted, self.rejected, self.quarantined = accepted, rejected, quarantined


def read_claim_files(spark: SparkSession, folder: str) -> ClaimFiles:
    """Read all CSV files under ``folder``, UTF-8 with a header and doubled quotes inside quoted cells.

    accepted: rows typed as by `read_claim_uploads`, line breaks in quoted cells
    included. rejected: file and problem, for files that lack a required column or have
    one twice. quarantined: upload_id and row_number where known, problem, and the
    record's text if its number of cells is wrong.
    """
    rejected, parts = [], []
    for header, files in files_by_header(spark, folder):
        names = next(csv.reader([header.removeprefix("﻿")]), [])
        missing = [c for c in [*REQUIRED_COLUMNS, *PLACE_COLUMNS] if c not in names]
        repeated = sorted({c for c in names if names.count(c) > 1})
        if missing or repeated:
            problem = f"missing {', '.join(missing)}" if missing else f"repeated {', '.join(repeated)}"
            rejected += [(file, problem) for file in files]
            continue
        schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in [*names, DAMAGED])
        rows = spark.read.schema(schema).options(**FORMAT).csv(files)
        optional = [F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in OPTIONAL_COLUMNS]
        place = [F.col("upload_id").try_cast("long").alias("upload_id"), F.col("row_number").try_cast("int").alias("row_number")]
        parts.append(rows.select(*place, *REQUIRED_COLUMNS, *optional, F.array(*map(F.lit, names)).alias("columns_present"), DAMAGED))
    empty = "upload_id long, row_number int, claim_id string, claim_text string, claim_amount string, claim_type string, notes string, columns_present array<string>, _damaged string"
    rows = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], empty)
    unplaced = F.col("upload_id").isNull() | F.col("row_number").isNull()
    whole = rows.where(F.col(DAMAGED).isNull() & ~unplaced).drop(DAMAGED)
    bad = rows.where(F.col(DAMAGED).isNotNull() | unplaced)
    problem = F.when(F.col(DAMAGED).isNotNull(), "wrong number of cells").otherwise("no upload_id or row_number")
    quarantined = bad.select("upload_id", "row_number", problem.alias("problem"), F.col(DAMAGED).alias("record"))
    quarantined = quarantined.union(quarantined_rows(whole).select("upload_id", "row_number", "problem", F.lit(None).cast("string")))
    return ClaimFiles(read_claim_uploads(whole), spark.createDataFrame(rejected, "file string, problem string"), quarantined)


def load_claim_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files, store what was rejected and quarantined, and return the accepted rows."""
    found = read_claim_files(spark, folder)
    replace_table(found.rejected, "rejected_claim_files")
    replace_table(found.quarantined, "quarantined_claim_records")
    return found.accepted
