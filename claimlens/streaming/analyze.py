"""Analysing claims as claim files arrive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from claimlens import schemas
from claimlens.defaults import DEFAULT_NOW
from claimlens.plans.analysis import analyze_claims
from claimlens.streaming.epochs import read_all_epochs, write_epoch


def stream_analyze_claims(
    spark: SparkSession,
    source_dir: str,
    replies: DataFrame,
    sink_path: str,
    checkpoint: str,
    now: _dt.datetime = DEFAULT_NOW,
    files_per_batch: int = 1,
) -> DataFrame:
    """Analyse each arriving claim once, from the logged replies, into an append-only sink.

    Claim files are read as a stream with the declared schema.  The stream's
    state remembers every claim id, so a claim delivered again later is
    dropped without a look at the sink; each micro-batch appends its rows in
    one folder named by the batch id, so replays add nothing.  Runs until the
    files present are processed and returns the sink.
    """
    stream = (
        spark.readStream.schema(schemas.CLAIMS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select("claim_id")
        .dropDuplicates(["claim_id"])
    )

    def process(batch: DataFrame, epoch_id: int) -> None:
        relevant = replies.join(batch, "claim_id", "left_semi")
        write_epoch(analyze_claims(batch, relevant, now), sink_path, epoch_id)

    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return read_all_epochs(spark, sink_path, schemas.ANALYSIS)
