"""Duplicate billing over a stream of claim files, equal to the batch detector at every point.

Claims that agree in member, provider, amount and codes form a group with a state of
its own: the ids and times of its claims so far, kept by a streaming aggregate. A
micro-batch reads the states of the groups it touches and nothing else, and writes their
matches. A late claim can slot in between two others and so change which claim a flagged
one repeats; the latest match counts. A claim once flagged stays flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.streaming.epochs import read_all_epochs, write_epoch

MATCHES = "claim_id string, matched_claim_id string"


def group_key() -> F.Column:
    """A text key of the matching columns (member, provider, amount, codes); null when any is null."""
    parts = [
        F.col("claimant_info.member_id"),
        F.col("provider_info.provider_id"),
        F.col("claim_amount").cast("string"),
        F.to_json(F.col("diagnosis_codes")),
    ]
    complete = F.lit(True)
    for p in parts:
        complete = complete & p.isNotNull()
    return F.when(complete, F.sha2(F.to_json(F.array(*parts)), 256))


def matches(claims: Column, longest: int) -> Column:
    """Each claim that comes at most ``longest`` microseconds after the one before it, with that one.

    ``claims`` is an array of distinct structs of time and claim_id.
    """
    order = F.array_sort(claims)
    pairs = F.arrays_zip(F.slice(order, 2, F.size(claims)).alias("later"), F.slice(order, 1, F.size(claims) - 1).alias("earlier"))
    return F.filter(pairs, lambda pair: pair["later"]["time"] - pair["earlier"]["time"] <= longest)


def stream_duplicate_billing(
    spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
    hours: float = 24, files_per_batch: int = 1,
) -> DataFrame:
    """Run the stream to the end of the files present and return the current flags."""
    longest = int(hours * 3600 * 1_000_000)

    stream = (
        spark.readStream.schema(schemas.CLAIMS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    keyed = stream.select(group_key().alias("group_key"), "claim_id", F.unix_micros("claim_date").alias("time")).where("group_key is not null")
    groups = keyed.groupBy("group_key").agg(F.collect_set(F.struct("time", "claim_id")).alias("claims")).where(F.size("claims") > 1)
    found = groups.select(F.explode(matches(F.col("claims"), longest)).alias("pair")).select(
        F.col("pair.later.claim_id").alias("claim_id"), F.col("pair.earlier.claim_id").alias("matched_claim_id")
    )

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.withColumn("epoch", F.lit(epoch_id).cast("long")), sink_path, epoch_id)

    query = found.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return current_flags(spark, sink_path)


def current_flags(spark: SparkSession, sink_path: str) -> DataFrame:
    """The flags in the sink, each with its latest match."""
    written = read_all_epochs(spark, sink_path, f"{MATCHES}, epoch long")
    latest = written.groupBy("claim_id").agg(F.max_by("matched_claim_id", "epoch").alias("matched_claim_id"))
    evidence = F.concat(F.lit("repeats claim "), F.col("matched_claim_id"), F.lit(" with the same member, provider, amount and codes"))
    return latest.select("claim_id", F.lit("duplicate_billing").alias("rule"), evidence.alias("evidence"), "matched_claim_id")
