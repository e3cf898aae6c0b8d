"""Daily claim and fraud counts from a stream of claim files, late records included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import schemas
from claimlens.functions.timeparts import utc_date
from claimlens.streaming.epochs import read_latest_epoch, write_epoch

DAILY_COUNTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("total_claims", T.LongType()),
    T.StructField("fraud_claims", T.LongType()),
])


def stream_daily_fraud_counts(
    spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Distinct claims and true fraud per UTC claim date, kept in streaming state.

    Repeated deliveries are dropped by claim id, however late they arrive, so
    a backfill of old files counts in full.  The ids seen are state spread over
    the cluster by key.  Counts are grouped by claim date, whatever the receipt delay, and the per-date state is small (one
    row per calendar day).  Each batch writes the complete table as a new
    snapshot; the newest one is the result.
    """
    stream = (
        spark.readStream.schema(schemas.CLAIMS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    once = stream.dropDuplicates(["claim_id"])
    counts = once.groupBy(utc_date(F.col("claim_date")).alias("date")).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_claims"),
    )

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("date", "total_claims", "fraud_claims"), sink_path, epoch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest_epoch(spark, sink_path, DAILY_COUNTS)
