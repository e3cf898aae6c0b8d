"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under spark.checkpoint.dir and read it back, so later steps neither repeat nor depend on its making."""
    session = df.sparkSession
    root = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    before = session.conf.get(SHUFFLE_CLEANUP)
    session.conf.set(SHUFFLE_CLEANUP, "true")  # the shuffles behind the table are of no more use
    try:
        df.write.parquet(path)
    finally:
        session.conf.set(SHUFFLE_CLEANUP, before)
    return session.read.schema(df.schema).parquet(path)


def parts_for(texts: DataFrame, characters: int) -> int:
    """Into how many parts to split work on column ``text`` so that each stands for about so many characters."""
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(texts.sparkSession.sparkContext.defaultParallelism, -(-total // characters))


#: Size of the bitmap that `likely` and `maybe_among` send to every executor: 8 MB whatever the tables' size.
BITMAP_BITS = 1 << 26
WORD_BITS = 1 << 15


def maybe_among(rows: DataFrame, value: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that is true if ``value`` may be in the only column of ``wanted``.

    A hash of each wanted value sets a bit of a bitmap of fixed size, which goes to
    every task. It is false only for values that are not wanted; of those, more are
    true the fuller the bitmap is.
    """

    def place(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(BITMAP_BITS))
        return (bit / WORD_BITS).cast("int").alias("_word"), bit % WORD_BITS

    word, at = place(F.col(wanted.columns[0]))
    words = stored(wanted.select(word, at.alias("_at")).groupBy("_word").agg(F.bitmap_construct_agg("_at").alias("_bits")), "bitmap")
    word, at = place(value)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.select("*", word).join(F.broadcast(words), "_word", "left")
    return found.withColumn(name, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_word", "_bits")


def likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` may be among those of ``wanted``, to spare a join from moving all the others.

    No wanted row is lost; some others stay, as `maybe_among` says.
    """
    return maybe_among(rows, F.col(column), wanted.select(column), "_likely").where("_likely").select(rows.columns)
