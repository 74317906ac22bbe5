"""Stream sources, runs to completion and keyed per-batch merges.

A micro-batch sink that keeps "the latest row per key" writes each batch's result as its
own partition ``batch=<id>``.  Rewriting a batch replaces exactly that partition, so a
batch retried after a failure never duplicates rows, and the checkpoint guarantees every
input file is processed in exactly one committed batch.  Readers resolve the newest row
per key across batches with one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


#: Input bytes of one micro-batch, so that a backlog of any size is worked off in parts.
BATCH_BYTES = 64 << 30


def table_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streams a Parquet table, stored as one file or as a folder of files.

    The path is given to the file source as a glob (its last character as a class), which
    the source accepts for a single file as well as for a folder.  A micro-batch takes files
    up to ``batch_bytes`` together, and at least one file.
    """
    schema = spark.read.parquet(path).schema
    glob = path.rstrip("/")
    glob = glob[:-1] + "[" + glob[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(glob)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes everything available now, in as many micro-batches as needed, then stops.

    Started again with the same checkpoint, only input that arrived since is processed.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def merge_batch_partition(batch: DataFrame, batch_id: int, root: str) -> None:
    """Writes one micro-batch's rows as partition ``batch=<id>`` under ``root`` (idempotent)."""
    spark = batch.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").partitionBy("batch").parquet(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def keyed_batches(fn: Callable[[DataFrame], DataFrame], root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``fn(batch)`` as that batch's partition."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch_partition(fn(batch), batch_id, root)

    return handle


def read_latest(spark: SparkSession, root: str, key: list[str], value_cols: list[str]) -> DataFrame:
    """Newest value per key across batch partitions (the highest batch id wins)."""
    df = spark.read.parquet(root)
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("__v"))
    return latest.select(*key, *[F.col(f"__v.{c}").alias(c) for c in value_cols])
