"""Tables from in-program rows, lines of files, catalog scans and streaming appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Sequence, schema: StructType | str, repeat: int = 1) -> DataFrame:
    """A table from a collection; ``repeat`` > 1 repeats it without copying on the driver."""
    df = spark.createDataFrame(list(rows), schema)
    if repeat == 1:
        return df
    return spark.range(repeat).crossJoin(df).drop("id")


def read_lines(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None, exclude: str | None = None) -> DataFrame:
    """Lines of files, folders or wildcards with their file path; paths fully matching
    ``exclude`` (a regular expression) are dropped before their lines are used."""
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    if exclude:
        df = df.where(~F.col("file_path").rlike(f"^(?:{exclude})$"))
    return df


def scan_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None, where: str | None = None) -> DataFrame:
    """Chosen columns of chosen partitions of a catalog table (pruned at the scan)."""
    df = spark.table(table)
    if where:
        df = df.where(where)
    return df.select(*columns) if columns else df


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Appends every micro-batch of a stream to a catalog table, exactly once."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)
