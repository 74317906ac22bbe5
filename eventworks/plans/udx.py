"""User-defined function surface: scalar functions callable from SQL, aggregates, a table
function, resources loaded once, external line filters and per-partition code.

Scalar functions and aggregates are SQL functions or native column expressions, so they
run inside whole-stage code generation; Python runs only where the extension point
itself is Python (the table function and per-partition code), and then over Arrow
batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table

# ---------------------------------------------------------------------------- scalar


def tag_join(*cols: Column) -> Column:
    """'s2s:a', 'ss2s:a,b' or 'sss2s:a,b,c': a tag naming the arity, then the arguments
    joined by commas, NULL written as null."""
    if not 1 <= len(cols) <= 3:
        raise ValueError("tag_join takes one to three arguments")
    tag = "s" * len(cols) + "2s:"
    return F.concat(F.lit(tag), F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols]))


def register_tag_functions(spark: SparkSession) -> None:
    """Registers ``s2s``, ``ss2s`` and ``sss2s`` as SQL functions (inlined, no Python)."""
    args = ["a", "b", "c"]
    for n in (1, 2, 3):
        params = ", ".join(f"{a} STRING" for a in args[:n])
        body = ", ',', ".join(f"coalesce({a}, 'null')" for a in args[:n])
        name = "s" * n + "2s"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS STRING RETURN concat('{name}:', {body})"
        )


def scalar_udf(documents: DataFrame) -> DataFrame:
    """Applies the two-argument tag function to (lang, source) through SQL."""
    spark = documents.sparkSession
    register_tag_functions(spark)
    return documents.select("doc_id", F.expr("ss2s(lang, source)").alias("value"))


# ---------------------------------------------------------------------------- aggregates


def total_byte_length(*cols: str) -> Column:
    """Aggregate: total UTF-8 byte length of all arguments over all rows, NULL as 0."""
    per_row = None
    for c in cols:
        n = F.coalesce(F.octet_length(F.col(c)), F.lit(0)).cast("bigint")
        per_row = n if per_row is None else per_row + n
    return F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint")


def udaf_total_length(documents: DataFrame, cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    return documents.agg(total_byte_length(*cols).alias("total"))


def udf_with_resources(documents: DataFrame, resources: list[DataFrame], cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Total argument length plus the row counts of side tables.

    Each side table is reduced to a one-row count and joined as a broadcast, so every task
    sees the counts once instead of loading the tables per row.
    """
    out = udaf_total_length(documents, cols)
    extra = None
    for r in resources:
        c = r.agg(F.count(F.lit(1)).alias("m"))
        extra = c.withColumnRenamed("m", "n") if extra is None else extra.crossJoin(c).select((F.col("n") + F.col("m")).alias("n"))
    if extra is None:
        return out
    return out.crossJoin(F.broadcast(extra)).select((F.col("total") + F.col("n")).cast("bigint").alias("total"))


# ---------------------------------------------------------------------------- table function


@udtf(returnType="a string, len int", useArrow=True)
class LengthsTable:
    """Table function: emits (a, number of code points of b), 0 when b is NULL."""

    def eval(self, a: str | None, b: str | None):
        yield a, 0 if b is None else len(b)


def register_udtf(spark: SparkSession) -> None:
    spark.udtf.register("udtf_lengths", LengthsTable)


def udtf_lengths(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    register_udtf(spark)
    documents.select("doc_id", "source", "text").createOrReplaceTempView("__udtf_documents")
    return spark.sql(
        "SELECT d.doc_id, t.a, t.len FROM __udtf_documents d, LATERAL udtf_lengths(d.source, d.text) t"
    )


# ---------------------------------------------------------------------------- external filter and per-partition code


def pipe_rows(lines: DataFrame, command: str = "tr a-z A-Z", column: str = "line") -> DataFrame:
    """Streams each partition's lines through a fresh run of ``command``; its output lines.

    ``RDD.pipe`` is the one place the RDD API is used: it starts the process per partition
    and streams lines both ways without holding a partition in memory.
    """
    spark = lines.sparkSession
    out = lines.select(column).rdd.map(lambda r: r[0] if r[0] is not None else "").pipe(command, checkCode=True)
    return spark.createDataFrame(out.map(lambda s: (s,)), "value string")


PARTITION_SUMMARY_SCHEMA = "partition int, attempt int, rows bigint, bytes bigint, web_lines bigint, max_line_bytes bigint"


def summarize_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per-partition user code: setup once, fold every Arrow batch, one summary row at teardown."""
    ctx = TaskContext.get()
    pid = ctx.partitionId() if ctx else -1
    attempt = ctx.attemptNumber() if ctx else 0
    rows = size = web = longest = 0
    for pdf in batches:
        encoded = pdf["line"].fillna("").str.encode("utf-8").str.len()
        rows += len(pdf)
        size += int(encoded.sum())
        longest = max(longest, int(encoded.max()) if len(pdf) else 0)
        web += int(pdf["file_path"].str.startswith("/landing/web/").sum())
    yield pd.DataFrame(
        {"partition": [pid], "attempt": [attempt], "rows": [rows], "bytes": [size], "web_lines": [web], "max_line_bytes": [longest]}
    )


def map_partitions(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Runs :func:`summarize_partitions` once per partition; optionally writes the summaries.

    The writes go through Spark's committer, so a retried task never leaves duplicates.
    """
    out = lines.select("file_path", "line").mapInPandas(summarize_partitions, PARTITION_SUMMARY_SCHEMA)
    if out_dir is None:
        return out
    out.write.mode("overwrite").parquet(out_dir)
    return lines.sparkSession.read.parquet(out_dir)


# ---------------------------------------------------------------------------- runners


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def scalar_udf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scalar_udf(_t(spark, data_dir, "documents"))


def udaf_total_length_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return udaf_total_length(_t(spark, data_dir, "documents"))


def udf_with_resources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return udf_with_resources(_t(spark, data_dir, "documents"), [_t(spark, data_dir, "nation"), _t(spark, data_dir, "region")])


def udtf_lengths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return udtf_lengths(_t(spark, data_dir, "documents"))


def pipe_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "log_lines")
    return pipe_rows(lines.where(F.col("file_path").startswith("/landing/web/")))


def map_partitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_partitions(_t(spark, data_dir, "log_lines"), work_dir(spark, "partition-summaries"))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

SCALAR_UDF_SQL = """
SELECT doc_id, 'ss2s:' || coalesce(lang, 'null') || ',' || coalesce(source, 'null') AS value FROM documents
"""

UDAF_TOTAL_LENGTH_SQL = """
SELECT CAST(coalesce(sum(coalesce(octet_length(encode(lang)), 0) + coalesce(octet_length(encode(source)), 0)), 0) AS BIGINT) AS total
FROM documents
"""

UDF_WITH_RESOURCES_SQL = """
SELECT CAST(coalesce(sum(coalesce(octet_length(encode(lang)), 0) + coalesce(octet_length(encode(source)), 0)), 0)
       + (SELECT count(*) FROM nation) + (SELECT count(*) FROM region) AS BIGINT) AS total
FROM documents
"""

UDTF_LENGTHS_SQL = """
SELECT doc_id, source AS a, CAST(coalesce(length(text), 0) AS INTEGER) AS len FROM documents
"""

PIPE_ROWS_SQL = """
SELECT translate(line, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS value FROM log_lines WHERE starts_with(file_path, '/landing/web/')
"""
