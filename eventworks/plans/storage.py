"""Storage jobs on the given tables: delimited and columnar round trips, key/value files,
routed outputs, catalog scripts, partition overwrites, positional copies with casts, and
record shaping for topics and external stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventworks.session import use_utc, work_dir
from eventworks.sources.catalog import insert_by_position, manage_table_script, overwrite_partitions
from eventworks.sources.files import (
    read_object_file,
    read_sequence_file,
    read_text,
    sql_on_files,
    write_columnar,
    write_counts,
    write_delimited,
    write_object_file,
    write_routed,
    write_sequence_file,
)
from eventworks.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def write_delimited_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "delimited")
    write_delimited(_t(spark, data_dir, "loans"), out, sep="|", null="NULL")
    return read_text(spark, out)


def columnar_io(df: DataFrame, root: str, bloom_column: str, where: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Writes Parquet and ORC (bloom filter on ``bloom_column``); returns both read back and
    the result of SQL run directly on the ORC files."""
    spark = df.sparkSession
    write_columnar(df, f"{root}/parquet", "parquet")
    write_columnar(df, f"{root}/orc", "orc", bloom_columns=[bloom_column])
    return (
        spark.read.parquet(f"{root}/parquet"),
        spark.read.orc(f"{root}/orc"),
        sql_on_files(spark, "orc", f"{root}/orc", where),
    )


def columnar_io_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, filtered = columnar_io(_t(spark, data_dir, "loans"), work_dir(spark, "columnar"), "cust_id", "product_type = 'fast_loan'")
    return filtered


def sequence_file_io(pairs: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    spark = pairs.sparkSession
    write_sequence_file(pairs, f"{root}/sequence")
    write_object_file(pairs, f"{root}/objects")
    return read_sequence_file(spark, f"{root}/sequence"), read_object_file(spark, f"{root}/objects")


def sequence_file_io_query(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _t(spark, data_dir, "order_log").select(F.col("order_id").alias("key"), F.col("event_type").alias("value"))
    seq, _ = sequence_file_io(pairs, work_dir(spark, "keyvalue"))
    return seq


def write_routed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "log_lines").where(F.col("file_path").startswith("/landing/web/"))
    return write_routed(lines, [("want", F.col("line").contains("shopbot"))], "other", work_dir(spark, "routed"))


def manage_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = manage_table_script(
        spark, _t(spark, data_dir, "loans"), "credit_ns", "loan_copy", "product_type", work_dir(spark, "loan_copy")
    )
    return spark.createDataFrame(rows, "step int, result string")


ACTION_COLUMNS_DDL = (
    "action_date string, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string, "
    "click_category_id bigint, click_product_id bigint, order_category_ids string, order_product_ids string, "
    "pay_category_ids string, pay_product_ids string, city_id bigint"
)


def insert_partitions(actions: DataFrame, location: str) -> DataFrame:
    """Appends to a day-partitioned table, then overwrites one day statically and two days
    dynamically; returns the final table in the input's column order.

    A task that writes days sorts its rows by day first, and one that drops repeated rows
    holds them.  Rows are therefore shuffled to parts of even size, however large the files
    are that they come from.
    """
    spark = actions.sparkSession
    table = f"actions_by_day_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} ({ACTION_COLUMNS_DDL}) USING parquet PARTITIONED BY (action_date) LOCATION '{location}'")
    # Partition columns come last in the table, so positional inserts put action_date last.
    data_cols = [c for c in actions.columns if c != "action_date"]
    insert_by_position(actions.select(*data_cols, "action_date").hint("rebalance", F.col("action_date")), table)
    actions.createOrReplaceTempView(f"{table}_src")
    cols = ", ".join(data_cols)
    overwrite_partitions(
        spark,
        table,
        f"SELECT DISTINCT {cols} FROM (SELECT /*+ REPARTITION({cols}) */ {cols} FROM {table}_src WHERE action_date = '2024-03-05')",
        static={"action_date": "2024-03-05"},
    )
    overwrite_partitions(
        spark, table, f"SELECT {cols}, action_date FROM {table}_src WHERE action_date IN ('2024-03-06', '2024-03-07') AND page_id = 1"
    )
    return spark.table(table).select(*actions.columns)


def insert_partitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return insert_partitions(_t(spark, data_dir, "user_actions"), work_dir(spark, "actions_by_day"))


def copy_table_cast(df: DataFrame, mapping: list[tuple[int, str, str]], root: str) -> DataFrame:
    """Copies columns by 1-based position into typed target columns.

    A value casts when its trimmed text parses as the target type (timestamps as
    yyyy-MM-dd HH:mm:ss); a row with any non-NULL value that does not cast is dirty, is not
    copied.  The copy lands in ``<root>/table``, the numbers of copied and dirty rows in
    ``<root>/counts``.
    """
    cols = df.columns
    casts, bad = [], None
    for pos, name, typ in mapping:
        src = F.col(cols[pos - 1])
        text = F.trim(src.cast("string"))
        if typ == "timestamp":
            value = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
        elif typ in ("bigint", "int"):
            value = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(typ))
        else:
            value = text.try_cast(typ)
        casts.append(value.alias(name))
        fails = src.isNotNull() & value.isNull()
        bad = fails if bad is None else bad | fails
    typed = df.select(*casts, bad.alias("__dirty"))
    seen = Observation("dirty_records")
    typed = typed.observe(seen, F.count_if(~F.col("__dirty")).alias("copied"), F.count_if("__dirty").alias("dirty"))
    typed.where(~F.col("__dirty")).drop("__dirty").write.mode("overwrite").parquet(f"{root}/table")
    write_counts(df.sparkSession, f"{root}/counts", seen.get)
    return df.sparkSession.read.parquet(f"{root}/table")


def copy_table_cast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping = [(1, "loan_id", "bigint"), (2, "cust_id", "bigint"), (4, "paid_at", "timestamp"), (8, "amount", "double")]
    return copy_table_cast(_t(spark, data_dir, "loans"), mapping, work_dir(spark, "loan_copy_cast"))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

COLUMNAR_IO_SQL = "SELECT * FROM loans WHERE product_type = 'fast_loan'"

SEQUENCE_FILE_IO_SQL = "SELECT order_id AS key, event_type AS value FROM order_log"

WRITE_ROUTED_SQL = """
SELECT CASE WHEN contains(line, 'shopbot') THEN 'want' ELSE 'other' END AS route, line FROM log_lines
WHERE starts_with(file_path, '/landing/web/')
"""

MANAGE_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'ok'), (2, 'ok'), (3, 'true'), (4, 'loan_copy'), (5, 'refused'), (6, 'ok'), (7, 'ok'), (8, 'false')) t(step, result)
"""

INSERT_PARTITIONS_SQL = """
SELECT * FROM user_actions WHERE action_date NOT IN ('2024-03-05', '2024-03-06', '2024-03-07')
UNION ALL SELECT DISTINCT * FROM user_actions WHERE action_date = '2024-03-05'
UNION ALL SELECT * FROM user_actions WHERE action_date IN ('2024-03-06', '2024-03-07') AND page_id = 1
"""

COPY_TABLE_CAST_SQL = """
WITH c AS (
  SELECT id, cust_id, payment_time, loan_amt,
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS loan_id,
    TRY_CAST(trim(CAST(cust_id AS VARCHAR)) AS BIGINT) AS c2,
    try_strptime(trim(payment_time), '%Y-%m-%d %H:%M:%S') AS paid_at,
    CAST(loan_amt AS DOUBLE) AS amount
  FROM loans)
SELECT loan_id, c2 AS cust_id, paid_at, amount FROM c
WHERE NOT ((id IS NOT NULL AND loan_id IS NULL) OR (cust_id IS NOT NULL AND c2 IS NULL)
        OR (payment_time IS NOT NULL AND paid_at IS NULL) OR (loan_amt IS NOT NULL AND amount IS NULL))
"""

# A field as delimited text: NULL marker, or quoted when it holds the separator, a quote or a line break.
_FIELD_SQL = (
    "CASE WHEN {v} IS NULL THEN 'NULL' "
    "WHEN contains(CAST({v} AS VARCHAR), '|') OR contains(CAST({v} AS VARCHAR), '\"') "
    "OR contains(CAST({v} AS VARCHAR), chr(10)) OR contains(CAST({v} AS VARCHAR), chr(13)) "
    "THEN '\"' || replace(CAST({v} AS VARCHAR), '\"', '\"\"') || '\"' ELSE CAST({v} AS VARCHAR) END"
)

WRITE_DELIMITED_SQL = "SELECT " + " || '|' || ".join(
    _FIELD_SQL.format(v=c)
    for c in ["id", "cust_id", "product_type", "payment_time", "payment_status", "repay_status", "remain_capital", "loan_amt", "settle_date"]
) + " AS value FROM loans"
