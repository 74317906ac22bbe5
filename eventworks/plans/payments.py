"""Payment reconciliation: order pay events against payment-provider receipts.

Both sides are reduced to one row per transaction id before the join, so repeated rows
never multiply, and the join is a full outer join on the transaction id, shuffled by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.session import use_utc
from eventworks.tables import read_table


def _tx() -> F.Column:
    return F.trim(F.col("tx_id"))


def reconcile_payments(order_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per transaction id on either side, with match status."""
    pays = (
        order_log.where(F.lower(F.trim("event_type")) == "pay")
        .select(_tx().alias("tx_id"), "order_id", "ts")
        .where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
        .groupBy("tx_id")
        .agg(F.min("order_id").alias("order_id"), F.min("ts").alias("pay_ts"))
    )
    rec = (
        receipts.select(_tx().alias("tx_id"), "channel", "ts")
        .where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
        .groupBy("tx_id")
        .agg(F.min(F.struct("ts", "channel")).alias("r"))
        .select("tx_id", F.col("r.ts").alias("receipt_ts"), F.col("r.channel").alias("channel"))
    )
    j = pays.join(rec, "tx_id", "full")
    status = (
        F.when(F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull(), "matched")
        .when(F.col("pay_ts").isNotNull(), "unmatched_pay")
        .otherwise("unmatched_receipt")
    )
    return j.select("tx_id", "order_id", "pay_ts", "receipt_ts", "channel", status.alias("status"))


def reconcile_payments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return reconcile_payments(read_table(spark, data_dir, "order_log"), read_table(spark, data_dir, "receipt_log"))


RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT trim(tx_id) AS tx_id, min(order_id) AS order_id, min(ts) AS pay_ts FROM order_log
           WHERE lower(trim(event_type)) = 'pay' AND trim(tx_id) <> '' GROUP BY 1),
r AS (SELECT trim(tx_id) AS tx_id, min({'ts': ts, 'c': channel}) AS m FROM receipt_log WHERE trim(tx_id) <> '' GROUP BY 1)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.m.ts AS receipt_ts, r.m.c AS channel,
  CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched' WHEN p.tx_id IS NOT NULL THEN 'unmatched_pay'
       ELSE 'unmatched_receipt' END AS status
FROM p FULL JOIN r ON p.tx_id = r.tx_id
"""
