"""Orders followed from creation through payment to the provider's receipt.

Both logs are read as one stream.  Payments wait for receipts and receipts for payments, for
as long as it takes and in either order: each side is kept in a keyed table, and what is new
on one side is joined with all of the other.  Only earliest times are kept, so repeated
rows, repeated batches and late rows end in the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.session import use_utc, work_dir
from eventworks.streaming.core import run_available, table_stream
from eventworks.streaming.state import KeyedTable
from eventworks.tables import table_path

RESTARTS = 2
_RECEIPT = "struct<ts: bigint, channel: string>"


def order_events(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both logs with common columns; a transaction id is trimmed, an empty one is null."""
    tx = F.nullif(F.trim("tx_id"), F.lit("")).alias("tx_id")
    kind = F.lower(F.trim("event_type")).alias("kind")
    events = orders.select(kind, "order_id", tx, F.lit(None).cast("string").alias("channel"), "ts").where(F.col("kind").isin("create", "pay"))
    return events.unionByName(receipts.select(F.lit("receipt").alias("kind"), F.lit(None).cast("long").alias("order_id"), tx, "channel", "ts"))


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(*[F.min(c).alias(c) for c in ("created_ts", "paid_ts", "receipt")])


def _matches(payments: DataFrame | None, receipts: DataFrame | None) -> DataFrame | None:
    if payments is None or receipts is None:
        return None
    first = receipts.groupBy("tx_id").agg(F.min(F.struct("ts", "channel")).alias("receipt"))
    nothing = F.lit(None).cast("long")
    return payments.join(first, "tx_id").select("order_id", nothing.alias("created_ts"), nothing.alias("paid_ts"), "receipt")


class Settlement:
    """The state of all orders under ``root``, kept up to date by ``follow``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.orders = KeyedTable(spark, f"{root}/orders", ["order_id"])
        self.payments = KeyedTable(spark, f"{root}/payments", ["tx_id"])
        self.receipts = KeyedTable(spark, f"{root}/receipts", ["tx_id"])

    def _take(self, batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        paid = batch.where("kind = 'pay' and tx_id is not null").select("tx_id", "order_id").distinct()
        received = batch.where("kind = 'receipt'").select("tx_id", "ts", "channel").distinct()
        self.payments.merge(number, paid, DataFrame.distinct)
        self.receipts.merge(number, received, DataFrame.distinct)

        def first(kind: str) -> Column:
            return F.when(F.col("kind") == kind, F.col("ts"))

        events = batch.where("kind <> 'receipt'").select(
            "order_id", first("create").alias("created_ts"), first("pay").alias("paid_ts"), F.lit(None).cast(_RECEIPT).alias("receipt")
        )
        for found in (_matches(paid, self.receipts.near(paid)), _matches(self.payments.near(received), received)):
            events = events if found is None else events.unionByName(found)
        self.orders.merge(number, _earliest(events), _earliest)
        batch.unpersist()

    def follow(self, orders: DataFrame, receipts: DataFrame) -> None:
        """Works off what both streams offer now, then writes the receipts without an order."""
        events = order_events(orders, receipts)
        run_available(events.writeStream.foreachBatch(self._take), f"{self.root}/checkpoint")
        unclaimed, paid = self.receipts.read(), self.payments.read()
        if unclaimed is not None:
            unclaimed = unclaimed if paid is None else unclaimed.join(paid, "tx_id", "left_anti")
            unclaimed.select("tx_id", "channel", "ts").write.mode("overwrite").parquet(f"{self.root}/unclaimed_receipts")

    def state(self) -> DataFrame:
        """One row per order with its earliest times and its status."""
        status = F.when(F.col("receipt").isNotNull(), "settled").when(F.col("paid_ts").isNotNull(), "paid").otherwise("open")
        return self.orders.read().select(
            "order_id", "created_ts", "paid_ts", F.col("receipt.ts").alias("receipt_ts"), F.col("receipt.channel").alias("channel"), status.alias("status")
        )


def order_settlement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each order has come: open, paid or settled with a receipt."""
    use_utc(spark)
    root = work_dir(spark, "settlement")
    for _ in range(RESTARTS):
        settlement = Settlement(spark, root)
        settlement.follow(table_stream(spark, table_path(data_dir, "order_log")), table_stream(spark, table_path(data_dir, "receipt_log")))
    return settlement.state()


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

ORDER_SETTLEMENT_SQL = """
WITH e AS (SELECT lower(trim(event_type)) AS kind, order_id, nullif(trim(tx_id), '') AS tx, ts FROM order_log
           WHERE lower(trim(event_type)) IN ('create', 'pay')),
r AS (SELECT trim(tx_id) AS tx, min({'ts': ts, 'c': channel}) AS m FROM receipt_log WHERE trim(tx_id) <> '' GROUP BY 1),
o AS (SELECT order_id, min(CASE WHEN kind = 'create' THEN ts END) AS created_ts, min(CASE WHEN kind = 'pay' THEN ts END) AS paid_ts
      FROM e GROUP BY 1),
s AS (SELECT e.order_id, min(r.m) AS m FROM e JOIN r ON e.tx = r.tx WHERE e.kind = 'pay' GROUP BY 1)
SELECT o.order_id, created_ts, paid_ts, s.m.ts AS receipt_ts, s.m.c AS channel,
  CASE WHEN s.m IS NOT NULL THEN 'settled' WHEN paid_ts IS NOT NULL THEN 'paid' ELSE 'open' END AS status
FROM o LEFT JOIN s ON o.order_id = s.order_id
"""

UNCLAIMED_RECEIPTS_SQL = """
SELECT DISTINCT nullif(trim(tx_id), '') AS tx_id, channel, ts FROM receipt_log
WHERE coalesce(trim(tx_id), '') = '' OR trim(tx_id) NOT IN (
  SELECT trim(tx_id) FROM order_log WHERE lower(trim(event_type)) = 'pay' AND trim(tx_id) <> '')
"""
