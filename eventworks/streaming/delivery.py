"""Streams that send records to external stores, indexes and topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.plans.sensors import latest_value_records, sensor_documents
from eventworks.session import use_utc, work_dir
from eventworks.sources.external import Client, Unconnected, deliver, topic_records
from eventworks.streaming.core import run_available, table_stream
from eventworks.streaming.state import Folders
from eventworks.tables import table_path

RESTARTS = 2


def deliver_stream(stream: DataFrame, shape: Callable[[DataFrame], DataFrame], root: str, connect: Callable[[], Client] = Unconnected) -> None:
    """Sends the records that ``shape`` makes of each micro-batch and notes them in ``<root>/sent``.

    A batch whose note is complete isn't sent again, also after a restart.
    """
    notes = Folders(stream.sparkSession, root)

    def send(batch: DataFrame, number: int) -> None:
        if not notes.complete(f"sent/batch={number}"):
            notes.write(deliver(shape(batch), connect), f"sent/batch={number}")

    run_available(stream.writeStream.foreachBatch(send), f"{root}/checkpoint")


def _sent(spark: SparkSession, data_dir: str, table: str, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    use_utc(spark)
    root = work_dir(spark, f"sent_{table}")
    for _ in range(RESTARTS):
        deliver_stream(table_stream(spark, table_path(data_dir, table)), shape, root)
    return spark.read.parquet(f"{root}/sent")


def latest_value_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest temperature of each sensor, as last sent to a key-value store."""
    sent = _sent(spark, data_dir, "sensor_readings", latest_value_records)
    latest = sent.groupBy("name", "field").agg(F.max_by(F.struct("value"), "batch").alias("last"))
    return latest.select("name", "field", "last.value")


def document_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor reading as sent to a search index."""
    return _sent(spark, data_dir, "sensor_readings", sensor_documents).drop("batch")


def order_records(orders: DataFrame) -> DataFrame:
    return topic_records(orders.select("order_id", "event_type", "tx_id", "ts"), "order_events", "order_id", partitions=4, partition_by="order_id")


def write_topic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order event as published to a topic."""
    return _sent(spark, data_dir, "order_log", order_records).drop("batch")


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

LATEST_VALUE_SINK_SQL = """
SELECT 'sensor_temp' AS name, sensor_id AS field,
       CAST(max({'s': arrival_seq, 't': temperature}).t AS VARCHAR) AS value
FROM sensor_readings GROUP BY sensor_id
"""

WRITE_TOPIC_SQL = """
SELECT 'order_events' AS topic, CAST(order_id AS VARCHAR) AS key,
  json_object('order_id', order_id, 'event_type', event_type, 'tx_id', tx_id, 'ts', ts)::VARCHAR AS value,
  CAST(order_id % 4 AS INTEGER) AS partition FROM order_log
"""

DOCUMENT_SINK_SQL = """
SELECT 'sensor' AS index, CAST(arrival_seq AS VARCHAR) AS doc_id,
  json_object('id', sensor_id, 'ts', CAST(ts AS VARCHAR), 'temperature', CAST(temperature AS VARCHAR))::VARCHAR AS source
FROM sensor_readings
"""
