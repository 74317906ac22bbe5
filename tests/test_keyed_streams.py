"""Streams merged into keyed tables, delivered in pieces and out of order, with restarts."""

import os

import pytest
from pyspark.sql import functions as F

from eventworks.plans.changes import APPLY_CHANGES_SQL, current_state
from eventworks.streaming import jobs
from eventworks.streaming.settlement import ORDER_SETTLEMENT_SQL, UNCLAIMED_RECEIPTS_SQL, Settlement, order_settlement_query
from tests.oracle import assert_same, duckdb_result


def one_by_one(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def deal(table, src, pieces, piece):
    table.where(F.pmod(F.xxhash64(*table.columns), F.lit(pieces)) == piece).coalesce(1).write.mode("append").parquet(src)


def test_profile_target_keeps_one_row_per_id(spark, sf_small, tmp_path):
    changes = spark.read.parquet(f"{sf_small}/profile_changes.parquet")
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    for piece in (2, 0, 3, 1):  # not in the order of the log
        deal(changes, src, 4, piece)
        target = jobs.merge_profile_changes(one_by_one(spark, src, changes.schema), root)
        assert target.read().count() == target.read().select("id").distinct().count()
    assert_same(current_state(target.read()), duckdb_result(sf_small, APPLY_CHANGES_SQL))


def test_sensor_target_over_batches(spark, sf_small, tmp_path):
    readings = spark.read.parquet(f"{sf_small}/sensor_readings.parquet")
    src = str(tmp_path / "src")
    for piece in range(3):
        deal(readings, src, 3, piece)
    target = jobs.upsert_readings(one_by_one(spark, src, readings.schema), str(tmp_path / "out")).read()
    want = {r["sensor_id"]: r["n"] for r in readings.groupBy("sensor_id").agg(F.count("*").alias("n")).collect()}
    assert {r["sensor_id"]: r["rows"] for r in target.collect()} == want and target.count() == len(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settlement_matches_reference_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(order_settlement_query(spark, data_dir), duckdb_result(data_dir, ORDER_SETTLEMENT_SQL))


def test_settlement_in_any_order_of_arrival(spark, sf_small, tmp_path):
    orders, receipts = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("order_log", "receipt_log"))
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    # Receipts come first, then payments of other orders, then the rest of both.
    for table, pieces in ((receipts, (1, 0)), (orders, (2,)), (receipts, (2,)), (orders, (0, 1))):
        name = "orders" if table is orders else "receipts"
        for piece in pieces:
            deal(table, f"{src}/{name}", 3, piece)
        deal(orders.limit(0), f"{src}/orders", 3, 0)
        settlement = Settlement(spark, root)
        settlement.follow(one_by_one(spark, f"{src}/orders", orders.schema), one_by_one(spark, f"{src}/receipts", receipts.schema))
    assert_same(settlement.state(), duckdb_result(sf_small, ORDER_SETTLEMENT_SQL))
    assert_same(spark.read.parquet(f"{root}/unclaimed_receipts"), duckdb_result(sf_small, UNCLAIMED_RECEIPTS_SQL))
