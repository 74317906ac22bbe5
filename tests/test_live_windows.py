"""Live windows: the same result as SQL over the whole table, however the stream is cut."""

import os

import pytest
from pyspark.sql import functions as F

from eventworks.streaming import live
from tests.oracle import assert_same, duckdb_result

DIRS = ["sf0.001", "odd"]


def in_pieces(spark, table, order, pieces, src, run):
    """Delivers a table in order of arrival, ``pieces`` files in all, with a restart after every other one."""
    rows = spark.read.parquet(table)
    shares = ", ".join(str(i / pieces) for i in range(1, pieces))
    values = rows.select(F.expr(f"percentile({order}, array({shares}))")).first()[0]
    low = None
    for i, high in enumerate([*values, None]):
        part = rows.where((F.lit(True) if low is None else F.expr(order) > low) & (F.lit(True) if high is None else F.expr(order) <= high))
        part.coalesce(1).write.mode("append").parquet(src)
        low = high
        if i % 2 or high is None:
            run(spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(src))


@pytest.mark.parametrize("folder", DIRS)
@pytest.mark.parametrize("query, sql", [(live.live_sensor_windows_query, live.LIVE_SENSOR_WINDOWS_SQL), (live.hot_items_board_query, live.HOT_ITEMS_BOARD_SQL)])
def test_queries_match_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), duckdb_result(data_dir, sql))


def test_sensor_windows_in_pieces_with_restarts(spark, sf_small, tmp_path):
    root = str(tmp_path / "out")
    in_pieces(spark, f"{sf_small}/sensor_readings.parquet", "arrival_seq", 5, str(tmp_path / "src"), lambda s: live.live_sensor_windows(s, root))
    assert spark.read.parquet(f"{root}/windows").select("batch").distinct().count() > 1
    assert_same(live.read_windows(spark, root), duckdb_result(sf_small, live.LIVE_SENSOR_WINDOWS_SQL))
    # Every reading is in its tumbling window or in the table of late ones.
    counted = live.read_windows(spark, root).where("kind = 'tumbling'").agg(F.sum("readings")).first()[0]
    late = live.written(spark, root, "late")
    valid = spark.read.parquet(f"{sf_small}/sensor_readings.parquet").where("temperature is not null")
    assert late.count() > 0 and counted + late.count() == valid.count()


def test_boards_in_pieces_are_published_once(spark, sf_small, tmp_path):
    root = str(tmp_path / "out")
    in_pieces(spark, f"{sf_small}/app_events.parquet", "unix_micros(cast(arrival_time as timestamp))", 5, str(tmp_path / "src"), lambda s: live.hot_items_board(s, root))
    boards = live.written(spark, root, "boards")
    assert boards.count() == boards.select("window_end", "rank").distinct().count() > 0
    assert_same(live.read_boards(spark, root), duckdb_result(sf_small, live.HOT_ITEMS_BOARD_SQL))


def test_sessions_merge_across_earlier_ones(spark):
    spans = [("s", 0, 10), ("s", 25, 25), ("s", 14, 40), ("s", 52, 60), ("s", 52, 53), ("t", 5, 5), (None, 1, 1), (None, 12, 12)]
    rows = spark.createDataFrame([(*s, 1, 1.0, 2.0, 3.0) for s in spans], "sensor_id string, first long, last long, readings long, min_temperature double, max_temperature double, total double")
    got = {(r["sensor_id"], r["first"], r["last"], r["readings"]) for r in live.merge_spans(rows, 10).collect()}
    assert got == {("s", 0, 40, 3), ("s", 52, 60, 2), ("t", 5, 5, 1), (None, 1, 1, 1), (None, 12, 12, 1)}
