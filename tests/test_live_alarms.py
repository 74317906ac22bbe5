"""Alarms, count windows and patterns on a stream equal the batch jobs, however it is cut."""

import os

import pytest
from pyspark.sql import functions as F

from eventworks.plans import sensors
from eventworks.streaming import alarms
from eventworks.streaming.state import written
from tests.oracle import assert_same, duckdb_result
from tests.test_live_windows import in_pieces


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(alarms.sensor_incidents_query, alarms.SENSOR_INCIDENTS_SQL), (alarms.connect_alarms_query, alarms.CONNECT_ALARMS_SQL)])
def test_queries_match_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), duckdb_result(data_dir, sql))


def same(got, want):
    columns = want.columns
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_streams_equal_batch_jobs(spark, sf_small, tmp_path):
    roots = {name: str(tmp_path / name) for name in ("incidents", "counts", "patterns", "outputs")}

    def run(stream):
        alarms.watch_sensors(stream, roots["incidents"])
        alarms.live_count_windows(stream, roots["counts"])
        alarms.live_patterns(stream, roots["patterns"])
        alarms.live_side_output(stream, roots["outputs"])

    in_pieces(spark, f"{sf_small}/sensor_readings.parquet", "arrival_seq", 4, str(tmp_path / "src"), run)
    readings = spark.read.parquet(f"{sf_small}/sensor_readings.parquet")

    found = alarms.read_alarms(spark, roots["incidents"])
    assert found.where("kind = 'jump'").count() == sensors.jump_alarm(readings).count()
    same(found.where("kind = 'rise'").select("sensor_id", F.col("at").alias("alarm_ts")), sensors.rising_alarm(readings).select("sensor_id", "alarm_ts"))
    assert_same(alarms.incidents(found), duckdb_result(sf_small, alarms.SENSOR_INCIDENTS_SQL))

    same(written(spark, roots["counts"], "blocks"), sensors.count_window(readings))
    same(written(spark, roots["counts"], "slides"), sensors.sliding_count_window(readings))
    same(alarms.read_patterns(spark, roots["patterns"]), sensors.match_sequence(readings))

    assert written(spark, roots["outputs"], "main").count() == readings.count()
    same(written(spark, roots["outputs"], "alarms"), sensors.alarm_rows(readings))


def test_a_very_late_reading_changes_an_old_rise(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    day = 86400
    batches = [
        [(1, "s", 10 * day, 5.0), (2, "s", 10 * day + 9000, 6.0)],
        [(3, "s", 20 * day, 7.0), (4, "s", 20 * day + 9000, 1.0)],
        [(5, "s", 10 * day + 60, 2.0), (6, "t", 20 * day, None)],  # ten days late: a drop within the first hold
    ]
    rows = []
    for batch in batches:
        rows += batch
        new = spark.createDataFrame(batch, "arrival_seq long, sensor_id string, ts long, temperature double")
        new.coalesce(1).write.mode("append").parquet(src)
        alarms.watch_sensors(spark.readStream.schema(new.schema).option("maxFilesPerTrigger", 1).parquet(src), root)
        whole = spark.createDataFrame(rows, new.schema)
        found = alarms.read_alarms(spark, root).where("kind = 'rise'").select(F.col("at").alias("alarm_ts"))
        same(found, sensors.rising_alarm(whole).select("alarm_ts"))
