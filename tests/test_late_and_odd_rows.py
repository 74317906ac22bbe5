"""Rows that arrive late, lack a value or fall between windows; small inputs worked by hand."""

import pytest

from eventworks.plans import clickstream, graph, sensors, weblogs
from eventworks.streaming import keyed
from eventworks.streaming.core import run_available

READINGS = "arrival_seq bigint, sensor_id string, ts bigint, temperature double"


def test_readings_without_temperature_advance_the_watermark(spark):
    rows = [(1, "a", 100, 5.0), (2, "b", 9000, None), (3, "a", 200, 1.0)]
    df = spark.createDataFrame(rows, READINGS)
    assert [(r["min_seq"], r["admitted"]) for r in sensors.window_with_lateness(df).collect()] == [(1, 1)]
    assert [r["arrival_seq"] for r in sensors.late_rows(df).collect()] == [3]


def test_sliding_count_window_with_gaps(spark):
    df = spark.createDataFrame([(i, "a", i, float(10 - i)) for i in range(1, 10)], READINGS)
    got = sorted((r["n"], r["min_temperature"], r["min_seq"]) for r in sensors.sliding_count_window(df, size=2, slide=4).collect())
    assert got == [(4, 6.0, 4), (8, 2.0, 8)]


def in_batches(spark, tmp_path, rows, start):
    """Run a stream once for each list of rows, with a restart in between."""
    source = str(tmp_path / "source")
    for batch in rows:
        df = spark.createDataFrame(batch, READINGS)
        df.coalesce(1).write.mode("append").parquet(source)
        start(spark.readStream.schema(df.schema).parquet(source))


def test_keyed_state_counts_late_readings_of_later_batches(spark, tmp_path):
    found = {}

    def keep(batch, _):
        found.update({r["sensor_id"]: r["readings"] for r in batch.collect()})

    def start(stream):
        run_available(keyed.keyed_sensor_state(stream).writeStream.outputMode("update").foreachBatch(keep), str(tmp_path / "checkpoint"))

    in_batches(spark, tmp_path, [[(1, "a", 10_000, 1.0), (2, "b", 10_000, 1.0)], [(3, "b", 10_100, 1.0)], [(4, "a", 3_000, 2.0)]], start)
    assert found == {"a": 2, "b": 2}


def test_first_event_timer_fires_once(spark, tmp_path):
    out = str(tmp_path / "out")

    def start(stream):
        writer = keyed.first_event_timer_stream(stream, 4).writeStream.format("parquet").option("path", out).outputMode("append")
        run_available(writer, str(tmp_path / "checkpoint"))

    in_batches(spark, tmp_path, [[(1, "a", 100, 1.0)], [(2, "b", 200, 1.0)], [(3, "a", 300, 1.0)], [(4, "b", 400, 1.0)]], start)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("a", 100, 104), ("b", 200, 204)]


def test_only_absolute_referrers_have_a_host(spark):
    line = '1.2.3.4 - - [01/Mar/2024:00:00:00 +0000] "GET /x HTTP/1.1" 200 5 "{}" agent'
    rows = [("/landing/web/d/h.access.log", i, line.format(u)) for i, u in enumerate(["http://Host/a", "//host/x", "/x", "-", "https://host/b"])]
    got = weblogs.referrer_host_buckets(spark.createDataFrame(rows, "file_path string, line_no bigint, line string")).collect()
    assert {r["line_no"] for r in got} == {0, 4}
    assert len({r["bucket"] for r in got}) == 1


def test_unsettled_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("1", "2"), ("2", "1"), ("2", "3"), ("3", "1")], "src string, dst string")
    with pytest.raises(RuntimeError, match="settle"):
        graph.top_ranked_vertices(edges, edges.selectExpr("src AS vertex").distinct(), max_steps=1)


def test_page_pairs_read_three_columns(spark, sf_small):
    actions = spark.read.parquet(f"{sf_small}/user_actions.parquet")
    plan = clickstream.page_transitions(actions)._jdf.queryExecution().executedPlan().toString()
    read = {line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema" in line}
    assert read == {"struct<session_id:string,page_id:bigint,action_time:string>"}
