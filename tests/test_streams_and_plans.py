"""Streaming forms equal batch forms across restarts; plans stay native and pruned."""

import os
import re

from pyspark.sql import functions as F

from eventworks.plans import clickstream, sensors, text, tracking
from eventworks.streaming import jobs
from eventworks.streaming.core import run_available, table_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windowed_keywords_stream_equals_batch(spark, sf_small, tmp_path):
    src = str(tmp_path / "actions")
    actions = spark.read.parquet(f"{sf_small}/user_actions.parquet")
    actions.write.parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(actions.schema).parquet(src)
        writer = jobs.windowed_keyword_stream(stream).writeStream.format("parquet").option("path", out).outputMode("append")
        run_available(writer, ckpt)

    run()
    # A closing search row far in the future moves the watermark past every real window.
    closing = actions.limit(1).withColumn("action_time", F.lit("2030-01-01 00:00:00")).withColumn("search_keyword", F.lit("end"))
    closing.write.mode("append").parquet(src)
    run()
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).where(F.year("window_start") < 2030).collect())
    want = sorted(tuple(r) for r in clickstream.windowed_keyword_count(actions).collect())
    assert got == want


def test_ingest_restart_adds_only_new_files(spark, sf_small, tmp_path):
    src = str(tmp_path / "events")
    events = spark.read.parquet(f"{sf_small}/app_events.parquet")
    events.where("ts % 2 = 0").write.parquet(src)
    root = str(tmp_path / "target")
    stream = spark.readStream.schema(events.schema).parquet(src)
    jobs.ingest_tracking(stream, f"{root}/table", f"{root}/ckpt")
    events.where("ts % 2 = 1").write.mode("append").parquet(src)
    jobs.ingest_tracking(spark.readStream.schema(events.schema).parquet(src), f"{root}/table", f"{root}/ckpt")
    jobs.ingest_tracking(spark.readStream.schema(events.schema).parquet(src), f"{root}/table", f"{root}/ckpt")
    assert spark.read.parquet(f"{root}/table").count() == events.count()


def test_sensor_upsert_over_several_batches(spark, sf_small, tmp_path):
    src = str(tmp_path / "readings")
    readings = spark.read.parquet(f"{sf_small}/sensor_readings.parquet")
    readings.repartition(4, "arrival_seq").write.parquet(src)
    got = jobs.sensor_upsert_sink(spark, src + "/", str(tmp_path / "up"))
    want = sensors.latest_per_sensor(readings).select(
        "sensor_id", "ts", "temperature", F.when(F.col("rows") == 1, "insert").otherwise("update").alias("up_type")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_flagship_plan_is_native_and_pruned(spark, sf_small):
    plan = _plan(clickstream.hot_categories_query(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "search_keyword" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf_small):
    df = sensors.match_events(spark.read.parquet(f"{sf_small}/sensor_readings.parquet"))
    assert "PushedFilters: [Or(" in _plan(df)


def test_keywords_count_words_where_their_document_is(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "b c"), (3, "b"), (3, "b b"), (4, None)], "doc_id bigint, text string")
    found = text.document_keywords(docs)
    assert "hashpartitioning(doc_id, word" not in re.sub(r"#\d+L?", "", _plan(found))
    got = sorted((r["doc_id"], r["rank"], r["word"], r["count"], r["score"]) for r in found.collect())
    assert got == [(1, 1, "a", 2, 2.197225), (1, 2, "b", 1, 0.0), (2, 1, "c", 1, 1.098612), (2, 2, "b", 1, 0.0), (3, 1, "b", 3, 0.0)]


def test_nearest_pay_join_compares_no_pairs(spark, sf_small):
    plan = _plan(tracking.nearest_pay_join_query(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_partition_pruning_on_written_days(spark, sf_small, tmp_path):
    actions = spark.read.parquet(f"{sf_small}/user_actions.parquet")
    clean, _ = clickstream.action_log_ingest(actions, str(tmp_path / "ingest"))
    plan = _plan(clean.where(F.col("action_date") == "2024-03-05"))
    assert "PartitionFilters: [isnotnull(action_date" in plan
    assert os.path.isdir(str(tmp_path / "ingest" / "actions" / "action_date=2024-03-05"))


def test_ad_clicks_and_page_views_streams_equal_batch(spark, sf_small, tmp_path):
    src = f"{sf_small}/app_events.parquet"
    events = spark.read.parquet(src)
    got = sorted(map(tuple, jobs.ad_clicks_stream(spark, src, str(tmp_path / "ads")).collect()), key=str)
    want = sorted(map(tuple, tracking.ad_clicks(events).collect()), key=str)
    assert got == want
    got = sorted(map(tuple, jobs.page_views_stream(spark, src, str(tmp_path / "pv")).collect()))
    want = sorted(map(tuple, tracking.page_views(events).collect()))
    assert got == want


def test_reconcile_stream_equals_batch(spark, sf_small, tmp_path):
    from eventworks.plans.payments import reconcile_payments

    o, r = f"{sf_small}/order_log.parquet", f"{sf_small}/receipt_log.parquet"
    got = sorted(map(tuple, jobs.reconcile_payments_stream(spark, o, r, str(tmp_path / "rec")).collect()), key=str)
    want = sorted(map(tuple, reconcile_payments(spark.read.parquet(o), spark.read.parquet(r)).collect()), key=str)
    assert got == want


def test_per_batch_results_are_per_batch(spark, sf_small, tmp_path):
    src = str(tmp_path / "events")
    events = spark.read.parquet(f"{sf_small}/app_events.parquet")
    events.repartition(3).write.parquet(src)
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.per_batch(stream, jobs.batch_word_counts, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.select("batch").distinct().count() == 3
    total = {r["behavior"]: r["rows"] for r in out.groupBy("behavior").agg(F.sum("rows").alias("rows")).collect()}
    want = {r["behavior"]: r["rows"] for r in jobs.batch_word_counts(events).collect()}
    assert total == want


def test_micro_batches_are_bounded_by_bytes(spark, sf_small, tmp_path):
    src = str(tmp_path / "events")
    events = spark.read.parquet(f"{sf_small}/app_events.parquet")
    events.repartition(3).write.parquet(src)
    for limit, batches in ((1, 3), (1 << 30, 1)):
        out = str(tmp_path / f"out{limit}")
        jobs.per_batch(table_stream(spark, src, limit), jobs.batch_word_counts, out, f"{out}-checkpoint")
        found = spark.read.parquet(out)
        assert found.select("batch").distinct().count() == batches
        assert found.agg(F.sum("rows")).first()[0] == events.count()


def test_unique_visitors_stream_equals_batch(spark, sf_small, tmp_path):
    src = f"{sf_small}/app_events.parquet"
    got = sorted(map(tuple, jobs.unique_visitors_stream(spark, src, str(tmp_path / "uv")).collect()))
    want = sorted(map(tuple, tracking.unique_visitors(spark.read.parquet(src)).collect()))
    assert got == want
