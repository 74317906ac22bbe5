"""The keyed table and carried state: replays, restarts and touched buckets."""

import os

from pyspark.sql import functions as F

from eventworks.streaming.core import run_available
from eventworks.streaming.state import KeyedTable, carrying, last_carried, written


def totals(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n")).where("n > 0")


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, n long")


def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=4)
    assert table.read() is None
    table.merge(0, frame(spark, [(f"k{i}", 1) for i in range(20)] + [(None, 5)]), totals)
    table.merge(1, frame(spark, [("k3", 2), ("k4", -1), ("new", 7)]), totals)
    # A batch that is repeated, also by a new process, changes nothing.
    for again in (table, KeyedTable(spark, str(tmp_path / "t"), ["k"], buckets=16)):
        again.merge(1, frame(spark, [("k3", 2)]), totals)
        again.merge(0, frame(spark, [("k3", 2)]), totals)
        got = dict(map(tuple, again.read().collect()))
        assert got == {**{f"k{i}": 1 for i in range(20) if i != 4}, "k3": 3, "new": 7, None: 5}


def test_only_touched_buckets_are_written(spark, tmp_path):
    root = str(tmp_path / "t")
    table = KeyedTable(spark, root, ["k"], buckets=8)
    table.merge(0, frame(spark, [(f"k{i}", 1) for i in range(100)]), totals)
    table.merge(1, frame(spark, [("k3", 1)]), totals)
    assert len([n for n in os.listdir(f"{root}/data/1") if n.startswith("bucket=")]) == 1
    assert len([n for n in os.listdir(f"{root}/data/0") if n.startswith("bucket=")]) == 7
    table.merge(2, frame(spark, [(f"k{i}", -9) for i in range(100)]), totals)
    assert table.read() is None
    table.merge(3, frame(spark, [("back", 1)]), totals)
    assert [tuple(r) for r in table.read().collect()] == [("back", 1)]


def test_carried_state_across_batches_restarts_and_a_repeated_batch(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")

    def step(batch, before):
        earlier = before("sum")
        total = (earlier.first()[0] if earlier else 0) + (batch.agg(F.sum("id")).first()[0] or 0)
        return {"sum": spark.range(1).select(F.lit(total).alias("total")), "seen": batch.where("id % 2 = 0")}

    for start in (0, 10, 20, 30):
        spark.range(start, start + 10, 1, 1).write.mode("append").parquet(src)
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(src)
        run_available(stream.writeStream.foreachBatch(carrying(step, root, ["sum"])), str(tmp_path / "ckpt"))
    assert last_carried(spark, root, "sum").first()[0] == sum(range(40))
    carrying(step, root, ["sum"])(spark.range(30, 40), 3)
    assert last_carried(spark, root, "sum").first()[0] == sum(range(40))
    assert written(spark, root, "seen").count() == 20
