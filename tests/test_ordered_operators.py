"""The part-split sequence operators equal plain window functions, whatever the parts."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_next, with_position, with_previous, with_running
from eventworks.operators.positions import range_part, with_global_position


def _data(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", None, "hot", "hot", "hot"])
        value = rnd.choice([None, rnd.uniform(-5, 5)])
        rows.append((key, i, rnd.randint(0, 30), value))
    return spark.createDataFrame(rows, "k string, seq bigint, t bigint, v double")


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_position_matches_row_number(spark):
    df = _data(spark)
    for width in (1, 7, 1000):
        got = with_position(df, "k", [F.col("seq")], F.floor(F.col("seq") / width), name="p")
        want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy("seq")).cast("bigint"))
        assert _sorted(got, ["k", "seq", "p"]) == _sorted(want, ["k", "seq", "p"])


def test_next_and_previous_match_lead_and_lag(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = df.withColumn("next_v", F.lead("v").over(w)).withColumn("prev_v", F.lag("v").over(w))
    for width in (2, 9, 100):
        part = F.floor(F.col("t") / width)
        got = with_previous(with_next(df, "k", [F.col("t"), F.col("seq")], part, ["v"]), "k", [F.col("t"), F.col("seq")], part, ["v"])
        assert _sorted(got, ["k", "seq", "next_v", "prev_v"]) == _sorted(want, ["k", "seq", "next_v", "prev_v"])


def test_running_matches_window_frames(spark):
    df = _data(spark)
    frame = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "seq", F.max("v").over(frame).alias("mx"), F.min("v").over(frame).alias("mn"),
                     F.sum("v").over(frame).alias("sm"), F.count("v").over(frame).alias("ct"))
    got = with_running(df, "k", [F.col("seq")], F.floor(F.col("seq") / 13), "v", aggs=("max", "min", "sum", "count"))
    a = {(r["k"], r["seq"]): r for r in got.collect()}
    for r in want.collect():
        g = a[(r["k"], r["seq"])]
        assert g["max_so_far"] == r["mx"] and g["min_so_far"] == r["mn"] and g["count_so_far"] == r["ct"]
        assert (g["sum_so_far"] is None and r["sm"] is None) or abs(g["sum_so_far"] - r["sm"]) < 1e-9


def test_running_excluding_current_row(spark):
    df = _data(spark)
    frame = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "seq", F.max("t").over(frame).alias("m"))
    got = with_running(df, "k", [F.col("seq")], F.floor(F.col("seq") / 5), "t", aggs=("max",), suffix="_before", include_current=False)
    assert _sorted(got, ["k", "seq", "max_before"]) == _sorted(want, ["k", "seq", "m"])


def test_global_position_is_a_dense_total_order(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "x bigint")
    got = with_global_position(df, [F.col("x")], range_part(df, F.col("x"), parts=8))
    rows = sorted((r["x"], r["position"]) for r in got.collect())
    assert [p for _, p in rows] == list(range(1, 102))
