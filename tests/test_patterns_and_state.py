"""Sequence patterns and keyed state against plain Python over the same readings."""

from eventworks.plans import sensors
from eventworks.streaming import keyed


def _by_sensor(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["arrival_seq"]):
        if r["temperature"] is not None:
            out.setdefault(r["sensor_id"], []).append(r)
    return out


def test_match_sequence_brute_force(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/sensor_readings.parquet")
    expected = set()
    for sensor, rs in _by_sensor(df.collect()).items():
        for i in range(2, len(rs)):
            if rs[i]["temperature"] > rs[i - 1]["temperature"] > rs[i - 2]["temperature"]:
                expected.add((sensor, "rising3", rs[i - 2]["arrival_seq"], rs[i]["arrival_seq"]))
        i = 0
        while i < len(rs):
            if rs[i]["temperature"] > 30.0:
                j = i
                while j + 1 < len(rs) and rs[j + 1]["temperature"] > 30.0:
                    j += 1
                expected.add((sensor, "hot_run", rs[i]["arrival_seq"], rs[j]["arrival_seq"]))
                i = j + 1
            else:
                i += 1
        for i, r in enumerate(rs):
            if r["temperature"] > 30.0:
                nxt = next((x for x in rs[i + 1:] if x["temperature"] < 20.0), None)
                if nxt is not None and nxt["ts"] - r["ts"] <= 3600:
                    expected.add((sensor, "hot_then_cool", r["arrival_seq"], nxt["arrival_seq"]))
                else:
                    expected.add((sensor, "hot_timeout", r["arrival_seq"], None))
    got = {(r["sensor_id"], r["pattern"], r["start_seq"], r["end_seq"]) for r in sensors.match_sequence(df, part_width=50).collect()}
    assert got == expected


def test_keyed_state_matches_batch(spark, sf_small, tmp_path):
    src = f"{sf_small}/sensor_readings.parquet"
    got = {r["sensor_id"]: r for r in keyed.keyed_process(spark, src, str(tmp_path / "keyed")).collect()}
    for sensor, rs in _by_sensor(spark.read.parquet(src).collect()).items():
        temps = [r["temperature"] for r in rs]
        g = got[sensor]
        assert g["readings"] == len(rs)
        assert g["last_seq"] == rs[-1]["arrival_seq"]
        assert list(g["recent"]) == temps[-3:]
        assert g["bands"]["hot"] == sum(t > 30.0 for t in temps)
        assert g["bands"]["cold"] == sum(t < 10.0 for t in temps)


def test_first_event_timer_stream_equals_batch(spark, tmp_path):
    from pyspark.sql import functions as F

    from eventworks.streaming.core import run_available

    rows = [(1, "a", 100, 1.0), (2, "b", 103, None), (3, "a", 104, 2.0), (4, "c", 101, 3.0)]
    df = spark.createDataFrame(rows, "arrival_seq bigint, sensor_id string, ts bigint, temperature double")
    src = str(tmp_path / "src")
    df.where("arrival_seq <= 2").write.parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(df.schema).parquet(src)
        run_available(keyed.first_event_timer_stream(stream, 4).writeStream.format("parquet").option("path", out)
                      .outputMode("append"), ckpt)

    run()
    df.where("arrival_seq > 2").write.mode("append").parquet(src)
    run()
    run()
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    want = {tuple(r) for r in sensors.first_event_timer(df, 4).collect()}
    assert want == {("a", 100, 104)}
    assert got == want
    assert spark.read.parquet(out).where(F.col("sensor_id") == "b").count() == 0
