"""Hand-traced cases for timers, lateness and count windows, and part-width invariance."""

from pyspark.sql import functions as F

from eventworks.plans import sensors


def _readings(spark, rows):
    return spark.createDataFrame(rows, "arrival_seq bigint, sensor_id string, ts bigint, temperature double")


def test_rising_alarm_single_sensor(spark):
    temps = [(200, 15.8), (203, 16.8), (204, 17.8), (205, 18.8), (206, 10.8), (207, 9.8), (208, 12.8), (211, 17.8),
             (212, 20.8), (213, 22.8)]
    df = _readings(spark, [(i + 1, "s", ts, t) for i, (ts, t) in enumerate(temps)])
    got = sorted(r["alarm_ts"] for r in sensors.rising_alarm(df, hold_seconds=5).collect())
    assert got == [205, 212]


def test_rising_alarm_per_key_state(spark):
    rows = [(1, "a", 200, 15.8), (2, "a", 203, 16.8), (3, "b", 204, 17.8), (4, "b", 205, 18.8), (5, "a", 209, 17.9)]
    got = {(r["sensor_id"], r["alarm_ts"], r["temperature"]) for r in sensors.rising_alarm(_readings(spark, rows), 5).collect()}
    assert got == {("a", 205, 16.8), ("b", 209, 18.8)}


def test_late_rows_hand_trace(spark):
    ts = [211, 215, 214, 217, 212, 218, 222, 280, 212, 288, 228, 225, 292, 225]
    df = _readings(spark, [(i + 1, "s", t, 1.0) for i, t in enumerate(ts)])
    late = sorted(r["arrival_seq"] for r in sensors.late_rows(df, size_seconds=5, delay_seconds=2, lateness_seconds=60).collect())
    assert late == [9, 14]
    admitted = sensors.window_with_lateness(df, size_seconds=5, delay_seconds=2, lateness_seconds=60)
    assert admitted.agg(F.sum("admitted")).first()[0] == len(ts) - 2


def test_first_event_timer_needs_the_stream_to_reach_it(spark):
    rows = [(1, "a", 100, 1.0), (2, "b", 103, None), (3, "a", 104, 2.0)]
    got = {(r["sensor_id"], r["fire_ts"]) for r in sensors.first_event_timer(_readings(spark, rows), 4).collect()}
    assert got == {("a", 104)}


def test_sessions_keep_a_gap_of_exactly_the_limit(spark):
    rows = [(1, "a", 0, 1.0), (2, "a", 1800, 3.0), (3, "a", 3601, 5.0)]
    got = sorted((r["readings"], r["mean_temperature"]) for r in sensors.sensor_sessions(_readings(spark, rows), 1800).collect())
    assert got == [(1, 5.0), (2, 2.0)]


def test_count_windows_drop_partial_blocks(spark):
    rows = [(i, "a", i, float(10 - i)) for i in range(1, 13)] + [(100, "a", 100, None)]
    got = [(r["block"], r["arrival_seq"]) for r in sensors.count_window(_readings(spark, rows), size=5).orderBy("block").collect()]
    assert got == [(0, 5), (1, 10)]


def test_results_do_not_depend_on_part_width(spark, sf_medium):
    df = spark.read.parquet(f"{sf_medium}/sensor_readings.parquet")
    for fn, key in [
        (sensors.running_stats, ["arrival_seq"]),
        (sensors.running_best_row, ["arrival_seq"]),
        (sensors.jump_alarm, ["arrival_seq"]),
        (sensors.count_window, ["sensor_id", "block"]),
        (sensors.sliding_count_window, ["sensor_id", "n"]),
        (sensors.watermark_audit, ["arrival_seq"]),
    ]:
        wide = sorted(tuple(r) for r in fn(df).collect())
        narrow = sorted(tuple(r) for r in fn(df, part_width=97).collect())
        assert len(wide) == len(narrow), fn.__name__
        for a, b in zip(wide, narrow):
            for x, y in zip(a, b):
                assert (abs(x - y) < 1e-6) if isinstance(x, float) else x == y, fn.__name__
