"""User-defined keyed processing with value, list and map state and an event-time timer.

Per sensor the state holds a value (latest temperature), a list (the last three
temperatures) and a map (readings per temperature band).  Each micro-batch emits the
sensor's current snapshot; when the watermark passes the sensor's last reading plus the
idle time, the timer fires, a final row marked ``expired`` is emitted and the state is
dropped.  Rows of a key within a batch are processed in arrival order.

Spark hands no row to keyed state once the watermark has passed it.  The delay must
therefore exceed the longest lateness of the stream, or the result depends on how the input
was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventworks.session import use_utc, work_dir
from eventworks.streaming.core import keyed_batches, read_latest, run_available, table_stream
from eventworks.tables import table_path

OUTPUT_SCHEMA = (
    "sensor_id string, readings bigint, last_seq bigint, last_temperature double, recent array<double>, "
    "bands map<string,bigint>, expired boolean"
)
STATE_SCHEMA = "readings long, last_seq long, last double, recent array<double>, cold long, mild long, hot long, max_ts long"
RECENT = 3
COLD_BELOW, HOT_ABOVE = 10.0, 30.0


def _band(t: float) -> str:
    return "cold" if t < COLD_BELOW else ("hot" if t > HOT_ABOVE else "mild")


def make_sensor_state_fn(idle_seconds: int):
    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        if state.hasTimedOut:
            readings, last_seq, last, recent, cold, mild, hot, _ = state.get
            state.remove()
            yield pd.DataFrame({"sensor_id": [sensor], "readings": [readings], "last_seq": [last_seq], "last_temperature": [last],
                                "recent": [list(recent)], "bands": [{"cold": cold, "mild": mild, "hot": hot}], "expired": [True]})
            return
        if state.exists:
            readings, last_seq, last, recent, cold, mild, hot, max_ts = state.get
            recent = list(recent)
        else:
            readings, last_seq, last, recent, cold, mild, hot, max_ts = 0, None, None, [], 0, 0, 0, None
        rows = pd.concat(list(batches)).sort_values("arrival_seq")
        bands = {"cold": cold, "mild": mild, "hot": hot}
        for seq, ts, t in zip(rows["arrival_seq"], rows["ts"], rows["temperature"]):
            max_ts = int(ts) if max_ts is None else max(max_ts, int(ts))
            if pd.isna(t):
                continue
            readings += 1
            last_seq, last = int(seq), float(t)
            recent = (recent + [float(t)])[-RECENT:]
            bands[_band(float(t))] += 1
        state.update((readings, last_seq, last, recent, bands["cold"], bands["mild"], bands["hot"], max_ts))
        state.setTimeoutTimestamp((max_ts + idle_seconds) * 1000)
        yield pd.DataFrame({"sensor_id": [sensor], "readings": [readings], "last_seq": [last_seq], "last_temperature": [last],
                            "recent": [recent], "bands": [bands], "expired": [False]})

    return process


def keyed_sensor_state(stream: DataFrame, idle_seconds: int = 3600, delay: str = "3 hours") -> DataFrame:
    """Snapshots of each sensor's state; ``delay`` covers readings that arrive up to two hours late."""
    timed = stream.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    return timed.groupBy("sensor_id").applyInPandasWithState(
        make_sensor_state_fn(idle_seconds), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout
    )


def keyed_process(spark: SparkSession, source: str, root: str, restarts: int = 2) -> DataFrame:
    """Runs the keyed state function over the stream, with restarts; the newest row per sensor."""
    for _ in range(restarts):
        out = keyed_sensor_state(table_stream(spark, source))
        run_available(out.writeStream.outputMode("update").foreachBatch(keyed_batches(lambda b: b, f"{root}/out")), f"{root}/checkpoint")
    cols = ["readings", "last_seq", "last_temperature", "recent", "bands", "expired"]
    return read_latest(spark, f"{root}/out", ["sensor_id"], cols)


def keyed_process_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return keyed_process(spark, table_path(data_dir, "sensor_readings"), work_dir(spark, "keyed_process"))


FIRE_SCHEMA = "sensor_id string, first_ts bigint, fire_ts bigint"
FIRST_STATE_SCHEMA = "first_ts long, fired boolean"


def make_first_event_timer_fn(after_seconds: int):
    """Per sensor: remember the first event time and fire once, ``after_seconds`` later,
    when the watermark (the largest event time seen) reaches it.  The state outlives the
    timer, so later readings of the sensor start no second one."""

    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        if state.hasTimedOut:
            first, _ = state.get
            state.update((first, True))
            yield pd.DataFrame({"sensor_id": [sensor], "first_ts": [first], "fire_ts": [first + after_seconds]})
            return
        first = min(int(pdf["ts"].min()) for pdf in batches)
        if state.exists:
            earlier, fired = state.get
            if fired:
                return iter(())
            first = min(first, earlier)
        state.update((first, False))
        # A timer fires once the watermark passes it, so it is set just below the firing second.
        state.setTimeoutTimestamp(max((first + after_seconds) * 1000 - 1, state.getCurrentWatermarkMs() + 1))
        return iter(())

    return process


def first_event_timer_stream(stream: DataFrame, after_seconds: int = 4) -> DataFrame:
    """Streaming form of the first-event timer (event-time timeout per sensor)."""
    timed = stream.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "0 seconds")
    return timed.groupBy("sensor_id").applyInPandasWithState(
        make_first_event_timer_fn(after_seconds), FIRE_SCHEMA, FIRST_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
