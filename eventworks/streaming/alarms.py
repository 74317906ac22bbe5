"""Alarms, incidents, patterns and count windows over the live sensor stream.

``stream`` brings readings in order of ``arrival_seq``.  Each micro-batch runs the batch
operator of :mod:`eventworks.plans.sensors` over its own readings and the few earlier ones
that a later result can still depend on, and hands such readings on (``carrying``).
Results therefore equal those of the batch operator, however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_position, with_previous
from eventworks.operators.relational import connect_map
from eventworks.plans.sensors import (
    DAY,
    DEFAULT_PART_WIDTH,
    JUMP_ALARM_SQL,
    RISING_ALARM_SQL,
    alarm_rows,
    full_blocks,
    jump_alarm,
    match_sequence,
    rises,
    sliding_blocks,
)
from eventworks.session import use_utc, work_dir
from eventworks.streaming.core import run_available, table_stream
from eventworks.streaming.live import joined, merge_spans
from eventworks.streaming.state import Before, carrying, last_carried, written
from eventworks.tables import table_path

RESTARTS = 2
COLUMNS = ["arrival_seq", "sensor_id", "ts", "temperature"]


def _valid(batch: DataFrame) -> DataFrame:
    return batch.select(COLUMNS).where(F.col("temperature").isNotNull())


def _run(stream: DataFrame, root: str, step, *carried: str) -> None:
    run_available(stream.writeStream.foreachBatch(carrying(step, root, carried)), f"{root}/checkpoint")


# ---------------------------------------------------------------------------- incidents


def incident_step(threshold: float, hold: int):
    """One micro-batch of ``watch_sensors``.

    Jumps compare a reading with the sensor's last one.  A rise can change when an earlier
    reading arrives late, so rises are found anew from the batch's oldest day on: ``since``
    says from when on the rises of this batch replace those of batches before it.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        spark, readings, clock = batch.sparkSession, _valid(batch), before("clock")
        seen = clock.first() if clock else None
        oldest, newest, last_seq = batch.agg(F.min("ts"), F.max("ts"), F.max("arrival_seq")).first()
        if seen:
            newest = max(t for t in (newest, seen["max_ts"]) if t is not None)
            last_seq = max(t for t in (last_seq, seen["last_seq"]) if t is not None)
        known = joined(readings, before("last_readings"))
        last = known.groupBy("sensor_id").agg(F.max(F.struct("arrival_seq", "ts", "temperature")).alias("r")).select("r.arrival_seq", "sensor_id", "r.ts", "r.temperature")
        jumps = jump_alarm(known, threshold).where(F.col("arrival_seq") > (seen["last_seq"] if seen else -1))

        since = ((oldest if oldest is not None else newest or 0) - hold) // DAY * DAY
        day_ends = readings.groupBy("sensor_id", F.floor(F.col("ts") / DAY).alias("day")).agg(F.max(F.struct("ts", "arrival_seq", "temperature")).alias("r"))
        history = readings
        if seen:
            earlier = before("day_ends", every=True).where(F.col("day") * DAY < since).groupBy("sensor_id").agg(F.max("r").alias("r"))
            history = joined(readings, before("readings", every=True).where(F.col("ts") >= since))
            history = history.unionByName(earlier.select("r.arrival_seq", "sensor_id", "r.ts", "r.temperature"))
        found = rises(history, hold).where(F.col("start_ts") >= since)
        state = spark.createDataFrame([(newest, last_seq, since)], "max_ts long, last_seq long, since long")
        return {"readings": readings, "day_ends": day_ends, "jumps": jumps, "rises": found, "last_readings": last, "clock": state}

    return step


def watch_sensors(stream: DataFrame, root: str, threshold: float = 20.0, hold: int = 3600) -> None:
    """Finds jumps and steady rises in what the stream offers now."""
    _run(stream, root, incident_step(threshold, hold), "last_readings")


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    """``sensor_id``, ``at`` (epoch seconds), ``kind`` (jump, rise) and ``diff`` of jumps."""
    clocks = spark.read.parquet(f"{root}/clock")
    later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    # One row a batch: until which start the rises of a batch still hold.
    until = clocks.select("batch", F.min("since").over(later).alias("until"))
    found = spark.read.parquet(f"{root}/rises").join(F.broadcast(until), "batch")
    reached = clocks.agg(F.max("max_ts")).first()[0]
    held = found.where((F.col("until").isNull() | (F.col("start_ts") < F.col("until"))) & (F.col("alarm_ts") <= F.lit(reached)))
    jumps = written(spark, root, "jumps").select("sensor_id", F.col("ts").alias("at"), F.lit("jump").alias("kind"), "diff")
    return jumps.unionByName(held.select("sensor_id", F.col("alarm_ts").alias("at"), F.lit("rise").alias("kind"), F.lit(None).cast("double").alias("diff")))


def incidents(alarms: DataFrame, quiet: int = 1800) -> DataFrame:
    """A sensor's alarms at most ``quiet`` seconds apart, as one row."""
    spans = alarms.groupBy("sensor_id", F.col("at").alias("first")).agg(
        F.max("at").alias("last"), F.count_if(F.col("kind") == "jump").alias("jumps"), F.count_if(F.col("kind") == "rise").alias("rises"), F.max(F.abs("diff")).alias("max_jump")
    )
    merged = merge_spans(spans, quiet, {"jumps": F.sum, "rises": F.sum, "max_jump": F.max})
    return merged.select("sensor_id", F.col("first").alias("first_ts"), F.col("last").alias("last_ts"), "jumps", "rises", "max_jump")


# ---------------------------------------------------------------------------- count windows


def count_window_step(size: int, slide: int):
    """One micro-batch of ``live_count_windows``; carries each sensor's number of readings and its last ones."""

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        new = with_position(_valid(batch), "sensor_id", [F.col("arrival_seq")], F.floor(F.col("arrival_seq") / DEFAULT_PART_WIDTH), name="n")
        counts = before("counts")
        if counts:
            new = new.join(counts, "sensor_id", "left").withColumn("n", F.col("n") + F.coalesce("total", F.lit(0))).drop("total")
        tail = before("tail")
        rows = joined(new.withColumn("new", F.lit(True)), tail.withColumn("new", F.lit(False)) if tail else None)
        total = joined(new.select("sensor_id", F.col("n").alias("total")), counts).groupBy("sensor_id").agg(F.max("total").alias("total"))
        last = rows.join(total, "sensor_id").where(F.col("n") > F.col("total") - size + 1)
        return {
            "blocks": full_blocks(rows, size), "slides": sliding_blocks(rows, size, slide, F.col("new")),
            "counts": total, "tail": last.select(*COLUMNS, "n"),
        }

    return step


def live_count_windows(stream: DataFrame, root: str, size: int = 5, slide: int = 2) -> None:
    """The minimum of every ``size`` readings of a sensor, and of its last ``size`` at each ``slide``-th."""
    _run(stream, root, count_window_step(size, slide), "counts", "tail")


# ---------------------------------------------------------------------------- sequence patterns


def pattern_step(hot: float, cool: float, within: int):
    """One micro-batch of ``live_patterns``.

    Carried are the hot readings that no cool one has followed yet, the reading after each
    run of them, and every sensor's last two readings.
    """

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        carried = before("open_readings")
        rows = joined(_valid(batch), carried)
        is_cool = F.when(F.col("temperature") < cool, F.col("arrival_seq"))
        placed = with_previous(rows, "sensor_id", [F.col("arrival_seq")], F.floor(F.col("arrival_seq") / DEFAULT_PART_WIDTH), ["arrival_seq", "temperature"])
        ends = placed.groupBy("sensor_id").agg(
            F.max("arrival_seq").alias("last"), F.max_by("prev_arrival_seq", "arrival_seq").alias("second"), F.max(is_cool).alias("cooled")
        )
        known = (carried if carried else rows.limit(0)).groupBy("sensor_id").agg(F.max("arrival_seq").alias("known"), F.max(is_cool).alias("was_cooled"))
        found = match_sequence(rows, hot, cool, within).join(ends, "sensor_id").join(known, "sensor_id", "left")
        # Each kind ends with a reading that this batch brought.
        known_seq, was_cooled = F.coalesce("known", F.lit(-1)), F.coalesce("was_cooled", F.lit(-1))
        done = (
            F.when(F.col("pattern") == "rising3", F.col("end_seq") > known_seq)
            .when(F.col("pattern") == "hot_run", (F.col("end_seq") >= known_seq) & (F.col("end_seq") < F.col("last")))
            .otherwise((F.col("start_seq") < F.col("cooled")) & (F.col("start_seq") > was_cooled))
        )
        waiting = (F.col("arrival_seq") > F.coalesce("cooled", F.lit(-1))) & ((F.col("temperature") > hot) | F.coalesce(F.col("prev_temperature") > hot, F.lit(False)))
        kept = placed.join(ends, "sensor_id").where(waiting | (F.col("arrival_seq") >= F.coalesce("second", "last")))
        return {"matches": found.where(done).select(PATTERN_COLUMNS), "open_readings": kept.select(COLUMNS)}

    return step


PATTERN_COLUMNS = ["sensor_id", "pattern", "start_seq", "end_seq", "start_ts", "end_ts", "events"]


def live_patterns(stream: DataFrame, root: str, hot: float = 30.0, cool: float = 20.0, within: int = 3600) -> None:
    """Writes each match of ``match_sequence`` once, when the reading that completes it arrives."""
    _run(stream, root, pattern_step(hot, cool, within), "open_readings")


def read_patterns(spark: SparkSession, root: str, hot: float = 30.0, cool: float = 20.0, within: int = 3600) -> DataFrame:
    """All matches, with runs that still go on and hot readings that still wait for a cool one."""
    rows = last_carried(spark, root, "open_readings")
    ends = rows.groupBy("sensor_id").agg(F.max("arrival_seq").alias("last"), F.max(F.when(F.col("temperature") < cool, F.col("arrival_seq"))).alias("cooled"))
    found = match_sequence(rows, hot, cool, within).join(ends, "sensor_id")
    still_open = F.when(F.col("pattern") == "hot_run", F.col("end_seq") == F.col("last")).when(F.col("pattern") == "hot_timeout", F.col("start_seq") > F.coalesce("cooled", F.lit(-1)))
    return written(spark, root, "matches").unionByName(found.where(still_open).select(PATTERN_COLUMNS))


# ---------------------------------------------------------------------------- outputs and inputs side by side


def live_side_output(stream: DataFrame, root: str, threshold: float = 30.0) -> None:
    """One pass with two outputs: all readings in ``main``, those above ``threshold`` also in ``alarms``."""
    _run(stream, root, lambda batch, _: {"main": batch.select(COLUMNS), "alarms": alarm_rows(batch, threshold)})


def connect_alarms(high: DataFrame, normal: DataFrame) -> DataFrame:
    """One stream of messages from two of different type: (sensor, temperature) pairs and whole readings."""
    alarm: list[Column] = [F.col("sensor_id"), F.col("temperature"), F.lit("高温告警！").alias("message")]
    calm: list[Column] = [F.col("sensor_id"), F.lit(None).cast("double").alias("temperature"), F.lit("正常~").alias("message")]
    return connect_map(high, normal, alarm, calm)


# ---------------------------------------------------------------------------- runners


def sensor_incidents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jumps and steady rises of each sensor, grouped into incidents."""
    use_utc(spark)
    root = work_dir(spark, "incidents")
    for _ in range(RESTARTS):
        watch_sensors(table_stream(spark, table_path(data_dir, "sensor_readings")), root)
    return incidents(read_alarms(spark, root))


def connect_alarms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings and normal ones, read as two streams, as one table of messages."""
    use_utc(spark)
    root, source = work_dir(spark, "connected_alarms"), table_path(data_dir, "sensor_readings")
    for _ in range(RESTARTS):
        high = table_stream(spark, source).where(F.col("temperature") > 30.0).select("sensor_id", "temperature")
        messages = connect_alarms(high, table_stream(spark, source).where(F.col("temperature") <= 30.0))
        run_available(messages.writeStream.format("parquet").option("path", f"{root}/messages"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/messages")


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

SENSOR_INCIDENTS_SQL = f"""
WITH jumps AS ({JUMP_ALARM_SQL}), rising AS ({RISING_ALARM_SQL}),
a AS (SELECT sensor_id, ts AS t, 1 AS j, 0 AS r, abs(diff) AS d FROM jumps
      UNION ALL SELECT sensor_id, alarm_ts, 0, 1, NULL FROM rising),
p AS (SELECT *, lag(t) OVER (PARTITION BY sensor_id ORDER BY t) AS pt FROM a),
n AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY t) AS i FROM p)
SELECT sensor_id, min(t) AS first_ts, max(t) AS last_ts, CAST(sum(j) AS BIGINT) AS jumps, CAST(sum(r) AS BIGINT) AS rises, max(d) AS max_jump
FROM n GROUP BY sensor_id, i
"""

CONNECT_ALARMS_SQL = """
SELECT sensor_id, CASE WHEN temperature > 30.0 THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 THEN '高温告警！' ELSE '正常~' END AS message
FROM sensor_readings WHERE temperature IS NOT NULL
"""
