"""Sensor stream jobs over ``sensor_readings`` (arrival_seq, sensor_id, ts, temperature).

These are the batch forms of event-time and arrival-order stream logic: alarms, running
values, count and time windows, watermarks and late data.  Keyed state and timers over a
stream are in :mod:`eventworks.streaming.keyed`.

Scale notes: nothing here puts a whole sensor into one task.  Arrival-order logic splits
each sensor into parts of ``part_width`` consecutive arrival numbers and carries values
across parts with a small per-part table (:mod:`eventworks.operators.ordered`); event-time
logic uses parts of one day.  Sliding count windows fan each row out to the few windows
that contain it instead of sorting a whole sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_next, with_position, with_previous, with_running
from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table

DEFAULT_PART_WIDTH = 1 << 16
# Orderings over the whole table carry one row per part through a single window, so
# their parts are wider.
GLOBAL_PART_WIDTH = 1 << 20
DAY = 86400


def _seq_part(width: int) -> Column:
    return F.floor(F.col("arrival_seq") / F.lit(width))


def _day_part(ts: str = "ts") -> Column:
    return F.floor(F.col(ts) / F.lit(DAY))


def _valid(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


# ---------------------------------------------------------------------------- filters and branches


def split_stream(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Branch 'high' above the threshold, else 'low'; NULL temperatures are in neither."""
    branch = F.when(F.col("temperature") > threshold, "high").otherwise("low")
    return _valid(readings).select("arrival_seq", "sensor_id", "ts", "temperature", branch.alias("branch"))


def alarm_rows(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    return readings.where(F.col("temperature") > threshold).select("arrival_seq", "sensor_id", "ts", "temperature")


def side_output_alarm(readings: DataFrame, main_dir: str, threshold: float = 30.0) -> DataFrame:
    """Writes every reading to the main output and returns the alarm output.

    The main output is written once; the alarms are read from it, so they are a subset
    of what was written.
    """
    readings.write.mode("overwrite").parquet(main_dir)
    main = readings.sparkSession.read.parquet(main_dir)
    return alarm_rows(main, threshold)


def match_events(readings: DataFrame, a: str = "sensor_1", threshold: float = 30.0, b: str = "sensor_6") -> DataFrame:
    """One-event pattern: (sensor a and temperature >= threshold) or sensor b."""
    cond = ((F.col("sensor_id") == a) & (F.col("temperature") >= threshold)) | (F.col("sensor_id") == b)
    return readings.where(cond).select("arrival_seq", "sensor_id", "ts", "temperature")


# ---------------------------------------------------------------------------- arrival-order state


def jump_alarm(
    readings: DataFrame, threshold: float = 20.0, initial: float = 0.0, part_width: int = DEFAULT_PART_WIDTH
) -> DataFrame:
    """Readings differing from the sensor's previous non-NULL reading by more than threshold."""
    prev = with_previous(
        _valid(readings), "sensor_id", [F.col("arrival_seq")], _seq_part(part_width), ["temperature"], prefix="prev_"
    )
    out = prev.select(
        "arrival_seq", "sensor_id", "ts",
        F.coalesce(F.col("prev_temperature"), F.lit(initial)).alias("previous"),
        "temperature",
    ).withColumn("diff", F.col("temperature") - F.col("previous"))
    return out.where(F.abs("diff") > threshold)


def running_stats(readings: DataFrame, part_width: int = DEFAULT_PART_WIDTH) -> DataFrame:
    """Per sensor, running max, min and sum of temperature in arrival order."""
    out = with_running(
        _valid(readings), "sensor_id", [F.col("arrival_seq")], _seq_part(part_width), "temperature",
        aggs=("max", "min", "sum"),
    )
    return out.select("arrival_seq", "sensor_id", "ts", "max_so_far", "min_so_far", "sum_so_far")


def running_best_row(readings: DataFrame, part_width: int = DEFAULT_PART_WIDTH) -> DataFrame:
    """Per sensor, the reading with the highest temperature so far; earliest arrival wins ties."""
    best = F.struct(
        F.col("temperature").alias("t"), (-F.col("arrival_seq")).alias("neg_seq"),
        F.col("arrival_seq").alias("seq"), F.col("ts").alias("ts"),
    )
    out = with_running(_valid(readings), "sensor_id", [F.col("arrival_seq")], _seq_part(part_width), best, aggs=("max",))
    return out.select(
        "arrival_seq", "sensor_id",
        F.col("max_so_far.seq").alias("best_seq"), F.col("max_so_far.ts").alias("best_ts"),
        F.col("max_so_far.t").alias("best_temperature"),
    )


def count_window(readings: DataFrame, size: int = 5, part_width: int = DEFAULT_PART_WIDTH) -> DataFrame:
    """Minimum reading of each full block of ``size`` consecutive arrivals per sensor."""
    return full_blocks(with_position(_valid(readings), "sensor_id", [F.col("arrival_seq")], _seq_part(part_width), name="n"), size)


def full_blocks(numbered: DataFrame, size: int) -> DataFrame:
    """Minimum reading of each full block, of readings with their number ``n`` in their sensor."""
    blocks = numbered.groupBy("sensor_id", F.floor((F.col("n") - 1) / size).cast("bigint").alias("block")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(F.struct("temperature", "arrival_seq", "ts")).alias("__min"),
    )
    return blocks.where(F.col("__rows") == size).select(
        "sensor_id", "block", F.col("__min.arrival_seq").alias("arrival_seq"),
        F.col("__min.ts").alias("ts"), F.col("__min.temperature").alias("temperature"),
    )


def sliding_count_window(
    readings: DataFrame, size: int = 5, slide: int = 2, part_width: int = DEFAULT_PART_WIDTH
) -> DataFrame:
    """At every ``slide``-th arrival n of a sensor, the minimum of its rows max(1, n-size+1)..n.

    Each row is sent to the at most ceil(size/slide) window ends that include it, so the
    work is a plain grouped aggregate with a bounded fan-out.  With ``slide`` above
    ``size``, rows between two windows are in none.
    """
    numbered = with_position(_valid(readings), "sensor_id", [F.col("arrival_seq")], _seq_part(part_width), name="n")
    return sliding_blocks(numbered, size, slide)


def sliding_blocks(numbered: DataFrame, size: int, slide: int, fires: Column | None = None) -> DataFrame:
    """Minimum of the last ``size`` readings at each ``slide``-th one, of those that ``fires`` selects."""
    numbered = numbered.withColumnRenamed("n", "p").withColumn("__fires", F.lit(True) if fires is None else fires)
    first_end = (F.ceil(F.col("p") / slide) * slide).cast("bigint")
    last_end = F.greatest(first_end, (F.col("p") + size - 1).cast("bigint"))
    ends = F.sequence(first_end, last_end, F.lit(slide).cast("bigint"))
    fanned = numbered.select(
        "sensor_id", "p", "temperature", "arrival_seq", "__fires",
        F.explode(F.filter(ends, lambda e: e <= F.col("p") + size - 1)).alias("n"),
    )
    grouped = fanned.groupBy("sensor_id", "n").agg(
        F.bool_or((F.col("p") == F.col("n")) & F.col("__fires")).alias("__exists"),
        F.min(F.struct("temperature", "arrival_seq")).alias("__min"),
    )
    return grouped.where("__exists").select(
        "sensor_id", "n", F.col("__min.temperature").alias("min_temperature"), F.col("__min.arrival_seq").alias("min_seq")
    )


# ---------------------------------------------------------------------------- watermarks and lateness


def watermark_audit(
    readings: DataFrame,
    delay_seconds: int = 120,
    marker: Column | None = None,
    part_width: int = GLOBAL_PART_WIDTH,
) -> DataFrame:
    """Watermark each row met on arrival: max ts of all earlier arrivals minus delay.

    With ``marker``, only rows satisfying it advance the watermark.  The prefix maximum
    over the whole table is computed per part of arrival numbers plus a carry-in table with
    one row per part, never in a single unpartitioned window.
    """
    advancing = F.col("ts") if marker is None else F.when(marker, F.col("ts"))
    staged = readings.withColumn("__all", F.lit(0))
    out = with_running(
        staged, "__all", [F.col("arrival_seq")], _seq_part(part_width), advancing,
        aggs=("max",), suffix="_before", include_current=False,
    )
    return out.select(*readings.columns, (F.col("max_before") - F.lit(delay_seconds)).alias("watermark"))


def _window_bounds(size_seconds: int) -> tuple[Column, Column]:
    start = F.floor(F.col("ts") / F.lit(size_seconds)) * F.lit(size_seconds)
    return start, start + F.lit(size_seconds)


def _with_lateness(
    readings: DataFrame, size_seconds: int, delay_seconds: int, lateness_seconds: int, part_width: int
) -> DataFrame:
    audited = watermark_audit(readings, delay_seconds, part_width=part_width)
    start, end = _window_bounds(size_seconds)
    return audited.withColumn("__start", start).withColumn(
        "late", F.coalesce(F.col("watermark") >= end + F.lit(lateness_seconds), F.lit(False))
    )


def window_with_lateness(
    readings: DataFrame,
    size_seconds: int = 3600,
    delay_seconds: int = 120,
    lateness_seconds: int = 1800,
    part_width: int = GLOBAL_PART_WIDTH,
) -> DataFrame:
    """Minimum admitted reading per sensor and window; rows past the allowed lateness are excluded.

    Readings without a temperature are no minimum, but their time advances the watermark.
    """
    admitted = _valid(_with_lateness(readings, size_seconds, delay_seconds, lateness_seconds, part_width)).where(~F.col("late"))
    return admitted.groupBy("sensor_id", "__start").agg(
        F.min(F.struct("temperature", "arrival_seq", "ts")).alias("__min"), F.count(F.lit(1)).alias("admitted")
    ).select(
        "sensor_id", F.timestamp_seconds("__start").alias("window_start"),
        F.col("__min.temperature").alias("min_temperature"), F.col("__min.ts").alias("min_ts"),
        F.col("__min.arrival_seq").alias("min_seq"), "admitted",
    )


def late_rows(
    readings: DataFrame,
    size_seconds: int = 3600,
    delay_seconds: int = 120,
    lateness_seconds: int = 1800,
    part_width: int = GLOBAL_PART_WIDTH,
) -> DataFrame:
    """Side output: rows whose watermark already passed their window end plus lateness."""
    marked = _with_lateness(readings, size_seconds, delay_seconds, lateness_seconds, part_width)
    return marked.where("late").select(
        "arrival_seq", "sensor_id", "ts", "temperature", F.timestamp_seconds("__start").alias("window_start"), "watermark"
    )


# ---------------------------------------------------------------------------- event-time windows


def _event_time() -> Column:
    return F.timestamp_seconds("ts")


def sensor_tumbling_window(readings: DataFrame, size: str = "1 hour", offset: str = "0 seconds") -> DataFrame:
    """Per sensor and aligned window: count, mean and minimum reading with its ts and arrival."""
    w = F.window(_event_time(), size, size, offset)
    return _valid(readings).groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.min(F.struct("temperature", "arrival_seq", "ts")).alias("__min"),
    ).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings",
        "mean_temperature", F.col("__min.temperature").alias("min_temperature"),
        F.col("__min.ts").alias("min_ts"), F.col("__min.arrival_seq").alias("min_seq"),
    )


def sensor_sliding_window(readings: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Per sensor, count and maximum temperature in overlapping windows."""
    w = F.window(_event_time(), size, slide)
    return _valid(readings).groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temperature")
    ).select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "readings", "max_temperature")


def sensor_sessions(readings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per sensor split where consecutive readings are more than ``gap`` apart.

    A session number is the running count of session starts, computed per day part with a
    carry, so a busy sensor is spread over many tasks; sessions are then plain groups.
    """
    valid = _valid(readings)
    order = [F.col("ts"), F.col("arrival_seq")]
    prev = with_previous(valid, "sensor_id", order, _day_part(), ["ts"], prefix="prev_")
    starts = prev.withColumn(
        "__start", (F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_seconds)).cast("int")
    )
    numbered = with_running(starts, "sensor_id", order, _day_part(), "__start", aggs=("sum",), suffix="_session")
    return numbered.groupBy("sensor_id", "sum_session").agg(
        F.min("ts").alias("__first"), F.max("ts").alias("__last"),
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temperature"),
    ).select(
        "sensor_id", F.timestamp_seconds("__first").alias("session_start"),
        F.timestamp_seconds(F.col("__last") + F.lit(gap_seconds)).alias("session_end"),
        "readings", "mean_temperature",
    )


def daily_peak_sum(readings: DataFrame, zero: float = 0.0) -> DataFrame:
    """Per sensor: days with a reading and the sum of each day's peak, floored at ``zero``."""
    daily = _valid(readings).groupBy("sensor_id", F.floor(F.col("ts") / DAY).alias("day")).agg(
        F.greatest(F.lit(zero), F.max("temperature")).alias("peak")
    )
    return daily.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("days"), F.sum("peak").alias("peak_sum"))


def window_readings(readings: DataFrame, size: str = "1 hour") -> DataFrame:
    """All readings of each sensor and window: row count and sorted non-NULL temperatures."""
    w = F.window(_event_time(), size)
    return readings.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("temperature")).alias("temperatures")
    ).select("sensor_id", F.col("w.start").alias("window_start"), "rows", "temperatures")


# ---------------------------------------------------------------------------- timers


def _table_max_ts(readings: DataFrame) -> DataFrame:
    return readings.agg(F.max("ts").alias("__max_ts"))


def first_event_timer(readings: DataFrame, after_seconds: int = 4) -> DataFrame:
    """One firing per sensor at first ts + after, once the stream has reached that time."""
    firsts = readings.groupBy("sensor_id").agg(F.min("ts").alias("first_ts"))
    # The table maximum is a single row, broadcast to every task.
    fired = firsts.crossJoin(F.broadcast(_table_max_ts(readings))).withColumn(
        "fire_ts", F.col("first_ts") + F.lit(after_seconds)
    )
    return fired.where(F.col("__max_ts") >= F.col("fire_ts")).select("sensor_id", "first_ts", "fire_ts")


def rising_alarm(readings: DataFrame, hold_seconds: int = 3600) -> DataFrame:
    """Alarm when a sensor's temperature has not dropped for ``hold`` after a timer start.

    A timer starts at a sensor's first reading and at every strict drop, in (ts, arrival)
    order.  A timer started at s fires at s + hold when the next start lies after
    s + hold (or never comes) and the table holds some row at or after s + hold.  The
    reported temperature is the sensor's latest reading at the alarm time.

    Every reading is tagged with the start of its timer segment (a running maximum of
    start times), so the reading current at the alarm is a grouped maximum per segment:
    no reading is ever paired with another.
    """
    # The table maximum is one row, broadcast to every task.
    return rises(readings, hold_seconds).crossJoin(F.broadcast(_table_max_ts(readings))).where(F.col("__max_ts") >= F.col("alarm_ts")).drop("__max_ts")


def rises(readings: DataFrame, hold_seconds: int) -> DataFrame:
    """Alarms of ``rising_alarm``, also those whose time the table has not reached yet."""
    valid = _valid(readings)
    order = [F.col("ts"), F.col("arrival_seq")]
    prev = with_previous(valid, "sensor_id", order, _day_part(), ["temperature"], prefix="prev_")
    is_start = F.col("prev_temperature").isNull() | (F.col("temperature") < F.col("prev_temperature"))
    flagged = prev.withColumn("__start", F.when(is_start, F.col("ts")))
    tagged = with_running(flagged, "sensor_id", order, _day_part(), "__start", aggs=("max",), suffix="_start")
    reading = F.struct("ts", "arrival_seq", "temperature")
    segments = tagged.groupBy("sensor_id", F.col("max_start").alias("start_ts")).agg(
        F.max(F.when(F.col("ts") <= F.col("max_start") + F.lit(hold_seconds), reading)).alias("__current")
    )
    nxt = with_next(segments, "sensor_id", [F.col("start_ts")], _day_part("start_ts"), ["start_ts"], prefix="next_")
    alarm_ts = F.col("start_ts") + F.lit(hold_seconds)
    return nxt.where(F.col("next_start_ts").isNull() | (F.col("next_start_ts") > alarm_ts)).select(
        "sensor_id", "start_ts", alarm_ts.alias("alarm_ts"), F.col("__current.temperature").alias("temperature")
    )


# ---------------------------------------------------------------------------- sequence patterns


def match_sequence(
    readings: DataFrame,
    hot: float = 30.0,
    cool: float = 20.0,
    within_seconds: int = 3600,
    part_width: int = DEFAULT_PART_WIDTH,
) -> DataFrame:
    """Event sequence patterns per sensor in arrival order (NULL temperatures ignored).

    * ``rising3`` - strict contiguity: three consecutive readings, each above the one before.
    * ``hot_run`` - one-or-more loop: a maximal run of consecutive readings above ``hot``.
    * ``hot_then_cool`` - relaxed contiguity: a reading above ``hot`` followed, not
      necessarily next, by the sensor's first later reading below ``cool`` within
      ``within_seconds``.
    * ``hot_timeout`` - the same start with no such reading in time (end columns NULL).

    Rows: sensor_id, pattern, start_seq, end_seq, start_ts, end_ts, events.  Every step is
    a per-part window with a carry (no sensor is processed by a single task).
    """
    valid = _valid(readings).select("arrival_seq", "sensor_id", "ts", "temperature")
    order, part = [F.col("arrival_seq")], _seq_part(part_width)
    p1 = with_previous(valid, "sensor_id", order, part, ["temperature", "arrival_seq", "ts"], prefix="p1_")
    p2 = with_previous(p1, "sensor_id", order, part, ["p1_temperature", "p1_arrival_seq", "p1_ts"], prefix="p2_")
    cols = ["sensor_id", "pattern", "start_seq", "end_seq", "start_ts", "end_ts", "events"]
    rising = p2.where(
        (F.col("temperature") > F.col("p1_temperature")) & (F.col("p1_temperature") > F.col("p2_p1_temperature"))
    ).select(
        "sensor_id", F.lit("rising3").alias("pattern"), F.col("p2_p1_arrival_seq").alias("start_seq"),
        F.col("arrival_seq").alias("end_seq"), F.col("p2_p1_ts").alias("start_ts"), F.col("ts").alias("end_ts"),
        F.lit(3).cast("bigint").alias("events"),
    )
    is_hot = F.col("temperature") > hot
    starts = p1.withColumn(
        "__start", (is_hot & F.coalesce(~(F.col("p1_temperature") > hot), F.lit(True))).cast("int")
    )
    runs = with_running(starts, "sensor_id", order, part, "__start", aggs=("sum",), suffix="_run").where(is_hot)
    hot_runs = runs.groupBy("sensor_id", "sum_run").agg(
        F.min("arrival_seq").alias("start_seq"), F.max("arrival_seq").alias("end_seq"),
        F.min(F.struct("arrival_seq", "ts")).alias("__first"), F.max(F.struct("arrival_seq", "ts")).alias("__last"),
        F.count(F.lit(1)).alias("events"),
    ).select("sensor_id", F.lit("hot_run").alias("pattern"), "start_seq", "end_seq",
             F.col("__first.ts").alias("start_ts"), F.col("__last.ts").alias("end_ts"), "events")
    cool_value = F.when(F.col("temperature") < cool, F.struct(F.col("arrival_seq").alias("seq"), F.col("ts").alias("ts")))
    later = with_running(
        valid, "sensor_id", [F.col("arrival_seq").desc()], -part, cool_value, aggs=("min",), suffix="_cool", include_current=False
    ).where(is_hot)
    in_time = F.col("min_cool").isNotNull() & ((F.col("min_cool.ts") - F.col("ts")) <= within_seconds)
    follow = later.select(
        "sensor_id",
        F.when(in_time, "hot_then_cool").otherwise("hot_timeout").alias("pattern"),
        F.col("arrival_seq").alias("start_seq"),
        F.when(in_time, F.col("min_cool.seq")).alias("end_seq"),
        F.col("ts").alias("start_ts"),
        F.when(in_time, F.col("min_cool.ts")).alias("end_ts"),
        F.when(in_time, F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("events"),
    )
    return rising.select(*cols).unionByName(hot_runs.select(*cols)).unionByName(follow.select(*cols))


def match_sequence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_sequence(_readings(spark, data_dir))


# ---------------------------------------------------------------------------- sinks (record shaping)


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The row with the largest arrival_seq per sensor, with the sensor's row count."""
    return readings.groupBy("sensor_id").agg(
        F.max(F.struct("arrival_seq", "ts", "temperature")).alias("__last"), F.count(F.lit(1)).alias("rows")
    ).select("sensor_id", F.col("__last.arrival_seq").alias("arrival_seq"), F.col("__last.ts").alias("ts"),
             F.col("__last.temperature").alias("temperature"), "rows")


def latest_value_records(readings: DataFrame, name: str = "sensor_temp") -> DataFrame:
    """Records (name, field, value) for a key-value hash: latest temperature per sensor as text."""
    last = latest_per_sensor(readings)
    return last.select(F.lit(name).alias("name"), F.col("sensor_id").alias("field"),
                       F.col("temperature").cast("string").alias("value"))


def sensor_documents(readings: DataFrame, index: str = "sensor") -> DataFrame:
    """One search document per reading: id, ts and temperature as JSON strings (NULL as null)."""
    source = F.to_json(
        F.struct(
            F.col("sensor_id").alias("id"), F.col("ts").cast("string").alias("ts"),
            F.col("temperature").cast("string").alias("temperature"),
        ),
        {"ignoreNullFields": "false"},
    )
    return readings.select(F.lit(index).alias("index"), F.col("arrival_seq").cast("string").alias("doc_id"),
                           source.alias("source"))


# ---------------------------------------------------------------------------- runners


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_readings")


def split_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_stream(_readings(spark, data_dir))


def side_output_alarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return side_output_alarm(_readings(spark, data_dir), work_dir(spark, "sensor_main"))


def match_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_events(_readings(spark, data_dir))


def jump_alarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jump_alarm(_readings(spark, data_dir))


def running_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats(_readings(spark, data_dir))


def running_best_row_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_best_row(_readings(spark, data_dir))


def count_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_window(_readings(spark, data_dir))


def sliding_count_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_count_window(_readings(spark, data_dir))


def watermark_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermark_audit(_readings(spark, data_dir)).select("arrival_seq", "ts", "watermark")


def window_with_lateness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_with_lateness(_readings(spark, data_dir))


def late_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows(_readings(spark, data_dir))


def sensor_tumbling_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_tumbling_window(_readings(spark, data_dir))


def sensor_sliding_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_sliding_window(_readings(spark, data_dir))


def sensor_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_sessions(_readings(spark, data_dir))


def daily_peak_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_peak_sum(_readings(spark, data_dir))


def window_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_readings(_readings(spark, data_dir))


def first_event_timer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_event_timer(_readings(spark, data_dir))


def rising_alarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_alarm(_readings(spark, data_dir))


def document_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_documents(_readings(spark, data_dir))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

SPLIT_STREAM_SQL = """
SELECT arrival_seq, sensor_id, ts, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS branch
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SIDE_OUTPUT_ALARM_SQL = """
SELECT arrival_seq, sensor_id, ts, temperature FROM sensor_readings WHERE temperature > 30.0
"""

MATCH_EVENTS_SQL = """
SELECT arrival_seq, sensor_id, ts, temperature FROM sensor_readings
WHERE (sensor_id = 'sensor_1' AND temperature >= 30.0) OR sensor_id = 'sensor_6'
"""

JUMP_ALARM_SQL = """
SELECT arrival_seq, sensor_id, ts, previous, temperature, temperature - previous AS diff FROM (
  SELECT arrival_seq, sensor_id, ts,
         coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_seq), 0.0) AS previous, temperature
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - previous) > 20.0
"""

RUNNING_STATS_SQL = """
SELECT arrival_seq, sensor_id, ts,
  max(temperature) OVER w AS max_so_far, min(temperature) OVER w AS min_so_far, sum(temperature) OVER w AS sum_so_far
FROM sensor_readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_BEST_ROW_SQL = """
SELECT arrival_seq, sensor_id, b.seq AS best_seq, b.ts AS best_ts, b.t AS best_temperature FROM (
  SELECT arrival_seq, sensor_id,
    max({'t': temperature, 'neg': -arrival_seq, 'seq': arrival_seq, 'ts': ts}) OVER (
      PARTITION BY sensor_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM sensor_readings WHERE temperature IS NOT NULL)
"""

COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_seq) AS n
           FROM sensor_readings WHERE temperature IS NOT NULL),
b AS (SELECT sensor_id, (n - 1) // 5 AS block, count(*) AS c,
             min({'t': temperature, 's': arrival_seq, 'ts': ts}) AS m FROM n GROUP BY 1, 2)
SELECT sensor_id, block, m.s AS arrival_seq, m.ts AS ts, m.t AS temperature FROM b WHERE c = 5
"""

SLIDING_COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_seq) AS n
           FROM sensor_readings WHERE temperature IS NOT NULL),
w AS (SELECT sensor_id, n, min({'t': temperature, 's': arrival_seq}) OVER (
        PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m FROM n)
SELECT sensor_id, n, m.t AS min_temperature, m.s AS min_seq FROM w WHERE n % 2 = 0
"""

WATERMARK_AUDIT_SQL = """
SELECT arrival_seq, ts, max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120 AS watermark
FROM sensor_readings
"""

_LATENESS_SQL = """
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120 AS watermark,
         (ts // 3600) * 3600 AS ws
  FROM sensor_readings),
m AS (SELECT *, coalesce(watermark >= ws + 3600 + 1800, false) AS late FROM w)
"""

WINDOW_WITH_LATENESS_SQL = _LATENESS_SQL + """
SELECT sensor_id, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, min({'t': temperature, 's': arrival_seq, 'ts': ts}).t AS min_temperature,
       min({'t': temperature, 's': arrival_seq, 'ts': ts}).ts AS min_ts, min({'t': temperature, 's': arrival_seq, 'ts': ts}).s AS min_seq,
       count(*) AS admitted
FROM m WHERE NOT late AND temperature IS NOT NULL GROUP BY sensor_id, ws
"""

LATE_ROWS_SQL = _LATENESS_SQL + """
SELECT arrival_seq, sensor_id, ts, temperature, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, watermark FROM m WHERE late
"""

SENSOR_TUMBLING_WINDOW_SQL = """
SELECT sensor_id, to_timestamp((ts // 3600) * 3600) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp((ts // 3600) * 3600 + 3600) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS readings, avg(temperature) AS mean_temperature,
       min({'t': temperature, 's': arrival_seq, 'ts': ts}).t AS min_temperature,
       min({'t': temperature, 's': arrival_seq, 'ts': ts}).ts AS min_ts,
       min({'t': temperature, 's': arrival_seq, 'ts': ts}).s AS min_seq
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id, ts // 3600
"""

SENSOR_SLIDING_WINDOW_SQL = """
WITH s AS (SELECT r.*, (ts // 900) * 900 - k * 900 AS ws FROM sensor_readings r, range(4) t(k) WHERE temperature IS NOT NULL)
SELECT sensor_id, to_timestamp(ws) AT TIME ZONE 'UTC' AS window_start, to_timestamp(ws + 3600) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS readings, max(temperature) AS max_temperature
FROM s GROUP BY sensor_id, ws
"""

SENSOR_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, arrival_seq) AS pts
           FROM sensor_readings WHERE temperature IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 1800 THEN 1 ELSE 0 END) OVER (
        PARTITION BY sensor_id ORDER BY ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM p)
SELECT sensor_id, to_timestamp(min(ts)) AT TIME ZONE 'UTC' AS session_start, to_timestamp(max(ts) + 1800) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS readings, avg(temperature) AS mean_temperature
FROM s GROUP BY sensor_id, sn
"""

DAILY_PEAK_SUM_SQL = """
SELECT sensor_id, count(*) AS days, sum(peak) AS peak_sum FROM (
  SELECT sensor_id, ts // 86400 AS d, greatest(0.0, max(temperature)) AS peak
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2) GROUP BY sensor_id
"""

WINDOW_READINGS_SQL = """
SELECT sensor_id, to_timestamp((ts // 3600) * 3600) AT TIME ZONE 'UTC' AS window_start, count(*) AS rows,
       coalesce(list_sort(list(temperature) FILTER (WHERE temperature IS NOT NULL)), []::DOUBLE[]) AS temperatures
FROM sensor_readings GROUP BY sensor_id, ts // 3600
"""

FIRST_EVENT_TIMER_SQL = """
SELECT sensor_id, min(ts) AS first_ts, min(ts) + 4 AS fire_ts FROM sensor_readings GROUP BY sensor_id
HAVING (SELECT max(ts) FROM sensor_readings) >= min(ts) + 4
"""

RISING_ALARM_SQL = """
WITH v AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, arrival_seq) AS pt
           FROM sensor_readings WHERE temperature IS NOT NULL),
s AS (SELECT DISTINCT sensor_id, ts AS start_ts FROM v WHERE pt IS NULL OR temperature < pt),
n AS (SELECT *, lead(start_ts) OVER (PARTITION BY sensor_id ORDER BY start_ts) AS nxt FROM s),
f AS (SELECT sensor_id, start_ts, start_ts + 3600 AS alarm_ts FROM n
      WHERE (nxt IS NULL OR nxt > start_ts + 3600) AND (SELECT max(ts) FROM sensor_readings) >= start_ts + 3600)
SELECT f.sensor_id, f.start_ts, f.alarm_ts,
  (SELECT max({'ts': r.ts, 's': r.arrival_seq, 't': r.temperature}).t FROM sensor_readings r
   WHERE r.sensor_id = f.sensor_id AND r.ts <= f.alarm_ts AND r.temperature IS NOT NULL) AS temperature
FROM f
"""
