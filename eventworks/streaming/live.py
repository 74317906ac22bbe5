"""Live windows: results that close while the stream goes on.

Open windows are the state that each micro-batch hands to the next (``carrying``).  Whether
a reading still counts is decided by the readings that came before it, not by the borders of
micro-batches, so neither their size nor a restart changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_running
from eventworks.plans.sensors import DAY, watermark_audit
from eventworks.plans.tracking import behavior
from eventworks.session import use_utc, work_dir
from eventworks.streaming.core import run_available, table_stream
from eventworks.streaming.state import Before, carrying, last_carried, written
from eventworks.tables import table_path

RESTARTS = 2


def joined(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """New rows and those carried from the batch before, if there was one."""
    return new if old is None else new.unionByName(old)


# ---------------------------------------------------------------------------- sensor windows

_SUMS = {"readings": F.sum, "min_temperature": F.min, "max_temperature": F.max, "total": F.sum}


def _summed() -> list[Column]:
    return [fn(name).alias(name) for name, fn in _SUMS.items()]


def merge_spans(spans: DataFrame, gap: int, sums: dict[str, Callable[[str], Column]] = _SUMS) -> DataFrame:
    """Joins a sensor's spans (``first`` to ``last``, with their ``sums``) that are at most ``gap`` apart.

    Spans are single readings or sessions found earlier.  A sensor is worked on in parts of a
    day, so a busy one is spread over many tasks.
    """
    summed = [fn(name).alias(name) for name, fn in sums.items()]
    spans = spans.groupBy("sensor_id", "first").agg(F.max("last").alias("last"), *summed)
    order, day = [F.col("first")], F.floor(F.col("first") / DAY)
    reached = with_running(spans, "sensor_id", order, day, "last", aggs=("max",), suffix="_last", include_current=False)
    opens = (F.col("max_last").isNull() | (F.col("first") - F.col("max_last") > gap)).cast("int")
    numbered = with_running(reached.withColumn("opens", opens), "sensor_id", order, day, "opens", aggs=("sum",), suffix="_session")
    return numbered.groupBy("sensor_id", "sum_session").agg(F.min("first").alias("first"), F.max("last").alias("last"), *summed).drop("sum_session")


def window_step(size: int, slide: int, gap: int, delay: int, lateness: int):
    """One micro-batch of ``live_sensor_windows``; times in seconds, ``size`` a multiple of ``slide``."""

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        spark, earlier = batch.sparkSession, before("clock")
        clock = earlier.first()["max_ts"] if earlier else None
        newest = max((t for t in (clock, batch.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        closed_before = F.lit(None if newest is None else newest - delay - lateness).cast("long")

        # The watermark that a reading meets follows all readings that arrived before it.
        met = watermark_audit(batch.select("arrival_seq", "sensor_id", "ts", "temperature"), delay)
        passed = F.greatest("watermark", F.lit(None if clock is None else clock - delay).cast("long")) - lateness
        readings = met.where(F.col("temperature").isNotNull()).withColumn("passed", passed)
        tumbling_end = F.floor(F.col("ts") / size) * size + size
        late = readings.where(F.col("passed") >= tumbling_end).select("arrival_seq", "sensor_id", "ts", "temperature", (F.col("passed") + lateness).alias("watermark"))

        # All windows of a slide are alike but for those that the watermark has closed, so
        # readings are summed up before they are dealt to their windows.
        pane = F.floor(F.col("ts") / slide) * slide
        first_end = F.greatest(pane + slide, F.floor(F.col("passed") / slide) * slide + slide)
        one = [F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"), F.sum("temperature").alias("total")]
        panes = readings.groupBy("sensor_id", pane.alias("pane"), first_end.alias("first_end")).agg(*one).where(F.col("first_end") <= F.col("pane") + size)
        ends = F.explode(F.sequence(F.col("first_end"), F.col("pane") + size, F.lit(slide).cast("long")))
        dealt = panes.select("sensor_id", ends.alias("end"), *_SUMS)
        windows = joined(dealt, before("open_windows")).groupBy("sensor_id", "end").agg(*_summed())

        # A session's reading counts as its own window; the sessions of earlier batches go on
        # as long as a reading that still counts could reach them.
        counted = readings.where(F.col("passed").isNull() | (F.col("passed") < F.col("ts") + gap))
        spans = counted.groupBy("sensor_id", F.col("ts").alias("first")).agg(F.max("ts").alias("last"), *one)
        sessions = merge_spans(joined(spans, before("open_sessions")), gap)

        done = F.coalesce(F.col("end") <= closed_before, F.lit(False))
        over = F.coalesce(F.col("last") + 2 * gap <= closed_before, F.lit(False))
        return {
            "late": late,
            "windows": windows.where(done), "open_windows": windows.where(~done),
            "sessions": sessions.where(over), "open_sessions": sessions.where(~over),
            "clock": spark.range(1).select(F.lit(newest).cast("long").alias("max_ts")),
        }

    return step


def live_sensor_windows(
    stream: DataFrame, root: str, size: int = 3600, slide: int = 900, gap: int = 1800, delay: int = 120, lateness: int = 1800
) -> None:
    """Works off what the stream offers now; closed windows and late readings land under ``root``.

    A reading is left out of a window whose end plus ``lateness`` its watermark has reached.
    Those left out of their tumbling window are written to the table ``late``.
    """
    step = window_step(size, slide, gap, delay, lateness)
    run_available(stream.writeStream.foreachBatch(carrying(step, root, ["open_windows", "open_sessions", "clock"])), f"{root}/checkpoint")


def read_windows(spark: SparkSession, root: str, size: int = 3600, slide: int = 900, gap: int = 1800) -> DataFrame:
    """All windows with a reading, closed ones and those still open."""
    windows = written(spark, root, "windows").unionByName(last_carried(spark, root, "open_windows"))
    sessions = written(spark, root, "sessions").unionByName(last_carried(spark, root, "open_sessions"))
    spans = windows.select("*", F.lit("sliding").alias("kind"), (F.col("end") - size).alias("start"))
    # A window that ends at a multiple of its size is a tumbling one too.
    spans = spans.unionByName(spans.where(F.col("end") % size == 0).withColumn("kind", F.lit("tumbling")))
    spans = spans.unionByName(sessions.select("sensor_id", *_SUMS, F.lit("session").alias("kind"), F.col("first").alias("start"), (F.col("last") + gap).alias("end")))
    return spans.select(
        "kind", "sensor_id", F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds("end").alias("window_end"),
        "readings", "min_temperature", "max_temperature", (F.col("total") / F.col("readings")).alias("mean_temperature"),
    )


# ---------------------------------------------------------------------------- board of hot items


def _best(counts: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("end").orderBy(F.desc("views"), F.asc("item_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select(F.timestamp_seconds("end").alias("window_end"), "rank", "item_id", "views")


def board_step(n: int, size: int, slide: int):
    """One micro-batch of ``hot_items_board``; times in seconds."""

    def step(batch: DataFrame, before: Before) -> dict[str, DataFrame]:
        spark, earlier = batch.sparkSession, before("clock")
        clock = earlier.first()["arrived"] if earlier else None
        micros = F.unix_micros(F.col("arrival_time").cast("timestamp"))
        newest = max((t for t in (clock, batch.agg(F.max(micros)).first()[0]) if t is not None), default=None)
        views = batch.where((behavior() == "pv") & F.col("item_id").isNotNull())
        pane = F.floor(F.col("ts") / slide) * slide
        arrived = F.ceil(micros / (slide * 1_000_000)).cast("long") * slide
        first_end = F.greatest(pane + slide, arrived)
        grouped = views.groupBy("item_id", pane.alias("pane"), first_end.alias("first_end")).agg(F.count(F.lit(1)).alias("views"))
        ends = F.explode(F.sequence(F.col("first_end"), F.col("pane") + size, F.lit(slide).cast("long")))
        dealt = grouped.where(F.col("first_end") <= F.col("pane") + size).select("item_id", ends.alias("end"), "views")
        counts = joined(dealt, before("open_counts")).groupBy("end", "item_id").agg(F.sum("views").alias("views"))
        # A window is over once something arrives after its end.
        over = F.coalesce(F.col("end") * 1_000_000 < F.lit(newest).cast("long"), F.lit(False))
        return {
            "boards": _best(counts.where(over), n), "open_counts": counts.where(~over),
            "clock": spark.range(1).select(F.lit(newest).cast("long").alias("arrived")),
        }

    return step


def hot_items_board(stream: DataFrame, root: str, n: int = 3, size: int = 3600, slide: int = 300) -> None:
    """Appends each window's ``n`` most viewed items once, when the window ends.

    ``stream`` comes in order of ``arrival_time``.  A view counts for the windows that hold
    its event time and end no earlier than it arrived; later corrections are not published.
    """
    run_available(stream.writeStream.foreachBatch(carrying(board_step(n, size, slide), root, ["open_counts", "clock"])), f"{root}/checkpoint")


def read_boards(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The published boards and, with what has arrived so far, those of windows still open."""
    return written(spark, root, "boards").unionByName(_best(last_carried(spark, root, "open_counts"), n))


# ---------------------------------------------------------------------------- runners


def live_sensor_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live temperature windows per sensor: tumbling, sliding and by session."""
    use_utc(spark)
    root = work_dir(spark, "live_windows")
    for _ in range(RESTARTS):
        live_sensor_windows(table_stream(spark, table_path(data_dir, "sensor_readings")), root)
    return read_windows(spark, root)


def hot_items_board_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes the three most viewed items of the last hour, as known at that moment."""
    use_utc(spark)
    root = work_dir(spark, "hot_items_board")
    for _ in range(RESTARTS):
        hot_items_board(table_stream(spark, table_path(data_dir, "app_events")), root)
    return read_boards(spark, root)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

LIVE_SENSOR_WINDOWS_SQL = """
WITH w AS (
  SELECT *, coalesce(max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120, -1e15) AS mark
  FROM sensor_readings),
v AS (SELECT * FROM w WHERE temperature IS NOT NULL),
aligned AS (
  SELECT 'tumbling' AS kind, *, (ts // 3600) * 3600 AS s, (ts // 3600) * 3600 + 3600 AS e FROM v
  UNION ALL
  SELECT 'sliding', v.*, (ts // 900) * 900 - k * 900, (ts // 900) * 900 - k * 900 + 3600 FROM v, range(4) t(k)),
p AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, arrival_seq) AS pts FROM v WHERE mark < ts + 1800 + 1800),
n AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 1800 THEN 1 ELSE 0 END) OVER (
        PARTITION BY sensor_id ORDER BY ts, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM p),
r AS (
  SELECT kind, sensor_id, s, e, count(*) AS readings, min(temperature) AS lo, max(temperature) AS hi, avg(temperature) AS mean
  FROM aligned WHERE mark < e + 1800 GROUP BY kind, sensor_id, s, e
  UNION ALL
  SELECT 'session', sensor_id, min(ts), max(ts) + 1800, count(*), min(temperature), max(temperature), avg(temperature)
  FROM n GROUP BY sensor_id, sn)
SELECT kind, sensor_id, to_timestamp(s) AT TIME ZONE 'UTC' AS window_start, to_timestamp(e) AT TIME ZONE 'UTC' AS window_end,
       readings, lo AS min_temperature, hi AS max_temperature, mean AS mean_temperature FROM r
"""

HOT_ITEMS_BOARD_SQL = """
WITH v AS (SELECT (ts // 300) * 300 - k * 300 + 3600 AS e, item_id, arrival_time FROM app_events, range(12) t(k)
           WHERE lower(trim(behavior)) = 'pv' AND item_id IS NOT NULL),
c AS (SELECT e, item_id, count(*) AS views FROM v WHERE epoch_us(arrival_time) <= e * 1000000 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY views DESC, item_id) AS rk FROM c)
SELECT to_timestamp(e) AT TIME ZONE 'UTC' AS window_end, CAST(rk AS INTEGER) AS rank, item_id, views FROM r WHERE rk <= 3
"""
