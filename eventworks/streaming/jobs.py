"""Streaming jobs whose final state equals the batch jobs of :mod:`eventworks.plans`.

Each runner streams a table with the available-now trigger, stops, and starts again from
the same checkpoint, which must process nothing twice; the target is then read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_position
from eventworks.plans.changes import current_state, latest_changes
from eventworks.plans.payments import reconcile_payments
from eventworks.plans.text import tokens
from eventworks.plans.tracking import behavior
from eventworks.session import use_utc, work_dir
from eventworks.sources.files import relative_path
from eventworks.streaming.core import keyed_batches, read_latest, run_available, table_stream
from eventworks.streaming.state import KeyedTable
from eventworks.tables import table_path

RESTARTS = 2
#: Tasks that write one hour of arrivals, so that a busy hour is not one task's work.
WRITERS_PER_HOUR = 8


def _typed_tracking(stream: DataFrame) -> DataFrame:
    return stream.select(
        "user_id", "item_id", "category_id", "ad_id", behavior().alias("behavior"), "channel", "province", "city",
        "ts", "arrival_time", F.timestamp_seconds("ts").alias("event_time"),
    )


def ingest_tracking(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Appends the normalised tracking stream to a Parquet table (exactly once per file)."""
    run_available(_typed_tracking(stream).writeStream.format("parquet").option("path", table_dir), checkpoint)


def tracking_stream_ingest(spark: SparkSession, source: str, root: str) -> DataFrame:
    for _ in range(RESTARTS):
        ingest_tracking(table_stream(spark, source), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def land_in_time_buckets(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Writes each row under day=yyyy-MM-dd/hour=HH of its arrival time (UTC)."""
    landed = stream.withColumn("day", F.date_format("arrival_time", "yyyy-MM-dd")).withColumn(
        "hour", F.date_format("arrival_time", "HH")
    ).repartition("day", "hour", F.pmod(F.xxhash64("user_id", "ts"), F.lit(WRITERS_PER_HOUR)))
    run_available(landed.writeStream.format("parquet").option("path", out_dir).partitionBy("day", "hour"), checkpoint)


def tracking_to_time_buckets(spark: SparkSession, source: str, root: str) -> DataFrame:
    for _ in range(RESTARTS):
        land_in_time_buckets(table_stream(spark, source), f"{root}/landed", f"{root}/checkpoint")
    landed = spark.read.option("basePath", f"{root}/landed").parquet(f"{root}/landed")
    cols = ["user_id", "item_id", "category_id", "ad_id", "behavior", "channel", "province", "city", "ts", "arrival_time"]
    return landed.select(*cols, F.col("day").cast("string"), F.format_string("%02d", F.col("hour").cast("int")).alias("hour"))


def running_word_count(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Word counts kept as streaming state; each batch's changed counts land in its own
    partition and the newest count per word is the result."""
    for _ in range(RESTARTS):
        counts = tokens(table_stream(spark, source), "text").groupBy("word").count()
        writer = counts.writeStream.outputMode("update").foreachBatch(keyed_batches(lambda b: b, f"{root}/counts"))
        run_available(writer, f"{root}/checkpoint")
    return read_latest(spark, f"{root}/counts", ["word"], ["count"])


def _latest_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id").agg(F.max("last").alias("last"), F.sum("rows").alias("rows"))


def upsert_readings(stream: DataFrame, root: str) -> KeyedTable:
    """Keeps one row per sensor, its latest reading, in a keyed table under ``root``.

    A micro-batch is reduced to one row per sensor before it is merged.
    """
    target = KeyedTable(stream.sparkSession, f"{root}/target", ["sensor_id"])
    last = F.struct("arrival_seq", "ts", "temperature").alias("last")

    def merge(batch: DataFrame, number: int) -> None:
        target.merge(number, _latest_readings(batch.select("sensor_id", last, F.lit(1).cast("long").alias("rows"))), _latest_readings)

    run_available(stream.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return target


def sensor_upsert_sink(spark: SparkSession, source: str, root: str) -> DataFrame:
    """The latest reading of each sensor, inserted for new sensors and updated for known ones."""
    for _ in range(RESTARTS):
        target = upsert_readings(table_stream(spark, source), root)
    return target.read().select(
        "sensor_id", F.col("last.ts").alias("ts"), F.col("last.temperature").alias("temperature"),
        F.when(F.col("rows") == 1, "insert").otherwise("update").alias("up_type"),
    )


def merge_profile_changes(stream: DataFrame, root: str) -> KeyedTable:
    """Merges a change stream into a keyed table that holds the newest change of each id.

    Deletes stay as rows of their own, so that an older change that arrives later revives nothing.
    """
    target = KeyedTable(stream.sparkSession, f"{root}/target", ["id"])

    def merge(batch: DataFrame, number: int) -> None:
        target.merge(number, latest_changes(batch), latest_changes)

    run_available(stream.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return target


def apply_changes_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """The current profile table, kept by merging the change stream batch by batch."""
    for _ in range(RESTARTS):
        target = merge_profile_changes(table_stream(spark, source), root)
    return current_state(target.read())


def ad_clicks_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Ad clicks per (province, ad) kept as streaming state; late rows still count.

    Each batch's changed counts land in the batch's partition; the newest count per key is
    the result, equal to the batch job.  NULL provinces and ads are their own groups.
    """
    for _ in range(RESTARTS):
        clicks = table_stream(spark, source).where(behavior() == "ad_click")
        counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
        # Group keys are wrapped in a struct so NULL keys survive as their own group.
        keyed = counts.select(F.struct("province", "ad_id").alias("k"), "clicks")
        writer = keyed.writeStream.outputMode("update").foreachBatch(keyed_batches(lambda b: b, f"{root}/counts"))
        run_available(writer, f"{root}/checkpoint")
    latest = read_latest(spark, f"{root}/counts", ["k"], ["clicks"])
    return latest.select("k.province", "k.ad_id", "clicks")


def page_views_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Page views per event-time hour kept as streaming state (late rows count), with the
    running total over hours computed on the final table."""
    for _ in range(RESTARTS):
        views = table_stream(spark, source).where(behavior() == "pv")
        hourly = views.groupBy(F.window(F.timestamp_seconds("ts"), "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views"))
        writer = hourly.writeStream.outputMode("update").foreachBatch(keyed_batches(lambda b: b, f"{root}/hours"))
        run_available(writer, f"{root}/checkpoint")
    latest = read_latest(spark, f"{root}/hours", ["w"], ["views"])
    running = Window.orderBy("w.start").rowsBetween(Window.unboundedPreceding, 0)
    return latest.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views",
                         F.sum("views").over(running).alias("total"))


def unique_visitors_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Exact visitors and views per event-time hour from a restartable stream.

    Each micro-batch lands its distinct (hour, user) pairs and view counts per hour; the
    result combines all landed batches, so late page views still count.
    """

    def per_batch(batch: DataFrame) -> DataFrame:
        views = batch.where(behavior() == "pv").select(F.floor(F.col("ts") / 3600).alias("hour"), "user_id")
        return views.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("views"))

    for _ in range(RESTARTS):
        writer = table_stream(spark, source).writeStream.foreachBatch(keyed_batches(per_batch, f"{root}/pairs"))
        run_available(writer, f"{root}/checkpoint")
    pairs = spark.read.parquet(f"{root}/pairs")
    hourly = pairs.groupBy("hour").agg(F.count_distinct("user_id").alias("visitors"), F.sum("views").alias("views"))
    return hourly.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
        F.timestamp_seconds(F.col("hour") * 3600 + 3600).alias("window_end"), "visitors", "views",
    )


def _partials(spark: SparkSession, source: str, root: str, name: str) -> None:
    """Appends each micro-batch of ``source`` unchanged as that batch's partition."""
    writer = table_stream(spark, source).writeStream.foreachBatch(keyed_batches(lambda b: b, f"{root}/{name}"))
    run_available(writer, f"{root}/checkpoint_{name}")


def reconcile_payments_stream(spark: SparkSession, orders_source: str, receipts_source: str, root: str) -> DataFrame:
    """Pay events and receipts landed batch by batch from two streams (restartable), then
    reconciled over everything landed.

    Reconciliation keeps no time bound, so its state is all transactions ever seen; the
    landed batches are that state, and each batch is written exactly once.
    """
    for _ in range(RESTARTS):
        _partials(spark, orders_source, root, "orders")
        _partials(spark, receipts_source, root, "receipts")
    orders_df = spark.read.parquet(f"{root}/orders").drop("batch")
    receipts = spark.read.parquet(f"{root}/receipts").drop("batch")
    return reconcile_payments(orders_df, receipts)


def per_batch(stream: DataFrame, fn, root: str, checkpoint: str) -> None:
    """Runs ``fn`` on each micro-batch on its own (no state across batches) and writes each
    batch's result as that batch's partition, so a retried batch replaces its own output."""
    run_available(stream.writeStream.foreachBatch(keyed_batches(fn, root)), checkpoint)


def batch_word_counts(batch: DataFrame) -> DataFrame:
    """Per-batch aggregate: rows per normalised behaviour word, item-id sum and unknown words."""
    known = ["pv", "cart", "fav", "buy", "ad_click", "download", "install", "update", "uninstall"]
    return batch.select(behavior().alias("behavior"), "item_id").groupBy("behavior").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("item_id").alias("item_sum"),
        F.count_if(~F.col("behavior").isin(known)).alias("errors"),
    )


def windowed_keyword_stream(stream: DataFrame, size: str = "10 seconds", slide: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Search words per sliding event-time window, emitted once when the watermark passes
    the window end (append mode).  A search without words counts nothing but moves the
    watermark."""
    searches = stream.where(F.col("search_keyword") != "null").select(
        F.to_timestamp("action_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"), "search_keyword"
    ).withWatermark("event_time", delay)
    rows = searches.select("event_time", F.explode(F.split("search_keyword", " ", -1)).alias("word")).where(F.col("word") != "")
    counted = rows.groupBy(F.window("event_time", size, slide).alias("w"), "word").count()
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def landing_lines(stream: DataFrame, root: str) -> DataFrame:
    """Lines of a text stream with the path of their file below ``root``.

    ``block`` is where the part of the file begins that one task reads.  Files ending in
    ``.tmp`` (still being written) are skipped.
    """
    path = relative_path(F.col("_metadata.file_path"), root)
    lines = stream.select(path.alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    return lines.where(~F.col("file_path").endswith(".tmp"))


def ingest_landing_files(spark: SparkSession, src_dir: str, table_dir: str, checkpoint: str) -> None:
    """Takes each new file under ``src_dir`` once and appends its numbered lines to a table.

    A large file is read in parts by many tasks; its lines are numbered across them.
    """

    def numbered(batch: DataFrame) -> DataFrame:
        # A task reads its part of a file from top to bottom.
        order = [F.col("block"), F.col("at")]
        return with_position(batch.withColumn("at", F.monotonically_increasing_id()), "file_path", order, F.col("block"), name="line_no").select("file_path", "line_no", "line")

    stream = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(src_dir)
    run_available(landing_lines(stream, src_dir).writeStream.foreachBatch(keyed_batches(numbered, table_dir)), checkpoint)


# ---------------------------------------------------------------------------- runners


def tracking_stream_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tracking_stream_ingest(spark, table_path(data_dir, "app_events"), work_dir(spark, "tracking_ingest"))


def tracking_to_time_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tracking_to_time_buckets(spark, table_path(data_dir, "app_events"), work_dir(spark, "tracking_buckets"))


def per_batch_agg_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, item-id sum and unknown words per behaviour, for each micro-batch on its own."""
    use_utc(spark)
    root = work_dir(spark, "per_batch")
    per_batch(table_stream(spark, table_path(data_dir, "app_events")), batch_word_counts, f"{root}/results", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/results")


def running_word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return running_word_count(spark, table_path(data_dir, "documents"), work_dir(spark, "running_words"))


def sensor_upsert_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sensor_upsert_sink(spark, table_path(data_dir, "sensor_readings"), work_dir(spark, "sensor_upsert"))


def apply_changes_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return apply_changes_stream(spark, table_path(data_dir, "profile_changes"), work_dir(spark, "profile_merge"))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

TRACKING_STREAM_INGEST_SQL = """
SELECT user_id, item_id, category_id, ad_id, lower(trim(behavior)) AS behavior, channel, province, city, ts, arrival_time,
       make_timestamp(ts * 1000000) AS event_time FROM app_events
"""

TRACKING_TO_TIME_BUCKETS_SQL = """
SELECT *, strftime(arrival_time, '%Y-%m-%d') AS day, strftime(arrival_time, '%H') AS hour FROM app_events
"""

SENSOR_UPSERT_SINK_SQL = """
SELECT sensor_id, max({'s': arrival_seq, 'ts': ts, 't': temperature}).ts AS ts,
       max({'s': arrival_seq, 'ts': ts, 't': temperature}).t AS temperature,
       CASE WHEN count(*) = 1 THEN 'insert' ELSE 'update' END AS up_type
FROM sensor_readings GROUP BY sensor_id
"""
