"""App tracking jobs over ``app_events``: page views, visitors, hot items, marketing and ad
counts, purchase lists and the nearest-purchase join.

``behavior`` arrives with stray case and spaces, so it is trimmed and lower-cased before
any comparison.  Event time is ``ts`` (epoch seconds); ``arrival_time`` is when a row was
received.  Every count includes late rows: the batch forms see the whole table and the
streaming forms keep state until the end of input.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_running
from eventworks.session import use_utc
from eventworks.tables import read_table

DAY = 86400


def behavior() -> Column:
    return F.lower(F.trim(F.col("behavior")))


def event_time() -> Column:
    return F.timestamp_seconds("ts")


def _views(events: DataFrame) -> DataFrame:
    return events.where(behavior() == "pv")


def page_views(events: DataFrame) -> DataFrame:
    """Page views per UTC hour of event time, with the running total over hours."""
    hourly = _views(events).groupBy(F.window(event_time(), "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views"))
    # One row per hour remains, so the running total runs over a small table.
    running = Window.orderBy("w.start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views",
        F.sum("views").over(running).alias("total"),
    )


def unique_visitors(events: DataFrame) -> DataFrame:
    """Exact distinct users with a page view, and view rows, per UTC hour."""
    return _views(events).groupBy(F.window(event_time(), "1 hour").alias("w")).agg(
        F.count_distinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("views")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visitors", "views")


def hot_items(events: DataFrame, n: int = 3, size: int = 3600, slide: int = 300) -> DataFrame:
    """The n most viewed items in each sliding window, ties to the smaller item id.

    ``size`` is a multiple of ``slide``, both in seconds.  Views are counted for each slide
    before the counts, not the views, are copied to the windows that hold it.
    """
    counts = (
        _views(events)
        .where(F.col("item_id").isNotNull())
        .groupBy((F.floor(F.col("ts") / slide) * slide).alias("pane"), "item_id")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(F.explode(F.sequence(F.col("pane") + slide, F.col("pane") + size, F.lit(slide).cast("long"))).alias("end"), "item_id", "views")
        .groupBy(F.timestamp_seconds("end").alias("window_end"), "item_id")
        .agg(F.sum("views").alias("views"))
    )
    w = Window.partitionBy("window_end").orderBy(F.desc("views"), F.asc("item_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


MARKETING_BEHAVIORS = ["download", "install", "update", "uninstall"]


def marketing_stats(events: DataFrame) -> DataFrame:
    """Marketing events per (channel, behavior) and per behavior over all channels."""
    rows = events.select(behavior().alias("behavior"), "channel").where(F.col("behavior").isin(MARKETING_BEHAVIORS))
    rolled = rows.rollup("behavior", "channel").agg(F.count(F.lit(1)).alias("events"), F.grouping_id().alias("gid"))
    return rolled.where(F.col("gid") < 3).select(
        F.when(F.col("gid") == 0, "channel").otherwise("all").alias("level"), "channel", "behavior", "events"
    )


def ad_clicks(events: DataFrame) -> DataFrame:
    """Ad clicks per (province, ad)."""
    return events.where(behavior() == "ad_click").groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def event_cube(events: DataFrame) -> DataFrame:
    """Row counts for all eight subsets of (behavior, province, channel)."""
    keys = ["behavior", "province", "channel"]
    # Each group is copied once for every subset, so rows are counted first.
    counted = events.select(behavior().alias("behavior"), "province", "channel").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.cube(*keys).agg(
        F.grouping_id().cast("int").alias("gid"), F.sum("n").alias("events")
    ).select("gid", "behavior", "province", "channel", "events")


def user_purchase_lists(events: DataFrame) -> DataFrame:
    """Each buyer's purchased items as one ascending list, repeats kept."""
    buys = events.where((behavior() == "buy") & F.col("item_id").isNotNull())
    return buys.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")).select(
        "user_id", "items", F.size("items").cast("bigint").alias("purchases")
    )


def nearest_pay_join(events: DataFrame) -> DataFrame:
    """Each page view with the same user's purchase nearest in time, before or after.

    Logs and payments are merged per user in time order.  A running "latest payment so
    far" in ascending time and another in descending time give the nearest payment on
    each side; the closer wins, the earlier on a tie, then the lower item id.  Both running
    values are computed per day part with a carry, so a very active user does not end up
    in one task, and no pair of rows is ever compared directly.
    """
    kind = behavior()
    logs = events.where(kind == "pv").select("user_id", "ts", F.col("item_id").alias("log_item"), F.lit(1).alias("__kind"))
    pays = events.where(kind == "buy").select("user_id", "ts", F.col("item_id").alias("pay_item"), F.lit(0).alias("__kind"))
    merged = logs.select("user_id", "ts", "log_item", F.lit(None).cast("bigint").alias("pay_item"), "__kind").unionByName(
        pays.select("user_id", "ts", F.lit(None).cast("bigint").alias("log_item"), "pay_item", "__kind")
    )
    is_pay = F.col("__kind") == 0
    before_value = F.when(is_pay, F.struct(F.col("ts").alias("ts"), (-F.col("pay_item")).alias("neg_item"), F.col("pay_item").alias("item")))
    after_value = F.when(is_pay, F.struct((-F.col("ts")).alias("neg_ts"), (-F.col("pay_item")).alias("neg_item"), F.col("pay_item").alias("item"), F.col("ts").alias("ts")))
    day = F.floor(F.col("ts") / F.lit(DAY))
    # Payments sort before logs at the same second, so a payment at the log's own time
    # counts on both sides.
    before = with_running(merged, "user_id", [F.col("ts"), F.col("__kind")], day, before_value, aggs=("max",), suffix="_before")
    both = with_running(before, "user_id", [F.col("ts").desc(), F.col("__kind")], -day, after_value, aggs=("max",), suffix="_after")
    out = both.where(F.col("__kind") == 1)
    d_before = F.col("ts") - F.col("max_before.ts")
    d_after = F.col("max_after.ts") - F.col("ts")
    take_before = F.col("max_before").isNotNull() & (F.col("max_after").isNull() | (d_before <= d_after))
    take_after = F.col("max_after").isNotNull() & ~take_before
    pay_ts = F.when(take_before, F.col("max_before.ts")).when(take_after, F.col("max_after.ts"))
    pay_item = F.when(take_before, F.col("max_before.item")).when(take_after, F.col("max_after.item"))
    res = out.select(
        "user_id", F.col("ts").alias("log_ts"), F.col("log_item").alias("log_item_id"),
        pay_ts.alias("pay_ts"), pay_item.alias("pay_item_id"),
    )
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return res.withColumn(
        "merged",
        F.when(F.col("pay_ts").isNotNull(), F.concat(text("log_item_id"), F.lit(", pay "), text("pay_item_id"))).otherwise(
            text("log_item_id")
        ),
    )


# ---------------------------------------------------------------------------- user-defined join


HOURLY_FUNNEL_SCHEMA = "user_id bigint, hour bigint, views bigint, buys bigint, viewed_then_bought bigint"
FUNNEL_KEYS = ["user_id", "hour"]


def hourly_funnel(views, buys):
    """User code for :func:`cogroup_apply`: per user and hour, the view and purchase counts
    and the purchases of items the user had viewed at or before the purchase time in the
    same hour.  Vectorised over all users of the group."""
    empty = pd.DataFrame({c: pd.Series(dtype="int64") for c in FUNNEL_KEYS})
    v = views[FUNNEL_KEYS + ["item_id", "ts"]] if len(views) else empty.assign(item_id=pd.Series(dtype="float64"), ts=pd.Series(dtype="int64"))
    b = buys.rename(columns={"buy_item": "item_id", "buy_ts": "ts"})[FUNNEL_KEYS + ["item_id", "ts"]] if len(buys) else v.iloc[0:0]
    counts = pd.merge(
        v.groupby(FUNNEL_KEYS).size().rename("views").reset_index(),
        b.groupby(FUNNEL_KEYS).size().rename("buys").reset_index(),
        on=FUNNEL_KEYS, how="outer",
    ).fillna(0)
    first = v.dropna(subset=["item_id"]).groupby(FUNNEL_KEYS + ["item_id"], as_index=False)["ts"].min().rename(columns={"ts": "first_view"})
    seen = pd.merge(b.dropna(subset=["item_id"]), first, on=FUNNEL_KEYS + ["item_id"], how="inner")
    hits = seen[seen["first_view"] <= seen["ts"]].groupby(FUNNEL_KEYS).size().rename("viewed_then_bought").reset_index()
    out = pd.merge(counts, hits, on=FUNNEL_KEYS, how="left").fillna(0)
    return out[FUNNEL_KEYS + ["views", "buys", "viewed_then_bought"]].astype("int64")


def cogroup_apply(left: DataFrame, right: DataFrame, keys: list[str], fn, schema: str) -> DataFrame:
    """User-defined join: ``fn(left_rows, right_rows)`` for every key present on either side.

    Rows travel to Python as Arrow batches, one pandas frame per key and side.  Choose keys
    whose groups are bounded in size, and coarse enough that each call does real work:
    every call has a fixed cost.
    """
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)


FUNNEL_ROWS_PER_GROUP = 200_000


def cogroup_funnel(events: DataFrame, rows_per_group: int = FUNNEL_ROWS_PER_GROUP) -> DataFrame:
    """Per user and hour: views, purchases and purchases of viewed items.

    Rows are co-grouped by (user bucket, day).  The number of user buckets grows with the
    data so that a group holds about ``rows_per_group`` rows: groups stay bounded at any
    scale while the number of Python calls stays small.  A user's rows of one day are
    always in one group.
    """
    hour = F.floor(F.col("ts") / 3600).cast("bigint").alias("hour")
    day = F.floor(F.col("ts") / 86400).cast("bigint")
    kind = behavior()
    relevant = events.where(kind.isin("pv", "buy"))
    sizing = relevant.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(day).alias("days")).first()
    buckets = max(1, -(-int(sizing["n"]) // (max(1, int(sizing["days"])) * rows_per_group)))
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket")
    views = events.where(kind == "pv").select(bucket, day.alias("day"), "user_id", hour, "item_id", "ts")
    # Distinct column names on each side keep the two inputs' attributes apart in the plan.
    buys = events.where(kind == "buy").select(
        bucket, day.alias("day"), "user_id", hour, F.col("item_id").alias("buy_item"), F.col("ts").alias("buy_ts")
    )
    return cogroup_apply(views, buys, ["bucket", "day"], hourly_funnel, HOURLY_FUNNEL_SCHEMA)


# ---------------------------------------------------------------------------- runners


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "app_events")


def page_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(_events(spark, data_dir))


def unique_visitors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_visitors(_events(spark, data_dir))


def hot_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_items(_events(spark, data_dir))


def marketing_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing_stats(_events(spark, data_dir))


def ad_clicks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_clicks(_events(spark, data_dir))


def event_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_cube(_events(spark, data_dir))


def user_purchase_lists_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_purchase_lists(_events(spark, data_dir))


def nearest_pay_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_pay_join(_events(spark, data_dir))


def cogroup_apply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cogroup_funnel(_events(spark, data_dir))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

PAGE_VIEWS_SQL = """
SELECT to_timestamp(h * 3600) AT TIME ZONE 'UTC' AS window_start, to_timestamp(h * 3600 + 3600) AT TIME ZONE 'UTC' AS window_end,
       views, sum(views) OVER (ORDER BY h) AS total
FROM (SELECT ts // 3600 AS h, count(*) AS views FROM app_events WHERE lower(trim(behavior)) = 'pv' GROUP BY 1)
"""

UNIQUE_VISITORS_SQL = """
SELECT to_timestamp((ts // 3600) * 3600) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp((ts // 3600) * 3600 + 3600) AT TIME ZONE 'UTC' AS window_end,
       count(DISTINCT user_id) AS visitors, count(*) AS views
FROM app_events WHERE lower(trim(behavior)) = 'pv' GROUP BY ts // 3600
"""

HOT_ITEMS_SQL = """
WITH v AS (SELECT (ts // 300) * 300 - k * 300 AS ws, item_id FROM app_events, range(12) t(k)
           WHERE lower(trim(behavior)) = 'pv' AND item_id IS NOT NULL),
c AS (SELECT ws, item_id, count(*) AS views FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rk FROM c)
SELECT to_timestamp(ws + 3600) AT TIME ZONE 'UTC' AS window_end, item_id, views, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 3
"""

MARKETING_STATS_SQL = """
WITH m AS (SELECT lower(trim(behavior)) AS behavior, channel FROM app_events
           WHERE lower(trim(behavior)) IN ('download', 'install', 'update', 'uninstall'))
SELECT 'channel' AS level, channel, behavior, count(*) AS events FROM m GROUP BY channel, behavior
UNION ALL
SELECT 'all', NULL, behavior, count(*) FROM m GROUP BY behavior
"""

AD_CLICKS_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM app_events WHERE lower(trim(behavior)) = 'ad_click' GROUP BY 1, 2
"""

EVENT_CUBE_SQL = """
SELECT CAST(grouping(b, province, channel) AS INTEGER) AS gid, b AS behavior, province, channel, count(*) AS events
FROM (SELECT lower(trim(behavior)) AS b, province, channel FROM app_events)
GROUP BY CUBE (b, province, channel)
"""

USER_PURCHASE_LISTS_SQL = """
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS purchases FROM app_events
WHERE lower(trim(behavior)) = 'buy' AND item_id IS NOT NULL GROUP BY user_id
"""

NEAREST_PAY_JOIN_SQL = """
WITH l AS (SELECT user_id, ts, item_id FROM app_events WHERE lower(trim(behavior)) = 'pv'),
p AS (SELECT user_id, ts, item_id FROM app_events WHERE lower(trim(behavior)) = 'buy'),
c AS (SELECT l.user_id, l.ts AS log_ts, l.item_id AS log_item_id, l.rowid_ AS rid, p.ts AS pay_ts, p.item_id AS pay_item_id,
             row_number() OVER (PARTITION BY l.rowid_ ORDER BY abs(p.ts - l.ts), p.ts, p.item_id NULLS LAST) AS rk
      FROM (SELECT *, row_number() OVER () AS rowid_ FROM l) l LEFT JOIN p ON l.user_id = p.user_id)
SELECT user_id, log_ts, log_item_id, pay_ts, pay_item_id,
       CASE WHEN pay_ts IS NULL THEN coalesce(CAST(log_item_id AS VARCHAR), 'null')
            ELSE coalesce(CAST(log_item_id AS VARCHAR), 'null') || ', pay ' || coalesce(CAST(pay_item_id AS VARCHAR), 'null') END AS merged
FROM c WHERE rk = 1
"""


def purchase_funnel(events: DataFrame) -> DataFrame:
    """How many viewed items reach a cart and a purchase, by day (UTC) of the first view.

    A user's item counts from its earliest view on: ``carted`` with a later cart,
    ``bought_from_cart`` with a purchase after such a cart, ``bought_directly`` with any other
    later purchase.  Order of arrival and repeated rows do not matter.

    One aggregate gives the first view and the last cart and purchase of each pair.  Only pairs
    with both after the view look at single carts again, for one between view and purchase.
    """
    kind = behavior()
    steps = events.where(F.col("item_id").isNotNull() & kind.isin("pv", "cart", "buy")).select("user_id", "item_id", kind.alias("kind"), "ts")

    def at(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("ts"))

    pairs = steps.groupBy("user_id", "item_id").agg(F.min(at("pv")).alias("viewed_at"), F.max(at("cart")).alias("cart_at"), F.max(at("buy")).alias("buy_at"))
    pairs = pairs.where("viewed_at is not null").withColumn("day", F.to_date(F.timestamp_seconds("viewed_at")))
    carts = steps.where("kind = 'cart'").select(F.col("user_id").alias("cart_user"), F.col("item_id").alias("cart_item"), "ts")
    between = F.col("user_id").eqNullSafe(F.col("cart_user")) & (F.col("item_id") == F.col("cart_item")) & F.col("ts").between(F.col("viewed_at"), F.col("buy_at"))
    from_cart = pairs.where("cart_at >= viewed_at and buy_at >= viewed_at").join(carts, between, "left_semi")
    days = pairs.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewed"),
        F.count_if(F.col("cart_at") >= F.col("viewed_at")).alias("carted"),
        F.count_if(F.col("buy_at") >= F.col("viewed_at")).alias("bought"),
    )
    days = days.join(from_cart.groupBy("day").agg(F.count(F.lit(1)).alias("n")), "day", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return days.select(
        "day", "viewed", "carted", F.col("n").alias("bought_from_cart"), (F.col("bought") - F.col("n")).alias("bought_directly"),
        (F.col("bought") / F.col("viewed")).alias("conversion"),
    )


def purchase_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return purchase_funnel(read_table(spark, data_dir, "app_events", ["user_id", "item_id", "behavior", "ts"]))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, item_id, lower(trim(behavior)) AS kind, ts FROM app_events WHERE item_id IS NOT NULL),
v AS (SELECT user_id, item_id, min(ts) AS viewed_at FROM e WHERE kind = 'pv' AND ts IS NOT NULL GROUP BY ALL),
c AS (SELECT v.user_id, v.item_id, min(ts) AS cart_at FROM v JOIN e ON v.user_id IS NOT DISTINCT FROM e.user_id AND v.item_id = e.item_id
  WHERE kind = 'cart' AND ts >= viewed_at GROUP BY ALL),
b AS (SELECT v.user_id, v.item_id, max(ts) AS buy_at FROM v JOIN e ON v.user_id IS NOT DISTINCT FROM e.user_id AND v.item_id = e.item_id
  WHERE kind = 'buy' AND ts >= viewed_at GROUP BY ALL),
p AS (SELECT CAST(to_timestamp(viewed_at) AT TIME ZONE 'UTC' AS DATE) AS day, cart_at, buy_at, coalesce(buy_at >= cart_at, false) AS from_cart
  FROM v LEFT JOIN c ON v.user_id IS NOT DISTINCT FROM c.user_id AND v.item_id = c.item_id
  LEFT JOIN b ON v.user_id IS NOT DISTINCT FROM b.user_id AND v.item_id = b.item_id)
SELECT day, count(*) AS viewed, count(cart_at) AS carted, count(*) FILTER (from_cart) AS bought_from_cart,
  count(buy_at) FILTER (NOT from_cart) AS bought_directly, count(buy_at) / count(*) AS conversion
FROM p GROUP BY day
"""

COGROUP_APPLY_SQL = """
WITH e AS (SELECT user_id, ts // 3600 AS hour, item_id, ts, lower(trim(behavior)) AS kind FROM app_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, hour, item_id, min(ts) AS first_view FROM e WHERE kind = 'pv' AND item_id IS NOT NULL GROUP BY ALL)
SELECT user_id, hour, count(*) FILTER (kind = 'pv') AS views, count(*) FILTER (kind = 'buy') AS buys,
  count(*) FILTER (kind = 'buy' AND first_view <= ts) AS viewed_then_bought
FROM e LEFT JOIN f USING (user_id, hour, item_id) WHERE kind IN ('pv', 'buy') GROUP BY user_id, hour
"""


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on each day (UTC), how many are active again so many days later.

    Rows are reduced to one for each user and day first, so a user has at most as many as
    there are days.
    """
    active = events.select("user_id", F.to_date(event_time()).alias("day")).where("day is not null").distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    days = active.withColumn("cohort", cohort).groupBy("cohort", F.date_diff("day", "cohort").alias("days")).agg(F.count(F.lit(1)).alias("active"))
    sizes = days.where("days = 0").select("cohort", F.col("active").alias("users"))
    return days.join(sizes, "cohort").select("cohort", "days", "active", "users", (F.col("active") / F.col("users")).alias("share"))


def user_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_retention(_events(spark, data_dir))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM app_events WHERE ts IS NOT NULL),
c AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort FROM a),
s AS (SELECT cohort, count(*) AS users FROM c WHERE day = cohort GROUP BY 1)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days, count(*) AS active, any_value(users) AS users, count(*) / any_value(users) AS share
FROM c JOIN s USING (cohort) GROUP BY 1, 2
"""
