"""Clickstream jobs over the raw action log (``user_actions``).

Each row of the log is one action: a click, an order, a payment or a search.  Ids are
``-1`` when absent and lists are comma-joined text, ``null`` when absent.  An action's
kind follows a fixed precedence: click if it has a click category, else order if it has
an order list, else payment if it has a payment list, else search.

Scale notes: category counting explodes list elements and aggregates with map-side
partial sums, so the shuffle carries at most one row per (task, category).  Per-session
and per-user orderings use the part-split operators of :mod:`eventworks.operators.ordered`,
so a load-test user or runaway session holding a large share of rows is processed by
many tasks, not one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.functions.text import parse_id_list
from eventworks.operators.histogram import equal_width_histogram
from eventworks.operators.ordered import with_next, with_position, with_running
from eventworks.operators.positions import range_part
from eventworks.operators.relational import hash_sample
from eventworks.session import use_utc, work_dir
from eventworks.sources.files import write_counts
from eventworks.tables import read_table

ACTION_COLUMNS = [
    "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def action_kind() -> Column:
    """'click', 'order', 'pay' or 'search' by the precedence of the action log."""
    return (
        F.when(F.col("click_category_id") != -1, F.lit("click"))
        .when(F.col("order_category_ids") != "null", F.lit("order"))
        .when(F.col("pay_category_ids") != "null", F.lit("pay"))
        .otherwise(F.lit("search"))
    )


def _minute_part() -> Column:
    """Non-decreasing in ``action_time`` text order: its first 16 characters (to the minute)."""
    return F.substring("action_time", 1, 16)


def _action_order(first: tuple[str, ...] = ("action_time", "page_id")) -> list[Column]:
    """Total order of actions: the ``first`` columns, then every other column."""
    rest = [c for c in ACTION_COLUMNS if c not in first]
    return [*[F.col(c) for c in first], *[F.col(c) for c in rest]]


# ---------------------------------------------------------------------------- categories


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts for every category with at least one counted action.

    A click counts once for its category; an order or payment counts once per element of
    its id list (repeats count; empty, non-integer and -1 elements are ignored).
    """
    kind = action_kind()
    categories = (
        F.when(kind == "click", F.array(F.col("click_category_id")))
        .when(kind == "order", parse_id_list("order_category_ids", drop=-1))
        .when(kind == "pay", parse_id_list("pay_category_ids", drop=-1))
    )
    tagged = actions.select(kind.alias("kind"), F.explode(categories).alias("category_id"))
    return tagged.groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.count_if(F.col("kind") == "pay").alias("payments"),
    )


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k best categories by (clicks, orders, payments) descending, then id; with rank."""
    order = [F.desc("clicks"), F.desc("orders"), F.desc("payments"), F.asc("category_id")]
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so a window without a partition is cheap here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hot_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Top k categories by clicks, then orders, then payments, over the whole action log."""
    return top_categories(category_action_counts(actions), k).select(
        "category_id", "clicks", "orders", "payments", "rank"
    )


def hot_category_sessions(actions: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """For each of the k hot categories, the n sessions with the most clicks on it."""
    hot = hot_categories(actions, k).select("category_id")
    clicks = actions.where(F.col("click_category_id") != -1).select(
        F.col("click_category_id").alias("category_id"), "session_id"
    )
    # `hot` has at most k rows, a proven bound, so it is broadcast.
    per_session = (
        clicks.join(F.broadcast(hot), "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("clicks"), F.asc("session_id"))
    ranked = per_session.withColumn("rank", F.row_number().over(w).cast("int"))
    # The rank filter lets Spark limit each category to n rows before the shuffle.
    return ranked.where(F.col("rank") <= n).select("category_id", "session_id", "clicks", "rank")


# ---------------------------------------------------------------------------- page flow


def page_transitions(actions: DataFrame) -> DataFrame:
    """Every consecutive (from_page, to_page) pair within sessions, with counts."""
    pairs = _session_pairs(actions)
    return pairs.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("session_id").alias("sessions"),
    )


def _session_pairs(actions: DataFrame) -> DataFrame:
    """Pages that follow each other in a session.  Actions equal in time and page may change
    places without changing a pair, so no other column is read."""
    order = [F.col("action_time"), F.col("page_id")]
    hour = F.substring("action_time", 1, 13)
    nxt = with_next(actions.select("session_id", "action_time", "page_id"), "session_id", order, hour, ["page_id"], prefix="next_")
    # The last action of a session has no successor; a NULL page never forms a pair.
    return nxt.where(F.col("next_page_id").isNotNull() & F.col("page_id").isNotNull()).select(
        "session_id", F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page")
    )


def page_conversion(actions: DataFrame, path: list[int] | None = None) -> DataFrame:
    """For each step a→b of ``path``: transitions a→b over all visits to a."""
    path = path or [1, 2, 3, 4, 5, 6, 7]
    steps = list(zip(path[:-1], path[1:]))
    spark = actions.sparkSession
    step_df = spark.createDataFrame(steps, "from_page bigint, to_page bigint")
    # One row per step of the path: small and bounded by the path length.
    counted = (
        _session_pairs(actions)
        .join(F.broadcast(step_df), ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    froms = [a for a, _ in steps]
    visits = (
        actions.where(F.col("page_id").isin(froms))
        .groupBy(F.col("page_id").alias("from_page"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return counted.join(visits, "from_page").select(
        "from_page", "to_page", "transitions", "visits",
        (F.col("transitions") / F.col("visits")).cast("double").alias("rate"),
    )


# ---------------------------------------------------------------------------- sessions


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, first and last time, counts by kind and whether it paid."""
    kind = action_kind()
    ts = F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return actions.select("session_id", "user_id", kind.alias("kind"), ts.alias("ts")).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("kind") == "search").alias("searches"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.count_if(F.col("kind") == "order").alias("orders"),
        F.count_if(F.col("kind") == "pay").alias("payments"),
    ).withColumn("paid", F.col("payments") > 0)


def _day_city(actions: DataFrame) -> DataFrame:
    city = F.when(F.col("city_id") == -1, F.lit(None).cast("bigint")).otherwise(F.col("city_id"))
    return actions.select("action_date", city.alias("city_id"), "user_id")


def daily_unique_users(actions: DataFrame) -> DataFrame:
    """Exact distinct users and action rows per (day, city); city -1 is NULL."""
    return _day_city(actions).groupBy("action_date", "city_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions")
    )


def approx_daily_users(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (day, city), within a few percent.

    The sketch keeps a fixed number of registers per group, so memory and shuffle size do
    not grow with the number of users.
    """
    return _day_city(actions).groupBy("action_date", "city_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx")
    )


def session_length_histogram(actions: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of actions per session, all bins present, with densities."""
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).cast("double").alias("x"))
    return equal_width_histogram(lengths, "x", bins, count_name="sessions")


# ---------------------------------------------------------------------------- sampling and folds


def sample_rows(
    actions: DataFrame, fraction: float = 0.01, seed: int = 7, with_replacement: bool = False, key: str | None = None
) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample; the same seed and input give the same rows.

    With ``key``, rows are kept by a hash of that column instead, so the same keys are
    kept whatever the partitioning (a repeatable sample of whole users or sessions).
    """
    if key is not None:
        return hash_sample(actions, key, fraction, seed)
    return actions.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def holdout_per_user(
    actions: DataFrame, start: int = 1, stop: int = 10, cap: int | None = None
) -> DataFrame:
    """Marks each user's actions ranked ``start..stop`` by time as test rows, others as train."""
    # A user's actions are ranked by time, then session, page and the remaining columns.
    order = _action_order(("action_time", "session_id", "page_id"))
    ranked = with_position(actions.select(*ACTION_COLUMNS), "user_id", order, _minute_part(), name="rnk")
    candidate = F.col("rnk").between(start, stop)
    if cap is None:
        split = F.when(candidate, "test").otherwise("train")
        return ranked.select("user_id", "session_id", "page_id", "action_time", "rnk", split.alias("split"))
    # Candidates are granted in (user_id, rank) order; the number of candidates of all
    # earlier users is a running sum over a per-user count table, computed per range of
    # user ids with a carry so that no single task sees every user.
    per_user = ranked.where(candidate).groupBy("user_id").agg(F.count(F.lit(1)).alias("__n")).withColumn("__all", F.lit(0))
    offsets = with_running(
        per_user, "__all", [F.col("user_id")], range_part(per_user, F.col("user_id")), "__n",
        aggs=("sum",), suffix="_before", include_current=False,
    ).select("user_id", F.coalesce(F.col("sum_before"), F.lit(0)).alias("__before"))
    granted = ranked.join(offsets, "user_id", "left").withColumn(
        "split",
        F.when(candidate & ((F.coalesce(F.col("__before"), F.lit(0)) + F.col("rnk") - F.lit(start) + 1) <= cap), "test").otherwise("train"),
    )
    return granted.select("user_id", "session_id", "page_id", "action_time", "rnk", "split")


# ---------------------------------------------------------------------------- ingest


def validate_actions(actions: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, else why it is quarantined."""
    ts = F.try_to_timestamp(F.trim(F.col("action_time")), F.lit("yyyy-MM-dd HH:mm:ss"))
    day = F.try_to_date(F.col("action_date"), "yyyy-MM-dd")
    reason = (
        F.when(ts.isNull(), F.lit("bad action_time"))
        .when(day.isNull(), F.lit("bad action_date"))
        .when(F.to_date(ts) != day, F.lit("action_time not on action_date"))
    )
    return actions.withColumn("reason", reason)


def clean_actions(valid: DataFrame) -> DataFrame:
    """Sentinels to NULL, id lists to arrays, text times to typed values."""
    keyword = F.when(F.lower(F.trim("search_keyword")) == "null", F.lit(None).cast("string")).otherwise(
        F.col("search_keyword")
    )

    def no_sentinel(c: str) -> Column:
        return F.when(F.col(c) == -1, F.lit(None).cast("bigint")).otherwise(F.col(c))

    return valid.select(
        F.to_date("action_date", "yyyy-MM-dd").alias("action_date"),
        "user_id",
        "session_id",
        "page_id",
        F.to_timestamp(F.trim("action_time"), "yyyy-MM-dd HH:mm:ss").alias("action_time"),
        keyword.alias("search_keyword"),
        no_sentinel("click_category_id").alias("click_category_id"),
        no_sentinel("click_product_id").alias("click_product_id"),
        parse_id_list("order_category_ids").alias("order_category_ids"),
        parse_id_list("order_product_ids").alias("order_product_ids"),
        parse_id_list("pay_category_ids").alias("pay_category_ids"),
        parse_id_list("pay_product_ids").alias("pay_product_ids"),
        no_sentinel("city_id").alias("city_id"),
    )


def action_log_ingest(actions: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Validates the raw log, writes clean rows by day and bad rows to quarantine.

    Returns the clean table read back and the counts of valid and quarantined rows.  The
    input is scanned once for each of the two outputs.
    """
    checked = validate_actions(actions)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_actions(checked.where(F.col("reason").isNull())).write.mode("overwrite").partitionBy(
        "action_date"
    ).parquet(f"{out_dir}/actions")
    spark = actions.sparkSession
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").count()
    clean = spark.read.parquet(f"{out_dir}/actions")
    counts = {"valid": clean.count(), "quarantined": quarantined}
    write_counts(spark, f"{out_dir}/counts", counts)
    return clean.select(
        "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
        "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
        "pay_category_ids", "pay_product_ids", "city_id",
    ), counts


def search_words(actions: DataFrame) -> DataFrame:
    """(event_time, word) of search rows: the keyword split at single spaces, empties dropped."""
    rows = actions.where(F.col("search_keyword") != "null").select(
        F.to_timestamp("action_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.explode(F.split("search_keyword", " ", -1)).alias("word"),
    )
    return rows.where((F.col("word") != "") & F.col("event_time").isNotNull())


def windowed_keyword_count(actions: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Search words per sliding event-time window (batch form of the streaming count)."""
    counted = search_words(actions).groupBy(F.window("event_time", size, slide).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


# ---------------------------------------------------------------------------- runners


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "user_actions")


def hot_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(_actions(spark, data_dir))


def category_action_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_action_counts(_actions(spark, data_dir))


def hot_category_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_category_sessions(_actions(spark, data_dir))


def page_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_conversion(_actions(spark, data_dir))


def page_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_transitions(_actions(spark, data_dir))


def session_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_actions(spark, data_dir))


def daily_unique_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_unique_users(_actions(spark, data_dir))


def approx_daily_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_users(_actions(spark, data_dir))


def session_length_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_histogram(_actions(spark, data_dir))


def sample_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rows(_actions(spark, data_dir), fraction=0.01, seed=7)


def holdout_per_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_per_user(_actions(spark, data_dir), start=1, stop=10)


def windowed_keyword_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_keyword_count(_actions(spark, data_dir))


def action_log_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = action_log_ingest(_actions(spark, data_dir), work_dir(spark, "action_log"))
    return clean


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Shared classification used by the category SQL below.
_KIND_SQL = """
  CASE WHEN click_category_id <> -1 THEN 'click'
       WHEN order_category_ids <> 'null' THEN 'order'
       WHEN pay_category_ids <> 'null' THEN 'pay'
       ELSE 'search' END
"""

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH a AS (
  SELECT {_KIND_SQL} AS kind, click_category_id, order_category_ids, pay_category_ids FROM user_actions
), el AS (
  SELECT kind, click_category_id AS category_id FROM a WHERE kind = 'click'
  UNION ALL
  SELECT kind, CAST(trim(e) AS BIGINT) FROM (
    SELECT kind, unnest(string_split(CASE kind WHEN 'order' THEN order_category_ids ELSE pay_category_ids END, ',')) AS e
    FROM a WHERE kind IN ('order', 'pay')
  ) WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND CAST(trim(e) AS BIGINT) <> -1
)
SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders,
       count(*) FILTER (WHERE kind = 'pay') AS payments
FROM el GROUP BY category_id
"""

HOT_CATEGORIES_SQL = f"""
SELECT category_id, clicks, orders, payments,
       CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, payments DESC, category_id) AS INTEGER) AS rank
FROM ({CATEGORY_ACTION_COUNTS_SQL})
ORDER BY clicks DESC, orders DESC, payments DESC, category_id
LIMIT 10
"""

HOT_CATEGORY_SESSIONS_SQL = f"""
WITH hot AS (SELECT category_id FROM ({HOT_CATEGORIES_SQL})),
c AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS clicks
  FROM user_actions WHERE click_category_id IN (SELECT category_id FROM hot)
  GROUP BY 1, 2
)
SELECT category_id, session_id, clicks, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rk FROM c
) WHERE rk <= 10
"""

_PAIRS_SQL = """
SELECT session_id, page_id AS from_page,
       lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, action_date, user_id,
         search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
         pay_category_ids, pay_product_ids, city_id) AS to_page
FROM user_actions
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM ({_PAIRS_SQL}) WHERE to_page IS NOT NULL AND from_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_CONVERSION_SQL = f"""
WITH steps AS (SELECT * FROM (VALUES (1,2),(2,3),(3,4),(4,5),(5,6),(6,7)) s(a, b)),
t AS (SELECT from_page, to_page, count(*) AS transitions FROM ({_PAIRS_SQL}) p
      JOIN steps ON p.from_page = steps.a AND p.to_page = steps.b GROUP BY 1, 2),
v AS (SELECT page_id, count(*) AS visits FROM user_actions GROUP BY 1)
SELECT from_page, to_page, transitions, visits, transitions / visits AS rate
FROM t JOIN v ON t.from_page = v.page_id
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id,
       min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS first_time,
       max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS last_time,
       count(*) AS actions,
       count(*) FILTER (WHERE k = 'search') AS searches,
       count(*) FILTER (WHERE k = 'click') AS clicks,
       count(*) FILTER (WHERE k = 'order') AS orders,
       count(*) FILTER (WHERE k = 'pay') AS payments,
       count(*) FILTER (WHERE k = 'pay') > 0 AS paid
FROM (SELECT *, {_KIND_SQL} AS k FROM user_actions) GROUP BY session_id
"""

DAILY_UNIQUE_USERS_SQL = """
SELECT action_date, CASE WHEN city_id = -1 THEN NULL ELSE city_id END AS city_id,
       count(DISTINCT user_id) AS users, count(*) AS actions
FROM user_actions GROUP BY 1, 2
"""

SESSION_LENGTH_HISTOGRAM_SQL = """
WITH x AS (SELECT CAST(count(*) AS DOUBLE) AS x FROM user_actions GROUP BY session_id),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS total, (max(x) - min(x)) / 20 AS w FROM x),
b AS (SELECT CAST(least(CASE WHEN s.w = 0 THEN 0 ELSE floor((x.x - s.lo) / s.w) END, 19) AS INTEGER) AS bin, count(*) AS n
      FROM x, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT g.bin, s.lo + g.bin * s.w AS lower, s.lo + (g.bin + 1) * s.w AS upper,
       coalesce(b.n, 0) AS sessions, coalesce(b.n, 0) / s.total AS density
FROM g CROSS JOIN s LEFT JOIN b ON g.bin = b.bin
"""

HOLDOUT_PER_USER_SQL = """
SELECT user_id, session_id, page_id, action_time, rnk,
       CASE WHEN rnk BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_time, session_id, page_id, action_date,
      search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
      pay_category_ids, pay_product_ids, city_id) AS rnk
  FROM user_actions)
"""

WINDOWED_KEYWORD_COUNT_SQL = """
WITH w AS (
  SELECT strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t, unnest(string_split(search_keyword, ' ')) AS word
  FROM user_actions WHERE search_keyword <> 'null' AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
s AS (SELECT epoch(t)::BIGINT AS e, word FROM w WHERE word <> ''),
k AS (SELECT (e // 5) * 5 - j * 5 AS ws, word FROM s, range(2) r(j))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end, word, count(*) AS count
FROM k GROUP BY ws, word
"""

ACTION_LOG_INGEST_SQL = """
WITH v AS (
  SELECT * FROM user_actions
  WHERE try_strptime(trim(action_time), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL
    AND CAST(try_strptime(trim(action_time), '%Y-%m-%d %H:%M:%S') AS DATE) = CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE)
)
SELECT CAST(strptime(action_date, '%Y-%m-%d') AS DATE) AS action_date, user_id, session_id, page_id,
  strptime(trim(action_time), '%Y-%m-%d %H:%M:%S') AS action_time,
  CASE WHEN lower(trim(search_keyword)) = 'null' THEN NULL ELSE search_keyword END AS search_keyword,
  nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
  CASE WHEN order_category_ids = 'null' THEN NULL ELSE list_transform(list_filter(string_split(order_category_ids, ','), lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+')), lambda e: CAST(trim(e) AS BIGINT)) END AS order_category_ids,
  CASE WHEN order_product_ids = 'null' THEN NULL ELSE list_transform(list_filter(string_split(order_product_ids, ','), lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+')), lambda e: CAST(trim(e) AS BIGINT)) END AS order_product_ids,
  CASE WHEN pay_category_ids = 'null' THEN NULL ELSE list_transform(list_filter(string_split(pay_category_ids, ','), lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+')), lambda e: CAST(trim(e) AS BIGINT)) END AS pay_category_ids,
  CASE WHEN pay_product_ids = 'null' THEN NULL ELSE list_transform(list_filter(string_split(pay_product_ids, ','), lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+')), lambda e: CAST(trim(e) AS BIGINT)) END AS pay_product_ids,
  nullif(city_id, -1) AS city_id
FROM v
"""


def category_affinity(actions: DataFrame) -> DataFrame:
    """Pairs of categories ordered together, how often, and how much more often than by chance.

    Every order is a basket of the distinct categories in its list.  Equal baskets are counted
    before their pairs are made, so a basket that repeats a million times is expanded once.
    """
    ids = F.array_sort(F.array_distinct(parse_id_list("order_category_ids", drop=-1)))
    orders = actions.where(action_kind() == "order").select(ids.alias("ids")).where(F.size("ids") > 0)
    baskets = orders.groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("ids").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    total = F.broadcast(baskets.agg(F.sum("n").alias("total")))
    firsts = baskets.select("n", "ids", F.posexplode("ids").alias("at", "category_a"))
    later = F.explode(F.slice("ids", F.col("at") + 2, F.size("ids")))
    pairs = firsts.select("n", "category_a", later.alias("category_b")).groupBy("category_a", "category_b").agg(F.sum("n").alias("baskets"))
    pairs = pairs.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("n_a")), "category_a")
    pairs = pairs.join(single.select(F.col("category").alias("category_b"), F.col("n").alias("n_b")), "category_b").crossJoin(total)
    n, n_a, n_b, total = (F.col(c).cast("double") for c in ("baskets", "n_a", "n_b", "total"))
    return pairs.select(
        "category_a", "category_b", "baskets", (n / total).alias("support"), (n / n_a).alias("confidence_ab"),
        (n / n_b).alias("confidence_ba"), (n / n_a / (n_b / total)).alias("lift"),
    )


def category_affinity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["click_category_id", "order_category_ids", "pay_category_ids"]
    return category_affinity(read_table(spark, data_dir, "user_actions", columns))


CATEGORY_AFFINITY_SQL = """
WITH o AS (
  SELECT row_number() OVER () AS basket, string_split(order_category_ids, ',') AS ids FROM user_actions
  WHERE coalesce(click_category_id, -1) = -1 AND order_category_ids <> 'null'),
i AS (
  SELECT DISTINCT basket, TRY_CAST(trim(e) AS BIGINT) AS category FROM (SELECT basket, unnest(ids) AS e FROM o)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) <> -1),
s AS (SELECT category, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT count(DISTINCT basket) AS total FROM i),
p AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS baskets
  FROM i a JOIN i b ON a.basket = b.basket AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, baskets, baskets / total AS support, baskets / a.n AS confidence_ab,
  baskets / b.n AS confidence_ba, baskets / a.n / (b.n / total) AS lift
FROM p JOIN s a ON a.category = category_a JOIN s b ON b.category = category_b CROSS JOIN t
"""
