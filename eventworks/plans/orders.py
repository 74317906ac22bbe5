"""Order, line-item, part and customer jobs: per-group top-n, joins, summaries and folds.

These are the general relational building blocks (keyed aggregation, conditional and
two-level folds, lookups, de-duplication, bucketed sorted output) applied to the order
tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.operators.histogram import equal_width_histogram
from eventworks.operators.joins import cogroup_lists, lookup_join
from eventworks.operators.ordered import with_position
from eventworks.operators.relational import latest_row_join, partition_profile
from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table


def top_n_per_group(lines: DataFrame, n: int = 2) -> DataFrame:
    """The n dearest lines of each order; ties are broken, never extend n."""
    valid = lines.where(F.col("l_orderkey").isNotNull() & F.col("l_extendedprice").isNotNull())
    w = Window.partitionBy("l_orderkey").orderBy(
        F.desc("l_extendedprice"), F.asc_nulls_last("l_linenumber"), F.asc_nulls_last("l_partkey"), F.asc_nulls_last("l_suppkey")
    )
    ranked = valid.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("l_orderkey", "rank", "l_linenumber", "l_extendedprice")


def product_name_join(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Every order line with its product name (inner join on the part key)."""
    p = parts.select(F.col("p_partkey").alias("l_partkey"), "p_name")
    return lines.select("l_orderkey", "l_linenumber", "l_partkey").join(p, "l_partkey").select(
        "l_orderkey", "l_linenumber", "l_partkey", "p_name"
    )


def order_customer_names(orders: DataFrame, customers: DataFrame, default: str = "unknown") -> DataFrame:
    """Each order with its customer's name, or ``default`` when no customer matches."""
    out = lookup_join(
        orders.select("o_orderkey", "o_custkey"), customers.select("c_custkey", "c_name"), "o_custkey", "c_custkey", "c_name", default
    )
    return out.select("o_orderkey", "o_custkey", "c_name")


def purchases(lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Purchase history: buyer, product and price per joined order line."""
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("buyer"))
    p = parts.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("product"))
    return lines.select("l_orderkey", "l_partkey", F.col("l_extendedprice").alias("price")).join(o, "l_orderkey").join(
        p, "l_partkey"
    ).select("buyer", "product", "price")


def purchase_summary(history: DataFrame) -> DataFrame:
    """Buyers, purchases, revenue and the most purchased product (ties to the smaller name)."""
    totals = history.agg(
        F.count_distinct("buyer").alias("buyers"),
        F.count(F.lit(1)).alias("purchases"),
        F.round(F.sum(F.col("price").cast("decimal(38,10)")), 2).cast("decimal(38,2)").alias("revenue"),
    )
    top = (
        history.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("top_count"))
        .orderBy(F.desc("top_count"), F.asc("product"))
        .limit(1)
        .select(F.col("product").alias("top_product"), "top_count")
    )
    # Both sides are single rows; the left join keeps the totals when nothing was bought.
    return totals.join(top, how="left").select("buyers", "purchases", "revenue", "top_product", "top_count")


def release_year_counts(items: DataFrame, date_col: str = "date", default: int = 1900) -> DataFrame:
    """Items per release year: the last four characters of the date text, else ``default``."""
    text = F.col(date_col)
    tail = F.substring(text, -4, 4)
    year = F.when((F.length(text) >= 4) & tail.rlike("^[0-9]{4}$"), tail.cast("int")).otherwise(F.lit(default))
    return items.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("items"))


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, min, max, mean and mean of squares per column, in one scan."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.avg(x * x).alias(f"{c}__mean_sq")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__mean_sq").alias("mean_sq"))
        for c in columns
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def avg_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean per key from (sum, count), and its integer form truncated toward zero."""
    g = df.groupBy(key).agg(F.count(value).alias("n"), F.sum(value).alias("__s"))
    mean = F.when(F.col("n") > 0, F.col("__s") / F.col("n"))
    return g.select(key, "n", mean.cast("double").alias("avg"), F.when(F.col("n") > 0, mean.cast("bigint")).alias("avg_int"))


def fold_all(df: DataFrame, value: str, bucket, zero: float = 10.0, buckets: int = 4) -> DataFrame:
    """Fold with a start value applied once per bucket and once more when merging buckets.

    Equals zero * (buckets + 1) + sum; every bucket counts, including empty ones.
    """
    spark = df.sparkSession
    per_bucket = df.groupBy(bucket.alias("b")).agg(F.sum(value).alias("s"))
    grid = spark.range(buckets).select(F.col("id").alias("b"))
    folded = grid.join(per_bucket, "b", "left").select((F.lit(zero) + F.coalesce(F.col("s"), F.lit(0.0))).alias("f"), "s")
    return folded.agg(
        (F.lit(zero) + F.sum("f")).cast("double").alias("total_fold"),
        F.coalesce(F.sum("s"), F.lit(0.0)).cast("double").alias("total_reduce"),
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per set of identical rows."""
    return df.distinct()


def sort_within_buckets(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Positions of line items within their return-flag bucket, ordered by ship date.

    When ``out_dir`` is given each bucket is also written as its own sorted output: rows are
    range-partitioned on (bucket, order) so one large bucket is spread over several
    sorted files, whose order follows the ranges.
    """
    order = [F.asc_nulls_last("l_shipdate"), F.asc_nulls_last("l_orderkey"), F.asc_nulls_last("l_linenumber")]
    cols = lines.select("l_returnflag", "l_orderkey", "l_linenumber", "l_shipdate")
    if out_dir is not None:
        spark = lines.sparkSession
        cols.repartitionByRange("l_returnflag", *order).sortWithinPartitions("l_returnflag", *order).write.mode(
            "overwrite"
        ).partitionBy("l_returnflag").parquet(out_dir)
        cols = spark.read.parquet(out_dir).select("l_returnflag", "l_orderkey", "l_linenumber", "l_shipdate")
    day = F.coalesce(F.datediff(F.col("l_shipdate"), F.lit("1970-01-01").cast("date")), F.lit(10**9))
    positioned = with_position(cols, "l_returnflag", order, day, name="pos")
    return positioned.select("l_returnflag", "pos", "l_orderkey", "l_linenumber", "l_shipdate")


def mean_balance(customers: DataFrame) -> DataFrame:
    """Mean account balance per nation and overall, skipping NULLs (sum / count buffers)."""
    per = customers.groupBy("c_nationkey").agg((F.sum("c_acctbal") / F.count("c_acctbal")).alias("average"))
    overall = customers.agg((F.sum("c_acctbal") / F.count("c_acctbal")).alias("average"))
    return per.select(F.lit("nation").alias("level"), "c_nationkey", F.col("average").cast("double")).unionByName(
        overall.select(F.lit("all").alias("level"), F.lit(None).cast("int").alias("c_nationkey"), F.col("average").cast("double"))
    )


def customer_profile(customers: DataFrame, bins: int = 20) -> DataFrame:
    """Customer counts in total, by market segment and by nation, with the range and an
    equal-width histogram of balances; one long table (section, item, customers, lower, upper).

    Each ``section`` adds up to the total, but ``range`` and ``histogram`` leave out customers
    without a balance.
    """
    none = F.lit(None).cast("double")
    groups = customers.groupBy("c_mktsegment", "c_nationkey").agg(F.count(F.lit(1)).alias("n"))
    number = F.coalesce(F.sum("n"), F.lit(0)).alias("customers")
    total = groups.agg(number).select(F.lit("total").alias("section"), F.lit(None).cast("string").alias("item"), "customers", none.alias("lower"), none.alias("upper"))
    segments = groups.groupBy(F.col("c_mktsegment").alias("item")).agg(number).select(F.lit("segment"), "item", "customers", none, none)
    nations = groups.groupBy(F.col("c_nationkey").cast("string").alias("item")).agg(number).select(F.lit("nation"), "item", "customers", none, none)
    balance = F.col("c_acctbal").cast("double")
    spread = customers.agg(F.count(balance), F.min(balance), F.max(balance)).select(F.lit("range"), F.lit(None).cast("string"), "*")
    histogram = equal_width_histogram(customers, "c_acctbal", bins, count_name="customers")
    histogram = histogram.select(F.lit("histogram"), F.col("bin").cast("string"), "customers", "lower", "upper")
    return total.union(segments).union(nations).union(spread).union(histogram)


def rating_profile(ratings: DataFrame) -> DataFrame:
    """Number, minimum, maximum and mean of ratings over all, per rating value and per user.

    One long table (section, item, ratings, min_rating, max_rating, mean_rating).  Equal
    ratings of a user are counted first, so all sections start from the same small table.
    """
    counts = ratings.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    stats = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"), F.min("value").alias("min_rating"), F.max("value").alias("max_rating"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_rating"),
    ]
    counts = counts.withColumn("value", F.col("rating"))
    overall = counts.agg(*stats).select(F.lit("all").alias("section"), F.lit(None).cast("bigint").alias("item"), "*")
    values = counts.groupBy(F.col("rating").cast("bigint").alias("item")).agg(*stats).select(F.lit("rating"), "*")
    users = counts.groupBy(F.col("user_id").cast("bigint").alias("item")).agg(*stats).select(F.lit("user"), "*")
    return overall.union(values).union(users)


def event_ratings(events: DataFrame) -> DataFrame:
    """Ratings 1 to 5 from event values: equal-width fifths of the value range."""
    stats = events.agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / 5
    rating = F.when(width == 0, F.lit(1)).otherwise(F.least(F.lit(5), F.floor((F.col("value") - F.col("__lo")) / width) + 1))
    # `stats` is one row.
    return events.where(F.col("value").isNotNull()).crossJoin(F.broadcast(stats)).select(
        "user_id", rating.cast("int").alias("rating")
    )


# ---------------------------------------------------------------------------- runners


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def top_n_per_group_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_n_per_group(_t(spark, data_dir, "lineitem"))


def product_name_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_name_join(_t(spark, data_dir, "lineitem"), _t(spark, data_dir, "part"))


def lookup_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_customer_names(_t(spark, data_dir, "orders"), _t(spark, data_dir, "customer"))


def purchase_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_summary(purchases(_t(spark, data_dir, "lineitem"), _t(spark, data_dir, "orders"), _t(spark, data_dir, "part")))


def summary_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_stats(_t(spark, data_dir, "lineitem"), ["l_quantity", "l_extendedprice", "l_discount"])


def avg_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_by_key(_t(spark, data_dir, "lineitem"), "l_returnflag", "l_quantity")


def fold_all_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_all(_t(spark, data_dir, "lineitem"), "l_quantity", F.pmod(F.col("l_orderkey"), F.lit(4)), zero=10.0, buckets=4)


def dedupe_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_rows(_t(spark, data_dir, "lineitem"))


def sort_within_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_within_buckets(_t(spark, data_dir, "lineitem"), work_dir(spark, "sorted_buckets"))


def udaf_average_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_balance(_t(spark, data_dir, "customer"))


def user_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile(_t(spark, data_dir, "customer"))


def rating_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_profile(event_ratings(_t(spark, data_dir, "events")))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

TOP_N_PER_GROUP_SQL = """
SELECT l_orderkey, CAST(rk AS INTEGER) AS rank, l_linenumber, l_extendedprice FROM (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey ORDER BY l_extendedprice DESC, l_linenumber NULLS LAST,
         l_partkey NULLS LAST, l_suppkey NULLS LAST) AS rk
  FROM lineitem WHERE l_orderkey IS NOT NULL AND l_extendedprice IS NOT NULL) WHERE rk <= 2
"""

PRODUCT_NAME_JOIN_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, p_name FROM lineitem JOIN part ON l_partkey = p_partkey
"""

LOOKUP_JOIN_SQL = """
SELECT o_orderkey, o_custkey, CASE WHEN c.c_custkey IS NULL THEN 'unknown' ELSE c.c_name END AS c_name
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
"""

PURCHASE_SUMMARY_SQL = """
WITH p AS (SELECT o_custkey AS buyer, p_name AS product, l_extendedprice AS price
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey),
t AS (SELECT product, count(*) AS c FROM p WHERE product IS NOT NULL GROUP BY 1 ORDER BY c DESC, product LIMIT 1)
SELECT (SELECT count(DISTINCT buyer) FROM p) AS buyers, (SELECT count(*) FROM p) AS purchases,
       (SELECT CAST(round(sum(CAST(price AS DECIMAL(38,10))), 2) AS DECIMAL(38,2)) FROM p) AS revenue,
       (SELECT product FROM t) AS top_product, (SELECT c FROM t) AS top_count
"""

SUMMARY_STATS_SQL = """
SELECT 'l_quantity' AS "column", count(l_quantity) AS n, min(l_quantity) AS min, max(l_quantity) AS max,
       avg(l_quantity) AS mean, avg(l_quantity * l_quantity) AS mean_sq FROM lineitem
UNION ALL SELECT 'l_extendedprice', count(l_extendedprice), min(l_extendedprice), max(l_extendedprice),
       avg(l_extendedprice), avg(l_extendedprice * l_extendedprice) FROM lineitem
UNION ALL SELECT 'l_discount', count(l_discount), min(l_discount), max(l_discount),
       avg(l_discount), avg(l_discount * l_discount) FROM lineitem
"""

AVG_BY_KEY_SQL = """
SELECT l_returnflag, count(l_quantity) AS n, sum(l_quantity) / count(l_quantity) AS avg,
       CAST(trunc(sum(l_quantity) / count(l_quantity)) AS BIGINT) AS avg_int
FROM lineitem GROUP BY l_returnflag
"""

FOLD_ALL_SQL = """
SELECT 10.0 * 5 + coalesce(sum(l_quantity), 0) AS total_fold, coalesce(sum(l_quantity), 0) AS total_reduce FROM lineitem
"""

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM lineitem"

SORT_WITHIN_BUCKETS_SQL = """
SELECT l_returnflag, row_number() OVER (PARTITION BY l_returnflag ORDER BY l_shipdate NULLS LAST, l_orderkey NULLS LAST,
       l_linenumber NULLS LAST) AS pos, l_orderkey, l_linenumber, l_shipdate FROM lineitem
"""

UDAF_AVERAGE_SQL = """
SELECT 'nation' AS level, c_nationkey, avg(c_acctbal) AS average FROM customer GROUP BY c_nationkey
UNION ALL SELECT 'all', NULL, avg(c_acctbal) FROM customer
"""


# ---------------------------------------------------------------------------- general operators on the order tables


def line_bucket_profile(lines: DataFrame, buckets: int = 4) -> DataFrame:
    """Rows and largest quantity per line-item bucket (order key mod ``buckets``), with the
    sum of the per-bucket maxima."""
    return partition_profile(lines, "l_quantity", F.pmod(F.col("l_orderkey"), F.lit(buckets)).cast("int"))


def latest_order_lines(orders_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's highest-key order joined to its line items."""
    latest = latest_row_join(
        orders_df.select("o_custkey", "o_orderkey").where(F.col("o_custkey").isNotNull()), "o_custkey", "o_orderkey",
        lines.select("l_orderkey", "l_linenumber", "l_extendedprice"), "l_orderkey",
    )
    return latest.select("o_custkey", "o_orderkey", "l_linenumber", "l_extendedprice")


def order_cogroup(orders_df: DataFrame, lines: DataFrame) -> DataFrame:
    """For every order key in orders or line items: its customers and its line numbers, as
    two sorted lists, empty when the key is absent on that side."""
    a = orders_df.select(F.col("o_orderkey").alias("key"), F.col("o_custkey").alias("value")).where(F.col("key").isNotNull())
    b = lines.select(F.col("l_orderkey").alias("key"), F.col("l_linenumber").cast("bigint").alias("value")).where(F.col("key").isNotNull())
    return cogroup_lists([a, b], "key", "value").select(
        F.col("key").alias("orderkey"), F.col("values_0").alias("customers"), F.col("values_1").alias("line_numbers")
    )


def line_bucket_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_bucket_profile(_t(spark, data_dir, "lineitem"))


def latest_order_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_order_lines(_t(spark, data_dir, "orders"), _t(spark, data_dir, "lineitem"))


def order_cogroup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_cogroup(_t(spark, data_dir, "orders"), _t(spark, data_dir, "lineitem"))


LINE_BUCKET_PROFILE_SQL = """
WITH p AS (SELECT CAST(l_orderkey % 4 AS INTEGER) AS bucket, count(*) AS rows, max(l_quantity) AS max FROM lineitem GROUP BY 1)
SELECT bucket, rows, max, (SELECT sum(max) FROM p) AS max_sum FROM p
"""

LATEST_ORDER_LINES_SQL = """
WITH l AS (SELECT o_custkey, max(o_orderkey) AS o_orderkey FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1)
SELECT l.o_custkey, l.o_orderkey, li.l_linenumber, li.l_extendedprice FROM l JOIN lineitem li ON li.l_orderkey = l.o_orderkey
"""

ORDER_COGROUP_SQL = """
WITH a AS (SELECT o_orderkey AS k, list_sort(list(o_custkey) FILTER (WHERE o_custkey IS NOT NULL)) AS v FROM orders
           WHERE o_orderkey IS NOT NULL GROUP BY 1),
b AS (SELECT l_orderkey AS k, list_sort(list(CAST(l_linenumber AS BIGINT)) FILTER (WHERE l_linenumber IS NOT NULL)) AS v FROM lineitem
      WHERE l_orderkey IS NOT NULL GROUP BY 1)
SELECT coalesce(a.k, b.k) AS orderkey, coalesce(a.v, []::BIGINT[]) AS customers, coalesce(b.v, []::BIGINT[]) AS line_numbers
FROM a FULL JOIN b ON a.k = b.k
"""


USER_PROFILE_SQL = """
WITH x AS (SELECT CAST(c_acctbal AS DOUBLE) AS x FROM customer WHERE c_acctbal IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 20 AS w FROM x),
b AS (SELECT least(CASE WHEN w = 0 THEN 0 ELSE floor((x - lo) / w) END, 19) AS bin, count(*) AS n FROM x, s GROUP BY 1)
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS item, count(*) AS customers, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper FROM customer
UNION ALL SELECT 'segment', c_mktsegment, count(*), NULL, NULL FROM customer GROUP BY c_mktsegment
UNION ALL SELECT 'nation', CAST(c_nationkey AS VARCHAR), count(*), NULL, NULL FROM customer GROUP BY c_nationkey
UNION ALL SELECT 'range', NULL, n, lo, hi FROM s
UNION ALL SELECT 'histogram', CAST(range AS VARCHAR), coalesce(b.n, 0), lo + range * w, lo + (range + 1) * w FROM range(20) CROSS JOIN s LEFT JOIN b ON b.bin = range
"""

RATING_PROFILE_SQL = """
WITH s AS (SELECT min(value) AS lo, (max(value) - min(value)) / 5 AS w FROM events),
r AS (SELECT user_id, CAST(CASE WHEN w = 0 THEN 1 ELSE least(5, floor((value - lo) / w) + 1) END AS INTEGER) AS r FROM events, s WHERE value IS NOT NULL)
SELECT 'all' AS section, CAST(NULL AS BIGINT) AS item, count(*) AS ratings, min(r) AS min_rating, max(r) AS max_rating, avg(r) AS mean_rating FROM r
UNION ALL SELECT 'rating', r, count(*), min(r), max(r), avg(r) FROM r GROUP BY r
UNION ALL SELECT 'user', user_id, count(*), min(r), max(r), avg(r) FROM r GROUP BY user_id
"""


def nation_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly orders and revenue by the customer's region and nation, beside the year before.

    ``year_ratio`` is NULL where the month a year earlier has no revenue.  Unknown customers and
    nations count under NULL names.  Lines are summed up by order before any join; amounts are
    decimals, so sums do not depend on their order.
    """
    price, discount = (F.coalesce(F.col(c).cast("decimal(15,4)"), F.lit(0)) for c in ("l_extendedprice", "l_discount"))
    sold = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(price * (1 - discount)).alias("revenue"))
    dated = orders.where("o_orderdate is not null").select("o_orderkey", "o_custkey", F.to_date(F.trunc("o_orderdate", "month")).alias("month"))
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
    places = places.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
    buyers = customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey").join(places, "c_nationkey", "left").drop("c_nationkey")
    by_order = sold.join(dated, "o_orderkey").join(buyers, "o_custkey", "left").groupBy("region", "nation", "month", "o_orderkey").agg(F.sum("revenue").alias("revenue"))
    months = by_order.groupBy("region", "nation", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("double").alias("revenue"))
    year = months.select(F.col("region").alias("r"), F.col("nation").alias("n"), F.add_months("month", 12).alias("m"), F.col("revenue").alias("before"))
    same = F.col("region").eqNullSafe(F.col("r")) & F.col("nation").eqNullSafe(F.col("n")) & (F.col("month") == F.col("m"))
    ratio = F.when(F.col("before") != 0, F.col("revenue") / F.col("before"))
    return months.join(year, same, "left").select("region", "nation", "month", "orders", "revenue", ratio.alias("year_ratio"))


def nation_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return nation_sales(*(_t(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region")))


NATION_SALES_SQL = """
WITH l AS (
  SELECT r_name AS region, n_name AS nation, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_orderkey,
    coalesce(CAST(l_extendedprice AS DECIMAL(15,4)), 0) * (1 - coalesce(CAST(l_discount AS DECIMAL(15,4)), 0)) AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey WHERE o_orderdate IS NOT NULL),
m AS (SELECT region, nation, month, count(DISTINCT o_orderkey) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue FROM l GROUP BY ALL)
SELECT m.*, m.revenue / nullif(b.revenue, 0) AS year_ratio FROM m LEFT JOIN m b ON m.region IS NOT DISTINCT FROM b.region
  AND m.nation IS NOT DISTINCT FROM b.nation AND m.month = b.month + INTERVAL 12 MONTH
"""
