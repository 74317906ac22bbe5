"""Landing-zone text jobs over ``log_lines`` (file_path, line_no, line).

The landing zone holds web access logs, fixed-width weather records, ragged phone
traffic lines and graph adjacency lists, told apart by path prefix.  Every job here is a
single pass of native column expressions (split, substring, regex) followed at most by
one aggregation with map-side partial results, so each one scans the lines once and
shuffles only aggregated rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventworks.functions.text import as_bigint, as_int, is_integer_text, space_fields, stamp_message
from eventworks.operators.ordered import with_position
from eventworks.session import use_utc, work_dir
from eventworks.sources.files import write_counts
from eventworks.tables import read_table

WEB_PREFIX = "/landing/web/"
NCDC_PREFIX = "/landing/ncdc/"
FLOW_PREFIX = "/landing/flow/"
LINKS_PREFIX = "/landing/links/"
SSSP_PREFIX = "/landing/sssp/"


def under(prefix: str) -> Column:
    return F.col("file_path").startswith(prefix)


def glob_to_regex(pattern: str) -> str:
    """Path glob to an anchored regex: '*' is any run without '/', '?' one such character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def landing_file_scan(lines: DataFrame, glob: str = "/landing/web/*/*.access.log", exclude: str | None = None) -> DataFrame:
    """Lines of files whose path matches ``glob`` in full and not ``exclude`` in full."""
    keep = F.col("file_path").rlike(glob_to_regex(glob))
    if exclude:
        keep = keep & ~F.col("file_path").rlike(f"^(?:{exclude})$")
    return lines.where(keep).select("file_path", "line_no", "line")


# ---------------------------------------------------------------------------- access logs


def filter_short_logs(lines: DataFrame, out_dir: str, min_fields: int = 12) -> DataFrame:
    """Access-log lines with at least ``min_fields`` single-space fields.

    They are written to ``<out_dir>/lines``, and the numbers of kept and dropped lines,
    gathered in the same pass, to ``<out_dir>/counts``.
    """
    web = lines.where(under(WEB_PREFIX)).withColumn("__ok", F.size(space_fields("line")) >= min_fields)
    seen = Observation("short_log_counts")
    web = web.observe(seen, F.count_if(F.col("__ok")).alias("kept"), F.count_if(~F.col("__ok")).alias("dropped"))
    web.where("__ok").select("file_path", "line_no", "line").write.mode("overwrite").parquet(f"{out_dir}/lines")
    write_counts(lines.sparkSession, f"{out_dir}/counts", seen.get)
    return lines.sparkSession.read.parquet(f"{out_dir}/lines")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed fields of each access-log line and whether the line is valid.

    A line with at most 11 tokens is invalid with NULL fields; otherwise valid means the
    status is an integer below 400.  The user agent keeps all of its tokens.
    """
    t = space_fields("line")
    long_enough = F.size(t) > 11

    def field(i: int) -> Column:
        return F.when(long_enough, t[i])

    status = F.when(long_enough, as_int(t[8]))
    return lines.select(
        "file_path",
        "line_no",
        "line",
        field(0).alias("remote_addr"),
        field(1).alias("remote_user"),
        F.when(long_enough, F.regexp_replace(t[3], "^\\[", "")).alias("time_local"),
        field(6).alias("request"),
        status.alias("status"),
        field(9).alias("body_bytes_sent"),
        field(10).alias("http_referer"),
        F.when(long_enough, F.array_join(F.slice(t, 12, F.size(t)), " ")).alias("http_user_agent"),
        F.coalesce(status < 400, F.lit(False)).alias("valid"),
    )


def clean_access_log(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parses access-log lines and writes them once, valid ones apart from invalid ones.

    The cleaned output is ``<out_dir>/lines/valid=true``.  The numbers of both kinds, gathered
    in the same pass, land in ``<out_dir>/counts``.
    """
    parsed = parse_access_log(lines.where(under(WEB_PREFIX)))
    seen = Observation("access_log_counts")
    parsed = parsed.observe(seen, F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"))
    parsed.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/lines")
    write_counts(lines.sparkSession, f"{out_dir}/counts", seen.get)
    return lines.sparkSession.read.schema(parsed.schema).parquet(f"{out_dir}/lines").select(parsed.columns)


def _time_token(t: Column) -> Column:
    return F.regexp_replace(t[3], "^\\[", "")


def log_urls(lines: DataFrame, day: str | None = "05/03/2024") -> DataFrame:
    """Requested URL (token 6) of each access-log line, optionally for one day (dd/MM/yyyy)."""
    t = space_fields("line")
    web = lines.where(under(WEB_PREFIX)).select("file_path", "line_no", t.alias("t")).where(F.size("t") >= 7)
    if day is not None:
        web = web.where(_time_token(F.col("t")).startswith(day))
    return web.select("file_path", "line_no", F.col("t")[6].alias("url"))


def request_time(t: Column) -> Column:
    """Time of a request (UTC) from the fields of its line, or NULL."""
    return F.try_to_timestamp(_time_token(t), F.lit("dd/MM/yyyy:HH:mm:ss"))


def stamp_lines(lines: DataFrame, prefix: str = "preflume:", suffix: str = ":postflume") -> DataFrame:
    """Each line as a message: ``stamped`` with its event time, and ``wrapped`` in fixed text.

    Only access-log lines with a readable time have an event time; ``stamped`` is NULL elsewhere.
    """
    t = space_fields("line")
    time = F.when(under(WEB_PREFIX) & (F.size(t) >= 4), request_time(t))
    return lines.select(
        "file_path", "line_no", F.when(time.isNotNull(), stamp_message("line", ts=time)).alias("stamped"),
        stamp_message("line", prefix=prefix, suffix=suffix).alias("wrapped"),
    )


def hits_by_hour(lines: DataFrame) -> DataFrame:
    """Requests per hour of day over all dates."""
    t = space_fields("line")
    web = lines.where(under(WEB_PREFIX)).select(t.alias("t")).where(F.size("t") >= 4)
    return (
        web.select(F.date_format(request_time(F.col("t")), "HH").alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def referrer_host_buckets(lines: DataFrame, n: int = 8) -> DataFrame:
    """Bucket in [0, n) per line from the referrer's host, so one host shares one bucket.

    Only absolute URLs, those with a scheme, name a host.

    The bucket is a hash of the host alone, so it does not depend on other rows and can
    drive ``repartition`` or ``partitionBy`` for per-host output.
    """
    t = space_fields("line")
    web = lines.where(under(WEB_PREFIX)).select("file_path", "line_no", t.alias("t")).where(F.size("t") > 10)
    referrer = F.regexp_replace(F.col("t")[10], '^"|"$', "")
    absolute = F.try_parse_url(referrer, F.lit("PROTOCOL")).isNotNull()
    host = F.when(absolute, F.lower(F.try_parse_url(referrer, F.lit("HOST"))))
    return (
        web.select("file_path", "line_no", host.alias("host"))
        .where(F.col("host").isNotNull() & (F.col("host") != ""))
        .select("file_path", "line_no", "host", F.pmod(F.xxhash64("host"), F.lit(n)).cast("int").alias("bucket"))
    )


def lines_per_key(lines: DataFrame, sep: str = " ", prefix: str = WEB_PREFIX) -> DataFrame:
    """Key = text before the first ``sep``; count of lines per key."""
    key = F.split(F.col("line"), re.escape(sep), 2)[0]
    return lines.where(under(prefix)).groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------- weather and traffic


def max_temperature(lines: DataFrame) -> DataFrame:
    """Highest valid temperature (tenths of a degree) per year from fixed-width records."""
    year = F.substring("line", 16, 4)
    temp_text = F.substring("line", 88, 5)
    quality = F.substring("line", 93, 1)
    readings = lines.where(under(NCDC_PREFIX) & (F.length("line") >= 93)).select(
        year.alias("year"), as_int(temp_text).alias("temp"), quality.alias("quality")
    )
    valid = (
        is_integer_text("year")
        & F.col("temp").isNotNull()
        & (F.col("temp") != 9999)
        & F.col("quality").isin("0", "1", "4", "5", "9")
    )
    return readings.where(valid).groupBy("year").agg(F.max("temp").alias("max_temperature"))


def _traffic(lines: DataFrame) -> DataFrame:
    f = F.split(F.regexp_replace("line", "\t+$", ""), "\t", -1)
    parsed = lines.where(under(FLOW_PREFIX)).select(f.alias("f"))
    non_negative = "^\\+?[0-9]+$"
    up, down = F.element_at("f", -3), F.element_at("f", -2)
    return parsed.where((F.size("f") >= 6) & up.rlike(non_negative) & down.rlike(non_negative)).select(
        F.col("f")[1].alias("phone"), up.try_cast("bigint").alias("up"), down.try_cast("bigint").alias("down")
    ).where(F.col("up").isNotNull() & F.col("down").isNotNull())


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Upload, download and total bytes per phone; byte fields are read from the row's end."""
    return (
        _traffic(lines)
        .groupBy("phone")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


# Phone-number prefixes and their explicit buckets; every other prefix goes to bucket 4.
PHONE_PREFIX_BUCKETS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_PHONE_BUCKET = 4


def phone_bucket(phone: Column) -> Column:
    prefix = F.substring(phone, 1, 3)
    expr = None
    for p, b in PHONE_PREFIX_BUCKETS.items():
        expr = F.when(prefix == p, F.lit(b)) if expr is None else expr.when(prefix == p, F.lit(b))
    return expr.otherwise(F.lit(OTHER_PHONE_BUCKET)).cast("int")


def phone_prefix_buckets(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Distinct phones of used traffic lines with their prefix bucket; one output per bucket."""
    phones = _traffic(lines).select("phone").distinct().withColumn("bucket", phone_bucket(F.col("phone")))
    if out_dir is None:
        return phones
    phones.write.mode("overwrite").partitionBy("bucket").parquet(out_dir)
    return lines.sparkSession.read.parquet(out_dir).select("phone", F.col("bucket").cast("int"))


# ---------------------------------------------------------------------------- line layout


def chunk_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """Work unit of each line: (position in its file - 1) div n, so chunks never span files."""
    positioned = with_position(
        lines.select("file_path", "line_no"), "file_path", [F.col("line_no")], F.floor(F.col("line_no") / 65536)
    )
    return positioned.select("file_path", "line_no", F.floor((F.col("position") - 1) / n).cast("bigint").alias("chunk"))


# ---------------------------------------------------------------------------- event headers


def classify_events(lines: DataFrame, static: dict[str, str] | None = None) -> DataFrame:
    """Headers for each line as an event: static entries plus type letter or number.

    The type comes from the body's first character, bounds included (a-z, A-Z, 0-9); any
    other first character, or an empty body, gives no type entry.
    """
    static = static if static is not None else {"source": "landing"}
    first = F.substring("line", 1, 1)
    base = F.create_map(*[x for kv in static.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if static else F.create_map().cast("map<string,string>")
    typed = (
        F.when(first.rlike("^[A-Za-z]$"), F.create_map(F.lit("type"), F.lit("letter")))
        .when(first.rlike("^[0-9]$"), F.create_map(F.lit("type"), F.lit("number")))
        .otherwise(F.create_map().cast("map<string,string>"))
    )
    return lines.select("file_path", "line_no", F.map_concat(base, typed).alias("headers"), F.col("line").alias("body"))


def route_events(
    events: DataFrame,
    mode: str = "multiplexing",
    mapping: dict[str, str] | None = None,
    default: str = "other",
    destinations: list[str] | None = None,
    header: str = "type",
) -> DataFrame:
    """Destination per event: by header value (multiplexing) or every destination (replicating)."""
    mapping = mapping if mapping is not None else {"letter": "letters", "number": "numbers"}
    destinations = destinations if destinations is not None else ["letters", "numbers", "other"]
    if mode == "replicating":
        dest = F.explode(F.array(*[F.lit(d) for d in destinations]))
    else:
        value = F.col("headers")[header]
        dest = F.lit(default)
        for k, d in reversed(list(mapping.items())):
            dest = F.when(value == k, F.lit(d)).otherwise(dest)
    return events.select(dest.alias("destination"), "file_path", "line_no", "body")


def write_routes(routed: DataFrame, out_dir: str) -> DataFrame:
    """Writes each destination to its own folder and reads all of them back."""
    routed.write.mode("overwrite").partitionBy("destination").parquet(out_dir)
    return routed.sparkSession.read.parquet(out_dir).select("destination", "file_path", "line_no", "body")


# ---------------------------------------------------------------------------- graphs


def adjacency_to_edges(lines: DataFrame) -> DataFrame:
    """Edge table (graph, src, dst, weight) from the links and weighted adjacency lines."""
    links = lines.where(under(LINKS_PREFIX)).select(F.split("line", ",", -1).alias("f"))
    links = links.select(
        as_bigint(F.trim(F.col("f")[0])).alias("src"),
        F.explode(F.slice("f", 2, F.greatest(F.size("f") - 1, F.lit(0)))).alias("item"),
    ).select(
        F.lit("links").alias("graph"), "src", as_bigint(F.trim("item")).alias("dst"), F.lit(None).cast("bigint").alias("weight")
    )
    sssp = lines.where(under(SSSP_PREFIX)).select(F.split("line", ",", 2).alias("f"))
    items = sssp.select(
        as_bigint(F.trim(F.col("f")[0])).alias("src"),
        F.explode(F.split(F.coalesce(F.try_element_at("f", F.lit(2)), F.lit("")), ";", -1)).alias("item"),
    ).select("src", F.split(F.trim("item"), ":", -1).alias("p"))
    sssp_edges = items.where(F.size("p") == 2).select(
        F.lit("sssp").alias("graph"),
        "src",
        as_bigint(F.trim(F.col("p")[0])).alias("dst"),
        as_bigint(F.trim(F.col("p")[1])).alias("weight"),
    ).where(F.col("weight").isNotNull())
    edges = links.unionByName(sssp_edges)
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def graph_vertex_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Distinct vertex ids that have a line of their own under ``prefix``."""
    return (
        lines.where(under(prefix))
        .select(as_bigint(F.trim(F.split("line", ",", 2)[0])).alias("vertex"))
        .where(F.col("vertex").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------------------- runners


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "log_lines")


def landing_file_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_file_scan(_lines(spark, data_dir))


def filter_short_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_short_logs(_lines(spark, data_dir), work_dir(spark, "short_logs"))


def clean_access_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_access_log(_lines(spark, data_dir), work_dir(spark, "clean_access_log"))


def stamp_message_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines as messages with their event time in front, and wrapped in fixed text."""
    return stamp_lines(_lines(spark, data_dir))


def log_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_urls(_lines(spark, data_dir), day="05/03/2024")


def hits_by_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits_by_hour(_lines(spark, data_dir))


def referrer_host_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrer_host_buckets(_lines(spark, data_dir))


def lines_per_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_per_key(_lines(spark, data_dir))


def max_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_temperature(_lines(spark, data_dir))


def traffic_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_totals(_lines(spark, data_dir))


def phone_prefix_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return phone_prefix_buckets(_lines(spark, data_dir), work_dir(spark, "phone_buckets"))


def chunk_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_lines(_lines(spark, data_dir))


def classify_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_events(_lines(spark, data_dir))


def route_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = route_events(classify_events(_lines(spark, data_dir)))
    return write_routes(routed, work_dir(spark, "route_events"))


def adjacency_to_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_to_edges(_lines(spark, data_dir))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Access-log tokens: trailing spaces removed, split at single spaces, empty line = no tokens.
_TOKENS_SQL = "CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END"

LANDING_FILE_SCAN_SQL = """
SELECT file_path, line_no, line FROM log_lines
WHERE regexp_full_match(file_path, '/landing/web/[^/]*/[^/]*\\.access\\.log')
"""

FILTER_SHORT_LOGS_SQL = f"""
SELECT file_path, line_no, line FROM log_lines
WHERE starts_with(file_path, '/landing/web/') AND len({_TOKENS_SQL}) >= 12
"""

CLEAN_ACCESS_LOG_SQL = f"""
WITH t AS (SELECT file_path, line_no, line, {_TOKENS_SQL} AS t FROM log_lines WHERE starts_with(file_path, '/landing/web/')),
p AS (
  SELECT file_path, line_no, line, len(t) > 11 AS ok, t,
    CASE WHEN len(t) > 11 AND regexp_full_match(t[9], '[+-]?[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS status
  FROM t)
SELECT file_path, line_no, line,
  CASE WHEN ok THEN t[1] END AS remote_addr, CASE WHEN ok THEN t[2] END AS remote_user,
  CASE WHEN ok THEN regexp_replace(t[4], '^\\[', '') END AS time_local, CASE WHEN ok THEN t[7] END AS request,
  status, CASE WHEN ok THEN t[10] END AS body_bytes_sent, CASE WHEN ok THEN t[11] END AS http_referer,
  CASE WHEN ok THEN array_to_string(t[12:], ' ') END AS http_user_agent,
  coalesce(status < 400, false) AS valid
FROM p
"""

LOG_URLS_SQL = f"""
WITH t AS (SELECT file_path, line_no, {_TOKENS_SQL} AS t FROM log_lines WHERE starts_with(file_path, '/landing/web/'))
SELECT file_path, line_no, t[7] AS url FROM t
WHERE len(t) >= 7 AND starts_with(regexp_replace(t[4], '^\\[', ''), '05/03/2024')
"""

HITS_BY_HOUR_SQL = f"""
WITH t AS (SELECT {_TOKENS_SQL} AS t FROM log_lines WHERE starts_with(file_path, '/landing/web/')),
h AS (SELECT strftime(try_strptime(regexp_replace(t[4], '^\\[', ''), '%d/%m/%Y:%H:%M:%S'), '%H') AS hour FROM t WHERE len(t) >= 4)
SELECT hour, count(*) AS hits FROM h WHERE hour IS NOT NULL GROUP BY hour
"""

LINES_PER_KEY_SQL = """
SELECT CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, 1, strpos(line, ' ') - 1) END AS key, count(*) AS lines
FROM log_lines WHERE starts_with(file_path, '/landing/web/') GROUP BY 1
"""

MAX_TEMPERATURE_SQL = """
WITH r AS (
  SELECT substr(line, 16, 4) AS year, substr(line, 88, 5) AS tt, substr(line, 93, 1) AS q
  FROM log_lines WHERE starts_with(file_path, '/landing/ncdc/') AND length(line) >= 93)
SELECT year, max(CAST(tt AS INTEGER)) AS max_temperature FROM r
WHERE regexp_full_match(year, '[+-]?[0-9]+') AND regexp_full_match(tt, '[+-]?[0-9]+')
  AND CAST(tt AS INTEGER) <> 9999 AND q IN ('0', '1', '4', '5', '9')
GROUP BY year
"""

_TRAFFIC_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM log_lines
           WHERE starts_with(file_path, '/landing/flow/'))
SELECT f[2] AS phone, CAST(f[len(f) - 2] AS BIGINT) AS up, CAST(f[len(f) - 1] AS BIGINT) AS down FROM f
WHERE len(f) >= 6 AND regexp_full_match(f[len(f) - 2], '\\+?[0-9]+') AND regexp_full_match(f[len(f) - 1], '\\+?[0-9]+')
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT phone, sum(up) AS up, sum(down) AS down, sum(up) + sum(down) AS total FROM ({_TRAFFIC_SQL}) GROUP BY phone
"""

PHONE_PREFIX_BUCKETS_SQL = f"""
SELECT DISTINCT phone, CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
  WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS bucket FROM ({_TRAFFIC_SQL})
"""

CHUNK_LINES_SQL = """
SELECT file_path, line_no, (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1) // 3 AS chunk FROM log_lines
"""

ROUTE_EVENTS_SQL = """
SELECT CASE WHEN regexp_full_match(substr(line, 1, 1), '[A-Za-z]') THEN 'letters'
            WHEN regexp_full_match(substr(line, 1, 1), '[0-9]') THEN 'numbers' ELSE 'other' END AS destination,
       file_path, line_no, line AS body
FROM log_lines
"""

ADJACENCY_TO_EDGES_SQL = """
WITH l AS (SELECT string_split(line, ',') AS f FROM log_lines WHERE starts_with(file_path, '/landing/links/')),
le AS (SELECT 'links' AS graph, CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS src,
              unnest(f[2:]) AS item FROM l),
s AS (SELECT trim(CASE WHEN strpos(line, ',') = 0 THEN line ELSE substr(line, 1, strpos(line, ',') - 1) END) AS v,
             CASE WHEN strpos(line, ',') = 0 THEN '' ELSE substr(line, strpos(line, ',') + 1) END AS rest
      FROM log_lines WHERE starts_with(file_path, '/landing/sssp/')),
si AS (SELECT CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS src,
              string_split(trim(unnest(string_split(rest, ';'))), ':') AS p FROM s)
SELECT graph, src, CASE WHEN regexp_full_match(trim(item), '[+-]?[0-9]+') THEN TRY_CAST(trim(item) AS BIGINT) END AS dst,
       CAST(NULL AS BIGINT) AS weight FROM le
WHERE src IS NOT NULL AND regexp_full_match(trim(item), '[+-]?[0-9]+') AND TRY_CAST(trim(item) AS BIGINT) IS NOT NULL
UNION ALL
SELECT 'sssp', src, TRY_CAST(trim(p[1]) AS BIGINT), TRY_CAST(trim(p[2]) AS BIGINT) FROM si
WHERE src IS NOT NULL AND len(p) = 2 AND regexp_full_match(trim(p[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+')
  AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(p[2]) AS BIGINT) IS NOT NULL
"""

STAMP_MESSAGE_SQL = """
WITH t AS (SELECT *, CASE WHEN starts_with(file_path, '/landing/web/') THEN
             try_strptime(regexp_replace(string_split(rtrim(line, ' '), ' ')[4], '^\\[', ''), '%d/%m/%Y:%H:%M:%S') END AS stamp FROM log_lines)
SELECT file_path, line_no, CAST(epoch_ms(stamp) AS VARCHAR) || '-' || line AS stamped, 'preflume:' || line || ':postflume' AS wrapped FROM t
"""


def site_daily_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """One row per day: requests, visitors, errors, bytes, busiest hour and most requested page.

    All lines are written once to ``<out_dir>``: requests under ``accepted=true``, a table
    partitioned by day, and rejected lines unchanged under ``accepted=false``, with a ``reason``.
    The report reads the requests back and aggregates to hours, visitors and pages before
    anything is gathered by day, so a busy day is shared by many tasks.
    """
    parsed = parse_access_log(lines.where(under(WEB_PREFIX)))
    time = F.try_to_timestamp("time_local", F.lit("dd/MM/yyyy:HH:mm:ss"))
    reason = F.when(F.col("time_local").isNull(), "too few fields").when(F.col("status").isNull(), "status is no integer").when(time.isNull(), "unreadable time")
    sent = F.greatest(F.coalesce(as_bigint("body_bytes_sent"), F.lit(0)), F.lit(0))
    told = parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).select(
        "file_path", "line_no", "line", "reason", "remote_addr", "status", F.hour(time).alias("hour"), sent.alias("bytes"),
        F.substring_index("request", "?", 1).alias("page"), "accepted", F.when(F.col("accepted"), F.to_date(time)).alias("day"),
    )
    told.write.partitionBy("accepted", "day").parquet(out_dir)
    requests = lines.sparkSession.read.schema(told.schema).parquet(out_dir).where("accepted")

    hours = requests.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 400).alias("errors"), F.sum("bytes").alias("bytes"))
    days = hours.groupBy("day").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"),
        F.min(F.struct(-F.col("n"), "hour"))["hour"].alias("busiest_hour"),
    )
    visitors = requests.select("day", "remote_addr").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))
    pages = requests.where("status < 400").groupBy("day", "page").agg(F.count(F.lit(1)).alias("hits"))
    top = pages.groupBy("day").agg(F.min(F.struct((-F.col("hits")).alias("less"), "page")).alias("top"))
    return days.join(visitors, "day").join(top, "day", "left").select(
        "day", "requests", "visitors", "errors", "bytes", "busiest_hour", F.col("top.page").alias("top_page"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_hits"),
    )


def site_daily_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_daily_report(_lines(spark, data_dir), work_dir(spark, "site-report"))


SITE_DAILY_REPORT_SQL = f"""
WITH p AS (
  SELECT remote_addr, status, try_strptime(time_local, '%d/%m/%Y:%H:%M:%S') AS time, split_part(request, '?', 1) AS page,
    CASE WHEN regexp_full_match(body_bytes_sent, '[+-]?[0-9]+') THEN greatest(coalesce(TRY_CAST(body_bytes_sent AS BIGINT), 0), 0) ELSE 0 END AS bytes
  FROM ({CLEAN_ACCESS_LOG_SQL}) WHERE status IS NOT NULL),
r AS (SELECT *, CAST(time AS DATE) AS day, CAST(hour(time) AS INTEGER) AS hour FROM p WHERE time IS NOT NULL),
h AS (SELECT day, hour, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, hour) AS place FROM r GROUP BY day, hour),
g AS (SELECT day, page, count(*) AS hits, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, page) AS place FROM r WHERE status < 400 GROUP BY day, page)
SELECT r.day, count(*) AS requests, count(DISTINCT remote_addr) AS visitors, count(*) FILTER (status >= 400) AS errors,
  CAST(sum(bytes) AS BIGINT) AS bytes, any_value(h.hour) AS busiest_hour, any_value(g.page) AS top_page, coalesce(any_value(g.hits), 0) AS top_hits
FROM r JOIN h ON h.day = r.day AND h.place = 1 LEFT JOIN g ON g.day = r.day AND g.place = 1 GROUP BY r.day
"""
