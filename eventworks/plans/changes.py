"""Change-log jobs over ``profile_changes`` (seq, op, id, name, sex, ts_ms).

The log holds a snapshot (op ``r``) followed by inserts, updates and deletes of a
profile table keyed by ``id``.  Rows with the same ``seq`` are redelivered copies of one
change; ``op`` is normalised by trimming and lower-casing.  The current state of a key is
decided by its change with the highest ``seq`` alone, so arrival order never matters and
replaying changes is harmless.

Every job here is one aggregate per key (the maximum ``seq`` wins), computed with
partial aggregation; nothing needs the whole history of one key in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_next, with_position, with_previous
from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table

KNOWN_OPS = ["r", "c", "u", "d"]
CHANGE_COLUMNS = ["seq", "op", "id", "name", "sex", "ts_ms"]


def recognised_changes(changes: DataFrame) -> DataFrame:
    """Changes with a recognised, normalised op; redelivered copies stay."""
    norm = changes.select(*[F.lower(F.trim("op")).alias("op") if c == "op" else F.col(c) for c in CHANGE_COLUMNS])
    return norm.where(F.col("op").isin(KNOWN_OPS))


def normalized_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` with a recognised, normalised op."""
    return recognised_changes(changes).dropDuplicates(["seq"])


def _change() -> Column:
    return F.struct("seq", "op", "name", "sex", "ts_ms")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest seq per id, deletes included as tombstones."""
    # Copies of a change don't alter the maximum.
    latest = recognised_changes(changes).groupBy("id").agg(F.max(_change()).alias("c"))
    return latest.select("c.seq", "c.op", "id", "c.name", "c.sex", "c.ts_ms")


def current_state(latest: DataFrame) -> DataFrame:
    """Live rows of a latest-change table: tombstoned ids are absent."""
    return latest.where(F.col("op") != "d").select(
        "id", "name", "sex", F.col("seq").alias("last_seq"), F.col("ts_ms").alias("updated_ms")
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Current profile table from its snapshot and change log."""
    return current_state(latest_changes(changes))


def snapshot_diff(changes: DataFrame, before_ms: int) -> DataFrame:
    """Inserts, updates and deletes between the table as of ``before_ms`` and now.

    Both states of an id come from one pass over its changes.
    """
    states = recognised_changes(changes).groupBy("id").agg(F.max(F.when(F.col("ts_ms") < before_ms, _change())).alias("old"), F.max(_change()).alias("new"))
    was, is_now = F.coalesce(F.col("old.op") != "d", F.lit(False)), F.col("new.op") != "d"
    same = F.col("old.name").eqNullSafe(F.col("new.name")) & F.col("old.sex").eqNullSafe(F.col("new.sex"))
    change = F.when(is_now & ~was, "insert").when(was & ~is_now, "delete").when(was & is_now & ~same, "update")
    return states.select(
        "id", change.alias("change"),
        *[F.when(there, F.col(f"{state}.{c}")).alias(f"{state}_{c}") for state, there in (("old", was), ("new", is_now)) for c in ("name", "sex")],
    ).where(F.col("change").isNotNull())


def profile_history(changes: DataFrame, part_width: int = 1 << 16) -> DataFrame:
    """Every version of a profile with the time it was valid.

    A change starts a version unless the id has a current one with the same name and sex;
    the next version or a delete ends it.  An id's changes are taken in ``seq`` order, in
    parts of ``part_width`` numbers, so an id with very many changes is spread over tasks.
    """
    order, part = [F.col("seq")], F.floor(F.col("seq") / part_width)
    rows = with_previous(normalized_changes(changes), "id", order, part, ["op", "name", "sex"])
    held = F.coalesce(F.col("prev_op") != "d", F.lit(False))
    same = held & F.col("name").eqNullSafe(F.col("prev_name")) & F.col("sex").eqNullSafe(F.col("prev_sex"))
    bounds = rows.where((F.col("op") == "d") | ~same).select(*CHANGE_COLUMNS)
    versions = with_next(bounds, "id", order, part, ["ts_ms"]).where(F.col("op") != "d")
    return with_position(versions, "id", order, part, name="version").select(
        "id", "version", "name", "sex", F.col("seq").alias("start_seq"),
        F.timestamp_millis("ts_ms").alias("valid_from"), F.timestamp_millis("next_ts_ms").alias("valid_to"),
    )


def compact_changes(changes: DataFrame, out_dir: str, files: int | None = None) -> DataFrame:
    """Latest change per id, tombstones kept, written to a new location in few files.

    The source is only read.  Output files are sized by ``files`` (default: let adaptive
    execution coalesce the shuffle partitions).
    """
    latest = latest_changes(changes)
    if files is not None:
        latest = latest.repartition(files, "id")
    latest.write.mode("overwrite").parquet(out_dir)
    return changes.sparkSession.read.parquet(out_dir).select(*CHANGE_COLUMNS)


def read_changes(changes: DataFrame, startup: str = "initial", position: int | None = None) -> DataFrame:
    """Typed change feed from a starting position.

    ``startup`` is ``initial`` (everything), ``earliest`` (all but snapshot rows),
    ``latest`` (nothing already present), ``offset`` (seq >= position) or ``timestamp``
    (ts_ms >= position, epoch millis).
    """
    feed = normalized_changes(changes)
    if startup == "earliest":
        feed = feed.where(F.col("op") != "r")
    elif startup == "latest":
        feed = feed.where(F.lit(False))
    elif startup == "offset":
        feed = feed.where(F.col("seq") >= F.lit(position))
    elif startup == "timestamp":
        feed = feed.where(F.col("ts_ms") >= F.lit(position))
    elif startup != "initial":
        raise ValueError(f"unknown startup mode {startup!r}")
    return feed.select(*CHANGE_COLUMNS, F.timestamp_millis("ts_ms").alias("event_time"))


# ---------------------------------------------------------------------------- runners

SNAPSHOT_CUT_MS = 1710460800000  # 2024-03-15 00:00 UTC


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "profile_changes")


def apply_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_changes(_changes(spark, data_dir))


def snapshot_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_diff(_changes(spark, data_dir), SNAPSHOT_CUT_MS)


def profile_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all profiles, current ones without an end."""
    return profile_history(_changes(spark, data_dir))


def compact_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_changes(_changes(spark, data_dir), work_dir(spark, "compacted_changes"))


def read_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(_changes(spark, data_dir), "initial")


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

_LATEST_SQL = """
WITH n AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, id, name, sex, ts_ms FROM profile_changes
           WHERE lower(trim(op)) IN ('r', 'c', 'u', 'd') {where}),
l AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
"""

APPLY_CHANGES_SQL = _LATEST_SQL.format(where="") + """
SELECT id, name, sex, seq AS last_seq, ts_ms AS updated_ms FROM l WHERE op <> 'd'
"""

COMPACT_CHANGES_SQL = _LATEST_SQL.format(where="") + """
SELECT seq, op, id, name, sex, ts_ms FROM l
"""

SNAPSHOT_DIFF_SQL = """
WITH n AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, id, name, sex, ts_ms FROM profile_changes
           WHERE lower(trim(op)) IN ('r', 'c', 'u', 'd')),
o AS (SELECT * FROM n WHERE ts_ms < 1710460800000 QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
w AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
os AS (SELECT * FROM o WHERE op <> 'd'), ns AS (SELECT * FROM w WHERE op <> 'd')
SELECT coalesce(os.id, ns.id) AS id,
  CASE WHEN os.id IS NULL THEN 'insert' WHEN ns.id IS NULL THEN 'delete' ELSE 'update' END AS change,
  os.name AS old_name, os.sex AS old_sex, ns.name AS new_name, ns.sex AS new_sex
FROM os FULL JOIN ns ON os.id = ns.id
WHERE os.id IS NULL OR ns.id IS NULL OR os.name IS DISTINCT FROM ns.name OR os.sex IS DISTINCT FROM ns.sex
"""

READ_CHANGES_SQL = """
SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, id, name, sex, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
FROM profile_changes WHERE lower(trim(op)) IN ('r', 'c', 'u', 'd')
"""

PROFILE_HISTORY_SQL = """
WITH n AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, id, name, sex, ts_ms FROM profile_changes
           WHERE lower(trim(op)) IN ('r', 'c', 'u', 'd')),
p AS (SELECT *, lag(op) OVER w AS po, lag(name) OVER w AS pn, lag(sex) OVER w AS ps FROM n WINDOW w AS (PARTITION BY id ORDER BY seq)),
b AS (SELECT * FROM p WHERE op = 'd' OR po IS NULL OR po = 'd' OR name IS DISTINCT FROM pn OR sex IS DISTINCT FROM ps),
e AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY seq) AS until FROM b)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS version, name, sex, seq AS start_seq,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM e WHERE op <> 'd'
"""
