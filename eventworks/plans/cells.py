"""Versioned wide-column cells built from the profile change log.

A cell is (row_key, family, qualifier) with versions (version_ts, seq) and a value.  A
delete becomes a tombstone (qualifier and value NULL) that hides every cell version of its
row at or before its own time.  The cell table is an ordinary DataFrame: scans, version
lookups, deletes and copies are filters, semi/anti joins and per-cell aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.plans.changes import normalized_changes
from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table

FAMILY = "info"
CELL_COLUMNS = ["row_key", "family", "qualifier", "version_ts", "seq", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]


def changes_to_cells(changes: DataFrame, family: str = FAMILY, columns: Sequence[str] = ("name", "sex")) -> DataFrame:
    """One cell per non-NULL column value of each r/c/u change; one tombstone per delete."""
    norm = normalized_changes(changes)
    values = F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in columns])
    puts = norm.where(F.col("op") != "d").select(
        F.col("id").cast("string").alias("row_key"), "ts_ms", "seq", F.explode(values).alias("cell")
    ).where(F.col("cell.v").isNotNull())
    puts = puts.select(
        "row_key", F.lit(family).alias("family"), F.col("cell.q").alias("qualifier"),
        F.col("ts_ms").alias("version_ts"), "seq", F.col("cell.v").alias("value"),
    )
    tombs = norm.where(F.col("op") == "d").select(
        F.col("id").cast("string").alias("row_key"), F.lit(family).alias("family"),
        F.lit(None).cast("string").alias("qualifier"), F.col("ts_ms").alias("version_ts"), "seq",
        F.lit(None).cast("string").alias("value"),
    )
    return puts.unionByName(tombs)


def visible_cells(cells: DataFrame) -> DataFrame:
    """Cell versions not hidden by a tombstone of their row at or after their time."""
    tombs = cells.where(F.col("qualifier").isNull()).groupBy("row_key").agg(F.max("version_ts").alias("__tomb"))
    live = cells.where(F.col("qualifier").isNotNull())
    return live.join(tombs, "row_key", "left").where(
        F.col("__tomb").isNull() | (F.col("version_ts") > F.col("__tomb"))
    ).select(*CELL_COLUMNS)


def _select(cells: DataFrame, start: str | None, stop: str | None, rows: Sequence[str] | None, qualifiers: Sequence[str] | None) -> DataFrame:
    if start is not None:
        cells = cells.where(F.col("row_key") >= start)
    if stop is not None:
        cells = cells.where(F.col("row_key") < stop)
    if rows is not None:
        cells = cells.where(F.col("row_key").isin(list(rows)))
    if qualifiers is not None:
        cells = cells.where(F.col("qualifier").isin(list(qualifiers)))
    return cells


def scan_cells(
    cells: DataFrame,
    start: str | None = None,
    stop: str | None = None,
    rows: Sequence[str] | None = None,
    qualifiers: Sequence[str] | None = None,
) -> DataFrame:
    """Newest visible version of each selected cell (row range is byte order, stop exclusive)."""
    chosen = _select(visible_cells(cells), start, stop, rows, qualifiers)
    newest = chosen.groupBy(*CELL_KEY).agg(F.max(F.struct("version_ts", "seq", "value")).alias("v"))
    return newest.select(*CELL_KEY, "v.version_ts", "v.value")


def cell_versions(cells: DataFrame, n: int = 3, at: int | None = None) -> DataFrame:
    """Newest n visible versions of each cell, or the one current at ``at`` (version 1 = newest)."""
    chosen = visible_cells(cells)
    if at is not None:
        chosen = chosen.where(F.col("version_ts") <= at)
        n = 1
    w = Window.partitionBy(*CELL_KEY).orderBy(F.desc("version_ts"), F.desc("seq"))
    ranked = chosen.withColumn("version", F.row_number().over(w).cast("int"))
    # The filter on the row number lets Spark keep only n rows per cell before shuffling.
    return ranked.where(F.col("version") <= n).select(*CELL_KEY, "version", "version_ts", "value")


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Removes visible cell versions by delete scope.

    ``deletes`` has (row_key, scope, family, qualifier) with scope ``row`` (every cell of
    the row), ``family``, ``column`` (every version of one qualifier) or ``newest`` (only
    the newest version of one qualifier).
    """
    live = visible_cells(cells)
    rows = deletes.where(F.col("scope") == "row").select("row_key").distinct()
    fams = deletes.where(F.col("scope") == "family").select("row_key", "family").distinct()
    cols = deletes.where(F.col("scope") == "column").select("row_key", "family", "qualifier").distinct()
    newest_keys = deletes.where(F.col("scope") == "newest").select("row_key", "family", "qualifier").distinct()
    newest = (
        live.join(newest_keys, CELL_KEY, "left_semi")
        .groupBy(*CELL_KEY)
        .agg(F.max(F.struct("version_ts", "seq")).alias("v"))
        .select(*CELL_KEY, "v.version_ts", "v.seq")
    )
    out = live.join(rows, "row_key", "left_anti")
    out = out.join(fams, ["row_key", "family"], "left_anti")
    out = out.join(cols, CELL_KEY, "left_anti")
    out = out.join(newest, [*CELL_KEY, "version_ts", "seq"], "left_anti")
    return out.select(*CELL_COLUMNS)


def deletes_by_last_digit(cells: DataFrame) -> DataFrame:
    """Delete list derived from the cells' row keys: ids ending in 0 delete the row, 1 the
    family, 2 the ``sex`` column and 3 the newest ``name`` version."""
    keys = visible_cells(cells).select("row_key").distinct()
    last = F.substring("row_key", -1, 1)
    scope = F.when(last == "0", "row").when(last == "1", "family").when(last == "2", "column").when(last == "3", "newest")
    qualifier = F.when(last == "2", "sex").when(last == "3", "name")
    return keys.select("row_key", scope.alias("scope"), F.lit(FAMILY).alias("family"), qualifier.alias("qualifier")).where(
        F.col("scope").isNotNull()
    )


def copy_cells(cells: DataFrame, target_dir: str, family: str = FAMILY, qualifiers: Sequence[str] = ("name", "sex")) -> DataFrame:
    """Copies all visible versions of the requested columns to a separate table, read back."""
    chosen = visible_cells(cells).where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))
    chosen.write.mode("overwrite").parquet(target_dir)
    return cells.sparkSession.read.parquet(target_dir).select(*CELL_COLUMNS)


# ---------------------------------------------------------------------------- runners


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return changes_to_cells(read_table(spark, data_dir, "profile_changes"))


def changes_to_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir)


def scan_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_cells(_cells(spark, data_dir))


def cell_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_versions(_cells(spark, data_dir), n=3)


def delete_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    return delete_cells(cells, deletes_by_last_digit(cells))


def copy_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return copy_cells(_cells(spark, data_dir), work_dir(spark, "copied_cells"))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

CHANGES_TO_CELLS_SQL = """
WITH n AS (SELECT DISTINCT ON (seq) seq, lower(trim(op)) AS op, id, name, sex, ts_ms FROM profile_changes
           WHERE lower(trim(op)) IN ('r', 'c', 'u', 'd'))
SELECT CAST(id AS VARCHAR) AS row_key, 'info' AS family, 'name' AS qualifier, ts_ms AS version_ts, seq, name AS value
FROM n WHERE op <> 'd' AND name IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR), 'info', 'sex', ts_ms, seq, sex FROM n WHERE op <> 'd' AND sex IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR), 'info', NULL, ts_ms, seq, NULL FROM n WHERE op = 'd'
"""

_VISIBLE_SQL = f"""
WITH cells AS ({CHANGES_TO_CELLS_SQL}),
t AS (SELECT row_key, max(version_ts) AS tomb FROM cells WHERE qualifier IS NULL GROUP BY 1),
vis AS (SELECT c.* FROM cells c LEFT JOIN t USING (row_key) WHERE c.qualifier IS NOT NULL AND (t.tomb IS NULL OR c.version_ts > t.tomb))
"""

SCAN_CELLS_SQL = _VISIBLE_SQL + """
SELECT row_key, family, qualifier, version_ts, value FROM vis
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC, seq DESC) = 1
"""

CELL_VERSIONS_SQL = _VISIBLE_SQL + """
SELECT row_key, family, qualifier, CAST(v AS INTEGER) AS version, version_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC, seq DESC) AS v FROM vis)
WHERE v <= 3
"""

DELETE_CELLS_SQL = _VISIBLE_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version_ts DESC, seq DESC) AS v FROM vis)
SELECT row_key, family, qualifier, version_ts, seq, value FROM r
WHERE NOT (right(row_key, 1) = '0')
  AND NOT (right(row_key, 1) = '1' AND family = 'info')
  AND NOT (right(row_key, 1) = '2' AND qualifier = 'sex')
  AND NOT (right(row_key, 1) = '3' AND qualifier = 'name' AND v = 1)
"""

COPY_CELLS_SQL = _VISIBLE_SQL + """
SELECT row_key, family, qualifier, version_ts, seq, value FROM vis WHERE family = 'info' AND qualifier IN ('name', 'sex')
"""
