"""Catalog operations: namespaces, tables, positional inserts and partition overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _ok(spark: SparkSession, sql: str) -> str:
    spark.sql(sql)
    return "ok"


def manage_table_script(spark: SparkSession, source: DataFrame, namespace: str, table: str, partition_by: str, location: str) -> list[tuple[int, str]]:
    """Create a namespace and a partitioned table filled from ``source``; test, list and
    drop them, where dropping a non-empty namespace without cascade is refused."""
    full = f"{namespace}.{table}"
    view = f"__manage_source_{table}"
    source.createOrReplaceTempView(view)
    results: list[tuple[int, str]] = []
    results.append((1, _ok(spark, f"CREATE NAMESPACE IF NOT EXISTS {namespace}")))
    results.append((2, _ok(
        spark,
        f"CREATE TABLE {full} USING parquet PARTITIONED BY ({partition_by}) LOCATION '{location}' AS SELECT * FROM {view}",
    )))
    results.append((3, str(spark.catalog.tableExists(full)).lower()))
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    results.append((4, ",".join(names)))
    try:
        spark.sql(f"DROP NAMESPACE {namespace} RESTRICT")
        results.append((5, "ok"))
    except AnalysisException:
        results.append((5, "refused"))
    results.append((6, _ok(spark, f"DROP TABLE {full}")))
    results.append((7, _ok(spark, f"DROP NAMESPACE {namespace}")))
    results.append((8, str(spark.catalog.databaseExists(namespace)).lower()))
    spark.catalog.dropTempView(view)
    return results


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Appends (or overwrites) rows into an existing table matching columns by position."""
    df.write.insertInto(table, overwrite=overwrite)


def overwrite_partitions(spark: SparkSession, table: str, query: str, static: dict[str, str] | None = None) -> None:
    """INSERT OVERWRITE into a partitioned table.

    With ``static`` the named partition is replaced; otherwise only the partitions present
    in the query's rows are replaced (dynamic mode), all others stay.
    """
    if static:
        spec = ", ".join(f"{k} = '{v}'" for k, v in static.items())
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) {query}")
        return
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} {query}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
