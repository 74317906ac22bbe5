"""General relational operators used by the jobs and available on their own.

Each adds a little semantics on top of Spark's built-ins (explicit ties, empty groups,
start values, size-bounded lists); plain projections, filters, joins, unions, sorts and
limits are Spark's own ``select``, ``where``, ``join``, ``unionByName``, ``orderBy`` and
``limit``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventworks.operators.positions import range_part, with_global_position


def apply_schema(lines: DataFrame, schema: StructType | str, sep: str = ",", column: str = "value") -> DataFrame:
    """Raw delimited text lines to typed rows (bad values become NULL)."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(F.col(column), ddl, {"sep": sep, "mode": "PERMISSIVE"})
    return lines.select(parsed.alias("__r")).select("__r.*")


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Runs SQL over DataFrames registered as session views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Repeatable sample by a hash of ``key``: the same keys are kept on every run and
    after any repartitioning."""
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return df.where(h < F.lit(int(fraction * 1_000_000)))


def kfold_split(df: DataFrame, order: str, k: int = 5) -> DataFrame:
    """Adds ``fold``: k consecutive, disjoint folds of sizes differing by at most one."""
    positioned = with_global_position(df, [F.col(order)], range_part(df, F.col(order)))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    return positioned.crossJoin(F.broadcast(total)).withColumn(
        "fold", F.floor((F.col("position") - 1) * k / F.col("__n")).cast("int")
    ).drop("position", "__n")


def bucket_by_rule(value: Column, mapping: Mapping[str, int], default: int) -> Column:
    """Explicit bucket per exact value (or prefix, by passing a prefix column), else default."""
    out = F.lit(default)
    for v, b in reversed(list(mapping.items())):
        out = F.when(value == v, F.lit(b)).otherwise(out)
    return out.cast("int")


def partition_profile(df: DataFrame, value: str, bucket: Column) -> DataFrame:
    """Per bucket: rows and the maximum of ``value``; plus ``max_sum``, the sum of the
    per-bucket maxima (repeated on every row)."""
    per = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), F.max(value).alias("max"))
    total = per.agg(F.sum("max").alias("max_sum"))
    return per.crossJoin(F.broadcast(total))


def latest_row_join(df: DataFrame, key: str, order: str, detail: DataFrame, detail_key: str) -> DataFrame:
    """The highest-``order`` row per key, joined to its detail rows."""
    latest = df.groupBy(key).agg(F.max_by(F.struct(*df.columns), F.col(order)).alias("__r")).select("__r.*")
    return latest.join(detail, latest[order] == detail[detail_key], "inner")


def group_collect(df: DataFrame, key: Column | str, value: str) -> DataFrame:
    """All values per (computed) key as one sorted list."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias("key")).agg(F.sort_array(F.collect_list(value)).alias("values"))


def two_level_agg(df: DataFrame, key: str, bucket: Column, value: str, zero: float = 0.0) -> DataFrame:
    """Maximum within (key, bucket) floored at ``zero``, then summed per key."""
    inner = df.groupBy(key, bucket.alias("__b")).agg(F.greatest(F.lit(zero), F.max(value)).alias("__m"))
    return inner.groupBy(key).agg(F.count(F.lit(1)).alias("buckets"), F.sum("__m").alias("total"))


def conditional_agg(df: DataFrame, keys: Sequence[str], counts: Mapping[str, Column] = {}, flags: Mapping[str, Column] = {},
                    sums: Mapping[str, tuple[Column, Column]] = {}) -> DataFrame:
    """Conditional counts, any-row flags and conditional sums defaulting to 0, in one pass."""
    aggs = [F.count_if(c).alias(n) for n, c in counts.items()]
    aggs += [F.coalesce(F.bool_or(c), F.lit(False)).alias(n) for n, c in flags.items()]
    aggs += [F.coalesce(F.sum(F.when(c, v)), F.lit(0)).alias(n) for n, (c, v) in sums.items()]
    return df.groupBy(*keys).agg(*aggs)


def with_counters(df: DataFrame, name: str, **conditions: Column) -> tuple[DataFrame, Observation]:
    """Named counts gathered while the DataFrame runs (no extra pass over the data)."""
    seen = Observation(name)
    return df.observe(seen, *[F.count_if(c).alias(n) for n, c in conditions.items()]), seen


def connect_map(a: DataFrame, b: DataFrame, map_a: Sequence[Column], map_b: Sequence[Column]) -> DataFrame:
    """Two differently shaped inputs mapped to one output; missing columns are NULL."""
    return a.select(*map_a).unionByName(b.select(*map_b), allowMissingColumns=True)


def rows_to_cells(df: DataFrame, row_key: str, family: str, version: Column | None = None) -> DataFrame:
    """Bulk put: every non-NULL column value becomes a cell (row_key, family, qualifier,
    version_ts, value)."""
    cols = [c for c in df.columns if c != row_key]
    values = F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in cols])
    ver = version if version is not None else F.lit(None).cast("bigint")
    cells = df.select(F.col(row_key).cast("string").alias("row_key"), ver.alias("version_ts"), F.explode(values).alias("c"))
    return cells.where(F.col("c.v").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"), "version_ts", F.col("c.v").alias("value")
    )
