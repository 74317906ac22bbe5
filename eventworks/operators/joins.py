"""Join helpers: lookups against a dimension, and co-grouped lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    value: str,
    default: object = None,
) -> DataFrame:
    """Left lookup of ``value`` from ``dim``; a miss (or NULL key) gets ``default``.

    A matched dimension row whose value is NULL keeps NULL.  Whether the dimension is
    broadcast is left to Spark, which knows its size in bytes at run time.
    """
    side = dim.select(F.col(dim_key).alias("__k"), F.col(value).alias("__v"), F.lit(True).alias("__hit"))
    joined = fact.join(side, fact[fact_key] == F.col("__k"), "left")
    filled = F.when(F.col("__hit").isNull(), F.lit(default)).otherwise(F.col("__v"))
    return joined.withColumn(value, filled).drop("__k", "__v", "__hit")


def cogroup_lists(frames: Sequence[DataFrame], key: str, value: str) -> DataFrame:
    """For every key in any input: one sorted list of values per input, empty when absent."""
    out = None
    for i, df in enumerate(frames):
        lists = df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(f"values_{i}"))
        out = lists if out is None else out.join(lists, key, "full")
    cols: list[Column] = [F.col(key)]
    for i in range(len(frames)):
        cols.append(F.coalesce(F.col(f"values_{i}"), F.array().cast(out.schema[f"values_{i}"].dataType)).alias(f"values_{i}"))
    return out.select(*cols)
