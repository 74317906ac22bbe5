"""Global positions in a total order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventworks.operators.ordered import with_position


def range_part(df: DataFrame, value: Column, parts: int = 256, relative_error: float = 0.001) -> Column:
    """A part number non-decreasing in ``value``, from approximate quantiles of it.

    Only ``parts - 1`` boundary values reach the driver, whatever the table size.
    """
    probe = df.select(value.cast("double").alias("__v"))
    bounds = sorted(set(b for b in probe.approxQuantile("__v", [i / parts for i in range(1, parts)], relative_error) if b is not None))
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    v = value.cast("double")
    return F.size(F.filter(arr, lambda b: b <= v))


def with_global_position(df: DataFrame, order: list[Column], part: Column, name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row in ``order`` over the whole table.

    ``part`` must be non-decreasing along ``order``; rows are ranked within parts and
    offset by the sizes of all earlier parts (a table of one row per part).
    """
    staged = df.withColumn("__all", F.lit(0))
    return with_position(staged, "__all", order, part, name=name).drop("__all")
