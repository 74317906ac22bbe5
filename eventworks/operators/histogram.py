"""Equal-width histograms with every bin present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, col: str, bins: int, count_name: str = "rows") -> DataFrame:
    """Half-open equal-width bins over [min, max]; the last bin holds the maximum.

    The range is one aggregate row; bins are generated from it, so empty bins appear.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("total"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw_bin = F.when(width == 0, F.lit(0)).otherwise(F.floor((F.col("x") - F.col("lo")) / width))
    # `stats` is a single row, so the cross product below is a broadcast of one row.
    binned = (
        values.crossJoin(F.broadcast(stats))
        .select(F.least(raw_bin, F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (
        grid.join(binned, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * width).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).alias(count_name),
            (F.coalesce(F.col(count_name), F.lit(0)) / F.col("total")).alias("density"),
        )
    )
