"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventworks.session import work_dir


def _settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that plans stay small over many rounds."""
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_the_end(steps: DataFrame) -> DataFrame:
    """``old`` and ``new`` followed until ``new`` leads no further; each round doubles the distance."""
    while True:
        onward = steps.select(F.col("old").alias("new"), F.col("new").alias("far"))
        steps = _settled(steps.join(onward, "new", "left").select("old", F.coalesce("far", "new").alias("new"), F.col("far").isNotNull().alias("moved")))
        if not steps.agg(F.bool_or("moved")).first()[0]:
            return steps.drop("moved")
        steps = steps.drop("moved")


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex that links ``a`` - ``b`` lead to.

    In each round every group of vertices joins its smallest neighbour, whole chains at once;
    the links that then run within a group are dropped.  The number of rounds follows the
    logarithm of the longest chain.  Vertices without a link to another have no row.
    """
    edges = _settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    found = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    while not edges.isEmpty():
        joined = _to_the_end(edges.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")))
        for end in ("a", "b"):
            moved = joined.select(F.col("old").alias(end), "new")
            edges = edges.join(moved, end, "left").withColumn(end, F.coalesce("new", end)).drop("new")
        edges = _settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
        found = _settled(found.join(joined.withColumnRenamed("old", "component"), "component", "left").select("vertex", F.coalesce("new", "component").alias("component")))
    return found
