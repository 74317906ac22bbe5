"""Connected components of a large graph, as joins and grouped minima.

Two steps alternate.  In the first, every vertex hangs its larger neighbours on the smallest
vertex it knows; in the second, it hangs itself and its other smaller neighbours there.
Edges so turn into stars around the smallest vertex of each component after about log(n)
rounds.  Each round is written to the shared work folder; two sums over the edges tell
whether it changed anything, and nothing else reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventworks.llm.common import saved


def _hang(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b): for each a its b's, hung on the smallest of a and them."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top"))
    return edges.join(least, "a")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a > b").distinct()
    hung = _hang(large)
    small = hung.select(F.col("b").alias("a"), F.col("top").alias("b")).unionByName(hung.select("a", F.col("top").alias("b")))
    return small.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex reachable from it.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and loops do not
    matter.  Only vertices with a link to another are returned.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = saved(edges.distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if found == state or not found[0]:
            break
        state = found
        edges = saved(_round(edges), "links")
    tops = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(tops)
