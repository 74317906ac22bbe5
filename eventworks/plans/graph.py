"""Graph jobs on the landing adjacency lists: PageRank and weighted shortest paths.

Graphs are edge DataFrames; each iteration is one join of edges with the current vertex
values followed by a grouped aggregate, so every superstep is a distributed shuffle of
messages, never a walk on the driver.  Only loop control (a step count, or one number per
step telling whether anything changed) reaches the driver.  Lineage is cut with reliable
checkpoints in the session's checkpoint folder every few steps, so a lost executor
recomputes at most a few steps and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.plans.weblogs import LINKS_PREFIX, SSSP_PREFIX, adjacency_to_edges, graph_vertex_lines
from eventworks.session import checkpoint_root, use_utc
from eventworks.tables import read_table

CHECKPOINT_EVERY = 5
#: Edges of one vertex that a task joins together.
EDGES_A_SLOT = 100_000


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def spread_edges(edges: DataFrame, vertices: DataFrame, most: int = EDGES_A_SLOT) -> tuple[DataFrame, DataFrame]:
    """Deals the edges of each vertex to slots of about ``most``, so that no task gets a hub's edges all at once.

    Edges get the column ``slot``; vertices get ``slots``, the number of theirs.  ``edges``
    holds one row for each ``src`` and ``dst``.
    """
    slots = edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("slots"))
    dealt = edges.join(slots, "src").withColumn("slot", F.pmod(F.xxhash64("dst"), F.col("slots")).cast("int")).drop("slots")
    counted = vertices.join(slots.withColumnRenamed("src", "vertex"), "vertex", "left").withColumn("slots", F.coalesce("slots", F.lit(1)))
    return dealt.repartition("src", "slot").cache(), counted.cache()


def along_edges(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Each vertex's row of ``values`` (with ``slots``) joined to all of its edges."""
    sent = values.withColumnRenamed("vertex", "src").withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1))).drop("slots")
    return sent.join(edges, ["src", "slot"])


def pagerank(edges: DataFrame, vertices: DataFrame, supersteps: int = 30, damping: float = 0.85) -> DataFrame:
    """PageRank with a fixed number of supersteps (step 0 initialises to 1/N).

    ``out(u)`` counts all of u's listed destinations; rank sent to ids that are not
    vertices is lost, and dangling vertices pass nothing on.
    """
    n = vertices.count()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    v = vertices.select("vertex")
    weighted = (
        edges.join(v.withColumnRenamed("vertex", "dst"), "dst", "left_semi")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
        .join(out_deg, "src")
        .select("src", "dst", (F.col("mult") / F.col("out")).alias("w"))
    )
    weighted, v = spread_edges(weighted, v)
    ranks = v.select("vertex", "slots", F.lit(1.0 / n).alias("rank"))
    for step in range(1, supersteps):
        contrib = (
            along_edges(ranks, weighted)
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
        )
        ranks = v.join(contrib, "vertex", "left").select(
            "vertex", "slots", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
        )
        ranks = _cut(ranks, step)
    return ranks.drop("slots")


def top_ranked_vertices(
    edges: DataFrame, vertices: DataFrame, k: int = 5, tol: float = 0.001, damping: float = 0.85, max_steps: int = 500
) -> DataFrame:
    """Ranks the subgraph of vertices with a line to a tolerance; top k with their attribute.

    Unnormalised ranks: rank(v) = (1 - d) + d * sum rank(u) / out(u) over subgraph edges,
    iterated from 1.0 until no rank moves by more than ``tol``.  The attribute is the
    vertex's number of listed destinations.  Ranks that still move after ``max_steps`` steps
    are an error, not a result.
    """
    v = vertices.select("vertex")
    sub = edges.join(v.withColumnRenamed("vertex", "src"), "src", "left_semi").join(
        v.withColumnRenamed("vertex", "dst"), "dst", "left_semi"
    )
    out_deg = sub.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = sub.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).join(out_deg, "src").select(
        "src", "dst", (F.col("mult") / F.col("out")).alias("w")
    )
    weighted, v = spread_edges(weighted, v)
    ranks = v.select("vertex", "slots", F.lit(1.0).alias("rank"))
    for step in range(1, max_steps + 1):
        contrib = along_edges(ranks, weighted).groupBy(
            F.col("dst").alias("vertex")
        ).agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
        new = v.join(contrib, "vertex", "left").select(
            "vertex", "slots", (F.lit(1 - damping) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
        )
        new = _cut(new, step) if step % CHECKPOINT_EVERY == 0 else new.cache()
        moved = new.join(ranks.select("vertex", F.col("rank").alias("old")), "vertex").agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        # The new ranks are materialised now, so the previous step's copy can go.
        ranks.unpersist()
        ranks = new
        if moved is None or moved <= tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle to {tol} within {max_steps} steps")
    attribute = edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).cast("double").alias("attribute"))
    top = ranks.orderBy(F.desc("rank"), F.asc("vertex")).limit(k)
    return top.join(attribute, "vertex", "left").select("vertex", "rank", F.coalesce("attribute", F.lit(0.0)).alias("attribute"))


def shortest_paths(edges: DataFrame, vertices: DataFrame, source: int, max_steps: int | None = None) -> DataFrame:
    """Weighted distance from ``source`` to every vertex (NULL when unreachable).

    Frontier relaxation: each step sends d + w along the edges of vertices whose distance
    just improved and keeps the minimum per vertex, until a step improves nothing.  With
    positive weights this ends after at most |V| steps.
    """
    lightest, v = spread_edges(edges.groupBy("src", "dst").agg(F.min("weight").alias("w")), vertices.select("vertex"))
    dist = v.withColumn("d", F.when(F.col("vertex") == source, F.lit(0)).cast("bigint"))
    frontier = dist.where(F.col("d").isNotNull())
    previous = None
    step = 0
    while True:
        step += 1
        cand = (
            along_edges(frontier.select("vertex", "slots", "d"), lightest)
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.min(F.col("d") + F.col("w")).alias("cand"))
        )
        joined = dist.join(cand, "vertex", "left")
        improved_flag = F.col("cand").isNotNull() & (F.col("d").isNull() | (F.col("cand") < F.col("d")))
        new_dist = joined.select("vertex", "slots", F.when(improved_flag, F.col("cand")).otherwise(F.col("d")).alias("d"), improved_flag.alias("__imp"))
        new_dist = _cut(new_dist, step) if step % CHECKPOINT_EVERY == 0 else new_dist.cache()
        frontier = new_dist.where("__imp").select("vertex", "slots", "d")
        # Counting the improved vertices scans (and so materialises) the whole new table.
        done = new_dist.where("__imp").count() == 0
        # The new distances are materialised now, so the previous step's copy can go.
        if previous is not None:
            previous.unpersist()
        previous = new_dist
        dist = new_dist.select("vertex", "slots", "d")
        if done or (max_steps is not None and step >= max_steps):
            break
    return dist.select("vertex", F.col("d").alias("distance"))


# ---------------------------------------------------------------------------- runners


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "log_lines")


def _links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, data_dir)
    edges = adjacency_to_edges(lines).where(F.col("graph") == "links").select("src", "dst")
    return edges, graph_vertex_lines(lines, LINKS_PREFIX)


def pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, vertices = _links(spark, data_dir)
    return pagerank(edges, vertices, supersteps=30)


def top_ranked_vertices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, vertices = _links(spark, data_dir)
    return top_ranked_vertices(edges, vertices, k=5, tol=0.001)


def weighted_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = adjacency_to_edges(lines).where(F.col("graph") == "sssp").select("src", "dst", "weight")
    with_line = graph_vertex_lines(lines, SSSP_PREFIX)
    vertices = with_line.unionByName(edges.select(F.col("dst").alias("vertex"))).distinct()
    return edges, vertices


def shortest_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    edges, vertices = weighted_graph(lines)
    source = graph_vertex_lines(lines, SSSP_PREFIX).agg(F.min("vertex")).first()[0]
    return shortest_paths(edges, vertices, source)
