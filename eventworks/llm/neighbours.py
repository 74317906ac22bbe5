"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector keeps a list of the nearest others found so far.  The lists start from random
cells, in which a block of vectors is compared at once.  Then they descend: a vector's
neighbours, and those that have it as a neighbour, are likely to be near each other, so they
are brought together by joins, compared, and told about better neighbours.  The lists form a
graph.  A query starts at its own vertex, and hop by hop looks at the neighbours of the
nearest vertices it knows, and at what other queries of its block meet.

Nearness is the inner product.  The graph is built on half-precision copies, each scaled by
its own largest component; the candidates that a search ends with are ranked in double
precision on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.llm.common import saved, use_small_batches, whole_groups
from eventworks.llm.near_vectors import is_direction
from eventworks.tables import read_table

#: Neighbours that each vector remembers.
DEGREE = 32
#: Vectors of a cell that are compared at once.
CELL = 2000
#: Random divisions into cells.  More find more of the neighbours before the descent begins.
DIVISIONS = 20
ROUNDS = 2
HOPS = 3
#: Nearest vertices whose neighbours a query looks at in each hop, at least.
BEAM = 64
#: For each so many vectors in the table the beam holds one vertex.
VECTORS_A_BEAM = 8000
#: Queries of a block, and vectors that are compared with a block at once.
QUERIES = 512
COMPARED = 16_000
#: Better neighbours of a vector that one neighbourhood reports.
REPORTED = 6
#: Largest ratio of a vector's length to the usual one that the search tells apart.
FARTHEST = 1e15
_LISTS = "node long, others array<long>, scores array<float>"


def short_copies(vectors: np.ndarray, scale: float) -> list[bytes]:
    """Each row as its largest component in units of ``scale``, and its direction in half precision.

    Lengths more than ``FARTHEST`` times above or below ``scale`` are cut to that, so that no
    inner product leaves the range of single precision.
    """
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    with np.errstate(over="ignore", under="ignore"):
        factors = np.clip(largest / scale, 1 / FARTHEST, FARTHEST).astype(np.float32)
        directions = (vectors / largest).astype(np.float16)
    return [f.tobytes() + d.tobytes() for f, d in zip(factors, directions, strict=True)]


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows that ``short_copies`` has made, in single precision."""
    parts = np.frombuffer(b"".join(column.to_pylist()), dtype=np.float16).reshape(len(column), -1)
    return parts[:, 2:].astype(np.float32) * np.ascontiguousarray(parts[:, :2]).view(np.float32)


def top_lists(node: np.ndarray, other: np.ndarray, score: np.ndarray, keep: int) -> pa.RecordBatch:
    """For each node its ``keep`` best others, best first, each once; ties go to the smaller one."""
    order = np.lexsort((-score, other, node))
    node, other, score = node[order], other[order], score[order]
    fresh = np.ones(len(node), dtype=bool)
    fresh[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
    node, other, score = node[fresh], other[fresh], score[fresh]
    order = np.lexsort((other, -score, node))
    node, other, score = node[order], other[order], score[order]
    first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(node)))
    kept = np.arange(len(node)) - np.repeat(first, sizes) < keep
    ends = pa.array(np.concatenate([[0], np.cumsum(np.minimum(sizes, keep))]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[kept], t)) for x, t in ((other, pa.int64()), (score, pa.float32()))]
    return pa.RecordBatch.from_arrays([pa.array(node[first], pa.int64()), *lists], ["node", "others", "scores"])


def _merged(lists: DataFrame, keep: int) -> DataFrame:
    """One list per node from several."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["node"]):
            others, scores = table["others"].combine_chunks(), table["scores"].combine_chunks()
            node = np.repeat(table["node"].to_numpy(), others.value_lengths().to_numpy())
            yield top_lists(node, others.flatten().to_numpy(), scores.flatten().to_numpy(), keep)

    return lists.repartition("node").sortWithinPartitions("node").mapInArrow(merge, _LISTS)


def _near_in_cells(cells: DataFrame, degree: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["division", "cell", "part"]):
            nodes, vectors = table["node"].to_numpy(), _vectors(table["vector"])
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                keep = min(degree, hi - lo - 1)
                for at in range(lo, hi if keep else lo, 1000):
                    scores = vectors[at : min(hi, at + 1000)] @ vectors[lo:hi].T
                    rows = np.arange(len(scores))
                    scores[rows, rows + at - lo] = -np.inf
                    best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
                    yield top_lists(np.repeat(nodes[at + rows], keep), nodes[lo + best].ravel(), np.take_along_axis(scores, best, 1).ravel(), keep)

    return cells.mapInArrow(compare, _LISTS)


def first_lists(points: DataFrame, total: int, degree: int = DEGREE, divisions: int = DIVISIONS, seed: int = 17) -> DataFrame:
    """Neighbour lists from random divisions of ``points`` (``node``, ``vector``) into cells.

    Random hyperplanes bound the cells.  A cell with too many vectors is dealt into parts at
    random, differently in each division; one division is random throughout, so that every
    vector, however far off, meets others.
    """
    planes = max(0, math.ceil(math.log2(max(1, total / CELL))))
    divisions = divisions if planes else 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch["vector"])
                normals = np.random.default_rng(seed).standard_normal((vectors.shape[1], divisions * planes)).astype(np.float32)
                sides = (vectors @ normals > 0).reshape(len(vectors), divisions, planes)
                cells = np.concatenate([sides @ (1 << np.arange(planes)), np.zeros((len(vectors), 1), np.int64)], axis=1)
                division = np.tile(np.arange(divisions + 1), len(vectors))
                yield pa.RecordBatch.from_pydict({"node": np.repeat(batch["node"].to_numpy(), divisions + 1), "division": division, "cell": cells.ravel().astype(np.int64)})

    placed = saved(points.mapInArrow(place, "node long, division long, cell long"), "neighbour-cells")
    sizes = placed.groupBy("division", "cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))
    part = F.pmod(F.xxhash64("node", "division"), F.col("parts"))
    cells = placed.join(sizes, ["division", "cell"]).withColumn("part", part).join(points, "node")
    keys = ["division", "cell", "part"]
    cells = cells.select(*keys, "node", "vector").repartition(*keys).sortWithinPartitions(*keys)
    return _merged(_near_in_cells(cells, degree), degree)


def neighbourhoods(graph: DataFrame, degree: int = DEGREE) -> DataFrame:
    """``node`` and ``other``: its neighbours, and up to ``degree`` hash-picked nodes that have it as theirs."""
    forward = graph.select("node", F.explode("others").alias("other"))
    backward = forward.select(F.col("other").alias("node"), F.col("node").alias("other"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "other"), "other"))
    backward = backward.withColumn("place", place).where(F.col("place") <= degree).drop("place")
    return forward.unionByName(backward).distinct()


def descend(graph: DataFrame, points: DataFrame, degree: int = DEGREE) -> DataFrame:
    """One round: the members of every neighbourhood are compared and report better neighbours."""
    worst = F.when(F.size("scores") >= degree, F.element_at("scores", -1)).otherwise(F.lit(float("-inf")))
    known = points.join(graph.select("node", worst.cast("float").alias("worst")), "node").withColumnRenamed("node", "other")
    met = neighbourhoods(graph, degree).join(known, "other").repartition("node").sortWithinPartitions("node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["node"]):
            others, worst, vectors = table["other"].to_numpy(), table["worst"].to_numpy(), _vectors(table["vector"])
            found = []
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                scores = vectors[lo:hi] @ vectors[lo:hi].T
                np.fill_diagonal(scores, -np.inf)
                keep = min(REPORTED, hi - lo - 1)
                best = np.argpartition(-scores, keep, axis=1)[:, :keep]
                value = np.take_along_axis(scores, best, 1)
                row, column = np.nonzero(value > worst[lo:hi, None])
                found.append((others[lo + row], others[lo + best[row, column]], value[row, column]))
            if found:
                yield top_lists(*map(np.concatenate, zip(*found, strict=True)), degree)

    better = met.select("node", "other", "worst", "vector").mapInArrow(compare, _LISTS)
    return _merged(graph.unionByName(better), degree)


def neighbour_graph(points: DataFrame, total: int, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """``node``, ``others`` and ``scores``; descends for ``rounds`` rounds, or until nothing gets better."""
    graph = saved(first_lists(points, total, degree), "neighbour-graph")
    if total <= CELL:
        return graph  # all vectors have been compared
    reached = None
    for _ in range(rounds):
        graph = saved(descend(graph, points, degree), "neighbour-graph")
        now = graph.agg(F.sum(F.aggregate("scores", F.lit(0.0), lambda a, b: a + b))).first()[0]
        if now == reached:
            break
        reached = now
    return graph


def search(graph: DataFrame, points: DataFrame, queries: DataFrame, total: int, hops: int = HOPS) -> DataFrame:
    """Lists of the nearest vertices to each node in ``queries`` (``node``), found along the graph.

    Queries are dealt into blocks at random, and what one of them meets is compared with all
    of its block.  A vector is so sent once for many queries, and a query also sees what lies
    off its own path.  The beam widens with the ``total`` of vectors, as a path of fixed width
    misses more of them the more there are.
    """
    beam = max(BEAM, math.ceil(total / VECTORS_A_BEAM))
    blocks, parts = max(1, math.ceil(queries.count() / QUERIES)), max(1, math.ceil(total / COMPARED))
    block = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("node", F.lit(5)), F.lit(parts)).alias("part")
    links = saved(neighbourhoods(graph), "neighbour-links")
    found = saved(graph.join(queries, "node", "left_semi"), "neighbour-search")
    asking = points.join(queries, "node", "left_semi").select(block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(True).alias("asks"), "node", "vector")
    passed = met = None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["block", "part"]):
            asks, nodes, vectors = table["asks"].to_numpy(), table["node"].to_numpy(), table["vector"]
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                own, others = lo + np.flatnonzero(asks[lo:hi]), lo + np.flatnonzero(~asks[lo:hi])
                if not own.size or not others.size:
                    continue
                near, keep = _vectors(vectors.take(others)), min(beam, len(others))
                for at in range(0, len(own), 128):
                    rows = own[at : at + 128]
                    scores = _vectors(vectors.take(rows)) @ near.T
                    scores[nodes[rows][:, None] == nodes[others]] = -np.inf
                    best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
                    value = np.take_along_axis(scores, best, 1)
                    row, column = np.nonzero(value > -np.inf)
                    yield top_lists(nodes[rows[row]], nodes[others[best[row, column]]], value[row, column], beam)

    for _ in range(hops):
        looked = found.select(block, F.explode(F.slice("others", 1, beam)).alias("via")).distinct()
        looked = saved(looked if passed is None else looked.join(passed, ["block", "via"], "left_anti"), "neighbour-looked")
        new = looked.join(links.select(F.col("node").alias("via"), F.col("other").alias("node")), "via").select("block", "node").distinct()
        new = saved(new if met is None else new.join(met, ["block", "node"], "left_anti"), "neighbour-met")
        passed, met = (looked, new) if passed is None else (passed.unionByName(looked), met.unionByName(new))
        sent = new.join(points, "node").select("block", part, F.lit(False).alias("asks"), "node", "vector").unionByName(asking)
        lists = sent.repartition("block", "part").sortWithinPartitions("block", "part").mapInArrow(score, _LISTS)
        found = saved(_merged(found.unionByName(lists), beam), "neighbour-search")
    return found


def _inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 20, item: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``item`` and ``score`` of the ``k`` nearest other rows of each query.

    ``queries`` selects the rows that ask.  Nearness is the inner product; ties go to the
    smaller id.  Vectors that are null, zero, hold a null or a number that is not finite, or
    have another length than most, take no part.  Equal vectors are one vertex of the graph;
    the smallest ids of each stand for all.  With ``k`` rows or fewer, all others are returned.
    Ids are taken to be unique; of rows that share an id and a vector one is used.
    """
    use_small_batches(rows.sparkSession)
    rows = rows.select(F.col(item).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & is_direction(F.col("vector")))
    largest = F.array_max(F.transform("vector", F.abs))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(largest, 0.5).alias("largest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    size, scale = (usual["size"], usual["largest"]) if usual else (0, 1.0)
    rows = rows.where(F.size("vector") == size).groupBy("id", "vector").agg(F.max("asks").alias("asks"))
    rows = saved(rows, "neighbour-rows")

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = rows.select("id", "vector").withColumn("place", place).where(F.col("place") <= k + 1)
    members = members.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    classes = saved(members.select(F.get("ids", 0).alias("node"), "ids", "vector"), "neighbour-classes")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, size)
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "vector": pa.array(short_copies(values, scale), pa.binary())})

    points = saved(classes.select("node", "vector").mapInArrow(shorten, "node long, vector binary"), "neighbour-points")
    total = points.count()
    graph = neighbour_graph(points, total, max(DEGREE, k + 12))
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(classes.select("node", "vector"), "vector")
    asking = saved(asking.select("query_id", "node"), "neighbour-queries")
    found = search(graph, points, asking.select("node").distinct(), total)

    near = found.select("node", F.explode(F.slice("others", 1, 2 * k)).alias("other")).unionByName(asking.select("node", F.col("node").alias("other")).distinct())
    near = near.join(classes.select("node", F.col("vector").alias("own")), "node").join(classes.select(F.col("node").alias("other"), "ids", "vector"), "other")
    ranked = near.select("node", _inner_product("own", "vector").alias("score"), F.explode("ids").alias("id"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "id"))
    # One more than k, as the query itself is among them.
    lists = ranked.withColumn("place", best).where(F.col("place") <= k + 1).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    own = asking.join(lists, "node").select("query_id", F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k).alias("near"))
    return own.select("query_id", F.posexplode("near").alias("at", "near")).select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias(item), "near.score")


def nearest_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)
