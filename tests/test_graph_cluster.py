"""Graph and clustering jobs against brute-force versions on the landing graphs."""

import heapq
import math

import numpy as np
from pyspark.sql import functions as F

from eventworks.plans import cluster, graph, weblogs


def _links(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/log_lines.parquet")
    edges = weblogs.adjacency_to_edges(lines).where(F.col("graph") == "links").select("src", "dst")
    vertices = weblogs.graph_vertex_lines(lines, weblogs.LINKS_PREFIX)
    return lines, [(r[0], r[1]) for r in edges.collect()], sorted(r[0] for r in vertices.collect())


def test_pagerank_matches_power_iteration(spark, sf_small):
    _, edges, vertices = _links(spark, sf_small)
    n = len(vertices)
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    rank = {v: 1.0 / n for v in vertices}
    for _ in range(1, 30):
        nxt = {v: 0.15 / n for v in vertices}
        for s, d in edges:
            if d in nxt:
                nxt[d] += 0.85 * rank[s] / out[s]
        rank = nxt
    got = {r["vertex"]: r["rank"] for r in graph.pagerank_query(spark, sf_small).collect()}
    assert set(got) == set(rank)
    for v in rank:
        assert abs(got[v] - rank[v]) < 1e-9


def test_top_ranked_vertices_within_tolerance(spark, sf_small):
    _, edges, vertices = _links(spark, sf_small)
    vs = set(vertices)
    sub = [(s, d) for s, d in edges if s in vs and d in vs]
    out = {}
    for s, _ in sub:
        out[s] = out.get(s, 0) + 1
    rank = {v: 1.0 for v in vertices}
    for _ in range(1000):
        nxt = {v: 0.15 for v in vertices}
        for s, d in sub:
            nxt[d] += 0.85 * rank[s] / out[s]
        done = max(abs(nxt[v] - rank[v]) for v in vertices) < 1e-12
        rank = nxt
        if done:
            break
    got = graph.top_ranked_vertices_query(spark, sf_small).collect()
    assert len(got) == min(5, len(vertices))
    fifth = sorted(rank.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert abs(r["rank"] - rank[r["vertex"]]) <= 0.01 * rank[r["vertex"]]
        assert rank[r["vertex"]] >= fifth * 0.99


def test_shortest_paths_match_dijkstra(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/log_lines.parquet")
    edges, vertices = graph.weighted_graph(lines)
    adj = {}
    for s, d, w in edges.collect():
        adj.setdefault(s, []).append((d, w))
    source = weblogs.graph_vertex_lines(lines, weblogs.SSSP_PREFIX).agg(F.min("vertex")).first()[0]
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, math.inf):
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, math.inf):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    got = {r["vertex"]: r["distance"] for r in graph.shortest_paths_query(spark, sf_small).collect()}
    assert set(got) == {r[0] for r in vertices.collect()}
    for v, d in got.items():
        assert d == dist.get(v)


def test_kmeans_matches_lloyd(spark, sf_small):
    got = cluster.kmeans_query(spark, sf_small).orderBy("cluster").collect()
    emb = spark.read.parquet(f"{sf_small}/embeddings.parquet").orderBy("vec_id").collect()
    pts = [(r["vec_id"], r["embedding"]) for r in emb if r["embedding"] is not None and all(x is not None for x in r["embedding"])]
    dim = len(pts[0][1])
    x = np.array([p for _, p in pts if len(p) == dim], dtype=np.float64)
    centres = x[:3].copy()
    for _ in range(30):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = np.array([x[assign == i].mean(axis=0) if (assign == i).any() else centres[i] for i in range(3)])
        moved = np.sqrt(((new - centres) ** 2).sum(axis=1)).max()
        centres = new
        if moved < 0.05:
            break
    for i, r in enumerate(got):
        assert r["size"] == int((assign == i).sum())
        assert np.allclose(np.array(r["centre"]), centres[i], atol=1e-9)


def test_kmeans_model_round_trip(spark, sf_small):
    got = cluster.kmeans_model_query(spark, sf_small).collect()
    assert len(got) > 0
    assert {r["cluster"] for r in got} <= {0, 1}


def test_a_hub_is_spread_over_tasks(spark, monkeypatch):
    star = spark.range(1, 2001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"), F.lit(3).alias("weight"))
    vertices = spark.range(2001).withColumnRenamed("id", "vertex")
    edges, counted = graph.spread_edges(star, vertices, most=100)
    assert edges.groupBy("slot").count().agg(F.max("count")).first()[0] < 200
    held = edges.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 4 and counted.where("vertex = 0").first()["slots"] == 20
    whole = {job: run(star, vertices) for job, run in _hub_jobs().items()}
    monkeypatch.setattr(graph.spread_edges, "__defaults__", (100,))
    assert {job: run(star, vertices) for job, run in _hub_jobs().items()} == whole


def _hub_jobs():
    def rounded(df):
        return sorted((r[0], round(r[1], 9)) for r in df.collect())

    return {
        "ranks": lambda e, v: rounded(graph.pagerank(e, v, supersteps=4)),
        "top": lambda e, v: rounded(graph.top_ranked_vertices(e, v, k=3)),
        "paths": lambda e, v: rounded(graph.shortest_paths(e, v, 0)),
    }
