"""Links between vectors and nearest neighbours against all pairs of small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventworks.llm import neighbours
from eventworks.llm.near_vectors import near_vectors, product_codes, unit_rows
from eventworks.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, n long"


def made_vectors(seed: int, size: int = 64) -> list[np.ndarray]:
    """Random vectors, and around some of them close ones with a cosine of about 0.96."""
    random = np.random.default_rng(seed)
    found = list(unit_rows(random.standard_normal((120, size))))
    for i in range(12):
        found += [found[i] + 0.035 * random.standard_normal(size) for _ in range(i)]
    return found


def test_links_equal_those_of_all_pairs(spark):
    vectors = made_vectors(1)
    vectors.append(vectors[5])
    rows = [(i, [float(x) for x in v], i % 7 == 0, 0) for i, v in enumerate(vectors)]
    rows = [(i, v, int(odd), n) for i, v, odd, n in rows]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    units = unit_rows(np.array([r[1] for r in rows], dtype=np.float32))
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group[None, :], len(rows)).min(axis=1))
    assert linked.sum() > 100
    for i in range(len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (linked[i].sum(), group[i], group[i] == i)


def test_close_vectors_share_a_filter():
    random = np.random.default_rng(2)
    first = unit_rows(random.standard_normal((2000, 64)))
    side = random.standard_normal((2000, 64))
    side = unit_rows(side - (side * first).sum(axis=1, keepdims=True) * first)
    second = 0.93 * first + np.sqrt(1 - 0.93**2) * side
    codes = product_codes(64)
    passed = [set(zip(*map(np.ndarray.tolist, codes.passed(v.astype(np.float32))), strict=True)) for v in (first, second)]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 1990


def test_vectors_that_point_nowhere_have_no_links(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]
    rows = [(i, v, 1, 0) for i, v in enumerate(odd * 2)] + [(20, [1.0, 2.0], None, 0), (21, [1.0, 2.0], None, 0), (22, [1.0, 2.0], 1, 0), (22, [1.0, 2.0], 1, 0), (23, [2.0, 4.0], 1, 0)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r["vec_id"]: r["n_links"] for r in got if r["n_links"]} == {22: 2, 23: 2}
    assert {r["component_id"] for r in got if r["vec_id"] == 23} == {22}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = {i: float(np.dot(v.astype(np.float64), vectors[query].astype(np.float64))) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


@pytest.mark.parametrize("cell", [2000, 60])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, cell):
    """With small cells the lists have to be completed by descent and search."""
    monkeypatch.setattr(neighbours, "CELL", cell)
    vectors = {i: v.astype(np.float32) for i, v in enumerate(made_vectors(3))}
    vectors |= {1000 + i: vectors[9] for i in range(30)}
    rows = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in vectors.items()] + [(5000, [0.0] * 64, 0, 0), (5010, None, 0, 0), (5020, [1.0], 0, 0)], SCHEMA)
    got: dict[int, list[int]] = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(got[r["query_id"]])
        assert r["score"] == pytest.approx(float(np.dot(vectors[r["query_id"]].astype(float), vectors[r["vec_id"]].astype(float))), abs=1e-12)
    wanted = {i: nearest(vectors, i, 5) for i in vectors if i % 10 == 0}
    assert got.keys() == wanted.keys()
    assert sum(len(set(got[i]) & set(wanted[i])) for i in wanted) >= 0.97 * 5 * len(wanted)
    assert got[1000] == wanted[1000]


def test_few_vectors_are_all_neighbours(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)], 0, 0) for i in range(3)], SCHEMA)
    got = nearest_neighbours(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 1), (2, 2)]
    assert nearest_neighbours(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_are_found_where_a_narrow_path_misses_them(spark, monkeypatch):
    """Random vectors have no structure that leads a search to the nearest ones."""
    for name, value in {"CELL": 50, "DIVISIONS": 2, "ROUNDS": 1, "BEAM": 16}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = unit_rows(np.random.default_rng(8).standard_normal((3000, 64)).astype(np.float32))
    rows = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=10).select("query_id", "vec_id").collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -1
    wanted = {(20 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:10]}
    assert len(wanted & {tuple(r) for r in got}) >= 0.97 * len(wanted)


def test_one_long_vector_does_not_hide_the_others(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 60)
    vectors = dict(enumerate(made_vectors(3))) | {999: 1e9 * made_vectors(4)[0]}
    vectors = {i: v.astype(np.float32) for i, v in vectors.items()}
    rows = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in vectors.items()], SCHEMA)
    got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(rows, F.col("vec_id") % 10 == 0, k=5).collect()}
    wanted = {(i, j) for i in vectors if i % 10 == 0 for j in nearest(vectors, i, 5)}
    assert len(got & wanted) >= 0.97 * len(wanted)
