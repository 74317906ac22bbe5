"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if their inner product is high enough, that is,
if the vector lies in the cap around it.  Close vectors lie in many common caps, others
hardly in any.  Directions come from random product codes: space is rotated and halved, and
every pair of a codeword for either half is a direction.  So a vector's filters are found
from two short lists of inner products, without a look at most of the directions.

Vectors that pass a common filter meet in a join, and their cosine is computed exactly.  A
pair meets in several filters and counts in the first one only, which a task finds out from
the two vectors; hence links are counted and joined into groups without listing all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.llm.common import Forest, in_blocks, saved, use_small_batches, whole_groups
from eventworks.llm.components import components
from eventworks.tables import read_table

SIMILARITY = 0.93
#: Independent product codes; each makes up for vectors that lie badly in another.
CODES = 8
#: Filters that a random vector passes on average, over all codes.
PASSED = 64
BLOCK = 1024


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow on the way."""
    rows = vectors.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def is_direction(vector: Column) -> Column:
    """True for arrays of finite numbers that are not all zero; the others point nowhere."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & number & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class ProductCodes:
    """Filters for vectors of one length: rotations, codewords for both halves, and the least inner product."""

    rotations: np.ndarray
    halves: tuple[np.ndarray, np.ndarray]
    least: float

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filters of each row: row numbers, ascending, and filter numbers."""
        rows, filters = [], []
        for code, rotation in enumerate(self.rotations):
            first, second = self._products(code, units @ rotation)
            words = first.shape[1]
            row, i = np.nonzero(first >= self.least - second.max(axis=1, keepdims=True))
            at, j = np.nonzero(second[row] >= (self.least - first[row, i])[:, None])
            rows.append(row[at])
            filters.append((code * words + i[at]) * words + j)
        row, number = np.concatenate(rows), np.concatenate(filters)
        order = np.argsort(row, kind="stable")
        return row[order], number[order]

    def _products(self, code: int, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = turned.shape[1] // 2
        return turned[:, :cut] @ self.halves[0][code].T, turned[:, cut:] @ self.halves[1][code].T


@functools.cache
def product_codes(size: int, codes: int = CODES, passed: int = PASSED, seed: int = 11) -> ProductCodes:
    """The same codes in every task.  Short vectors have fewer directions to tell apart and get fewer."""
    random = np.random.default_rng([seed, size])
    words = min(128, 2 ** max(1, size // 8))

    def codewords(length: int) -> np.ndarray:
        found = random.standard_normal((codes, words, length))
        return (found / np.maximum(np.linalg.norm(found, axis=2, keepdims=True), 1e-12) / np.sqrt(2)).astype(np.float32)

    rotations = np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(codes)]).astype(np.float32)
    made = ProductCodes(rotations, (codewords(size // 2), codewords(size - size // 2)), -2.0)
    trial = unit_rows(random.standard_normal((500, size))).astype(np.float32)
    sums = [(a[:, :, None] + b[:, None, :]).ravel() for a, b in (made._products(c, trial @ r) for c, r in enumerate(rotations[:2]))]
    share = min(1.0, passed / (codes * words * words))
    made.least = float(np.quantile(np.concatenate(sums), 1 - share)) - 1e-6
    return made


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``first_id``, ``filter`` for every filter that a vector passes."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            codes = product_codes(int(size))
            for at in range(0, own.num_rows, 1000):
                part = own.slice(at, 1000)
                row, number = codes.passed(unit_rows(_matrix(part["vector"])).astype(np.float32))
                columns = {name: part[name].take(pa.array(row)) for name in ("first_id", "family")}
                yield pa.RecordBatch.from_pydict(columns | {"filter": pa.array(number, pa.int64())})


def _links(similarity: float):
    """From blocks of vectors: how many others each is linked with, and a spanning forest of the links."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "block_a", "block_b"]):
            table = table.combine_chunks()
            ids, copies, part, family = (table[c].to_numpy() for c in ("first_id", "copies", "part", "family"))
            vectors, number = table["vector"].chunk(0), table["filter"].to_numpy()
            out: list[tuple[np.ndarray, ...]] = []
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                for same in np.unique(family[lo:hi]):
                    own = lo + np.flatnonzero(family[lo:hi] == same)
                    if len(own) < 2:
                        continue
                    units = unit_rows(_matrix(vectors.take(pa.array(own)) if len(own) < hi - lo else vectors.slice(lo, hi - lo)))
                    near = units @ units.T >= similarity
                    np.fill_diagonal(near, False)
                    if table["block_a"][lo] != table["block_b"][lo]:
                        near &= part[own][:, None] != part[own][None, :]
                    linked = np.flatnonzero(near.any(axis=1))
                    if linked.size:
                        near = near[np.ix_(linked, linked)] & ~_met_before(units[linked], int(number[lo]))
                        out += _counted(ids[own[linked]], copies[own[linked]], near)
            a, b, n = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "n": n})

    return find


def _met_before(units: np.ndarray, number: int) -> np.ndarray:
    """Pairs that also pass a filter with a smaller number."""
    row, passed = product_codes(units.shape[1]).passed(units.astype(np.float32))
    earlier = passed < number
    distinct, column = np.unique(passed[earlier], return_inverse=True)
    table = np.zeros((len(units), len(distinct)), dtype=np.float32)
    table[row[earlier], column] = 1
    return table @ table.T > 0


def _counted(ids: np.ndarray, copies: np.ndarray, near: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    forest, out = Forest(len(ids)), [(ids, ids, near @ copies)]
    for i in range(len(ids) - 1):
        new = forest.join(i, np.flatnonzero(near[i, i + 1 :]) + i + 1)
        if new.size:
            out.append((np.full(len(new), ids[i]), ids[new], np.zeros(len(new), dtype=np.int64)))
    return out


def near_vectors(rows: DataFrame, similarity: float = SIMILARITY, item: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``item``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows with equal labels are linked if their vectors' cosine is at least ``similarity``.
    ``n_links`` counts the other rows linked directly; ``component_id`` is the smallest id
    reachable by links.  A null label, and a vector that is null, zero or holds a null or a
    number that is not finite, is linked with nothing; so are vectors of different lengths.
    Equal vectors are compared once.  Rows that share an id are one vertex and share its
    links.  No link below ``similarity`` is made; few pairs close to it can be missed.
    """
    use_small_batches(rows.sparkSession)
    use = F.when(is_direction(F.col(vector)), F.col(vector))
    rows = rows.select(F.col(item).cast("long").alias("id"), F.col(label).alias("label"), use.cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and label is not null and vector is not null")
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes.withColumns({"size": F.size("vector"), "family": F.xxhash64("label", F.size("vector"))}), "vector-classes")

    passed = classes.select("first_id", "family", "size", "vector").mapInArrow(_filters, "first_id long, family long, filter long")
    passed = saved(passed.withColumn("bucket", F.xxhash64("family", "filter")), "vector-filters")
    met = passed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = passed.drop("family").join(met, "bucket").join(classes.select("first_id", "family", "copies", "vector"), "first_id")
    blocks = in_blocks(members, "bucket", "first_id", BLOCK)
    blocks = blocks.select("bucket", "block_a", "block_b", "part", "first_id", "copies", "family", "filter", "vector")
    links = saved(blocks.mapInArrow(_links(similarity), "a long, b long, n long"), "vector-links")

    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    groups = components(links.where("a <> b").select("a", "b")).withColumnRenamed("vertex", "first_id")
    placed = classes.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "first_id").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.join(placed, ["label", "vector"], "left").select(
        F.col("id").alias(item), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def near_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings with equal labels, of which the smallest id is kept."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
