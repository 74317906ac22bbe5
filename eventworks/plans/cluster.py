"""k-means over embedding vectors.

Lloyd's algorithm keeps only the k centres on the driver.  Each round ships the centres
to the executors inside the query plan, assigns every point to its nearest centre with
native array expressions, and averages points per cluster with a partial aggregate, so
the data never leaves the executors.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventworks.session import use_utc, work_dir
from eventworks.tables import read_table


def usable_points(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Vectors that are not NULL, hold no NULL element and have the first vector's length."""
    clean = embeddings.where(
        F.col(vector).isNotNull() & (F.size(F.filter(vector, lambda x: x.isNull())) == 0)
    ).select(key, F.transform(vector, lambda x: x.cast("double")).alias("v"))
    first = clean.orderBy(key).limit(1).select(F.size("v").alias("__dim"))
    # `first` is one row.
    return clean.crossJoin(F.broadcast(first)).where(F.size("v") == F.col("__dim")).select(key, "v")


def _nearest(centres: list[list[float]]) -> Column:
    dists = []
    for c in centres:
        lit = F.array(*[F.lit(float(x)) for x in c])
        sq = F.zip_with(F.col("v"), lit, lambda a, b: (a - b) * (a - b))
        dists.append(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))
    d = F.array(*dists)
    # array_position finds the first minimum, so ties go to the lowest index.
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans(points: DataFrame, centres: list[list[float]], max_iter: int = 30, tol: float = 0.05) -> DataFrame:
    """Lloyd's k-means from given centres; an empty cluster keeps its centre."""
    spark = points.sparkSession
    k = len(centres)
    sizes: dict[int, int] = {}
    for _ in range(max_iter):
        assigned = points.select(_nearest(centres).alias("cluster"), array_to_vector("v").alias("vec"))
        stats = assigned.groupBy("cluster").agg(
            vector_to_array(Summarizer.mean(F.col("vec"))).alias("mean"), F.count(F.lit(1)).alias("size")
        ).collect()
        new = [list(c) for c in centres]
        sizes = {i: 0 for i in range(k)}
        for row in stats:
            new[row["cluster"]] = list(row["mean"])
            sizes[row["cluster"]] = row["size"]
        moved = max(math.dist(a, b) for a, b in zip(centres, new))
        centres = new
        if moved < tol:
            break
    rows = [(i, [float(x) for x in centres[i]], int(sizes.get(i, 0))) for i in range(k)]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, size bigint")


def starting_centres(points: DataFrame, k: int, key: str = "vec_id") -> list[list[float]]:
    """Vectors of the k smallest keys, in key order (k rows reach the driver)."""
    return [list(r["v"]) for r in points.orderBy(key).limit(k).collect()]


def kmeans_model(points: DataFrame, model_dir: str, k: int = 2, seed: int = 7, key: str = "vec_id") -> DataFrame:
    """Trains k-means (parallel k-means|| initialisation), saves, reloads and predicts with
    the loaded model; the result carries the key and the cluster."""
    data = points.select(key, array_to_vector("v").alias("features"))
    model = KMeans(k=k, seed=seed, initMode="k-means||", featuresCol="features", predictionCol="cluster").fit(data)
    model.write().overwrite().save(model_dir)
    loaded = KMeansModel.load(model_dir)
    return loaded.transform(data).select(key, F.col("cluster").cast("int"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return usable_points(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def kmeans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir).cache()
    return kmeans(points, starting_centres(points, 3), max_iter=30, tol=0.05)


def kmeans_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_model(_points(spark, data_dir), work_dir(spark, "kmeans_model"), k=2)
