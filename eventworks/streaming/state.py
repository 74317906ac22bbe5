"""State of streaming jobs that outlives a micro-batch.

Two kinds.  ``carrying`` hands each batch the small tables that the batch before it left,
such as open windows or the last reading of each sensor.  ``KeyedTable`` holds one row per
key and takes in a batch of changes by rewriting only the buckets that the batch touches.

Both follow the stream's batch numbers: a batch that is repeated after a failure starts
from the same state and replaces its own output, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Before(Protocol):
    """Gives the table that the previous batch left under a name, or None in the first batch.

    With ``every``, what all batches so far have left there.
    """

    def __call__(self, name: str, every: bool = False) -> DataFrame | None: ...


class Folders:
    """Files seen through Spark's file system, so that any shared storage will do."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        jvm, self.root = spark.sparkContext._jvm, root.rstrip("/")
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def complete(self, folder: str) -> bool:
        return "_SUCCESS" in self.names(folder)

    def write(self, df: DataFrame, folder: str, *partitions: str) -> None:
        df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.root}/{folder}")
        self._made.add(folder)

    def drop(self, folder: str) -> None:
        """Removes a folder that this object has written; others stay."""
        made = next((m for m in self._made if folder == m or folder.startswith(m + "/")), None)
        if made:
            self._fs.delete(self._path(f"{self.root}/{folder}"), True)
            self._made.discard(folder)


def carrying(
    step: Callable[[DataFrame, Before], dict[str, DataFrame]], root: str, carried: Sequence[str] = ()
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes what ``step(batch, before)`` returns.

    Every returned table lands in ``<root>/<name>/batch=<number>``.  Those named in
    ``carried`` matter only to the next batch, which may drop the one before last.
    """
    folders: list[Folders] = []

    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        files = folders[0] if folders else Folders(spark, root)
        folders[:] = [files]

        def before(name: str, every: bool = False) -> DataFrame | None:
            if not number:
                return None
            if every:
                return spark.read.parquet(f"{files.root}/{name}").where(F.col("batch") < number).drop("batch")
            return spark.read.parquet(f"{files.root}/{name}/batch={number - 1}")

        batch = batch.persist()
        try:
            for name, table in step(batch, before).items():
                files.write(table, f"{name}/batch={number}")
        finally:
            batch.unpersist()
        for name in carried:
            files.drop(f"{name}/batch={number - 2}")

    return handle


def written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows that the batches of a ``carrying`` job have written under ``name``."""
    return spark.read.parquet(f"{root}/{name}").drop("batch")


def last_carried(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as the latest batch left it."""
    batches = [int(b.partition("=")[2]) for b in Folders(spark, root).names(name) if b.startswith("batch=")]
    return spark.read.parquet(f"{root}/{name}/batch={max(batches)}")


class KeyedTable:
    """A table with one row per key, stored in buckets by a hash of the key.

    A merge writes new versions of the buckets that hold changed keys and then a commit, a
    small file that names the version of every bucket.  Readers follow the newest commit, so
    they never see half a merge.  Merging a batch number again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], buckets: int = 64) -> None:
        self.spark, self.key, self.buckets = spark, list(key), buckets
        self._files = Folders(spark, root)

    def _commit(self) -> tuple[int, dict[int, int]]:
        """Number of the last merged batch (-1: none) and the version of each filled bucket."""
        done = [int(n) for n in self._files.names("commits") if self._files.complete(f"commits/{n}")]
        if not done:
            return -1, {}
        rows = self.spark.read.parquet(f"{self._files.root}/commits/{max(done)}").collect()  # one row a bucket
        if rows:
            self.buckets = rows[0]["buckets"]
        return max(done), {r["bucket"]: r["version"] for r in rows}

    def _stored(self, held: dict[int, int]) -> DataFrame | None:
        paths = [f"{self._files.root}/data/{version}/bucket={bucket}" for bucket, version in held.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _touched(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]  # at most one row a bucket

    def merge(self, batch: int, changes: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Take in ``changes``, which have the columns of the table.

        ``fold`` gets the stored rows of the buckets concerned together with the changes, and
        returns the rows to keep, as a rule one for each key.
        """
        last, held = self._commit()
        if batch <= last:
            return
        bucket = self._bucket()
        touched = self._touched(changes)
        stored = self._stored({b: held[b] for b in touched if b in held})
        rows = changes if stored is None else stored.unionByName(changes)
        self._files.write(fold(rows).withColumn("bucket", bucket).repartition("bucket"), f"data/{batch}", "bucket")
        filled = {int(n.partition("=")[2]) for n in self._files.names(f"data/{batch}") if n.startswith("bucket=")}
        now = {b: v for b, v in held.items() if b not in touched} | dict.fromkeys(filled, batch)
        commit = self.spark.createDataFrame([(b, v, self.buckets) for b, v in now.items()], "bucket int, version long, buckets int")
        self._files.write(commit.coalesce(1), f"commits/{batch}")
        for b in touched:
            if b in held:
                self._files.drop(f"data/{held[b]}/bucket={b}")

    def near(self, rows: DataFrame) -> DataFrame | None:
        """Stored rows of the buckets that the keys of ``rows`` fall into."""
        held = self._commit()[1]
        return self._stored({b: held[b] for b in self._touched(rows) if b in held})

    def read(self) -> DataFrame | None:
        """All rows, or None before the first row was merged."""
        return self._stored(self._commit()[1])
