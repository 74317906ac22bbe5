"""What several text and vector operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs
    a few tasks and not the whole lineage, and a costly scan runs once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts and vectors to Python a few megabytes at a time.

    Spark's own limit, up to 64 MB for each task, is held several times over by the executor
    and its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: crc32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def byte_slices(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """Cut a text column into runs of about ``most`` bytes; a longer text is a run of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From rows sorted by ``keys``: tables of whole groups, with the offsets at which groups begin.

    The last offset is the table's length.  At most one unfinished group is held back, so
    memory follows the largest group, which callers bound by splitting large ones.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        starts = _group_starts(table, keys)
        last = int(starts[-1])
        if last:
            yield table.slice(0, last), starts
        rest = table.slice(last).to_batches()
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, np.array([0, table.num_rows])


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for key in keys:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


class Forest:
    """Union-find over the rows of one block; the smaller index is the root."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> np.ndarray:
        """Link row i with ``others``; returns one row of each tree that was still apart."""
        roots = self.root[others]
        fresh, at = np.unique(roots[roots != self.root[i]], return_index=True)
        if fresh.size:
            new = others[roots != self.root[i]][at]
            merged = np.append(fresh, self.root[i])
            self.root[np.isin(self.root, merged)] = merged.min()
            return new
        return others[:0]


def in_blocks(members: DataFrame, group: str, item: str, size: int, weight: str | None = None, most: int = 0) -> DataFrame:
    """Deal each group's rows into blocks of bounded size in which every pair of rows meets.

    ``members`` has the group's row count in ``n`` (and, with ``weight``, the sum of that
    column in it, of which a block holds about ``most``).  A group of up to ``size`` rows
    is one block.  A larger one is split into parts by a hash of ``item``, and each pair of
    parts is a block, so that no task holds more than two parts.  Adds ``part``, ``block_a``
    and ``block_b``; rows of one part are compared where both block columns are equal.
    """
    parts = F.ceil(F.col("n") / F.lit(size))
    if weight:
        parts = F.greatest(parts, F.ceil(F.col(weight) / F.lit(most)))
    return (
        members.withColumn("parts", parts.cast("int"))
        .withColumn("part", F.pmod(F.xxhash64(F.col(item), F.lit(7)), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block_a", F.least("part", "other"))
        .withColumn("block_b", F.greatest("part", "other"))
        .drop("parts", "other")
        .repartition(F.col(group), F.col("block_a"), F.col("block_b"))
        .sortWithinPartitions(group, "block_a", "block_b", item)
    )


def ranked(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with the long column ``name``: their place from 0 in ``order``.

    Rows are cut into ranges, sorted there and written to the shared work folder; only the
    number of rows in each range, one line for each task, is added up in one place.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(sorted_rows.withColumn("__at", F.monotonically_increasing_id()), f"ranked-{name}")
    placed = placed.withColumn("__range", F.shiftright("__at", 33))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__range").count()
    before = sizes.select("__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), "__range").withColumn(name, place).drop("__at", "__range", "__before")
