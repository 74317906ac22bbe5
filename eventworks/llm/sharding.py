"""Sharding along a Hilbert curve, so that shards can be skipped by several columns at once.

Source, language and size of each document are quantised into a few levels of about equal
weight.  The cell that the levels name has a place on a Hilbert curve, which passes near
cells one after the other.  Documents are put in curve order and cut into runs, so each
shard covers a compact region, and the minimum and maximum of any of the columns tell
whether a file can be skipped.  Runs differ by at most one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventworks.llm.common import saved
from eventworks.tables import read_table

BITS = 4
#: Rows that one task numbers, about; larger cells are numbered in several parts.
PART_ROWS = 200_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, coordinates below ``2 ** bits``.

    From the highest bit down, every coordinate bit that is set flips the lower bits of the
    first coordinate, and every one that is not swaps them with the first coordinate's; the
    interleaved result, read as a Gray code, is the place.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for row in x:
            is_set = (row >> level & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(is_set, low, swap)
            row ^= swap
    gray = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for row in _undo_gray(x):
            gray = gray << 1 | row >> level & 1
    return gray


def _undo_gray(x: np.ndarray) -> np.ndarray:
    """Each coordinate mixed with those before it, and all with the parity of the last one's higher bits."""
    out = x.copy()
    for i in range(1, len(out)):
        out[i] ^= out[i - 1]
    parity = np.zeros_like(out[-1])
    shifted = out[-1] >> 1
    while shifted.any():
        parity ^= shifted
        shifted >>= 1
    return out ^ parity


def _as_number(column: Column, kind: str) -> Column:
    """Numbers as they are; of strings the first seven bytes, which sort as the strings do."""
    if kind == "string":
        return F.conv(F.rpad(F.substring(F.hex(F.encode(column, "utf-8")), 1, 14), 14, "0"), 16, 10).cast("double")
    return column.cast("double")


def curve_order(rows: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``curve``, the place of each row's cell on the Hilbert curve through ``dimensions``.

    Levels are cut at quantiles over all rows.  Nulls are a level below all others.
    """
    levels, kinds = 1 << bits, dict(rows.dtypes)
    numbers = {d: F.coalesce(_as_number(F.col(d), kinds[d]), F.lit(float("-inf"))) for d in dimensions}
    cuts = rows.agg(*[F.percentile_approx(numbers[d], [i / levels for i in range(1, levels)], 10_000).alias(f"cut_{i}") for i, d in enumerate(dimensions)]).first()
    cell = F.lit(0)
    for d, found in zip(dimensions, cuts, strict=True):
        above = sum(((numbers[d] > F.lit(c)).cast("int") for c in sorted(set(found or []))), F.lit(0))
        cell = cell * levels + above
    n = levels ** len(dimensions)
    grid = np.stack(np.unravel_index(np.arange(n), (levels,) * len(dimensions)), axis=1)
    places = rows.sparkSession.createDataFrame(pd.DataFrame({"cell": np.arange(n, dtype=np.int32), "curve": hilbert_index(grid, bits)}))
    return rows.withColumn("cell", cell.cast("int")).join(F.broadcast(places), "cell").drop("cell")


def number_in_order(rows: DataFrame, coarse: str, fine: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """Add ``position``, gapless from 0, and ``total``; rows are ordered by ``coarse``, then by parts.

    ``coarse`` has few values.  Each value's rows are split by a hash of ``fine`` into parts
    that one task can sort; the parts' sizes, summed up, give each part its first position.
    """
    total = rows.count()
    parts = max(1, -(-total // part_rows))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*fine), F.lit(parts)).cast("int"))
    sizes = rows.groupBy(coarse, "part").agg(F.count(F.lit(1)).alias("n"))
    by_value = rows.groupBy(coarse).agg(F.count(F.lit(1)).alias("n"))
    before_value = by_value.select(coarse, (F.sum("n").over(Window.orderBy(coarse)) - F.col("n")).alias("before_value"))
    before_part = F.sum("n").over(Window.partitionBy(coarse).orderBy("part")) - F.col("n")
    first = sizes.withColumn("before_part", before_part).join(before_value, coarse).select(coarse, "part", (F.col("before_value") + F.col("before_part")).alias("first"))
    within = F.row_number().over(Window.partitionBy(coarse, "part").orderBy(*fine)) - 1
    return rows.withColumn("within", within).join(first, [coarse, "part"]).withColumns({"position": F.col("first") + F.col("within"), "total": F.lit(total).cast("long")}).drop("first", "within", "part")


def assign_shards(docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = ("source", "lang", "size")) -> DataFrame:
    """Shard and place of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` counts the text's UTF-8 bytes and one more, so empty and null texts have 1; the
    checksum of a null text is that of an empty one.  Shards hold equally many rows, or one
    more.  Equal rows lie side by side and may be parted by a cut.  With fewer rows than
    shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    # The texts are read once; all further steps need a few numbers of each.
    ordered = curve_order(saved(rows, "shard-rows"), list(dimensions))
    numbered = number_in_order(ordered, "curve", ["text_crc32", "doc_id", "source", "lang"])
    placed = numbered.withColumn("shard", F.expr(f"int(position * {shards} div total)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - first).alias("slot"))


def assign_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents, equal in rows and compact in source, language and size."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    placed = assign_shards(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
