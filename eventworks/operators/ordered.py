"""Per-key sequence operators that stay parallel when one key holds a large share of rows.

A window partitioned only by a key puts all rows of that key into one task.  These
helpers split each key into parts by a *part* expression that never decreases along the
key's order (for example the minute of a timestamp, or a sequence number divided by a
fixed width).  Each part is processed by an ordinary window, and a small table with one
row per (key, part) carries values across part boundaries.  The carry table has one row
per part, so it stays small even for a key that holds a third of the data.

Per-part summaries are partial aggregates over the input (map-side combined, so their
shuffle carries one row per task and part), not over the windowed rows: only the window
itself shuffles the full rows, once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


_KEY = "__key"


def _with_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Adds one struct column holding the key columns.

    Struct equality treats NULL members as equal, so NULL keys group together, and the
    windows and the carry join use the same plain equi-key: the carry join then reuses
    the windows' partitioning instead of shuffling the rows again.
    """
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))


def _join_carry(rows: DataFrame, carry: DataFrame, on: list[str]) -> DataFrame:
    """Left join of the per-part carry table on (key, part)."""
    return rows.join(carry, on=on, how="left")


def with_position(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    part: Column,
    name: str = "position",
) -> DataFrame:
    """Adds ``name``: 1-based position of the row within its key, in ``order``.

    Equal to ``row_number()`` over ``partitionBy(key).orderBy(order)``; ``part`` must be
    non-decreasing along ``order`` within a key.
    """
    keys = [_KEY]
    staged = _with_key(df, _keys(key)).withColumn(_PART, part)
    inner = Window.partitionBy(*keys, _PART).orderBy(*order)
    ranked = staged.withColumn("__rn", F.row_number().over(inner))
    sizes = staged.groupBy(*keys, _PART).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")
    out = _join_carry(ranked, carry, [*keys, _PART])
    return out.withColumn(name, (F.col("__offset") + F.col("__rn")).cast("bigint")).drop(_PART, _KEY, "__rn", "__offset")


def with_next(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    part: Column,
    values: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Adds ``prefix + v`` for each value column: the value on the next row of the key.

    Equal to ``lead(v)`` over ``partitionBy(key).orderBy(order)``; the last row of a key
    gets NULLs.  ``part`` must be non-decreasing along ``order`` within a key.
    """
    keys = [_KEY]
    staged = _with_key(df, _keys(key)).withColumn(_PART, part)
    inner = Window.partitionBy(*keys, _PART).orderBy(*order)
    out = staged.withColumn("__has_next", F.lead(F.lit(True), 1, False).over(inner))
    for v in values:
        out = out.withColumn(prefix + v, F.lead(v).over(inner))
    first = staged.groupBy(*keys, _PART).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("__first")
    )
    following = Window.partitionBy(*keys).orderBy(_PART)
    carry = first.withColumn("__carry", F.lead("__first").over(following)).drop("__first")
    out = _join_carry(out, carry, [*keys, _PART])
    for v in values:
        out = out.withColumn(
            prefix + v, F.when(F.col("__has_next"), F.col(prefix + v)).otherwise(F.col("__carry")[v])
        )
    return out.drop(_PART, _KEY, "__has_next", "__carry")


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    part: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + v``: the value on the previous row of the key (``lag``)."""
    keys = [_KEY]
    staged = _with_key(df, _keys(key)).withColumn(_PART, part)
    inner = Window.partitionBy(*keys, _PART).orderBy(*order)
    out = staged.withColumn("__has_prev", F.lag(F.lit(True), 1, False).over(inner))
    for v in values:
        out = out.withColumn(prefix + v, F.lag(v).over(inner))
    last = staged.groupBy(*keys, _PART).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("__last")
    )
    preceding = Window.partitionBy(*keys).orderBy(_PART)
    carry = last.withColumn("__carry", F.lag("__last").over(preceding)).drop("__last")
    out = _join_carry(out, carry, [*keys, _PART])
    for v in values:
        out = out.withColumn(
            prefix + v, F.when(F.col("__has_prev"), F.col(prefix + v)).otherwise(F.col("__carry")[v])
        )
    return out.drop(_PART, _KEY, "__has_prev", "__carry")


def with_running(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    part: Column,
    value: str | Column,
    aggs: Sequence[str] = ("max", "min", "sum"),
    suffix: str = "_so_far",
    include_current: bool = True,
) -> DataFrame:
    """Adds running ``max``/``min``/``sum``/``count`` of ``value`` over the key's rows so far.

    The frame ends at the current row, or just before it with ``include_current=False``.
    ``max`` and ``min`` also work on structs, which gives "row holding the extreme so far".
    Computed per part, then combined with the totals of all earlier parts of the key.
    """
    keys = [_KEY]
    staged = _with_key(df, _keys(key)).withColumn(_PART, part).withColumn("__value", F.col(value) if isinstance(value, str) else value)
    end = 0 if include_current else -1
    inner = Window.partitionBy(*keys, _PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    fns = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
    out = staged
    for a in aggs:
        out = out.withColumn(f"__in_{a}", fns[a]("__value").over(inner))
    totals = staged.groupBy(*keys, _PART).agg(*[fns[a]("__value").alias(f"__tot_{a}") for a in aggs])
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    combine = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}
    carry = totals
    for a in aggs:
        carry = carry.withColumn(f"__pre_{a}", combine[a](f"__tot_{a}").over(before))
    carry = carry.drop(*[f"__tot_{a}" for a in aggs])
    out = _join_carry(out, carry, [*keys, _PART])
    for a in aggs:
        inside, pre = F.col(f"__in_{a}"), F.col(f"__pre_{a}")
        if a == "max":
            merged = F.greatest(inside, pre)
        elif a == "min":
            merged = F.least(inside, pre)
        else:
            merged = F.when(pre.isNull(), inside).when(inside.isNull(), pre).otherwise(inside + pre)
        out = out.withColumn(f"{a}{suffix}", merged)
    return out.drop(_PART, _KEY, "__value", *[f"__in_{a}" for a in aggs], *[f"__pre_{a}" for a in aggs])
