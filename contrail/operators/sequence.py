"""Previous row of the same key in arrival order, without funnelling a hot key into one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in one task;
one shared transponder address can carry a large share of all events. Here the
arrival order is cut into blocks of a fixed width:

1. ``lag`` runs over ``(key, block)`` groups, so a hot key is spread over many tasks;
2. each group's last row is aggregated map-side into a small table of block tails, and
   ``lag`` over that table gives the tail of the key's previous non-empty block;
3. the first row of every group takes its predecessor from that tail. The join is on
   ``(key, block)``, the partitioning the window already produced.

The plan is the same for every input, and nothing is read to make it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WIDTH = 1 << 20


def attach_previous(df: DataFrame, key: str, order: str, columns: list[str],
                    prefix: str = "prev_", block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``columns``, taken from the previous row.

    The previous row has the same ``key`` and the greatest smaller ``order``; the
    ``order`` values must be unique, whole and non-NULL. Rows with a NULL key are paired
    only among themselves within a block, so callers drop them first. The added columns
    are NULL for a key's first row. A task sorts at most ``block_width`` rows of a key.
    """
    carried = [order] + [c for c in columns if c != order]
    blocked = df.withColumn("_block", F.expr(f"`{order}` div {int(block_width)}"))
    in_block = Window.partitionBy(key, "_block").orderBy(order)
    rows = blocked.select("*", *[F.lag(c).over(in_block).alias("_lag_" + c) for c in carried])

    tails = blocked.groupBy(key, "_block").agg(
        *[F.max_by(c, order).alias("_tail_" + c) for c in carried])
    by_block = Window.partitionBy(key).orderBy("_block")
    before = tails.select(key, "_block", *[F.lag("_tail_" + c).over(by_block).alias("_tail_" + c)
                                           for c in carried])

    first = F.col("_lag_" + order).isNull()
    return rows.join(before, [key, "_block"], "left").select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col("_tail_" + c)).otherwise(F.col("_lag_" + c)).alias(prefix + c)
          for c in carried])


def attach_last_known(df: DataFrame, key: str, order: str, values: dict[str, Column],
                      block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Add each named value as it last was, other than NULL, in an earlier row of the same ``key``.

    The added columns are NULL where no earlier row had a value. ``order`` and the work of a
    task are as in ``attach_previous``.
    """
    blocked = df.select("*", F.expr(f"`{order}` div {int(block_width)}").alias("_block"),
                        *[value.alias("_now_" + name) for name, value in values.items()])
    in_block = (Window.partitionBy(key, "_block").orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = blocked.select("*", *[F.last("_now_" + name, ignorenulls=True).over(in_block)
                                 .alias("_last_" + name) for name in values])

    tails = blocked.groupBy(key, "_block").agg(
        *[F.max_by("_now_" + name, F.when(F.col("_now_" + name).isNotNull(), F.col(order)))
          .alias("_tail_" + name) for name in values])
    by_block = (Window.partitionBy(key).orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = tails.select(key, "_block", *[F.last("_tail_" + name, ignorenulls=True).over(by_block)
                                           .alias("_tail_" + name) for name in values])

    return rows.join(before, [key, "_block"], "left").select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce("_last_" + name, "_tail_" + name).alias(name) for name in values])
