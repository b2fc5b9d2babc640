"""Running totals and positions over a total order, without a single-task sort.

A global window (``Window.orderBy`` with no partition) moves every row to one
task.  :func:`ordered_prefix` instead range-partitions the rows on the order,
saves them with their partition number (a reliable checkpoint, so the
numbering survives recomputation), sums each partition, turns those sums
into offsets over the small table of partitions, and finishes with a window
inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import config
from vitrine.config import checkpoint_dir


def ordered_prefix(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, str],
    position: str,
) -> DataFrame:
    """Add ``position`` (1..N in ``order``) and, for each ``sums`` item ``src -> name``,
    the running sum of ``src`` up to and including the row.

    ``order`` must be total (end it with a unique key) for positions to be
    deterministic.
    """
    checkpoint_dir(df.sparkSession)
    part = "__part"
    ranged = df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy(part).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(src).alias(f"__s_{src}") for src in sums]
    )
    # One row per range partition: bounded by the shuffle partition count.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__s_{src}").over(before), F.lit(0)).alias(f"__off_{src}") for src in sums],
    )
    within = Window.partitionBy(part).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(within).alias("__rn"),
        *[F.sum(src).over(upto).alias(f"__run_{src}") for src in sums],
    )
    joined = local.join(F.broadcast(offsets), part)
    out = joined.select(
        *df.columns,
        (F.col("__off_n") + F.col("__rn")).alias(position),
        *[(F.col(f"__off_{src}") + F.col(f"__run_{src}")).alias(name) for src, name in sums.items()],
    )
    return out


def count_before(df: DataFrame, flag: Column, name: str, group: Sequence[str], number: str, block_rows: int | None = None) -> DataFrame:
    """Add ``name`` (bigint): how many rows of the same ``group`` with a smaller ``number`` fulfil ``flag``.

    ``number`` is a whole number that identifies a row of its group, such as a line number.  Rows
    are counted in blocks of consecutive numbers, so the largest group is spread over many tasks.
    """
    if block_rows is None:
        block_rows = config.get_int(df.sparkSession, config.NUMBERING_BLOCK_ROWS)
    blk, keys = "__block", [*group, "__block"]
    one = F.when(flag, 1).otherwise(0)
    keyed = df.withColumn(blk, F.floor(F.col(number) / F.lit(block_rows)))
    counts = keyed.groupBy(*keys).agg(F.sum(one).alias("__n"))
    earlier = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy(*keys).orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    counted = keyed.withColumn("__in", F.coalesce(F.sum(one).over(within), F.lit(0)))
    return counted.join(offsets, keys).select(*df.columns, (F.col("__start") + F.col("__in")).alias(name))
