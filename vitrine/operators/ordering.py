"""Order-dependent operators over source order (batch, file, line).

Spark rows have no order, so source order is explicit: the load batch
``lote``, the file name ``arquivo`` and the physical line ``linha``.

* :func:`first_per_key` keeps, per key, the whole record that comes first.
  It is an aggregate (``min`` of a struct led by the order columns), so a key
  holding a large share of the rows is reduced map-side before any shuffle.
* :func:`dense_number` numbers rows 1..N without gaps in source order without
  a global single-task sort: rows are cut into bounded blocks of consecutive
  lines, each block is numbered by a window over that block only, and a
  running offset over the small table of block sizes places the blocks.
* :func:`dense_number_in_place` gives stored rows the same numbers without
  moving them: one bit for each line tells how many lines come before a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import config
from vitrine.config import checkpoint_dir

SOURCE_ORDER = ("lote", "arquivo", "linha")
# Blocks of line marks that are broadcast at most; with the default block size they take 24 KB each.
BROADCAST_BLOCKS = 4096


def first_per_key(
    df: DataFrame,
    key: str,
    payload: Sequence[str],
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """One row per non-null ``key``: the first record in ``order``, whole.

    Returns ``key``, the ``order`` columns of the winner and its ``payload``.
    The order columns must identify a record, so ties never reach the payload.
    """
    struct = F.struct(*order, *[c for c in payload if c not in order])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(struct).alias("__first"))
        .select(key, "__first.*")
    )


def dense_number(
    df: DataFrame,
    name: str,
    order: Sequence[str] = SOURCE_ORDER,
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` (bigint): each row's position 1..N in ``order``.

    The last order column must be an integer that never repeats within the
    leading columns (a line number).  The result does not depend on how the
    input is split or partitioned.
    """
    if block_rows is None:
        block_rows = config.get_int(df.sparkSession, config.NUMBERING_BLOCK_ROWS)
    *lead, last = order
    blk = "__block"
    keys = [*lead, blk]
    keyed = df.withColumn(blk, F.floor(F.col(last) / F.lit(block_rows)))
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    # One row per block of consecutive lines: at most rows / block_rows plus one per file.
    running = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(*keys, (F.sum("__n").over(running) - F.col("__n")).alias("__start"))
    within = Window.partitionBy(*keys).orderBy(last)
    ranked = keyed.withColumn("__rn", F.row_number().over(within))
    # The ranked rows are already partitioned on the block keys for the window,
    # so this join only moves the small offsets table.
    return (
        ranked.join(offsets, keys)
        .withColumn(name, (F.col("__start") + F.col("__rn")).cast("long"))
        .drop(blk, "__start", "__rn")
    )


def dense_number_in_place(
    df: DataFrame,
    name: str,
    order: Sequence[str] = SOURCE_ORDER,
    block_rows: int | None = None,
) -> DataFrame:
    """:func:`dense_number` for rows that are cheap to read twice, such as stored ones; few of them are moved.

    Each 64 consecutive lines are marked in one number.  A row's position is the count of lines
    before these 64 and of the marks up to its own.  Should a line occur twice, or the marks be
    too many to broadcast, the rows are numbered by :func:`dense_number`.
    """
    if block_rows is None:
        block_rows = config.get_int(df.sparkSession, config.NUMBERING_BLOCK_ROWS)
    checkpoint_dir(df.sparkSession)
    *lead, last = order
    keys = [*lead, "__block"]
    place = F.pmod(F.col(last), F.lit(block_rows))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    block = F.floor(F.col(last) / F.lit(block_rows))
    marks = df.groupBy(*lead, block.alias("__block"), word.alias("__word")).agg(F.bit_or(mark).alias("__marks"), F.count(F.lit(1)).alias("__n"))
    ordered = Window.partitionBy(*keys).orderBy("__word")
    before = F.coalesce(F.sum("__n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int")
    # Words without any row are filled with the next one's values, which no row reads.
    filled = F.col("__word") - F.coalesce(F.lag("__word").over(ordered), F.lit(-1))
    words = marks.select(*keys, "__n", F.struct("__word", filled.alias("filled"), "__marks", before.alias("before")).alias("__entry"))
    blocks = words.groupBy(*keys).agg(
        F.sum("__n").alias("__n"), F.sum(F.bit_count("__entry.__marks")).alias("__lines"), F.sort_array(F.collect_list("__entry")).alias("__entries")
    ).select(
        *keys, "__n", "__lines",
        F.flatten(F.transform("__entries", lambda e: F.array_repeat(e["__marks"], e["filled"]))).alias("__marks"),
        F.flatten(F.transform("__entries", lambda e: F.array_repeat(e["before"], e["filled"]))).alias("__before"),
    ).checkpoint()
    found = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.count_if(F.col("__n") > F.col("__lines")).alias("repeated")).first()
    if found["repeated"] or found["blocks"] > BROADCAST_BLOCKS:
        return dense_number(df, name, order, block_rows)
    running = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a block
    starts = blocks.select(*keys, (F.sum("__n").over(running) - F.col("__n")).alias("__start"))
    upto = F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), 63 - bit)
    position = F.col("__start") + F.get("__before", word) + F.bit_count(F.get("__marks", word).bitwiseAND(upto))
    placed = df.withColumn("__block", block).join(F.broadcast(blocks.join(starts, keys).drop("__n", "__lines")), keys)
    return placed.select(*df.columns, position.cast("long").alias(name))
