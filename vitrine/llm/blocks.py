"""Searches of a fixed set of queries against an index, both cut into blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many blocks of queries are sent to every task.
FEW_BLOCKS = 8
# Index blocks that meet more queries than that in one task.
INDEX_BLOCKS = 4


def met(index: DataFrame, number: str, queries: DataFrame) -> DataFrame:
    """Each block of ``queries`` beside each block of ``index``, which the column ``number`` tells apart.

    A few query blocks go to where the index lies.  More are copied to groups of index
    blocks, so each task gets a bounded part of both.  These copies are many times the size
    of the queries' files, so they are sorted and merged, never gathered for a broadcast.
    """
    few = queries.count() <= FEW_BLOCKS
    groups = 1 if few else max(1, index.select(number).count() // INDEX_BLOCKS)
    dealt = queries.withColumn("__group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    index = index.withColumn("__group", F.pmod(F.xxhash64(number), F.lit(groups)).cast("int"))
    return (F.broadcast(dealt) if few else dealt.hint("merge")).join(index, "__group").drop("__group")
