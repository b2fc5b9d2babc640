"""Mixing sources by weights that change over the course of training.

Each source has a schedule: its weight as a line through (time, weight) points
between time 0 and 1.  The schedule's integral sets how many words the source
gives in all; its running integral tells how many it has given by a time.  The
words of a source's documents, laid end to end in a fixed pseudo-random order and
repeated when demand exceeds them, are matched with that demand: inverting it
gives the time at which each document is due, and sorting by time mixes the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vitrine.llm.words import split
from vitrine.llm.work import saved
from vitrine.operators.prefix import ordered_prefix

Schedule = Sequence[tuple[float, float]]

# Slices of a source's order; running sums inside a slice and over slices stay small.
SLICES = 1 << 12


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """White-space separated words of each text; a null text has none."""
    return pa.array(np.concatenate([split(texts.slice(i, 256)).counts for i in range(0, len(texts), 256)] or [np.zeros(0, np.int64)]))


def mean_weight(schedule: Schedule) -> float:
    """The integral of a schedule over time 0 to 1."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def due_time(schedule: Schedule, share: Column) -> Column:
    """The time by which a source has given ``share`` (0 to 1) of all its words."""
    total, given, due = mean_weight(schedule), 0.0, F.lit(1.0)
    steps = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        area = (t1 - t0) * (w0 + w1) / 2
        if area:
            # Solves w0 * x + slope * x**2 / 2 = need in a form that also holds for slope 0.
            need = F.greatest(share * total - given, F.lit(0.0))
            slope = (w1 - w0) / (t1 - t0)
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * need, F.lit(0.0)))
            steps.append((given + area, F.when(need <= 0, F.lit(t0)).otherwise(t0 + 2 * need / (w0 + root))))
            given += area
    for upto, time in reversed(steps):
        due = F.when(share * total < upto, time).otherwise(due)
    return F.least(due, F.lit(1.0))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], max_passes: int) -> DataFrame:
    """``(source, source_size, turn, target)`` from ``sizes(source, source_size)``, one row a source.

    Schedules go to the sources in turn, by code point, null last.  Targets share all
    words by mean weight, but none exceeds ``max_passes`` times its source; what is cut
    off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules)
    weight = F.element_at(F.array(*[F.lit(float(mean_weight(s))) for s in schedules]), F.col("turn") + 1)
    named = sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_passes))
    # With sources in the order in which they fill up, the level is the highest that any prefix of full ones demands.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = named.withColumn("total", F.sum("source_size").over(everything)).withColumn("level", (F.col("total") - full) / rest)
    target = F.least(F.col("most"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", "turn", target.alias("target"))


def plan(docs: DataFrame, schedules: Sequence[Schedule], max_passes: int = 3, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """What the mix takes of each row of ``docs``.

    Returns ``key, size, source_size, target, taken, positions, row``: ``taken`` counts
    words, repeats included.  The source's last pass ends in the middle of a document
    when its target does, so the taken words meet the target to the word.
    ``positions`` holds the time, 0 to 1, at which each pass over the document is due.
    Texts without words take part with size 0.  Equal rows are interchangeable; ``row``
    is one number for each row, also for copies.
    """
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.monotonically_increasing_id().alias("row"))
    sized = saved(sized.withColumn("order", F.xxhash64("key", F.lit(seed))), "sizes")
    sized = sized.withColumn("slice", F.shiftrightunsigned("order", 64 - (SLICES - 1).bit_length()))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), schedules, max_passes)
    # One row for each source and slice: a small table, whatever the number of documents.
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
    slices = slices.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "slice_size")
    slices = slices.withColumnsRenamed({"source": "slice_source", "slice": "slice_no"})
    inside = Window.partitionBy("source", "slice").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(slices, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_no")))
        .withColumn("start", F.col("slice_start") + F.col("before"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("last", F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size"))
        .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("last") - F.col("start"))))
    )
    begun = F.col("passes") + F.when(F.col("last") > F.col("start"), 1).otherwise(0)

    def due(passed: Column) -> Column:
        share = (passed * F.col("source_size") + F.col("start")) / F.col("target")
        out = due_time(schedules[0], share)
        for k in range(1, len(schedules)):
            out = F.when(F.col("turn") == k, due_time(schedules[k], share)).otherwise(out)
        return out

    positions = F.when(begun > 0, F.transform(F.sequence(F.lit(0).cast("long"), begun - 1), due)).otherwise(F.array().cast("array<double>"))
    taken = F.col("passes") * F.col("size") + F.col("part")
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"), "row")


def passes(chosen: DataFrame) -> DataFrame:
    """One row for each pass over a document of a :func:`plan`: when it is ``due``, and how many ``words`` it takes."""
    left = F.col("taken") - F.col("pass") * F.col("size")
    each = chosen.select(*chosen.drop("positions").columns, F.posexplode("positions").alias("pass", "due"))
    return each.withColumn("words", F.greatest(F.lit(0), F.least("size", left)))


def training_order(chosen: DataFrame, key: str = "doc_id") -> DataFrame:
    """The :func:`passes` of all sources mixed by due time.

    ``place`` counts them from 1, and ``upto`` the words of the mix up to the end of each.
    """
    return ordered_prefix(passes(chosen), [F.col(c) for c in ("due", key, "pass", "size", "row")], {"words": "upto"}, "place")


def mixed(docs: DataFrame, schedules: Sequence[Schedule], max_passes: int = 3, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    A pass that ends before half of the document's words are taken leaves it out.
    Rows are range-sorted by their due time.  Needs unique keys; rows with a null
    key are left out.
    """
    chosen = plan(docs.filter(F.col(key).isNotNull()), schedules, max_passes, key, source, text, seed)
    turns = passes(chosen).filter(2 * F.col("words") >= F.col("size")).select(F.col(key).alias("__key"), F.col("due").alias("__due"))
    return docs.join(turns, F.col(key) == F.col("__key")).repartitionByRange("__due", "__key").sortWithinPartitions("__due", "__key").select(*docs.columns)
