"""Mined negatives equal those of comparing all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import blocks, hard_negatives


def brute_force(rows, every, least, most):
    kept = [(k, label, [math.floor(256 * x) for x in v]) for k, label, v in rows if None not in (k, label, v) and None not in v and all(map(math.isfinite, v))]
    out = []
    for i, (anchor, label, v) in enumerate(kept):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), k, other) for j, (k, other, w) in enumerate(kept) if j != i)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and least * -p <= 100 * -x[0] <= most * -p][:5]
            out += [(anchor, positive, rank, negative, -p, -n) for rank, (n, negative, _) in enumerate(fits, start=1)]
    return sorted(out)


def found(spark, rows, every, least=80, most=100):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<float>, row int, tree string").repartition(3)
    whole = hard_negatives.whole_vectors(df, "vec_id", "label", "embedding", 256)
    return sorted(tuple(r) for r in hard_negatives.mine(whole, F.col("key") % every == 0, least=least, most=most).collect())


@pytest.mark.parametrize("few", [8, 0])
def test_random_vectors_with_copies(spark, monkeypatch, few):
    monkeypatch.setattr(blocks, "FEW_BLOCKS", few)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 64 if few else 2048)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(1000 + i, i % 4, rows[20][2]) for i in range(80)]  # a vector with many copies
    rows += [(2000, None, rows[0][2]), (2001, 1, None), (2020, 1, [None] * 6), (2040, 1, [float("nan")] * 6), (2060, 1, [float("inf")] * 6), (2080, 2, [0.0] * 6)]
    rows = [(k, label, v and [None if x is None else float(np.float32(x)) for x in v]) for k, label, v in rows]
    got = found(spark, rows, 20)
    assert len(got) > 100
    assert got == brute_force(rows, 20, 80, 100)


def test_other_shares_and_short_vectors(spark):
    rows = [(i, i % 2, [1.0, i / 8, -0.5][: 1 + i % 3]) for i in range(12)]
    assert found(spark, rows, 1, 50, 120) == brute_force(rows, 1, 50, 120) != []


def test_copies_of_a_row_are_other_rows(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (3, 2, [0.9])]
    assert found(spark, rows, 5) == brute_force(rows, 5, 80, 100)


def test_empty_table(spark):
    assert found(spark, [], 5) == found(spark, [(1, None, [1.0])], 1) == []


def test_copied_query_blocks_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FEW_BLOCKS", 1)
    queries, index = spark.range(3).withColumnRenamed("id", "block"), spark.range(40).withColumnRenamed("id", "tree")
    met = blocks.met(index, "tree", queries)
    assert met.distinct().count() == 120
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
