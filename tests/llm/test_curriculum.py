"""The mix meets its targets, and due times invert the schedules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.llm import curriculum
from vitrine.llm.queries import SCHEDULES, training_mix


def docs_of(spark, sizes: dict):
    rows = [(i, s, " ".join(["w"] * n)) for i, (s, n) in enumerate((s, n) for s, each in sizes.items() for n in each)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def slow_targets(totals: dict, weights: dict) -> dict:
    """Shares by weight; what exceeds three passes is dealt out again until nothing does."""
    full, left = {}, sum(totals.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        level = (left - sum(full.values())) / sum(rest.values()) if rest else 0
        over = {s: 3 * totals[s] for s, w in rest.items() if level * w > 3 * totals[s]}
        if not over:
            return full | {s: level * w for s, w in rest.items()}
        full |= over


def test_targets_are_met(spark):
    sizes = {"b": [10, 7, 0, 3], "a": [1, 2], "c": [400, 30, 50] * 20, None: [5] * 30, "Z": [900]}
    names = ["Z", "a", "b", "c", None]
    weights = dict(zip(names, [5, 2, 1, 5, 2], strict=True))
    expected = slow_targets({s: sum(n) for s, n in sizes.items()}, weights)
    df = docs_of(spark, sizes)
    rows = curriculum.plan(df, SCHEDULES).join(df.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == df.count()
    for s in names:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(expected[s])
        assert abs(sum(r.taken for r in own) - expected[s]) <= 1
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
        assert all(len(r.positions) >= -(-r.taken // max(1, r["size"])) for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    again = curriculum.plan(df.repartition(5), SCHEDULES).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_due_time_inverts_the_integral(spark):
    schedule = [(0.0, 0.0), (0.3, 2.0), (0.6, 2.0), (0.7, 0.0), (0.8, 0.0), (1.0, 4.0)]
    total = curriculum.mean_weight(schedule)

    def given(t):
        out = 0.0
        for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
            x = min(max(t - t0, 0), t1 - t0)
            out += x * w0 + x * x * (w1 - w0) / (t1 - t0) / 2
        return out / total

    for r in spark.range(101).select((F.col("id") / 100).alias("share")).withColumn("t", curriculum.due_time(schedule, F.col("share"))).collect():
        assert given(r.t) == pytest.approx(r.share, abs=1e-9)


def test_mixed_rows_follow_the_schedule(spark):
    df = docs_of(spark, {"a": [10] * 300, "b": [10] * 300, "c": [10] * 300}).withColumn("size", F.lit("x"))
    rows = curriculum.mixed(df, SCHEDULES).coalesce(1).collect()
    assert rows[0].asDict().keys() == set(df.columns)
    first, last = ([r.source for r in part].count("a") for part in (rows[:300], rows[-300:]))
    assert len(rows) == pytest.approx(900, abs=3)
    assert first < last


def test_empty_and_wordless(spark):
    assert curriculum.plan(docs_of(spark, {}), SCHEDULES).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, None, None), (2, "a", " ")], "doc_id long, source string, text string")
    assert [(r["size"], r.taken, r.positions) for r in curriculum.plan(blank, SCHEDULES).collect()] == [(0, 0, [])] * 3
    assert curriculum.mixed(blank, SCHEDULES).count() == 0


def test_counts_come_from_the_mix_itself(spark, tmp_path):
    docs = docs_of(spark, {"a": [10, 4, 0] * 20, "b": [7] * 30, "c": [300]})
    docs.unionByName(docs.limit(5)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = training_mix(spark, str(tmp_path)).collect()
    mix = curriculum.training_order(curriculum.plan(spark.read.parquet(f"{tmp_path}/documents.parquet"), SCHEDULES)).orderBy("place").collect()
    assert [r.place for r in mix] == list(range(1, len(mix) + 1))
    assert [r.due for r in mix] == sorted(r.due for r in mix)
    words, first = 0, {}
    for r in mix:
        first.setdefault(r.row, (r.doc_id, r.due, words))
        words += r.words
        assert r.upto == words
    assert len(rows) == 96
    assert sum(r.taken for r in rows) == words
    assert sorted((r.doc_id, r.first_due, r.words_before) for r in rows if r.first_due is not None) == sorted(first.values())
