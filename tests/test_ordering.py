"""Source-order operators against brute force, independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vitrine.operators.ordering import dense_number, dense_number_in_place, first_per_key
from vitrine.operators.prefix import ordered_prefix


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    files = [(1, "b.csv"), (1, "a.csv"), (2, "a.csv"), (3, "z.csv")]
    out, line = [], {f: 0 for f in files}
    for _ in range(n):
        f = rnd.choice(files)
        line[f] += rnd.randint(1, 3)
        out.append((f[0], f[1], line[f], rnd.randint(1, 40)))
    return out


def test_dense_number_matches_sorted_positions(spark):
    rows = _rows()
    expected = {(l, a, n): i for i, (l, a, n, _) in enumerate(sorted(rows), start=1)}
    for parts, block in [(1, 1 << 20), (7, 5), (3, 1)]:
        df = spark.createDataFrame(rows, "lote int, arquivo string, linha int, k int").repartition(parts)
        got = {(r["lote"], r["arquivo"], r["linha"]): r["n"] for r in dense_number(df, "n", block_rows=block).collect()}
        assert got == expected


def test_first_per_key_takes_whole_first_record(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "lote int, arquivo string, linha int, k int").withColumn("v", F.col("linha") * 10)
    got = {r["k"]: (r["lote"], r["arquivo"], r["linha"], r["v"]) for r in first_per_key(df, "k", ["v"]).collect()}
    expected = {}
    for l, a, n, k in sorted(rows):
        expected.setdefault(k, (l, a, n, n * 10))
    assert got == expected


def test_ordered_prefix_matches_running_sum(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([5, 7, 7, 10, -3, 0])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(4)
    out = ordered_prefix(df, [F.col("v").desc(), F.col("id").asc()], {"v": "acc"}, "pos").collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, expected = 0, {}
    for pos, (i, v) in enumerate(ordered, start=1):
        running += v
        expected[i] = (pos, running)
    assert {r["id"]: (r["pos"], r["acc"]) for r in out} == expected


def test_one_large_file_is_numbered_in_several_tasks(spark):
    lines = spark.range(1, 600_001).select(F.lit(1).alias("lote"), F.lit("a.csv").alias("arquivo"), F.col("id").cast("int").alias("linha"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = dense_number(lines, "n").groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.count_if(F.col("n") != F.col("linha")).alias("wrong")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["rows"] for r in found) == 600_000
    assert sum(r["wrong"] for r in found) == 0
    assert max(r["rows"] for r in found) < 600_000


def test_numbers_in_place_match_sorted_positions(spark):
    rows = _rows(3000)
    expected = {(l, a, n): i for i, (l, a, n, _) in enumerate(sorted(rows), start=1)}
    for parts, block in [(1, 1 << 20), (7, 100), (3, 64), (2, 1)]:
        df = spark.createDataFrame(rows, "lote int, arquivo string, linha int, k int").repartition(parts)
        numbered = dense_number_in_place(df, "n", block_rows=block)
        assert {(r["lote"], r["arquivo"], r["linha"]): r["n"] for r in numbered.collect()} == expected
        assert numbered.columns == [*df.columns, "n"]


def test_numbers_in_place_leave_rows_where_they_are(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "lote int, arquivo string, linha int, k int")
    plan = dense_number_in_place(df, "n")._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan
    twice = dense_number_in_place(df.unionByName(df), "n")
    assert sorted(r["n"] for r in twice.collect()) == list(range(1, 6001))
