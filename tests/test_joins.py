"""The lookup join gives the same rows on its broadcast, array and hot-key paths."""

from __future__ import annotations

from vitrine import config
from vitrine.operators.joins import hot_keys, key_places, lookup


def test_lookup_paths_agree(spark):
    probe_rows = [(i, 1 if i % 3 else (i % 17 if i % 5 else None)) for i in range(3000)]
    probe = spark.createDataFrame(probe_rows, "id int, k int")
    side = spark.createDataFrame([(k, k * 100) for k in range(0, 15)], "k int, sk int")
    small = sorted(tuple(r) for r in lookup(probe, side, "k", "k", ["sk"], max_rows=1000).collect())
    assert 1 in hot_keys(probe, "k", share=0.05, sample=0.5)
    spark.conf.set(config.HOT_KEY_SHARE, "0.05")
    spark.conf.set(config.HOT_KEY_SAMPLE, "0.5")
    try:
        split = sorted(tuple(r) for r in lookup(probe, side, "k", "k", ["sk"], max_rows=0).collect())
    finally:
        spark.conf.unset(config.HOT_KEY_SHARE)
        spark.conf.unset(config.HOT_KEY_SAMPLE)
    assert small == split
    assert len(split) == len(probe_rows)
    expected = sorted((i, k, (k * 100 if k is not None and k < 15 else None)) for i, k in probe_rows)
    assert split == expected


def test_large_lookups_scan_the_probe_once(spark, work):
    spark.createDataFrame([(i, i % 3, i % 5) for i in range(100)], "a int, b int, c int").write.parquet(f"{work}/probe")
    x = spark.read.parquet(f"{work}/probe")
    for key in "abc":
        side = spark.createDataFrame([(k, k * 100) for k in range(4)], f"k int, sk_{key} int")
        x = lookup(x, side, key, "k", [f"sk_{key}"], max_rows=0, hot=[1])
    assert x._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    expected = {(i, i % 3, i % 5, *[k * 100 if k < 4 else None for k in (i, i % 3, i % 5)]) for i in range(100)}
    assert {tuple(r) for r in x.collect()} == expected


def test_large_lookups_of_close_keys_leave_the_probe_in_place(spark):
    keys = [k for k in range(-4000, 4000) if k % 7]
    side = spark.createDataFrame([(k, k * 100) for k in keys], "k int, sk int")
    values = [*range(-5000, 5000, 3), None, 2**31 - 1]
    found = lookup(spark.createDataFrame([(v,) for v in values], "k int"), side, "k", "k", ["sk"], max_rows=1000)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    known = set(keys)
    assert sorted(found.collect(), key=str) == sorted([(v, v * 100 if v in known else None) for v in values], key=str)
    assert key_places(side.unionByName(side.limit(1)), "k", ["sk"], 1000) is None
    assert key_places(spark.createDataFrame([(k * 10_000, k) for k in range(9)], "k int, sk int"), "k", ["sk"], 1000) is None
