"""Lookups between bucketed tables keep every row and move none."""

from __future__ import annotations

from vitrine.operators.buckets import SALT, bucketed_lookup, write_probe, write_side


def test_second_lookup_has_no_exchange(spark, work):
    # Made-up sales: one customer holds half of them, some have none or an unknown one.
    rows = [(i, 1 if i % 2 else [None, 500, i % 40][i % 3]) for i in range(4000)]
    sales = spark.createDataFrame(rows, "n int, id int")
    people = [(i, f"name {i}") for i in range(50)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.vitrine.hotKeySample", "1.0")
    try:
        probe, hot = write_probe(sales, "id", "test_sales", f"{work}/sales", 4)
        assert 1 in hot
        names = write_side(spark.createDataFrame(people, "id int, name string"), "id", "test_names", f"{work}/names", 4, hot)
        sizes = write_side(spark.createDataFrame([(i, 2 * i) for i in range(50)], "id int, size int"), "id", "test_sizes", f"{work}/sizes", 4, hot)
        found = bucketed_lookup(bucketed_lookup(probe, names, "id", ["name"]), sizes, "id", ["size"])
        got = sorted(tuple(r) for r in found.select("n", "name", "size").collect())
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        known = dict(people)
        assert got == [(n, known.get(k), None if k not in known else 2 * k) for n, k in rows]
        share = probe.filter("id = 1").groupBy(SALT).count().agg({"count": "max"}).first()[0]
        assert share < 2000 / 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.vitrine.hotKeySample")
        for name in ("test_sales", "test_names", "test_sizes"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
